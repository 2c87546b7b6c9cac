"""Retention analysis on small hand-made tables with their expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlens.operators import drift, notes
from churnlens.operators import retention as rt
from churnlens.plans import retention, retention_sql
from churnlens.schema import REQUIRED_COLUMNS
from compare import assert_same_rows

# Made-up customer attributes that add nothing to the risk score.
PLAIN = dict.fromkeys(REQUIRED_COLUMNS, "Yes") | {
    "churn_flag": "No", "tenure_months": "40", "monthly_charges": "50", "total_charges": "100",
    "contract_type": "Two Year", "senior_citizen": "0", "num_products": "2", "last_activity_days": "5",
}


def snapshots(spark, *rows):
    """Raw records from ``(record_id, month of loading in 2025, customer_id, other values)``."""
    columns = ["record_id", "loaded_at", *REQUIRED_COLUMNS]
    schema = "record_id long, loaded_at timestamp, " + ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)
    made = [PLAIN | values | {"record_id": n, "loaded_at": day(month, 15), "customer_id": c} for n, month, c, values in rows]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in made], schema)


def day(month, of_month=1):
    return dt.datetime(2025, month, of_month)


def test_revenue_bridge(spark):
    raw = snapshots(
        spark,
        (1, 1, "a", {}), (1, 1, "a", {}),
        (2, 2, "a", {"monthly_charges": "60"}),
        (3, 3, "a", {"churn_flag": "yes"}),
        (7, 5, "a", {"monthly_charges": "40"}),
        (4, 2, "b", {"monthly_charges": "30"}),
        (0, 3, "b", {"monthly_charges": "99"}),  # loaded later, but an earlier record
        (5, 1, "c", {"monthly_charges": "abc"}),
        (6, 2, "c", {"monthly_charges": "20"}),
        (9, 5, "c", {"monthly_charges": "15"}),
        (8, 6, "NA", {}),
    )
    assert [tuple(r) for r in rt.monthly_revenue_bridge(raw).orderBy("as_of").collect()] == [
        (day(2), 0, 50, 0, 0, 0, 50),
        (day(3), 50, 30, 0, 30, 0, 110),
        (day(4), 110, 0, 60, 0, 0, 50),
        (day(6), 50, 40, 0, 0, 5, 85),
        (day(7), 85, 0, 0, 0, 0, 85),
    ]


def test_changes_of_scores(spark):
    schema = "customer_id string, churn_risk_score int"
    before = spark.createDataFrame([("a", 60), ("b", 50), ("d", 10), ("e", 80), (None, 90)], schema)
    now = spark.createDataFrame([("a", 49), ("b", 55), ("c", 70), ("d", 20), (None, 90)], schema)
    assert sorted(map(tuple, rt.high_risk_changes(before, now).collect())) == [
        ("a", "left", 60, 49), ("b", "stayed", 50, 55), ("c", "entered", None, 70), ("e", "left", 80, None),
    ]


def test_changes_since_last_month(spark):
    risky = {"contract_type": "month-to-month", "last_activity_days": "60"}
    raw = snapshots(
        spark,
        (1, 1, "a", risky),
        (2, 1, "b", {}),
        (3, 3, "b", risky | {"num_products": "1"}),
        (4, 3, "c", risky | {"senior_citizen": "unknown"}),
    )
    found = retention.changes_since_last_month(raw).collect()
    assert sorted(map(tuple, found)) == [("a", "stayed", 50, 50), ("b", "entered", 0, 60)]


def test_backtest_reads_the_next_month_with_loads(spark):
    raw = snapshots(
        spark,
        (1, 1, "a", {}), (2, 1, "b", {}), (3, 1, "d", {}),
        (4, 3, "a", {"churn_flag": "1"}), (4, 3, "a", {"churn_flag": "1"}),
        (5, 3, "b", {"churn_flag": "1"}), (6, 3, "b", {}),
        (7, 3, "c", {"churn_flag": "1"}),
        (8, 4, "d", {"churn_flag": "1"}),
    )
    scored = spark.createDataFrame(
        [(day(2), "a", 0, 40), (day(2), "b", 0, 40), (day(2), "c", 1, 40), (day(2), "d", 0, 60), (day(4), "d", 0, 60)],
        "as_of timestamp, customer_id string, churn_flag int, churn_risk_score int",
    )
    found = rt.score_backtest(scored, rt.next_outcomes(raw)).orderBy("as_of").collect()
    assert list(map(tuple, found)) == [(day(2), 40, 2, 1, 0.5), (day(4), 60, 1, 1, 1.0)]


def test_retention_curve(spark):
    customers = spark.createDataFrame(
        [("One Year", 1.0, 1), ("One Year", 1.4, 0), ("One Year", 2.5, 1), ("One Year", 3.0, 0), ("Two Year", 7.0, 1)],
        "contract_type string, tenure_months double, churn_flag int",
    )
    assert sorted(map(tuple, rt.retention_curve(customers).collect())) == [
        ("One Year", 1.0, 4, 1, 0.75), ("One Year", 3.0, 2, 1, 0.375), ("Two Year", 7.0, 1, 1, 0.0),
    ]


def test_filled_tenure_is_not_in_the_curve(spark):
    raw = snapshots(spark, (1, 1, "a", {}), (2, 1, "b", {"tenure_months": "abc"}), (3, 1, None, {"churn_flag": "yes"}))
    assert list(map(tuple, retention.retention_curve_of(raw).collect())) == [("Two Year", 40.0, 2, 1, 0.5)]


def test_churn_drivers(spark):
    same = dict.fromkeys(rt.DRIVER_ATTRIBUTES, "x")
    rows = [
        same | {"churn_flag": churned, "contract_type": contract, "partner": partner}
        for churned, contract, partner in [(1, "m", "a"), (1, "m", "b"), (0, "y", "a"), (0, "y", "b")]
    ]
    found = {r.attribute: tuple(r)[1:] for r in rt.churn_drivers(spark.createDataFrame(rows)).collect()}
    assert len(found) == 15
    assert found["contract_type"] == (2, 4.0, 1.0)
    assert found["partner"] == (2, 0.0, 0.0)
    assert found["gender"] == (1, None, None)
    stayed = spark.createDataFrame([r | {"churn_flag": 0} for r in rows])
    assert {tuple(r)[2:] for r in rt.churn_drivers(stayed).collect()} == {(None, None)}


def test_cohorts(spark):
    seen = [("a", 1, "no"), ("a", 3, "yes"), ("a", 5, "no"), ("b", 1, "yes"), ("c", 3, "no"), ("NA", 6, "no")]
    rows = [(i, c, day(month, 9), flag) for i, (c, month, flag) in enumerate(seen)]
    rows += [rows[0], (9, "c", day(3, 9), "yes"), (8, "b", day(1, 8), "no")]  # a copy, a tie in time, an older record
    raw = spark.createDataFrame(rows, "record_id long, customer_id string, extracted_at timestamp, churn_flag string")
    found = [(r.cohort.month, r.month.month, r.customers, r.retained, r.retention) for r in rt.cohort_retention(raw).collect()]
    first = [(1, m, 2, kept, kept / 2) for m, kept in zip(range(1, 7), (1, 1, 0, 0, 1, 1))]
    assert sorted(found) == first + [(3, m, 1, 0, 0.0) for m in range(3, 7)]
    assert rt.cohort_retention(raw.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cohorts_match_sql(spark, data_root, scale):
    folder = data_root / scale
    assert_same_rows(retention.cohort_retention(spark, str(folder)), retention_sql.COHORT_RETENTION_SQL, folder)


def test_churn_patterns(spark, data_root):
    folder = data_root / "sf0.001"
    assert_same_rows(retention.churn_patterns(spark, str(folder)), retention_sql.CHURN_PATTERNS_SQL, folder)
    same = dict.fromkeys(rt.DRIVER_ATTRIBUTES)
    rows = [same | {"churn_flag": int(i < 5), "gender": "f" if i < 10 else "m", "partner": "y" if i else "n"} for i in range(20)]
    features = spark.createDataFrame(rows, "churn_flag int, " + ", ".join(f"{c} string" for c in rt.DRIVER_ATTRIBUTES))
    found = {tuple(r)[:4]: tuple(r)[6:] for r in rt.churn_patterns(features, 0.5).collect()}
    assert found == {
        ("gender", "f", None, None): (10, 5, 0.5, 2.0),
        ("gender", "m", None, None): (10, 0, 0.0, 0.0),
        ("partner", "y", None, None): (19, 4, 4 / 19, 4 / 19 / 0.25),
        ("gender", "m", "partner", "y"): (10, 0, 0.0, 0.0),
    }
    assert rt.churn_patterns(features.limit(0)).collect() == []


def test_drift_of_delivered_values(spark):
    raw = snapshots(
        spark,
        (1, 1, "a", {"tenure_months": "1", "gender": "f"}), (2, 1, "b", {"tenure_months": "2.0", "gender": "m"}),
        (3, 3, "a", {"tenure_months": "2", "gender": "f"}), (3, 3, "a", {"tenure_months": "2", "gender": "f"}),
        (4, 3, "b", {"tenure_months": "x", "gender": "NA"}), (5, 4, "b", {"tenure_months": "x", "gender": "f"}),
    )
    found = {(r.month.month, r.column_name): tuple(r)[2:] for r in drift.monthly_input_drift(raw).collect()}
    assert len(found) == 3 * (len(REQUIRED_COLUMNS) - 1)
    assert [found[m, "tenure_months"] for m in (1, 3, 4)] == [(2, 0.0, None), (2, 0.0, 0.5), (1, 0.0, None)]
    assert [found[m, "gender"] for m in (1, 3, 4)] == [(2, 0.0, None), (2, 0.5, 0.5), (1, 0.0, 0.0)]
    assert found[3, "partner"] == (2, 0.0, 0.0)


def test_words_of_notes(spark):
    # notes made up for the test
    rows = [
        (1, "a", "no", "Déjà-vu: moving MOVING 12"), (2, "a", "yes", None), (3, "b", "no", "moving, e\u0301t\u00e9"), (4, "c", "yes", "déjà"),
        (5, "d", "no", "12 -"), (6, "NA", "yes", "moving"), (7, "e", "no", "vu"), (7, "e", "no", "vu"),
    ]
    raw = spark.createDataFrame(rows, "record_id long, customer_id string, churn_flag string, agent_notes string")
    found = {r.word: tuple(r)[1:] for r in notes.note_churn_terms(raw).collect()}
    assert found == {
        "déjà": (2, 2, 1.0, 2.0, 4.0), "vu": (2, 1, 0.5, 1.0, 0.0), "moving": (2, 1, 0.5, 1.0, 0.0), "e\u0301t\u00e9": (1, 0, 0.0, 0.0, pytest.approx(4 / 3)),
    }
    assert [tuple(r)[1:] for r in notes.note_churn_terms(raw.where("record_id = 7")).collect()] == [(1, 0, 0.0, None, None)]
    assert notes.note_churn_terms(raw.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_words_of_notes_match_sql(spark, data_root, scale):
    folder = data_root / scale
    assert_same_rows(retention.note_churn_terms(spark, str(folder)), retention_sql.NOTE_CHURN_TERMS_SQL, folder, digits=8)
