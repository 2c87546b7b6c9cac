"""High-risk alerts from records that land in several files, with stops in between."""

from __future__ import annotations

import datetime as dt

from churnlens.streaming.alerts import compared_scores, run_high_risk_alerts

SCHEMA = (
    "record_id long, loaded_at timestamp, customer_id string, contract_type string, tenure_months string, "
    "monthly_charges string, last_activity_days string, num_products string, tech_support string"
)
# Made-up attributes: the first score 100, the others 0.
RISKY = ("month-to-month", "1", "99", "80", "1", " No ")
CALM = ("Two Year", "50", "20", "1", "3", "Yes")
UNKNOWN = (None, "x", "NA", None, "", None)


def day(n):
    return dt.datetime(2025, 1, n)


def test_each_rise_gives_one_alert(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    (tmp_path / "landing").mkdir()
    files = [
        [(1, day(1), "a", *CALM), (5, day(2), "a", *RISKY), (3, day(2), "a", *CALM), (2, day(1), "b", *RISKY), (4, day(2), None, *RISKY)],
        [(5, day(2), "a", *RISKY), (6, day(3), "a", *RISKY), (7, day(3), "b", *UNKNOWN), (8, day(3), "NA", *RISKY)],
        [(10, day(4), "b", *RISKY), (9, day(4), "a", *CALM), (11, day(5), "a", *RISKY), (11, day(5), "a", *RISKY)],
    ]
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        return sorted((r.record_id, r.customer_id, r.loaded_at, r.previous_score) for r in run_high_risk_alerts(spark, landing, out, checkpoint, schema).collect())

    assert run() == []
    wanted = [[(2, "b", day(1), None), (5, "a", day(2), 0)], [], [(10, "b", day(4), 0), (11, "a", day(5), 0)]]
    so_far = []
    for rows, alerts in zip(files, wanted):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        so_far += alerts
        assert run() == sorted(so_far)
        assert run() == sorted(so_far)


def test_scores_are_compared_without_a_python_call_for_each_customer(spark):
    columns = "customer_id string, loaded long, record_id long, score int"
    scores = [("a", 1, 1, 90), ("a", 3, 3, 90), ("a", 3, 4, 10), ("b", 2, 2, 50), ("b", 2, 2, 50), ("c", 5, 5, 60)]
    found = compared_scores(spark.createDataFrame(scores, columns), spark.createDataFrame([("a", 2, 2, 20), ("c", 5, 5, 60), ("d", 1, 9, 70)], columns), 50)
    assert sorted((r.record_id, r.previous_score) for r in found.where("rises").collect()) == [(2, None), (3, 20)]
    assert sorted((r.customer_id, r.record_id) for r in found.where("newest").collect()) == [("a", 4), ("b", 2), ("c", 5), ("d", 9)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
