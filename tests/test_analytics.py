"""Approximate statistics and model jobs, checked against brute-force laws."""

from __future__ import annotations

import pytest

from churnlens.plans import analytics
from churnlens.plans import batch_sql as q
from compare import duckdb_rows


def _values(sf_dir, sql):
    return [r[0] for r in duckdb_rows(sql, sf_dir)[1]]


def _rank_ok(values, v, p, tol):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return below <= p + tol and at_or_below >= p - tol


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture(params=["sf0.001", "odd"])
def any_dir(data_root, request):
    """A clean table, and one with surviving senior-citizen values that can't be read."""
    return data_root / request.param


def test_approx_median_impute(spark, any_dir):
    sf_dir = any_dir
    got = {r.column_name: r for r in analytics.approx_median_impute(spark, str(sf_dir)).collect()}
    assert set(got) == {"tenure_months", "monthly_charges", "last_activity_days"}
    for c, row in got.items():
        values = _values(sf_dir, q.COERCE_NUMERIC_SQL.replace("SELECT customer_id,", f"SELECT {c} AS v, customer_id,", 1))
        present = [v for v in values if v is not None]
        assert row.filled == len(values) - len(present)
        assert row.median in present
        assert _rank_ok(present, row.median, 0.5, 0.001)


def test_approx_winsorize_bounds(spark, any_dir):
    sf_dir = any_dir
    got = {r.column_name: r for r in analytics.approx_winsorize_bounds(spark, str(sf_dir)).collect()}
    for c in ("monthly_charges", "tenure_months"):
        values = _values(sf_dir, q.IMPUTE_MEDIAN_SQL.replace("SELECT customer_id,", f"SELECT {c} AS v, customer_id,", 1))
        row = got[c]
        assert row.lower in values and row.upper in values
        assert _rank_ok(values, row.lower, 0.01, 0.001)
        assert _rank_ok(values, row.upper, 0.99, 0.001)
        assert row.rows_clamped == sum(1 for v in values if v < row.lower or v > row.upper)


def test_approx_distinct_customers(spark, sf_dir):
    got = {r.feed: r for r in analytics.approx_distinct_customers(spark, str(sf_dir)).collect()}
    exact_sql = q.TOKENS_CTE.join(["WITH ", ""]) + """
        SELECT coalesce(e.feed, 'NULL') AS feed, count(DISTINCT t.customer_id) AS c, count(*) AS n
        FROM tok t LEFT JOIN export_files e ON e.file_name = t.source_file GROUP BY ROLLUP (e.feed)"""
    names, rows = duckdb_rows(exact_sql, sf_dir)
    exact = {}
    for feed, c, n in rows:
        exact.setdefault(feed, (c, n))
    total = duckdb_rows("SELECT count(*) FROM subscriber_snapshots", sf_dir)[1][0][0]
    assert got["ALL"].rows == total
    for feed, row in got.items():
        if feed == "ALL":
            continue
        c, n = exact[feed]
        assert row.rows == n
        assert abs(row.customers - c) <= 0.05 * c


def test_sketches_are_made_once_for_each_load_date(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from churnlens.functions.time import utc_date
    from churnlens.operators import sketches as sk
    from churnlens.sources.tables import read_snapshots

    raw = read_snapshots(spark, str(sf_dir))
    last = raw.agg(F.max(utc_date("loaded_at"))).first()[0]
    folder = str(tmp_path / "sketches")
    first = sk.update_sketches(raw.where(utc_date("loaded_at") < last), folder).count()
    both = sk.update_sketches(raw, folder)
    # customer ids of known dates are not looked at again
    again = sk.update_sketches(raw.withColumn("customer_id", F.uuid()), folder)
    assert 0 < first < both.count() == again.count()
    whole = sk.customer_sketches(raw)
    key = lambda r: (r.source_file, r.load_date)
    assert sorted((key(r), r.rows) for r in again.collect()) == sorted((key(r), r.rows) for r in whole.collect())
    exact = raw.select("customer_id").distinct().count()
    total = sk.distinct_customers(again, spark.createDataFrame([], "file_name string, feed string")).where("feed = 'ALL'").first()
    assert abs(total.customers - exact) <= 0.05 * exact and total.rows == raw.count()


def test_sketch_cutoff_keeps_the_top(spark):
    from churnlens.operators.detail import sketch_cutoff, top_k

    scores = [((i * 7919) % 5003 / 5003 if i % 3 else 0.99, f"c{i:05d}") for i in range(20_000)]
    table = spark.createDataFrame(scores, "score double, customer_id string").repartition(7)
    want = sorted(scores, key=lambda r: (-r[0], r[1]))
    for top_n in (1, 60, 4000, 15_000, 30_000):
        assert [tuple(r) for r in top_k(table, top_n, "score", bounded_score=False).collect()] == want[:top_n]
    cutoff = sketch_cutoff(table, 60, "score").first()[0]
    assert 60 <= sum(s >= cutoff for s, _ in scores) <= 400


def test_approx_charge_quantiles(spark, sf_dir):
    got = analytics.approx_charge_quantiles(spark, str(sf_dir)).collect()
    names, rows = duckdb_rows(q.CUSTOMER_FEATURES_SQL, sf_dir)
    band, charge = names.index("tenure_group"), names.index("monthly_charges")
    for r in got:
        values = [x[charge] for x in rows if x[band] == r.tenure_group]
        assert r.customers == len(values)
        present = [v for v in values if v is not None]
        assert r.p25 <= r.p50 <= r.p75
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in present
            assert _rank_ok(present, v, p, 0.01)


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_train_and_scores(spark, data_root):
    sf = str(data_root / "sf0.01")
    report = analytics.churn_model_train(spark, sf).first()
    customers = duckdb_rows(f"SELECT count(*) FROM ({q.CLEAN_CUSTOMERS_SQL})", data_root / "sf0.01")[1][0][0]
    assert report.train_rows + report.holdout_rows == customers
    assert 0.15 <= report.holdout_rows / customers <= 0.25
    assert report.holdout_auc >= 0.65
    scores = analytics.churn_model_scores(spark, sf)
    first = {r.customer_id: r.churn_probability for r in scores.collect()}
    again = {r.customer_id: r.churn_probability for r in analytics.churn_model_scores(spark, sf).collect()}
    assert first == again
    assert len(first) == customers
    assert all(0.0 <= p <= 1.0 for p in first.values())
    flags = {r.customer_id: r.churn_flag for r in analytics.features_of(analytics.raw_snapshots(spark, sf)).collect()}
    assert _auc([(first[k], flags[k]) for k in first]) >= 0.65


def test_customers_are_cleaned_once_for_training_and_scoring(spark, data_root, monkeypatch):
    calls, features_of = [], analytics.features_of
    monkeypatch.setattr(analytics, "features_of", lambda raw: calls.append(raw) or features_of(raw))
    for job in (analytics.churn_model_scores, analytics.model_high_risk_detail):
        calls.clear()
        assert job(spark, f"{data_root}/{'./' * len(job.__name__)}sf0.001").count() > 0
        assert len(calls) == 1


def test_model_high_risk_detail_order(spark, data_root):
    sf = str(data_root / "sf0.001")
    rows = analytics.model_high_risk_detail(spark, sf, top_n=50).collect()
    assert len(rows) == 50
    keys = [(-r.churn_probability, r.customer_id is None, r.customer_id or "") for r in rows]
    assert keys == sorted(keys)
    everyone = analytics.churn_model_scores(spark, sf).collect()
    cutoff = rows[-1].churn_probability
    chosen = {r.customer_id for r in rows}
    assert all(r.churn_probability <= cutoff for r in everyone if r.customer_id not in chosen)


def test_clusters_and_weights(spark, data_root):
    sf = str(data_root / "sf0.001")
    clusters = analytics.customer_clusters(spark, sf)
    assert clusters.select("customer_id").distinct().count() == clusters.count()
    weights = analytics.risk_weight_fit(spark, sf).collect()
    assert len(weights) == 6
    assert sum(r.fitted_weight for r in weights) in (0, 100)
    assert all(r.fitted_weight >= 0 for r in weights)
