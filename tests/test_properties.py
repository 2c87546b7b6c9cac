"""Laws that hold whatever the partitioning, and checks on the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning as cl
from churnlens.operators import detail as dt
from churnlens.operators import features as ft
from churnlens.operators import segments as sg
from churnlens.plans import batch


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return str(data_root / "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    base = batch.segment_extract(spark, sf_dir)
    expected = _rows(base)
    raw = batch.raw_snapshots(spark, sf_dir).repartition(13, "source_file")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sg.segment_extract(batch.features_of(raw))
        assert _rows(again) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ids_unique_scores_bounded_counts_add_up(spark, sf_dir):
    features = batch.customer_features(spark, sf_dir)
    stats = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("customer_id").alias("ids"),
        F.count("customer_id").alias("non_null_ids"),
        F.min("churn_risk_score").alias("lo"),
        F.max("churn_risk_score").alias("hi"),
        F.min("engagement_score").alias("elo"),
        F.max("engagement_score").alias("ehi"),
    ).first()
    assert stats.ids == stats.non_null_ids
    assert stats.rows - stats.non_null_ids <= 1
    assert 0 <= stats.lo <= stats.hi <= 100
    assert 0 <= stats.elo <= stats.ehi <= 5
    total = sg.segment_aggregate(features).agg(F.sum("total_customers")).first()[0]
    assert total == stats.non_null_ids


def test_detail_rows_outrank_every_row_left_out(spark, sf_dir):
    features = batch.customer_features(spark, sf_dir)
    detail = dt.high_risk_detail(features, top_n=60).collect()
    assert len(detail) == 60
    chosen = {r.customer_id for r in detail}
    lowest = min(r.churn_risk_score for r in detail)
    left = features.where(F.col("churn_risk_score") >= 50).collect()
    assert all(r.churn_risk_score <= lowest for r in left if r.customer_id not in chosen)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_use_no_python_and_no_full_single_partition_sort(spark, sf_dir):
    run = batch.cleaning_run(batch.raw_snapshots(spark, sf_dir))
    features = ft.customer_features(run.clean)
    for df in (sg.segment_extract(features), dt.high_risk_detail(features), cl.cleaning_statistics(run.parsed)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "TakeOrderedAndProject" not in plan


def test_raw_scan_prunes_columns_for_the_dedup_keys(spark, sf_dir):
    raw = batch.raw_snapshots(spark, sf_dir)
    plan = _plan(batch.deduped_records(raw).select("customer_id"))
    assert "ReadSchema: struct<record_id:bigint,customer_id:string>" in plan
