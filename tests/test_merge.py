"""The batch upsert equals the latest record of every customer, for any cutoff, and reruns change nothing."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnlens.operators import latest as lt
from churnlens.plans import batch_sql as q
from churnlens.plans import merge
from compare import assert_same_rows

CUTOFFS = {
    None: None,
    "early": datetime(2025, 1, 1, tzinfo=timezone.utc),  # before every load
    "late": datetime(2026, 7, 2, tzinfo=timezone.utc),  # after every load
}


@pytest.mark.parametrize("cutoff", [None, "early", "late"])
def test_merge_equals_keep_last(spark, data_root, cutoff, tmp_path):
    sf_dir = data_root / "sf0.001"
    result = merge.customer_batch_merge(spark, str(sf_dir), CUTOFFS[cutoff], str(tmp_path / "table"))
    assert_same_rows(result, q.CUSTOMER_BATCH_MERGE_SQL, sf_dir)


def test_merging_twice_changes_nothing(spark, data_root, tmp_path):
    sf_dir = data_root / "sf0.001"
    root = str(tmp_path / "table")
    first = merge.customer_batch_merge(spark, str(sf_dir), None, root)
    raw = merge.raw_snapshots(spark, str(sf_dir))
    again = lt.upsert(raw, root).select(*merge.MERGE_COLUMNS)
    named = spark.table(lt.LATEST).select(*merge.MERGE_COLUMNS)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, named.collect()), key=str)


def test_merge_moves_each_row_once(spark):
    rows = spark.range(40).selectExpr("id AS record_id", "CAST(id % 7 AS STRING) AS customer_id", "id AS note")
    merged = lt.merge_latest(rows.where("id < 20"), rows.where("id >= 10"))
    assert sorted(r.record_id for r in merged.collect()) == list(range(33, 40))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2  # one for each side


def test_many_small_merges_in_any_order(spark, data_root, tmp_path):
    sf_dir = data_root / "sf0.001"
    raw = merge.raw_snapshots(spark, str(sf_dir))
    for part in (3, 0, 2, 3, 1):
        result = lt.upsert(raw.where(F.pmod(F.col("record_id"), F.lit(4)) == part), str(tmp_path / "table"))
    assert_same_rows(result.select(*merge.MERGE_COLUMNS), q.CUSTOMER_BATCH_MERGE_SQL, sf_dir)
