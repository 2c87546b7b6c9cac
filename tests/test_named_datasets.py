"""Catalog names of published datasets: always the newest complete run, in both formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.plans import retention
from churnlens.plans.retention_sql import PUBLISHED_SEGMENT_CHANGES_SQL
from compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segment_changes_between_published_runs(spark, data_root, tmp_path, scale):
    sf_dir = data_root / scale
    for _ in range(2 if scale == "odd" else 1):  # doing both runs again gives the same rows
        changes = retention.published_segment_changes(spark, str(sf_dir), str(tmp_path / "out"))
    assert_same_rows(changes, PUBLISHED_SEGMENT_CHANGES_SQL, sf_dir)


def test_every_segment_is_new_when_all_rows_came_in_one_month(spark, data_root, tmp_path):
    folder = str(tmp_path / "raw")
    raw = spark.read.parquet(str(data_root / "sf0.001/subscriber_snapshots.parquet"))
    raw.withColumn("loaded_at", F.timestamp_micros(F.lit(1_750_000_000_000_000))).write.parquet(f"{folder}/subscriber_snapshots.parquet")
    rows = retention.published_segment_changes(spark, folder, str(tmp_path / "out")).collect()
    assert rows and {(r.status, r.previous_total_customers) for r in rows} == {("new", None)}
