"""The whole job publishes all or nothing, reruns give the same rows, and the dictionary is written."""

from __future__ import annotations

import pytest

from churnlens.plans import batch
from churnlens.schema import DETAIL_DATASET, DETAIL_SCHEMA, SEGMENT_DATASET, SEGMENT_SCHEMA
from churnlens.sources import sinks


def test_failed_run_publishes_nothing(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    raw = batch.raw_snapshots(spark, str(data_root / "odd"))
    with pytest.raises(Exception, match="senior_citizen"):
        batch.run_churn_extract(raw, out)
    with pytest.raises(Exception):
        sinks.latest_run(spark, out)


def test_rerun_replaces_what_readers_see_with_identical_rows(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    raw = batch.raw_snapshots(spark, str(data_root / "sf0.001"))
    first = batch.run_churn_extract(raw, out)
    second = batch.run_churn_extract(raw, out)
    assert sinks.latest_run(spark, out) == second.run_id != first.run_id
    for name, schema in ((SEGMENT_DATASET, SEGMENT_SCHEMA), (DETAIL_DATASET, DETAIL_SCHEMA)):
        for fmt in ("csv", "parquet"):
            a = sinks.read_published(spark, out, name, fmt, schema, first.run_id).collect()
            b = sinks.read_published(spark, out, name, fmt, schema, second.run_id).collect()
            assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert second.summary["detail_rows"] == len(
        sinks.read_published(spark, out, DETAIL_DATASET, "parquet", DETAIL_SCHEMA).collect()
    )
    text = [r.value for r in sinks.read_dictionary(spark, out).collect()]
    assert f"Detail rows: {second.summary['detail_rows']}" in text
    assert sum(1 for line in text if line.startswith("| ") and not line.startswith("| Column")) == 32
