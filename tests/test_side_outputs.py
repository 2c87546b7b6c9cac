"""What jobs write besides the rows they return, and stream counts over several files."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from churnlens.plans import batch, quality
from churnlens.schema import DETAIL_DATASET, SEGMENT_DATASET
from churnlens.sources import sinks

RECORD = "record_id long, extracted_at timestamp, loaded_at timestamp, customer_id string, tenure_months string, monthly_charges string"


def test_distinct_records_are_written_and_sorted_once(spark, data_root, monkeypatch):
    written = []
    monkeypatch.setattr(quality, "stage", lambda df, purpose: written.append(df) or df)
    raw = batch.raw_snapshots(spark, str(data_root / "sf0.001"))
    repeats = quality.reload_duplicates(spark, str(data_root / "sf0.001")).agg(F.sum(F.col("copies") - 1)).first()[0]
    (distinct,) = written
    assert distinct.count() == raw.select("record_id").distinct().count() == raw.count() - repeats
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_dictionary_is_written_beside_the_extracts(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    dictionary = batch.data_dictionary(spark, str(data_root / "sf0.001"), out).collect()
    text = "\n".join(r["value"] for r in sinks.read_dictionary(spark, out).collect())
    assert all(f"| {r['column_name']} | {r['column_type']} |" in text for r in dictionary)
    details = sinks.read_published(spark, out, DETAIL_DATASET, "parquet", None).count()
    assert {r["detail_rows"] for r in dictionary} == {details}
    assert sinks.read_published(spark, out, SEGMENT_DATASET, "parquet", None).count() > 0


def test_customers_with_unreadable_senior_flags_are_set_aside(spark, data_root, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    raw = batch.raw_snapshots(spark, str(data_root / "sf0.001"))
    last = batch.deduped_records(raw).where("customer_id is not null").orderBy("record_id").first()
    flag = F.when(F.col("record_id") == last["record_id"], "maybe").otherwise(F.col("senior_citizen"))
    raw.withColumn("senior_citizen", flag).write.parquet(f"{source}/subscriber_snapshots.parquet")
    aside = quality.senior_flag_quarantine(spark, source, out).collect()
    assert (last["record_id"], last["customer_id"], "maybe", "unparseable") in [tuple(r) for r in aside]
    cleaned = sinks.read_published(spark, out, "clean_customers", "parquet", None)
    assert cleaned.where(F.col("customer_id") == last["customer_id"]).isEmpty()
    assert cleaned.count() + len(aside) == batch.deduped_records(raw).count()
