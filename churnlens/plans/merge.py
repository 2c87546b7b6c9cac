"""Batch upsert of newly loaded records into the latest-record table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import latest as lt
from churnlens.plans.batch import raw_snapshots
from churnlens.session import run_folder

MERGE_COLUMNS = [
    "record_id",
    "customer_id",
    "loaded_at",
    "churn_flag",
    "tenure_months",
    "monthly_charges",
    "contract_type",
    "senior_citizen",
]


def middle_load_time(raw: DataFrame):
    """The midpoint of the load times, as a default cutoff (one scalar aggregate)."""
    row = raw.agg(
        ((F.unix_micros(F.min("loaded_at")) + F.unix_micros(F.max("loaded_at"))) / 2).cast("bigint").alias("m")
    ).first()
    return row["m"]


def customer_batch_merge(
    spark: SparkSession,
    sf_dir: str,
    cutoff: datetime | None = None,
    table_root: str | None = None,
) -> DataFrame:
    """Build the latest-record table from loads before a cutoff, then merge the later loads into it.

    Both versions are published under ``table_root`` (a new folder under the
    shared folder by default) and behind one catalog name. Merging the same
    rows again changes nothing, and the result equals the latest record of
    every customer over the whole input, for any cutoff.
    """
    raw = raw_snapshots(spark, sf_dir)
    limit = F.lit(middle_load_time(raw)) if cutoff is None else F.unix_micros(F.lit(cutoff))
    root = table_root or run_folder(spark, "latest_records")
    before = F.unix_micros("loaded_at") < limit
    lt.upsert(raw.where(before), root)
    return lt.upsert(raw.where(~before), root).select(*MERGE_COLUMNS)
