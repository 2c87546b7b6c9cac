"""The latest record per customer, and how new loads are merged into it.

Per customer id as written (all null ids form one row) the record with the
largest ``record_id`` counts, whatever its load time. Merging keeps whichever
record is later, so the same rows can be merged twice, in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from churnlens.operators import cleaning as cl
from churnlens.sources import sinks
from churnlens.sources.catalog import name_datasets
from churnlens.sources.tables import is_missing_path

#: Dataset and catalog name of the table.
LATEST = "latest_customer_records"


def latest_records(rows: DataFrame, key: str = "customer_id", order: str = "record_id") -> DataFrame:
    """Latest row per ``key`` of raw rows, after resolving missing-value tokens."""
    return cl.dedup_keep_last(cl.missing_tokens(rows), key=key, order=order)


def merge_latest(target: DataFrame, rows: DataFrame, key: str = "customer_id", order: str = "record_id") -> DataFrame:
    """Upsert raw ``rows`` into ``target``: a row replaces its key's record when its order is larger.

    Old and new rows go through one dedup, which skewed keys don't slow down,
    so each row is moved once.
    """
    incoming = cl.missing_tokens(rows).select(*target.columns)
    return cl.dedup_keep_last(target.unionByName(incoming), key=key, order=order)


def publish_latest(table: DataFrame, output_dir: str) -> DataFrame:
    """Publish a table of latest records as a new run, and return it as written."""
    spark = table.sparkSession
    run_id = sinks.publish({LATEST: table}, output_dir, formats=("parquet",))
    name_datasets(spark, output_dir, run_id, {LATEST: table.schema}, ("parquet",))
    return sinks.read_published(spark, output_dir, LATEST, "parquet", table.schema, run_id)


def upsert(rows: DataFrame, output_dir: str) -> DataFrame:
    """Merge raw ``rows`` into the table last published under ``output_dir``, if any, and publish the result."""
    try:
        current = sinks.read_published(rows.sparkSession, output_dir, LATEST, "parquet", rows.schema)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return publish_latest(latest_records(rows).select(*rows.columns), output_dir)
    return publish_latest(merge_latest(current, rows), output_dir)
