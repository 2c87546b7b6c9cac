"""Distinct customer counts from sketches that are kept and merged.

Each delivered file gets one HyperLogLog sketch of its customer ids for every
day it was loaded on. A sketch is a few kilobytes however large the file is,
and sketches of any set of files add up to the count over all of them. New
loads are sketched once; counts never read old records again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.time import utc_date
from churnlens.sources.tables import is_missing_path

#: Log2 of the sketch's slots; 14 gives a relative error of about 0.8 percent.
LG_SLOTS = 14
KEYS = ["source_file", "load_date"]


def customer_sketches(raw: DataFrame) -> DataFrame:
    """Per file and load date: ``rows`` and ``ids``, a sketch of its non-null customer ids (null if it has none)."""
    return raw.groupBy("source_file", utc_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("customer_id", LG_SLOTS).alias("ids")
    )


def update_sketches(raw: DataFrame, sketch_dir: str) -> DataFrame:
    """Sketch the load dates of ``raw`` that ``sketch_dir`` does not have yet, and return all sketches.

    A load date must be complete when it is first seen. Dates are compared
    before records are read, so a Parquet table sorted or split by load time
    is only read where it is new.
    """
    spark = raw.sparkSession
    try:
        known = [row.load_date for row in spark.read.parquet(sketch_dir).select("load_date").distinct().collect()]  # one per day
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        known = []
    fresh = raw.where(~utc_date("loaded_at").isin(known)) if known else raw
    customer_sketches(fresh).write.mode("append").parquet(sketch_dir)
    return spark.read.parquet(sketch_dir)


def distinct_customers(sketches: DataFrame, files: DataFrame) -> DataFrame:
    """Approximate distinct customer ids per delivery feed and overall (feed ``ALL``), with exact row counts."""
    feeds = files.select(F.col("file_name").alias("source_file"), "feed")
    return (
        sketches.join(feeds, "source_file", "left")
        .rollup("feed")
        .agg(
            F.grouping_id("feed").alias("total"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("ids")), F.lit(0)).alias("customers"),
            F.sum("rows").alias("rows"),
        )
        .select(F.when(F.col("total") == 1, "ALL").otherwise(F.col("feed")).alias("feed"), "customers", "rows")
    )
