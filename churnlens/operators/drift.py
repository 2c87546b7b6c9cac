"""How far the values of the raw columns move from one load month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import is_missing, parse_number
from churnlens.functions.time import utc_month
from churnlens.operators.cleaning import rank_histogram
from churnlens.schema import NUMERIC_COLUMNS, REQUIRED_COLUMNS
from churnlens.sources.staging import stage

KEYS = ["month", "column_name"]
COUNT = "decimal(18,0)"


def value_counts(raw: DataFrame) -> DataFrame:
    """How often each value of each raw column was loaded in a month: as ``num`` or ``txt``.

    Both are null for missing values (``missing``) and for unreadable numbers.
    Rows with the same record id count once.
    """
    columns = [c for c in REQUIRED_COLUMNS if c != "customer_id"]
    none = F.lit(None)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            is_missing(c).alias("missing"),
            F.when(~is_missing(c), parse_number(c) if c in NUMERIC_COLUMNS else none).cast("double").alias("num"),
            F.when(~is_missing(c), none if c in NUMERIC_COLUMNS else F.col(c)).cast("string").alias("txt"),
        )
        for c in columns
    ]
    records = raw.select("record_id", "loaded_at", *columns).dropDuplicates(["record_id"])
    long = records.select(utc_month("loaded_at").alias("month"), F.inline(F.array(*entries)))
    return long.groupBy(*KEYS, "missing", "num", "txt").agg(F.count("*").alias("n"))


def monthly_input_drift(raw: DataFrame) -> DataFrame:
    """Records, share of missing values and drift by load month and raw column.

    Drift is a distance between the month's readable values and those of the
    month with loads before it, from 0 (same shares) to 1 (nothing in common):
    for numbers the largest difference between the two shares of values up to
    some number, for texts half the sum of the differences between the shares
    of each text.

    Differences are kept as whole numbers, each month's counts times the other
    month's total, so equal shares give exactly 0. Records are read once, into
    counts of distinct values; no task holds all values of a column.
    """
    counts = stage(value_counts(raw), "drift_counts")
    known = F.col("num").isNotNull() | F.col("txt").isNotNull()
    by_month = Window.partitionBy("column_name").orderBy("month")  # one row per month
    months = (
        counts.groupBy(*KEYS)
        .agg(
            F.sum("n").alias("records"),
            F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
            F.sum(F.when(known, F.col("n")).otherwise(0)).cast(COUNT).alias("known"),
        )
        .withColumn("known_before", F.lag("known").over(by_month))
        .withColumn("next_month", F.lead("month").over(by_month))
        .withColumn("known_next", F.lead("known").over(by_month))
    )
    n = F.col("n").cast(COUNT)
    moves = F.array(
        F.struct(F.col("month"), (n * F.col("known_before")).alias("n")),
        F.struct(F.col("next_month").alias("month"), (-n * F.col("known_next")).alias("n")),
    )
    differences = (
        counts.where(known)
        .join(F.broadcast(months.select(*KEYS, "known_before", "next_month", "known_next")), KEYS)  # a row per month and column
        .select("column_name", "num", "txt", F.inline(moves))
        .where("month IS NOT NULL AND n IS NOT NULL")
        .groupBy(*KEYS, "num", "txt")
        .agg(F.sum("n").alias("n"))
    )
    differences = stage(
        differences.repartitionByRange(*KEYS, "num", "txt").withColumn("slice", F.spark_partition_id()), "drift_differences"
    )
    of_numbers = rank_histogram(differences, KEYS).groupBy(*KEYS).agg(F.max(F.abs("upto")).cast("double").alias("distance"))
    of_texts = differences.where("txt IS NOT NULL").groupBy(*KEYS).agg((F.sum(F.abs("n")).cast("double") / 2).alias("distance"))
    totals = F.col("known").cast("double") * F.col("known_before").cast("double")
    return months.join(F.broadcast(of_numbers.union(of_texts)), KEYS, "left").select(
        *KEYS,
        "records",
        (F.col("missing") / F.col("records")).alias("missing_share"),
        F.try_divide(F.col("distance"), totals).alias("drift"),
    )
