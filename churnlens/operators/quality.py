"""Data-quality and history views over the raw snapshot records.

None of these views needs cleaned data; each reads raw text with the
missing-value tokens resolved. Record copies (rows sharing a ``record_id``)
count once. Every per-customer or per-file grouping uses partial
aggregation, so a hot customer id or a huge file is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import exact_sum, is_missing, parse_number, round_half_even, small_int_problem, strip_ws
from churnlens.functions.time import utc_date, utc_month
from churnlens.operators import cleaning as cl
from churnlens.operators.features import canonical_contract
from churnlens.schema import NUMERIC_COLUMNS, REQUIRED_COLUMNS

HOUR_MICROS = 3_600_000_000
FLAG_TEXTS = ["yes", "no", "1", "0", "true", "false"]


def churn_flag_value(c: str | Column = "churn_flag") -> Column:
    """1 when the flag text reads as churned (yes, 1, true after trimming and lower-casing), else 0."""
    return F.when(F.lower(strip_ws(c)).isin("yes", "1", "true"), F.lit(1)).otherwise(F.lit(0))


def customer_snapshot_history(raw: DataFrame) -> DataFrame:
    """Per customer id: distinct records, first and last extraction, last record id,
    distinct canonical contracts among records that state one, and whether any
    record reads churned. Null ids are left out.

    The record count is a distinct count, which Spark plans in two levels
    (``(id, record)`` first), so a hot id is spread before it is counted.
    The contract count needs no distinct aggregate: there are three
    canonical labels.
    """
    rows = cl.missing_tokens(raw, ["customer_id", "contract_type", "churn_flag"]).where(
        F.col("customer_id").isNotNull()
    )
    canon = F.when(F.col("contract_type").isNotNull(), canonical_contract("contract_type"))
    seen = [F.max(F.when(canon == label, F.lit(1)).otherwise(F.lit(0))) for label in ("Month-to-Month", "One Year", "Two Year")]
    return rows.groupBy("customer_id").agg(
        F.countDistinct("record_id").alias("records"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.max("record_id").alias("last_record_id"),
        (seen[0] + seen[1] + seen[2]).cast("bigint").alias("contracts"),
        (F.max(churn_flag_value()) == 1).alias("ever_churned"),
    )


def consecutive_changes(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Per ``key``: counts of consecutive pairs (in ``order``) going 0->1 and 1->0, last value, pair count.

    A window partitioned by ``key`` would put a hot key's rows in one task.
    Instead rows are range-partitioned on ``(key, order)``, which splits a
    hot key across several slices; pairs inside a slice come from a window
    over ``(key, slice)``, and the pairs that straddle two slices of one key
    are added from a small per-slice summary. ``order`` must be unique per key.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.select(key, order, value)
        .repartitionByRange(partitions, key, order)
        .withColumn("_slice", F.spark_partition_id())
    )
    w = Window.partitionBy(key, "_slice").orderBy(order)
    paired = sliced.withColumn("_prev", F.lag(value).over(w))
    per_slice = paired.groupBy(key, "_slice").agg(
        F.count_if((F.col("_prev") == 0) & (F.col(value) == 1)).alias("_up"),
        F.count_if((F.col("_prev") == 1) & (F.col(value) == 0)).alias("_down"),
        F.count(F.lit(1)).alias("_rows"),
        F.min_by(value, order).alias("_first"),
        F.max_by(value, order).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_slice")
    stitched = per_slice.withColumn("_before", F.lag("_last").over(across))
    up = F.col("_up") + F.when((F.col("_before") == 0) & (F.col("_first") == 1), F.lit(1)).otherwise(F.lit(0))
    down = F.col("_down") + F.when((F.col("_before") == 1) & (F.col("_first") == 0), F.lit(1)).otherwise(F.lit(0))
    return stitched.groupBy(key).agg(
        F.sum(up).cast("bigint").alias("ups"),
        F.sum(down).cast("bigint").alias("downs"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.max_by("_last", "_slice").alias("last_value"),
    )


def churn_flag_transitions(raw: DataFrame) -> DataFrame:
    """Per customer id with at least two records: churn events (0 to 1), returns (1 to 0), last flag."""
    records = (
        cl.missing_tokens(raw, ["customer_id", "churn_flag"])
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "record_id", churn_flag_value().alias("flag"))
        .dropDuplicates(["record_id"])
    )
    changes = consecutive_changes(records, "customer_id", "record_id", "flag")
    return changes.where(F.col("rows") >= 2).select(
        "customer_id",
        F.col("ups").alias("churn_events"),
        F.col("downs").alias("returns"),
        F.col("last_value").cast("tinyint").alias("last_flag"),
    )


def monthly_churn_trend(raw: DataFrame) -> DataFrame:
    """Per calendar month of extraction: the latest record of each customer in that month,
    how many there are, how many read churned, and the unrounded churn rate."""
    rows = (
        cl.missing_tokens(raw, ["customer_id", "churn_flag"])
        .where(F.col("customer_id").isNotNull())
        .select(
            utc_month("extracted_at").alias("month"),
            "customer_id",
            "record_id",
            churn_flag_value().alias("flag"),
        )
    )
    latest = rows.groupBy("month", "customer_id").agg(F.max("record_id").alias("record_id")).select("record_id")
    kept = rows.join(latest, "record_id", "left_semi").dropDuplicates(["record_id"])
    return kept.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("flag").cast("bigint").alias("churned"),
        (F.sum("flag") / F.count(F.lit(1))).alias("churn_rate"),
    )


def late_record_report(raw: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per UTC load date: distinct records, records loaded more than ``threshold_hours``
    after extraction, the largest delay in hours, and the late share."""
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("extracted_at")
    records = raw.select("record_id", "loaded_at", "extracted_at").dropDuplicates(["record_id"])
    return (
        records.withColumn("_delay", delay_micros)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_delay") > F.lit(int(threshold_hours * HOUR_MICROS))).alias("late_records"),
            (F.max("_delay") / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
        )
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per ``record_id`` with its number of ``copies``.

    Repeated loads of a record are identical, so any copy will do. Few records
    repeat, so rows are sorted after they are dealt out, not before as well.
    """
    rest = [F.first(c).alias(c) for c in raw.columns if c != "record_id"]
    return raw.repartition("record_id").groupBy("record_id").agg(*rest, F.count(F.lit(1)).alias("copies"))


def reload_duplicates(distinct: DataFrame) -> DataFrame:
    """Of the :func:`distinct_records`, those loaded more than once, with their file, customer id and number of copies."""
    return distinct.where(F.col("copies") > 1).select("record_id", "source_file", "customer_id", "copies")


def manifest_reconcile(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Declared row count of each delivered file against the records loaded from it."""
    loaded = raw.groupBy(F.col("source_file").alias("file_name")).agg(
        F.countDistinct("record_id").alias("loaded_records"),
        F.count(F.lit(1)).alias("loaded_rows"),
    )
    joined = files.select("file_name", "feed", "declared_rows").join(loaded, "file_name", "left")
    records = F.coalesce(F.col("loaded_records"), F.lit(0))
    rows = F.coalesce(F.col("loaded_rows"), F.lit(0))
    status = (
        F.when(rows == 0, F.lit("not_loaded"))
        .when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(F.col("declared_rows") == records, F.lit("match"))
        .when(F.col("declared_rows") > records, F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return joined.select(
        "file_name",
        "feed",
        "declared_rows",
        records.cast("bigint").alias("loaded_records"),
        rows.cast("bigint").alias("loaded_rows"),
        status.alias("status"),
    )


def raw_column_profile(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per raw column: present and missing values, distinct present texts,
    present values that do not parse as numbers (numeric columns only), and
    the longest present value in characters. Repeated rows are included."""
    if columns is None:
        columns = list(REQUIRED_COLUMNS) + (["agent_notes"] if "agent_notes" in raw.columns else [])
    numeric = set(NUMERIC_COLUMNS)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(~is_missing(c), F.col(c)).alias("value"),
            F.lit(c in numeric).alias("numeric"),
        )
        for c in columns
    ]
    long = raw.select(F.inline(F.array(*entries)))
    per_value = long.groupBy("column_name", "value", "numeric").agg(F.count(F.lit(1)).alias("n"))
    unparseable = F.col("numeric") & F.col("value").isNotNull() & parse_number("value").isNull()
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("present"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("missing"),
        F.count("value").alias("distinct_values"),
        F.when(
            F.max("numeric"),
            F.sum(F.when(unparseable, F.col("n")).otherwise(F.lit(0))),
        )
        .cast("bigint")
        .alias("unparseable"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def customer_id_variants(raw: DataFrame) -> DataFrame:
    """Ids that differ only by letter case or surrounding white space, so count as separate customers."""
    ids = cl.missing_tokens(raw, ["customer_id"]).where(F.col("customer_id").isNotNull())
    forms = ids.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        forms.withColumn("normalized_id", F.upper(strip_ws("customer_id")))
        .groupBy("normalized_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").cast("bigint").alias("records"),
            F.sort_array(F.collect_list("customer_id")).alias("forms"),
        )
        .where(F.col("variants") >= 2)
    )


def header_columns(header: str | Column = "header") -> Column:
    return F.split(header if isinstance(header, Column) else F.col(header), ",", -1)


def file_header_check(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per delivered file: required columns missing from its header (declared order),
    extra header names (header order), and whether it passes."""
    names = header_columns("header")
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.filter(wanted, lambda c: ~F.array_contains(names, c))
    extra = F.filter(names, lambda c: ~F.array_contains(wanted, c))
    return files.select(
        "file_name",
        (F.size(missing) == 0).alias("passed"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    )


def file_quality_scorecard(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per non-legacy delivered file: distinct records, and how many have a missing id,
    an unreadable number, or an unreadable churn flag; plus missing header columns."""
    bad_numeric = None
    for c in NUMERIC_COLUMNS:
        bad = (~is_missing(c)) & parse_number(c).isNull()
        bad_numeric = bad if bad_numeric is None else (bad_numeric | bad)
    bad_flag = (~is_missing("churn_flag")) & ~F.lower(strip_ws("churn_flag")).isin(FLAG_TEXTS)
    per_record = raw.groupBy("source_file", "record_id").agg(
        F.max(is_missing("customer_id").cast("int")).alias("null_id"),
        F.max(bad_numeric.cast("int")).alias("bad_numeric"),
        F.max(bad_flag.cast("int")).alias("bad_flag"),
    )
    per_file = per_record.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("null_id").alias("null_ids"),
        F.sum("bad_numeric").alias("bad_numeric"),
        F.sum("bad_flag").alias("bad_flag"),
    )
    checked = file_header_check(files).select("file_name", F.size("missing_columns").alias("missing_columns"))
    listed = files.where(F.col("feed") != "legacy").select("file_name", "feed")
    return (
        listed.join(per_file, "file_name", "left")
        .join(checked, "file_name", "left")
        .select(
            "file_name",
            "feed",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("records", "null_ids", "bad_numeric", "bad_flag")
            ],
            F.col("missing_columns").cast("int").alias("missing_columns"),
        )
    )


def senior_flag_quarantine(deduped: DataFrame) -> DataFrame:
    """Surviving records whose senior-citizen value cannot be read as a tinyint flag, with the reason."""
    problem = small_int_problem("senior_citizen")
    return deduped.select(
        "record_id", "customer_id", "senior_citizen", problem.alias("reason")
    ).where(F.col("reason").isNotNull())


def churn_by_feed(features: DataFrame, files: DataFrame) -> DataFrame:
    """Churn and revenue at risk by the feed that delivered each customer's surviving record.

    ``features`` must carry ``source_file``. The file list is joined by name;
    Spark broadcasts it only when its measured size is under the join
    threshold.
    """
    joined = features.join(files.select(F.col("file_name").alias("source_file"), "feed"), "source_file", "left")
    return joined.groupBy("feed").agg(
        F.count("customer_id").alias("customers"),
        F.sum("churn_flag").cast("bigint").alias("churned_customers"),
        round_half_even(F.avg("churn_flag"), 4).alias("churn_rate"),
        F.coalesce(exact_sum("monthly_revenue_at_risk"), F.lit(0.0)).alias("revenue_at_risk"),
    )
