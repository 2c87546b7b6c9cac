"""Periods in which customers kept the same contract and churn status.

Records are laid out by customer and time in slices, so a customer with very
many of them is spread over several tasks. What a slice must know of those
before it (last known contract, last churn flag, number of records) comes from
one row per slice and customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.cleaning import missing_tokens, normalize_flag
from churnlens.operators.features import canonical_contract
from churnlens.sources.staging import stage


def status_records(raw: DataFrame) -> DataFrame:
    """``customer_id``, ``extracted_at``, ``flag`` and ``label``, one row per customer and time.

    Of records extracted at the same time the one with the largest id counts.
    ``label`` is null where the contract is missing.
    """
    known = normalize_flag(missing_tokens(raw, ["customer_id", "churn_flag", "contract_type"])).where("customer_id IS NOT NULL")
    label = F.when(F.col("contract_type").isNotNull(), canonical_contract("contract_type")).alias("label")
    newest = known.groupBy("customer_id", "extracted_at").agg(F.max(F.struct("record_id", F.col("churn_flag").alias("flag"), label)).alias("newest"))
    return newest.select("customer_id", "extracted_at", "newest.flag", "newest.label")


def status_periods(raw: DataFrame) -> DataFrame:
    """One row per customer and unbroken run of records with the same contract label and churn flag.

    A missing contract repeats the customer's last known one. ``valid_to`` is
    the start of the customer's next period, null for the last, and ``records``
    counts the records of the run.
    """
    rows = stage(
        status_records(raw).repartitionByRange("customer_id", "extracted_at").withColumn("slice", F.spark_partition_id()),
        "status_records",
    )
    slices = Window.partitionBy("customer_id").orderBy("slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy("slice", "customer_id")
        .agg(
            F.count("*").alias("n"),
            F.max_by("flag", "extracted_at").alias("last_flag"),
            F.max_by("label", F.when(F.col("label").isNotNull(), F.col("extracted_at"))).alias("last_label"),
        )
        .select(
            "slice",
            "customer_id",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
            F.sum("n").over(Window.partitionBy("customer_id")).alias("n_all"),
            F.lag("last_flag").over(slices).alias("slice_flag"),
            F.last("last_label", ignorenulls=True).over(earlier).alias("slice_label"),
        )
    )
    within = Window.partitionBy("slice", "customer_id").orderBy("extracted_at")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    states = (
        rows.withColumns(
            {
                "place": F.row_number().over(within),
                "known": F.last("label", ignorenulls=True).over(so_far),
                "known_before": F.last("label", ignorenulls=True).over(before),
                "flag_before": F.lag("flag").over(within),
            }
        )
        .join(carried, ["slice", "customer_id"])
        .withColumns(
            {
                "place": F.col("n_before") + F.col("place"),
                "contract_type": F.coalesce("known", "slice_label"),
                "contract_before": F.coalesce("known_before", "slice_label"),
                "flag_before": F.coalesce("flag_before", "slice_flag"),
            }
        )
    )
    changed = ~F.col("flag").eqNullSafe(F.col("flag_before")) | ~F.col("contract_type").eqNullSafe(F.col("contract_before"))
    starts = stage(
        states.where((F.col("place") == 1) | changed).select("slice", "customer_id", "extracted_at", "place", "contract_type", "flag", "n_all"),
        "status_starts",
    )
    start = F.struct("extracted_at", "place")
    later = slices.rowsBetween(1, Window.unboundedFollowing)
    following = starts.groupBy("slice", "customer_id").agg(F.min(start).alias("first"))
    following = following.select("slice", "customer_id", F.min("first").over(later).alias("next_slice"))
    following_start = F.coalesce(F.lead(start).over(within), F.col("next_slice"))
    return (
        starts.join(following, ["slice", "customer_id"])
        .withColumn("next", following_start)
        .select(
            "customer_id",
            F.col("extracted_at").alias("valid_from"),
            F.col("next.extracted_at").alias("valid_to"),
            "contract_type",
            F.col("flag").alias("churn_flag"),
            (F.coalesce("next.place", F.col("n_all") + 1) - F.col("place")).alias("records"),
        )
    )
