"""Segment measures for the BI extract and the dashboard views built on them.

Every view here is a grouped aggregation with a map-side partial aggregate,
so the shuffle carries one row per group per map task, however skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import exact_avg, exact_parts, exact_sum, round_half_even
from churnlens.schema import SEGMENT_KEYS

HIGH_RISK_SCORE = 60
DETAIL_SCORE = 50

# Rounded segment averages and their decimal digits.
ROUNDING = {
    "churn_rate": 4,
    "avg_tenure_months": 1,
    "avg_monthly_charges": 2,
    "avg_clv": 2,
    "avg_churn_risk_score": 1,
    "avg_engagement_score": 2,
}


def count_at_least(column: str, threshold: int) -> Column:
    """Rows whose ``column`` is at least ``threshold``; 0 when none."""
    return F.count_if(F.col(column) >= threshold)


def total_or_zero(column: str) -> Column:
    """Exact sum of a double column, 0.0 rather than null when every value is null."""
    return F.coalesce(exact_sum(column), F.lit(0.0))


def segment_measures(high_risk_score: int = HIGH_RISK_SCORE) -> list[Column]:
    """The eleven segment measures, in output order, before rounding.

    ``total_customers`` counts non-null ids while the rates and averages run
    over every row, the null-id row included.
    """
    return [
        F.count("customer_id").alias("total_customers"),
        F.sum("churn_flag").cast("bigint").alias("churned_customers"),
        F.avg("churn_flag").alias("churn_rate"),
        exact_avg("tenure_months").alias("avg_tenure_months"),
        exact_avg("monthly_charges").alias("avg_monthly_charges"),
        total_or_zero("monthly_charges").alias("total_monthly_revenue"),
        total_or_zero("monthly_revenue_at_risk").alias("revenue_at_risk"),
        exact_avg("projected_clv").alias("avg_clv"),
        F.avg("churn_risk_score").alias("avg_churn_risk_score"),
        F.avg("engagement_score").alias("avg_engagement_score"),
        count_at_least("churn_risk_score", high_risk_score).alias("high_risk_customers"),
    ]


#: Measures that are summed exactly, and those that are whole numbers.
EXACT_MEASURES = ("tenure_months", "monthly_charges", "monthly_revenue_at_risk", "projected_clv")
WHOLE_MEASURES = ("churn_flag", "churn_risk_score", "engagement_score")


def measure_parts(high_risk_score: int = HIGH_RISK_SCORE) -> list[Column]:
    """Counts and exact sums that the segment measures can be put together from, group by group."""
    parts = [F.count("*").alias("rows"), F.count("customer_id").alias("ids"), count_at_least("churn_risk_score", high_risk_score).alias("high_risk")]
    parts += [F.sum(c).alias(c) for c in WHOLE_MEASURES]
    for c in EXACT_MEASURES:
        rest, large = exact_parts(c)
        parts += [F.sum(rest).alias(f"{c}_rest"), F.sum(large).alias(f"{c}_large"), F.count(c).alias(f"{c}_n")]
    return parts


def joined_measures() -> list[Column]:
    """The eleven segment measures, not yet rounded, as aggregates over :func:`measure_parts`."""
    whole = {c: F.sum(c) for c in WHOLE_MEASURES}
    total = {c: F.sum(f"{c}_rest").cast("double") + F.sum(f"{c}_large") for c in EXACT_MEASURES}
    mean = {c: F.when(F.sum(f"{c}_n") > 0, total[c] / F.sum(f"{c}_n")) for c in EXACT_MEASURES}
    return [
        F.sum("ids").alias("total_customers"),
        whole["churn_flag"].alias("churned_customers"),
        (whole["churn_flag"] / F.sum("rows")).alias("churn_rate"),
        mean["tenure_months"].alias("avg_tenure_months"),
        mean["monthly_charges"].alias("avg_monthly_charges"),
        F.coalesce(total["monthly_charges"], F.lit(0.0)).alias("total_monthly_revenue"),
        F.coalesce(total["monthly_revenue_at_risk"], F.lit(0.0)).alias("revenue_at_risk"),
        mean["projected_clv"].alias("avg_clv"),
        (whole["churn_risk_score"] / F.sum("rows")).alias("avg_churn_risk_score"),
        (whole["engagement_score"] / F.sum("rows")).alias("avg_engagement_score"),
        F.sum("high_risk").alias("high_risk_customers"),
    ]


def segment_aggregate(
    features: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    high_risk_score: int = HIGH_RISK_SCORE,
) -> DataFrame:
    """One row per observed key combination with the eleven unrounded measures."""
    return features.groupBy(*keys).agg(*segment_measures(high_risk_score))


def high_risk_count(
    features: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    high_risk_score: int = HIGH_RISK_SCORE,
) -> DataFrame:
    """Per segment, rows whose risk score is at least ``high_risk_score``."""
    return features.groupBy(*keys).agg(count_at_least("churn_risk_score", high_risk_score).alias("high_risk_customers"))


def round_measures(aggregated: DataFrame, rounding: dict[str, int] = ROUNDING) -> DataFrame:
    """Round the averages half to even on the scaled binary value; nulls stay null."""
    return aggregated.withColumns({c: round_half_even(c, d) for c, d in rounding.items() if c in aggregated.columns})


def segment_extract(features: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """The BI extract: rounded segment measures, sorted by the keys."""
    return round_measures(segment_aggregate(features, keys)).orderBy(*keys)


def churn_rate_by_tenure(features: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate per tenure band, sorted by band text."""
    return (
        features.groupBy("tenure_group")
        .agg(
            F.count("customer_id").alias("total_customers"),
            F.sum("churn_flag").cast("bigint").alias("churned_customers"),
            round_half_even(F.avg("churn_flag"), 4).alias("churn_rate"),
        )
        .orderBy("tenure_group")
    )


def risk_heatmap(features: DataFrame, high_risk_score: int = HIGH_RISK_SCORE) -> DataFrame:
    """Average score, churn rate and size of each tenure band x charge band cell."""
    return features.groupBy("tenure_group", "monthly_charges_group").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg("churn_risk_score"), 1).alias("avg_churn_risk_score"),
        round_half_even(F.avg("churn_flag"), 4).alias("churn_rate"),
        count_at_least("churn_risk_score", high_risk_score).alias("high_risk_customers"),
    )


def segment_rollup(
    features: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    high_risk_score: int = HIGH_RISK_SCORE,
) -> DataFrame:
    """Totals at every level of the key hierarchy, from the grand total to full segments.

    ``rollup`` expands each row once per level inside the partial aggregate,
    so there is still one shuffle. ``level`` is the number of leading keys
    that are grouped, from the grouping id.
    """
    n = len(keys)
    gid = F.grouping_id(*keys)
    level = F.lit(0)
    for i in range(n):
        level = level + F.when(gid.bitwiseAND(F.lit(1 << (n - 1 - i))) == 0, F.lit(1)).otherwise(F.lit(0))
    return (
        features.rollup(*keys)
        .agg(
            level.cast("int").alias("level"),
            F.count("customer_id").alias("total_customers"),
            F.sum("churn_flag").cast("bigint").alias("churned_customers"),
            round_half_even(F.avg("churn_flag"), 4).alias("churn_rate"),
            total_or_zero("monthly_charges").alias("total_monthly_revenue"),
            total_or_zero("monthly_revenue_at_risk").alias("revenue_at_risk"),
            count_at_least("churn_risk_score", high_risk_score).alias("high_risk_customers"),
        )
        .select(
            "level",
            *keys,
            "total_customers",
            "churned_customers",
            "churn_rate",
            "total_monthly_revenue",
            "revenue_at_risk",
            "high_risk_customers",
        )
    )


def dashboard_kpis(
    features: DataFrame,
    high_risk_score: int = HIGH_RISK_SCORE,
    detail_score: int = DETAIL_SCORE,
) -> DataFrame:
    """Headline figures in one row."""
    return features.agg(
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("churn_flag"), F.lit(0)).cast("bigint").alias("churned_customers"),
        round_half_even(F.avg("churn_flag"), 4).alias("churn_rate"),
        total_or_zero("monthly_charges").alias("total_monthly_revenue"),
        total_or_zero("monthly_revenue_at_risk").alias("revenue_at_risk"),
        round_half_even(exact_avg("projected_clv"), 2).alias("avg_clv"),
        count_at_least("churn_risk_score", high_risk_score).alias("high_risk_customers"),
        count_at_least("churn_risk_score", detail_score).alias("detail_eligible"),
    )


def segment_changes(previous: DataFrame, current: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Segments of two extracts side by side: ``new``, ``gone`` or ``kept``, with their main measures in both.

    Keys are compared exactly, nulls equal each other, and a measure is null
    where an extract lacks the segment.
    """
    measures = ("total_customers", "churn_rate", "revenue_at_risk")
    both = previous.withColumn("_now", F.lit(False)).unionByName(current.withColumn("_now", F.lit(True)))
    status = F.when(F.every("_now"), "new").when(F.bool_or("_now"), "kept").otherwise("gone")
    values = [
        F.max(F.when(F.col("_now") == now, F.col(measure))).alias(f"{name}_{measure}")
        for measure in measures
        for name, now in (("previous", False), ("current", True))
    ]
    return both.groupBy(*keys).agg(status.alias("status"), *values)
