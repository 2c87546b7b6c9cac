"""Opt-in approximate statistics for inputs where exact ones cost too much.

Exact medians and percentiles gather each column's distinct values; for a
continuous column at very large scale that set can be huge. These variants
use ``percentile_approx`` instead (rank error about ``1 / accuracy``), which
combines partial results from every task in fixed memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.cleaning import LOWER_Q, UPPER_Q
from churnlens.schema import CLAMP_COLUMNS, MEDIAN_COLUMNS

# 1 / ACCURACY is the rank error of percentile_approx: 0.0001 here.
ACCURACY = 10_000


def approx_medians(typed: DataFrame, columns=MEDIAN_COLUMNS, accuracy: int = ACCURACY) -> DataFrame:
    """Per column: an approximate median of its non-null values and how many values are null."""
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(c, 0.5, accuracy).alias(f"{c}__median"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__filled"))
    wide = typed.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__median").cast("double").alias("median"),
            F.col(f"{c}__filled").alias("filled"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*entries)))


def approx_clamp_bounds(imputed: DataFrame, columns=CLAMP_COLUMNS, accuracy: int = ACCURACY) -> DataFrame:
    """Per column: approximate 1st and 99th percentiles, and how many values fall strictly outside them.

    The bounds come from one sketch pass; the clamp count is exact for the
    returned bounds and needs a second pass with the bounds broadcast.
    """
    bounds = imputed.agg(
        *[F.percentile_approx(c, [LOWER_Q, UPPER_Q], accuracy).alias(f"{c}__q") for c in columns]
    )
    counted = imputed.crossJoin(F.broadcast(bounds)).agg(
        *[
            F.count_if((F.col(c) < F.col(f"{c}__q")[0]) | (F.col(c) > F.col(f"{c}__q")[1])).alias(f"{c}__n")
            for c in columns
        ],
        *[F.first(f"{c}__q").alias(f"{c}__q") for c in columns],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__q")[0].cast("double").alias("lower"),
            F.col(f"{c}__q")[1].cast("double").alias("upper"),
            F.col(f"{c}__n").alias("rows_clamped"),
        )
        for c in columns
    ]
    return counted.select(F.inline(F.array(*entries)))


def approx_charge_quantiles(features: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per tenure band: customers and approximate quartiles of monthly charges."""
    return (
        features.groupBy("tenure_group")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.percentile_approx("monthly_charges", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "tenure_group",
            "customers",
            F.col("_q")[0].cast("double").alias("p25"),
            F.col("_q")[1].cast("double").alias("p50"),
            F.col("_q")[2].cast("double").alias("p75"),
        )
    )
