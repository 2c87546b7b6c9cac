"""Sums and means of measures, by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlens.functions import exact_avg, exact_sum


def totals(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    return tuple(df.agg(exact_sum("v"), exact_avg("v")).first())


def test_values_of_any_size_add_up(spark):
    assert totals(spark, [1e30] * 4 + [0.1, None]) == (4e30, 4e30 / 5)
    assert totals(spark, [1e300, -1e300, 2.5]) == (2.5, 2.5 / 3)
    assert totals(spark, [2.0**40, 0.25, -(2.0**41)]) == (0.25 - 2.0**40, (0.25 - 2.0**40) / 3)


def test_ordinary_sums_are_exact_in_any_order(spark):
    assert totals(spark, [0.1] * 10) == (1.0, 0.1)
    assert totals(spark, [70.35, 19.99, -0.34]) == (90.0, 30.0)


def test_nothing_to_add(spark):
    assert totals(spark, [None, None]) == (None, None)
    assert spark.range(0).select(F.col("id").cast("double").alias("v")).agg(exact_sum("v")).first()[0] is None
