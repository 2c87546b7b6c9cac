"""The segment extract as it stood at the end of each load month, in one distributed plan.

For every month with loads, the extract is that of the rows loaded before the
first instant of the next month (``as_of``), with the statistics of those rows.
Customers are not copied to every month. A record is kept once, with the month
it became its customer's latest and the month it was replaced:

1. a histogram of values adds a record when it comes and takes it away when it
   goes; its running totals give the medians, modes and percentiles of each
   month;
2. most records have no value to fill or clamp in any month, so their features
   never change: they are summed up by segment and span of months;
3. only the others are looked at month by month.

Records whose senior-citizen value cannot be read are set aside per month
instead of failing the job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import small_int_problem
from churnlens.functions.time import utc_midnight, utc_month
from churnlens.operators import cleaning as cl
from churnlens.operators import features as ft
from churnlens.operators import segments as sg
from churnlens.plans.batch import raw_snapshots
from churnlens.schema import CLAMP_COLUMNS, MEDIAN_COLUMNS, MODE_COLUMNS, REQUIRED_COLUMNS, SEGMENT_KEYS
from churnlens.sources.staging import stage


def latest_spans(raw: DataFrame) -> DataFrame:
    """Every record that was its customer's latest at a month end, with ``since`` and ``until``.

    Both are months: the first at whose end the record was the latest, and the
    first at whose end it no longer was, null for the current one. Records are
    combined by customer and month first, so a customer with very many of them
    has as many rows as there are months.
    """
    keyed = cl.missing_tokens(raw, ["customer_id"])
    by_month = Window.partitionBy("customer_id").orderBy("since")
    spans = (
        keyed.groupBy("customer_id", utc_month("loaded_at").alias("since"))
        .agg(F.max("record_id").alias("record_id"))
        .withColumn("before", F.max("record_id").over(by_month.rowsBetween(Window.unboundedPreceding, -1)))
        .where("before IS NULL OR record_id > before")
        .withColumn("until", F.lead("since").over(by_month))
    )
    records = cl.missing_tokens(keyed.dropDuplicates(["record_id"]))
    return spans.select("record_id", "since", "until").join(records, "record_id")


class CustomerHistory:
    """Latest records over time, and the cleaning statistics of each month end."""

    def __init__(self, raw: DataFrame):
        months = raw.select(utc_month("loaded_at").alias("month")).distinct()
        #: One row per month with loads.
        self.months = months.withColumn("as_of", utc_midnight(F.add_months("month", 1)))
        parsed = cl.coerce_numeric(cl.normalize_flag(latest_spans(raw).select("since", "until", *REQUIRED_COLUMNS)))
        self.spans = stage(cl.strict_int_cast(parsed.where(small_int_problem("senior_citizen").isNull())), "history_spans")

    @cached_property
    def statistics(self) -> DataFrame:
        """Cleaning statistics by ``as_of``."""
        moves = F.array(*[F.struct(F.col(c).alias("month"), F.lit(n).alias("moved")) for c, n in (("since", 1), ("until", -1))])
        columns = [*MEDIAN_COLUMNS, *MODE_COLUMNS]
        moved = self.spans.select(F.inline(moves), *columns).where("month IS NOT NULL")
        changes = cl.value_histogram(moved, ["month"], columns, weight="moved").withColumnRenamed("month", "changed")
        # distinct values are carried to later months, not records
        totals = (
            changes.join(F.broadcast(self.months), F.col("changed") <= F.col("month"))
            .groupBy("as_of", "name", "num", "txt")
            .agg(F.sum("n").alias("n"))
            .where("n > 0")
        )
        return stage(cl.histogram_statistics(totals, ["as_of"], columns, counts=False), "history_statistics")

    def _steady(self) -> Column:
        """Whether a record needs no fill and no clamping in any month."""
        bounds = [f(f"{cl.STAT}{c}_{name}") for c in CLAMP_COLUMNS for f, name in ((F.max, "lower"), (F.min, "upper"))]
        found = self.statistics.agg(*bounds).first()
        steady = F.lit(True)
        for c in (*MEDIAN_COLUMNS, *MODE_COLUMNS):
            steady &= F.col(c).isNotNull()
        for i, c in enumerate(CLAMP_COLUMNS):
            steady &= F.col(c).between(found[2 * i], found[2 * i + 1])
        return F.coalesce(steady, F.lit(False))

    def _at_month_ends(self, spans: DataFrame) -> DataFrame:
        """Rows of ``spans`` once for each month end they cover."""
        covers = (F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
        return spans.join(F.broadcast(self.months), covers).drop("since", "until", "month")

    def _features(self, rows: DataFrame) -> DataFrame:
        """Customer features of rows with ``as_of``, by the statistics of that month end."""
        return ft.customer_features(cl.clean_typed(rows, self.statistics, by=["as_of"]))

    def features_of(self, wanted: DataFrame) -> DataFrame:
        """Features of the wanted customers (``as_of``, ``customer_id``) as of then, if they had a record."""
        wanted = wanted.join(F.broadcast(self.months), "as_of")
        covers = (F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
        rows = self.spans.join(wanted, "customer_id").where(covers)
        return self._features(rows.drop("since", "until", "month"))

    def segments(self) -> DataFrame:
        """The segment extract at every month end."""
        steady = self._steady()
        newest = self.statistics.orderBy(F.col("as_of").desc()).first()
        same = ft.customer_features(cl.clean_typed(self.spans.where(steady), newest))
        same = same.groupBy("since", "until", *SEGMENT_KEYS).agg(*sg.measure_parts())
        varying = self._features(self._at_month_ends(self.spans.where(~steady)))
        varying = varying.groupBy("as_of", *SEGMENT_KEYS).agg(*sg.measure_parts())
        keys = ["as_of", *SEGMENT_KEYS]
        parts = self._at_month_ends(same).unionByName(varying)
        return sg.round_measures(parts.groupBy(*keys).agg(*sg.joined_measures())).orderBy(*keys)


def segment_extract_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The BI segment extract at the end of every load month."""
    return CustomerHistory(raw_snapshots(spark, sf_dir)).segments()
