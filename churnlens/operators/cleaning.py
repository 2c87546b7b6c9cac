"""Cleaning: missing tokens, keep-last dedup, parsing, imputation and clamping.

The stages run in a fixed order, because later statistics see earlier
results: dedup, then parsing, then medians over the parsed values, derived
totals from median-filled values, categorical fills, and finally percentile
bounds over the median-filled values.

All statistics come from one distributed *value histogram* of the
deduplicated rows: ``(column, value) -> count`` built with a partial
(map-side) aggregation. Medians, modes, fill counts, percentile bounds and
clamp counts are derived from that table, so the large input is scanned once
for statistics. The few numbers and texts found are constants in the plans
that clean the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from churnlens.functions import (
    null_if_missing,
    parse_number,
    parse_small_int,
    strip_ws,
)
from churnlens.sources.staging import stage
from churnlens.schema import (
    CLAMP_COLUMNS,
    CONSTANT_FILL_COLUMNS,
    MEDIAN_COLUMNS,
    MISSING_TOKENS,
    MODE_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
)

# Prefix of the broadcast statistics columns while they ride along with rows.
STAT = "_stat_"
UNKNOWN = "Unknown"
LOWER_Q = 0.01
UPPER_Q = 0.99


# --------------------------------------------------------------------------
# Row-level stages
# --------------------------------------------------------------------------


def missing_tokens(
    df: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Turn exact missing-value tokens into nulls in ``columns``; other text is kept byte for byte."""
    return df.withColumns({c: null_if_missing(c, list(tokens)) for c in columns if c in df.columns})


def dedup_keep_last(df: DataFrame, key: str = "customer_id", order: str = "record_id") -> DataFrame:
    """Keep the whole last row of each ``key`` in ``order``; all null keys form one group.

    The latest ``order`` value per key comes from a hash aggregation whose
    map-side partial step collapses each key to one row per task, so a key
    holding a third of all rows costs no more than any other. Rows are then
    kept by a semi-join on ``order`` itself, which is spread evenly however
    skewed the keys are. Rows sharing an ``order`` value are copies of one
    record; one of them is kept.

    Each task of the join looks its rows up in its share of the latest ``order``
    values, so only rows that are kept get sorted. It is never a broadcast join:
    Spark's guess of the size can be far too low for derived rows, and one process
    would then have to hold all ids.
    """
    latest = df.groupBy(key).agg(F.max(order).alias(order)).select(order)
    return df.join(latest.hint("shuffle_hash"), order, "left_semi").dropDuplicates([order])


def normalize_flag(df: DataFrame, column: str = "churn_flag") -> DataFrame:
    """Churn flag as tinyint: stripped, lower-cased ``yes``, ``1`` or ``true`` give 1; anything else 0."""
    flag = F.when(F.lower(strip_ws(column)).isin("yes", "1", "true"), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(column, flag.cast("tinyint"))


def coerce_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Parse each column to double; text that is not a plain finite number becomes null."""
    return df.withColumns({c: parse_number(c) for c in columns})


def strict_int_cast(df: DataFrame, column: str = "senior_citizen") -> DataFrame:
    """Parse ``column`` to tinyint; a missing or unreadable value fails the job when evaluated."""
    return df.withColumn(column, parse_small_int(column, column_name=column, strict=True))


def parse_types(df: DataFrame, strict: bool = True) -> DataFrame:
    """Apply flag normalisation, numeric coercion and the senior-citizen cast."""
    typed = coerce_numeric(normalize_flag(df))
    if strict:
        return strict_int_cast(typed)
    return typed.withColumn("senior_citizen", parse_small_int("senior_citizen", strict=False))


# --------------------------------------------------------------------------
# Statistics
# --------------------------------------------------------------------------


def statistics_inputs(columns: Sequence[str]) -> list[str]:
    """The columns whose statistics cleaning needs in order to return ``columns``."""
    wanted = set(columns)
    if "total_charges" in wanted:
        wanted |= {"tenure_months", "monthly_charges"}
    return [c for c in (*MEDIAN_COLUMNS, *MODE_COLUMNS) if c in wanted]


def value_histogram(typed: DataFrame, by: Sequence[str], columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """``(*by, name, num, txt, n)``: how often each value of ``columns`` occurs (per group).

    With ``weight`` a row counts as often as that column says, which may be
    negative for rows that leave.

    Numeric columns contribute their parsed numbers, mode columns their raw
    text. ``total_charges`` only counts as present (0.0) or not (null), which is
    all its fill count needs. Built with a map-side partial aggregation, so a
    hot value is combined before the shuffle.
    """
    def entry(name: str) -> Column:
        num = txt = F.lit(None)
        if name in MODE_COLUMNS:
            txt = F.col(name)
        elif name == "total_charges":
            num = F.when(F.col(name).isNotNull(), F.lit(0.0))
        else:
            num = F.col(name)
        return F.struct(F.lit(name).alias("name"), num.cast("double").alias("num"), txt.cast("string").alias("txt"))

    return (
        typed.select(*by, (F.col(weight) if weight else F.lit(1)).alias("n"), F.inline(F.array(*map(entry, columns))))
        .groupBy(*by, "name", "num", "txt")
        .agg(F.sum("n").alias("n"))
    )


def rank_histogram(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The non-null values with ``upto``, how many values of their column are not above them.

    ``slice`` numbers the ranges of values that ``hist`` was cut into. Running
    counts are taken within a slice and start from the sum of the slices
    before it, so no task holds all values of a column.
    """
    values = hist.where(F.col("num").isNotNull()).select(*keys, "slice", "num", "n")
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        values.groupBy(*keys, "slice")
        .agg(F.sum("n").alias("in_slice"))
        .select(*keys, "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("start"))
    )
    running = Window.partitionBy(*keys, "slice").orderBy("num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        values.withColumn("upto", F.sum("n").over(running))
        .join(starts, [*keys, "slice"])
        .withColumn("upto", F.col("start") + F.col("upto"))
        .drop("slice", "start")
    )


def quantile_from_ranks(p: float, count: str, filled: bool = False) -> Column:
    """Aggregate over ranked values giving the exact interpolated p-quantile.

    For the ``m`` values of a column sorted as v0..v(m-1) the quantile sits at
    ``h = p(m-1)`` and equals ``v[floor h] + (h - floor h) * (v[floor h + 1] - v[floor h])``.
    ``count`` names the column with ``m``. With ``filled`` the ``missing``
    values count as equal to ``median``, which moves the ranks from there on.
    """
    h = F.lit(float(p)) * (F.col(count) - F.lit(1))
    lo = F.floor(h)
    hi = F.least(lo + F.lit(1), F.col(count) - F.lit(1))

    def value_at(position: Column) -> Column:
        if not filled:
            return F.min(F.when(F.col("upto") > position, F.col("num")))
        upto = F.col("upto") + F.when(F.col("num") >= F.col("median"), F.col("missing")).otherwise(F.lit(0))
        fills_upto = F.max(F.when(F.col("num") <= F.col("median"), F.col("upto"))) + F.max("missing")
        return F.least(
            F.min(F.when(upto > position, F.col("num"))),
            F.when(fills_upto > F.max(position), F.max("median")),
        )

    return value_at(lo) + F.max(h - lo) * (value_at(hi) - value_at(lo))


def cleaning_statistics(
    typed: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    bounds: bool = True,
    counts: bool = True,
) -> DataFrame:
    """One row holding the statistics cleaning needs, over the deduplicated rows.

    Columns (all prefixed ``_stat_``): ``rows``; per median column
    ``<c>_missing`` and ``<c>_median``; ``total_charges_missing``; per mode
    column ``<c>_mode``; with ``bounds``, per clamped column ``<c>_lower`` and
    ``<c>_upper``, taken over median-filled values; with ``counts``,
    ``<c>_clamped`` as well. ``columns`` limits the work to some median and
    mode columns, as ``statistics_inputs`` names them.

    The rows are read once, into a histogram of distinct values that is cut
    into ranges of values and written to the shared folder. All statistics come
    from there, and no task holds more than some ranges of it. With ``by``,
    every statistic is taken per group of those columns and the result has one
    row per group.
    """
    columns = [*MEDIAN_COLUMNS, *MODE_COLUMNS, "total_charges"] if columns is None else list(columns)
    return histogram_statistics(value_histogram(typed, by, columns), by, columns, bounds, counts)


def histogram_statistics(
    values: DataFrame, by: Sequence[str], columns: Sequence[str], bounds: bool = True, counts: bool = True
) -> DataFrame:
    """The statistics of :func:`cleaning_statistics` from a histogram as :func:`value_histogram` gives it."""
    keys = [*by, "name"]
    medians = [c for c in columns if c in MEDIAN_COLUMNS]
    clamped = [c for c in columns if c in CLAMP_COLUMNS and bounds]
    hist = stage(
        values.repartitionByRange(*keys, "num", "txt").withColumn("slice", F.spark_partition_id()),
        "value_histogram",
    )
    facts = hist.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("num").isNull(), F.col("n")).otherwise(F.lit(0))).alias("missing"),
        F.min(F.when(F.col("txt").isNotNull(), F.struct((-F.col("n")).alias("less"), "txt")))["txt"].alias("mode"),
    ).withColumn("values", F.col("rows") - F.col("missing"))
    if medians:
        ranked = rank_histogram(hist.where(F.col("name").isin(medians)), keys)
        # one row per column and group
        found = ranked.join(F.broadcast(facts), keys).groupBy(*keys).agg(quantile_from_ranks(0.5, "values").alias("median"))
        facts = facts.join(F.broadcast(found), keys, "left")
    if clamped:
        ranked = ranked.where(F.col("name").isin(clamped))
        found = ranked.join(F.broadcast(facts), keys).groupBy(*keys).agg(
            quantile_from_ranks(LOWER_Q, "rows", filled=True).alias("lower"),
            quantile_from_ranks(UPPER_Q, "rows", filled=True).alias("upper"),
        )
        if counts:
            outside = (F.col("num") < F.col("lower")) | (F.col("num") > F.col("upper"))
            found = ranked.join(F.broadcast(found), keys).groupBy(*keys, "lower", "upper").agg(
                F.sum(F.when(outside, F.col("n")).otherwise(F.lit(0))).alias("clamped")
            )
        facts = facts.join(F.broadcast(found), keys, "left")

    def pick(column: str, fact: str, default: int | None = None) -> Column:
        value = F.max(F.when(F.col("name") == column, F.col(fact)))
        return F.coalesce(value, F.lit(default)).alias(f"{STAT}{column}_{fact}")

    aggs = [F.coalesce(F.max("rows"), F.lit(0)).alias(f"{STAT}rows")]
    aggs += [pick(c, "missing", 0) for c in columns if c not in MODE_COLUMNS]
    aggs += [pick(c, "median") for c in medians]
    aggs += [pick(c, fact) for c in clamped for fact in ("lower", "upper")]
    aggs += [pick(c, "clamped", 0) for c in clamped if counts]
    aggs += [pick(c, "mode") for c in columns if c in MODE_COLUMNS]
    return facts.groupBy(*by).agg(*aggs)


def needed_statistics(typed: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS, bounds: bool = True) -> Row:
    """What cleaning needs in order to return ``columns``, computed now; an empty row if it needs nothing."""
    inputs = statistics_inputs(columns)
    bounds = bounds and any(c in CLAMP_COLUMNS for c in columns)
    return cleaning_statistics(typed, columns=inputs, bounds=bounds, counts=False).first() if inputs else Row()


# --------------------------------------------------------------------------
# Applying the statistics
# --------------------------------------------------------------------------


def with_statistics(typed: DataFrame, stats: DataFrame | Row, by: Sequence[str] = ()) -> DataFrame:
    """Attach the statistics to every row: constants, or a broadcast of one row per group of ``by``.

    The size of that table is bounded by the number of groups, not by the data.
    """
    if isinstance(stats, DataFrame):
        return typed.join(F.broadcast(stats), list(by)) if by else typed.crossJoin(F.broadcast(stats))
    kinds = {"mode": "string", "median": "double", "lower": "double", "upper": "double"}
    found = {c: kinds.get(c.rsplit("_", 1)[1]) for c in (stats.asDict() if stats else ())}
    return typed.withColumns({c: F.lit(stats[c]).cast(kind) for c, kind in found.items() if kind})


def _median_filled(c: str) -> Column:
    return F.coalesce(F.col(c), F.col(f"{STAT}{c}_median"))


def imputation_columns(columns: Sequence[str] = REQUIRED_COLUMNS) -> dict[str, Column]:
    """Median fills, derived totals, mode and constant fills (then trimming) of ``columns``."""
    cols = {c: _median_filled(c) for c in MEDIAN_COLUMNS if c in columns}
    if "total_charges" in columns:
        derived = _median_filled("tenure_months") * _median_filled("monthly_charges")
        cols["total_charges"] = F.coalesce(F.col("total_charges"), derived)
    for c in MODE_COLUMNS:
        if c in columns:
            cols[c] = strip_ws(F.coalesce(F.col(c), F.col(f"{STAT}{c}_mode"), F.lit(UNKNOWN)))
    for c in CONSTANT_FILL_COLUMNS:
        if c in columns:
            cols[c] = strip_ws(F.coalesce(F.col(c), F.lit(UNKNOWN)))
    return cols


def clamp(c: Column, lower: Column, upper: Column) -> Column:
    """Clamp to ``[lower, upper]``; nulls stay null (``least``/``greatest`` would not keep them)."""
    return F.when(c < lower, lower).when(c > upper, upper).otherwise(c)


def drop_statistics(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(STAT)])


def impute(
    typed: DataFrame, stats: DataFrame | Row, by: Sequence[str] = (), columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """All fills of ``columns`` applied, nothing clamped yet."""
    return drop_statistics(with_statistics(typed, stats, by).withColumns(imputation_columns(columns)))


def clean_typed(
    typed: DataFrame, stats: DataFrame | Row, by: Sequence[str] = (), columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Fill ``columns`` and clamp charges and tenure to their 1st and 99th percentiles; no row is dropped."""
    cleaned = imputation_columns(columns)
    for c in CLAMP_COLUMNS:
        if c in columns:
            cleaned[c] = clamp(cleaned[c], F.col(f"{STAT}{c}_lower"), F.col(f"{STAT}{c}_upper"))
    return drop_statistics(with_statistics(typed, stats, by).withColumns(cleaned))


def clean_customers(
    raw: DataFrame,
    key: str = "customer_id",
    order: str = "record_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One cleaned, typed row per customer id, in the 20 required columns.

    missing tokens -> keep-last dedup -> flag, number and senior parsing ->
    median, derived, mode and constant fills -> percentile clamping.
    ``keep`` names extra input columns (such as ``record_id``) to carry along.
    Fails when a surviving senior-citizen value cannot be read.
    """
    deduped = dedup_keep_last(missing_tokens(raw), key=key, order=order)
    typed = parse_types(deduped.select(*REQUIRED_COLUMNS, *keep))
    return clean_typed(typed, needed_statistics(typed)).select(*REQUIRED_COLUMNS, *keep)
