"""High-risk drill-down: threshold filter, exact global top-k, fixed projection.

Spark's ``orderBy().limit(k)`` plans ``TakeOrderedAndProject``: every map
task sends its local top k to a single task, so that task receives
``partitions x k`` rows. With at most 101 distinct risk scores, ties at the
cut are the rule, not the exception, and at cluster scale that single task
would receive tens of millions of rows. Instead:

1. a histogram of the (bounded) scores gives the lowest score that can
   still make the cut, so rows below it are dropped before any shuffle;
2. the survivors are range-partitioned on the sort order, sorted within
   partitions, and given a global rank from per-partition counts. Only
   ``partitions`` small counts are combined, never rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schema import DETAIL_COLUMNS
from churnlens.sources.staging import stage

DETAIL_SCORE = 50
DEFAULT_TOP_N = 10_000
_POSITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def high_risk_filter(features: DataFrame, threshold: int = DETAIL_SCORE) -> DataFrame:
    """Customers scoring at least ``threshold``, churned or not; no order and no cap."""
    return features.where(F.col("churn_risk_score") >= threshold)


def detail_projection(features: DataFrame, columns: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
    """The fifteen drill-down columns in their fixed order."""
    return features.select(*columns)


def score_cutoff(df: DataFrame, top_n: int, score: str) -> DataFrame:
    """One row ``_cutoff``: the highest score whose rows at or above it number at least ``top_n``.

    Null when the whole input has fewer than ``top_n`` rows. Only meant for
    scores with a small, bounded set of values (the risk score is an integer
    clamped to 0..100), since the histogram is ordered in one task.
    """
    hist = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        hist.withColumn("_at_or_above", F.sum("_n").over(running))
        .where(F.col("_at_or_above") >= F.lit(top_n))
        .agg(F.max(score).alias("_cutoff"))
    )


def sketch_cutoff(df: DataFrame, top_n: int, score: str, accuracy: int = 10_000) -> DataFrame:
    """One row ``_cutoff``, at or above which at least ``top_n`` rows score, for any number of distinct scores.

    One sketch gives the scores that a half, a quarter, an eighth and so on of
    all rows reach. The highest is taken that leaves ``top_n`` rows even if its
    rank is off by twice the sketch's error. Null when half the rows are too few.
    """
    shares = [0.5**k for k in range(1, 14)]
    reached = df.agg(F.count(score).alias("n"), F.percentile_approx(score, [1 - share for share in shares], accuracy).alias("q"))
    safe = [F.when(F.col("n") * (share - 2 / accuracy) >= top_n, F.get("q", F.lit(i))) for i, share in enumerate(shares)]
    return reached.select(F.greatest(*safe).alias("_cutoff"))


def rank_by(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based) in the global ``order``, without moving all rows to one task.

    Rows are range-partitioned and sorted by ``order``; each row's rank is its
    position within its partition plus the row count of all earlier
    partitions. The partitioned rows are written once to the shared folder,
    so the counts and the rows come from the same partitioning (two separate
    range shuffles could sample different bounds).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stage(
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS),
        ),
        "ranked_candidates",
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("_rank", F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def top_k(
    df: DataFrame,
    top_n: int,
    score: str = "churn_risk_score",
    key: str = "customer_id",
    bounded_score: bool = True,
) -> DataFrame:
    """The first ``top_n`` rows by ``score`` descending, then ``key`` ascending with nulls last.

    Exact, including cuts through ties. Returned rows are ordered. Rows that
    cannot make the cut are dropped first, by a histogram of the scores if there
    are few distinct ones (``bounded_score``), else by a quantile sketch.
    """
    if top_n <= 0:
        return df.limit(0)
    order = [F.col(score).desc(), F.col(key).asc_nulls_last()]
    cutoff = (score_cutoff if bounded_score else sketch_cutoff)(df, top_n, score)
    candidates = (
        df.crossJoin(F.broadcast(cutoff))
        .where(F.col("_cutoff").isNull() | (F.col(score) >= F.col("_cutoff")))
        .drop("_cutoff")
    )
    ranked = rank_by(candidates, order)
    # At most top_n rows remain: one sorted partition, without a sampling pass.
    chosen = ranked.where(F.col("_rank") < F.lit(top_n))
    return chosen.repartition(1).sortWithinPartitions("_rank").drop("_rank")


def top_k_risk(eligible: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top ``top_n`` eligible customers by risk score, ties broken by customer id."""
    return top_k(eligible.select("customer_id", "churn_risk_score"), top_n)


def high_risk_detail(
    features: DataFrame,
    top_n: int = DEFAULT_TOP_N,
    threshold: int = DETAIL_SCORE,
) -> DataFrame:
    """Customers scoring at least ``threshold``, the ``top_n`` highest, in fifteen columns."""
    eligible = detail_projection(high_risk_filter(features, threshold))
    return top_k(eligible, top_n)
