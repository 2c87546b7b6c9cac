"""Draw the documents whose words are most like those of a target collection.

Features are hashed to a fixed number of buckets. A bucket's gain says how much
more often the target has it than the corpus; a document's weight is the sum
of the gains of its features, and seeded Gumbel noise turns the highest scores
into a weighted draw without replacement.

The lowest score that is still drawn is found by selection, not by sorting:
each pass takes the median of the scores left in every partition, splits at
the median of those weighted by how many scores each stands for, and so drops
a fixed share of them. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import LOWER_ALNUM, small, words
from churnlens.operators.detail import rank_by
from churnlens.sources.staging import stage
from churnlens.sources.tables import read_table

#: Sorts after every id; stands for a null one.
_LAST = (1 << 63) - 1

Key = tuple[int, int]


class FeatureBuckets(dict):
    """The bucket of each feature: its CRC-32 modulo ``buckets``, kept for the words seen last."""

    def __init__(self, buckets: int, kept: int = 500_000):
        super().__init__()
        self.buckets, self.kept = buckets, kept

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.kept:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.buckets
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of all its runs of 1 to ``longest`` words."""
        tokens = words(text, LOWER_ALNUM)
        runs = [tokens] + [[b" ".join(tokens[i : i + n]) for i in range(len(tokens) - n + 1)] for n in range(2, longest + 1)]
        return len(tokens), np.fromiter((self[run] for part in runs for run in part), np.int64, sum(map(len, runs)))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in small(batches):
            for text in batch.column("text").to_pylist():
                total += np.bincount(of.of(text, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n  # at most one row per bucket
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the target over that in the corpus, floored."""
    size, everything, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (everything + size) / ((s + 1.0) * (wanted + size))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def seeded_noise(id_col: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id; a null id counts as empty text."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _middle(score: np.ndarray, ids: np.ndarray) -> Key | tuple[None, None]:
    """The median of keys in the order of score, then id, without sorting them."""
    if not len(score):
        return None, None
    half = len(score) // 2
    middle = int(np.partition(score, half)[half])
    before = int((score < middle).sum())
    return middle, int(np.partition(ids[score == middle], half - before)[half - before])


def _order(score: np.ndarray, ids: np.ndarray, key: Key) -> np.ndarray:
    """-1, 0 or 1 for keys before, equal to or after ``key``."""
    first = (score > key[0]).astype(np.int8) - (score < key[0])
    return np.where(first, first, (ids > key[1]).astype(np.int8) - (ids < key[1]))


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The key at which half of all sizes is reached."""
    left = sum(size for _, size in medians) / 2
    for key, size in sorted(medians):
        left -= size
        if left <= 0:
            break
    return key


def cutoff_key(keys: DataFrame, wanted: int) -> Key:
    """The ``wanted``-th smallest of the keys ``(a, b)``, both long and not null.

    Each pass sends two medians and three sizes per partition to the driver:
    those of the keys on either side of the last split, so it can go on with
    the side that has the cutoff. Passes grow with the logarithm of the keys.
    """
    low, high = (-_LAST - 1, -_LAST - 1), (_LAST, _LAST)
    split = high
    names = ["before", "a1", "b1", "same", "after", "a2", "b2"]
    while True:

        def measure(batches: Iterator[pa.RecordBatch], low=low, high=high, split=split) -> Iterator[pa.RecordBatch]:
            parts = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
            if not parts:
                return
            a, b = (np.concatenate(column) for column in zip(*parts))
            left = (_order(a, b, low) > 0) & (_order(a, b, high) < 0)
            a, b = a[left], b[left]
            side = _order(a, b, split)
            before, after = side < 0, side > 0
            row = [int(before.sum()), *_middle(a[before], b[before]), int((side == 0).sum()), int(after.sum()), *_middle(a[after], b[after])]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], names)

        near = keys.where(F.col("a").between(low[0], high[0]))
        found = near.mapInArrow(measure, ", ".join(f"{name} long" for name in names)).collect()
        before, same = sum(r.before for r in found), sum(r.same for r in found)
        if wanted <= before:
            high, medians = split, [((r.a1, r.b1), r.before) for r in found if r.before]
        elif wanted <= before + same:
            return split
        else:
            wanted -= before + same
            low, medians = split, [((r.a2, r.b2), r.after) for r in found if r.after]
        split = weighted_median(medians)


def sample_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[Column] = (),
) -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score``, ``rank`` and the ``carry`` columns.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred (rounded down) are drawn, the highest scores first; equal scores
    go by id, then by features. ``rank`` counts from 1 and is null for all
    that aren't drawn. ``target`` has its texts in ``text_col`` too.

    Ids are whole numbers. A null text has no features and weight 0. Rows
    that repeat an id are documents of their own with the same noise, null ids
    come last among equal scores, and an empty table or target is no error:
    with an empty target, rare buckets are preferred.
    """
    corpus, wanted = (bucket_counts(df.select(F.col(text_col).alias("text")), buckets, longest) for df in (docs, target))
    gains = bucket_gains(corpus, wanted)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct(F.lit(0), *carry).alias("carry"), F.col(text_col).alias("text"))
    shape = rows.select("id", "carry", *[F.lit(0).cast("long").alias(name) for name in ("n_words", "n_features", "weight")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = FeatureBuckets(buckets)
        for batch in small(batches):
            found = [of.of(text, longest) for text in batch.column("text").to_pylist()]
            columns = [[n for n, _ in found], [len(b) for _, b in found], [int(gains[b].sum()) for _, b in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("carry"), *[pa.array(column, pa.int64()) for column in columns]],
                ["id", "carry", "n_words", "n_features", "weight"],
            )

    scored = stage(
        rows.mapInArrow(weigh, shape.schema).withColumn("score", F.col("weight") + seeded_noise(F.col("id"), seed)),
        "target_sampling_scores",
    )
    able = F.col("n_words") >= least_words
    draws = scored.where(able).count() * percent // 100
    keys = scored.where(able).select((-F.col("score")).alias("a"), F.coalesce("id", F.lit(_LAST)).alias("b"))
    a, b = cutoff_key(keys, draws) if draws else (-_LAST, 0)
    key = F.coalesce("id", F.lit(_LAST))
    chosen = able & ((-F.col("score") < a) | ((-F.col("score") == a) & (key <= b)))
    ranked = rank_by(scored.where(chosen), [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features").asc()])
    rank = F.when(F.col("_rank") < draws, F.col("_rank") + 1)
    out = ranked.withColumn("rank", rank).drop("_rank").unionByName(scored.where(~chosen).withColumn("rank", F.lit(None).cast("long")))
    names = scored.schema["carry"].dataType.names[1:]
    return out.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank", *[F.col("carry")[n].alias(n) for n in names])


def document_target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place in a draw of a tenth of them."""
    return sample_like_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
