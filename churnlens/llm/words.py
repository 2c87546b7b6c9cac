"""Words of texts as the corpus operators read them, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

#: ASCII upper case to lower case; all else stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: The same, with every ASCII byte that is neither a letter nor a digit as a space.
LOWER_ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

#: Odd multiplier and mixing constants of a 64-bit finaliser with good avalanche.
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started in this block send at most ``rows`` rows at a time to Python, which bounds the memory of long texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, so a task holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def words(text: str | None, table: bytes = LOWER) -> list[bytes]:
    """UTF-8 words between ASCII white space after mapping bytes by ``table``; none for null."""
    return text.encode("utf-8", "replace").translate(table).split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all 64-bit integers, one to one."""
    values = values ^ (values >> np.uint64(33))
    values = values * _MIX[0]
    values = values ^ (values >> np.uint64(33))
    values = values * _MIX[1]
    return values ^ (values >> np.uint64(33))


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    if not tokens:
        return np.zeros(0, np.uint64)
    codes, distinct = pd.factorize(np.array(tokens, dtype=object))
    return pd.util.hash_array(distinct.astype(object), categorize=False)[codes]


def shingle_hashes(tokens: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, in order.

    A text with fewer words, but not none, is one run.
    """
    hashes = word_hashes(tokens)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = np.full(len(hashes) - width + 1, np.uint64(width))
    for k in range(width):
        out = mix(out + hashes[k : k + len(out)])
    return out
