"""Find benchmark passages in documents by a prefix-filtered join.

Every run of ``window`` words of an item is looked for. The words of the
benchmark are ordered by how often the whole corpus has them. A document can
only contain a window if it has the window's rarest word, so that word is all
that is joined on; the word's position gives the place where the window would
have to start, bounds on both ends drop places outside the document, and the
words there are compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import LOWER_ALNUM, small, words
from churnlens.sources.tables import read_table

#: Words of benchmark items that one pass over the documents looks for.
BLOCK_WORDS = 2_000_000

Windows = dict[tuple[bytes, ...], set[str]]


def item_windows(items: Iterator[tuple[str | None, str | None]], window: int, block_words: int) -> Iterator[Windows]:
    """Windows with the items that have them, in blocks of bounded size.

    An item with fewer words than a window, but not none, is one window.
    Without any words there is one empty block.
    """
    found: Windows = defaultdict(set)
    size, blocks = 0, 0
    for item_id, text in items:
        tokens = words(text, LOWER_ALNUM)
        for start in range(max(1, len(tokens) - window + 1) if tokens else 0):
            found[tuple(tokens[start : start + window])].add(item_id or "")
        size += len(tokens)
        if size >= block_words:
            yield found
            found, size, blocks = defaultdict(set), 0, blocks + 1
    if found or not blocks:
        yield found


def word_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> Counter:
    """How often the whole texts of ``docs`` have each word of ``vocabulary``."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = wanted.value, Counter()
        for batch in small(batches):
            for text in batch.column("text").to_pylist():
                found.update(filter(known.__contains__, words(text, LOWER_ALNUM)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(row.word): row.n for row in counted.collect()})  # at most one row per benchmark word


def rarest_first(windows: Windows, frequency: Counter) -> dict[bytes, dict[tuple[int, int], Windows]]:
    """Windows by their rarest word, then by its offset and the window's length."""
    index: dict = defaultdict(lambda: defaultdict(dict))
    for window, items in windows.items():
        offset = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i], i))
        index[window[offset]][offset, len(window)][window] = items
    return {word: dict(places) for word, places in index.items()}


def find_windows(tokens: list[bytes], index: dict[bytes, dict[tuple[int, int], Windows]]) -> tuple[set[int], set[str]]:
    """Positions of the words inside occurrences of windows, and the items they come from."""
    hits: set[int] = set()
    found: set[str] = set()
    for position in [i for i, word in enumerate(tokens) if word in index]:
        for (offset, length), windows in index[tokens[position]].items():
            start = position - offset
            if start < 0 or start + length > len(tokens):
                continue
            items = windows.get(tuple(tokens[start : start + length]))
            if items:
                hits.update(range(start, start + length))
                found |= items
    return hits, found


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_words: int = BLOCK_WORDS,
    keep: bool = False,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the positions of words inside a benchmark window, ``items``
    the ``item_id`` values, as text and sorted, of the items whose windows
    occur. Words are runs of letters and digits, ASCII ones in lower case.
    Null texts have no words, a null item id is listed as empty text, and
    repeated items count once. With ``keep`` the row has the whole document
    as ``doc`` in place of its id.

    The benchmark is read in blocks of ``block_words`` words, each looked for
    in a pass of its own over all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    row = F.struct("*").alias("doc") if keep else F.col(id_col).alias("doc")
    found = docs.select(
        row,
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = found.schema
    items = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for windows in item_windows(((r[0], r[1]) for r in items), window, block_words):
        frequency = word_frequencies(texts, {word for w in windows for word in w})
        shared = spark.sparkContext.broadcast({"index": rarest_first(windows, frequency)})

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value["index"]
            for batch in small(batches):
                columns = {name: batch.column(name).to_pylist() for name in ("text", "hits", "items")}
                sizes, hits, items = [], [], []
                for text, before, named in zip(*columns.values()):
                    tokens = words(text, LOWER_ALNUM)
                    positions, ids = find_windows(tokens, index)
                    sizes.append(len(tokens))
                    hits.append(sorted(positions.union(before)))
                    items.append(sorted(ids.union(named)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc"),
                        batch.column("text"),
                        pa.array(sizes, pa.int64()),
                        pa.array(hits, pa.list_(pa.int32())),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    ["doc", "text", "n_words", "hits", "items"],
                )

        found = found.mapInArrow(find, schema)
    return found.drop("text") if keep else found.drop("text").withColumnRenamed("doc", id_col)


def clean_of_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of a benchmark item occurs."""
    return benchmark_hits(docs, benchmark, keep=True).where(F.size("hits") == 0).select("doc.*")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie inside benchmark passages, and from how many items."""
    found = benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
