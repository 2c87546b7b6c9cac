"""Token counts by byte-pair merging over a heap and a linked list.

A piece of text starts as a list of characters. The pair of neighbours whose
union ranks lowest in the vocabulary is merged, again and again, until no
union is in the vocabulary. Each merge leaves one symbol less, so the count
is the number of first symbols less the number of merges; no token id is
ever made.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import small
from churnlens.sources.tables import read_table

SPACE = "▁"
_AFTER_SPACES = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceCounter(dict):
    """Tokens in each word with one space before it, counted on first use.

    A key that begins with a space mark is counted as it stands. Holds at
    most ``capacity`` words; further ones are counted each time.
    """

    def __init__(self, ranks: dict[str, float], capacity: int = 500_000):
        super().__init__()
        self.ranks = ranks
        self.capacity = capacity

    def __missing__(self, piece: str) -> int:
        count = merged_count(piece if piece.startswith(SPACE) else SPACE + piece, self.ranks)
        if len(self) < self.capacity:
            self[piece] = count
        return count


def merged_count(piece: str, ranks: dict[str, float]) -> int:
    """Tokens left of ``piece`` when no neighbours can be merged.

    Of equal ranks the leftmost pair goes first. A character outside the
    vocabulary stays alone and counts as its UTF-8 bytes.
    """
    symbols: list[str | None] = list(piece)
    size = len(symbols)
    following = list(range(1, size + 1))
    previous = list(range(-1, size - 1))
    heap = []
    for i in range(size - 1):
        union = symbols[i] + symbols[i + 1]
        if union in ranks:
            heap.append((ranks[union], i, union))
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, union = heapq.heappop(heap)
        right = following[left]
        if symbols[left] is None or right >= size or symbols[left] + symbols[right] != union:
            continue
        symbols[left], symbols[right] = union, None
        merges += 1
        after = following[left] = following[right]
        before = previous[left]
        if after < size:
            previous[after] = left
            wider = union + symbols[after]
            if wider in ranks:
                heapq.heappush(heap, (ranks[wider], left, wider))
        if before >= 0:
            wider = symbols[before] + union
            if wider in ranks:
                heapq.heappush(heap, (ranks[wider], before, wider))
    extra = sum(len(c.encode("utf-8", "replace")) - 1 for c in symbols if c and len(c) == 1 and c not in ranks)
    return size - merges + extra


def read_ranks(path: str) -> dict[str, float]:
    """Rank of each piece that merging may form; control, unknown and byte pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {
        model.id_to_piece(i): -model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }


def text_tokens(text: str | None, counts: PieceCounter) -> int:
    """Tokens of a whole text; 0 for null and empty.

    No piece of the vocabulary has a space after another character, so a
    merge never spans the place where spaces begin, and words can be counted
    one by one.
    """
    if not text:
        return 0
    marked = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in marked or marked[-1] == SPACE:
        return sum(map(counts.__getitem__, _AFTER_SPACES.findall(marked)))
    return sum(map(counts.__getitem__, marked[1:].split(SPACE)))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin or end tokens.

    ``model_path`` names a byte-pair vocabulary with byte fallback, readable
    on every executor. Null and empty texts have 0 of both. Repeated rows and
    null ids are counted like any other row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(model_path)
        if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
            raise ValueError("a piece of this vocabulary joins words; they can't be counted one by one")
        counts = PieceCounter(ranks)
        for batch in small(batches):
            texts = batch.column("text").to_pylist()
            sizes = pa.array([len((t or "").encode()) for t in texts], pa.int64())
            tokens = pa.array([text_tokens(t, counts) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_tokens(
    spark: SparkSession,
    sf_dir: str,
    model_path: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, sf_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
