"""Token-id files: canonical Huffman codes of limited length, in independent blocks.

A token file is a folder of three Parquet tables:

* ``codebook``: token id and code length of every id that occurs. Codes are
  canonical, so the lengths define them.
* ``blocks``: documents in ascending order of id, a few thousand tokens to a
  few million per row. Each document starts on a byte; ``marks`` hold the bit
  offset of every ``MARK_EVERY``-th token, so a reader can start there.
* ``parts``: tokens before the first document of each partition of blocks.

The lengths come from counts over the whole corpus. Decoding looks each code
up in one table and reads all marked stretches of a block side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import short_batches, small
from churnlens.session import run_folder
from churnlens.sources.staging import stage
from churnlens.sources.tables import read_table

#: Tokens between two bit offsets.
MARK_EVERY = 256
#: Bytes of codes after which a block ends.
BLOCK_BYTES = 1 << 20
#: Longest code; more than 16 is needed from 65,536 different ids on.
MAX_BITS = 18


# -- encoding texts -----------------------------------------------------------


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from code point 256 on.
    """
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: chr(b) for b in range(256)} | {b: chr(256 + i) for i, b in enumerate(hidden)}


#: UTF-16 code unit of the letter for each byte; a tab, which divides words, stays.
BYTE_LETTERS = np.array([9 if b == 9 else ord(letter) for b, letter in sorted(_byte_letters().items())], "<u2")
#: White space other than the one character that a piece may begin with.
OTHER_SPACE = re.compile(r"[^\S \n]")


class PieceIds(dict):
    """Ids of pieces of text as packed 32-bit integers, for a byte-level vocabulary.

    Such a vocabulary always starts a new token where white space follows
    another character, so a text's ids are those of its words, each with the
    one space or line break before it. New words are encoded together; at most
    ``capacity`` are kept. Words of letters alone need no further splitting,
    so the tokenizer's model gets them as they are; that takes a third of the
    time.
    """

    def __init__(self, tokenizer, capacity: int = 600_000):
        super().__init__()
        import tokenizers

        self.tokenizer = tokenizer
        self.capacity = capacity
        self.signs = dict(zip(".,", self._encode([".", ","])))
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.plain = tokenizers.Tokenizer(tokenizer.model)
        self.plain.pre_tokenizer = tokenizers.pre_tokenizers.CharDelimiterSplit("\t")

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > self.capacity:
            self.clear()
            new = pieces
        stems = {p[:-1] if p[-1:] in (".", ",") else p for p in new}
        words = [p for p in stems if p not in self and (p[1:] if p[:1] == " " else p).isalpha()]
        if words:
            letters = np.frombuffer("\t".join([*words, ""]).encode(), np.uint8)
            ids = np.array(self.plain.encode_batch_fast([BYTE_LETTERS[letters[:-1]].tobytes().decode("utf-16-le")])[0].ids, dtype="<u4")
            last = np.flatnonzero(letters == 9) - np.arange(len(words))
            ends = (np.searchsorted(np.cumsum(self.sizes[ids]), last) + 1) * 4
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self[word] = packed[start:end]
                start = end
        rest = []
        for piece in new:
            if piece in self:
                continue
            stem = piece[:-1]
            if piece[-1:] in (".", ",") and stem in self and stem[-1:].isalpha():
                self[piece] = self[stem] + self.signs[piece[-1]]
            else:
                rest.append(piece)
        self.update(zip(rest, self._encode(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, the same as the tokenizer gives for the whole text."""
        split, whole = {}, []
        for i, text in enumerate(texts):
            pieces = text.replace(" ", "\x1f ").replace("\n", "\x1f\n").split("\x1f")
            if " " in pieces or "\n" in pieces or text.count("\x1f"):
                whole.append(i)
            else:
                split[i] = pieces
        known = set().union(*split.values())
        odd = {p for p in known if p not in self and OTHER_SPACE.search(p)}
        if odd:
            for i in [i for i, pieces in split.items() if not odd.isdisjoint(pieces)]:
                whole.append(i)
                del split[i]
            known = set().union(*split.values())
        self.learn(known)
        out = {i: b"".join(map(self.__getitem__, pieces)) for i, pieces in split.items()}
        out.update(zip(whole, self._encode([texts[i] for i in whole])))
        return [out[i] for i in range(len(texts))]


@cache
def _pieces(path: str) -> PieceIds:
    """The pieces that a Python worker knows, kept from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    return PieceIds(tokenizers.Tokenizer.from_file(path))


def encode_texts(docs: DataFrame, tokenizer_path: str, end_id: int | None, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``ids``: each text's token ids, packed as little-endian unsigned 32-bit integers."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(tokenizer_path)
        for rows in small(batches):
            found = pieces.encode([t or "" for t in rows.column("text").to_pylist()])
            ids = pa.array([x + end for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("id"), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {kind}, ids binary")


# -- codes --------------------------------------------------------------------


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol with the least total size and no code over ``max_bits``.

    Package-merge: in each of ``max_bits`` rounds, neighbours of the sorted
    list are packed in pairs and merged with the symbols again. A symbol's
    length is the number of rounds in which it is among the cheapest items.
    """
    size = len(counts)
    if size > 1 << max_bits:
        raise ValueError(f"{size} symbols don't fit codes of {max_bits} bits")
    if size < 2:
        return np.ones(size, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    rounds, items = [], leaves
    for _ in range(max_bits):
        rounds.append(items)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.sort(np.concatenate([leaves, pairs]), kind="stable")
    lengths, take = np.zeros(size, np.int64), 2 * size - 2
    for depth in range(max_bits - 1, -1, -1):
        if depth == 0:
            symbols = take
        else:
            below = rounds[depth - 1]
            pairs = below[: len(below) // 2 * 2].reshape(-1, 2).sum(axis=1)
            merged = np.argsort(np.concatenate([leaves, pairs]), kind="stable")[:take]
            symbols = int((merged < size).sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    out = np.zeros(size, np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes counted upwards in order of length, then symbol."""
    order = np.argsort(lengths, kind="stable")
    top = int(lengths.max()) if len(lengths) else 0
    steps = np.left_shift(1, top - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (top - lengths[order])
    return codes


class Codebook:
    """Codes of the ids of a corpus, and the table that reads them back."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.codes = canonical_codes(self.lengths)
        self.bits = int(self.lengths.max()) if len(ids) else 1
        self.place = np.zeros(int(self.ids.max(initial=-1)) + 1, np.int64)
        self.place[self.ids] = np.arange(len(ids))

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` one after another, and the bit offset of every marked one."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        at = self.place[ids]
        lengths, codes = self.lengths[at], self.codes[at]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = starts >> 5
        shifted = codes << (64 - (starts & 31) - lengths)
        n = int(ends[-1] + 31) // 32 + 1
        # sums of disjoint bits below 2**32, exact as doubles
        packed = np.bincount(word, weights=(shifted >> 32) & 0xFFFFFFFF, minlength=n)
        packed[1:] += np.bincount(word, weights=shifted & 0xFFFFFFFF, minlength=n)[:-1]
        return packed.astype(np.int64).astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], starts[::MARK_EVERY]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and length of the code that each possible run of ``bits`` bits starts with."""
        order = np.lexsort((np.arange(len(self.codes)), self.lengths))
        span = np.left_shift(1, self.bits - self.lengths[order])
        ids = np.repeat(self.ids[order], span).astype(np.uint32)
        lengths = np.repeat(self.lengths[order], span).astype(np.uint8)
        room = (1 << self.bits) - len(ids)
        return np.pad(ids, (0, room)), np.pad(lengths, (0, room), constant_values=1)


def unpack(data: bytes, marks: np.ndarray, counts: np.ndarray, bits: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ids of all marked stretches: ``counts[i]`` codes from bit ``marks[i]`` on, in order."""
    out = np.zeros((len(marks), MARK_EVERY), np.uint32)
    source = np.frombuffer(data + bytes(8), np.uint8)
    window = np.ndarray(len(source) - 3, ">u4", source.data, strides=(1,))
    ids, lengths = table
    order = np.argsort(-counts, kind="stable")
    at, left = marks[order].astype(np.int64), counts[order]
    for k in range(int(counts.max()) if len(counts) else 0):
        live = int(np.searchsorted(-left, -k, side="left"))
        here = at[:live]
        value = (window[here >> 3].astype(np.int64) >> (32 - bits - (here & 7))) & ((1 << bits) - 1)
        out[order[:live], k] = ids[value]
        here += lengths[value]
    return out[np.arange(MARK_EVERY) < counts[:, None]]


# -- files --------------------------------------------------------------------


def write_token_file(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write its ids to a new token file at ``folder``.

    ``tokenizer_path`` names a byte-level vocabulary readable on every
    executor. ``end_id`` closes each document. Null and empty texts have only
    that end. Null ids come first and repeated ids stay side by side; an
    empty table gives a file without blocks.
    """
    with short_batches(docs.sparkSession):
        _write_token_file(docs, folder, tokenizer_path, end_id, id_col, text_col)


def _write_token_file(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None, id_col: str, text_col: str) -> None:
    spark = docs.sparkSession
    encoded = stage(encode_texts(docs, tokenizer_path, end_id, id_col, text_col), "token_ids")
    kind = encoded.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _pieces.cache_clear()  # all texts are encoded, so the worker needs them no more
        total = np.zeros(0, np.int64)
        for batch in small(batches):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4")
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    # at most one row per entry of the vocabulary reaches the driver
    counts = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    tokens = counts["token"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    book = spark.createDataFrame(
        pa.table({"token": pa.array(tokens, pa.int64()), "bits": pa.array(lengths, pa.int64())})
    )
    book.coalesce(1).write.parquet(f"{folder}/codebook")
    shared = spark.sparkContext.broadcast((tokens, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*shared.value)
        for batch in small(batches):
            texts = [np.frombuffer(x, "<u4") for x in batch.column("ids").to_pylist()]
            made = [codes.pack(ids) for ids in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(ids) for ids in texts], pa.int64()),
                    pa.array([m.astype("<i8").tobytes() for _, m in made], pa.binary()),
                    pa.array([d for d, _ in made], pa.binary()),
                ],
                ["id", "n", "marks", "data"],
            )

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before, rows, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def close() -> pa.RecordBatch:
            ids, counts, marks, data = zip(*rows)
            starts = np.cumsum([0, *map(len, data)])[:-1] * 8
            marks = b"".join((np.frombuffer(m, "<i8") + s).astype("<i8").tobytes() for m, s in zip(marks, starts.tolist()))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([before], pa.int64()),
                    pa.array([list(ids)], pa.list_(id_type)),
                    pa.array([list(counts)], pa.list_(pa.int64())),
                    pa.array([marks], pa.binary()),
                    pa.array([b"".join(data)], pa.binary()),
                ],
                ["part", "block", "before", "ids", "counts", "marks", "data"],
            )

        for batch in small(batches):
            id_type = batch.schema.field("id").type
            for row in zip(*(batch.column(k).to_pylist() for k in ("id", "n", "marks", "data"))):
                rows.append(row)
                size += len(row[3]) + 16
                if size >= BLOCK_BYTES:
                    yield close()
                    number, before, rows, size = number + 1, before + sum(r[1] for r in rows), [], 0
        if rows:
            yield close()

    packed = encoded.mapInArrow(pack, f"id {kind}, n long, marks binary, data binary")
    ordered = packed.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(
        block, f"part int, block int, before long, ids array<{kind}>, counts array<long>, marks binary, data binary"
    ).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).toPandas()
    totals = totals.sort_values("part")
    first = totals["n"].cumsum() - totals["n"]
    spark.createDataFrame(
        pa.table({"part": pa.array(totals["part"], pa.int32()), "first": pa.array(first, pa.int64())})
    ).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``id``, ``start`` (tokens before it), ``n_tokens`` and packed ``ids``."""
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    shared = spark.sparkContext.broadcast((book["token"].to_numpy(), book["bits"].to_numpy()))
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*shared.value)
        table = codes.table()
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("ids", "counts", "marks", "data", "start")}
                counts = np.array(row["counts"].as_py(), np.int64)
                marks = np.frombuffer(row["marks"].as_py(), "<i8")
                runs = -(-counts // MARK_EVERY)
                sizes = np.full(len(marks), MARK_EVERY)
                last = np.cumsum(runs)[runs > 0] - 1
                sizes[last] = (counts[runs > 0] - 1) % MARK_EVERY + 1
                ids = unpack(row["data"].as_py(), marks, sizes, codes.bits, table).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays(
                    [
                        row["ids"].values,
                        pa.array(starts + row["start"].as_py(), pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["id", "start", "n_tokens", "ids"],
                )

    parts = spark.read.parquet(f"{folder}/parts")
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("first") + F.col("before"))
    return placed.mapInArrow(decode, f"id {kind}, start long, n_tokens long, ids binary")


def document_token_file(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as a token file and check it by reading it back: place, size and CRC-32 of each."""
    return token_file_of(read_table(spark, sf_dir, "documents"), tokenizer_path, end_id)


def token_file_of(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """The same for any table with ``doc_id`` and ``text``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "token_file")
    write_token_file(docs, folder, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
    found = read_token_file(spark, folder)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
