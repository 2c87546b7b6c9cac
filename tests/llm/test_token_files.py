"""Token files: round trips, and ids against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.llm import token_files as tf

tokenizers = pytest.importorskip("tokenizers")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="needs the vocabulary files")

ODD = ["", " ", "\n", "a", " a", "a ", "a\nb", "a \nb", "a\n\nb", "a  b", "a   b", "\ta\tb", "a\x1fb", "it's 'll don't", "x<|endoftext|>y <|endoftext|> z", "a b 　c", "漢字 🙂", "\r\n a", "A.\nThe b", "a  b"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(VOCABULARY)


def ids(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_odd_texts(library):
    pieces = tf.PieceIds(library, capacity=20)
    assert [np.frombuffer(x, "<u4").tolist() for x in pieces.encode(ODD)] == [ids(library, t) for t in ODD]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab \n\t'sé1.< ")) | st.text(st.characters(exclude_categories=["Cs"])), max_size=5))
def test_any_text(library, texts):
    found = tf.PieceIds(library).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [ids(library, t) for t in texts]


@settings(max_examples=100, deadline=None)
@given(counts=st.lists(st.integers(1, 10**9), min_size=1, max_size=200))
def test_lengths_are_a_full_code(counts):
    lengths = tf.code_lengths(np.array(counts), 9)
    assert lengths.max() <= 9 and lengths.min() >= 1
    assert len(counts) == 1 or sum(0.5**n for n in lengths.tolist()) == 1


def test_lengths_by_hand():
    assert tf.code_lengths(np.array([8, 4, 2, 1, 1])).tolist() == [1, 2, 3, 4, 4]
    assert tf.code_lengths(np.array([8, 4, 2, 1, 1]), 3).tolist() == [1, 3, 3, 3, 3]
    assert tf.canonical_codes(np.array([2, 1, 3, 3])).tolist() == [0b10, 0b0, 0b110, 0b111]


@settings(max_examples=50, deadline=None)
@given(values=st.lists(st.integers(0, 40), max_size=2000))
def test_codes_round_trip(values):
    seen = np.array(sorted({0, *values}))
    book = tf.Codebook(seen, tf.code_lengths(np.bincount([*range(41), *values])[seen]))
    data, marks = book.pack(np.array(values, np.int64))
    sizes = np.full(len(marks), tf.MARK_EVERY)
    sizes[-1:] = (len(values) - 1) % tf.MARK_EVERY + 1
    assert tf.unpack(data, marks, sizes, book.bits, book.table()).tolist() == values


def expected(library, rows):
    out, start = [], 0
    for doc_id, text in rows:
        packed = np.array([*ids(library, text or ""), 2], "<u4")
        out.append((doc_id, start, len(packed), zlib.crc32(packed.tobytes())))
        start += len(packed)
    return out


def test_documents(spark, data_root, library):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).orderBy("doc_id").collect()
    got = sorted(map(tuple, tf.document_token_file(spark, str(data_root / "sf0.001")).collect()))
    assert got == expected(library, [(r.doc_id, r.text) for r in docs])


def test_odd_rows(spark, library):
    schema = "doc_id long, text string, ids string"
    rows = [(None, "first"), (1, None), (2, ""), (3, "the cat " * 30_000), (3, "the cat " * 30_000), (4, "x")]
    got = tf.token_file_of(spark.createDataFrame([(*r, "x") for r in reversed(rows)], schema)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected(library, rows)
    assert tf.token_file_of(spark.createDataFrame([], schema)).collect() == []


def test_few_texts_reach_python_at_a_time(spark, monkeypatch):
    name, sizes, stage = "spark.sql.execution.arrow.maxRecordsPerBatch", [], tf.stage
    before = spark.conf.get(name)
    monkeypatch.setattr(tf, "stage", lambda *args: sizes.append(int(spark.conf.get(name))) or stage(*args))
    assert tf.token_file_of(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).count() == 1
    assert sizes and max(sizes) <= 1000 and spark.conf.get(name) == before
