"""Token counts against the sentencepiece library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.llm.token_counts import PieceCounter, count_tokens, document_tokens, read_ranks, text_tokens

sentencepiece = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.isfile(MODEL), reason="needs the vocabulary files")

ODD = ["", " ", "  a", "a  ", "a   b", "\n\n a\tb", "▁x▁▁y ▁", "a\x00b", "<s>x</s> <unk>", "<0x0A>", "漢字かな 🙂🙂", "é é ﬁ", "aaaaaaaaaaaaaaaa", "　x y", "x" * 5000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def counts():
    return PieceCounter(read_ranks(MODEL), capacity=50)


def test_odd_texts(library, counts):
    assert [text_tokens(t, counts) for t in ODD] == [len(library.encode(t)) for t in ODD]
    assert text_tokens(None, counts) == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("the in\n▁ér<s>漢\x00")) | st.text(st.characters(exclude_categories=["Cs"])))
def test_any_text(library, counts, text):
    assert text_tokens(text, counts) == len(library.encode(text))


def test_documents(spark, data_root, library):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).collect()
    want = {r.doc_id: (len(r.text.encode()), n := len(library.encode(r.text)), n > 4096) for r in docs}
    got = document_tokens(spark, str(data_root / "sf0.001")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == want


def test_odd_rows(spark):
    schema = "doc_id long, text string, n_tokens string"
    got = count_tokens(spark.createDataFrame([(1, None, "x"), (1, "", None), (None, "a", "x")], schema), MODEL).collect()
    assert sorted(tuple(r) for r in got if r.doc_id) == [(1, 0, 0), (1, 0, 0)]
    assert [r.n_bytes for r in got if r.doc_id is None] == [1]
    assert count_tokens(spark.createDataFrame([], schema), MODEL).collect() == []
