"""The whole preparation of a corpus, stage by stage."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from churnlens.llm.decontamination import document_contamination
from churnlens.sources.staging import stage

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the vocabulary files")


def test_stages_keep_clean_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    kept, dirty = [docs], {r.doc_id for r in document_contamination(spark, folder).where("contaminated").collect()}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(apply(spark, kept[-1], folder), name.replace(" ", "_")))
        assert kept[-1].columns == docs.columns
    ids = [{r.doc_id for r in table.select("doc_id").collect()} for table in kept]
    assert ids[1] == ids[0]
    assert 0.8 * len(ids[1]) < len(ids[2]) < len(ids[1])
    assert ids[3] == ids[2] - dirty
    assert ids[4] < ids[3]
    placed = corpus_pipeline.STAGES[-1][1](spark, kept[-1], folder)
    assert placed.count() == kept[-1].count()


def test_empty_and_odd_tables(spark, data_root):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = spark.createDataFrame([(1, None, None, None, None), (None, "a b c", "en", None, 5), (2, "a b d", "en", "x", 5), (2, "a b d", "en", "x", 5)], schema)
    for table in (odd, odd.limit(0)):
        for _, apply in corpus_pipeline.STAGES:
            table = apply(spark, table, str(data_root / "sf0.001"))
        table.collect()
