"""Language identification: accuracy on held-out documents, and odd texts."""

from __future__ import annotations

import zlib

from churnlens.llm.language_id import document_languages, identify_languages, known_language, train_languages


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    rows = document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(lang)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in tested) >= 0.97 * len(tested)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, label string, score double"
    rows = [(i, t * (i % 3 + 1), lang, "x", 1.0) for i, (t, lang) in enumerate([("the thing with that ", "en"), ("der und nicht schön ", "de"), ("el niño que ción ", "es")] * 8)]
    odd = [(None, "the with that", "en", None, None), (100, None, None, None, None), (101, "", "de", None, None), (102, "12 ² ½ Ⅷ !!", "en", None, None), (103, "THE THING " * 30_000, None, None, None), (103, "und der", None, None, None)]
    docs = spark.createDataFrame(rows + odd, schema)
    model = train_languages(docs, "doc_id", "text", "lang")
    got = identify_languages(docs.where("doc_id is null or doc_id >= 100"), model).select("doc.doc_id", "lang_pred", "score").collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [(None, "en"), (100, "und"), (101, "und"), (102, "und"), (103, "en"), (103, "de")]
    kept = known_language(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 3
    assert kept.where("doc_id = 103 and lang is null").count() == 0


def test_few_labels(spark):
    schema = "doc_id long, text string, lang string"
    one = spark.createDataFrame([(1, "a b", "xx")], schema)
    for table, want in ((one, "xx"), (one.limit(0), "und")):
        assert identify_languages(one, train_languages(table, "doc_id", "text", "lang")).first().lang_pred == want
    assert known_language(one.limit(0)).collect() == []
