"""Licence phrases against a plain search of the words; notices with hand-made changes."""

from __future__ import annotations

import re

import pytest

from churnlens.llm.license_scan import NOTICES, document_licenses, license_notices

SCHEMA = "doc_id long, text string, found string"
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def tokens_of(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def phrases_in(text):
    tokens = tokens_of(text)
    return sorted(
        (start, label)
        for phrase, label in BASE.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    )


def found_in(spark, rows):
    return {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_phrases_of_the_whole_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    rows = document_licenses(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        places = phrases_in(texts[r.doc_id])
        starts, labels = [p for p, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base) == (len(tokens_of(texts[r.doc_id])), len(places))
        assert (r.first_word, r.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r.base_labels == ",".join(sorted(labels))
        assert labels <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1


@pytest.mark.parametrize("label, key, text", NOTICES)
def test_notice_is_found_where_it_stands(spark, label, key, text):
    around = "nothing of interest stands here "
    changed = text.replace(" of ", " of all ", 1)
    found = found_in(spark, [(1, f"{around}{text} {around}", ""), (2, around * 3 + changed, ""), (3, around, ""), (4, text[: len(text) // 3], "")])
    assert (label, 5) in {(m.label, m.start) for m in found[1].found if not m.phrase}
    assert label in {m.label for m in found[2].found}
    assert found[3].found == []


def test_odd_rows(spark):
    long = "license mit " * 30_000
    rows = [(1, None, None), (2, "", "x"), (3, "MIT--License, mit\nLICENSE mit", "x"), (4, long, "x"), (5, "the MIT licence; General Public-License", None)]
    found = found_in(spark, rows)
    assert [(found[i].n_words, found[i].found) for i in (1, 2)] == [(0, []), (0, [])]
    assert [m.start for m in found[3].found] == [0, 2]
    assert len(found[4].found) == 29_999
    assert [(m.label, m.start, m.score, m.phrase) for m in found[5].found] == [("gpl", 3, 1.0, True)]
    twice = license_notices(spark.createDataFrame([(7, "mit license", "")] * 2 + [(None, "mit license", "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.found)) for r in twice) == [(0, 1), (7, 1), (7, 1)]
    assert license_notices(spark.createDataFrame([], SCHEMA)).collect() == []
