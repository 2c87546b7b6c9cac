"""Exact duplicates against grouping by the normalised text itself."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from churnlens.llm.exact_dedup import document_copies, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string"


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_matches_grouping_by_text(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet")).collect()
    groups = defaultdict(list)
    for row in docs:
        groups[normal(row.text)].append(row.doc_id)
    want = {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in document_copies(spark, str(data_root / "sf0.001")).collect()}
    assert got == want


def test_odd_rows(spark):
    long = "word " * 50_000
    rows = [
        (5, "a b", "x"), (3, "a\t\n b", "x"), (4, "a b ", "x"), (8, None, None), (9, "", "x"),
        (1, long + "x", None), (2, long + "y", None), (7, long + "x", "x"), (None, "a b", "x"), (None, "only", "x"),
    ]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=str)
    want = [
        (5, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True), (8, 8, 2, True), (9, 8, 2, False),
        (1, 1, 2, True), (2, 2, 1, True), (7, 1, 2, False), (None, 3, 3, False), (None, None, 1, True),
    ]
    assert found == sorted(want, key=str)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
