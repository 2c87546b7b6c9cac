"""Benchmark passages against a search for every window at every place."""

from __future__ import annotations

import hashlib
import re

import pytest

from churnlens.llm.decontamination import benchmark_hits, clean_of_benchmark, document_contamination


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, items):
    windows = {}
    for item_id, text in items:
        words = tokens(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item_id) if item_id is not None else "")
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = tokens(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        out.append((doc_id, len(words), sorted(hit), sorted(found)))
    return sorted(out, key=str)


def test_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = sorted((d, n, len(h), len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), bool(h)) for d, n, h, i in brute(docs, items))
    assert any(row[-1] for row in want)
    assert sorted(map(tuple, document_contamination(spark, folder).collect())) == want


@pytest.mark.parametrize("block_words", [5, 10_000])
def test_odd_rows(spark, block_words):
    run = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, run), (1, run), (2, "Short ITEM"), (None, "É a 1"), (3, None), (4, "... !"), (5, "the the the the the the the the the the the")]
    docs = [
        (1, run.upper().replace(" ", "-")), (2, "x " * 30_000 + run), (3, None), (4, ""), (None, "a short item é A 1"),
        (6, "é"), (7, "the " * 15), (7, "the " * 15), (8, run[8:]), (9, "ten eleven twelve"),
    ]
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, hits string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(frame, benchmark, block_words=block_words).collect()
    assert sorted(((r.doc_id, r.n_words, r.hits, r["items"]) for r in got), key=str) == brute(docs, items)
    clean = clean_of_benchmark(frame, benchmark)
    assert clean.columns == frame.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 6, 9]
    assert benchmark_hits(frame.limit(0), benchmark).collect() == []
    assert [r.n_words for r in benchmark_hits(frame.where("doc_id = 9"), benchmark.limit(0)).collect()] == [3]
