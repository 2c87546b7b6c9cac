"""Similarity links against comparing all pairs of sets."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from churnlens.llm import jaccard_join
from churnlens.llm.components import components
from churnlens.llm.jaccard_join import document_links, one_of_each_group, similar_documents


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))} if tokens else set()


def brute(docs, percent, width):
    sets = [shingles(text, width) for _, text in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            low, high = sorted((len(a), len(sets[j])))
            if low and 100 * low >= percent * high and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            groups[find(i)] = min(groups.get(find(i), doc_id), doc_id)
    return sorted(((d, len(s), groups.get(find(i))) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def test_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()]
    want = brute(docs, 90, 3)
    assert sum(d != c for d, _, c in want) > 50
    assert sorted(map(tuple, document_links(spark, folder).collect()), key=str) == want


def near_copies(count, words, most, seed):
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(words)]
    for i in range(count):
        text = list(base)
        for _ in range(draw.randrange(most)):
            text[draw.randrange(words)] = f"x{draw.randrange(10**6)}"
        yield i, " ".join(text)


def test_large_groups_of_near_copies(spark):
    for percent, words, most in ((90, 60, 8), (80, 150, 14), (90, 20, 3)):
        docs = list(near_copies(260, words, most, percent + words))
        got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), percent, 3)
        assert sorted(map(tuple, got.collect()), key=str) == brute(docs, percent, 3)


def test_clusters_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 50)
    monkeypatch.setattr(jaccard_join, "BLOCK_ELEMENTS", 2000)
    docs = list(near_copies(200, 60, 8, 5))
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), 90, 3)
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs, 90, 3)


def test_rows_of_a_cluster_grow_with_its_nodes():
    """Any two of these sets may be linked as far as their sketches tell, but no two are."""
    bands, count = jaccard_join.Bands(80), 300
    sets = [np.sort(np.r_[np.arange(70), np.arange(1000 + 12 * i, 1012 + 12 * i)].astype(np.uint64)) for i in range(count)]
    rows = {"node": range(count), "root": range(count), "size": 82, "side": -1, "middle": -1, "sketch": [jaccard_join.sketch(s) for s in sets]}
    found = list(jaccard_join.possible_clusters(pd.DataFrame(rows), bands))
    assert count / 2 < len(found) <= count
    whole = pd.DataFrame({"node": range(count), "root": range(count), "elements": [s.tobytes() for s in sets]})
    assert list(jaccard_join.cluster_links(whole, 80)) == []
    assert len(list(jaccard_join.cluster_links(whole, 70))) == count - 1


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    docs = [(5, long), (3, long + " end"), (3, long + " end"), (None, "a b"), (7, "A  b"), (8, None), (9, ""), (10, " \n"), (None, "only me"), (11, "a"), (12, "a b c d e f")]
    frame = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, node string, size string")
    assert sorted(map(tuple, similar_documents(frame, 90, 3).collect()), key=str) == brute(docs, 90, 3)
    kept = one_of_each_group(frame, 90, 3)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 3, 3, 7, 8, 9, 10, 11, 12]
    assert similar_documents(frame.limit(0)).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_repeated_ids_keep_their_own_texts(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (2, text + " end"), (2, "a clean text of its own words"), (None, "start " + text), (None, None), (3, "")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    near = {text, text + " end", "start " + text}
    texts = [r.text for r in kept.collect()]
    assert len(near & set(texts)) == 1 and len(texts) == 4
