"""Source targets, flow and picked documents, by hand and by their sums."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

from churnlens.llm.source_mixing import cheapest_flow, document_mix, mix_sources, mixed_sizes, source_targets

SCHEMA = "doc_id long, text string, source string, size string, copies string"


def test_targets_by_hand():
    assert source_targets([100, 100, 100], [5, 2, 1], 300, 3) == [187.5, 75.0, 37.5]
    assert source_targets([10, 100, 190], [5, 2, 1], 300, 3) == [30.0, 180.0, 90.0]
    assert source_targets([0, 0], [5, 2], 0, 3) == [0.0, 0.0]
    assert source_targets([], [], 0, 3) == []


def test_flow_repeats_as_little_as_possible():
    sizes, members, quotas = [4, 3, 5], [[0], [0, 1], [1]], [9, 5]

    def cost(taken):
        return sum(k * min(size, max(0, t - k * size)) for t, size in zip(taken, sizes) for k in range(3))

    feasible = [
        (a, b0 + b1, c)
        for a, b0, b1, c in product(range(13), range(10), range(10), range(16))
        if a + b0 == quotas[0] and b1 + c == quotas[1] and b0 + b1 <= 9
    ]
    got = cheapest_flow(sizes, members, quotas, 3)
    assert sum(got) == sum(quotas)
    assert cost(got) == min(map(cost, feasible))


def test_documents_come_near_their_targets(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = document_mix(spark, folder).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(docs[r.doc_id].text.encode().split())
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        sizes[docs[r.doc_id].source] += r.size
        taken[docs[r.doc_id].source] += r.taken
        targets[docs[r.doc_id].source] = r.target
    assert all(r.source_size == sizes[docs[r.doc_id].source] for r in rows)
    names = sorted(sizes)
    want = source_targets([sizes[n] for n in names], [(5, 2, 1)[i % 3] for i in range(len(names))], sum(sizes.values()), 3)
    assert [targets[n] for n in names] == want
    assert all(abs(taken[n] - targets[n]) <= 0.02 * targets[n] for n in names)
    assert sorted(map(tuple, document_mix(spark, folder).repartition(3).collect())) == sorted(map(tuple, rows))


def test_long_document_leaves_no_gap(spark):
    rows = [(0, "w " * 5000, "a")] + [(i, "w " * 100, "a" if i <= 50 else "b") for i in range(1, 151)]
    docs = spark.createDataFrame([(*r, "s", None) for r in rows], SCHEMA)
    for seed in range(4):
        taken = Counter()
        for r in mixed_sizes(docs, weigh=lambda names: [2400.0, 17600.0], seed=seed).collect():
            taken[r.target] += r.taken
        assert taken == {2400.0: 2400, 17600.0: 17600}


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "d e", None), (3, None, None), (4, "", "empty"), (5, "word " * 40_000, "y"), (6, "f", "")]
    docs = spark.createDataFrame([(*r, "s", None) for r in rows], SCHEMA)
    got = mixed_sizes(docs).collect()
    assert Counter((r.doc_id, r["size"], r.source_size) for r in got) == Counter(
        [(1, 3, 6), (1, 3, 6), (None, 2, 2), (3, 0, 2), (4, 0, 0), (5, 40_000, 40_000), (6, 1, 1)]
    )
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies[6] == 3 and copies[1] == 6 and copies[5] == 1
    assert mixed_sizes(docs.limit(0)).collect() == [] and mix_sources(docs.limit(0)).collect() == []


def test_documents_of_several_sources(spark):
    rows = [(i, "w " * 10, ["a"] if i % 3 == 0 else ["b"] if i % 3 == 1 else ["b", "a"]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    taken = defaultdict(int)
    for r in mix_sources(docs, weigh=lambda names: [1.0, 1.0]).collect():
        taken[tuple(sorted(r.source))] += 10
    assert sum(taken.values()) == 3000 and taken[("a",)] == taken[("b",)] == taken[("a", "b")] == 1000
