"""Draws like a target collection against the same weights and order computed row by row."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from churnlens.llm.target_sampling import cutoff_key, document_target_sample, sample_like_target

SCHEMA = "doc_id long, text string, rank string"


def brute(docs, target, percent=10, least=20, longest=1, buckets=10_000, seed=2024):
    def features(text):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        runs = [" ".join(tokens[i : i + n]) for n in range(1, longest + 1) for i in range(len(tokens) - n + 1)]
        return len(tokens), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = [(i, *features(text)) for i, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    big, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (big + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in s}
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= least))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    drawn = able[: len(able) * percent // 100]
    ranked = [(*r[:4], rank) for rank, r in enumerate(drawn, 1)] + [(*r[:4], None) for r in able[len(drawn) :]]
    return Counter(ranked + [(*r[:4], None) for r in rows if not r[4]])


def rows_of(found):
    return Counter((r[0], r.n_features, r.weight, r.score, r["rank"]) for r in found.collect())


def test_whole_table_matches_a_full_sort(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(folder + "/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(folder + "/benchmark.parquet").collect()]
    assert rows_of(document_target_sample(spark, folder)) == brute(docs, target)


def test_cutoff_is_the_same_key_as_by_sorting(spark):
    draw = random.Random(5)
    keys = [(draw.randrange(-3, 3), draw.randrange(40)) for _ in range(500)] + [(0, 7)] * 300
    table = spark.createDataFrame(keys, "a long, b long").repartition(13).cache()
    for wanted in (1, 2, 250, 400, 799, 800):
        assert cutoff_key(table, wanted) == sorted(keys)[wanted - 1]


def test_odd_rows_and_longer_runs(spark):
    text = "alpha beta gamma delta " * 8
    rows = [(1, text, "x"), (1, text, "x"), (2, text.upper(), None), (None, text, "y"), (None, None, None), (4, "", "z")]
    rows += [(5, "alpha " * 60_000, None), (6, "½ ² .", "x"), (7, text + "omega", "x")]
    docs, target = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, "beta gamma", ""), (2, None, "")], SCHEMA)
    found = sample_like_target(docs, target, percent=50, longest=2, buckets=50, carry=[F.col("rank").alias("kind")])
    assert rows_of(found) == brute([r[:2] for r in rows], ["beta gamma"], percent=50, longest=2, buckets=50)
    assert Counter(r.kind for r in found.collect()) == Counter(r[2] for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sample_like_target(none, none).collect() == []
    some = spark.createDataFrame([(i, f"word{i} " * 30, "") for i in range(30)], SCHEMA)
    assert sorted(r["rank"] for r in sample_like_target(some, none).collect() if r["rank"]) == [1, 2, 3]
