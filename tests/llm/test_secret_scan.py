"""Secret spans against Python's re module, and the models on labelled strings. All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import time
from collections import Counter
from itertools import pairwise

from churnlens.llm.secret_scan import document_secrets, scan_secrets

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def known(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    rows = document_secrets(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        want = known(texts[r.doc_id])
        names = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in want]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in want) for i in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert set(names) <= set(r.spans.split(",")) | {""}


def test_odd_rows(spark):
    texts = [
        None, "", "password=short secret =abcdefghijklmnop", "🙂é token: 'abc.def-ghi_jkl=' token=secret=abcdefghijklmnop", "AKIA" + "AKIA" * 4 + "x",
        "deadbeef" * 3 + " " + "0" * 15, "x " * 40_000 + "API_KEY=0123456789abcdef", "Apikey=\"" + "Z" * 12,
    ]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id or 0: [(s.start, s.rank, s.end) for s in r.spans if s.rank < 3] for r in scan_secrets(docs).collect()}
    assert got == {i: known(t) for i, t in enumerate(texts)}
    assert scan_secrets(docs.limit(0)).collect() == []


def test_models_tell_random_strings_from_identifiers(spark):
    draw = random.Random(3)
    parts = ["get", "user", "account", "value", "from", "index", "table", "request", "handler", "config", "manager", "update"]

    def secret():
        return "".join(draw.choices(string.ascii_letters + string.digits, k=32))

    def name():
        return "_".join(draw.choices(parts, k=5)).ljust(20, "s")

    samples = spark.createDataFrame([(f(), f is secret) for f in (secret, name) for _ in range(300)], "value string, secret boolean")
    held_out = [(i, f"x {f()} y", f is secret) for i, f in enumerate([secret, name] * 200)]
    docs = spark.createDataFrame(held_out, "doc_id long, text string, is_secret boolean")
    found = {r.doc_id: [s.value for s in r.spans if s.rank == 3] for r in scan_secrets(docs, samples).collect()}
    assert sum(bool(found[i]) == is_secret for i, _, is_secret in held_out) >= 396


def test_random_strings_against_a_plain_calculation(spark):
    draw = random.Random(8)
    letters = string.ascii_letters + string.digits + "+/_-"
    samples = [("".join(draw.choices(letters, k=24)), True) for _ in range(40)] + [(n, False) for n in ("get_user_name", "a", "", "table_of_values", "é_index")]

    def chances(secret):
        seen = Counter(v[i : i + 2] for v, s in samples if s is secret for i in range(len(v) - 1))
        seen = Counter({pair: n for pair, n in seen.items() if set(pair) <= set(letters)})
        first, second = Counter(), Counter()
        for pair, n in seen.items():
            first[pair[0]] += n
            second[pair[1]] += n
        total = sum(seen.values()) + len(letters)
        return lambda a, b: (seen[a + b] + 5 * (second[b] + 1) / total) / (first[a] + 5)

    of_random, of_names = chances(True), chances(False)

    def wanted(text):
        found = known(text)
        runs = [(m.start(), 3, m.end()) for m in re.finditer("[A-Za-z0-9+/_-]{20,}", text)]
        runs = [r for r in runs if not any(r[0] < end and start < r[2] for start, _, end in found)]
        ratio = {r: sum(math.log(of_random(a, b) / of_names(a, b)) for a, b in pairwise(text[r[0] : r[2]])) for r in runs}
        return sorted(found + [r for r in runs if ratio[r] >= math.log(1_000_000)])

    pieces = ["deadbeef" * 3, "token=" + "Q" * 14, "table_of_values_of_get_user_name", "short", "é", "AKIA" + "Z" * 16]
    texts = [
        "".join(draw.choice([" ", " ", ":", "x"]) + draw.choice([*pieces, "".join(draw.choices(letters, k=30))]) for _ in range(n))
        for n in [0, 1, 2, 5, 20, 60] * 5 + [900]
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = scan_secrets(docs, spark.createDataFrame(samples, "value string, secret boolean")).collect()
    assert {r.doc_id: [(s.start, s.rank, s.end) for s in r.spans] for r in rows} == {i: wanted(t) for i, t in enumerate(texts)}


def test_very_long_runs_and_very_many_matches(spark):
    draw = random.Random(4)
    run = "".join(draw.choices(string.ascii_letters, k=1_000_000))
    digests = " ".join(f"{draw.getrandbits(128):032x}" for _ in range(100_000))
    samples = [("".join(draw.choices(string.ascii_letters, k=32)), True) for _ in range(3000)] + [("get_user_name_of_table", False)] * 500
    docs = spark.createDataFrame([(1, run), (2, digests), (3, "identifier" + "_ab" * 100_000)], "doc_id long, text string")
    for labelled in (spark.createDataFrame(samples, "value string, secret boolean"), None):
        started = time.monotonic()
        spans = scan_secrets(docs, labelled).selectExpr("doc_id", "size(spans) AS n", "array_max(spans.end) AS last")
        found = {r.doc_id: (r.n, r.last) for r in spans.collect()}
        assert time.monotonic() - started < 60
        assert found[2] == (100_000, len(digests))
        if labelled is not None:
            assert found[1] == (1, len(run))
