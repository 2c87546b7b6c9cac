"""Find secrets in texts: known formats by pattern, the rest by character statistics.

Passwords, access keys and hexadecimal digests have formats that patterns
find. Other random strings don't, but their characters follow each other
unlike those of ordinary identifiers. Two Markov models, one of random
strings and one of identifiers, give each long run of characters a
log-likelihood ratio; runs that are far more likely random are added.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.staging import stage
from churnlens.sources.tables import read_table

#: Pattern of each known format and the group and least length that make a match count.
FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
ORDER = [*FORMATS, RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Runs that the models look at.
RUN = r"[A-Za-z0-9+/_-]{20,}"
#: Ordinary identifiers to learn from.
IDENTIFIER = r"[A-Za-z]{8,}(?:_[A-Za-z]+)*+"

#: Found secrets, and documents with their identifiers, that the models learn from at most and on average.
SAMPLE = 20_000
SAMPLE_DOCUMENTS = 2_000
#: A run is added if it is at least a million times as likely under the model of random strings.
LEAST_RATIO = log(1_000_000)

SPAN = "struct<start:int,rank:int,end:int,value:string>"
#: Array elements that are gathered before they are added to the others.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The spans that ``step`` finds going through ``items`` in order, null ones left out.

    ``step`` takes what is known so far and an item, and gives what is known
    after it and a span or null. Spans are gathered in blocks: adding each one
    to all before it would take time that grows with the square of their number.
    """

    def state(known: Column, found: Column) -> Column:
        return F.struct(known.alias("known"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")

    def add(before: Column, item: Column) -> Column:
        known, span = step(before["known"], item)
        return state(known, F.when(span.isNotNull(), F.concat(before["found"], F.array(span))).otherwise(before["found"]))

    def through(all_items: Column) -> Column:
        def add_block(blocks: Column, first: Column) -> Column:
            known = F.element_at(blocks, -1)["known"]
            return F.concat(blocks, F.array(F.aggregate(F.slice(all_items, first, F.lit(BLOCK)), state(known, none), add)))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK))
        return F.flatten(F.aggregate(firsts, F.array(state(start, none)), add_block)["found"])

    return _with(items, through)


def spans(text: Column, pattern: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Start, end and value of each match, in characters, leftmost first and without overlap.

    Matches whose ``group`` has fewer than ``least`` characters are dropped
    after matching, so they still hide what they cover.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def locate(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        return end, F.when(F.length(part["value"]) >= least, span)

    return F.when(text.rlike(pattern), _scan(parts, F.lit(0), locate)).otherwise(F.array().cast(f"array<{SPAN}>"))


def apart(runs: Column, known: Column) -> Column:
    """The ``runs`` that overlap none of the ``known`` spans; runs don't overlap each other.

    Both are gone through once, by start. A run is held back until the next
    one begins, as a known span may still start inside it.
    """
    last = F.struct(F.lit(2**31 - 1).alias("start"), F.lit(ORDER.index(RANDOM)).alias("rank"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("value"))

    def check(so_far: Column, span: Column) -> tuple[Column, Column]:
        is_run, held = span["rank"] == ORDER.index(RANDOM), so_far["held"]
        reach = F.when(is_run, so_far["reach"]).otherwise(F.greatest(so_far["reach"], span["end"]))
        holds = F.when(is_run, F.when(span["start"] >= so_far["reach"], span)).when(span["start"] >= held["end"], held)
        return F.struct(reach.alias("reach"), holds.alias("held")), F.when(is_run, held)

    nothing = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(SPAN).alias("held"))
    return F.when(F.size(runs) == 0, runs).otherwise(_scan(F.array_sort(F.concat(runs, known, F.array(last))), nothing, check))


def _neighbours(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each item and the next one."""
    return _with(items, lambda i: F.zip_with(F.slice(i, F.lit(1), F.greatest(F.size(i) - 1, F.lit(0))), F.slice(i, F.lit(2), F.size(i)), join))


def log_ratios(samples: DataFrame) -> Column | None:
    """Log-likelihood ratio of each pair of characters, random against ordinary, as one constant array.

    ``samples`` has ``value`` and ``secret``. Each model is the chance of a
    character after the one before it; where pairs are rare, the character's
    own frequency counts more. Without ordinary samples there is no model.
    """
    pairs = samples.select("secret", F.explode(_neighbours(F.split("value", ""), lambda a, b: F.concat(a, b))).alias("pair"))
    counts = {(r.secret, r.pair): r.n for r in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$")).groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()}
    if not any(not secret for secret, _ in counts):
        return None

    def chances(secret: bool) -> dict[str, float]:
        seen = {a + b: counts.get((secret, a + b), 0) for a in ALPHABET for b in ALPHABET}
        total = sum(seen.values()) + len(ALPHABET)
        alone = {b: (sum(seen[a + b] for a in ALPHABET) + 1) / total for b in ALPHABET}
        after = {a: sum(seen[a + b] for b in ALPHABET) for a in ALPHABET}
        return {pair: (n + 5 * alone[pair[1]]) / (after[pair[0]] + 5) for pair, n in seen.items()}

    random, ordinary = chances(True), chances(False)
    ratios = ",".join(f"{log(random[pair] / ordinary[pair]):.4f}" for pair in random)
    return F.split(F.lit(ratios), ",").cast("array<double>")


def log_ratio(value: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string of ``ALPHABET`` characters: above 0, random is likelier."""
    codes = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    return F.aggregate(_neighbours(codes, lambda a, b: F.get(ratios, a * len(ALPHABET) + b)), F.lit(0.0), lambda total, ratio: total + ratio)


def scan_secrets(
    docs: DataFrame,
    samples: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and ``spans``, sorted structs of ``start``, ``rank``, ``end`` and ``value``.

    ``rank`` is the place of the kind in ``ORDER``; ends are exclusive.
    Random strings that overlap a known format are left out. ``samples`` has
    labelled strings for the models (``value``, ``secret``); without it they
    learn from the documents: at most ``SAMPLE`` strings found by format,
    against the identifiers of about ``SAMPLE_DOCUMENTS`` documents. Null
    texts count as empty; repeated rows and null ids are scanned like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[spans(text, p, ORDER.index(kind), group, least) for kind, (p, group, least) in FORMATS.items()])
    rate = 1.0 if samples is not None else min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    chosen = F.shiftrightunsigned(F.xxhash64(F.lit(5), F.col(id_col), text), 11) < F.lit(int(rate * (1 << 53)))
    words = F.when(chosen, F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)))
    found = stage(
        docs.select(
            F.col(id_col).alias("id"),
            known.alias("known"),
            spans(text, RUN, ORDER.index(RANDOM)).alias("runs"),
            (words if samples is None else F.lit(None).cast("array<string>")).alias("words"),
        ),
        "secret_spans",
    )
    if samples is None:
        secrets = found.select(F.explode("known.value").alias("value")).orderBy(F.xxhash64("value")).limit(SAMPLE)
        samples = secrets.withColumn("secret", F.lit(True)).union(found.select(F.explode("words"), F.lit(False)))
    ratios = log_ratios(samples)
    if ratios is None:
        return found.select(F.col("id").alias(id_col), F.array_sort("known").alias("spans"))
    added = F.filter(apart(F.col("runs"), F.col("known")), lambda run: log_ratio(run["value"], ratios) >= LEAST_RATIO)
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", added)).alias("spans"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(ORDER)
    ]
    known = F.filter("spans", lambda s: s["rank"] < len(FORMATS))
    return found.select(
        "doc_id", *counts[:-1], F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[-1]
    )
