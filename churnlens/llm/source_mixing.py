"""Mix sources to target weights by min-cost flow over membership patterns.

A document may belong to several sources. Documents with the same set of
sources form one pattern, so the corpus shrinks to a small network: patterns
on one side, source quotas on the other. The first pass over a pattern's
words costs nothing and each further pass costs more, so the cheapest flow
repeats as little as it can. Each pattern's share then becomes whole passes
over all its documents and one part pass over a seeded choice of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from churnlens.sources.staging import stage
from churnlens.sources.tables import read_table

Source = str | None
Weigh = Callable[[Sequence[Source]], Sequence[float]]

#: Groups of the seeded order that are summed before single documents are looked at.
ORDER_BITS = 14


def alternate_weights(sources: Sequence[Source]) -> list[float]:
    """5, 2, 1, 5, 2, 1, ... over the sources in order."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: int) -> list[float]:
    """Share ``total`` by weight; what a source can't hold in ``max_passes`` goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_to = [i for i, w in enumerate(weights) if w > 0]
    left = float(total)
    while open_to:
        share = left / sum(weights[i] for i in open_to)
        full = [i for i in open_to if weights[i] * share > max_passes * sizes[i]]
        if not full:
            for i in open_to:
                targets[i] = weights[i] * share
            break
        for i in full:
            targets[i] = float(max_passes * sizes[i])
            left -= targets[i]
        open_to = [i for i in open_to if i not in full]
    return targets


def cheapest_flow(sizes: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], max_passes: int) -> list[int]:
    """Words to take from each pattern so that quotas are met with the fewest repeats.

    ``members[p]`` are the sources of pattern ``p``. Pass ``k`` over a pattern
    holds its size and costs ``k`` a word. Flow is sent along the cheapest
    path that is left until none is.
    """
    start, end = len(sizes) + len(quotas), len(sizes) + len(quotas) + 1
    arcs: list[list[int]] = []  # to, room, cost; the arc back is the next or the one before
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        leaving[a].append(len(arcs))
        leaving[b].append(len(arcs) + 1)
        arcs.extend([[b, room, cost], [a, 0, -cost]])

    for p, size in enumerate(sizes):
        for k in range(max_passes):
            connect(start, p, size, k)
        for s in members[p]:
            connect(p, len(sizes) + s, max_passes * size, 0)
    for s, quota in enumerate(quotas):
        connect(len(sizes) + s, end, quota, 0)

    level = [0] * (end + 1)  # keeps all costs of the search at 0 or more
    while True:
        cost, via = {start: 0}, {}
        heap = [(0, start)]
        while heap:
            so_far, a = heapq.heappop(heap)
            if so_far > cost[a]:
                continue
            for i in leaving[a]:
                b, room, price = arcs[i]
                reached = so_far + price + level[a] - level[b]
                if room and reached < cost.get(b, reached + 1):
                    cost[b], via[b] = reached, i
                    heapq.heappush(heap, (reached, b))
        if end not in via:
            break
        level = [x + cost.get(i, cost[end]) for i, x in enumerate(level)]
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return [sum(arcs[i ^ 1][1] for i in leaving[start] if arcs[i][0] == p) for p in range(len(sizes))]


@dataclass
class Mix:
    """What the mix takes: source figures, and for each pattern the rule that picks its documents."""

    sources: list[tuple[Source, int, float]]
    rules: DataFrame


def _pattern(docs: DataFrame, source_col: str) -> Column:
    """Sorted distinct sources as text that is never null: ``=name``, or empty for an unknown source."""
    named = F.col(source_col)
    listed = named if isinstance(docs.schema[source_col].dataType, ArrayType) else F.array(named)
    listed = F.when(F.size(listed) > 0, listed).otherwise(F.array(F.lit(None).cast("string")))
    return F.array_sort(F.array_distinct(F.transform(listed, lambda x: F.coalesce(F.concat(F.lit("="), x.cast("string")), F.lit("")))))


def sized_documents(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The documents as ``doc`` with ``pattern``, ``size`` in words and ``place`` in the seeded order."""
    return docs.select(
        F.struct("*").alias("doc"),
        _pattern(docs, source_col).alias("pattern"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("place"),
    )


def plan_mix(sized: DataFrame, weigh: Weigh, max_passes: int) -> Mix:
    """Targets, flow and picking rules for ``sized`` rows of ``pattern``, ``size`` and ``place``.

    Sums by pattern reach the driver, one row for each set of sources that
    occurs. The part pass goes through the documents in seeded order and takes
    each that still fits. One more is taken if it brings the total nearer, the
    best fitting of all.
    """
    spark = sized.sparkSession
    totals = sorted((tuple(r.pattern), r.size) for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect())
    sources = sorted({s for pattern, _ in totals for s in pattern}, key=lambda s: (s == "", s))
    number = {s: i for i, s in enumerate(sources)}
    sizes = [size for _, size in totals]
    members = [[number[s] for s in pattern] for pattern, _ in totals]
    within = [sum(size for size, m in zip(sizes, members) if i in m) for i in range(len(sources))]
    names: list[Source] = [s[1:] if s else None for s in sources]
    targets = source_targets(within, weigh(names), sum(sizes), max_passes)
    flow = cheapest_flow(sizes, members, [round(t) for t in targets], max_passes)

    passes = {p: f // s if s else 0 for (p, s), f in zip(totals, flow)}
    gaps = {p: f % s if s else 0 for (p, s), f in zip(totals, flow)}
    stretches: dict[tuple[str, ...], list[tuple[int | None, int | None, int]]] = {p: [] for p in passes}
    # each round takes what fits up to the first document that does not, and the next goes on behind that one
    after: dict[tuple[str, ...], int | None] = {p: None for p, gap in gaps.items() if gap}
    while after:
        ends = _next_ends(sized, [(list(p), place, gaps[p]) for p, place in after.items()])
        for p, place in list(after.items()):
            until, taken = ends.get(p, (None, 0))
            if taken:
                stretches[p].append((place, until, gaps[p]))
                gaps[p] -= taken
            after[p] = until
            if until is None or not gaps[p]:
                del after[p]

    rules = spark.createDataFrame(
        [(list(p), passes[p], stretches[p], gaps[p]) for p in passes],
        "pattern array<string>, passes long, stretches array<struct<after:long,until:long,most:long>>, gap long",
    )
    fits = (
        sized.select("pattern", "size", "place")
        .join(F.broadcast(rules), "pattern")
        .where(F.expr("size > 0 and abs(gap - size) < gap") & ~_in_part_pass())
        .groupBy("pattern")
        .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "place")).alias("fit"))
    )
    fit = {tuple(r.pattern): r.fit.place for r in fits.collect()}
    return Mix(
        list(zip(names, within, targets)),
        spark.createDataFrame(
            [(list(p), passes[p], stretches[p], fit.get(p)) for p in passes],
            "pattern array<string>, passes long, stretches array<struct<after:long,until:long,most:long>>, fit long",
        ),
    )


def _next_ends(sized: DataFrame, open_ones: list[tuple[list[str], int | None, int]]) -> dict[tuple[str, ...], tuple[int | None, int]]:
    """For each pattern, the place of the first document that no longer fits, and the words before it.

    ``open_ones`` are patterns, the place behind which to start, and the words
    that are missing. Documents with more words than that are passed over.
    """
    state = F.broadcast(sized.sparkSession.createDataFrame(open_ones, "pattern array<string>, after long, gap long"))
    fitting = (
        sized.select("pattern", "size", "place", F.shiftright("place", 64 - ORDER_BITS).alias("part"))
        .join(state, "pattern")
        .where("size > 0 and size <= gap and (after is null or place > after)")
    )
    # the group of the order in which the words are enough, then the document
    groups = fitting.groupBy("pattern", "gap", "part").agg(F.sum("size").alias("size")).withColumn("running", F.sum("size").over(_by_pattern("part")))
    edges = groups.groupBy("pattern").agg(
        F.min(F.when(F.col("running") > F.col("gap"), F.col("part"))).alias("edge"),
        F.coalesce(F.max(F.when(F.col("running") <= F.col("gap"), F.col("running"))), F.lit(0)).alias("before"),
    )
    edges = [(r.pattern, r.edge, r.before) for r in edges.collect()]
    ends: dict[tuple[str, ...], tuple[int | None, int]] = {tuple(p): (None, before) for p, _, before in edges}
    cut = [e for e in edges if e[1] is not None]
    if cut:
        near = (
            fitting.join(F.broadcast(sized.sparkSession.createDataFrame(cut, "pattern array<string>, edge long, before long")), "pattern")
            .where("part = edge")
            .withColumn("running", F.col("before") + F.sum("size").over(_by_pattern("place")))
        )
        near = near.groupBy("pattern").agg(
            F.min(F.when(F.col("running") > F.col("gap"), F.col("place"))).alias("until"),
            F.coalesce(F.max(F.when(F.col("running") <= F.col("gap"), F.col("running"))), F.first("before")).alias("taken"),
        )
        ends |= {tuple(r.pattern): (r.until, r.taken) for r in near.collect()}
    return ends


def _in_part_pass() -> Column:
    """Whether a document fits in one of the ``stretches`` of its pattern."""
    return F.expr(
        "size > 0 and exists(stretches, s -> (s.after is null or place > s.after) and (s.until is null or place < s.until) and size <= s.most)"
    )


def _by_pattern(order: str):
    from pyspark.sql import Window

    return Window.partitionBy("pattern").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)


def with_copies(sized: DataFrame, mix: Mix) -> DataFrame:
    """``sized`` rows with ``copies``, the number of times the mix takes each document."""
    part = _in_part_pass() | F.col("place").eqNullSafe(F.col("fit"))
    copies = F.col("passes") + part.cast("long")
    return sized.join(F.broadcast(mix.rules), "pattern").withColumn("copies", copies).drop("passes", "stretches", "fit")


def mix_sources(
    docs: DataFrame,
    weigh: Weigh = alternate_weights,
    max_passes: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mixed corpus: every taken document, repeated as often as the mix takes it.

    ``source_col`` holds one source or an array of them; null and empty stand
    for an unknown source. ``weigh`` gives weights for the sources in code
    point order, the unknown one last. The mix has as many words as ``docs``.
    Rows alike in id and text are taken or left together. Documents without
    words follow their source's passes. An empty table gives an empty mix.
    """
    sized = sized_documents(docs, seed, id_col, text_col, source_col)
    mix = plan_mix(stage(sized.drop("doc"), "mix_sizes"), weigh, max_passes)
    taken = with_copies(sized, mix).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*")


def mixed_sizes(docs: DataFrame, weigh: Weigh = alternate_weights, max_passes: int = 3, seed: int = 17) -> DataFrame:
    """One row per document of one source: its words, its source's words and target, and the words taken from it."""
    spark = docs.sparkSession
    sized = stage(
        sized_documents(docs, seed, "doc_id", "text", "source").withColumn("doc", F.struct("doc.doc_id")), "mix_sizes"
    )
    mix = plan_mix(sized, weigh, max_passes)
    sources = spark.createDataFrame(
        [([f"={name}" if name is not None else ""], size, target) for name, size, target in mix.sources],
        "pattern array<string>, source_size long, target double",
    )
    return (
        with_copies(sized, mix)
        .join(F.broadcast(sources), "pattern")
        .select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much a mix with source weights 5, 2, 1 repeating takes of every document."""
    return mixed_sizes(read_table(spark, sf_dir, "documents"))
