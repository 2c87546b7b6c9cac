"""Join documents whose sets of word runs are similar, by PartEnum signatures.

Sets that may be linked have nearly the same size, so sizes are cut into
bands, and at most a fixed number of elements can differ within two bands
that touch. Cutting the domain of elements into more partitions than that
leaves a partition in which both sets are the same, and its content is a
signature that both have. So no link is missed.

Documents with equal sets are one node from the start. In each group of nodes
that share a signature, the one that shares most signatures overall is compared
with all others; such a node is in the middle of its copies, so this joins most
of what belongs together with as many comparisons as there are nodes.
Only where a group still spans several components are its other pairs looked
at, first by short sketches that can rule a link out. Nodes that these leave
together form clusters, and their whole sets are compared within a cluster until
all that are linked are connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.words import mix, shingle_hashes, short_batches, small, words
from churnlens.sources.staging import stage
from churnlens.sources.tables import read_table

#: Nodes of one group that a task compares with as many others at a time.
BLOCK = 1000
#: Elements of one cluster that a task compares with as many others at a time, or about so.
BLOCK_ELEMENTS = 1 << 20
#: Bits of the numbers by which the second read knows the nodes it needs.
NUMBER_BITS = 22


class Bands:
    """Bands of set sizes and the number of partitions in each, for a similarity in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.width = -log(percent / 100) * (1 + 1e-9)

    def band(self, size: int) -> int:
        return floor(log(size) / self.width)

    def most_different(self, sizes: int) -> int:
        """Elements that can differ between linked sets whose sizes have this sum."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    @cache
    def partitions(self, band: int) -> tuple[int, int]:
        """Number of partitions for a band and the one below, and how many of them linked sets agree in.

        There are so many that hardly any set leaves that many empty, if its
        size allows.
        """
        largest = floor(np.exp((band + 1) * self.width) + 1e-6)
        smallest = np.exp((band - 1) * self.width)
        different = self.most_different(2 * largest)
        for count in range(different + 2, 2 * different + 2):
            empty = count * np.exp(-smallest / count)
            if count - different > empty + 4 * empty**0.5:
                return count, count - different
        return different + 2, 2


def set_node(elements: np.ndarray) -> int:
    """A 64-bit number of a set of hashes, the same for equal sets."""
    return int(mix(mix(elements).sum(keepdims=True) + np.uint64(len(elements)))[0].astype(np.int64))


def signatures(elements: np.ndarray, bands: Bands) -> np.ndarray:
    """One signature per partition, for the band of the set and for the one above.

    A set with fewer empty partitions than linked sets agree in needs no
    signatures for them, which keeps sets that have nothing but an empty
    partition in common apart.
    """
    out = []
    own = bands.band(len(elements))
    for band in (own, own + 1):
        count, agree = bands.partitions(band)
        spread = mix(elements + np.uint64(band))
        place = (spread % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, np.uint64)
        np.add.at(sums, place, mix(spread))
        filled = np.bincount(place, minlength=count) > 0
        found = mix(sums + mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 32)))
        out.append(found if (~filled).sum() >= agree else found[filled])
    return np.concatenate(out).astype(np.int64)


def sketch(elements: np.ndarray) -> bytes:
    """Sums of one-byte hashes in a power of two of cells, from half as many to as many as there are elements.

    A cell that differs between two sets holds an element that differs.
    """
    cells = 1 << max(4, len(elements).bit_length() - 1)
    sums = np.bincount((elements % np.uint64(cells)).astype(np.int64), weights=(mix(elements) >> np.uint64(56)).astype(float), minlength=cells)
    return sums.astype(np.int64).astype(np.uint8).tobytes()


def folded(sketches: list[bytes], cells: int) -> np.ndarray:
    """Sketches of equal length as rows of ``cells`` cells."""
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1, cells).sum(axis=1, dtype=np.uint8)


def in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """The rows of large groups once for each pair of blocks ``i`` and ``j`` that they belong to.

    ``side`` is a row's own block where two different ones meet, else -1.
    """
    own, other = F.col("own"), F.col("other")
    return (
        rows.withColumn("blocks", blocks.cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least(own, other), "j": F.greatest(own, other), "side": F.when(own == other, -1).otherwise(own)})
        .drop("blocks", "own", "other")
    )


def possible_clusters(group: pd.DataFrame, bands: Bands) -> Iterator[tuple[int, int, int, int]]:
    """Nodes that their sketches allow to be linked to another component of a group.

    Nodes that such links lead to from each other are one cluster. For each node,
    gives the cluster's number and all its elements, the node and its root. Pairs
    with the middle of the group have been compared before. Where blocks of a
    group meet, only pairs across them are looked at.
    """
    nodes, roots, sizes, sides = (group[c].to_numpy() for c in ("node", "root", "size", "side"))
    open_ones = nodes != group["middle"].to_numpy()
    cells = min(map(len, group["sketch"]))
    rows = np.concatenate([folded([s], cells) for s in group["sketch"]])
    clusters = np.arange(len(group))
    for i in np.flatnonzero(open_ones):
        other = open_ones & (roots != roots[i]) & (clusters != clusters[i]) & ((sides != sides[i]) | (sides < 0))
        other = i + 1 + np.flatnonzero(other[i + 1 :])
        differ = (rows[other] != rows[i]).sum(axis=1)
        found = other[differ <= bands.most_different(sizes[other] + sizes[i])]
        if len(found):
            clusters[np.isin(clusters, clusters[found])] = clusters[i]
    for cluster in np.flatnonzero(np.bincount(clusters) > 1):
        own = np.flatnonzero(clusters == cluster)
        number = int(mix(nodes[own].view(np.uint64)).sum().astype(np.int64))
        for k in own:
            yield number, int(sizes[own].sum()), nodes[k], roots[k]


def cluster_links(group: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Links between the whole sets of a cluster, as few as connect all components that are linked."""
    nodes, roots = group["node"].to_numpy(), group["root"].to_numpy(copy=True)
    sets = [np.frombuffer(s, "<u8") for s in group["elements"]]
    sizes = np.array([len(s) for s in sets])
    elements, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marks = np.zeros(len(elements), np.int64)
    for i in range(len(group)):
        if (roots == roots[i]).all():
            return
        own = codes[ends[i] - sizes[i] : ends[i]]
        marks[own] = 1
        both = np.add.reduceat(marks[codes], ends - sizes)
        marks[own] = 0
        for j in np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both)):
            if roots[j] != roots[i]:
                yield nodes[i], nodes[j]
                roots[roots == roots[j]] = roots[i]


def plausible(pairs: DataFrame, sketches: DataFrame, bands: Bands) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sketches allow them to be linked."""
    side = lambda name: sketches.select(F.col("node").alias(name), F.struct("size", "sketch").alias(f"{name}_side"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(batch.column(c).field("size").to_numpy() for c in ("a_side", "b_side"))
            left, right = (np.array(batch.column(c).field("sketch").to_pylist(), dtype=object) for c in ("a_side", "b_side"))
            lengths = np.array([list(map(len, left)), list(map(len, right))])
            keep = np.zeros(len(sizes), bool)
            for m, n in np.unique(lengths, axis=1).T.tolist():
                own = np.flatnonzero((lengths[0] == m) & (lengths[1] == n))
                differ = (folded(left[own].tolist(), min(m, n)) != folded(right[own].tolist(), min(m, n))).sum(axis=1)
                keep[own] = differ <= bands.most_different(sizes[own])
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return joined.select("a", "b", "a_side", "b_side").mapInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose whole sets are similar enough."""
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("left")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("elements").alias("right")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                left, right = np.frombuffer(left, "<u8"), np.frombuffer(right, "<u8")
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def similar_documents(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    A document's set has its distinct runs of ``width`` words, or all its
    words as one run if there are fewer; words are split at ASCII white space
    and compared without ASCII case. Documents are linked when their sets
    have at least ``percent`` percent of their union in common. The component
    id is the smallest id that links lead to, the document's own included.

    Documents without words, or with null text, are linked with nothing.
    Repeated rows count as documents; null ids are linked like others but
    name a component only if it has no other id. Sets are known by 64-bit
    hashes.
    """
    with short_batches(docs.sparkSession):
        return _similar_documents(docs, percent, width, id_col, text_col)


def _similar_documents(docs: DataFrame, percent: int, width: int, id_col: str, text_col: str) -> DataFrame:
    bands = Bands(percent)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task share one list of signatures
        for batch in small(batches):
            sizes, nodes, sketches, found = [], [], [], []
            for text in batch.column("text").to_pylist():
                elements = np.unique(shingle_hashes(words(text), width))
                node = set_node(elements) if len(elements) else None
                new = node is not None and node not in seen
                sketches.append(sketch(elements) if new else None)
                if new:
                    seen.add(node)
                    made = signatures(elements, bands)
                    found.append((np.full(len(made), node), made))
                sizes.append(len(elements))
                nodes.append(node)
            names = ["id", "size", "node", "signature", "sketch"]
            ids = batch.column("id")
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.nulls(len(ids), pa.int64()), pa.array(sketches, pa.binary())], names
            )
            for start in range(0, len(found), 500):
                node, made = (np.concatenate(x) for x in zip(*found[start : start + 500]))
                none = pa.nulls(len(node), ids.type), pa.nulls(len(node), pa.int64())
                yield pa.RecordBatch.from_arrays([*none, pa.array(node), pa.array(made), pa.nulls(len(node), pa.binary())], names)

    # rows of documents pass through the same shuffle, spread by a number of their own
    group = Window.partitionBy("signature", "spread")
    signed = stage(
        texts.mapInArrow(sign, f"id {kind}, size long, node long, signature long, sketch binary")
        .withColumn("spread", F.when(F.col("size").isNotNull(), F.xxhash64("id", "node")))
        .withColumns({"first": F.min("node").over(group), "last": F.max("node").over(group)})
        .where("size is not null or first < last")
        .select("id", "size", "node", "signature", "sketch"),
        "jaccard_signatures",
    )
    members = signed.where("size is not null").select("id", "size", "node")
    shared = signed.where("size is null").select("signature", "node").distinct()
    busy = shared.groupBy("node").agg(F.count("*").alias("n"))
    middle = shared.join(busy, "node").groupBy("signature").agg(F.max(F.struct("n", "node"))["node"].alias("middle"))
    # a task sends the sketch of a set once
    sketches = signed.where("sketch is not null").select("node", "size", "sketch").dropDuplicates(["node"])
    sketches = stage(sketches.join(busy.select("node"), "node", "left_semi"), "jaccard_sketches")

    def sets_of(nodes: DataFrame) -> DataFrame:
        """The whole sets of ``nodes``, read again from the texts."""
        # a bitmap of fixed size, made by Spark, marks the numbers of the nodes that are needed
        number = F.shiftrightunsigned("node", 64 - NUMBER_BITS) + 1
        marks = (
            nodes.select(number.alias("number")).distinct()
            .groupBy(F.bitmap_bucket_number("number").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
        )
        wanted = np.zeros(1 << (NUMBER_BITS - 3), np.uint8)
        for part, bits in marks.collect():
            wanted[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
        wanted = docs.sparkSession.sparkContext.broadcast(wanted)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, seen = np.unpackbits(wanted.value, bitorder="little"), set()
            for batch in small(batches):
                rows = []
                for text in batch.column("text").to_pylist():
                    elements = np.unique(shingle_hashes(words(text), width))
                    node = set_node(elements) if len(elements) else None
                    if node is not None and node not in seen and numbers[(node >> (64 - NUMBER_BITS)) % (1 << NUMBER_BITS)]:
                        rows.append((node, elements.astype("<u8").tobytes()))
                        seen.add(node)
                node, elements = zip(*rows) if rows else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(elements, pa.binary())], ["node", "elements"])

        return stage(texts.select("text").mapInArrow(read, "node long, elements binary").dropDuplicates(["node"]), "jaccard_sets")

    with_middle = (
        shared.join(middle, "signature")
        .where("node != middle")
        .select(F.least("node", "middle").alias("a"), F.greatest("node", "middle").alias("b"))
        .distinct()
    )
    with_middle = stage(plausible(with_middle, sketches, bands), "jaccard_pairs")
    in_pairs = with_middle.select(F.explode(F.array("a", "b")).alias("node"))
    links = stage(verified(with_middle, sets_of(in_pairs), percent), "jaccard_links")
    found = components(links)

    # groups of more than two that still span several components; one of those with the same nodes
    rooted = shared.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_groups = (
        rooted.groupBy("signature")
        .agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"))
        .where("n > 2 and low < high")
        .groupBy("n", "nodes")
        .agg(F.min("signature").alias("signature"))
    )
    rows = in_blocks(rooted.join(open_groups.join(middle, "signature"), "signature"), F.ceil(F.col("n") / BLOCK))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(possible_clusters(rows, bands), columns=["cluster", "total", "node", "root"], dtype="int64")

    clusters = (
        rows.select("signature", "node", "root", "middle", "i", "j", "side")
        .join(sketches, "node")
        .groupBy("signature", "i", "j")
        .applyInPandas(search, "cluster long, total long, node long, root long")
        .distinct()
    )
    clusters = stage(clusters, "jaccard_clusters")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(cluster_links(rows, percent), columns=["a", "b"], dtype="int64")

    if not clusters.isEmpty():
        more = (
            in_blocks(clusters, F.ceil(F.col("total") / BLOCK_ELEMENTS))
            .join(sets_of(clusters), "node")
            .groupBy("cluster", "i", "j")
            .applyInPandas(link, "a long, b long")
        )
        found = components(links.union(stage(more, "jaccard_links")))

    rooted = members.select("id", "size", "node").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = stage(rooted.select("id", "size", "root"), "jaccard_roots")
    names = stage(rooted.where("size > 0").groupBy("root").agg(F.min("id").alias("component_id")), "jaccard_names")
    linked = rooted.where("size > 0").join(names, "root").select("id", "size", "component_id")
    alone = rooted.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def one_of_each_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The documents without those that links lead from to a smaller ``doc_id``.

    A document is known by its id (null last) and text, so one that repeats an id with
    another text is judged by its own text. Rows that repeat both stay or go
    together.
    """
    keyed = docs.withColumn("_document", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    found = similar_documents(keyed, percent, width, id_col="_document")
    dropped = found.where("_document > component_id").select("_document")
    return keyed.join(dropped, "_document", "left_anti").select(*docs.columns)


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 90 percent of their runs of three words."""
    return similar_documents(read_table(spark, sf_dir, "documents"), percent=90, width=3)
