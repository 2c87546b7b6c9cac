"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

The first read groups documents by the length of their text and by a hash of
its first characters. Only documents whose group has more than one member can
have a copy, so only their whole content is hashed in the second read. Texts
never move between machines; hashes and ids do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.staging import stage
from churnlens.sources.tables import read_table


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[Column] = (),
    prefix_chars: int = 256,
    group_bits: int = 20,
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Documents are copies when their texts are equal after white-space runs
    became single spaces; null counts as empty. The smallest id of a group
    stays. Rows that repeat an id count as documents of their own and share
    its ``kept``; null ids come after all others, so a group without any id
    keeps all its rows. An empty table gives an empty result.

    Groups with more than one member are announced to the second read as at
    most ``2 ** group_bits`` numbers, which bounds that broadcast at any size
    of the corpus. A number shared by chance costs one more full hash and
    never a wrong group.
    """
    normal = normal_text(F.col(text_col))
    length = F.length(normal)
    group = F.xxhash64(length, F.xxhash64(F.substring(normal, 1, prefix_chars)))
    number = F.shiftrightunsigned(group, 64 - group_bits)

    shared = (
        docs.select(group.alias("group"))
        .groupBy("group")
        .count()
        .where("count > 1")
        .select(F.shiftrightunsigned("group", 64 - group_bits).alias("number"), F.lit(True).alias("shared"))
        .distinct()
    )
    rows = docs.select(F.col(id_col).alias("id"), F.struct(F.lit(0), *carry).alias("carry"), number.alias("number"), normal.alias("normal"))
    hashed = stage(
        rows.join(F.broadcast(shared), "number", "left").select(
            "id", "carry", F.when(F.col("shared"), F.sha2("normal", 256)).alias("full")
        ),
        "exact_dedup_hashes",
    )
    alone = hashed.where("full is null").select("id", "carry", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    several = hashed.where("full is not null")
    # written first, so that Spark can split the rows of a group of any size in the join
    groups = stage(
        several.groupBy("full").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "exact_dedup_groups"
    )
    out = alone.unionByName(several.join(groups, "full").select("id", "carry", "keep_id", "group_size"))
    names = hashed.schema["carry"].dataType.names[1:]
    return out.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col("carry")[name].alias(name) for name in names],
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays and the SHA-256 of its normalised text."""
    digest = F.sha2(normal_text(F.col("text")), 256).alias("text_sha256")
    return exact_duplicates(read_table(spark, sf_dir, "documents"), carry=[digest])
