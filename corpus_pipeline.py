"""Prepare a folder of documents for training a language model.

Each stage works on all that the one before it kept, and writes its result to
the shared folder, so a lost executor costs at most a part of one stage. The
result lists where each document's token ids are in the token file that the
last stage writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.decontamination import clean_of_benchmark
from churnlens.llm.jaccard_join import one_of_each_group
from churnlens.llm.language_id import known_language
from churnlens.llm.source_mixing import mix_sources
from churnlens.llm.token_files import token_file_of
from churnlens.sources.staging import stage
from churnlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and fill in missing languages."""
    return known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its runs of five words."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten words in a row of a benchmark item, or a shorter item as a whole."""
    return clean_of_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words."""
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token file; one row per document with its place, size and checksum in it."""
    return token_file_of(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token file", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
