"""Intermediate tables written to the shared folder to cut lineage.

A staged table is computed once, survives the loss of any executor, and
lets several later jobs (statistics, row transforms, two extracts) read
the same rows instead of recomputing a shuffle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlens.session import run_folder


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared folder and read it back."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
