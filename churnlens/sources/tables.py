"""Readers for the raw tables the retention jobs consume."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SNAPSHOTS = "subscriber_snapshots"
EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customer snapshots: one row per loaded record, every attribute as text."""
    return read_table(spark, base_dir, SNAPSHOTS)


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered file: name, feed, arrival time, header and declared rows."""
    return read_table(spark, base_dir, EXPORT_FILES)


def read_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw physical lines of the legacy feed's files."""
    return read_table(spark, base_dir, EXPORT_LINES)
