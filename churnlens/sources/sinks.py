"""CSV and Parquet sinks with an all-or-nothing publish step.

Each publication writes every dataset of a run into new folders and,
only after all of them succeeded, adds a one-line marker naming the run
under ``_published``. Readers resolve the newest marker, so a run that
stops midway is never visible, a rerun replaces what readers see, and no
earlier file is deleted or overwritten in place. Layout::

    <output>/<name>.csv/run_id=<id>/         headed CSV part files
    <output>/<name>.parquet/run_id=<id>/
    <output>/data_dictionary.md/run_id=<id>/
    <output>/_published/run_id=<id>/         marker, written last

Run ids sort by time, so the newest marker is the greatest id.
:mod:`churnlens.sources.catalog` gives the newest run names that never change.
Old run folders stay until the operator's retention policy removes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from churnlens.session import new_run_id

# CSV dialect of the published files: header row, RFC 4180 quoting with
# doubled quotes, null as an empty field, text written exactly as it is.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
# A quoted empty field ("") is read as this marker and then turned back into
# the empty string, so an empty text and a null (an empty, unquoted field)
# stay distinct through a CSV round trip.
EMPTY_MARKER = "\u0001empty\u0001"
FORMATS = ("csv", "parquet")
DICTIONARY_NAME = "data_dictionary.md"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV dataset to a new path (fails if the path exists)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV dataset written by :func:`write_csv` with its typed schema."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("emptyValue", EMPTY_MARKER).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in text})


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet dataset to a new path; any failure fails the job."""
    df.write.mode("errorifexists").parquet(path)


def dataset_folder(output_dir: str, name: str, fmt: str) -> str:
    """The folder with all runs of a dataset."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    return f"{output_dir.rstrip('/')}/{name}.{fmt}"


def dataset_path(output_dir: str, run_id: str, name: str, fmt: str) -> str:
    return f"{dataset_folder(output_dir, name, fmt)}/run_id={run_id}"


def dictionary_path(output_dir: str, run_id: str) -> str:
    return f"{output_dir.rstrip('/')}/{DICTIONARY_NAME}/run_id={run_id}"


def marker_folder(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/_published"


def publish(
    datasets: Mapping[str, DataFrame],
    output_dir: str,
    formats: Iterable[str] = FORMATS,
    dictionary: DataFrame | None = None,
) -> str:
    """Write every dataset in every format into a new run folder, then publish the run.

    Parquet is written first and the CSV copy is made from the written
    Parquet, so both formats hold the same rows and the inputs are computed
    once. ``dictionary`` is a DataFrame ``(line_no, text)`` written as one
    ordered text file. Returns the run id.
    """
    if not datasets:
        raise ValueError("nothing to publish")
    formats = list(formats)
    spark = next(iter(datasets.values())).sparkSession
    run_id = new_run_id()
    for name, df in datasets.items():
        parquet_path = dataset_path(output_dir, run_id, name, "parquet")
        write_parquet(df, parquet_path)
        if "csv" in formats:
            write_csv(spark.read.parquet(parquet_path), dataset_path(output_dir, run_id, name, "csv"))
    if dictionary is not None:
        (
            dictionary.repartition(1)
            .sortWithinPartitions("line_no")
            .select("text")
            .write.mode("errorifexists")
            .text(dictionary_path(output_dir, run_id))
        )
    spark.createDataFrame([(run_id,)], "value string").repartition(1).write.mode("errorifexists").text(
        f"{marker_folder(output_dir)}/run_id={run_id}"
    )
    return run_id


def latest_run(spark: SparkSession, output_dir: str) -> str:
    """The newest published run id under ``output_dir``."""
    row = spark.read.text(marker_folder(output_dir)).agg(F.max("value").alias("run")).first()
    if row is None or row["run"] is None:
        raise FileNotFoundError(f"nothing published under {output_dir}")
    return row["run"]


def read_published(
    spark: SparkSession,
    output_dir: str,
    name: str,
    fmt: str,
    schema: StructType | None,
    run_id: str | None = None,
) -> DataFrame:
    """Read a dataset of the newest (or the given) published run with its schema."""
    run_id = run_id or latest_run(spark, output_dir)
    path = dataset_path(output_dir, run_id, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_dictionary(spark: SparkSession, output_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or latest_run(spark, output_dir)
    return spark.read.text(dictionary_path(output_dir, run_id))
