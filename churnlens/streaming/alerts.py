"""Alerts about customers whose newest record lifts them to the high-risk level.

Records are read as files land, which must happen in order of loading. Each
batch compares the scores of its records with the last one of each customer
before it. Its alerts and the new last scores are published together, with the
number of the batch, so an alert is given exactly once, also if a run stops and
starts again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.functions import strip_ws
from churnlens.operators import features as ft
from churnlens.operators.cleaning import coerce_numeric, missing_tokens
from churnlens.operators.detail import DETAIL_SCORE
from churnlens.schema import NUMERIC_COLUMNS
from churnlens.sources import sinks
from churnlens.sources.staging import stage
from churnlens.sources.tables import is_missing_path
from churnlens.streaming.snapshots import run_stream, snapshot_stream

ALERTS = "record_id long, customer_id string, loaded_at timestamp, churn_risk_score int, previous_score int"
LAST = "customer_id string, loaded long, record_id long, score int, batch long"
ALERTS_NAME = "high_risk_alerts"
LAST_NAME = "last_risk_scores"


def record_scores(raw: DataFrame) -> DataFrame:
    """Risk score of each record by itself: what is missing or unreadable adds nothing. Null ids are left out."""
    known = missing_tokens(raw, ["customer_id", *ft.RISK_COLUMNS]).where(F.col("customer_id").isNotNull())
    read = coerce_numeric(known, [c for c in ft.RISK_COLUMNS if c in NUMERIC_COLUMNS]).withColumns(
        {
            "contract_type": F.when(F.col("contract_type").isNotNull(), ft.canonical_contract()),
            "tech_support": strip_ws("tech_support"),
        }
    )
    return read.select("customer_id", F.unix_micros("loaded_at").alias("loaded"), "record_id", ft.risk_score().alias("score"))


def compared_scores(scores: DataFrame, last: DataFrame, threshold: int) -> DataFrame:
    """New ``scores`` in order after each customer's ``last`` one, with ``previous_score``, ``rises`` and ``newest``.

    ``rises`` marks records that reach the threshold from below it, ``newest``
    the one record of each customer to compare with next. Copies and records
    from before the last one seen don't rise.
    """
    rows = scores.withColumn("seen", F.lit(False)).unionByName(last.select(*scores.columns, F.lit(True).alias("seen")))
    customer = Window.partitionBy("customer_id")
    in_order = customer.orderBy("loaded", "record_id")
    place = F.struct("loaded", "record_id")
    before = F.coalesce("previous_score", F.lit(threshold - 1))
    return (
        rows.withColumns(
            {
                "previous_score": F.lag("score").over(in_order),
                "newest": F.lead("record_id").over(in_order).isNull(),
                "reached": F.max(F.when(F.col("seen"), place)).over(customer),
            }
        )
        .withColumn("rises", (F.col("reached").isNull() | (place > F.col("reached"))) & (F.col("score") >= threshold) & (before < threshold))
        .drop("seen", "reached")
    )


def given_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The alerts of all published batches."""
    try:
        runs = spark.read.text(sinks.marker_folder(output_dir)).select(F.col("value").alias("run_id"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], ALERTS)
    alerts = spark.read.schema(f"{ALERTS}, run_id string").parquet(sinks.dataset_folder(output_dir, ALERTS_NAME, "parquet"))
    return alerts.join(runs, "run_id", "left_semi").drop("run_id")


def run_high_risk_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    threshold: int = DETAIL_SCORE,
) -> DataFrame:
    """Read all files that have landed since the last run, and return all alerts given so far.

    A record gives an alert if it scores at least ``threshold`` and the
    customer's record before it did not, or there is none. How the files are
    split into batches makes no difference; by default one batch takes them all.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        try:
            last = sinks.read_published(session, output_dir, LAST_NAME, "parquet", LAST)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            last = session.createDataFrame([], LAST)
        done = last.agg(F.max("batch")).first()[0]
        if done is not None and batch_id <= done:
            return
        found = stage(compared_scores(batch, last, threshold).where("rises or newest"), "risk_scores")
        alerts = found.where("rises").select(
            "record_id", "customer_id", F.timestamp_micros("loaded").alias("loaded_at"), F.col("score").alias("churn_risk_score"), "previous_score"
        )
        newest = found.where("newest").select("customer_id", "loaded", "record_id", "score", F.lit(batch_id).cast("long").alias("batch"))
        sinks.publish({ALERTS_NAME: alerts, LAST_NAME: newest}, output_dir, formats=("parquet",))

    run_stream(record_scores(snapshot_stream(spark, source_dir, schema, max_files_per_trigger)), apply, checkpoint_dir)
    return given_alerts(spark, output_dir)
