"""Data-quality, history and delivery jobs over the raw tables, one per named query.

Each job takes a Spark session and the folder holding the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import drift
from churnlens.operators import features as ft
from churnlens.operators import quality as qo
from churnlens.plans.batch import cleaning_of_latest, cleaning_run, deduped_records, raw_snapshots
from churnlens.session import shared_folder
from churnlens.sources import sinks
from churnlens.sources.staging import stage
from churnlens.sources.tables import read_export_files


def customer_snapshot_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer: records, first and last seen, last record, contracts seen, ever churned."""
    return qo.customer_snapshot_history(raw_snapshots(spark, sf_dir))


def churn_flag_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer with two or more records: how often the churn flag flipped each way."""
    return qo.churn_flag_transitions(raw_snapshots(spark, sf_dir))


def monthly_churn_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Churn rate per month of extraction over each customer's latest record in that month."""
    return qo.monthly_churn_trend(raw_snapshots(spark, sf_dir))


def late_record_report(spark: SparkSession, sf_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Per load date: records, late records, largest delay and late share."""
    return qo.late_record_report(raw_snapshots(spark, sf_dir), threshold_hours)


def reload_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records loaded more than once with their copy counts.

    The table of distinct records is written to the shared folder as a side
    output, so later jobs can read each record once. It holds the copy counts
    too, so the report is read from it.
    """
    return qo.reload_duplicates(stage(qo.distinct_records(raw_snapshots(spark, sf_dir)), "distinct_records"))


def manifest_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each delivered file's declared row count against the records loaded from it."""
    return qo.manifest_reconcile(read_export_files(spark, sf_dir), raw_snapshots(spark, sf_dir))


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Present, missing, distinct and unparseable values of every raw attribute column."""
    return qo.raw_column_profile(raw_snapshots(spark, sf_dir))


def customer_id_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids that differ only by case or surrounding white space."""
    return qo.customer_id_variants(raw_snapshots(spark, sf_dir))


def file_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Required columns missing from each delivered file's header."""
    return qo.file_header_check(read_export_files(spark, sf_dir))


def file_quality_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per non-legacy file: records with a missing id, an unreadable number or flag."""
    return qo.file_quality_scorecard(read_export_files(spark, sf_dir), raw_snapshots(spark, sf_dir))


def senior_flag_quarantine(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set aside surviving records whose senior-citizen value cannot be read, and clean the others.

    Publishes the tables ``quarantined_customers``, which is returned, and
    ``clean_customers``.
    """
    out = output_dir or f"{shared_folder(spark)}/senior_flag_quarantine"
    latest = stage(deduped_records(raw_snapshots(spark, sf_dir)), "latest_records")
    tables = {
        "quarantined_customers": qo.senior_flag_quarantine(latest),
        "clean_customers": cleaning_of_latest(latest, quarantine=True).clean,
    }
    run_id = sinks.publish(tables, out, formats=("parquet",))
    return sinks.read_published(spark, out, "quarantined_customers", "parquet", None, run_id)


def churn_by_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Churn and revenue at risk by the feed of each customer's surviving record."""
    run = cleaning_run(raw_snapshots(spark, sf_dir), keep=("source_file",))
    features = ft.customer_features(run.clean)
    return qo.churn_by_feed(features, read_export_files(spark, sf_dir))


def monthly_input_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per load month and raw column: how far the delivered values moved from those of the month before."""
    return drift.monthly_input_drift(raw_snapshots(spark, sf_dir))
