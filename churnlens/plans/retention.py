"""Jobs for the retention team over the raw snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import parse_number
from churnlens.functions.time import utc_midnight, utc_month
from churnlens.operators import features as ft
from churnlens.operators import notes
from churnlens.operators import retention as rt
from churnlens.operators.detail import high_risk_detail
from churnlens.operators.periods import status_periods
from churnlens.operators.segments import segment_changes, segment_extract
from churnlens.plans.batch import cleaning_of_latest, deduped_records, export_extracts, features_of, raw_snapshots
from churnlens.plans.history import CustomerHistory
from churnlens.schema import SEGMENT_DATASET
from churnlens.session import shared_folder
from churnlens.sources.staging import stage


def monthly_revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Why recurring revenue changed from one month end to the next."""
    return rt.monthly_revenue_bridge(raw_snapshots(spark, sf_dir))


def scored_latest(raw: DataFrame) -> DataFrame:
    """Risk score per customer; records with an unreadable senior-citizen value are set aside."""
    columns = ("customer_id", *ft.RISK_COLUMNS)
    clean = cleaning_of_latest(deduped_records(raw), quarantine=True, columns=columns).clean
    return ft.with_canonical_contract(clean).select("customer_id", ft.risk_score().alias("churn_risk_score"))


def before_last_month(raw: DataFrame) -> DataFrame:
    """The rows loaded before the last month with loads."""
    last_month = raw.agg(utc_midnight(F.max(utc_month("loaded_at"))).alias("start"))
    return raw.join(F.broadcast(last_month), F.col("loaded_at") < F.col("start")).drop("start")


def changes_since_last_month(raw: DataFrame) -> DataFrame:
    """High-risk customers now and before the last month with loads."""
    return rt.high_risk_changes(scored_latest(before_last_month(raw)), scored_latest(raw))


def high_risk_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers that entered, left or stayed in the high-risk group since the month before."""
    return changes_since_last_month(raw_snapshots(spark, sf_dir))


def risk_score_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many customers of each risk score churned in the month after."""
    raw = raw_snapshots(spark, sf_dir)
    outcomes = stage(rt.next_outcomes(raw), "backtest_outcomes")
    return rt.score_backtest(CustomerHistory(raw).features_of(outcomes.select("as_of", "customer_id")), outcomes)


def retention_curve_of(raw: DataFrame) -> DataFrame:
    """Retention curve of the customers whose own tenure can be read; a filled one tells nothing."""
    latest = deduped_records(raw).withColumn("tenure_known", parse_number("tenure_months").isNotNull())
    columns = ("churn_flag", "tenure_months", "contract_type")
    clean = cleaning_of_latest(latest, keep=("tenure_known",), columns=columns).clean
    return rt.retention_curve(ft.with_canonical_contract(clean.where("tenure_known")))


def retention_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated share of customers still subscribed after each month, by contract type."""
    return retention_curve_of(raw_snapshots(spark, sf_dir))


def churn_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How strongly each customer attribute is linked with churn."""
    return rt.churn_drivers(features_of(raw_snapshots(spark, sf_dir)))


def publish_state(raw: DataFrame, output_dir: str) -> str:
    """Publish both extracts of ``raw``, unreadable senior-citizen values set aside; returns the run id."""
    clean = cleaning_of_latest(deduped_records(raw), quarantine=True).clean
    features = stage(ft.customer_features(clean), "published_features")
    return export_extracts(segment_extract(features), high_risk_detail(features), output_dir)


def published_segment_changes(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the extracts as of the month before and as of now, and compare what their names show."""
    raw = raw_snapshots(spark, sf_dir)
    out = output_dir or f"{shared_folder(spark)}/published_segment_changes"
    publish_state(before_last_month(raw), out)
    publish_state(raw, out)
    return segment_changes(spark.table(f"{SEGMENT_DATASET}_previous"), spark.table(SEGMENT_DATASET))


def customer_status_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """History dimension: since when and until when each customer had a contract type and churn status."""
    return status_periods(raw_snapshots(spark, sf_dir))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of the customers first seen in a month, how many were still subscribed at the end of each later month."""
    return rt.cohort_retention(raw_snapshots(spark, sf_dir))


def churn_patterns(spark: SparkSession, sf_dir: str, min_share: float = 0.05) -> DataFrame:
    """Combinations of customer attributes with their churn, to find groups that leave more or less than others."""
    return rt.churn_patterns(features_of(raw_snapshots(spark, sf_dir)), min_share)


def note_churn_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that are more or less frequent in the support notes of customers who left."""
    return notes.note_churn_terms(raw_snapshots(spark, sf_dir))
