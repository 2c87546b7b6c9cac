"""Batch jobs over the raw snapshot table, one function per named query.

Each job takes a Spark session and the folder holding the raw tables
(``subscriber_snapshots.parquet`` and friends) and returns a DataFrame; it
runs the pipeline up to and including its own step. Record order is
``record_id``. Jobs that write output take an ``output_dir``; when it is
omitted they write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import audit as audit_ops
from churnlens.operators import cleaning as cl
from churnlens.operators import detail as dt
from churnlens.operators import dictionary as dd
from churnlens.operators import features as ft
from churnlens.operators import segments as sg
from churnlens.functions import small_int_problem
from churnlens.schema import (
    CONSTANT_FILL_COLUMNS,
    DETAIL_DATASET,
    DETAIL_SCHEMA,
    ENGAGEMENT_COLUMNS,
    MEDIAN_COLUMNS,
    MODE_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    SEGMENT_DATASET,
    SEGMENT_KEYS,
    SEGMENT_SCHEMA,
    require_columns,
)
from churnlens.session import shared_folder
from churnlens.sources import sinks
from churnlens.sources.catalog import name_datasets
from churnlens.sources.staging import stage
from churnlens.sources.tables import read_snapshots


@dataclass
class CleaningRun:
    """The frames of one cleaning pass, for jobs that stop part way.

    ``parsed`` holds the deduplicated rows with flag and numbers parsed;
    ``typed`` has the strict cast of the senior-citizen value as well.
    ``clean`` and ``imputed`` have ``columns`` only; their statistics are
    computed on first use.
    """

    raw: DataFrame
    deduped: DataFrame
    parsed: DataFrame
    typed: DataFrame
    keep: tuple[str, ...] = ()
    columns: tuple[str, ...] = tuple(REQUIRED_COLUMNS)

    @cached_property
    def clean(self) -> DataFrame:
        stats = cl.needed_statistics(self.parsed, self.columns)
        return cl.clean_typed(self.typed, stats, columns=self.columns).select(*self.columns, *self.keep)

    @cached_property
    def imputed(self) -> DataFrame:
        stats = cl.needed_statistics(self.parsed, self.columns, bounds=False)
        return cl.impute(self.typed, stats, columns=self.columns).select(*self.columns, *self.keep)


def raw_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw snapshot table, checked for the 20 required columns before any job runs."""
    return require_columns(read_snapshots(spark, sf_dir))


def cleaning_run(
    raw: DataFrame,
    staged: bool = True,
    keep: tuple[str, ...] = (),
    strict: bool = True,
    columns: tuple[str, ...] = REQUIRED_COLUMNS,
) -> CleaningRun:
    """Dedup and parse once; the statistics are derived on first use.

    With ``staged`` the deduplicated, parsed rows are written to the shared
    folder first, so the statistics and the row transforms read one table
    instead of each recomputing the dedup shuffle. The senior-citizen value
    is cast before that write, so a surviving value that cannot be read fails
    the job whatever columns it returns. With ``strict`` false it stays text
    until it is read, for jobs on other columns. ``keep`` names raw columns of
    the surviving record (such as ``source_file``) to carry through, and
    ``columns`` the cleaned columns that are wanted, if not all.
    """
    deduped = deduped_records(raw)
    return replace(cleaning_of_latest(deduped, staged, keep, strict=strict, columns=columns), raw=raw)


def cleaning_of_latest(
    deduped: DataFrame,
    staged: bool = True,
    keep: tuple[str, ...] = (),
    quarantine: bool = False,
    strict: bool = True,
    columns: tuple[str, ...] = REQUIRED_COLUMNS,
) -> CleaningRun:
    """Cleaning pass over rows that are already one latest record per customer.

    With ``quarantine`` the records whose senior-citizen value cannot be read
    are set aside before any statistic is taken, instead of failing the job.
    """
    parsed = cl.coerce_numeric(cl.normalize_flag(deduped.select(*REQUIRED_COLUMNS, *keep)))
    if quarantine:
        parsed = parsed.where(small_int_problem("senior_citizen").isNull())
    inputs = {*columns, *cl.statistics_inputs(columns), *(["senior_citizen"] if strict else [])}
    inputs = [c for c in REQUIRED_COLUMNS if c in inputs]
    if staged and strict:
        typed = parsed = stage(cl.strict_int_cast(parsed).select(*inputs, *keep), "parsed_customers")
    else:
        parsed = parsed.select(*inputs, *keep)
        parsed = stage(parsed, "parsed_customers") if staged else parsed
        typed = cl.strict_int_cast(parsed) if "senior_citizen" in inputs else parsed
    return CleaningRun(deduped, deduped, parsed, typed, tuple(keep), tuple(columns))


def segment_extract_of_latest(latest: DataFrame) -> DataFrame:
    """Segment extract over a latest-record table, quarantining unreadable senior-citizen values."""
    return sg.segment_extract(ft.customer_features(cleaning_of_latest(latest, quarantine=True).clean))


def deduped_records(raw: DataFrame) -> DataFrame:
    """Latest record per customer id with missing-value tokens as nulls.

    Only the id needs its tokens resolved before grouping; the other
    columns are cleaned after the dedup, on far fewer rows.
    """
    keyed = cl.missing_tokens(raw, columns=["customer_id"])
    return cl.missing_tokens(cl.dedup_keep_last(keyed))


def features_of(raw: DataFrame) -> DataFrame:
    return ft.customer_features(cleaning_run(raw).clean)


def _features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return features_of(raw_snapshots(spark, sf_dir))


# -- raw and cleaning steps -------------------------------------------------


def missing_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw row with missing-value tokens turned into nulls."""
    return cl.missing_tokens(raw_snapshots(spark, sf_dir)).select("record_id", *REQUIRED_COLUMNS)


def schema_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw table after the required-column check, as its 20 text columns."""
    return raw_snapshots(spark, sf_dir).select(*REQUIRED_COLUMNS)


def dedup_keep_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last record of each customer id, whole, with its record id."""
    return deduped_records(raw_snapshots(spark, sf_dir)).select("record_id", *REQUIRED_COLUMNS)


def normalize_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = cleaning_run(raw_snapshots(spark, sf_dir), staged=False)
    return run.typed.select("customer_id", "churn_flag")


def coerce_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = cleaning_run(raw_snapshots(spark, sf_dir), staged=False)
    return run.typed.select("customer_id", *NUMERIC_COLUMNS)


def strict_int_cast(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = cleaning_run(raw_snapshots(spark, sf_dir), staged=False)
    return run.typed.select("customer_id", "senior_citizen")


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("customer_id", *MEDIAN_COLUMNS)
    return cleaning_run(raw_snapshots(spark, sf_dir), strict=False, columns=columns).imputed


def impute_derived(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("customer_id", "total_charges")
    return cleaning_run(raw_snapshots(spark, sf_dir), strict=False, columns=columns).imputed


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("customer_id", *MODE_COLUMNS)
    return cleaning_run(raw_snapshots(spark, sf_dir), strict=False, columns=columns).imputed


def impute_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("customer_id", *CONSTANT_FILL_COLUMNS)
    return cleaning_run(raw_snapshots(spark, sf_dir), strict=False, columns=columns).imputed


def winsorize(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("customer_id", "tenure_months", "monthly_charges")
    return cleaning_run(raw_snapshots(spark, sf_dir), strict=False, columns=columns).clean


def clean_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One cleaned, typed row per customer id."""
    return cleaning_run(raw_snapshots(spark, sf_dir)).clean


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fifteen rows describing what cleaning removed, filled and clamped."""
    run = cleaning_run(raw_snapshots(spark, sf_dir), strict=False)
    return audit_ops.cleaning_audit(run.raw, cl.cleaning_statistics(run.parsed))


# -- features ----------------------------------------------------------------


def _clean_columns(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Customer id and the given columns of the clean customers, with the contract type in canonical form."""
    clean = cleaning_run(raw_snapshots(spark, sf_dir), columns=("customer_id", *columns)).clean
    return ft.with_canonical_contract(clean) if "contract_type" in columns else clean


def tenure_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = _clean_columns(spark, sf_dir, "tenure_months")
    return clean.select("customer_id", ft.tenure_band().alias("tenure_group"))


def charge_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = _clean_columns(spark, sf_dir, "monthly_charges")
    return clean.select("customer_id", ft.charge_band().alias("monthly_charges_group"))


def canonical_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _clean_columns(spark, sf_dir, "contract_type")


def risk_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = _clean_columns(spark, sf_dir, *ft.RISK_COLUMNS)
    return clean.select("customer_id", ft.risk_score().alias("churn_risk_score"))


def revenue_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = _clean_columns(spark, sf_dir, "churn_flag", "monthly_charges")
    return clean.select("customer_id", ft.revenue_at_risk().alias("monthly_revenue_at_risk"))


def projected_clv(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = _clean_columns(spark, sf_dir, "contract_type", "monthly_charges")
    return clean.select("customer_id", ft.projected_clv().alias("projected_clv"))


def engagement_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = _clean_columns(spark, sf_dir, *ENGAGEMENT_COLUMNS)
    return clean.select("customer_id", ft.engagement_score().alias("engagement_score"))


def customer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean customers plus bands, canonical contract, score, revenue, value and engagement."""
    return _features(spark, sf_dir)


# -- segments and dashboard views ---------------------------------------------


def segment_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sg.segment_aggregate(_features(spark, sf_dir))


def high_risk_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sg.high_risk_count(_features(spark, sf_dir))


def round_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    rounded = sg.round_measures(sg.segment_aggregate(_features(spark, sf_dir)))
    return rounded.select(*SEGMENT_KEYS, *sg.ROUNDING)


def segment_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The BI segment extract, sorted by its six keys."""
    return sg.segment_extract(_features(spark, sf_dir))


def churn_rate_by_tenure(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sg.churn_rate_by_tenure(_features(spark, sf_dir))


def risk_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sg.risk_heatmap(_features(spark, sf_dir))


def segment_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sg.segment_rollup(_features(spark, sf_dir))


def dashboard_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sg.dashboard_kpis(_features(spark, sf_dir))


# -- high-risk detail -----------------------------------------------------------


def high_risk_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dt.high_risk_filter(_features(spark, sf_dir)).select("customer_id", "churn_risk_score")


def top_k_risk(spark: SparkSession, sf_dir: str, top_n: int = dt.DEFAULT_TOP_N) -> DataFrame:
    return dt.top_k_risk(dt.high_risk_filter(_features(spark, sf_dir)), top_n)


def detail_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dt.detail_projection(_features(spark, sf_dir))


def high_risk_detail(spark: SparkSession, sf_dir: str, top_n: int = dt.DEFAULT_TOP_N) -> DataFrame:
    """The highest-risk customers scoring at least 50, capped at ``top_n``, in fifteen columns."""
    return dt.high_risk_detail(_features(spark, sf_dir), top_n)


def data_dictionary(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish both extracts with the dictionary as a text file beside them; returns the dictionary."""
    out = _output_dir(spark, output_dir, "data_dictionary")
    features = _features(spark, sf_dir)
    run_id = export_extracts(sg.segment_extract(features), dt.high_risk_detail(features), out)
    return dd.data_dictionary(
        sinks.read_published(spark, out, SEGMENT_DATASET, "parquet", SEGMENT_SCHEMA, run_id),
        sinks.read_published(spark, out, DETAIL_DATASET, "parquet", DETAIL_SCHEMA, run_id),
    )


# -- sinks and the whole job --------------------------------------------------


def _output_dir(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return output_dir or f"{shared_folder(spark)}/{purpose}"


def csv_sink(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the segment extract as headed CSV under its fixed name and return it as read back."""
    out = _output_dir(spark, output_dir, "csv_sink")
    run_id = sinks.publish({SEGMENT_DATASET: segment_extract(spark, sf_dir)}, out, formats=("csv",))
    name_datasets(spark, out, run_id, {SEGMENT_DATASET: SEGMENT_SCHEMA}, ("csv",))
    return sinks.read_published(spark, out, SEGMENT_DATASET, "csv", SEGMENT_SCHEMA, run_id)


def parquet_sink(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the high-risk detail as Parquet under its fixed name and return it as read back."""
    out = _output_dir(spark, output_dir, "parquet_sink")
    run_id = sinks.publish({DETAIL_DATASET: high_risk_detail(spark, sf_dir)}, out, formats=("parquet",))
    name_datasets(spark, out, run_id, {DETAIL_DATASET: DETAIL_SCHEMA}, ("parquet",))
    return sinks.read_published(spark, out, DETAIL_DATASET, "parquet", DETAIL_SCHEMA, run_id)


def export_extracts(
    segments: DataFrame,
    detail: DataFrame,
    output_dir: str,
) -> str:
    """Publish both extracts as CSV and Parquet plus the data dictionary; returns the run id.

    The catalog names ``churn_tableau_extract`` and ``churn_high_risk_detail``
    then show this run.
    """
    dictionary = dd.dictionary_lines(dd.data_dictionary(segments, detail))
    run_id = sinks.publish({SEGMENT_DATASET: segments, DETAIL_DATASET: detail}, output_dir, dictionary=dictionary)
    name_datasets(segments.sparkSession, output_dir, run_id, {SEGMENT_DATASET: SEGMENT_SCHEMA, DETAIL_DATASET: DETAIL_SCHEMA})
    return run_id


def export_extracts_job(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish both extracts and return the detail as read back from Parquet."""
    out = _output_dir(spark, output_dir, "export_extracts")
    features = _features(spark, sf_dir)
    run_id = export_extracts(sg.segment_extract(features), dt.high_risk_detail(features), out)
    return sinks.read_published(spark, out, DETAIL_DATASET, "parquet", DETAIL_SCHEMA, run_id)


@dataclass
class RunResult:
    run_id: str
    output_dir: str
    summary: dict


def run_churn_extract(
    raw: DataFrame,
    output_dir: str,
    top_n: int = dt.DEFAULT_TOP_N,
) -> RunResult:
    """The whole batch job on a raw snapshot frame.

    Checks the required columns before any work, cleans and scores once
    (written to the shared folder so both extracts read the same rows),
    then publishes the segment extract, the detail, and the dictionary in
    one all-or-nothing step. A surviving record with an unusable senior
    citizen value fails the job before anything is published.
    """
    require_columns(raw)
    spark = raw.sparkSession
    features = stage(features_of(raw), "churn_extract_features")
    segments = sg.segment_extract(features)
    detail = dt.high_risk_detail(features, top_n)
    run_id = export_extracts(segments, detail, output_dir)
    seg_back = sinks.read_published(spark, output_dir, SEGMENT_DATASET, "parquet", SEGMENT_SCHEMA, run_id)
    det_back = sinks.read_published(spark, output_dir, DETAIL_DATASET, "parquet", DETAIL_SCHEMA, run_id)
    summary = audit_ops.run_summary(raw, features, seg_back, det_back).first().asDict()
    return RunResult(run_id=run_id, output_dir=output_dir, summary=summary)


def churn_extract_run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole job and return the segment extract as read back from its CSV."""
    out = _output_dir(spark, output_dir, "churn_extract_run")
    result = run_churn_extract(raw_snapshots(spark, sf_dir), out)
    return sinks.read_published(spark, out, SEGMENT_DATASET, "csv", SEGMENT_SCHEMA, result.run_id)


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row: rows and columns loaded, customers, segment rows and detail rows."""
    raw = raw_snapshots(spark, sf_dir)
    run = cleaning_run(raw)
    features = ft.customer_features(run.clean)
    return audit_ops.run_summary(raw, run.clean, sg.segment_extract(features), dt.high_risk_detail(features))


def pipeline_end_to_end(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alias of the whole job: publish everything, return the segment extract from CSV."""
    return churn_extract_run(spark, sf_dir, output_dir)

