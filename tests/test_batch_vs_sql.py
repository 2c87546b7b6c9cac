"""Every batch job against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from churnlens.plans import batch
from churnlens.plans import batch_sql as q
from compare import assert_same_rows

CASES = {
    "missing_tokens": (batch.missing_tokens, q.MISSING_TOKENS_SQL),
    "schema_check": (batch.schema_check, q.SCHEMA_CHECK_SQL),
    "dedup_keep_last": (batch.dedup_keep_last, q.DEDUP_KEEP_LAST_SQL),
    "normalize_flag": (batch.normalize_flag, q.NORMALIZE_FLAG_SQL),
    "coerce_numeric": (batch.coerce_numeric, q.COERCE_NUMERIC_SQL),
    "strict_int_cast": (batch.strict_int_cast, q.STRICT_INT_CAST_SQL),
    "impute_median": (batch.impute_median, q.IMPUTE_MEDIAN_SQL),
    "impute_derived": (batch.impute_derived, q.IMPUTE_DERIVED_SQL),
    "impute_mode": (batch.impute_mode, q.IMPUTE_MODE_SQL),
    "impute_constant": (batch.impute_constant, q.IMPUTE_CONSTANT_SQL),
    "winsorize": (batch.winsorize, q.WINSORIZE_SQL),
    "clean_customers": (batch.clean_customers, q.CLEAN_CUSTOMERS_SQL),
    "tenure_bands": (batch.tenure_bands, q.TENURE_BANDS_SQL),
    "charge_bands": (batch.charge_bands, q.CHARGE_BANDS_SQL),
    "canonical_contract": (batch.canonical_contract, q.CANONICAL_CONTRACT_SQL),
    "risk_score": (batch.risk_score, q.RISK_SCORE_SQL),
    "revenue_at_risk": (batch.revenue_at_risk, q.REVENUE_AT_RISK_SQL),
    "projected_clv": (batch.projected_clv, q.PROJECTED_CLV_SQL),
    "engagement_score": (batch.engagement_score, q.ENGAGEMENT_SCORE_SQL),
    "customer_features": (batch.customer_features, q.CUSTOMER_FEATURES_SQL),
    "segment_aggregate": (batch.segment_aggregate, q.SEGMENT_AGGREGATE_SQL),
    "high_risk_count": (batch.high_risk_count, q.HIGH_RISK_COUNT_SQL),
    "round_measures": (batch.round_measures, q.ROUND_MEASURES_SQL),
    "segment_extract": (batch.segment_extract, q.SEGMENT_EXTRACT_SQL),
    "high_risk_filter": (batch.high_risk_filter, q.HIGH_RISK_FILTER_SQL),
    "top_k_risk": (batch.top_k_risk, q.TOP_K_RISK_SQL),
    "detail_projection": (batch.detail_projection, q.DETAIL_PROJECTION_SQL),
    "high_risk_detail": (batch.high_risk_detail, q.HIGH_RISK_DETAIL_SQL),
    "cleaning_audit": (batch.cleaning_audit, q.CLEANING_AUDIT_SQL),
    "run_summary": (batch.run_summary, q.RUN_SUMMARY_SQL),
    "churn_rate_by_tenure": (batch.churn_rate_by_tenure, q.CHURN_RATE_BY_TENURE_SQL),
    "risk_heatmap": (batch.risk_heatmap, q.RISK_HEATMAP_SQL),
    "segment_rollup": (batch.segment_rollup, q.SEGMENT_ROLLUP_SQL),
    "dashboard_kpis": (batch.dashboard_kpis, q.DASHBOARD_KPIS_SQL),
    "data_dictionary": (batch.data_dictionary, q.DATA_DICTIONARY_SQL),
}

ORDERED = {"segment_extract", "top_k_risk", "high_risk_detail", "churn_rate_by_tenure"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    sf_dir = data_root / "sf0.001"
    df = job(spark, str(sf_dir))
    assert_same_rows(df, sql, sf_dir, ordered=name in ORDERED)


# Jobs that never read the senior-citizen flag work on the odd sample, whose
# surviving records include unreadable flags.
LENIENT = [
    "missing_tokens",
    "schema_check",
    "dedup_keep_last",
    "normalize_flag",
    "coerce_numeric",
    "impute_median",
    "impute_derived",
    "impute_mode",
    "impute_constant",
    "winsorize",
    "cleaning_audit",
]


@pytest.mark.parametrize("name", LENIENT)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    job, sql = CASES[name]
    sf_dir = data_root / "odd"
    assert_same_rows(job(spark, str(sf_dir)), sql, sf_dir)


@pytest.mark.parametrize(
    "name", ["strict_int_cast", "clean_customers", "tenure_bands", "revenue_at_risk", "high_risk_detail", "segment_extract"]
)
def test_unreadable_surviving_flag_fails(spark, data_root, name):
    job, _ = CASES[name]
    with pytest.raises(Exception, match="senior_citizen"):
        job(spark, str(data_root / "odd")).collect()
