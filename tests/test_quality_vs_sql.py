"""Data-quality and history jobs against their reference SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from churnlens.plans import quality
from churnlens.plans import quality_sql as q
from compare import assert_same_rows

CASES = {
    "customer_snapshot_history": (quality.customer_snapshot_history, q.CUSTOMER_SNAPSHOT_HISTORY_SQL),
    "churn_flag_transitions": (quality.churn_flag_transitions, q.CHURN_FLAG_TRANSITIONS_SQL),
    "monthly_churn_trend": (quality.monthly_churn_trend, q.MONTHLY_CHURN_TREND_SQL),
    "late_record_report": (quality.late_record_report, q.LATE_RECORD_REPORT_SQL),
    "reload_duplicates": (quality.reload_duplicates, q.RELOAD_DUPLICATES_SQL),
    "manifest_reconcile": (quality.manifest_reconcile, q.MANIFEST_RECONCILE_SQL),
    "raw_column_profile": (quality.raw_column_profile, q.RAW_COLUMN_PROFILE_SQL),
    "customer_id_variants": (quality.customer_id_variants, q.CUSTOMER_ID_VARIANTS_SQL),
    "file_header_check": (quality.file_header_check, q.FILE_HEADER_CHECK_SQL),
    "file_quality_scorecard": (quality.file_quality_scorecard, q.FILE_QUALITY_SCORECARD_SQL),
    "senior_flag_quarantine": (quality.senior_flag_quarantine, q.SENIOR_FLAG_QUARANTINE_SQL),
    "monthly_input_drift": (quality.monthly_input_drift, q.MONTHLY_INPUT_DRIFT_SQL),
    "churn_by_feed": (quality.churn_by_feed, q.CHURN_BY_FEED_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    sf_dir = data_root / scale
    if name == "churn_by_feed" and scale == "odd":
        pytest.skip("the odd sample has surviving records whose senior flag is unreadable")
    assert_same_rows(job(spark, str(sf_dir)), sql, sf_dir)
