"""UTC days and months do not depend on the session time zone."""

from __future__ import annotations

import pytest

from churnlens.plans import batch_sql, history, quality, quality_sql
from compare import assert_same_rows

CASES = {
    "monthly_churn_trend": (quality.monthly_churn_trend, quality_sql.MONTHLY_CHURN_TREND_SQL),
    "late_record_report": (quality.late_record_report, quality_sql.LATE_RECORD_REPORT_SQL),
    "segment_extract_history": (history.segment_extract_history, batch_sql.SEGMENT_EXTRACT_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_another_session_zone(spark, data_root, name):
    job, sql = CASES[name]
    sf_dir = data_root / "sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, str(sf_dir))
        assert_same_rows(df, sql, sf_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
