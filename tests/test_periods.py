"""Periods of unchanged contract and churn status: against SQL, and on small hand-made histories."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlens.operators.periods import status_periods
from churnlens.plans import retention
from churnlens.plans.retention_sql import CUSTOMER_STATUS_PERIODS_SQL
from compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_match_sql(spark, data_root, scale):
    sf_dir = data_root / scale
    assert_same_rows(retention.customer_status_periods(spark, str(sf_dir)), CUSTOMER_STATUS_PERIODS_SQL, sf_dir)


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def periods(spark, rows):
    """Periods of ``(record_id, customer_id, day, churn_flag, contract_type)``, with days for times."""
    table = spark.createDataFrame(
        [(n, c, day(d), flag, contract) for n, c, d, flag, contract in rows],
        "record_id long, customer_id string, extracted_at timestamp, churn_flag string, contract_type string",
    )
    number = lambda t: None if t is None else (t - day(0)).days
    return sorted((r.customer_id, number(r.valid_from), number(r.valid_to), r.contract_type, r.churn_flag, r.records) for r in status_periods(table).collect())


def test_late_rows_equal_times_and_missing_contracts(spark):
    rows = [
        (1, "a", 1, "No", None), (2, "a", 2, "No", "one year"), (3, "a", 3, "No", "NULL"), (4, "a", 5, "yes", None),
        (9, "a", 4, "No", " ONE YEAR "),  # late: a later record of an earlier time
        (5, "a", 6, "yes", "odd text"), (6, "a", 6, "yes", "Two Year"), (6, "a", 6, "yes", "Two Year"),
        (7, None, 1, "No", None), (8, "A", 1, None, None),
    ]
    assert periods(spark, rows) == [
        ("A", 1, None, None, 0, 1),
        ("a", 1, 2, None, 0, 1),
        ("a", 2, 5, "One Year", 0, 3),
        ("a", 5, 6, "One Year", 1, 1),
        ("a", 6, None, "Two Year", 1, 1),
    ]


def test_contract_is_kept_across_slices(spark):
    """One customer fills all slices; only the first record names the contract."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(n, "hot", n, "yes" if n in (400, 401, 799) else "no", "Two Year" if n == 0 else None) for n in range(800)]
        assert periods(spark, rows) == [
            ("hot", 0, 400, "Two Year", 0, 400),
            ("hot", 400, 402, "Two Year", 1, 2),
            ("hot", 402, 799, "Two Year", 0, 397),
            ("hot", 799, None, "Two Year", 1, 1),
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
