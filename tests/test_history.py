"""Monthly segment history: each month equals the segment extract SQL over the rows loaded before it."""

from __future__ import annotations

import datetime as dt

import duckdb

from churnlens.plans import batch_sql as q
from churnlens.plans import history
from churnlens.plans.quality_sql import _SENIOR_VALUE
from compare import normalized

# The extract SQL with unreadable senior-citizen records set aside after dedup.
_READABLE = (
    f"senior_citizen IS NOT NULL AND ({_SENIOR_VALUE}) IS NOT NULL "
    f"AND ({_SENIOR_VALUE}) > -129 AND ({_SENIOR_VALUE}) < 128"
)
QUARANTINED_EXTRACT_SQL = q.SEGMENT_EXTRACT_SQL.replace("  FROM dedup\n)", f"  FROM dedup WHERE {_READABLE}\n)", 1)


def test_quarantine_filter_applies():
    assert QUARANTINED_EXTRACT_SQL != q.SEGMENT_EXTRACT_SQL


def test_history_matches_sql_per_month(spark, data_root):
    sf_dir = data_root / "sf0.01"
    got = history.segment_extract_history(spark, str(sf_dir)).collect()
    by_month: dict = {}
    for r in got:
        by_month.setdefault(r.as_of, []).append(tuple(r)[1:])
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    months = con.execute(
        f"SELECT DISTINCT date_trunc('month', loaded_at) + INTERVAL 1 MONTH FROM '{sf_dir}/subscriber_snapshots.parquet'"
    ).fetchall()
    assert len(by_month) == len(months)
    for (as_of,) in months:
        naive = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        con.execute(
            f"CREATE OR REPLACE VIEW subscriber_snapshots AS SELECT * FROM '{sf_dir}/subscriber_snapshots.parquet' "
            f"WHERE loaded_at < TIMESTAMPTZ '{as_of.isoformat()}'"
        )
        expected = con.execute(QUARANTINED_EXTRACT_SQL).fetchall()
        assert normalized(by_month[naive]) == normalized(expected), naive


def test_history_matches_grouped_sql(spark, data_root):
    from compare import assert_same_rows

    sf_dir = data_root / "sf0.01"
    assert_same_rows(history.segment_extract_history(spark, str(sf_dir)), q.SEGMENT_EXTRACT_HISTORY_SQL, sf_dir, ordered=True)
