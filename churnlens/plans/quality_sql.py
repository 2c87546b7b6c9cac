"""Reference SQL (DuckDB dialect) for the data-quality and history jobs.

Same conventions as the batch reference SQL: complete queries over the raw
tables registered as views under their own names.
"""

from __future__ import annotations

from churnlens.plans.batch_sql import (
    _CLEAN_CHAIN,
    CONTRACT_CTE,
    DEDUP_CTE,
    FEATURES_CTE,
    TOKENS_CTE,
    _CONTRACT,
    _TOKENS,
    _num,
    _round,
    _strip,
    _sum,
    _with,
)
from churnlens.schema import NUMERIC_COLUMNS, REQUIRED_COLUMNS

_FLAG = f"CASE WHEN lower({_strip('churn_flag')}) IN ('yes', '1', 'true') THEN 1 ELSE 0 END"
_REQUIRED_LIST = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


CUSTOMER_SNAPSHOT_HISTORY_SQL = _with(TOKENS_CTE) + f"""SELECT customer_id,
  CAST(count(DISTINCT record_id) AS BIGINT) AS records,
  min(extracted_at) AS first_extracted_at,
  max(extracted_at) AS last_extracted_at,
  max(record_id) AS last_record_id,
  CAST(count(DISTINCT CASE WHEN contract_type IS NOT NULL THEN {_CONTRACT} END) AS BIGINT) AS contracts,
  max({_FLAG}) = 1 AS ever_churned
FROM tok WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CHURN_FLAG_TRANSITIONS_SQL = _with(TOKENS_CTE) + f""", r AS (
  SELECT DISTINCT customer_id, record_id, {_FLAG} AS flag FROM tok WHERE customer_id IS NOT NULL
), p AS (
  SELECT *, lag(flag) OVER (PARTITION BY customer_id ORDER BY record_id) AS prev FROM r
)
SELECT customer_id,
  CAST(count(*) FILTER (WHERE prev = 0 AND flag = 1) AS BIGINT) AS churn_events,
  CAST(count(*) FILTER (WHERE prev = 1 AND flag = 0) AS BIGINT) AS returns,
  CAST(arg_max(flag, record_id) AS TINYINT) AS last_flag
FROM p GROUP BY customer_id HAVING count(*) >= 2"""

MONTHLY_CHURN_TREND_SQL = _with(TOKENS_CTE) + f""", r AS (
  SELECT CAST(date_trunc('month', extracted_at) AS DATE) AS month, customer_id, record_id, {_FLAG} AS flag
  FROM tok WHERE customer_id IS NOT NULL
), k AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY month, customer_id ORDER BY record_id DESC) = 1
)
SELECT month, CAST(count(*) AS BIGINT) AS customers, CAST(sum(flag) AS BIGINT) AS churned,
  sum(flag) / count(*) AS churn_rate
FROM k GROUP BY month"""

LATE_RECORD_REPORT_SQL = """WITH d AS (
  SELECT DISTINCT record_id, loaded_at, extracted_at FROM subscriber_snapshots
), x AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, epoch_us(loaded_at) - epoch_us(extracted_at) AS delay FROM d
)
SELECT load_date, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late_records,
  max(delay) / 3600000000.0 AS max_delay_hours,
  count(*) FILTER (WHERE delay > 86400000000) / count(*) AS late_share
FROM x GROUP BY load_date"""

RELOAD_DUPLICATES_SQL = """SELECT record_id, any_value(source_file) AS source_file,
  any_value(customer_id) AS customer_id, CAST(count(*) AS BIGINT) AS copies
FROM subscriber_snapshots GROUP BY record_id HAVING count(*) > 1"""

MANIFEST_RECONCILE_SQL = """WITH l AS (
  SELECT source_file, count(DISTINCT record_id) AS recs, count(*) AS rws FROM subscriber_snapshots GROUP BY source_file
)
SELECT f.file_name, f.feed, f.declared_rows,
  CAST(coalesce(l.recs, 0) AS BIGINT) AS loaded_records,
  CAST(coalesce(l.rws, 0) AS BIGINT) AS loaded_rows,
  CASE WHEN coalesce(l.rws, 0) = 0 THEN 'not_loaded'
       WHEN f.declared_rows IS NULL THEN 'unknown'
       WHEN f.declared_rows = coalesce(l.recs, 0) THEN 'match'
       WHEN f.declared_rows > coalesce(l.recs, 0) THEN 'short'
       ELSE 'over' END AS status
FROM export_files f LEFT JOIN l ON l.source_file = f.file_name"""


def _profile(col: str) -> str:
    miss = _missing(col)
    unparseable = (
        f"CAST(count(*) FILTER (WHERE NOT {miss} AND ({_num(col)}) IS NULL) AS BIGINT)"
        if col in NUMERIC_COLUMNS
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{col}' AS column_name, CAST(count(*) FILTER (WHERE NOT {miss}) AS BIGINT) AS present, "
        f"CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS missing, "
        f"CAST(count(DISTINCT CASE WHEN NOT {miss} THEN {col} END) AS BIGINT) AS distinct_values, "
        f"{unparseable} AS unparseable, "
        f"CAST(max(length(CASE WHEN NOT {miss} THEN {col} END)) AS INTEGER) AS max_length "
        "FROM subscriber_snapshots"
    )


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_profile(c) for c in REQUIRED_COLUMNS + ["agent_notes"])

CUSTOMER_ID_VARIANTS_SQL = _with(TOKENS_CTE) + f""", f AS (
  SELECT customer_id, count(*) AS n FROM tok WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT upper({_strip('customer_id')}) AS normalized_id, CAST(count(*) AS BIGINT) AS variants,
  CAST(sum(n) AS BIGINT) AS records, list_sort(list(customer_id)) AS forms
FROM f GROUP BY 1 HAVING count(*) >= 2"""

FILE_HEADER_CHECK_SQL = f"""WITH h AS (
  SELECT file_name, string_split(header, ',') AS names, {_REQUIRED_LIST} AS req FROM export_files
)
SELECT file_name,
  len(list_filter(req, lambda x: NOT list_contains(names, x))) = 0 AS passed,
  list_filter(req, lambda x: NOT list_contains(names, x)) AS missing_columns,
  list_filter(names, lambda x: NOT list_contains(req, x)) AS extra_columns
FROM h"""

_BAD_NUMERIC = " OR ".join(f"(NOT {_missing(c)} AND ({_num(c)}) IS NULL)" for c in NUMERIC_COLUMNS)
_BAD_FLAG = (
    f"(NOT {_missing('churn_flag')} AND lower({_strip('churn_flag')}) NOT IN ('yes', 'no', '1', '0', 'true', 'false'))"
)

FILE_QUALITY_SCORECARD_SQL = f"""WITH d AS (
  SELECT DISTINCT source_file, record_id,
    {_missing('customer_id')} AS null_id, ({_BAD_NUMERIC}) AS bad_numeric, {_BAD_FLAG} AS bad_flag
  FROM subscriber_snapshots
), p AS (
  SELECT source_file, count(*) AS records, count(*) FILTER (WHERE null_id) AS null_ids,
    count(*) FILTER (WHERE bad_numeric) AS bad_numeric, count(*) FILTER (WHERE bad_flag) AS bad_flag
  FROM d GROUP BY source_file
), h AS (
  SELECT file_name, feed, len(list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(string_split(header, ','), x))) AS missing_columns
  FROM export_files WHERE feed <> 'legacy'
)
SELECT h.file_name, h.feed,
  CAST(coalesce(p.records, 0) AS BIGINT) AS records,
  CAST(coalesce(p.null_ids, 0) AS BIGINT) AS null_ids,
  CAST(coalesce(p.bad_numeric, 0) AS BIGINT) AS bad_numeric,
  CAST(coalesce(p.bad_flag, 0) AS BIGINT) AS bad_flag,
  CAST(h.missing_columns AS INTEGER) AS missing_columns
FROM h LEFT JOIN p ON p.source_file = h.file_name"""

_SENIOR_VALUE = (
    f"CASE WHEN lower({_strip('senior_citizen')}) = 'true' THEN 1.0 "
    f"WHEN lower({_strip('senior_citizen')}) = 'false' THEN 0.0 ELSE {_num('senior_citizen')} END"
)

SENIOR_FLAG_QUARANTINE_SQL = _with(TOKENS_CTE, DEDUP_CTE) + f"""SELECT record_id, customer_id, senior_citizen,
  CASE WHEN senior_citizen IS NULL THEN 'missing'
       WHEN ({_SENIOR_VALUE}) IS NULL THEN 'unparseable'
       ELSE 'out_of_range' END AS reason
FROM dedup
WHERE senior_citizen IS NULL OR ({_SENIOR_VALUE}) IS NULL OR ({_SENIOR_VALUE}) <= -129 OR ({_SENIOR_VALUE}) >= 128"""

CHURN_BY_FEED_SQL = _with(*_CLEAN_CHAIN, CONTRACT_CTE, FEATURES_CTE) + f"""SELECT e.feed,
  CAST(count(f.customer_id) AS BIGINT) AS customers,
  CAST(sum(f.churn_flag) AS BIGINT) AS churned_customers,
  {_round('avg(f.churn_flag)', 4)} AS churn_rate,
  coalesce({_sum('f.monthly_revenue_at_risk')}, 0.0) AS revenue_at_risk
FROM features f
JOIN dedup d ON d.customer_id IS NOT DISTINCT FROM f.customer_id
LEFT JOIN export_files e ON e.file_name = d.source_file
GROUP BY e.feed"""

_VALUES = " UNION ALL ".join(
    f"SELECT month, '{c}' AS column_name, {c} IS NULL AS missing, "
    + (f"{_num(c)} AS num, NULL::VARCHAR AS txt" if c in NUMERIC_COLUMNS else f"NULL::DOUBLE AS num, {c} AS txt")
    + " FROM records"
    for c in REQUIRED_COLUMNS
    if c != "customer_id"
)

MONTHLY_INPUT_DRIFT_SQL = f"""WITH {TOKENS_CTE},
records AS (
  SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM tok
  QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
long AS ({_VALUES}),
months AS (
  SELECT *, lag(month) OVER w AS month_before, lag(known) OVER w AS known_before FROM (
    SELECT month, column_name, count(*) AS records, count_if(missing) AS missing, count(num) + count(txt) AS known
    FROM long GROUP BY ALL
  ) WINDOW w AS (PARTITION BY column_name ORDER BY month)
),
compared AS (
  SELECT m.month, column_name, num, txt,
    count_if(l.month = m.month) * m.known_before - count_if(l.month = m.month_before) * m.known AS difference
  FROM months m JOIN long l USING (column_name)
  WHERE l.month IN (m.month, m.month_before) AND (num IS NOT NULL OR txt IS NOT NULL)
  GROUP BY m.month, column_name, num, txt, m.known, m.known_before
),
summed AS (SELECT *, sum(difference) OVER (PARTITION BY month, column_name ORDER BY num) AS upto FROM compared),
distances AS (
  SELECT month, column_name, CASE WHEN count(num) > 0 THEN max(abs(upto)) ELSE sum(abs(difference)) / 2 END AS distance
  FROM summed GROUP BY ALL
)
SELECT month, column_name, records, missing / records AS missing_share,
  CASE WHEN known > 0 AND known_before > 0 THEN distance / (CAST(known AS DOUBLE) * known_before) END AS drift
FROM months LEFT JOIN distances USING (month, column_name)"""
