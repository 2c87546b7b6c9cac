"""Reference SQL (DuckDB) of retention jobs, over the same tables registered as views."""

from __future__ import annotations

from itertools import combinations

from churnlens.operators.retention import DRIVER_ATTRIBUTES
from churnlens.plans.batch_sql import _CONTRACT, CUSTOMER_FEATURES_SQL, SEGMENT_EXTRACT_HISTORY_SQL, TOKENS_CTE
from churnlens.plans.quality_sql import _FLAG
from churnlens.schema import SEGMENT_KEYS

_KEYS = ", ".join(SEGMENT_KEYS)

PUBLISHED_SEGMENT_CHANGES_SQL = f"""
WITH history AS ({SEGMENT_EXTRACT_HISTORY_SQL}),
months AS (
  SELECT as_of, row_number() OVER (ORDER BY as_of DESC) AS back FROM (SELECT DISTINCT as_of FROM history)
),
previous AS (SELECT h.* FROM history h JOIN months USING (as_of) WHERE back = 2),
newest AS (SELECT h.* FROM history h JOIN months USING (as_of) WHERE back = 1)
SELECT {_KEYS},
  CASE WHEN p.as_of IS NULL THEN 'new' WHEN c.as_of IS NULL THEN 'gone' ELSE 'kept' END AS status,
  p.total_customers AS previous_total_customers, c.total_customers AS current_total_customers,
  p.churn_rate AS previous_churn_rate, c.churn_rate AS current_churn_rate,
  p.revenue_at_risk AS previous_revenue_at_risk, c.revenue_at_risk AS current_revenue_at_risk
FROM previous p FULL JOIN newest c USING ({_KEYS})
"""

CUSTOMER_STATUS_PERIODS_SQL = f"""
WITH {TOKENS_CTE},
newest AS (
  SELECT customer_id, extracted_at, CAST({_FLAG} AS TINYINT) AS churn_flag,
    CASE WHEN contract_type IS NOT NULL THEN {_CONTRACT} END AS label
  FROM tok WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY record_id DESC) = 1
),
filled AS (
  SELECT *, last_value(label IGNORE NULLS) OVER w AS contract_type FROM newest
  WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at ROWS UNBOUNDED PRECEDING)
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR churn_flag <> lag(churn_flag) OVER w
    OR contract_type IS DISTINCT FROM lag(contract_type) OVER w AS starts
  FROM filled WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS run FROM marked)
SELECT customer_id, min(extracted_at) AS valid_from,
  lead(min(extracted_at)) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to,
  any_value(contract_type) AS contract_type, any_value(churn_flag) AS churn_flag, count(*) AS records
FROM runs GROUP BY customer_id, run
"""

COHORT_RETENTION_SQL = f"""
WITH {TOKENS_CTE},
records AS (
  SELECT DISTINCT customer_id, record_id, extracted_at, {_FLAG} AS churned FROM tok WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT customer_id, date_trunc('month', min(extracted_at)) AS cohort FROM records GROUP BY customer_id),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(extracted_at)), date_trunc('month', max(extracted_at)), INTERVAL 1 MONTH)) AS month
  FROM subscriber_snapshots
),
states AS (
  SELECT customer_id, cohort, month, arg_max(churned, (extracted_at, record_id)) AS churned
  FROM cohorts JOIN months ON month >= cohort JOIN records USING (customer_id)
  WHERE extracted_at < month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(month AS DATE) AS month, count(*) AS customers,
  count_if(churned = 0) AS retained, count_if(churned = 0) / count(*) AS retention
FROM states GROUP BY cohort, month
"""


def _pattern_sql(attributes: tuple[str, ...]) -> str:
    """Counts for each combination of values of one to three attributes."""
    named = [(f"'{a}'", f"CAST({a} AS VARCHAR)") for a in attributes] + [("NULL", "NULL")] * (3 - len(attributes))
    columns = ", ".join(f"{a}::VARCHAR AS attribute_{i}, {v}::VARCHAR AS value_{i}" for i, (a, v) in enumerate(named, 1))
    return f"SELECT {columns}, count(*) AS customers, sum(churn_flag)::BIGINT AS churned FROM features GROUP BY {', '.join(attributes)}"


CHURN_PATTERNS_SQL = f"""
WITH features AS MATERIALIZED ({CUSTOMER_FEATURES_SQL}),
patterns AS ({" UNION ALL ".join(_pattern_sql(c) for n in (1, 2, 3) for c in combinations(DRIVER_ATTRIBUTES, n))}),
total AS (SELECT count(*) AS n, avg(churn_flag) AS rate FROM features)
SELECT patterns.*, churned / customers AS churn_rate, churned / customers / nullif(rate, 0) AS lift
FROM patterns, total WHERE customers * 20 >= n
"""

NOTE_CHURN_TERMS_SQL = f"""
WITH {TOKENS_CTE},
noted AS (
  SELECT DISTINCT tok.customer_id, unnest(regexp_extract_all(lower(agent_notes), '[\\p{{L}}\\p{{M}}]+')) AS word
  FROM tok JOIN subscriber_snapshots raw USING (record_id) WHERE tok.customer_id IS NOT NULL
),
flags AS (
  SELECT customer_id, arg_max({_FLAG}, record_id) AS churned FROM tok
  WHERE customer_id IN (SELECT customer_id FROM noted) GROUP BY customer_id
),
total AS (SELECT count(*) AS everyone, sum(churned) AS gone FROM flags),
counts AS (SELECT word, count(*) AS customers, sum(churned)::BIGINT AS churned FROM noted JOIN flags USING (customer_id) GROUP BY word),
cells AS (
  SELECT word, unnest([churned, customers - churned, gone - churned, everyone - customers - gone + churned]) AS seen,
    unnest([customers * gone, customers * (everyone - gone), (everyone - customers) * gone,
      (everyone - customers) * (everyone - gone)]) / everyone AS expected
  FROM counts, total
),
tests AS (SELECT word, CASE WHEN min(expected) > 0 THEN sum((seen - expected) ** 2 / expected) END AS chi_squared FROM cells GROUP BY word)
SELECT word, customers, churned, churned / customers AS churn_rate,
  churned / customers / nullif(gone / everyone, 0) AS lift, chi_squared
FROM counts JOIN tests USING (word), total
"""
