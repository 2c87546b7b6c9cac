"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each constant is a complete query over the raw tables registered as views
named ``subscriber_snapshots``, ``export_files`` and ``export_lines``. Tests
run them with DuckDB and compare the results with the Spark jobs. The text
is composed from shared common table expressions so that every query spells
out the whole cleaning chain it depends on.
"""

from __future__ import annotations

from churnlens.schema import (
    CONSTANT_FILL_COLUMNS,
    DETAIL_COLUMNS,
    MISSING_TOKENS,
    MODE_COLUMNS,
    NUMBER_PATTERN,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    WHITESPACE,
)

_WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_KEYS = "tenure_group, monthly_charges_group, contract_type, internet_service, senior_citizen, payment_method"


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _num(col: str) -> str:
    t = _strip(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _senior(col: str) -> str:
    low = f"lower({_strip(col)})"
    value = f"CASE WHEN {low} = 'true' THEN 1.0 WHEN {low} = 'false' THEN 0.0 ELSE {_num(col)} END"
    # Out-of-range or unreadable values, which fail the Spark job, read as null here.
    return f"TRY_CAST(trunc({value}) AS TINYINT)"


def _sum(col: str) -> str:
    """Exact decimal sum, as the jobs compute it, returned as double."""
    return f"CAST(sum(CAST({col} AS DECIMAL(38,12))) AS DOUBLE)"


def _avg(col: str) -> str:
    """Mean as the jobs compute it: exact decimal sum as a double, divided by the count."""
    return f"(CAST(sum(CAST({col} AS DECIMAL(38,12))) AS DOUBLE) / count({col}))"


def _round(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"round_even(({expr}) * {scale}.0, 0) / {scale}.0"


_TOKEN_COLUMNS = ",\n    ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in REQUIRED_COLUMNS
)

TOKENS_CTE = f"""tok AS (
  SELECT record_id, source_file, line_no, extracted_at, loaded_at,
    {_TOKEN_COLUMNS}
  FROM subscriber_snapshots
)"""

DEDUP_CTE = """dedup AS (
  SELECT * FROM tok
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id DESC) = 1
)"""

_TYPED_COLUMNS = ",\n    ".join(
    ["customer_id"]
    + [f"CAST(CASE WHEN lower({_strip('churn_flag')}) IN ('yes', '1', 'true') THEN 1 ELSE 0 END AS TINYINT) AS churn_flag"]
    + [f"{_num(c)} AS {c}" for c in NUMERIC_COLUMNS]
    + [f"{_senior('senior_citizen')} AS senior_citizen"]
    + MODE_COLUMNS
    + CONSTANT_FILL_COLUMNS
)

TYPED_CTE = f"""typed AS (
  SELECT
    {_TYPED_COLUMNS}
  FROM dedup
)"""


def _mode(col: str) -> str:
    return (
        f"(SELECT {col} FROM typed WHERE {col} IS NOT NULL GROUP BY {col} "
        f"ORDER BY count(*) DESC, {col} LIMIT 1)"
    )


MEDIANS_CTE = f"""medians AS (
  SELECT
    quantile_cont(tenure_months, 0.5) AS med_tenure,
    quantile_cont(monthly_charges, 0.5) AS med_charges,
    quantile_cont(last_activity_days, 0.5) AS med_days,
    {_mode('contract_type')} AS mode_contract,
    {_mode('payment_method')} AS mode_payment,
    {_mode('internet_service')} AS mode_internet
  FROM typed
)"""

_IMPUTED_COLUMNS = ",\n    ".join(
    [
        "customer_id",
        "churn_flag",
        "coalesce(tenure_months, med_tenure) AS tenure_months",
        "coalesce(monthly_charges, med_charges) AS monthly_charges",
        "coalesce(total_charges, coalesce(tenure_months, med_tenure) * coalesce(monthly_charges, med_charges)) AS total_charges",
        _strip("coalesce(contract_type, mode_contract, 'Unknown')") + " AS contract_type",
        _strip("coalesce(payment_method, mode_payment, 'Unknown')") + " AS payment_method",
        _strip("coalesce(internet_service, mode_internet, 'Unknown')") + " AS internet_service",
    ]
    + [_strip(f"coalesce({c}, 'Unknown')") + f" AS {c}" for c in CONSTANT_FILL_COLUMNS]
    + ["senior_citizen", "num_products", "coalesce(last_activity_days, med_days) AS last_activity_days"]
)

IMPUTED_CTE = f"""imputed AS (
  SELECT
    {_IMPUTED_COLUMNS}
  FROM typed CROSS JOIN medians
)"""

BOUNDS_CTE = """bounds AS (
  SELECT
    quantile_cont(tenure_months, 0.01) AS lo_tenure,
    quantile_cont(tenure_months, 0.99) AS hi_tenure,
    quantile_cont(monthly_charges, 0.01) AS lo_charges,
    quantile_cont(monthly_charges, 0.99) AS hi_charges
  FROM imputed
)"""

_CLEAN_SELECT = ",\n    ".join(
    [
        c
        if c not in ("tenure_months", "monthly_charges")
        else (
            "CASE WHEN tenure_months < lo_tenure THEN lo_tenure WHEN tenure_months > hi_tenure THEN hi_tenure "
            "ELSE tenure_months END AS tenure_months"
            if c == "tenure_months"
            else "CASE WHEN monthly_charges < lo_charges THEN lo_charges WHEN monthly_charges > hi_charges "
            "THEN hi_charges ELSE monthly_charges END AS monthly_charges"
        )
        for c in REQUIRED_COLUMNS
    ]
)

CLEAN_CTE = f"""clean AS (
  SELECT
    {_CLEAN_SELECT}
  FROM imputed CROSS JOIN bounds
)"""

_CONTRACT = (
    f"CASE {_strip('lower(contract_type)')} WHEN 'month-to-month' THEN 'Month-to-Month' "
    "WHEN 'one year' THEN 'One Year' WHEN 'two year' THEN 'Two Year' ELSE 'Month-to-Month' END"
)

CONTRACT_CTE = f"""contracted AS (
  SELECT * REPLACE ({_CONTRACT} AS contract_type) FROM clean
)"""

TENURE_BAND_SQL = (
    "CASE WHEN tenure_months > 0 AND tenure_months <= 6 THEN '0-6 mo' "
    "WHEN tenure_months > 6 AND tenure_months <= 12 THEN '7-12 mo' "
    "WHEN tenure_months > 12 AND tenure_months <= 24 THEN '13-24 mo' "
    "WHEN tenure_months > 24 AND tenure_months <= 36 THEN '25-36 mo' "
    "WHEN tenure_months > 36 AND tenure_months <= 60 THEN '37-60 mo' "
    "WHEN tenure_months > 60 THEN '60+ mo' ELSE 'nan' END"
)
CHARGE_BAND_SQL = (
    "CASE WHEN monthly_charges > 0 AND monthly_charges <= 30 THEN '<$30' "
    "WHEN monthly_charges > 30 AND monthly_charges <= 55 THEN '$30-$55' "
    "WHEN monthly_charges > 55 AND monthly_charges <= 75 THEN '$55-$75' "
    "WHEN monthly_charges > 75 AND monthly_charges <= 90 THEN '$75-$90' "
    "WHEN monthly_charges > 90 THEN '$90+' ELSE 'nan' END"
)
RISK_SQL = (
    "CAST(least(greatest("
    "(CASE WHEN contract_type = 'Month-to-Month' THEN 30 ELSE 0 END) "
    "+ (CASE WHEN tenure_months < 12 THEN 20 ELSE 0 END) "
    "+ (CASE WHEN monthly_charges > 75 THEN 15 ELSE 0 END) "
    "+ (CASE WHEN last_activity_days > 30 THEN 20 ELSE 0 END) "
    "+ (CASE WHEN num_products <= 1 THEN 10 ELSE 0 END) "
    "+ (CASE WHEN tech_support = 'No' THEN 5 ELSE 0 END), 0), 100) AS INTEGER)"
)
REVENUE_SQL = "CASE WHEN churn_flag = 1 THEN monthly_charges ELSE 0.0 END"
CLV_SQL = (
    "monthly_charges * CASE WHEN contract_type = 'Two Year' THEN 24 "
    "WHEN contract_type = 'One Year' THEN 12 ELSE 6 END"
)
ENGAGEMENT_SQL = (
    "CAST((CASE WHEN streaming_tv = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN streaming_movies = 'Yes' THEN 1 ELSE 0 END) "
    "+ (CASE WHEN online_security = 'Yes' THEN 1 ELSE 0 END) + (CASE WHEN tech_support = 'Yes' THEN 1 ELSE 0 END) "
    "+ (CASE WHEN phone_service = 'Yes' THEN 1 ELSE 0 END) AS INTEGER)"
)

FEATURES_CTE = f"""features AS (
  SELECT *,
    {TENURE_BAND_SQL} AS tenure_group,
    {CHARGE_BAND_SQL} AS monthly_charges_group,
    {RISK_SQL} AS churn_risk_score,
    {REVENUE_SQL} AS monthly_revenue_at_risk,
    {CLV_SQL} AS projected_clv,
    {ENGAGEMENT_SQL} AS engagement_score
  FROM contracted
)"""

SEGMENTS_CTE = f"""segments AS (
  SELECT {_KEYS},
    CAST(count(customer_id) AS BIGINT) AS total_customers,
    CAST(sum(churn_flag) AS BIGINT) AS churned_customers,
    avg(churn_flag) AS churn_rate,
    {_avg('tenure_months')} AS avg_tenure_months,
    {_avg('monthly_charges')} AS avg_monthly_charges,
    coalesce({_sum('monthly_charges')}, 0.0) AS total_monthly_revenue,
    coalesce({_sum('monthly_revenue_at_risk')}, 0.0) AS revenue_at_risk,
    {_avg('projected_clv')} AS avg_clv,
    avg(churn_risk_score) AS avg_churn_risk_score,
    avg(engagement_score) AS avg_engagement_score,
    CAST(count(*) FILTER (WHERE churn_risk_score >= 60) AS BIGINT) AS high_risk_customers
  FROM features
  GROUP BY {_KEYS}
)"""

_ROUNDED = f"""{_KEYS}, total_customers, churned_customers,
    {_round('churn_rate', 4)} AS churn_rate,
    {_round('avg_tenure_months', 1)} AS avg_tenure_months,
    {_round('avg_monthly_charges', 2)} AS avg_monthly_charges,
    total_monthly_revenue, revenue_at_risk,
    {_round('avg_clv', 2)} AS avg_clv,
    {_round('avg_churn_risk_score', 1)} AS avg_churn_risk_score,
    {_round('avg_engagement_score', 2)} AS avg_engagement_score,
    high_risk_customers"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_CLEAN_CHAIN = (TOKENS_CTE, DEDUP_CTE, TYPED_CTE, MEDIANS_CTE, IMPUTED_CTE, BOUNDS_CTE, CLEAN_CTE)
_FEATURE_CHAIN = _CLEAN_CHAIN + (CONTRACT_CTE, FEATURES_CTE)
_DETAIL = ", ".join(DETAIL_COLUMNS)

MISSING_TOKENS_SQL = _with(TOKENS_CTE) + f"SELECT record_id, {', '.join(REQUIRED_COLUMNS)} FROM tok"
SCHEMA_CHECK_SQL = f"SELECT {', '.join(REQUIRED_COLUMNS)} FROM subscriber_snapshots"
DEDUP_KEEP_LAST_SQL = _with(TOKENS_CTE, DEDUP_CTE) + f"SELECT record_id, {', '.join(REQUIRED_COLUMNS)} FROM dedup"
NORMALIZE_FLAG_SQL = _with(TOKENS_CTE, DEDUP_CTE, TYPED_CTE) + "SELECT customer_id, churn_flag FROM typed"
COERCE_NUMERIC_SQL = (
    _with(TOKENS_CTE, DEDUP_CTE, TYPED_CTE) + f"SELECT customer_id, {', '.join(NUMERIC_COLUMNS)} FROM typed"
)
STRICT_INT_CAST_SQL = _with(TOKENS_CTE, DEDUP_CTE, TYPED_CTE) + "SELECT customer_id, senior_citizen FROM typed"
_IMPUTE_CHAIN = (TOKENS_CTE, DEDUP_CTE, TYPED_CTE, MEDIANS_CTE, IMPUTED_CTE)
IMPUTE_MEDIAN_SQL = (
    _with(*_IMPUTE_CHAIN) + "SELECT customer_id, tenure_months, monthly_charges, last_activity_days FROM imputed"
)
IMPUTE_DERIVED_SQL = _with(*_IMPUTE_CHAIN) + "SELECT customer_id, total_charges FROM imputed"
IMPUTE_MODE_SQL = _with(*_IMPUTE_CHAIN) + f"SELECT customer_id, {', '.join(MODE_COLUMNS)} FROM imputed"
IMPUTE_CONSTANT_SQL = _with(*_IMPUTE_CHAIN) + f"SELECT customer_id, {', '.join(CONSTANT_FILL_COLUMNS)} FROM imputed"
WINSORIZE_SQL = _with(*_CLEAN_CHAIN) + "SELECT customer_id, tenure_months, monthly_charges FROM clean"
CLEAN_CUSTOMERS_SQL = _with(*_CLEAN_CHAIN) + f"SELECT {', '.join(REQUIRED_COLUMNS)} FROM clean"

TENURE_BANDS_SQL = _with(*_CLEAN_CHAIN) + f"SELECT customer_id, {TENURE_BAND_SQL} AS tenure_group FROM clean"
CHARGE_BANDS_SQL = _with(*_CLEAN_CHAIN) + f"SELECT customer_id, {CHARGE_BAND_SQL} AS monthly_charges_group FROM clean"
CANONICAL_CONTRACT_SQL = _with(*_CLEAN_CHAIN, CONTRACT_CTE) + "SELECT customer_id, contract_type FROM contracted"
RISK_SCORE_SQL = _with(*_CLEAN_CHAIN, CONTRACT_CTE) + f"SELECT customer_id, {RISK_SQL} AS churn_risk_score FROM contracted"
REVENUE_AT_RISK_SQL = (
    _with(*_CLEAN_CHAIN) + f"SELECT customer_id, {REVENUE_SQL} AS monthly_revenue_at_risk FROM clean"
)
PROJECTED_CLV_SQL = _with(*_CLEAN_CHAIN, CONTRACT_CTE) + f"SELECT customer_id, {CLV_SQL} AS projected_clv FROM contracted"
ENGAGEMENT_SCORE_SQL = _with(*_CLEAN_CHAIN) + f"SELECT customer_id, {ENGAGEMENT_SQL} AS engagement_score FROM clean"
CUSTOMER_FEATURES_SQL = _with(*_FEATURE_CHAIN) + "SELECT * FROM features"

SEGMENT_AGGREGATE_SQL = _with(*_FEATURE_CHAIN, SEGMENTS_CTE) + "SELECT * FROM segments"
HIGH_RISK_COUNT_SQL = _with(*_FEATURE_CHAIN, SEGMENTS_CTE) + f"SELECT {_KEYS}, high_risk_customers FROM segments"
ROUND_MEASURES_SQL = _with(*_FEATURE_CHAIN, SEGMENTS_CTE) + (
    f"SELECT {_KEYS}, {_round('churn_rate', 4)} AS churn_rate, {_round('avg_tenure_months', 1)} AS avg_tenure_months, "
    f"{_round('avg_monthly_charges', 2)} AS avg_monthly_charges, {_round('avg_clv', 2)} AS avg_clv, "
    f"{_round('avg_churn_risk_score', 1)} AS avg_churn_risk_score, "
    f"{_round('avg_engagement_score', 2)} AS avg_engagement_score FROM segments"
)
SEGMENT_EXTRACT_SQL = _with(*_FEATURE_CHAIN, SEGMENTS_CTE) + f"SELECT {_ROUNDED} FROM segments ORDER BY {_KEYS}"

HIGH_RISK_FILTER_SQL = (
    _with(*_FEATURE_CHAIN) + "SELECT customer_id, churn_risk_score FROM features WHERE churn_risk_score >= 50"
)
TOP_K_RISK_SQL = _with(*_FEATURE_CHAIN) + (
    "SELECT customer_id, churn_risk_score FROM features WHERE churn_risk_score >= 50 "
    "ORDER BY churn_risk_score DESC, customer_id ASC NULLS LAST LIMIT 10000"
)
DETAIL_PROJECTION_SQL = _with(*_FEATURE_CHAIN) + f"SELECT {_DETAIL} FROM features"
HIGH_RISK_DETAIL_SQL = _with(*_FEATURE_CHAIN) + (
    f"SELECT {_DETAIL} FROM features WHERE churn_risk_score >= 50 "
    "ORDER BY churn_risk_score DESC, customer_id ASC NULLS LAST LIMIT 10000"
)

CLEANING_AUDIT_SQL = _with(*_CLEAN_CHAIN) + """, facts AS (
  SELECT
    (SELECT count(*) FROM subscriber_snapshots) AS loaded,
    (SELECT count(*) FROM typed) AS kept,
    (SELECT count(*) FILTER (WHERE tenure_months IS NULL) FROM typed) AS f_tenure,
    (SELECT count(*) FILTER (WHERE monthly_charges IS NULL) FROM typed) AS f_charges,
    (SELECT count(*) FILTER (WHERE last_activity_days IS NULL) FROM typed) AS f_days,
    (SELECT count(*) FILTER (WHERE total_charges IS NULL) FROM typed) AS f_total,
    (SELECT count(*) FILTER (WHERE monthly_charges < lo_charges OR monthly_charges > hi_charges)
       FROM imputed CROSS JOIN bounds) AS c_charges,
    (SELECT count(*) FILTER (WHERE tenure_months < lo_tenure OR tenure_months > hi_tenure)
       FROM imputed CROSS JOIN bounds) AS c_tenure
)
SELECT step, column_name, metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'dedup' AS step, 'customer_id' AS column_name, 'rows_removed' AS metric, CAST(loaded - kept AS DOUBLE) AS value FROM facts
  UNION ALL SELECT 'dedup', 'customer_id', 'rows_remaining', kept FROM facts
  UNION ALL SELECT 'impute_median', 'tenure_months', 'filled', f_tenure FROM facts
  UNION ALL SELECT 'impute_median', 'tenure_months', 'median', med_tenure FROM medians
  UNION ALL SELECT 'impute_median', 'monthly_charges', 'filled', f_charges FROM facts
  UNION ALL SELECT 'impute_median', 'monthly_charges', 'median', med_charges FROM medians
  UNION ALL SELECT 'impute_median', 'last_activity_days', 'filled', f_days FROM facts
  UNION ALL SELECT 'impute_median', 'last_activity_days', 'median', med_days FROM medians
  UNION ALL SELECT 'impute_derived', 'total_charges', 'filled', f_total FROM facts
  UNION ALL SELECT 'winsorize', 'monthly_charges', 'clamped', c_charges FROM facts
  UNION ALL SELECT 'winsorize', 'monthly_charges', 'lower', lo_charges FROM bounds
  UNION ALL SELECT 'winsorize', 'monthly_charges', 'upper', hi_charges FROM bounds
  UNION ALL SELECT 'winsorize', 'tenure_months', 'clamped', c_tenure FROM facts
  UNION ALL SELECT 'winsorize', 'tenure_months', 'lower', lo_tenure FROM bounds
  UNION ALL SELECT 'winsorize', 'tenure_months', 'upper', hi_tenure FROM bounds
)"""

RUN_SUMMARY_SQL = _with(*_FEATURE_CHAIN, SEGMENTS_CTE) + """SELECT
  CAST((SELECT count(*) FROM subscriber_snapshots) AS BIGINT) AS rows_loaded,
  CAST((SELECT count(*) FROM (DESCRIBE subscriber_snapshots)) AS BIGINT) AS columns_loaded,
  CAST((SELECT count(*) FROM features) AS BIGINT) AS customers,
  CAST((SELECT count(*) FROM segments) AS BIGINT) AS segment_rows,
  CAST((SELECT least(count(*), 10000) FROM features WHERE churn_risk_score >= 50) AS BIGINT) AS detail_rows"""

CHURN_RATE_BY_TENURE_SQL = _with(*_FEATURE_CHAIN) + (
    "SELECT tenure_group, CAST(count(customer_id) AS BIGINT) AS total_customers, "
    "CAST(sum(churn_flag) AS BIGINT) AS churned_customers, "
    f"{_round('avg(churn_flag)', 4)} AS churn_rate FROM features GROUP BY tenure_group ORDER BY tenure_group"
)
RISK_HEATMAP_SQL = _with(*_FEATURE_CHAIN) + (
    "SELECT tenure_group, monthly_charges_group, CAST(count(*) AS BIGINT) AS customers, "
    f"{_round('avg(churn_risk_score)', 1)} AS avg_churn_risk_score, {_round('avg(churn_flag)', 4)} AS churn_rate, "
    "CAST(count(*) FILTER (WHERE churn_risk_score >= 60) AS BIGINT) AS high_risk_customers "
    "FROM features GROUP BY tenure_group, monthly_charges_group"
)
SEGMENT_ROLLUP_SQL = _with(*_FEATURE_CHAIN) + (
    "SELECT CAST(6 - (CAST(grouping(tenure_group) AS INTEGER) + grouping(monthly_charges_group) "
    "+ grouping(contract_type) + grouping(internet_service) + grouping(senior_citizen) "
    f"+ grouping(payment_method)) AS INTEGER) AS level, {_KEYS}, "
    "CAST(count(customer_id) AS BIGINT) AS total_customers, CAST(sum(churn_flag) AS BIGINT) AS churned_customers, "
    f"{_round('avg(churn_flag)', 4)} AS churn_rate, "
    f"coalesce({_sum('monthly_charges')}, 0.0) AS total_monthly_revenue, "
    f"coalesce({_sum('monthly_revenue_at_risk')}, 0.0) AS revenue_at_risk, "
    "CAST(count(*) FILTER (WHERE churn_risk_score >= 60) AS BIGINT) AS high_risk_customers "
    f"FROM features GROUP BY ROLLUP ({_KEYS})"
)
DASHBOARD_KPIS_SQL = _with(*_FEATURE_CHAIN) + (
    "SELECT CAST(count(customer_id) AS BIGINT) AS customers, "
    "CAST(coalesce(sum(churn_flag), 0) AS BIGINT) AS churned_customers, "
    f"{_round('avg(churn_flag)', 4)} AS churn_rate, "
    f"coalesce({_sum('monthly_charges')}, 0.0) AS total_monthly_revenue, "
    f"coalesce({_sum('monthly_revenue_at_risk')}, 0.0) AS revenue_at_risk, "
    f"{_round(_avg('projected_clv'), 2)} AS avg_clv, "
    "CAST(count(*) FILTER (WHERE churn_risk_score >= 60) AS BIGINT) AS high_risk_customers, "
    "CAST(count(*) FILTER (WHERE churn_risk_score >= 50) AS BIGINT) AS detail_eligible FROM features"
)

CUSTOMER_BATCH_MERGE_SQL = _with(TOKENS_CTE, DEDUP_CTE) + (
    "SELECT record_id, customer_id, loaded_at, churn_flag, tenure_months, monthly_charges, "
    "contract_type, senior_citizen FROM dedup"
)


def _grouped_history_sql() -> str:
    """The segment extract per month end, with unreadable senior flags set aside."""
    senior = (
        f"CASE WHEN lower({_strip('senior_citizen')}) = 'true' THEN 1.0 "
        f"WHEN lower({_strip('senior_citizen')}) = 'false' THEN 0.0 ELSE {_num('senior_citizen')} END"
    )
    typed = _TYPED_COLUMNS.replace("customer_id,", "as_of, customer_id,", 1)

    def mode(c: str) -> str:
        return (
            f"(SELECT {c} FROM typed t2 WHERE t2.as_of = t.as_of AND {c} IS NOT NULL "
            f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
        )

    return f"""WITH {TOKENS_CTE},
months AS (SELECT DISTINCT date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS as_of FROM subscriber_snapshots),
snap AS (
  SELECT m.as_of, t.* FROM tok t JOIN months m ON t.loaded_at < m.as_of
  QUALIFY row_number() OVER (PARTITION BY m.as_of, t.customer_id ORDER BY t.record_id DESC) = 1
),
kept AS (
  SELECT * FROM snap WHERE senior_citizen IS NOT NULL AND ({senior}) IS NOT NULL
    AND ({senior}) > -129 AND ({senior}) < 128
),
typed AS (SELECT {typed} FROM kept),
medians AS (
  SELECT as_of,
    quantile_cont(tenure_months, 0.5) AS med_tenure,
    quantile_cont(monthly_charges, 0.5) AS med_charges,
    quantile_cont(last_activity_days, 0.5) AS med_days
  FROM typed GROUP BY as_of
),
modes AS (
  SELECT DISTINCT t.as_of, {mode('contract_type')} AS mode_contract, {mode('payment_method')} AS mode_payment,
    {mode('internet_service')} AS mode_internet
  FROM typed t
),
imputed AS (
  SELECT typed.as_of, {_IMPUTED_COLUMNS}
  FROM typed JOIN medians USING (as_of) JOIN modes USING (as_of)
),
bounds AS (
  SELECT as_of,
    quantile_cont(tenure_months, 0.01) AS lo_tenure, quantile_cont(tenure_months, 0.99) AS hi_tenure,
    quantile_cont(monthly_charges, 0.01) AS lo_charges, quantile_cont(monthly_charges, 0.99) AS hi_charges
  FROM imputed GROUP BY as_of
),
clean AS (SELECT imputed.as_of, {_CLEAN_SELECT} FROM imputed JOIN bounds USING (as_of)),
{CONTRACT_CTE},
{FEATURES_CTE}
SELECT as_of, {_ROUNDED}
FROM (
  SELECT as_of, {_KEYS},
    CAST(count(customer_id) AS BIGINT) AS total_customers,
    CAST(sum(churn_flag) AS BIGINT) AS churned_customers,
    avg(churn_flag) AS churn_rate,
    {_avg('tenure_months')} AS avg_tenure_months,
    {_avg('monthly_charges')} AS avg_monthly_charges,
    coalesce({_sum('monthly_charges')}, 0.0) AS total_monthly_revenue,
    coalesce({_sum('monthly_revenue_at_risk')}, 0.0) AS revenue_at_risk,
    {_avg('projected_clv')} AS avg_clv,
    avg(churn_risk_score) AS avg_churn_risk_score,
    avg(engagement_score) AS avg_engagement_score,
    CAST(count(*) FILTER (WHERE churn_risk_score >= 60) AS BIGINT) AS high_risk_customers
  FROM features GROUP BY as_of, {_KEYS}
)
ORDER BY as_of, {_KEYS}"""


SEGMENT_EXTRACT_HISTORY_SQL = _grouped_history_sql()


def _dictionary_sql() -> str:
    from churnlens.schema import COLUMN_DESCRIPTIONS, DETAIL_SCHEMA, SEGMENT_SCHEMA

    rows = []
    for dataset, schema in (("churn_tableau_extract", SEGMENT_SCHEMA), ("churn_high_risk_detail", DETAIL_SCHEMA)):
        for i, f in enumerate(schema.fields, start=1):
            text = COLUMN_DESCRIPTIONS.get(f.name, "").replace("'", "''")
            rows.append(f"('{dataset}', '{f.name}', {i}, '{f.dataType.simpleString()}', '{text}')")
    values = ",\n  ".join(rows)
    return _with(*_FEATURE_CHAIN) + f""", detail AS (
  SELECT * FROM features WHERE churn_risk_score >= 50
  ORDER BY churn_risk_score DESC, customer_id ASC NULLS LAST LIMIT 10000
)
SELECT dataset, column_name, CAST(position AS INTEGER) AS position, column_type,
  CAST((SELECT count(*) FROM detail) AS BIGINT) AS detail_rows, description
FROM (VALUES
  {values}
) AS d(dataset, column_name, position, column_type, description)"""


DATA_DICTIONARY_SQL = _dictionary_sql()
