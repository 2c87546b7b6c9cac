"""Column lists, value tables and output schemas shared by every job.

Raw customer records arrive as text. These constants name the columns a
delivered file must carry, the tokens that mean "missing", and the typed
layouts of the two published extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 20 columns every delivered customer file must carry, in declared order.
REQUIRED_COLUMNS = [
    "customer_id",
    "churn_flag",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "contract_type",
    "payment_method",
    "internet_service",
    "phone_service",
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tech_support",
    "online_security",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "num_products",
    "last_activity_days",
]

# Texts that mean "no value" when a whole field equals one of them exactly
# (the missing-value tokens of common CSV readers, case-sensitive, untrimmed).
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Characters stripped from both ends of text: the Unicode White_Space set
# plus the four ASCII information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

NUMERIC_COLUMNS = [
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_products",
    "last_activity_days",
]
MEDIAN_COLUMNS = ["tenure_months", "monthly_charges", "last_activity_days"]
MODE_COLUMNS = ["contract_type", "payment_method", "internet_service"]
CONSTANT_FILL_COLUMNS = [
    "gender",
    "partner",
    "dependents",
    "tech_support",
    "online_security",
    "streaming_tv",
    "streaming_movies",
    "paperless_billing",
    "phone_service",
]
CLAMP_COLUMNS = ["monthly_charges", "tenure_months"]
ENGAGEMENT_COLUMNS = [
    "streaming_tv",
    "streaming_movies",
    "online_security",
    "tech_support",
    "phone_service",
]

SEGMENT_KEYS = [
    "tenure_group",
    "monthly_charges_group",
    "contract_type",
    "internet_service",
    "senior_citizen",
    "payment_method",
]

DETAIL_COLUMNS = [
    "customer_id",
    "churn_flag",
    "tenure_months",
    "tenure_group",
    "monthly_charges",
    "monthly_charges_group",
    "contract_type",
    "internet_service",
    "payment_method",
    "senior_citizen",
    "churn_risk_score",
    "monthly_revenue_at_risk",
    "projected_clv",
    "engagement_score",
    "last_activity_days",
]

# Names of the two published datasets.
SEGMENT_DATASET = "churn_tableau_extract"
DETAIL_DATASET = "churn_high_risk_detail"

CLEAN_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType())]
    + [T.StructField("churn_flag", T.ByteType())]
    + [T.StructField(c, T.DoubleType()) for c in ["tenure_months", "monthly_charges", "total_charges"]]
    + [T.StructField(c, T.StringType()) for c in MODE_COLUMNS + ["phone_service", "gender"]]
    + [T.StructField("senior_citizen", T.ByteType())]
    + [
        T.StructField(c, T.StringType())
        for c in [
            "partner",
            "dependents",
            "tech_support",
            "online_security",
            "streaming_tv",
            "streaming_movies",
            "paperless_billing",
        ]
    ]
    + [T.StructField(c, T.DoubleType()) for c in ["num_products", "last_activity_days"]]
)

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("tenure_group", T.StringType()),
        T.StructField("monthly_charges_group", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("internet_service", T.StringType()),
        T.StructField("senior_citizen", T.ByteType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("churned_customers", T.LongType()),
        T.StructField("churn_rate", T.DoubleType()),
        T.StructField("avg_tenure_months", T.DoubleType()),
        T.StructField("avg_monthly_charges", T.DoubleType()),
        T.StructField("total_monthly_revenue", T.DoubleType()),
        T.StructField("revenue_at_risk", T.DoubleType()),
        T.StructField("avg_clv", T.DoubleType()),
        T.StructField("avg_churn_risk_score", T.DoubleType()),
        T.StructField("avg_engagement_score", T.DoubleType()),
        T.StructField("high_risk_customers", T.LongType()),
    ]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("churn_flag", T.ByteType()),
        T.StructField("tenure_months", T.DoubleType()),
        T.StructField("tenure_group", T.StringType()),
        T.StructField("monthly_charges", T.DoubleType()),
        T.StructField("monthly_charges_group", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("internet_service", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("senior_citizen", T.ByteType()),
        T.StructField("churn_risk_score", T.IntegerType()),
        T.StructField("monthly_revenue_at_risk", T.DoubleType()),
        T.StructField("projected_clv", T.DoubleType()),
        T.StructField("engagement_score", T.IntegerType()),
        T.StructField("last_activity_days", T.DoubleType()),
    ]
)

# Meaning of each published column, for the data dictionary.
COLUMN_DESCRIPTIONS = {
    "tenure_group": "Tenure band, right-closed: 0-6 mo to 60+ mo; nan when tenure is not positive",
    "monthly_charges_group": "Monthly charge band: <$30 to $90+; nan when the charge is not positive",
    "contract_type": "Month-to-Month, One Year or Two Year",
    "internet_service": "Internet service as delivered, trimmed",
    "senior_citizen": "Senior citizen flag: 0 no, 1 yes",
    "payment_method": "Payment method as delivered, trimmed",
    "total_customers": "Customers with an id in the segment",
    "churned_customers": "Customers flagged as churned",
    "churn_rate": "Mean churn flag over the segment (0 to 1)",
    "avg_tenure_months": "Mean tenure in months",
    "avg_monthly_charges": "Mean monthly charge in dollars",
    "total_monthly_revenue": "Sum of monthly charges in dollars",
    "revenue_at_risk": "Monthly charges of churned customers in dollars",
    "avg_clv": "Mean projected customer lifetime value in dollars",
    "avg_churn_risk_score": "Mean rule-based risk score (0 to 100)",
    "avg_engagement_score": "Mean number of subscribed services (0 to 5)",
    "high_risk_customers": "Customers with a risk score of at least 60",
    "customer_id": "Customer key as delivered",
    "churn_flag": "1 when the customer has churned, else 0",
    "tenure_months": "Months as a customer, clamped to the 1st and 99th percentiles",
    "monthly_charges": "Monthly charge in dollars, clamped to the 1st and 99th percentiles",
    "churn_risk_score": "Rule-based churn risk score (0 to 100)",
    "monthly_revenue_at_risk": "Monthly charge when churned, else 0",
    "projected_clv": "Monthly charge times 24, 12 or 6 months by contract",
    "engagement_score": "Number of subscribed services (0 to 5)",
    "last_activity_days": "Days since the last activity",
}


class MissingColumnsError(ValueError):
    """Raised when input lacks one or more required columns."""


def missing_required(columns: list[str], required: list[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required columns absent from ``columns``, in declared order (case-sensitive)."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any Spark job runs if ``df`` lacks a required column.

    The error names every missing column in declared order; extra columns pass.
    Only the schema is inspected, so no data is read.
    """
    missing = missing_required(df.columns, required)
    if missing:
        raise MissingColumnsError(f"Missing required columns: {missing}")
    return df
