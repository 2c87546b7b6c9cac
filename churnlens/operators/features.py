"""Derived customer features: bands, canonical contract, risk, revenue, value, engagement.

Every feature is a projection of one cleaned row, so the whole stage is a
single codegen'd ``Project`` with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import right_closed_band, strip_ws
from churnlens.functions.text import _col
from churnlens.schema import ENGAGEMENT_COLUMNS

# Tenure bands: exclusive lower edges in months, and their labels.
TENURE_EDGES = [0, 6, 12, 24, 36, 60]
TENURE_LABELS = ["0-6 mo", "7-12 mo", "13-24 mo", "25-36 mo", "37-60 mo", "60+ mo"]

# Monthly charge bands: exclusive lower edges in dollars, and their labels.
CHARGE_EDGES = [0, 30, 55, 75, 90]
CHARGE_LABELS = ["<$30", "$30-$55", "$55-$75", "$75-$90", "$90+"]

# Lower-cased contract text and its canonical label; anything else is month-to-month.
CONTRACT_LABELS = {
    "month-to-month": "Month-to-Month",
    "one year": "One Year",
    "two year": "Two Year",
}
DEFAULT_CONTRACT = "Month-to-Month"

# Months of revenue a contract is expected to keep, for lifetime value.
CONTRACT_MONTHS = {"Two Year": 24, "One Year": 12}
DEFAULT_CONTRACT_MONTHS = 6

# Label used for a band when the value is missing or not positive.
MISSING_BAND = "nan"


@dataclass(frozen=True)
class RiskRules:
    """Thresholds and weights of the rule-based churn risk score (0 to 100)."""

    month_to_month_weight: int = 30
    short_tenure_months: float = 12
    short_tenure_weight: int = 20
    high_charge_dollars: float = 75
    high_charge_weight: int = 15
    inactive_days: float = 30
    inactive_weight: int = 20
    few_products: float = 1
    few_products_weight: int = 10
    no_support_weight: int = 5


DEFAULT_RULES = RiskRules()

# Clean columns that the risk score reads.
RISK_COLUMNS = (
    "contract_type", "tenure_months", "monthly_charges", "last_activity_days", "num_products", "tech_support",
)


def tenure_band(c: str | Column = "tenure_months") -> Column:
    return right_closed_band(c, TENURE_EDGES, TENURE_LABELS, MISSING_BAND)


def charge_band(c: str | Column = "monthly_charges") -> Column:
    return right_closed_band(c, CHARGE_EDGES, CHARGE_LABELS, MISSING_BAND)


def canonical_contract(c: str | Column = "contract_type") -> Column:
    """Case-insensitive, trimmed match to the three contract labels; else Month-to-Month."""
    key = strip_ws(F.lower(_col(c)))
    expr = None
    for text, label in CONTRACT_LABELS.items():
        expr = F.when(key == text, F.lit(label)) if expr is None else expr.when(key == text, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_CONTRACT))


def risk_score(rules: RiskRules = DEFAULT_RULES) -> Column:
    """Sum of rule weights, clamped to 0..100. A rule whose input is null adds nothing."""
    parts = [
        (F.col("contract_type") == DEFAULT_CONTRACT, rules.month_to_month_weight),
        (F.col("tenure_months") < rules.short_tenure_months, rules.short_tenure_weight),
        (F.col("monthly_charges") > rules.high_charge_dollars, rules.high_charge_weight),
        (F.col("last_activity_days") > rules.inactive_days, rules.inactive_weight),
        (F.col("num_products") <= rules.few_products, rules.few_products_weight),
        (F.col("tech_support") == "No", rules.no_support_weight),
    ]
    total = None
    for cond, weight in parts:
        term = F.when(cond, F.lit(int(weight))).otherwise(F.lit(0))
        total = term if total is None else total + term
    return F.least(F.greatest(total, F.lit(0)), F.lit(100)).cast("int")


def revenue_at_risk() -> Column:
    """Monthly charge of a churned customer, else 0."""
    return F.when(F.col("churn_flag") == 1, F.col("monthly_charges")).otherwise(F.lit(0.0))


def projected_clv() -> Column:
    """Monthly charge times the months its canonical contract is expected to run."""
    contract = F.col("contract_type")
    months = (
        F.when(contract == "Two Year", F.lit(CONTRACT_MONTHS["Two Year"]))
        .when(contract == "One Year", F.lit(CONTRACT_MONTHS["One Year"]))
        .otherwise(F.lit(DEFAULT_CONTRACT_MONTHS))
    )
    return F.col("monthly_charges") * months


def engagement_score() -> Column:
    """How many of the five services read exactly ``Yes`` (case-sensitive)."""
    total = None
    for c in ENGAGEMENT_COLUMNS:
        term = F.when(F.col(c) == "Yes", F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total.cast("int")


def with_canonical_contract(clean: DataFrame) -> DataFrame:
    return clean.withColumn("contract_type", canonical_contract("contract_type"))


def customer_features(clean: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Clean rows plus six derived columns, with the contract rewritten to its canonical label.

    Bands, score, revenue and value read the clamped tenure and charges and
    the canonical contract. No row is added or dropped.
    """
    return with_canonical_contract(clean).withColumns(
        {
            "tenure_group": tenure_band(),
            "monthly_charges_group": charge_band(),
            "churn_risk_score": risk_score(rules),
            "monthly_revenue_at_risk": revenue_at_risk(),
            "projected_clv": projected_clv(),
            "engagement_score": engagement_score(),
        }
    )
