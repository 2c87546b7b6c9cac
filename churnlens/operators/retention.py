"""Retention analysis: revenue movements, survival by tenure, links with churn, changes in risk."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import exact_parts, exact_sum, parse_number
from churnlens.functions.time import utc_midnight, utc_month
from churnlens.operators.cleaning import missing_tokens, normalize_flag
from churnlens.operators.detail import DETAIL_SCORE
from churnlens.sources.staging import stage

DRIVER_ATTRIBUTES = (
    "contract_type", "payment_method", "internet_service", "phone_service", "gender", "senior_citizen", "partner",
    "dependents", "tech_support", "online_security", "streaming_tv", "streaming_movies", "paperless_billing",
    "tenure_group", "monthly_charges_group",
)


def latest_per_load_month(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """``customer_id``, ``month`` and ``latest``: record id and ``columns`` of the month's last record by record id.

    Customers without an id are left out. Records are combined before they
    are shuffled, so a customer with very many of them is no burden.
    """
    known = normalize_flag(missing_tokens(raw, ["customer_id"])).where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id", utc_month("loaded_at").alias("month")).agg(
        F.max(F.struct("record_id", *columns)).alias("latest")
    )


def monthly_revenue_bridge(raw: DataFrame) -> DataFrame:
    """New, lost, expanded and contracted monthly charges between the ends of months with loads.

    A customer's state is that of its last record by record id: active unless
    churned, and its charge, or 0 if that can't be read. It can only change in a
    month that loaded records of the customer, so only those months are looked
    at, and the opening and closing sums add up the changes.
    """
    charge = F.coalesce(parse_number("monthly_charges"), F.lit(0.0)).alias("charge")
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        latest_per_load_month(raw, "churn_flag", charge)
        .withColumn("now", F.max("latest").over(so_far))
        .withColumn("before", F.lag("now").over(by_month))
        .select(
            "month",
            F.when(F.col("now.churn_flag") == 0, F.col("now.charge")).alias("now"),
            F.when(F.col("before.churn_flag") == 0, F.col("before.charge")).alias("before"),
        )
    )
    change = F.col("now") - F.col("before")
    moves = {
        "new_revenue": F.when(F.col("before").isNull(), F.col("now")),
        "lost_revenue": F.when(F.col("now").isNull(), F.col("before")),
        "expansion": F.when(change > 0, change),
        "contraction": F.when(change < 0, -change),
    }
    # what a month adds to the total, as exact sums, so that it comes back to 0 when everybody has left
    gained, lost = (exact_parts(F.coalesce(c, F.lit(0.0))) for c in ("now", "before"))
    net = {"net_rest": F.sum(gained[0]) - F.sum(lost[0]), "net_large": F.sum(gained[1]) - F.sum(lost[1])}
    sums = states.groupBy("month").agg(
        *[exact_sum(value).alias(name) for name, value in moves.items()], *[value.alias(name) for name, value in net.items()]
    )
    months = raw.select(utc_month("loaded_at").alias("month")).distinct()
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    return (
        months.join(sums, "month", "left")
        .fillna(0.0, list(moves))
        .withColumn("closing", F.coalesce(F.sum("net_rest").over(until).cast("double") + F.sum("net_large").over(until), F.lit(0.0)))
        .withColumn("opening", F.lag("closing", 1, 0.0).over(Window.orderBy("month")))
        .select(utc_midnight(F.add_months("month", 1)).alias("as_of"), "opening", *moves, "closing")
    )


def high_risk_changes(previous: DataFrame, current: DataFrame, threshold: int = DETAIL_SCORE) -> DataFrame:
    """Customers that score at least ``threshold`` in one or both of two scored states of the data."""
    def scores(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("churn_risk_score").alias(name))

    was = F.coalesce(F.col("previous_score") >= threshold, F.lit(False))
    is_now = F.coalesce(F.col("current_score") >= threshold, F.lit(False))
    status = F.when(was & is_now, "stayed").when(is_now, "entered").when(was, "left")
    return (
        scores(previous, "previous_score")
        .join(scores(current, "current_score"), "customer_id", "full")
        .select("customer_id", status.alias("status"), "previous_score", "current_score")
        .where(F.col("status").isNotNull())
    )


def next_outcomes(raw: DataFrame) -> DataFrame:
    """Churn flag of each customer's last record of a month, by the end of the month with loads before it (``as_of``)."""
    months = raw.select(utc_month("loaded_at").alias("month")).distinct()
    earlier = F.lag("month").over(Window.orderBy("month"))  # one row per month
    months = months.select("month", utc_midnight(F.add_months(earlier, 1)).alias("as_of"))
    return (
        latest_per_load_month(raw, "churn_flag")
        .join(F.broadcast(months), "month")
        .select("as_of", "customer_id", F.col("latest.churn_flag").alias("outcome"))
    )


def score_backtest(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Churn in the next month with loads, by month end and risk score of then active customers.

    ``scored`` has ``as_of``, ``customer_id``, ``churn_flag`` and
    ``churn_risk_score``, ``outcomes`` is from :func:`next_outcomes`. Customers
    without an outcome are not counted.
    """
    return (
        scored.where("churn_flag = 0")
        .select("as_of", "customer_id", "churn_risk_score")
        .join(outcomes, ["as_of", "customer_id"])
        .groupBy("as_of", "churn_risk_score")
        .agg(F.count("*").alias("customers"), F.sum("outcome").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers"))
    )


def retention_curve(customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share still subscribed, by contract type and whole month of tenure.

    Churned customers left at their month of tenure; the others were still
    there when last seen.
    """
    by_month = Window.partitionBy("contract_type").orderBy("month")  # one row per month of tenure
    left = F.col("churned") / F.col("at_risk")
    return (
        customers.groupBy("contract_type", F.floor(F.col("tenure_months") + 0.5).cast("double").alias("month"))
        .agg(F.count("*").alias("n"), F.sum("churn_flag").alias("churned"))
        .withColumn("at_risk", F.sum("n").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("stay", 1 - left)
        .withColumn("survival", F.product("stay").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("contract_type", "month", "at_risk", "churned", "survival")
    )


def churn_drivers(features: DataFrame) -> DataFrame:
    """Chi-squared and Cramér's V of each attribute against churn; null if either has one value only."""
    entries = [F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in DRIVER_ATTRIBUTES]
    levels = (
        features.select("churn_flag", F.inline(F.array(*entries)))
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("n"), F.sum("churn_flag").alias("churned"))
    )
    totals = levels.groupBy("attribute").agg(F.sum("n").alias("rows"), F.sum("churned").alias("left"))

    def cell(observed: Column, of_flag: Column) -> Column:
        expected = F.col("n") * of_flag / F.col("rows")
        return F.try_divide((observed - expected) * (observed - expected), expected)

    churned = cell(F.col("churned"), F.col("left"))
    stayed = cell(F.col("n") - F.col("churned"), F.col("rows") - F.col("left"))
    known = (F.col("levels") > 1) & (F.col("left") > 0) & (F.col("left") < F.col("rows"))
    return (
        levels.join(F.broadcast(totals), "attribute")  # one row per attribute
        .groupBy("attribute", "rows", "left")
        .agg(F.count("*").alias("levels"), exact_sum(churned + stayed).alias("sum"))
        .withColumn("chi_squared", F.when(known, F.col("sum")))
        .select("attribute", "levels", "chi_squared", F.sqrt(F.col("chi_squared") / F.col("rows")).alias("cramers_v"))
    )


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Customers first seen in a month, and how many were subscribed at the end of each month since.

    Months are those of extraction, so late files count where they belong. A
    customer's state can only change in a month with a record of them: what
    changes is added up by cohort, and customers are not copied to every month.
    """
    known = normalize_flag(missing_tokens(raw, ["customer_id"])).where(F.col("customer_id").isNotNull())
    by_month = Window.partitionBy("customer_id").orderBy("month")
    active = (F.col("latest.churn_flag") == 0).cast("bigint")
    changes = (
        known.groupBy("customer_id", utc_month("extracted_at").alias("month"))
        .agg(F.max(F.struct("extracted_at", "record_id", "churn_flag")).alias("latest"))
        .select(
            "month",
            F.first("month").over(by_month).alias("cohort"),
            (active - F.lag(active, 1, 0).over(by_month)).alias("change"),
        )
        .groupBy("cohort", "month")
        .agg(F.count_if(F.col("month") == F.col("cohort")).alias("joined"), F.sum("change").alias("change"))
    )
    last = raw.agg(F.max(utc_month("extracted_at")).alias("last"))
    later = F.explode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("month")
    return (
        changes.crossJoin(F.broadcast(last))  # one row
        .select("cohort", later, "joined", "change")
        .groupBy("cohort", "month")
        .agg(F.sum("joined").alias("customers"), F.sum("change").alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("customers"))
    )


def churn_patterns(features: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Churn of every combination of up to three attribute values that at least ``min_share`` of all customers have.

    Customers are first counted by all their attributes together. A
    combination can't be more frequent than its parts, so only values that are
    frequent alone are combined; there are at most 1 / ``min_share`` of them per
    attribute. A null is not a value.
    """
    sums = [F.sum(c).alias(c) for c in ("customers", "churned")]
    counted = features.groupBy(*[F.col(c).cast("string").alias(c) for c in DRIVER_ATTRIBUTES]).agg(
        F.count("*").alias("customers"), F.sum("churn_flag").alias("churned")
    )
    counted = stage(counted, "attribute_counts")
    total = counted.agg(*sums).first()
    least = max(1, ceil(Decimal(str(min_share)) * (total.customers or 0)))
    entries = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in DRIVER_ATTRIBUTES])
    values = counted.select("customers", F.inline(entries)).groupBy("attribute", "value").agg(sums[0])
    frequent = [(r.attribute, r.value) for r in values.where((F.col("customers") >= least) & F.col("value").isNotNull()).collect()]
    kept = [F.when(F.col(c).isin([v for a, v in frequent if a == c]), F.col(c)).alias(c) for c in DRIVER_ATTRIBUTES]

    rest = F.filter(entries, lambda e: e["value"].isNotNull())
    found = counted.select("customers", "churned", *kept).groupBy(*DRIVER_ATTRIBUTES).agg(*sums)
    found = found.select("customers", "churned", rest.alias("rest"))
    places = ["first", "second", "third"]
    for i, place in enumerate(places):
        # either nothing more, or one of the attributes behind those chosen so far
        choices = F.concat(F.array(F.lit(None)), F.col("rest"))
        behind = F.slice("rest", F.col("at") + 1, F.when(F.col("at") > 0, F.size("rest")).otherwise(0))
        found = found.select("customers", "churned", "rest", *places[:i], F.posexplode(choices).alias("at", place)).withColumn("rest", behind)
    names = [F.col(place)[part].alias(f"{part}_{i}") for i, place in enumerate(places, 1) for part in ("attribute", "value")]
    rate = F.col("churned") / F.col("customers")
    return (
        found.where("first IS NOT NULL")
        .groupBy(*places)
        .agg(*sums)
        .where(F.col("customers") >= least)
        .select(*names, "customers", "churned", rate.alias("churn_rate"), F.try_divide(rate, F.lit((total.churned or 0) / (total.customers or 1))).alias("lift"))
    )
