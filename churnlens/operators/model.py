"""Learned alternatives to the fixed-weight risk score, built on Spark MLlib.

A logistic-regression pipeline predicts the churn flag from cleaned
customer features; its held-out quality is reported, and the saved model
scores every customer. K-means groups customers into behavioural clusters,
and a logistic fit over the six score rules proposes new rule weights.
Training runs distributed (MLlib's optimisers aggregate gradients across
tasks); nothing is collected to the driver except model coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.features import DEFAULT_CONTRACT, DEFAULT_RULES, RiskRules

# Clean columns the churn model reads. The label, revenue at risk (derived
# from the label) and the id are never features.
NUMERIC_FEATURES = [
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_products",
    "last_activity_days",
    "senior_citizen",
    "engagement_score",
]
CATEGORICAL_FEATURES = [
    "contract_type",
    "payment_method",
    "internet_service",
    "tech_support",
    "online_security",
    "paperless_billing",
    "tenure_group",
    "monthly_charges_group",
]
HOLDOUT_BUCKETS = 5  # one bucket in five (20%) is held out
SEED = 42


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric features with nulls as 0 plus a missing indicator; categoricals as text."""
    cols = {f"num_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    cols.update({f"missing_{c}": F.col(c).isNull().cast("double") for c in NUMERIC_FEATURES})
    cols.update({f"cat_{c}": F.coalesce(F.col(c), F.lit("")) for c in CATEGORICAL_FEATURES})
    cols["label"] = F.col("churn_flag").cast("double")
    return features.withColumns(cols)


def holdout_flag(key: str = "customer_id") -> Column:
    """A deterministic 20% holdout by hashing the id, independent of partitioning."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(HOLDOUT_BUCKETS)) == 0


def churn_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=f"cat_{c}", outputCol=f"idx_{c}", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"idx_{c}" for c in CATEGORICAL_FEATURES],
        outputCols=[f"oh_{c}" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"num_{c}" for c in NUMERIC_FEATURES]
        + [f"missing_{c}" for c in NUMERIC_FEATURES]
        + [f"oh_{c}" for c in CATEGORICAL_FEATURES],
        outputCol="raw_features",
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, lr])


@dataclass
class TrainedChurnModel:
    model: PipelineModel
    report: DataFrame


def train_churn_model(features: DataFrame) -> TrainedChurnModel:
    """Fit on 80% of customers and report held-out area under the ROC curve.

    The report has one row: train and holdout row counts, holdout AUC
    (ties count half, as in the trapezoid rule), and the overall churn rate.
    """
    data = model_inputs(features).withColumn("_holdout", holdout_flag())
    train = data.where(~F.col("_holdout"))
    holdout = data.where(F.col("_holdout"))
    model = churn_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    auc = evaluator.evaluate(model.transform(holdout))
    spark = features.sparkSession
    counts = data.agg(
        F.count_if(~F.col("_holdout")).alias("train_rows"),
        F.count_if(F.col("_holdout")).alias("holdout_rows"),
        F.avg("label").alias("churn_rate"),
    )
    report = counts.crossJoin(spark.createDataFrame([(float(auc),)], "holdout_auc double")).select(
        "train_rows", "holdout_rows", "holdout_auc", "churn_rate"
    )
    return TrainedChurnModel(model=model, report=report)


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every customer with the model's churn probability and the rule score."""
    scored = model.transform(model_inputs(features))
    return scored.select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        "churn_risk_score",
    )


def customer_clusters(features: DataFrame, k: int = 6) -> DataFrame:
    """Behavioural clusters from tenure, charges, inactivity, products and engagement.

    Inputs are standardised so no single unit dominates; each customer gets
    a cluster number, which has no order.
    """
    cols = ["tenure_months", "monthly_charges", "last_activity_days", "num_products", "engagement_score"]
    data = features.withColumns({f"_k_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})
    assembler = VectorAssembler(inputCols=[f"_k_{c}" for c in cols], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=SEED, maxIter=30)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(data)
    assigned = model.transform(data)
    return assigned.select(
        "customer_id",
        F.col("cluster").cast("int").alias("cluster"),
        *cols,
        "churn_flag",
        "churn_risk_score",
    )


def rule_indicators(rules: RiskRules = DEFAULT_RULES) -> dict[str, Column]:
    """The six score rules as 0/1 indicators (a rule on a null input is 0)."""
    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))

    return {
        "month_to_month": flag(F.col("contract_type") == DEFAULT_CONTRACT),
        "short_tenure": flag(F.col("tenure_months") < rules.short_tenure_months),
        "high_charges": flag(F.col("monthly_charges") > rules.high_charge_dollars),
        "inactive": flag(F.col("last_activity_days") > rules.inactive_days),
        "few_products": flag(F.col("num_products") <= rules.few_products),
        "no_tech_support": flag(F.col("tech_support") == "No"),
    }


CURRENT_WEIGHTS = {
    "month_to_month": DEFAULT_RULES.month_to_month_weight,
    "short_tenure": DEFAULT_RULES.short_tenure_weight,
    "high_charges": DEFAULT_RULES.high_charge_weight,
    "inactive": DEFAULT_RULES.inactive_weight,
    "few_products": DEFAULT_RULES.few_products_weight,
    "no_tech_support": DEFAULT_RULES.no_support_weight,
}


def fit_rule_weights(features: DataFrame) -> DataFrame:
    """Refit the six rule weights to observed churn, keeping the rules and the 0..100 range.

    A logistic regression on the rule indicators gives one coefficient per
    rule; negative coefficients become 0 and the rest are scaled to sum to
    100, so any customer's score still lies in 0..100. Returns one row per
    rule with its current and fitted weight and the coefficient, plus the
    rule's prevalence and the churn rate among customers it fires for, null if
    there are none.
    """
    indicators = rule_indicators()
    names = list(indicators)
    data = features.select(F.col("churn_flag").cast("double").alias("label"), *[v.alias(k) for k, v in indicators.items()])
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(data)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0)
    coefficients = [float(c) for c in lr.fit(assembled).coefficients]
    positive = [max(c, 0.0) for c in coefficients]
    total = sum(positive)
    fitted = [round(100 * p / total) if total > 0 else 0 for p in positive]
    if total > 0:
        fitted[max(range(len(fitted)), key=lambda i: positive[i])] += 100 - sum(fitted)
    spark = features.sparkSession
    weights = spark.createDataFrame(
        [(n, int(CURRENT_WEIGHTS[n]), int(w), float(c)) for n, w, c in zip(names, fitted, coefficients)],
        "rule string, current_weight int, fitted_weight int, coefficient double",
    )
    stats = data.agg(
        *[F.avg(n).alias(f"{n}__share") for n in names],
        *[F.try_divide(F.sum(F.col(n) * F.col("label")), F.sum(n)).alias(f"{n}__rate") for n in names],
    )
    entries = [
        F.struct(F.lit(n).alias("rule"), F.col(f"{n}__share").alias("prevalence"), F.col(f"{n}__rate").alias("churn_rate_when_fired"))
        for n in names
    ]
    return weights.join(F.broadcast(stats.select(F.inline(F.array(*entries)))), "rule")
