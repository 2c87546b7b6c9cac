"""Approximate statistics and learned-model jobs, one per named query.

Each job takes a Spark session and the folder holding the raw tables.
Trained models are kept under the session's shared folder, one location per
input folder, and published atomically so scoring always loads a complete
model.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import approx as ap
from churnlens.operators import cleaning as cl
from churnlens.operators import detail as dt
from churnlens.operators import model as mo
from churnlens.operators import sketches as sk
from churnlens.plans.batch import cleaning_run, features_of, raw_snapshots
from churnlens.schema import CLAMP_COLUMNS, DETAIL_COLUMNS, MEDIAN_COLUMNS
from churnlens.session import new_run_id, run_folder, shared_folder
from churnlens.sources.tables import is_missing_path, read_export_files


# -- approximate statistics ---------------------------------------------------


def approx_median_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate medians of tenure, charges and activity days, with the count of values to fill."""
    run = cleaning_run(raw_snapshots(spark, sf_dir), strict=False, columns=MEDIAN_COLUMNS)
    return ap.approx_medians(run.parsed)


def approx_winsorize_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate clamp bounds of charges and tenure over median-filled values, with clamp counts."""
    run = cleaning_run(raw_snapshots(spark, sf_dir), strict=False, columns=CLAMP_COLUMNS)
    return ap.approx_clamp_bounds(run.imputed)


def approx_distinct_customers(spark: SparkSession, sf_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Approximate distinct customer ids per delivery feed and overall, from sketches kept for each file."""
    raw = cl.missing_tokens(raw_snapshots(spark, sf_dir), ["customer_id"])
    sketches = sk.update_sketches(raw, sketch_dir or run_folder(spark, "customer_sketches"))
    return sk.distinct_customers(sketches, read_export_files(spark, sf_dir))


def approx_charge_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles of monthly charges per tenure band."""
    return ap.approx_charge_quantiles(features_of(raw_snapshots(spark, sf_dir)))


# -- learned models -------------------------------------------------------------


def model_root(spark: SparkSession, sf_dir: str) -> str:
    """Where models trained on ``sf_dir`` live, under the shared folder."""
    key = hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/churn_model/{key}"


def _save_model(model: PipelineModel, root: str) -> str:
    spark = SparkSession.getActiveSession()
    run_id = new_run_id()
    model.write().save(f"{root}/runs/run_id={run_id}/model")
    spark.createDataFrame([(run_id,)], "value string").repartition(1).write.mode("errorifexists").text(
        f"{root}/_published/run_id={run_id}"
    )
    return run_id


def _latest_model(spark: SparkSession, root: str) -> PipelineModel | None:
    try:
        row = spark.read.text(f"{root}/_published").agg(F.max("value").alias("run")).first()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    if row is None or row["run"] is None:
        return None
    return PipelineModel.load(f"{root}/runs/run_id={row['run']}/model")


def churn_model_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the churn classifier on cleaned features, save it, and report held-out quality."""
    trained = mo.train_churn_model(features_of(raw_snapshots(spark, sf_dir)))
    _save_model(trained.model, model_root(spark, sf_dir))
    return trained.report


def load_or_train(spark: SparkSession, sf_dir: str, features: DataFrame) -> PipelineModel:
    """The saved model for ``sf_dir``; if there is none, one is trained on its ``features`` and saved."""
    root = model_root(spark, sf_dir)
    model = _latest_model(spark, root)
    if model is None:
        trained = mo.train_churn_model(features)
        _save_model(trained.model, root)
        model = trained.model
    return model


def churn_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every cleaned customer with the saved model's churn probability."""
    features = features_of(raw_snapshots(spark, sf_dir))
    return mo.score_customers(load_or_train(spark, sf_dir, features), features)


def model_high_risk_detail(spark: SparkSession, sf_dir: str, top_n: int = dt.DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` customers by model churn probability, in the drill-down columns."""
    features = features_of(raw_snapshots(spark, sf_dir))
    model = load_or_train(spark, sf_dir, features)
    scored = model.transform(mo.model_inputs(features)).select(
        *DETAIL_COLUMNS, mo.vector_to_array("probability")[1].alias("churn_probability")
    )
    return dt.top_k(scored, top_n, score="churn_probability", bounded_score=False)


def customer_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Behavioural clusters of cleaned customers."""
    return mo.customer_clusters(features_of(raw_snapshots(spark, sf_dir)))


def risk_weight_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule weights refitted to observed churn, beside the current ones."""
    return mo.fit_rule_weights(features_of(raw_snapshots(spark, sf_dir)))
