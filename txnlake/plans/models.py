"""The life of a fraud model: train a version, register it, compare versions, deploy the better one."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.catalog import CATALOG_COLUMNS, catalog_merge
from txnlake.operators.evaluation import model_margins, ranking_counts
from txnlake.operators.scoring import MODEL_FEATURES, LinearModel, load_linear_model
from txnlake.operators.training import fit_logistic, trainable
from txnlake.plans.monitoring import drift_report
from txnlake.schema import MONTH_SPLIT_TIME
from txnlake.sources.tables import append

#: Retraining uses the rows before 2024-03-26, in seconds since 2024-03-01, and tests on later ones.
RETRAIN_SPLIT_TIME = 2_160_000.0


def new_version(catalog: DataFrame, model_name: str, now: dt.datetime | None = None) -> str:
    """The UTC time as ``yyyyMMddHHmmss``, moved on to the next second that the catalog doesn't hold for the model."""
    at = now or dt.datetime.now(dt.timezone.utc)
    stamps = catalog.where((F.col("model_name") == model_name) & (F.col("version") >= at.strftime("%Y%m%d%H%M%S")) & F.col("version").rlike("^[0-9]{14}$"))
    taken = {r.version for r in stamps.select("version").collect()}
    while at.strftime("%Y%m%d%H%M%S") in taken:
        at += dt.timedelta(seconds=1)
    return at.strftime("%Y%m%d%H%M%S")


def registration(spark: SparkSession, model: LinearModel, model_path: str, metadata: dict) -> DataFrame:
    """One catalog change that registers ``model``, not deployed."""
    schema = "change_id bigint, model_name string, version string, model_path string, metadata string, deployed boolean, changed_at timestamp"
    now = dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(0, model.name, model.version, model_path, json.dumps(metadata), False, now)], schema)


def weight_rows(spark: SparkSession, model: LinearModel) -> DataFrame:
    terms = {"intercept": model.intercept, **model.weights}
    return spark.createDataFrame([(model.name, model.version, t, w) for t, w in terms.items()], "model_name string, version string, term string, weight double")


def train_model(
    spark: SparkSession,
    processed: DataFrame,
    catalog: DataFrame,
    weights_path: str,
    catalog_path: str,
    model_name: str = "fraud_logit",
    split: float = MONTH_SPLIT_TIME,
) -> LinearModel | None:
    """Train a version on the rows before ``split``, append its weights and write a catalog snapshot that lists it.

    Rows with a missing or infinite feature are left out.  Without training rows nothing is
    written and there is no model.
    """
    training = trainable(processed.where(F.col("time") < split)).select(*MODEL_FEATURES, "is_fraud")
    model = fit_logistic(training, model_name, new_version(catalog, model_name))
    if model is None:
        return None
    append(weight_rows(spark, model), weights_path)
    size = training.agg(F.count("*").alias("rows"), F.sum("is_fraud").alias("frauds")).first()
    change = registration(spark, model, weights_path, {"training_rows": size["rows"], "frauds": size["frauds"], "trained_before": split, "features": MODEL_FEATURES})
    catalog_merge(catalog, change).write.parquet(catalog_path)
    return model


def held_out_scores(processed: DataFrame, model: LinearModel | None, split: float = MONTH_SPLIT_TIME) -> DataFrame:
    """``id``, ``is_fraud`` and ``score`` of the rows from ``split`` on; NULL scores without a model."""
    score = F.lit(None).cast("double") if model is None else 1 / (1 + F.exp(-model.margin()))
    return trainable(processed.where(F.col("time") >= split)).select("id", "is_fraud", score.alias("score"))


def registered_models(catalog: DataFrame, weights: DataFrame) -> list[tuple[LinearModel, bool]]:
    """Every catalog version that has weights, and whether it is deployed; a few terms for each version reach the driver."""
    known = weights.groupBy("model_name", "version").agg(F.collect_set(F.struct("term", "weight")).alias("terms"))
    rows = catalog.select("model_name", "version", "deployed").join(known, ["model_name", "version"]).collect()
    models = []
    for r in sorted(rows, key=lambda r: (r.model_name, r.version)):
        terms = {t.term: t.weight for t in r.terms}
        models.append((LinearModel(r.model_name, r.version, terms.get("intercept", 0.0), {c: terms.get(c, 0.0) for c in MODEL_FEATURES}), r.deployed))
    return models


def evaluate_models(processed: DataFrame, catalog: DataFrame, weights: DataFrame) -> DataFrame:
    """Hits, false alarms, precision, recall and AUC of every registered version with weights, over all labelled rows."""
    spark = processed.sparkSession
    models = registered_models(catalog, weights)
    about = spark.createDataFrame([(k, m.name, m.version, deployed) for k, (m, deployed) in enumerate(models)], "model int, model_name string, version string, deployed boolean")
    if not models:
        return about.select("model_name", "version", "deployed", *[F.lit(0).cast("bigint").alias(c) for c in ("scored", "frauds", "true_positives", "false_positives")], *[F.lit(0.0).alias(c) for c in ("precision", "recall", "auc")])
    counts = about.join(ranking_counts(model_margins(processed, [m for m, _ in models])), "model", "left")
    whole = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    share = lambda part, of: F.when(of > 0, part / of)
    alarms = whole("true_positives") + whole("false_positives")
    return counts.select(
        "model_name",
        "version",
        "deployed",
        *[whole(c).alias(c) for c in ("scored", "frauds", "true_positives", "false_positives")],
        share(whole("true_positives"), alarms).alias("precision"),
        share(whole("true_positives"), whole("frauds")).alias("recall"),
        "auc",
    )


@dataclass
class Retraining:
    """What a drift check led to; an AUC is None without its model or without both classes to test."""

    drifted: bool
    current_version: str | None
    current_auc: float | None
    new_auc: float | None
    promoted: bool


def promote(catalog: DataFrame, model_name: str, version: str) -> DataFrame:
    """The catalog with ``version`` as the model's only deployed one."""
    own = F.col("model_name") == model_name
    return catalog.select(*[F.when(own, F.col("version") == version).otherwise(F.col("deployed")).alias(c) if c == "deployed" else F.col(c) for c in CATALOG_COLUMNS])


def retrain_on_drift(
    spark: SparkSession,
    processed: DataFrame,
    catalog: DataFrame,
    weights: DataFrame,
    weights_path: str,
    catalog_path: str,
    promoted_path: str,
    model_name: str = "fraud_logit",
    split: float = RETRAIN_SPLIT_TIME,
) -> Retraining:
    """Train a new version if the transactions drifted, and deploy it only if it ranks later frauds better.

    Both versions are tested on the rows from ``split`` on, which neither the new one nor its
    scaling has seen.  A promoted version becomes the model's only deployed one in the
    snapshot at ``promoted_path``.
    """
    drifted = bool(drift_report(processed).select("any_drift").first()["any_drift"])
    current = None
    if not catalog.where(F.col("model_name") == model_name).isEmpty():
        current = load_linear_model(catalog, weights, model_name)
    new = train_model(spark, processed, catalog, weights_path, catalog_path, model_name, split) if drifted else None
    tested = [m for m in (current, new) if m]
    test = trainable(processed.where(F.col("time") >= split))
    auc = {tested[r.model].version: r.auc for r in ranking_counts(model_margins(test, tested)).collect()} if tested else {}
    before, after = auc.get(current and current.version), auc.get(new and new.version)
    better = before is not None and after is not None and after > before
    if better:
        promote(spark.read.parquet(catalog_path), model_name, new.version).write.parquet(promoted_path)
    return Retraining(drifted, current and current.version, before, after, better)
