"""Batch scoring with the catalog's latest model, and the inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.operators.scoring import LinearModel, features_json, score_linear
from txnlake.sources.tables import append, read_or_empty

LOG_COLUMNS = ["transaction_hash", "model_name", "model_version", "prediction", "score", "probability", "features", "predicted_at"]


def inference_log_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("transaction_hash", T.StringType()),
            T.StructField("model_name", T.StringType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("prediction", T.ShortType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("probability", T.ArrayType(T.DoubleType())),
            T.StructField("features", T.StringType()),
            T.StructField("predicted_at", T.TimestampType()),
        ]
    )


def batch_score(processed: DataFrame, model: LinearModel) -> DataFrame:
    """Every input column plus prediction, score, probability and model identity."""
    return score_linear(processed, model)


def log_rows(scored: DataFrame) -> DataFrame:
    """One inference-log row per prediction, with the model's inputs as JSON."""
    return scored.select(
        "transaction_hash", "model_name", "model_version", "prediction", "score", "probability",
        features_json().alias("features"), F.coalesce("predicted_at", F.current_timestamp()).alias("predicted_at"),
    )


def score_and_log(spark: SparkSession, processed: DataFrame, model: LinearModel, log_path: str) -> None:
    """Score and append one log row per prediction; a second run appends again.

    Write errors surface to the caller; ``predicted_at`` is set on every row.
    """
    append(log_rows(batch_score(processed, model)), log_path)


def read_inference_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_or_empty(spark, log_path, inference_log_schema()).select(*LOG_COLUMNS)
