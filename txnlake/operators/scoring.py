"""Scoring transactions with versioned models.

A linear fraud model is small: at most one weight per payload feature plus an
intercept.  It is loaded once on the driver from the catalog and weight tables
and compiled into a single column expression, so scoring stays inside
whole-stage code generation with no Python per row and no join.

Other models go through :func:`score_with_mllib` (any fitted Spark ML model).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.catalog import latest_versions
from txnlake.schema import V_COLUMNS

MODEL_FEATURES = ["amount", *V_COLUMNS]


@dataclass(frozen=True)
class LinearModel:
    """margin = intercept + Σ weight · value; score = sigmoid(margin)."""

    name: str
    version: str
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def margin(self) -> Column:
        """NULL when a term of nonzero weight has a NULL or infinite value."""
        total = F.lit(float(self.intercept))
        valid = F.lit(True)
        for term in sorted(self.weights):
            w = float(self.weights[term])
            if w == 0.0:
                continue
            x = F.col(term).cast("double")
            total = total + F.lit(w) * x
            valid = valid & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
        return F.when(valid, total)


def load_linear_model(
    catalog: DataFrame,
    weights: DataFrame,
    model_name: str,
    version: str | None = None,
    terms: Sequence[str] = MODEL_FEATURES,
) -> LinearModel:
    """The model's coefficients at ``version`` (the latest in the catalog by default).

    Absent terms weigh 0; copies of a weight row count once.  Only the listed
    terms and the intercept are read, so the collected rows are bounded by
    ``len(terms) + 1``.
    """
    if version is None:
        row = latest_versions(catalog.filter(F.col("model_name") == model_name)).first()
        if row is None:
            raise LookupError(f"model {model_name!r} is not in the catalog")
        version = row["latest_version"]
    wanted = ["intercept", *terms]
    rows = (
        weights.filter((F.col("model_name") == model_name) & (F.col("version") == version) & F.col("term").isin(wanted))
        .groupBy("term")
        .agg(F.first("weight").alias("weight"))
        .collect()
    )
    coef = {r["term"]: float(r["weight"]) for r in rows}
    intercept = coef.pop("intercept", 0.0)
    return LinearModel(model_name, version, intercept, {t: coef.get(t, 0.0) for t in terms})


def score_linear(df: DataFrame, model: LinearModel, predicted_at: Column | None = None) -> DataFrame:
    """All input columns plus prediction, score, probability, model identity and ``predicted_at``.

    The model sees only its feature columns; empty input gives empty output.
    """
    m = model.margin()
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    out = df.withColumn("_margin", m).withColumn("score", score.cast("double"))
    return out.select(
        *df.columns,
        F.when(F.col("_margin").isNotNull(), (F.col("_margin") > 0).cast("smallint")).alias("prediction"),
        "score",
        F.when(F.col("score").isNotNull(), F.array(F.lit(1.0) - F.col("score"), F.col("score"))).alias("probability"),
        F.lit(model.name).alias("model_name"),
        F.lit(model.version).alias("model_version"),
        (predicted_at if predicted_at is not None else F.current_timestamp()).alias("predicted_at"),
    )


def select_score(df: DataFrame, probability: str | None = "probability", raw: str | None = "rawPrediction", prediction: str = "prediction") -> Column:
    """The score of a model's output, chosen when the plan is built.

    The second probability (the first when there is only one), else the
    decision value, else the prediction.
    """
    from pyspark.ml.functions import vector_to_array

    cols = set(df.columns)
    if probability and probability in cols:
        p = vector_to_array(F.col(probability)) if "vector" in dict(df.dtypes)[probability] else F.col(probability)
        return F.when(F.size(p) >= 2, p[1]).otherwise(p[0])
    if raw and raw in cols:
        r = vector_to_array(F.col(raw)) if "vector" in dict(df.dtypes)[raw] else F.col(raw)
        return F.when(F.size(r) >= 2, r[1]).otherwise(r[0])
    return F.col(prediction).cast("double")


def model_results(outputs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` plus prediction, score and probability of a model's output.

    The output needs a ``prediction``; ``rawPrediction`` and ``probability`` are
    optional, as vectors or arrays.  Without probabilities that column is NULL.
    """
    from pyspark.ml.functions import vector_to_array

    kinds = dict(outputs.dtypes)
    probability = F.lit(None)
    if "probability" in kinds:
        probability = vector_to_array("probability") if "vector" in kinds["probability"] else F.col("probability")
    return outputs.select(
        *columns,
        F.col("prediction").cast("smallint").alias("prediction"),
        select_score(outputs).alias("score"),
        probability.cast("array<double>").alias("probability"),
    )


def score_with_mllib(df: DataFrame, fitted, name: str, version: str, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Score with a fitted Spark ML model that reads a ``features`` vector column."""
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep").transform(df)
    model_in = assembled.withColumnRenamed("_features", fitted.getFeaturesCol()) if hasattr(fitted, "getFeaturesCol") else assembled
    return model_results(fitted.transform(model_in), df.columns).select(
        "*",
        F.lit(name).alias("model_name"),
        F.lit(version).alias("model_version"),
        F.current_timestamp().alias("predicted_at"),
    )


def features_json(columns: Sequence[str] = MODEL_FEATURES) -> Column:
    """The model's inputs of a row as one JSON object (NULLs kept)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
