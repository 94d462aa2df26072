"""Training linear fraud models on a whole table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.numbers import finite_or_null
from txnlake.operators.scoring import MODEL_FEATURES, LinearModel

#: Weight of the squared coefficients, for features scaled to unit deviation, beside the mean log loss.
RIDGE = 0.005


def trainable(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """The rows whose features are all finite numbers."""
    good = F.lit(True)
    for c in features:
        good = good & finite_or_null(c).isNotNull()
    return rows.where(good)


def fit_logistic(rows: DataFrame, name: str, version: str, features: Sequence[str] = MODEL_FEATURES, label: str = "is_fraud", ridge: float = RIDGE) -> LinearModel | None:
    """Logistic regression of a 0/1 label, with weights for unscaled values.

    Minimises the mean log loss plus ``ridge`` times the squared coefficients of the
    standardised features; the intercept is free.  A feature without deviation weighs 0.  If
    all rows are of one class, every score is that class; without rows there is no model.
    The gradient is added up over all tasks in each step, so no task sees more than its rows.
    """
    classes = rows.agg(F.min(label).alias("low"), F.max(label).alias("high")).first()
    if classes.low is None:
        return None
    if classes.low == classes.high:
        return LinearModel(name, version, math.inf if classes.high else -math.inf, dict.fromkeys(features, 0.0))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("features", F.col(label).cast("double").alias("label"))
    # The optimiser halves the squared coefficients.
    fitted = LogisticRegression(regParam=2 * ridge, elasticNetParam=0.0, standardization=True, maxIter=500, tol=1e-10).fit(vectors)
    return LinearModel(name, version, float(fitted.intercept), dict(zip(features, map(float, fitted.coefficients))))
