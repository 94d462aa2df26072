"""Comparing models on labelled rows: hits, false alarms and the area under the ROC curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.numbers import finite_or_null
from txnlake.operators.ranks import totals_before
from txnlake.operators.scoring import LinearModel


def model_margins(rows: DataFrame, models: Sequence[LinearModel], label: str = "is_fraud") -> DataFrame:
    """``model`` (its place in ``models``), ``margin`` and ``label`` of every row and model; rows without a margin are left out.

    Margins are those of :meth:`LinearModel.margin`.  Weights are data here, because one
    expression for each of many models makes more code than Java compiles.
    """
    terms = sorted({t for m in models for t in m.weights})
    weights = F.array(*[F.struct(F.lit(float(m.intercept)).alias("intercept"), F.array(*[F.lit(float(m.weights.get(t, 0.0))) for t in terms]).alias("weights")) for m in models])
    values = rows.select(F.col(label).alias("label"), F.array(*[finite_or_null(t) for t in terms]).alias("values"))
    each = values.select("label", "values", F.posexplode(weights).alias("model", "own"))
    products = F.zip_with("values", "own.weights", lambda x, w: F.when(w != 0, w * x).otherwise(0.0))
    margin = F.aggregate(products, F.col("own.intercept"), lambda total, x: total + x)
    return each.select("label", "model", margin.alias("margin")).where("margin is not null")


def ranking_counts(margins: DataFrame) -> DataFrame:
    """Per ``model``: rows, frauds, rows predicted 1 by label, and ``auc``.

    ``auc`` is the share of pairs of a fraud and another row in which the fraud has the larger
    margin, ties counting one half; NULL without such pairs.  Equal margins are added up first,
    then the other rows below each margin are counted in ranges of margins, so no task holds
    all rows.
    """
    fraud = F.col("label") == 1
    ties = margins.groupBy("model", "margin").agg(F.count_if(fraud).alias("frauds"), F.count_if(~fraud).alias("others"))
    ranked = totals_before(ties, "model", ["margin"], "others", "below")
    # Twice the pairs won, so that ties stay whole numbers; a product of two counts may not fit 64 bits.
    won = F.col("frauds").cast("decimal(19,0)") * (2 * F.col("below") + F.col("others")).cast("decimal(19,0)")
    alarm = F.col("margin") > 0
    counts = ranked.groupBy("model").agg(
        F.sum(F.col("frauds") + F.col("others")).alias("scored"),
        F.sum("frauds").alias("frauds"),
        F.sum("others").alias("others"),
        F.coalesce(F.sum(F.when(alarm, F.col("frauds"))), F.lit(0)).alias("true_positives"),
        F.coalesce(F.sum(F.when(alarm, F.col("others"))), F.lit(0)).alias("false_positives"),
        F.sum(won).cast("double").alias("won"),
    )
    pairs = F.col("frauds").cast("double") * F.col("others")
    return counts.select("model", "scored", "frauds", "true_positives", "false_positives", F.when(pairs > 0, F.col("won") / (2 * pairs)).alias("auc"))
