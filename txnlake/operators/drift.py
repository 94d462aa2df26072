"""Distribution drift by the population stability index (PSI).

All features are scored together: rows are unpivoted into a long
``(grp, feature, value)`` table, bin edges come from the baseline's quantiles
(a small collected summary, at most ``buckets + 1`` values per feature), and
the bin counts of every group are one aggregation with map-side combine.

PSI = Σ (current_share − baseline_share) · ln(current_share / baseline_share),
which is never negative.  Bins are ``[lo, hi)`` with the last one closed.
Values outside the edges enter no bin but stay in the denominator; a share of
0 becomes 1e-8 with no renormalising.  The score is 0 when either side is
empty, there is only one edge, or the sum is not finite.  Two blind spots are
kept on purpose: a constant baseline always scores 0, and a 0/1 feature usually
has edges [0, 1], hence one bin and a score of 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.numbers import finite_or_null
from txnlake.operators.quantiles import approx_quantiles, edges_from_quantiles, exact_quantiles
from txnlake.schema import DRIFT_BUCKETS, DRIFT_THRESHOLD, EMPTY_BIN_SHARE

BASELINE = "baseline"


def drift_features(df: DataFrame, features: Sequence[str] | None = None) -> list[str]:
    """Features to compare: the named ones present, else every numeric or boolean column.

    A named text feature is refused before anything runs.
    """
    if features is None:
        return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    out = []
    for name in features:
        if name not in df.columns:
            continue
        if not isinstance(df.schema[name].dataType, (T.NumericType, T.BooleanType)):
            raise TypeError(f"feature {name!r} is not numeric")
        out.append(name)
    return out


def to_long(df: DataFrame, features: Sequence[str], group: Column) -> DataFrame:
    """Unpivot to ``(grp, feature, value)`` doubles, dropping NULL and infinite values per feature."""
    wide = df.select(group.alias("grp"), *[finite_or_null(F.col(c)).alias(c) for c in features])
    long = wide.unpivot(["grp"], list(features), "feature", "value")
    return long.filter(F.col("value").isNotNull() & F.col("grp").isNotNull())


def baseline_edges(long: DataFrame, buckets: int = DRIFT_BUCKETS, exact: bool = True, accuracy: int = 10_000) -> dict[str, list[float]]:
    """``feature -> edges`` from ``buckets + 1`` evenly spaced quantiles of the baseline group."""
    probs = [i / buckets for i in range(buckets + 1)]
    base = long.filter(F.col("grp") == BASELINE).select("feature", "value")
    q = (exact_quantiles if exact else approx_quantiles)(base, probs, accuracy)
    return edges_from_quantiles(q)


def edges_frame(spark: SparkSession, features: Sequence[str], edges: dict[str, list[float]]) -> DataFrame:
    """(feature, edges) for every named feature; an empty array when it has no baseline values."""
    return spark.createDataFrame([(f, [float(x) for x in edges.get(f, [])]) for f in features], "feature string, edges array<double>")


def _edges_lookup(edges: dict[str, list[float]]) -> Column:
    if not edges:
        return F.lit(None).cast("array<double>")
    m = F.create_map(*[x for f, e in edges.items() for x in (F.lit(f), F.array(*[F.lit(float(v)) for v in e]).cast("array<double>"))])
    return F.element_at(m, F.col("feature"))


def bin_index(value: Column, edges: Column) -> Column:
    """Bin of a value for ascending edges; NULL outside [first, last] or with fewer than two edges."""
    m = F.size(edges)
    inside = (m >= 2) & (value >= edges[0]) & (value <= F.element_at(edges, -1))
    idx = F.least(F.size(F.filter(edges, lambda e: e <= value)) - 1, m - 2)
    return F.when(inside, idx)


def group_counts(long: DataFrame, edges: dict[str, list[float]], buckets: int = DRIFT_BUCKETS) -> DataFrame:
    """(grp, feature, total, counts): values per bin for every group, in one aggregation.

    ``total`` counts all of the group's values, those outside the edges included.
    """
    bins = bin_index(F.col("value"), _edges_lookup(edges))
    tagged = long.withColumn("bin", bins)
    return tagged.groupBy("grp", "feature").agg(
        F.count(F.lit(1)).alias("total"),
        F.array(*[F.count_if(F.col("bin") == i) for i in range(buckets)]).alias("counts"),
    )


def _share(count: Column, total: Column) -> Column:
    s = F.when(total > 0, count / total)
    return F.when(F.coalesce(s, F.lit(0.0)) == 0.0, F.lit(EMPTY_BIN_SHARE)).otherwise(s)


def psi_scores(counts: DataFrame, edges: dict[str, list[float]], buckets: int = DRIFT_BUCKETS) -> DataFrame:
    """(grp, feature, psi) of every non-baseline group against the baseline."""
    base = counts.filter(F.col("grp") == BASELINE).select("feature", F.col("total").alias("bt"), F.col("counts").alias("bc"))
    cur = counts.filter(F.col("grp") != BASELINE)
    j = cur.join(base, "feature", "left")
    m = F.size(F.coalesce(_edges_lookup(edges), F.array().cast("array<double>")))
    bt = F.coalesce(F.col("bt"), F.lit(0))
    total = F.lit(0.0)
    for i in range(buckets):
        cs = _share(F.col("counts")[i], F.col("total"))
        bs = _share(F.coalesce(F.col("bc")[i], F.lit(0)), bt)
        total = total + F.when(F.lit(i) < m - 1, (cs - bs) * F.log(cs / bs)).otherwise(F.lit(0.0))
    ok = (bt > 0) & (F.col("total") > 0) & (m >= 2)
    return j.withColumn("_s", total).select(
        "grp",
        "feature",
        F.when(ok & ~F.isnan("_s") & (F.abs("_s") != F.lit(float("inf"))), F.col("_s")).otherwise(F.lit(0.0)).alias("psi"),
    )


def feature_psi(long: DataFrame, features: Sequence[str], buckets: int = DRIFT_BUCKETS, exact: bool = True) -> tuple[DataFrame, dict[str, list[float]]]:
    """((feature, psi) for every named feature, edges): baseline group against all other rows.

    A feature with no values on a side scores 0.
    """
    edges = baseline_edges(long, buckets, exact)
    two = long.withColumn("grp", F.when(F.col("grp") == BASELINE, F.lit(BASELINE)).otherwise(F.lit("current")))
    scores = psi_scores(group_counts(two, edges, buckets), edges, buckets)
    names = long.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(scores.select("feature", "psi"), "feature", "left").select(
        "feature", F.coalesce("psi", F.lit(0.0)).alias("psi")
    )
    return out, edges


def bin_proportions(long: DataFrame, edges: dict[str, list[float]], buckets: int = DRIFT_BUCKETS) -> DataFrame:
    """(feature, bin, lower, upper, baseline_share, current_share) for features with ≥ 2 edges."""
    two = long.withColumn("grp", F.when(F.col("grp") == BASELINE, F.lit(BASELINE)).otherwise(F.lit("current")))
    counts = group_counts(two, edges, buckets)
    spark = long.sparkSession
    grid = spark.createDataFrame(
        [(f, i, float(e[i]), float(e[i + 1])) for f, e in edges.items() if len(e) >= 2 for i in range(len(e) - 1)],
        "feature string, bin int, lower double, upper double",
    )
    base = counts.filter(F.col("grp") == BASELINE).select("feature", F.col("total").alias("bt"), F.col("counts").alias("bc"))
    cur = counts.filter(F.col("grp") == "current").select("feature", F.col("total").alias("ct"), F.col("counts").alias("cc"))
    j = grid.join(base, "feature", "left").join(cur, "feature", "left")
    return j.select(
        "feature",
        "bin",
        "lower",
        "upper",
        _share(F.coalesce(F.col("bc")[F.col("bin")], F.lit(0)), F.coalesce("bt", F.lit(0))).alias("baseline_share"),
        _share(F.coalesce(F.col("cc")[F.col("bin")], F.lit(0)), F.coalesce("ct", F.lit(0))).alias("current_share"),
    )


def with_drift_flags(scores: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Add ``drifted`` per feature and ``any_drift``, the same on every row.

    ``scores`` holds one row per feature, so the maximum is a window over that
    small table rather than a second evaluation of the scores.
    """
    top = F.max("psi").over(Window.partitionBy())
    return scores.withColumns(
        {"drifted": F.col("psi") >= threshold, "any_drift": F.coalesce(top >= threshold, F.lit(False))}
    )


def has_drift(scores: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """One row: the largest score and whether it reaches the threshold (false with no scores)."""
    return scores.agg(F.max("psi").alias("max_psi")).select(
        "max_psi", F.coalesce(F.col("max_psi") >= threshold, F.lit(False)).alias("has_drift")
    )
