"""Drift monitoring and data-quality reports over processed and raw transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.drift import (
    BASELINE,
    baseline_edges,
    bin_proportions,
    drift_features,
    edges_frame,
    feature_psi,
    group_counts,
    psi_scores,
    to_long,
    with_drift_flags,
)
from txnlake.operators.stats import descriptive_columns, missing_cells_column
from txnlake.operators.validate import constraint_rules, table_invalid, with_constraint_flags
from txnlake.schema import DRIFT_BUCKETS, DRIFT_FEATURES, DRIFT_THRESHOLD, MONTH_SPLIT_TIME, NUMERIC_FEATURES, SECONDS_PER_DAY
from txnlake.sources.tables import append, read_or_empty


def halves(rows: DataFrame, features: Sequence[str] = DRIFT_FEATURES, split: float = MONTH_SPLIT_TIME, time_col: str = "time") -> DataFrame:
    """Long ``(grp, feature, value)`` rows: ``baseline`` before ``split``, ``current`` from it on."""
    side = F.when(F.col(time_col) < split, F.lit(BASELINE)).otherwise(F.lit("current"))
    return to_long(rows, features, side)


def quantile_edges(rows: DataFrame, features: Sequence[str] = DRIFT_FEATURES, buckets: int = DRIFT_BUCKETS, exact: bool = True) -> DataFrame:
    """(feature, edges) from the baseline half, an empty array when a feature has no values."""
    edges = baseline_edges(halves(rows, features), buckets, exact)
    return edges_frame(rows.sparkSession, features, edges)


def drift_bins(rows: DataFrame, features: Sequence[str] = DRIFT_FEATURES, buckets: int = DRIFT_BUCKETS) -> DataFrame:
    long = halves(rows, features)
    return bin_proportions(long, baseline_edges(long, buckets), buckets)


def drift_scores(rows: DataFrame, features: Sequence[str] = DRIFT_FEATURES, buckets: int = DRIFT_BUCKETS, exact: bool = True) -> DataFrame:
    """(feature, psi) between the month's halves."""
    scores, _ = feature_psi(halves(rows, features), features, buckets, exact)
    return scores


def drift_report(rows: DataFrame, features: Sequence[str] = DRIFT_FEATURES, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """(feature, psi, drifted, any_drift)."""
    return with_drift_flags(drift_scores(rows, features), threshold)


def all_column_drift(rows: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """(feature, psi) for the named features, or every numeric or boolean column."""
    return drift_scores(rows, drift_features(rows, features))


def approx_drift(rows: DataFrame, features: Sequence[str] = DRIFT_FEATURES, buckets: int = DRIFT_BUCKETS) -> DataFrame:
    """(feature, edges, psi): approximate edges, exact scores for those edges."""
    scores, edges = feature_psi(halves(rows, features), features, buckets, exact=False)
    return edges_frame(rows.sparkSession, features, edges).join(scores, "feature").select("feature", "edges", "psi")


def daily_drift(
    rows: DataFrame,
    features: Sequence[str] = DRIFT_FEATURES,
    split: float = MONTH_SPLIT_TIME,
    first_day: str = "2024-03-01",
    threshold: float = DRIFT_THRESHOLD,
    buckets: int = DRIFT_BUCKETS,
) -> DataFrame:
    """(feature, day, psi, drifted): each day of the second half against the whole first half."""
    day_no = F.floor(F.col("time") / F.lit(SECONDS_PER_DAY))
    group = F.when(F.col("time") < split, F.lit(BASELINE)).otherwise(day_no.cast("string"))
    long = to_long(rows, features, group)
    edges = baseline_edges(long, buckets)
    scores = psi_scores(group_counts(long, edges, buckets), edges, buckets)
    days = rows.filter(F.col("time") >= split).select(day_no.cast("string").alias("grp")).distinct()
    grid = days.select("grp", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    out = grid.join(scores, ["grp", "feature"], "left").select(
        "feature",
        F.date_add(F.lit(first_day).cast("date"), F.col("grp").cast("int")).alias("day"),
        F.coalesce("psi", F.lit(0.0)).alias("psi"),
    )
    return out.withColumn("drifted", F.col("psi") >= threshold)


def score_drift(scored: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """(psi, drifted) of the model score between the halves; NULL scores dropped."""
    scores = drift_scores(scored, ["score"])
    return scores.select("psi", (F.col("psi") >= threshold).alias("drifted"))


def constraint_audit(spark: SparkSession, raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine rows breaking the stored tables' rules, then count violations per rule.

    The counts are read back from the (small) quarantine, so the raw table is
    scanned once; every rule is listed, with zero when nothing breaks it.
    """
    flagged = with_constraint_flags(raw)
    bad = flagged.filter(F.size("broken_rules") > 0).drop("_rid", "_dup_id", "_dup_payload")
    append(bad, quarantine_path)
    stored = read_or_empty(spark, quarantine_path, bad.schema)
    counts = stored.select(F.explode("broken_rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    names = [name for name, _ in constraint_rules(flagged)]
    rules = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "rule string, ord int")
    return (
        rules.join(counts, "rule", "left")
        .select("rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """One row: statistics, missing cells, duplicates, rejected rows, repeats and rule violations.

    All of it is one aggregation over the flagged rows.
    """
    flagged = with_constraint_flags(raw)
    invalid = table_invalid(flagged, NUMERIC_FEATURES, repeat_col="_dup_payload")
    violations = F.lit(0).cast("bigint")
    for _, cond in constraint_rules(flagged):
        violations = violations + F.count_if(cond)
    return flagged.agg(
        *descriptive_columns(raw),
        missing_cells_column(raw).alias("missing_cells"),
        F.count_if("_dup_payload").alias("duplicates"),
        F.count_if(invalid).alias("invalid_rows"),
        F.count_if("_dup_payload").alias("repeats"),
        violations.alias("constraint_violations"),
    )
