"""Table statistics in single aggregation passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.schema import PAYLOAD


def descriptive_columns(df: DataFrame, amount: str = "amount", label: str = "is_fraud") -> list[Column]:
    """Aggregates: rows, fraud count and percentage, and amount mean, max, min, sample deviation.

    A label of 2 adds 2 to the fraud count.  A table without the label column
    has a fraud count of 0; without an amount column the amount values are NULL.
    """
    rows = F.count(F.lit(1))
    fraud = F.coalesce(F.sum(F.col(label)).cast("bigint"), F.lit(0).cast("bigint")) if label in df.columns else F.lit(0).cast("bigint")
    cols = [rows.alias("rows"), fraud.alias("fraud_count")]
    cols.append(F.when(rows > 0, fraud * F.lit(100.0) / rows).otherwise(F.lit(0.0)).alias("fraud_pct"))
    if amount in df.columns:
        a = F.col(amount).cast("double")
        cols += [
            F.avg(a).alias("amount_mean"),
            F.max(a).alias("amount_max"),
            F.min(a).alias("amount_min"),
            F.stddev_samp(a).alias("amount_std"),
        ]
    else:
        cols += [F.lit(None).cast("double").alias(n) for n in ("amount_mean", "amount_max", "amount_min", "amount_std")]
    return cols


def descriptive_stats(df: DataFrame, amount: str = "amount", label: str = "is_fraud") -> DataFrame:
    return df.agg(*descriptive_columns(df, amount, label))


def missing_cells_column(df: DataFrame) -> Column:
    """Number of cells that are NULL or NaN, over all rows and columns."""
    total = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        x = F.col(f"`{f.name}`")
        miss = x.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(x)
        total = total + F.count_if(miss)
    return total


def missing_cells(df: DataFrame) -> DataFrame:
    return df.agg(missing_cells_column(df).alias("missing_cells"))


def duplicate_count(df: DataFrame, columns: Sequence[str] = PAYLOAD) -> DataFrame:
    """Rows minus distinct rows over ``columns`` (NULLs equal)."""
    groups = df.groupBy(*columns).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicates"))
