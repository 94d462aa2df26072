"""Stored tables: scanning the landed raw table and idempotent writes.

Parquet has no unique key and no transaction, so insert-if-absent is an
anti-join on the key followed by an append.  It is safe for one writer per
table at a time; concurrent writers must be serialised by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.numbers import nan_to_null
from txnlake.functions.timeparse import utc_hour
from txnlake.schema import V_COLUMNS
from txnlake.workspace import path_exists


def scan_raw(raw: DataFrame) -> DataFrame:
    """The landed raw table in the canonical schema.

    ``time`` and ``v1`` … ``v28`` become doubles with NaN turned into NULL
    (infinities kept); the decimal ``amount`` becomes a double; ``is_fraud``,
    ``user_id``, ``created_at``, ``id`` and ``seq`` are unchanged.  No row is
    dropped or added.
    """
    cols = [F.col("id"), F.col("seq")]
    cols += [nan_to_null(F.col(c).cast("double")).alias(c) for c in ["time", *V_COLUMNS]]
    cols += [
        nan_to_null(F.col("amount").cast("double")).alias("amount"),
        F.col("is_fraud").cast("smallint").alias("is_fraud"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("created_at").cast("timestamp").alias("created_at"),
    ]
    return raw.select(*cols)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw transaction table whole into the canonical schema."""
    return scan_raw(spark.read.parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_rows(df: DataFrame, target_path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> None:
    """Write rows, with few files of similar size for each partition value.

    Without care every task writes a file into every partition that it has rows of.  The
    rebalance hint brings the rows of a value together, splits large values by size and
    joins small ones (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
    """
    if partition_by:
        columns = ", ".join(f"`{c}`" for c in partition_by)
        df = df.sparkSession.sql(f"select /*+ rebalance({columns}) */ * from {{rows}}", rows=df)
    df.write.mode(mode).partitionBy(*partition_by).parquet(target_path)


def insert_if_absent(
    spark: SparkSession,
    incoming: DataFrame,
    target_path: str,
    key: Sequence[str] | str,
    partition_by: Sequence[str] = (),
) -> None:
    """Append the incoming rows whose key is not yet in the target; stored rows win.

    Only the key columns of the target are read, and the anti-join lets the
    optimiser broadcast whichever side is small.  The incoming rows must
    already be unique on the key.  Running the same insert twice adds nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    new = incoming
    if path_exists(spark, target_path):
        stored = spark.read.parquet(target_path).select(*keys)
        new = incoming.join(stored, keys, "left_anti")
    write_rows(new, target_path, "append", partition_by)


def append(df: DataFrame, target_path: str, partition_by: Sequence[str] = ()) -> None:
    """Plain append, no de-duplication."""
    write_rows(df, target_path, "append", partition_by)


def with_created_hour(df: DataFrame, ts: str = "created_at", name: str = "hour") -> DataFrame:
    return df.withColumn(name, utc_hour(F.col(ts)).cast("int"))


def bulk_write(df: DataFrame, target_path: str, mode: str = "append", partition_by_hour: bool = True) -> bool:
    """Write a table in the given save mode, partitioned by the UTC hour of ``created_at``.

    Empty input writes nothing and leaves the target as it was (the check reads
    at most one row).  Rows with a NULL ``created_at`` land in the NULL
    partition.  Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    out = with_created_hour(df) if partition_by_hour and "created_at" in df.columns else df
    write_rows(out, target_path, mode, ["hour"] if partition_by_hour and "hour" in out.columns else ())
    return True
