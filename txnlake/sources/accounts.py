"""Stored account history: what later runs need to know about all earlier transactions.

Each run adds the history of the accounts that it touched; an account's latest row counts.
Every so many runs, one writes all accounts, so that readers never go back further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.workspace import path_exists

SCHEMA = "user_id bigint, amounts array<double>, label_sum bigint, label_count bigint, newest timestamp"
WHOLE_EVERY = 50


def read_accounts(spark: SparkSession, path: str, run: int) -> DataFrame:
    """The history of every account before ``run``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    stored = spark.read.schema(f"{SCHEMA}, run bigint").parquet(path)
    since = max(run - 1, 0) // WHOLE_EVERY * WHOLE_EVERY
    names = [c for c in stored.columns if c not in ("user_id", "run")]
    latest = stored.where(F.col("run").between(since, run - 1)).groupBy("user_id").agg(F.max_by(F.struct(*names), "run").alias("last"))
    return latest.select("user_id", "last.*")


def write_accounts(spark: SparkSession, history: DataFrame, path: str, run: int) -> None:
    """Store the history after ``run``.  A run that is repeated stores the same again, which changes nothing."""
    if run and run % WHOLE_EVERY == 0:
        history = history.unionByName(read_accounts(spark, path, run).join(history.select("user_id"), "user_id", "left_anti"))
    history.write.mode("append").parquet(f"{path}/run={run}")


def next_run(spark: SparkSession, path: str) -> int:
    """The number after the last stored run."""
    if not path_exists(spark, path):
        return 0
    last = spark.read.schema(f"{SCHEMA}, run bigint").parquet(path).agg(F.max("run")).first()[0]
    return 0 if last is None else last + 1
