"""The model catalog as it stood after each run of registrations.

Every run merges its changes into the latest snapshot and writes a new one, so the catalog
can be read as of any run, and a bad run can be traced or undone by reading an earlier one.
The catalog is small; whole snapshots are the simplest thing to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.catalog import CATALOG_COLUMNS, catalog_merge
from txnlake.workspace import path_exists


def catalog_history(spark: SparkSession, path: str) -> DataFrame:
    """All snapshots: ``run`` and the catalog's columns."""
    return spark.read.parquet(path).select(F.col("run").cast("int").alias("run"), *CATALOG_COLUMNS)


def last_run(spark: SparkSession, path: str) -> int | None:
    """The number of the latest snapshot, None before the first."""
    return catalog_history(spark, path).agg(F.max("run")).first()[0] if path_exists(spark, path) else None


def catalog_as_of(spark: SparkSession, path: str, run: int | None = None) -> DataFrame:
    """The catalog after ``run``, the latest by default."""
    wanted = last_run(spark, path) if run is None else run
    return catalog_history(spark, path).where(F.col("run") == wanted).drop("run")


def store_snapshot(catalog: DataFrame, path: str, run: int) -> None:
    catalog.select(*CATALOG_COLUMNS).coalesce(1).write.parquet(f"{path}/run={run}")


def merge_run(spark: SparkSession, changes: DataFrame, path: str) -> int:
    """Merge ``changes`` into the latest catalog and store the result as the next run, whose number is returned.

    Within the run the latest change of a key wins.  Against earlier runs the new run wins,
    even with older changes; ``created_at`` never changes once a key is stored.
    """
    run = last_run(spark, path) + 1
    store_snapshot(catalog_merge(catalog_as_of(spark, path), changes), path, run)
    return run
