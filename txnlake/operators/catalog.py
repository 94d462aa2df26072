"""The model catalog: latest versions, version listings and merging registrations.

Versions compare as plain strings by code point (Spark compares UTF-8 bytes,
which orders code points the same way), so ``v9`` beats ``v10``, upper case
sorts before lower and a leading space sorts first.  ``deployed`` never picks
a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["model_name", "version", "model_path", "metadata", "deployed", "created_at", "updated_at"]


def latest_versions(catalog: DataFrame) -> DataFrame:
    """(model_name, latest_version, model_path): the greatest version of each model."""
    return catalog.groupBy("model_name").agg(
        F.max("version").alias("latest_version"),
        F.max_by("model_path", "version").alias("model_path"),
    )


def version_catalog(catalog: DataFrame) -> DataFrame:
    """Versions with metadata (``{}`` counts), each with its 1-based position in version order.

    The position ranks the version among all of its model's versions.
    """
    w = Window.partitionBy("model_name").orderBy("version")
    ranked = catalog.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("metadata").isNotNull()).select(
        "model_name", "version", "position", "model_path", "metadata", "deployed"
    )


def version_metadata(catalog: DataFrame, model_name: str | None = None, version: str | None = None) -> DataFrame:
    """(model_name, version, metadata, found) for one model or every model.

    The version defaults to the model's latest.  A missing version or NULL
    metadata gives ``found = false`` and NULL metadata, never another version's.
    """
    names = catalog.select("model_name").distinct()
    if model_name is not None:
        names = names.filter(F.col("model_name") == model_name)
    if version is None:
        wanted = names.join(latest_versions(catalog).select("model_name", F.col("latest_version").alias("version")), "model_name")
    else:
        wanted = names.withColumn("version", F.lit(version))
    rows = catalog.select("model_name", "version", "metadata")
    out = wanted.join(rows, ["model_name", "version"], "left")
    return out.select("model_name", "version", "metadata", F.col("metadata").isNotNull().alias("found"))


def catalog_merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert registrations into the catalog on (model_name, version), compared exactly.

    Changes apply in (changed_at, change_id) order, so the latest one wins.  A
    key in both takes path, metadata and ``deployed`` from its winning change,
    keeps ``created_at`` and gets ``updated_at`` = the winner's ``changed_at``.
    A new key gets ``created_at`` = its first change's time.  Reapplying the
    same changes gives the same catalog.
    """
    key = ["model_name", "version"]
    winner = changes.groupBy(*key).agg(
        F.max_by(
            F.struct("model_path", "metadata", "deployed", "changed_at"),
            F.struct("changed_at", "change_id"),
        ).alias("w"),
        F.min("changed_at").alias("first_at"),
    )
    s = stored.select(*key, "model_path", "metadata", "deployed", "created_at", "updated_at")
    j = s.alias("s").join(winner.alias("c"), key, "full_outer")
    has_change = F.col("c.w").isNotNull()
    return j.select(
        *[F.col(k) for k in key],
        F.when(has_change, F.col("c.w.model_path")).otherwise(F.col("s.model_path")).alias("model_path"),
        F.when(has_change, F.col("c.w.metadata")).otherwise(F.col("s.metadata")).alias("metadata"),
        F.when(has_change, F.col("c.w.deployed")).otherwise(F.col("s.deployed")).alias("deployed"),
        F.coalesce(F.col("s.created_at"), F.col("c.first_at")).alias("created_at"),
        F.when(has_change, F.col("c.w.changed_at")).otherwise(F.col("s.updated_at")).alias("updated_at"),
    )
