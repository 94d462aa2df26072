"""Correcting a feature store when fraud labels arrive long after the transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.hashing import transaction_hash
from txnlake.operators.ranks import totals_before
from txnlake.plans.feature_store import engineer, store_rows, with_event_date
from txnlake.schema import FEATURE_STORE_COLUMNS, PAYLOAD, processed_columns
from txnlake.sources.tables import write_rows
from txnlake.workspace import pin

NEEDED = ["id", "transaction_hash", "time", "amount", "is_fraud", "created_at", "user_id"]


def apply_labels(spark: SparkSession, processed: DataFrame, store: DataFrame, labels: DataFrame, processed_path: str, store_path: str) -> None:
    """Write the processed table and the feature store as they are with the given ``labels`` (``id``, ``is_fraud``).

    A changed label changes the row itself, its content hash, and the fraud rate of every
    later row of the account.  These rows are computed again and marked ``revised``; all
    others stay as stored, run time included.  Only accounts with a changed label are read in
    full.  Labels that the rows already have change nothing, so batches may come in any order
    and more than once.  Both results are new tables; the old ones are left alone.
    """
    known = labels.select("id", F.col("is_fraud").cast("smallint").alias("_label")).dropDuplicates(["id"])
    joined = processed.join(known, "id", "left").withColumn("_changed", F.coalesce(F.col("_label") != F.col("is_fraud"), F.lit(False)).cast("int"))
    labelled = joined.withColumn("is_fraud", F.coalesce("_label", "is_fraud"))
    rehashed = F.when(F.col("_changed") == 1, transaction_hash(labelled, PAYLOAD)).otherwise(F.col("transaction_hash"))
    labelled = pin(labelled.withColumn("transaction_hash", rehashed).select(*processed_columns(), "_changed"))
    write_rows(labelled.select(*processed_columns()), processed_path)

    changed = labelled.where("_changed = 1")
    accounts = changed.where("user_id is not null").select("user_id").distinct()
    whole = labelled.join(accounts, "user_id", "left_semi").select(*NEEDED, "_changed")
    alone = changed.where("user_id is null").select(*NEEDED, "_changed")
    later = totals_before(whole, "user_id", ["created_at", "id"], "_changed", "_earlier").where("_changed = 1 or _earlier > 0")
    revised = pin(later.select("id").unionByName(alone.select("id")))

    features = store_rows(engineer(whole.unionByName(alone), NEEDED)).join(revised, "id", "left_semi").withColumn("revised", F.lit(True))
    before = F.col("revised") if "revised" in store.columns else F.lit(False)
    kept = store.select(*FEATURE_STORE_COLUMNS, before.alias("revised")).join(revised, "id", "left_anti")
    rows = kept.unionByName(features)
    write_rows(with_event_date(rows), store_path, partition_by=["event_date"])
