"""Delivered transaction files → processed table → feature store."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.text import trim_ws
from txnlake.plans.feature_store import engineer
from txnlake.plans.processing import flag_raw_rows
from txnlake.schema import PAYLOAD
from txnlake.sources.files import load_files
from txnlake.sources.tables import insert_if_absent

ARRIVAL = ("file_id", "record_no")

FILE_FEATURE_COLUMNS = [
    *ARRIVAL, "user_id", "transaction_hash", "time", "amount", "amount_log1p", "amount_category", "transaction_hour", "day_of_week",
    "is_weekend", "rolling_amount_mean", "rolling_tx_count", "historical_fraud_rate", "is_fraud", "processing_ts",
]


@dataclass
class DeliveryRun:
    """Records read from sound files, and how many of them were accepted and rejected."""

    read: int
    accepted: int
    rejected: int


def with_account(rows: DataFrame) -> DataFrame:
    """Adds ``user_id`` from the extra column of that name, NULL unless it is a whole number."""
    text = trim_ws(F.try_element_at("extra", F.lit("user_id")))
    return rows.withColumn("user_id", F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint")))


def files_to_features(
    spark: SparkSession,
    files: DataFrame,
    refused_path: str,
    processed_path: str,
    store_path: str,
    as_of: dt.datetime | None = None,
) -> DeliveryRun:
    """Load whole files, keep their valid new records and add their features to the store.

    Broken files go to the table of refused files with the reason.  Records are rejected by
    the rules of the processed table, in order of arrival: by file, then by place in the
    file.  A transaction that is already stored is not written again, under whatever file
    name it comes.  History runs per account over the whole processed table.  Files carry no
    load time, so calendar features are NULL.
    """
    loaded = load_files(files)
    insert_if_absent(spark, loaded.refused, refused_path, "file_id")

    flagged = flag_raw_rows(with_account(loaded.rows), ARRIVAL)
    obs = Observation("files_to_features")
    observed = flagged.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if("invalid").alias("rejected"))
    accepted = observed.where("not invalid")
    processed = accepted.select(*ARRIVAL, *PAYLOAD, "user_id", "transaction_hash")
    insert_if_absent(spark, processed, processed_path, "transaction_hash")

    stored = spark.read.parquet(processed_path)
    features = engineer(stored, [*ARRIVAL, "user_id", "transaction_hash", "time", "amount", "is_fraud"], ARRIVAL, as_of=as_of)
    insert_if_absent(spark, features.select(*FILE_FEATURE_COLUMNS), store_path, "transaction_hash")
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    return DeliveryRun(counts["read"], counts["read"] - counts["rejected"], counts["rejected"])
