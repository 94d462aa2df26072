"""Raw table → processed table: validate, reject bad rows and repeats, hash, insert once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.hashing import transaction_hash
from txnlake.operators.clean import dedup_by_key
from txnlake.operators.validate import flag_repeats, table_invalid
from txnlake.schema import NUMERIC_FEATURES, PAYLOAD, processed_columns, processed_schema
from txnlake.sources.tables import insert_if_absent, read_or_empty


def flag_raw_rows(raw: DataFrame, order: tuple[str, ...] = ("seq", "id")) -> DataFrame:
    """Add ``is_repeat`` and ``invalid`` to scanned raw rows.

    A repeat equals an earlier row (smaller ``seq``) on the 31 payload values,
    NULLs equal, found by their content hash: one narrow key instead of 31 columns
    is shuffled.  The hash stays as ``transaction_hash``.  Invalid rows are repeats, rows with any NULL number (NaN is
    NULL after scanning), labels other than 0 or 1, and negative time or
    amount.  Infinite values are numbers and pass.
    """
    hashed = raw.withColumn("transaction_hash", transaction_hash(raw, PAYLOAD))
    flagged = flag_repeats(hashed, ["transaction_hash"], list(order), "is_repeat")
    return flagged.withColumn("invalid", table_invalid(flagged, NUMERIC_FEATURES))


def to_processed(accepted: DataFrame) -> DataFrame:
    """Accepted raw rows in the processed schema: ``id = seq``, payload as doubles, content hash."""
    cols = [F.col("seq").cast("bigint").alias("id")]
    cols += [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    cols += [F.col("is_fraud").cast("smallint").alias("is_fraud"), F.col("user_id"), F.col("created_at"), F.col("transaction_hash")]
    return accepted.select(*cols)


def processed_rows(raw: DataFrame) -> DataFrame:
    """The rows that processing accepts, without writing them anywhere."""
    flagged = flag_raw_rows(raw)
    return to_processed(flagged.filter(~F.col("invalid")))


@dataclass
class ProcessRun:
    """Counts of one processing run (available after it has run)."""

    total: int
    accepted: int
    rejected: int
    repeats: int
    missing_values: int
    bad_labels: int
    negative_values: int


def process_raw(spark: SparkSession, raw: DataFrame, target_path: str) -> ProcessRun:
    """Validate scanned raw rows and insert the accepted ones into the processed table.

    A row whose hash the table already holds is not written again, so a second
    run adds nothing.  Counts are observed during the write; no extra pass.
    """
    flagged = flag_raw_rows(raw)
    missing = F.lit(False)
    for c in NUMERIC_FEATURES:
        missing = missing | F.col(c).isNull()
    obs = Observation("process_raw")
    observed = flagged.observe(
        obs,
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("invalid")).alias("accepted"),
        F.count_if(F.col("invalid")).alias("rejected"),
        F.count_if(F.col("is_repeat")).alias("repeats"),
        F.count_if(missing).alias("missing_values"),
        F.count_if(F.col("is_fraud").isNull() | ~F.col("is_fraud").isin(0, 1)).alias("bad_labels"),
        F.count_if(F.coalesce((F.col("time") < 0) | (F.col("amount") < 0), F.lit(False))).alias("negative_values"),
    )
    accepted = to_processed(observed.filter(~F.col("invalid")))
    insert_if_absent(spark, accepted, target_path, "transaction_hash")
    v = obs.get
    return ProcessRun(**{k: int(v.get(k, 0) or 0) for k in ProcessRun.__dataclass_fields__})


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, processed_schema()).select(*processed_columns())


def processed_append(spark: SparkSession, incoming: DataFrame, target_path: str) -> None:
    """Insert-if-absent of validated rows into an existing processed table; stored rows win.

    Incoming repeats of one hash add one row (the smallest ``id``).
    """
    once = dedup_by_key(incoming.select(*processed_columns()), ["transaction_hash"], "id")
    insert_if_absent(spark, once, target_path, "transaction_hash")
