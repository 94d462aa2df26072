"""Processed table → feature store, in full, incrementally, or straight from the raw table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.hashing import transaction_hash
from txnlake.functions.timeparse import utc_day_number
from txnlake.operators.clean import dedup_by_key, fill_missing
from txnlake.operators.features import amount_features, calendar_columns, processing_stamp
from txnlake.operators.history import advance_history, history_features
from txnlake.operators.stats import descriptive_columns, duplicate_count, missing_cells_column
from txnlake.operators.validate import flag_repeats, label_filter
from txnlake.schema import FEATURE_STORE_COLUMNS, HISTORY_WINDOW, NUMERIC_FEATURES, PAYLOAD
from txnlake.sources.accounts import next_run, read_accounts, write_accounts
from txnlake.sources.tables import insert_if_absent, read_or_empty
from txnlake.workspace import pin

ENGINEERED_COLUMNS = [
    "id",
    "user_id",
    "created_at",
    "amount",
    "is_fraud",
    "transaction_hour",
    "day_of_week",
    "is_weekend",
    "amount_log1p",
    "amount_category",
    "rolling_amount_mean",
    "rolling_tx_count",
    "historical_fraud_rate",
    "processing_ts",
]


def engineer(
    df: DataFrame,
    keep: list[str],
    order_by: tuple[str, ...] = ("created_at", "id"),
    account: str | None = "user_id",
    window: int = HISTORY_WINDOW,
    as_of: dt.datetime | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Calendar, amount and history features for each row, using only earlier rows.

    Calendar parts come from ``created_at`` in UTC; history runs per account in
    ``order_by`` order (see :mod:`txnlake.operators.history`), or over the whole
    table if ``account`` is None.  A table without ``created_at`` has NULL calendar
    parts.  ``keep`` lists the input columns to carry; only they and the features
    are materialised.
    """
    if "created_at" not in df.columns:
        df = df.withColumn("created_at", F.lit(None).cast("timestamp"))
    needed = list(dict.fromkeys([*keep, *order_by, "amount", "is_fraud", "created_at", *([account] if account else [])]))
    narrow = df.select(*needed)
    hist = history_features(narrow, list(order_by), account, "amount", "is_fraud", window, blocks)
    out = hist.withColumns(calendar_columns(F.col("created_at")))
    out = amount_features(out)
    return out.withColumn("processing_ts", processing_stamp(as_of))


def engineer_features(processed: DataFrame, window: int = HISTORY_WINDOW, as_of: dt.datetime | None = None, blocks: int | None = None) -> DataFrame:
    """Per-account features of processed rows, in ``(created_at, id)`` order."""
    out = engineer(processed, ["id", "user_id", "created_at", "amount", "is_fraud"], ("created_at", "id"), "user_id", window, as_of, blocks)
    return out.select(*ENGINEERED_COLUMNS)


def account_of(rows: DataFrame) -> str | None:
    """The account column, or None for a table without one: its history runs over all rows."""
    return "user_id" if "user_id" in rows.columns else None


def store_rows(features: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project engineered rows onto the feature-store columns and types (plus ``extra`` columns)."""
    return features.select(
        F.col("id").cast("bigint"),
        "transaction_hash",
        F.col("time").cast("double"),
        F.col("amount").cast("double"),
        "amount_log1p",
        "amount_category",
        F.col("transaction_hour").cast("smallint"),
        F.col("day_of_week").cast("smallint"),
        "is_weekend",
        "rolling_amount_mean",
        F.col("rolling_tx_count").cast("int"),
        "historical_fraud_rate",
        F.col("is_fraud").cast("smallint"),
        F.col("created_at").cast("timestamp"),
        F.col("processing_ts").cast("timestamp"),
        *extra,
    )


def feature_store_schema() -> T.StructType:
    types = {
        "id": T.LongType(), "transaction_hash": T.StringType(), "time": T.DoubleType(), "amount": T.DoubleType(),
        "amount_log1p": T.DoubleType(), "amount_category": T.StringType(), "transaction_hour": T.ShortType(),
        "day_of_week": T.ShortType(), "is_weekend": T.BooleanType(), "rolling_amount_mean": T.DoubleType(),
        "rolling_tx_count": T.IntegerType(), "historical_fraud_rate": T.DoubleType(), "is_fraud": T.ShortType(),
        "created_at": T.TimestampType(), "processing_ts": T.TimestampType(),
    }
    return T.StructType([T.StructField(c, types[c]) for c in FEATURE_STORE_COLUMNS])


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.date_from_unix_date(utc_day_number(F.col("created_at")).cast("int")))


def write_store(spark: SparkSession, rows: DataFrame, store_path: str) -> None:
    """Insert-if-absent on ``transaction_hash``; files are partitioned by event date."""
    insert_if_absent(spark, with_event_date(rows), store_path, "transaction_hash", ["event_date"])


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The feature store's rows in stored column order."""
    schema = T.StructType([*feature_store_schema().fields, T.StructField("event_date", T.DateType())])
    return read_or_empty(spark, store_path, schema).select(*FEATURE_STORE_COLUMNS)


@dataclass
class StoreRun:
    """Statistics of the input of one feature-store run."""

    stats: dict
    missing_cells: int
    duplicates: int


def build_feature_store(
    spark: SparkSession,
    processed: DataFrame,
    store_path: str,
    as_of: dt.datetime | None = None,
    blocks: int | None = None,
) -> StoreRun:
    """Features over each account's whole processed history, inserted once into the store.

    Without a ``user_id`` column, history runs over the whole table.  A row whose
    hash is already stored is not written again, so a rerun adds nothing and a
    rebuild from empty gives the same rows.  ``processed`` is read several times,
    so pass a stored table.  Statistics of the
    input are one aggregation and the duplicate count another, both with
    map-side combine.  (An observation upstream of the history step would
    also count the range-boundary sampling pass.)
    """
    summary = processed.agg(*descriptive_columns(processed), missing_cells_column(processed).alias("missing_cells")).first()
    account = account_of(processed)
    feats = engineer(
        processed,
        ["id", "transaction_hash", "time", "amount", "is_fraud", "created_at"],
        ("created_at", "id"),
        account,
        HISTORY_WINDOW,
        as_of,
        blocks,
    )
    write_store(spark, store_rows(feats), store_path)
    v = summary.asDict()
    stats = {k: v.get(k) for k in ("rows", "fraud_count", "fraud_pct", "amount_mean", "amount_max", "amount_min", "amount_std")}
    duplicates = duplicate_count(processed, PAYLOAD).first()["duplicates"]
    return StoreRun(stats, int(v.get("missing_cells") or 0), int(duplicates or 0))


def incremental_features(
    spark: SparkSession,
    processed: DataFrame,
    store_path: str,
    accounts_path: str,
    as_of: dt.datetime | None = None,
    blocks: int | None = None,
) -> int:
    """Append features for processed rows not yet in the store; returns how many were new.

    History counts every earlier processed row of the account, stored or new.  It is
    continued from one stored row per account, so old transactions are not read again, but
    for their hashes.  Only accounts that are not in the account table yet, or whose new rows
    are not all later than their stored ones, are computed from all their rows.  Stored
    features are never revised.
    """
    stored = read_store(spark, store_path).select("transaction_hash")
    needed = ["id", "transaction_hash", "time", "amount", "is_fraud", "created_at", "user_id"]
    new = pin(processed.select(*needed).join(stored, "transaction_hash", "left_anti").select(*needed))
    run = next_run(spark, accounts_path)
    accounts = read_accounts(spark, accounts_path, run)

    known = accounts.select("user_id", "newest")
    first = new.where("user_id is not null").groupBy("user_id").agg(F.min("created_at").alias("first"))
    behind = pin(first.join(known, "user_id", "left").where("newest is null or first is null or first <= newest").select("user_id"))
    whole = processed.select(*needed).join(behind, "user_id", "left_semi").select(*needed)
    scope = new.join(behind, "user_id", "left_anti").select(*needed).unionByName(whole)
    rows, history = advance_history(scope, ["created_at", "id"], accounts.join(behind, "user_id", "left_anti"), blocks=blocks)

    features = amount_features(rows.withColumns(calendar_columns(F.col("created_at")))).withColumn("processing_ts", processing_stamp(as_of))
    write_store(spark, store_rows(features).join(new.select("transaction_hash"), "transaction_hash", "left_semi"), store_path)
    write_accounts(spark, history, accounts_path, run)
    return new.count()


@dataclass
class EtlRun:
    """Rows read, rows left after cleaning, and rows added to the store."""

    read: int
    cleaned: int
    written: int


def full_etl(
    spark: SparkSession,
    raw: DataFrame,
    store_path: str,
    as_of: dt.datetime | None = None,
    blocks: int | None = None,
) -> EtlRun:
    """Raw table to feature store in one job, filling missing values instead of rejecting rows.

    Keep one row per payload (smallest ``seq``), set missing numbers to 0, keep
    labels 0 and 1, compute features per account in ``(created_at, seq)``
    order and the hash of the filled payload, then insert once.  A row whose
    filled hash equals that of a row with a smaller ``seq`` is not written, but
    counts in the history of later rows.  A table without ``created_at`` is taken
    in ``seq`` order, one without ``user_id`` as a single history.
    """
    read = raw.count()
    once = dedup_by_key(raw, PAYLOAD, "seq")
    filled = label_filter(fill_missing(once, NUMERIC_FEATURES))
    hashed = filled.withColumn("transaction_hash", transaction_hash(filled, PAYLOAD)).withColumn("id", F.col("seq"))
    carried = [c for c in ("id", "seq", "transaction_hash", "time", "amount", "is_fraud", "created_at", "user_id") if c in hashed.columns]
    # Repeats are found before the history step, which stores its input, so that history runs once.
    stored = pin(hashed.select(*carried))
    flagged = flag_repeats(stored, ["transaction_hash"], ["seq"], "_dup")
    feats = engineer(
        flagged,
        [*carried, "_dup"],
        tuple(c for c in ("created_at", "seq") if c in carried),
        account_of(raw),
        HISTORY_WINDOW,
        as_of,
        blocks,
    )
    # Counting a stored table reads no more than its file footers.
    before = read_store(spark, store_path).count()
    write_store(spark, store_rows(feats.filter(~F.col("_dup"))), store_path)
    return EtlRun(int(read), stored.count(), read_store(spark, store_path).count() - before)


def store_check(spark: SparkSession, store_path: str, limit: int = 10) -> DataFrame:
    """The ``limit`` rows with the smallest ids, each carrying the store's total row count."""
    store = read_store(spark, store_path)
    total = store.select(F.count(F.lit(1))).scalar()
    return store.orderBy("id").limit(limit).withColumn("store_rows", total)
