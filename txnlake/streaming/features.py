"""Feature-store rows computed incrementally from a stream of processed transactions.

Every micro-batch continues the stored history of its accounts (see
:mod:`txnlake.sources.accounts`): one row per account with its last amounts, its label
counts and the newest time seen.  Within the batch, history runs over bounded blocks of
rows (:mod:`txnlake.operators.history`), so an account that makes up a third of a batch
needs no more memory than any other.

Ids increase in order of arrival, so an account's rows are appended to its history by id.
A row that is older than the newest row seen before it is flagged ``late``; its features
count only the rows seen before it.  That holds within a micro-batch as it does across
them, so batches of any size give the same rows if the stream comes in order of ids.  With
no late rows they equal the batch feature store.

A batch that fails is computed again from the history before it.  Rows that it had already
stored are not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.operators.features import amount_features, calendar_columns, processing_stamp
from txnlake.operators.history import advance_history
from txnlake.plans.feature_store import store_rows, write_store
from txnlake.schema import HISTORY_WINDOW
from txnlake.sources.accounts import read_accounts, write_accounts

PASS_COLUMNS = ["id", "transaction_hash", "time", "amount", "is_fraud", "created_at", "user_id"]


def add_batch(spark: SparkSession, batch: DataFrame, run: int, store_path: str, accounts_path: str, window: int = HISTORY_WINDOW) -> None:
    """Append one micro-batch to the feature store and store the history that the next one needs."""
    rows, history = advance_history(batch.select(*PASS_COLUMNS), ["id"], read_accounts(spark, accounts_path, run), window=window)
    late = F.coalesce(F.col("user_id").isNotNull() & (F.col("created_at") < F.col("newest_before")), F.lit(False))
    features = amount_features(rows.withColumns(calendar_columns(F.col("created_at")))).withColumns({"late": late, "processing_ts": processing_stamp()})
    write_store(spark, store_rows(features, ("late",)), store_path)
    write_accounts(spark, history, accounts_path, run)


def start_stream_features(
    processed: DataFrame,
    store_path: str,
    checkpoint: str,
    window: int = HISTORY_WINDOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each row once to the feature store (with its ``late`` flag) as it arrives.

    Account history is kept beside the checkpoint, under its path with ``-accounts`` added.
    """
    spark = processed.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(spark, batch, batch_id, store_path, f"{checkpoint}-accounts", window)

    writer = processed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
