"""Scoring accepted transactions as they arrive, appending the inference log once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.functions.hashing import transaction_hash
from txnlake.operators.scoring import LinearModel, score_linear
from txnlake.plans.ingestion import first_messages
from txnlake.schema import PAYLOAD
from txnlake.sources.tables import insert_if_absent

STREAM_LOG_COLUMNS = [
    "msg_offset",
    "transaction_hash",
    "model_name",
    "model_version",
    "prediction",
    "score",
    "probability",
    "predicted_at",
]


def score_rows(raw: DataFrame, model: LinearModel) -> DataFrame:
    """Score raw rows from the topic; the amount is taken as a double and the hash covers the payload."""
    rows = raw.withColumn("amount", F.col("amount").cast("double"))
    rows = rows.withColumn("transaction_hash", transaction_hash(rows, PAYLOAD))
    return score_linear(rows, model).select(*STREAM_LOG_COLUMNS)


def start_stream_score(
    raw_stream: DataFrame,
    model: LinearModel,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one log row per arriving row; ``predicted_at`` is the micro-batch's time.

    The insert is keyed on the payload's hash, so neither a replayed batch nor an
    earlier message with stored values adds a row.
    """
    spark = raw_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_if_absent(spark, score_rows(first_messages(batch), model), log_path, "transaction_hash")

    writer = raw_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
