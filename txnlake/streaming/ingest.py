"""Topic → raw table as a Structured Streaming query.

Each micro-batch is checked with the same rules as the batch backfill
(:func:`txnlake.plans.ingestion.check_messages`).  Within the batch the earliest
message of each payload wins.  Across batches a repeat of stored values is dropped,
unless it comes from an earlier message than the stored row: then it is appended and
replaces that row for readers.  So batches in any order lead to the same table.
Rejected messages go to the quarantine, once each.  Both writes are idempotent, so a
batch that fails and replays after a restart neither loses nor repeats rows; offsets
are committed to the checkpoint only after ``foreachBatch`` returns.

Each batch reads the stored payload keys and message identities, three narrow columns;
a deployment with a very large raw table should bucket it by key so that each batch
reads only the buckets its keys fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.plans.ingestion import check_messages, first_messages, write_messages


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    raw_path: str,
    quarantine_path: str,
    created_at: Column | None = None,
) -> None:
    """Write one micro-batch of messages: accepted rows once, rejected rows to the quarantine."""
    checked = check_messages(batch).persist()
    try:
        first = first_messages(checked.filter(F.col("reason").isNull()))
        write_messages(spark, checked, first, raw_path, quarantine_path, created_at)
    finally:
        checked.unpersist()


def start_ingest(
    messages: DataFrame,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    created_at: Column | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of topic messages.

    ``available_now`` processes everything available and stops; otherwise the
    query runs on a ``processing_time`` trigger until stopped.
    """
    spark = messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, raw_path, quarantine_path, created_at)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
