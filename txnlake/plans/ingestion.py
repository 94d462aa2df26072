"""Files → topic, and topic → raw table, in batch.

Every message of the topic ends in exactly one class:

* ``accepted`` – it passes the record rules, every V field is a number, and it
  is the smallest-offset accepted message carrying its 31 stored values;
* ``repeat`` – it is accepted but carries values an earlier accepted message
  already carries;
* ``rejected`` – it breaks a rule; it goes to the quarantine with the first
  rule it breaks (``invalid_feature`` when only a V field is bad,
  ``amount_too_large`` when only the amount does not fit the stored column).

The same classification drives the batch backfill, the streaming ingest
(:mod:`txnlake.streaming.ingest`) and the run accounting, so all three agree.

A message is identified by its partition and offset, since each partition counts its own
offsets.  Messages may reach the raw table in any order: an earlier message with stored
values is appended too, and reading the table gives the earliest one of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.hashing import transaction_hash
from txnlake.functions.numbers import whole_long, whole_smallint
from txnlake.operators.validate import (
    features_are_numbers,
    flag_repeats,
    line_reason,
    with_line_numbers,
    with_message_numbers,
)
from txnlake.operators.validate import message_reason as _message_reason
from txnlake.schema import PAYLOAD, V_COLUMNS, WIRE_PAYLOAD, WIRE_TO_CANONICAL, WIRE_V_COLUMNS
from txnlake.sources.files import require_columns
from txnlake.sources.tables import append, insert_if_absent, read_or_empty
from txnlake.sources.topic import decode_messages, publish, read_published
from txnlake.workspace import path_exists, pin

RAW_FROM_TOPIC = ["msg_offset", "time", *V_COLUMNS, "amount", "is_fraud", "user_id", "created_at"]
QUARANTINE_COLUMNS = ["msg_offset", "ingested_at", "reason", "payload"]
# What identifies a message, and the order in which the first message with the same values is found.
MESSAGE_KEY = ["msg_offset", "topic_partition"]


def raw_topic_schema() -> T.StructType:
    fields = [T.StructField("msg_offset", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ["time", *V_COLUMNS]]
    fields += [
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("is_fraud", T.ShortType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("payload_key", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
    ]
    return T.StructType(fields)


def quarantine_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("msg_offset", T.LongType()),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("reason", T.StringType()),
            T.StructField("payload", T.StringType()),
            T.StructField("topic_partition", T.IntegerType()),
        ]
    )


def stored_values() -> dict[str, Column]:
    """The values a message stores (needs :func:`with_message_numbers`).

    Doubles for time and the V fields, the amount rounded half away from zero
    to cents, the label as smallint and the account when it is an integer.
    """
    cols = {WIRE_TO_CANONICAL[k]: F.col(f"_num_{k}") for k in ["Time", *WIRE_V_COLUMNS]}
    cols["amount"] = F.col("_amount_dec").try_cast("decimal(12,2)")
    cols["is_fraud"] = whole_smallint(F.col("_num_Class"))
    cols["user_id"] = whole_long(F.col("_user_dec"))
    return cols


def check_messages(messages: DataFrame) -> DataFrame:
    """Decode and check each message: ``reason`` (NULL when accepted) and its stored values.

    Also adds ``payload_key``, the content hash of the 31 stored values, which
    identifies repeats.  Messages without ``topic_partition`` count as partition 0.
    """
    if "topic_partition" not in messages.columns:
        messages = messages.withColumn("topic_partition", F.lit(0))
    base = with_message_numbers(decode_messages(messages, "payload", "_malformed", "_fields"), "_fields")
    reason = _message_reason(F.col("_malformed"), F.col("_fields"))
    reason = F.when(reason.isNull() & ~features_are_numbers(), F.lit("invalid_feature")).otherwise(reason)
    checked = base.withColumn("reason", reason).withColumns(stored_values())
    too_large = F.col("reason").isNull() & F.col("amount").isNull()
    checked = checked.withColumn("reason", F.when(too_large, F.lit("amount_too_large")).otherwise(F.col("reason")))
    checked = checked.withColumn("payload_key", transaction_hash(checked, PAYLOAD))
    return checked.drop("_malformed", "_fields", *[c for c in checked.columns if c.startswith("_num_")], "_amount_dec", "_user_dec")


def first_messages(rows: DataFrame) -> DataFrame:
    """The earliest message of each ``payload_key``."""
    return flag_repeats(rows, ["payload_key"], MESSAGE_KEY, "_later").filter(~F.col("_later")).drop("_later")


def classify_messages(messages: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``msg_class``: accepted, repeat or rejected (see the module docstring).

    The checked messages are pinned first (payload text kept only for rejected
    messages, which the quarantine needs), so decoding runs once and the
    repeat search works on stored values.  ``keep`` lists the only other columns
    that the caller needs.
    """
    checked = check_messages(messages)
    if keep is None:
        checked = checked.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    else:
        checked = checked.select(*MESSAGE_KEY, "reason", "payload_key", *keep)
    checked = pin(checked)
    ok = checked.filter(F.col("reason").isNull())
    first = flag_repeats(ok.select(*MESSAGE_KEY, "payload_key"), ["payload_key"], MESSAGE_KEY, "_later")
    cls = checked.join(first.select(*MESSAGE_KEY, "_later"), MESSAGE_KEY, "left")
    msg_class = F.when(F.col("reason").isNotNull(), F.lit("rejected")).when(F.col("_later"), F.lit("repeat")).otherwise(F.lit("accepted"))
    return cls.withColumn("msg_class", msg_class).drop("_later")


def raw_rows(accepted: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Accepted messages as raw-table rows; ``created_at`` defaults to the load time."""
    load_time = created_at if created_at is not None else F.current_timestamp()
    return accepted.withColumn("created_at", load_time.cast("timestamp")).select(*raw_topic_schema().fieldNames())


def quarantine_rows(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "topic_partition")


def insert_messages(spark: SparkSession, rows: DataFrame, raw_path: str) -> None:
    """Append raw rows unless the table holds the same values from the same or an earlier message.

    ``rows`` hold each ``payload_key`` once.  Three narrow columns of the table are read.
    """
    new = rows
    if path_exists(spark, raw_path):
        stored = spark.read.schema(raw_topic_schema()).parquet(raw_path).select("payload_key", F.struct(*MESSAGE_KEY).alias("_stored")).alias("s")
        earlier = (F.col("r.payload_key") == F.col("s.payload_key")) & (F.col("s._stored") <= F.struct(*[F.col(f"r.{c}") for c in MESSAGE_KEY]))
        new = rows.alias("r").join(stored, earlier, "left_anti")
    append(new, raw_path)


def write_messages(spark: SparkSession, checked: DataFrame, first: DataFrame, raw_path: str, quarantine_path: str, created_at: Column | None = None) -> None:
    """Store the ``first`` accepted messages and quarantine the rejected ones of ``checked``, each once."""
    insert_messages(spark, raw_rows(first, created_at), raw_path)
    insert_if_absent(spark, quarantine_rows(checked), quarantine_path, MESSAGE_KEY)


def read_raw_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with one row for each set of values: that of the earliest message.

    Rows that an earlier message replaced are few; they are found by their keys and left out.
    """
    table = read_or_empty(spark, path, raw_topic_schema())
    keys = table.select("payload_key", F.struct(*MESSAGE_KEY).alias("_message"))
    several = keys.groupBy("payload_key").agg(F.min("_message").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    replaced = keys.join(several, "payload_key").where("_message <> _first").select("_message.*")
    return table.join(replaced, MESSAGE_KEY, "left_anti").select(*RAW_FROM_TOPIC)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, quarantine_schema()).select(*QUARANTINE_COLUMNS)


def topic_backfill(
    spark: SparkSession,
    messages: DataFrame,
    raw_path: str,
    quarantine_path: str,
    created_at: Column | None = None,
) -> None:
    """Rebuild or complete the raw table from the whole topic in one batch run.

    A message adds a row only if its stored values are not yet in the table
    and it is the smallest-offset accepted message carrying them; rejected
    messages are quarantined once each.  A second run adds nothing.
    """
    classified = classify_messages(messages)
    write_messages(spark, classified, classified.filter(F.col("msg_class") == "accepted"), raw_path, quarantine_path, created_at)


def run_accounting(messages: DataFrame) -> DataFrame:
    """Received, accepted, rejected and repeated messages per UTC arrival hour, plus a total row.

    The total row has a NULL hour.  One ``rollup`` aggregation gives both.
    """
    classified = classify_messages(messages, ["ingested_at"]).withColumn("hour", F.date_trunc("hour", F.col("ingested_at")))
    c = F.col("msg_class")
    return classified.rollup("hour").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(c == "accepted").alias("accepted"),
        F.count_if(c == "rejected").alias("rejected"),
        F.count_if(c == "repeat").alias("repeats"),
    )


@dataclass
class PublishRun:
    published: int
    skipped: dict[str, int]


def file_lines_to_messages(file_rows: DataFrame) -> DataFrame:
    """Check each file line with the record rules; add ``reason`` and the JSON ``value`` to publish.

    A payload field that does not parse is JSON null; extra columns are kept
    as text and the line's ``source_file`` and ``line_no`` travel with it.
    """
    require_columns(file_rows)
    extras = [c for c in file_rows.columns if c not in WIRE_PAYLOAD]
    body = with_line_numbers(file_rows).withColumn("reason", line_reason())
    fields = [
        (whole_smallint(F.col("_num_Class")) if w == "Class" else F.col(f"_num_{w}")).alias(w) for w in WIRE_PAYLOAD
    ] + [F.col(c) for c in extras]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return body.withColumn("value", value).withColumn(
        "key", F.concat_ws(":", *[F.col(c).cast("string") for c in ("source_file", "line_no") if c in file_rows.columns])
    )


def file_to_topic(spark: SparkSession, file_rows: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> PublishRun:
    """Publish every valid file line as one JSON message; count skipped lines per reason.

    Fails before publishing anything when a required column is absent.
    Publishing the same files again publishes again.  The published and
    skipped counts are observed during the single publishing pass.
    """
    from txnlake.operators.validate import REASONS

    lines = file_lines_to_messages(file_rows)
    obs = Observation("file_to_topic")
    reason = F.col("reason")
    observed = lines.observe(
        obs,
        F.count_if(reason.isNull()).alias("published"),
        *[F.count_if(reason == r).alias(r) for r in REASONS],
    )
    publish(observed.filter(reason.isNull()).select("key", "value"), target, kafka_options)
    v = obs.get
    skipped = {r: int(v.get(r) or 0) for r in REASONS if v.get(r)}
    return PublishRun(int(v.get("published") or 0), skipped)


def published_schema(extras: list[str]) -> T.StructType:
    fields = [T.StructField(w, T.DoubleType()) for w in WIRE_PAYLOAD if w != "Class"]
    fields.append(T.StructField("Class", T.ShortType()))
    fields += [T.StructField(c, T.StringType()) for c in extras]
    return T.StructType(fields)


def decode_published(spark: SparkSession, target: str, extras: list[str]) -> DataFrame:
    """Published messages decoded back into typed rows under canonical names."""
    schema = published_schema(extras)
    msgs = read_published(spark, target)
    rec = msgs.select(F.from_json("value", schema, {"allowNonNumericNumbers": "true"}).alias("m")).select("m.*")
    cols = []
    for c in ("source_file", "line_no"):
        if c in extras:
            cols.append(F.col(c).cast("bigint" if c == "line_no" else "string").alias(c))
    cols += [F.col(w).alias(WIRE_TO_CANONICAL[w]) for w in WIRE_PAYLOAD]
    cols += [F.col(c) for c in extras if c not in ("source_file", "line_no")]
    return rec.select(*cols)
