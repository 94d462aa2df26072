"""The transaction topic: decoding, publishing and reading as a stream.

A message is one UTF-8 JSON object with the wire fields.  On a cluster the
topic is Kafka (``format("kafka")``); the same functions work on any
DataFrame with a text payload, such as a landed copy of the topic in files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.workspace import is_file

JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# One JSON object: the text starts with '{' and ends with '}' (white space aside).
_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"
_END = "\u241e end of message"


def decode_messages(messages: DataFrame, payload: str = "payload", malformed: str = "malformed", fields: str = "fields") -> DataFrame:
    """Add ``malformed`` and ``fields`` to every message.

    ``fields`` maps each top-level key, case kept, to its value as text:
    strings unquoted, numbers as text, nested values as JSON text, JSON null
    as NULL.  Anything that is not one JSON object (unparseable, truncated, an
    array, a scalar, ``null``, empty) is malformed with NULL fields.

    Each step has a projection of its own, so that a payload is parsed once
    however often later steps use the result.
    """
    # The parser stops after the first value.  As one of two elements of an array, the
    # payload must be exactly one value, so text after an object is an error too.
    text = F.concat(F.lit("["), F.col(payload), F.lit(f',{{"{_END}":""}}]'))
    parsed = messages.withColumn("_both", F.from_json(text, T.ArrayType(T.MapType(T.StringType(), T.StringType())), JSON_OPTIONS))
    both = F.col("_both")
    alone = (F.size(both) == 2) & F.map_contains_key(F.try_element_at(both, F.lit(2)), _END) & F.col(payload).rlike(_OBJECT_SHAPE)
    single = parsed.withColumn("_parsed", F.when(alone, F.try_element_at(both, F.lit(1)))).drop("_both")
    # The parser writes bare NaN and ±Infinity back as quoted text; give them as number text.
    unquoted = F.transform_values(
        "_parsed",
        lambda _, v: F.when(v.isin('"NaN"', '"Infinity"', '"-Infinity"'), F.regexp_replace(v, '"', "")).otherwise(v),
    )
    return single.withColumns({malformed: F.col("_parsed").isNull(), fields: unquoted}).drop("_parsed")


def publish(messages: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic, or append them to a folder of JSON lines.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the rows go
    to Kafka; otherwise ``target`` is a folder and each message is one line.
    """
    if kafka_options:
        messages.select("key", "value").write.format("kafka").options(**kafka_options).save()
    else:
        messages.select("value").write.mode("append").text(target)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages published to a folder, one row per message, as ``value`` text."""
    return spark.read.text(target)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder, or a single file) as a stream from its start."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def stream_kafka(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = 500) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, one row per message.

    Returns ``msg_offset``, ``topic_partition``, ``msg_key``, ``ingested_at``
    and ``payload`` like the landed topic tables.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("ingested_at"),
        F.col("value").cast("string").alias("payload"),
    )
