"""Delimited transaction files: reading, header checks and typing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.functions.numbers import add_numbers, whole_smallint
from txnlake.schema import PAYLOAD, WIRE_PAYLOAD, WIRE_TO_CANONICAL
from txnlake.workspace import pin


class MissingColumnsError(ValueError):
    """The input lacks required columns or can't be read; nothing was written."""


def require_columns(df: DataFrame, required: Sequence[str] = WIRE_PAYLOAD) -> DataFrame:
    """Fail when any required column is absent; extra columns are kept."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


# Inside quotes, separators and line ends stand as these noncharacters while a file is cut into records.
_HIDDEN = "\ufdd0\ufdd1\ufdd2"


def delivered_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Files under ``path`` as rows of ``file_id``, ``file_name`` and ``content``, numbered in order of delivery."""
    paths = [path] if isinstance(path, str) else list(path)
    listed = spark.read.format("binaryFile").load(paths).select("path", "modificationTime")
    numbered = listed.select("path", F.row_number().over(Window.orderBy("modificationTime", "path")).cast("bigint").alias("file_id"))
    texts = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    # The two readers write the same address with a different number of slashes.
    named = [df.withColumn("path", F.regexp_replace("path", "^([a-z0-9]+:)/+", "$1/")) for df in (numbered, texts)]
    return named[0].join(named[1], "path").select("file_id", F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def _field_text(field: Column, sep: str) -> Column:
    """A field without its quotes; doubled quotes inside stand for one."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(quoted, F.translate(inner, _HIDDEN, sep + "\n\r")).otherwise(field)


def file_records(files: DataFrame, required: Sequence[str] = WIRE_PAYLOAD, sep: str = ",") -> DataFrame:
    """The records of whole files (``file_id``, ``file_name``, ``content``), each by its own file's header.

    Returns ``file_id``, ``file_name``, ``record_no`` from 1, the ``required`` fields as text,
    ``extra`` (all other fields by name, empty ones NULL) and ``reason``.  A broken file gives
    one row, which holds only the ``reason`` it is refused for: an open quote, missing
    columns, or a record with more fields than the header.  Quoted fields may hold
    separators, line breaks and doubled quotes.  Empty lines and a byte-order mark are
    skipped; fields missing at a record's end are NULL; of columns with the same name the
    first counts.
    """
    # An odd number of quotes leaves one open.  Every second part stands inside quotes.
    parts = files.select("file_id", "file_name", F.split(F.regexp_replace("content", "^\ufeff", ""), '"', -1).alias("parts"))
    hidden = F.transform("parts", lambda part, i: F.when(i % 2 == 1, F.translate(part, sep + "\n\r", _HIDDEN)).otherwise(part))
    lines = parts.select("file_id", "file_name", (F.size("parts") % 2 == 0).alias("open"), F.filter(F.split(F.array_join(hidden, '"'), "\r?\n", -1), lambda x: x != "").alias("lines"))

    names = F.array(*[F.lit(c) for c in required])
    header = F.transform(F.split(F.coalesce(F.get("lines", F.lit(0)), F.lit("")), re.escape(sep), -1), lambda x: _field_text(x, sep))
    headed = lines.withColumn("header", header)
    missing = F.array_except(names, "header")
    surplus = F.exists("lines", lambda x: F.length(x) - F.length(F.replace(x, F.lit(sep), F.lit(""))) >= F.size("header"))
    place = lambda name: (F.array_position("header", name) - 1).cast("int")
    checked = headed.select(
        "file_id",
        "file_name",
        "lines",
        F.when(F.col("open"), "a quote is never closed")
        .when(F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")))
        .when(surplus, "a record has more fields than the header")
        .alias("reason"),
        F.transform(names, place).alias("places"),
        F.array_except("header", names).alias("others"),
        F.transform(F.array_except("header", names), place).alias("other_places"),
    )
    body = F.when(F.col("reason").isNull(), F.slice("lines", F.lit(2), F.greatest(F.size("lines") - 1, F.lit(0))))
    records = checked.select("file_id", "file_name", "reason", "places", "others", "other_places", F.posexplode_outer(body).alias("pos", "line")).where("line is not null or reason is not null")
    fields = records.withColumn("fields", F.transform(F.split("line", re.escape(sep), -1), lambda x: _field_text(x, sep)))
    other = F.transform("other_places", lambda p: F.get("fields", p))
    return fields.select(
        "file_id",
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        *[F.get("fields", F.get("places", F.lit(k))).alias(c) for k, c in enumerate(required)],
        F.map_from_arrays("others", F.transform(other, lambda x: F.when(x != "", x))).alias("extra"),
        "reason",
    )


@dataclass
class LoadedFiles:
    """``rows`` of all sound files, and the ``refused`` files (``file_id``, ``file_name``, ``reason``)."""

    rows: DataFrame
    refused: DataFrame


def load_files(files: DataFrame) -> LoadedFiles:
    """Whole transaction files as one typed table, each file read once and by its own header.

    Numbers are typed as in :func:`type_file_rows`; see :func:`file_records` for what is refused.
    """
    typed = pin(type_file_rows(file_records(files)))
    rows = typed.where("reason is null").select("file_id", "file_name", "record_no", *PAYLOAD, "extra")
    return LoadedFiles(rows, typed.where("reason is not null").select("file_id", "file_name", "reason"))


def read_transaction_files(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Read headered files with every field as text, plus ``source_file``.

    Files are read once and by their own headers, so columns may come in any order and extra
    ones may be absent from some files (NULL there).  Fails if any file is broken or lacks a
    required column.
    """
    records = pin(file_records(delivered_files(spark, path), sep=sep))
    refused = records.where("reason is not null").select("file_name", "reason").orderBy("file_name").head(10)
    if refused:
        raise MissingColumnsError("; ".join(f"{r.file_name}: {r.reason}" for r in refused))
    extras = [r.name for r in records.select(F.explode(F.map_keys("extra")).alias("name")).distinct().orderBy("name").collect()]
    return records.select(*WIRE_PAYLOAD, *[F.try_element_at("extra", F.lit(c)).alias(c) for c in extras], F.col("file_name").alias("source_file"))


def type_file_rows(df: DataFrame) -> DataFrame:
    """Text file rows to typed rows under canonical names.

    Payload numbers are parsed leniently (unparseable text becomes NULL); the
    label is the parsed value when it is a whole number within smallint range.
    Other columns are kept unchanged, position columns first.
    """
    require_columns(df)
    lead = [c for c in ("source_file", "line_no") if c in df.columns]
    parsed = add_numbers(df, {f"__p_{w}": F.col(w) for w in WIRE_PAYLOAD})
    cols = [F.col(c) for c in lead]
    for wire in WIRE_PAYLOAD:
        name = WIRE_TO_CANONICAL[wire]
        x = F.col(f"__p_{wire}")
        cols.append((whole_smallint(x) if name == "is_fraud" else x).alias(name))
    extras = [c for c in df.columns if c not in WIRE_PAYLOAD and c not in lead]
    cols += [F.col(c) for c in extras]
    return parsed.select(*cols)
