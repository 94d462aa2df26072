"""Cleaning and de-duplication of transaction tables.

Every function is ``DataFrame -> DataFrame`` and composes with
``DataFrame.transform``.  De-duplication uses aggregations with map-side
combine (``distinct``, ``min_by``), so one payload repeated across a third of
the table collapses inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.numbers import add_numbers, finite_or_null
from txnlake.functions.text import trim_ws
from txnlake.schema import NUMERIC_FEATURES, WIRE_PAYLOAD

FILE_POSITION = ["source_file", "line_no"]


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip white space from column names; case is kept."""
    return df.toDF(*[c.strip() for c in df.columns])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every text column.

    NULL stays NULL and a value of only white space becomes the empty string.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(trim_ws(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def safe_numeric(df: DataFrame, columns: Sequence[str] = WIRE_PAYLOAD) -> DataFrame:
    """Convert the listed columns to doubles; values that do not parse become NULL.

    Text must be a plain decimal or exponent number after trimming; a result
    that is not finite is NULL.  Listed columns the input lacks are skipped.
    """
    present = [c for c in columns if c in df.columns]
    texts = {c: F.col(c) for c in present if isinstance(df.schema[c].dataType, T.StringType)}
    others = {c: finite_or_null(F.col(c)) for c in present if c not in texts}
    out = add_numbers(df, texts) if texts else df
    return out.withColumns(others) if others else out


def drop_missing(df: DataFrame, columns: Sequence[str] = WIRE_PAYLOAD) -> DataFrame:
    """Keep exactly the rows where none of the listed columns is NULL."""
    return df.na.drop(how="any", subset=[c for c in columns if c in df.columns])


def fill_missing(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES, value: float = 0.0) -> DataFrame:
    """Set NULL (NaN included) numeric feature values to ``value``.

    Labels, ids and timestamps are never filled, so a missing label stays
    missing and is rejected later instead of becoming a silent 0.
    """
    conv = {}
    for c in columns:
        if c not in df.columns:
            continue
        x = F.col(c)
        missing = x.isNull() | F.isnan(x)
        conv[c] = F.when(missing, F.lit(value)).otherwise(x)
    return df.withColumns(conv) if conv else df


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove rows identical to another row on all columns (NULLs equal), keeping one."""
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep one row per key: the one with the smallest ``order`` value.

    ``min_by`` is a partial aggregate, so a hot key costs one row per task in
    the shuffle rather than all of its rows.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_kept"))
    return kept.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in df.columns])


def dedup_keep_earliest(df: DataFrame, position: Sequence[str] = FILE_POSITION) -> DataFrame:
    """Keep one row per distinct content, the one at the smallest position.

    Content is every column except the position columns; the kept row carries
    its own position values.
    """
    position = list(position)
    content = [c for c in df.columns if c not in position]
    kept = df.groupBy(*content).agg(F.min(F.struct(*position)).alias("_pos"))
    return kept.select(*[F.col(f"_pos.{c}").alias(c) if c in position else F.col(c) for c in df.columns])


def clean_table(
    df: DataFrame,
    numeric_columns: Sequence[str] = WIRE_PAYLOAD,
    required_columns: Sequence[str] = WIRE_PAYLOAD,
    position: Sequence[str] = FILE_POSITION,
) -> DataFrame:
    """Normalise names, trim text, convert numbers, drop incomplete rows, remove repeats.

    Repeats are rows equal on every column but the position columns; the
    earliest position is kept.
    """
    return (
        df.transform(normalize_names)
        .transform(trim_strings)
        .transform(lambda d: safe_numeric(d, numeric_columns))
        .transform(lambda d: drop_missing(d, required_columns))
        .transform(lambda d: dedup_keep_earliest(d, [p for p in position if p in d.columns]))
    )
