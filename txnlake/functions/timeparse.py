"""Lenient timestamp parsing and calendar parts computed in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.text import trim_ws

# yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss, optional fraction, optional Z or ±HH:MM.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# dd/MM/yyyy HH:mm, day first.
_DMY = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def add_lenient_timestamp(df: DataFrame, text: str | Column, name: str = "event_time") -> DataFrame:
    """Parse the accepted text forms of a transaction time into a UTC timestamp column.

    Forms: ``yyyy-MM-dd HH:mm:ss`` (or with ``T``), optional fractional seconds
    (kept to the microsecond), optional ``Z`` or ``±HH:MM`` offset (no offset
    means UTC), and ``dd/MM/yyyy HH:mm``.  Impossible dates, out-of-range
    fields and any other text give NULL.  The work is staged so every regular
    expression runs once per row.
    """
    src = F.col(text) if isinstance(text, str) else text
    staged = df.withColumn("__ts", trim_ws(src))
    t = F.col("__ts")
    groups = {f"__i{g}": F.regexp_extract(t, _ISO, g) for g in range(1, 9)}
    groups.update({f"__d{g}": F.regexp_extract(t, _DMY, g) for g in range(1, 6)})
    groups["__iso"] = t.rlike(_ISO)
    groups["__dmy"] = t.rlike(_DMY)
    parts = staged.withColumns(groups)
    i = {g: F.col(f"__i{g}") for g in range(1, 9)}
    d = {g: F.col(f"__d{g}") for g in range(1, 6)}
    micros = F.when(i[7] == "", F.lit(0)).otherwise(F.rpad(F.substring(i[7], 2, 6), 6, "0").cast("int"))
    zone = F.when(i[8] == "", F.lit("UTC")).otherwise(i[8])
    offset_ok = F.when(
        i[8].rlike(r"^[+-]"),
        (F.substring(i[8], 2, 2).cast("int") <= 18) & (F.substring(i[8], 5, 2).cast("int") <= 59),
    ).otherwise(F.lit(True))
    secs = i[6].cast("int")
    iso = F.when(
        F.col("__iso") & (secs <= 59) & offset_ok,
        F.try_make_timestamp(
            i[1].cast("int"), i[2].cast("int"), i[3].cast("int"), i[4].cast("int"), i[5].cast("int"),
            (secs + micros / F.lit(1_000_000)).cast("decimal(8,6)"), zone,
        ),
    )
    dmy = F.when(
        F.col("__dmy"),
        F.try_make_timestamp(
            d[3].cast("int"), d[2].cast("int"), d[1].cast("int"), d[4].cast("int"), d[5].cast("int"),
            F.lit(0).cast("decimal(8,6)"), F.lit("UTC"),
        ),
    )
    out = parts.withColumn(name, F.coalesce(iso, dmy))
    return out.drop("__ts", *groups.keys())


def utc_hour(ts: Column) -> Column:
    """Hour of day 0–23 in UTC, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("smallint")


def utc_day_number(ts: Column) -> Column:
    """Whole days since 1970-01-01 in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def utc_weekday(ts: Column) -> Column:
    """Day of week in UTC with Monday 0 … Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_day_number(ts) + F.lit(3), F.lit(7)).cast("smallint")
