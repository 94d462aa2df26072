"""Scalar features: calendar parts, amount transforms and the run stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.timeparse import add_lenient_timestamp, utc_hour, utc_weekday
from txnlake.schema import AMOUNT_HIGH, AMOUNT_LOW


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour, weekday (Monday 0 … Sunday 6) and weekend flag of a UTC timestamp.

    The weekend flag is false, not NULL, when the time is missing.
    """
    dow = utc_weekday(ts)
    return {
        "transaction_hour": utc_hour(ts),
        "day_of_week": dow,
        "is_weekend": F.coalesce(dow >= 5, F.lit(False)),
    }


def time_features(df: DataFrame, time_col: str = "created_at", parsed_col: str | None = None) -> DataFrame:
    """Add calendar features of ``time_col``.

    A text column is parsed leniently first (see
    :func:`txnlake.functions.timeparse.parse_lenient_timestamp`) into
    ``parsed_col``; a timestamp column is used as it is.
    """
    if dict(df.dtypes)[time_col] == "string":
        name = parsed_col or "event_time"
        df = add_lenient_timestamp(df, time_col, name)
        ts = F.col(name)
    else:
        ts = F.col(time_col)
    return df.withColumns(calendar_columns(ts))


def amount_log1p(amount: Column) -> Column:
    """ln(1 + amount); NULL when the amount is NULL or at most −1."""
    return F.log1p(amount)


def amount_category(amount: Column, low: float = AMOUNT_LOW, high: float = AMOUNT_HIGH) -> Column:
    """``Unknown`` when missing (NaN included), ``Low`` below ``low``, ``Medium`` below ``high``, else ``High``."""
    return (
        F.when(amount.isNull() | F.isnan(amount), F.lit("Unknown"))
        .when(amount < low, F.lit("Low"))
        .when(amount < high, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def amount_features(df: DataFrame, amount_col: str = "amount", low: float = AMOUNT_LOW, high: float = AMOUNT_HIGH) -> DataFrame:
    a = F.col(amount_col)
    return df.withColumns({"amount_log1p": amount_log1p(a), "amount_category": amount_category(a, low, high)})


def processing_stamp(as_of: dt.datetime | None = None) -> Column:
    """One timestamp for the whole run: ``as_of`` when given, else the query start time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")
