"""Content hash identifying a transaction by its payload values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.schema import PAYLOAD


def _value_text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are the same value and must hash alike.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    elif isinstance(dtype, T.DecimalType):
        c = c.cast("double")
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def transaction_hash(df: DataFrame, columns: Sequence[str] = PAYLOAD) -> Column:
    """MD5 (32 lower-case hex digits) of the comma-joined payload values.

    Each value is written as text, NULL as the empty string and -0.0 as 0.0, so
    equal payloads (NULLs equal) hash alike.  Decimals hash as their double
    value, so a raw amount of 12.50 and a processed amount of 12.5 agree.
    """
    return F.md5(F.concat_ws(",", *[_value_text(df, c) for c in columns]))
