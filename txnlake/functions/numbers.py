"""Lenient number parsing as column expressions (JVM-side, no Python per row).

Parsing is one regular expression per value: it both checks the grammar and
strips the surrounding white space.  When a parsed value feeds several rules,
use :func:`add_numbers`, which stages the work in separate projections so the
optimiser evaluates each regular expression once instead of once per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decimal or exponent notation: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same number with any Unicode white space around it; group 1 is the number.
SPACED_NUMBER = r"^\p{IsWhite_Space}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\p{IsWhite_Space}*$"
_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: str | Column) -> Column:
    """The trimmed number text of a value, ``''`` when it is not a number, NULL for NULL."""
    return F.regexp_extract(_col(c), SPACED_NUMBER, 1)


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal or exponent number; NULL for NULL."""
    return number_text(c) != ""


def parse_number(c: str | Column) -> Column:
    """Text to double: trimmed decimal or exponent notation, anything else NULL.

    ``NaN``, ``inf``, ``12,50``, ``$4.00`` and ``-`` become NULL, and so does a
    value that overflows to infinity.
    """
    d = number_text(c).try_cast("double")
    return F.when(F.abs(d) != F.lit(_INF), d)


def parse_decimal_text(c: str | Column, precision: int = 38, scale: int = 10) -> Column:
    """Text to an exact decimal, under the same lenient grammar as :func:`parse_number`."""
    return number_text(c).try_cast(f"decimal({precision},{scale})")


def add_numbers(df: DataFrame, texts: dict[str, Column], decimals: dict[str, tuple[Column, int, int]] | None = None) -> DataFrame:
    """Add parsed numbers, one regular expression per value.

    ``texts`` maps output names to text columns, parsed into finite doubles
    (NULL otherwise); ``decimals`` maps output names to (text, precision,
    scale) parsed into exact decimals.
    """
    decimals = decimals or {}
    # One array of all texts keeps the generated code short: Java doesn't compile very long methods.
    parsed = F.transform(F.array(*texts.values()), lambda t: number_text(t).try_cast("double"))
    finite = F.transform(parsed, lambda x: F.when(F.abs(x) != F.lit(_INF), x))
    staged = df.withColumns({"__numbers": finite, **{f"__dec_{k}": number_text(v[0]) for k, v in decimals.items()}})
    columns = {k: F.get("__numbers", F.lit(i)) for i, k in enumerate(texts)}
    columns |= {k: F.col(f"__dec_{k}").try_cast(f"decimal({p},{s})") for k, (_, p, s) in decimals.items()}
    return staged.withColumns(columns).drop("__numbers", *[f"__dec_{k}" for k in decimals])


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; infinities are kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become NULL."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(_INF)), x)


def whole_smallint(c: str | Column) -> Column:
    """A double that is a whole number within smallint range, as smallint; else NULL.

    Pass a column reference, not a parsing expression: the value is used four times.
    """
    x = _col(c)
    ok = (x == F.floor(x)) & (x >= -32768) & (x <= 32767)
    return F.when(ok, x.cast("smallint"))


def whole_long(d: str | Column) -> Column:
    """A decimal holding an integer as bigint; else NULL.  Pass a column reference."""
    x = _col(d)
    ok = (x == F.floor(x)) & (F.abs(x) <= F.lit(9223372036854775807))
    return F.when(ok, x.try_cast("bigint"))
