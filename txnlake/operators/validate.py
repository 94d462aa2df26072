"""Validation rules for messages, file lines and stored tables.

Rules are ordered ``when`` chains over column expressions, so a whole table
is checked in one pass.  Repeats are found without windows over the repeated
key: the first row of each key is picked by a partial aggregate, and rows are
matched to it on their unique row identity, which keeps the join balanced even
when one payload is repeated across a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.numbers import add_numbers, number_text
from txnlake.schema import NUMERIC_FEATURES, PAYLOAD, V_COLUMNS, WIRE_PAYLOAD, WIRE_V_COLUMNS
from txnlake.workspace import pin

# The first rule a record breaks, in the order they are checked.
REASONS = ["malformed_json", "missing_fields", "type_error", "negative_time", "negative_amount", "bad_label"]


def record_reason(time_num: Column, amount_num: Column, label_num: Column) -> Column:
    """First failed value rule, or NULL: time, then amount, then label.

    Each argument is the field parsed as a finite number (NULL when it is not
    one).  Time and amount must be ≥ 0; the label must equal 0 or 1, compared
    as a double so that 0.7 fails.
    """
    return (
        F.when(time_num.isNull(), F.lit("type_error"))
        .when(time_num < 0, F.lit("negative_time"))
        .when(amount_num.isNull(), F.lit("type_error"))
        .when(amount_num < 0, F.lit("negative_amount"))
        .when(label_num.isNull(), F.lit("type_error"))
        .when(~label_num.isin(0.0, 1.0), F.lit("bad_label"))
    )


def field_text(fields: Column, key: str) -> Column:
    return F.try_element_at(fields, F.lit(key))


def with_message_numbers(decoded: DataFrame, fields: str = "fields") -> DataFrame:
    """Parse the decoded wire fields once: ``_num_<field>`` finite doubles, plus exact
    ``_amount_dec`` and ``_user_dec`` decimals for the stored amount and account."""
    f = F.col(fields)
    texts = {f"_num_{k}": field_text(f, k) for k in WIRE_PAYLOAD}
    decimals = {"_amount_dec": (field_text(f, "Amount"), 38, 2), "_user_dec": (field_text(f, "user_id"), 38, 6)}
    return add_numbers(decoded, texts, decimals)


def message_reason(malformed: Column, fields: Column, required: Sequence[str] = WIRE_PAYLOAD) -> Column:
    """First rule a decoded message breaks: ``malformed_json``, ``missing_fields``, then the value rules.

    Keys are case-sensitive and a key holding JSON null counts as present.
    Needs the columns of :func:`with_message_numbers`.
    """
    absent = F.size(F.array_except(F.array(*[F.lit(k) for k in required]), F.map_keys(fields)))
    rest = record_reason(F.col("_num_Time"), F.col("_num_Amount"), F.col("_num_Class"))
    return F.when(malformed, F.lit("malformed_json")).when(absent > 0, F.lit("missing_fields")).otherwise(rest)


def features_are_numbers(keys: Sequence[str] = WIRE_V_COLUMNS) -> Column:
    """True when every listed field parsed as a finite number (see :func:`with_message_numbers`)."""
    out = F.lit(True)
    for k in keys:
        out = out & F.col(f"_num_{k}").isNotNull()
    return out


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Parse a text file line's payload fields once into ``_num_<field>``."""
    return add_numbers(df, {f"_num_{w}": F.col(w) for w in WIRE_PAYLOAD})


def line_reason() -> Column:
    """Record rules applied to a text file line (needs :func:`with_line_numbers`)."""
    return record_reason(F.col("_num_Time"), F.col("_num_Amount"), F.col("_num_Class"))


def flag_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "is_repeat") -> DataFrame:
    """Mark every row that repeats an earlier row on ``keys`` (NULLs equal).

    ``order`` ranks rows and must identify a row uniquely (end it with a unique
    column); the smallest row of each key is the original.  The originals are
    found with a partial ``min`` aggregate and joined back on ``order``, never
    by shuffling a key's rows together.
    """
    order = list(order)
    first = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
    originals = first.select(*[F.col(f"_first.{c}").alias(c) for c in order]).withColumn("_original", F.lit(True))
    out = df.join(originals, order, "left")
    return out.withColumn(name, F.col("_original").isNull()).drop("_original")


def table_invalid(
    df: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    label: str = "is_fraud",
    repeat_col: str = "is_repeat",
) -> Column:
    """Table rule: a repeat, any number NULL, label not 0 or 1, or negative time or amount."""
    bad = F.col(repeat_col)
    for c in numbers:
        bad = bad | F.col(c).isNull()
    bad = bad | F.col(label).isNull() | ~F.col(label).cast("double").isin(0.0, 1.0)
    bad = bad | (F.col("time") < 0) | (F.col("amount") < 0)
    return F.coalesce(bad, F.lit(True))


def label_filter(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Keep rows labelled 0 or 1; a table without the label passes whole."""
    if label not in df.columns:
        return df
    return df.filter(F.col(label).isin(0, 1))


def type_errors(df: DataFrame, columns: Sequence[str] = WIRE_PAYLOAD) -> Column:
    """True when a listed text field holds something that is not a number.

    NULL and empty (after trimming) do not count; ``NA``, ``nan`` and ``abc`` do.
    """
    from txnlake.functions.text import trim_ws

    out = F.lit(False)
    for c in columns:
        if c not in df.columns:
            continue
        out = out | ((trim_ws(F.col(c)) != "") & (number_text(F.col(c)) == ""))
    return out


def column_report(columns: Sequence[str], required: Sequence[str] = WIRE_PAYLOAD, ignore: Sequence[str] = ("source_file", "line_no")) -> tuple[list[str], list[str]]:
    """Unexpected and missing column names, each sorted."""
    have = [c for c in columns if c not in ignore]
    unexpected = sorted(c for c in have if c not in required)
    missing = sorted(c for c in required if c not in have)
    return unexpected, missing


# Stored-table constraints: NOT NULL on these columns (NaN counts as NULL).
NOT_NULL_COLUMNS = ["id", "time", *V_COLUMNS, "amount", "is_fraud", "created_at"]


def constraint_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """(rule name, violated) for the raw table's NOT NULL and CHECK rules.

    ``df`` must carry ``_dup_id`` and ``_dup_payload`` flags for the UNIQUE rules.
    """
    rules: list[tuple[str, Column]] = []
    for c in NOT_NULL_COLUMNS:
        x = F.col(c)
        miss = x.isNull()
        if dict(df.dtypes).get(c) in ("double", "float"):
            miss = miss | F.isnan(x)
        rules.append((f"not_null_{c}", miss))
    rules.append(("check_time_nonnegative", F.coalesce(F.col("time") < 0, F.lit(False))))
    rules.append(("check_amount_nonnegative", F.coalesce(F.col("amount") < 0, F.lit(False))))
    rules.append(("check_label", F.col("is_fraud").isNotNull() & ~F.col("is_fraud").isin(0, 1)))
    rules.append(("unique_id", F.col("_dup_id")))
    rules.append(("unique_payload", F.col("_dup_payload")))
    return rules


def with_constraint_flags(raw: DataFrame, order: Sequence[str] = ("seq", "id")) -> DataFrame:
    """Add the UNIQUE-rule flags and ``broken_rules``, the names of every rule a row breaks.

    Rows are joined on their number ``_rid``, so the numbered rows are stored first.
    """
    ordered = list(order)
    if "_rid" not in raw.columns:
        raw = pin(raw.withColumn("_rid", F.monotonically_increasing_id()))
    ordered = [c for c in ordered if c in raw.columns] + ["_rid"]
    flagged = flag_repeats(raw, ["id"], ordered, "_dup_id")
    flagged = flag_repeats(flagged, PAYLOAD, ordered, "_dup_payload")
    rules = constraint_rules(flagged)
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return flagged.withColumn("broken_rules", F.filter(names, lambda x: x.isNotNull()))
