"""Canonical transaction schema, wire names and default parameters.

A transaction carries 31 payload values: ``time``, ``v1`` … ``v28``, ``amount``
and the fraud label ``is_fraud``.  Producers write them under wire names
(``Time``, ``V1`` … ``V28``, ``Amount``, ``Class``); every job maps the wire
names once on entry and works on the canonical names afterwards.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Anonymised card features, in payload order.
V_COLUMNS: list[str] = [f"v{i}" for i in range(1, 29)]
WIRE_V_COLUMNS: list[str] = [f"V{i}" for i in range(1, 29)]

# The 31 payload columns in canonical order; this order defines the content hash.
PAYLOAD: list[str] = ["time", *V_COLUMNS, "amount", "is_fraud"]
# The same fields as producers write them.
WIRE_PAYLOAD: list[str] = ["Time", *WIRE_V_COLUMNS, "Amount", "Class"]
# Wire name -> canonical name.
WIRE_TO_CANONICAL: dict[str, str] = dict(zip(WIRE_PAYLOAD, PAYLOAD))

# Numeric payload values other than the label.
NUMERIC_FEATURES: list[str] = ["time", *V_COLUMNS, "amount"]
# Features compared by the drift monitor.
DRIFT_FEATURES: list[str] = ["amount", "is_fraud", *V_COLUMNS]

# Defaults of the feature and drift jobs.
AMOUNT_LOW = 10.0
AMOUNT_HIGH = 100.0
HISTORY_WINDOW = 5
DRIFT_THRESHOLD = 0.1
DRIFT_BUCKETS = 10
EMPTY_BIN_SHARE = 1e-8
# Seconds from 2024-03-01 00:00:00 to the start of 2024-03-16: the month's halves.
MONTH_SPLIT_TIME = 1_296_000.0
SECONDS_PER_DAY = 86_400

# Upper bounds, in seconds, of the scoring-latency histogram buckets (+inf is implied).
LATENCY_BUCKETS: list[float] = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]

# Columns of the feature store, in stored order.
FEATURE_STORE_COLUMNS: list[str] = [
    "id",
    "transaction_hash",
    "time",
    "amount",
    "amount_log1p",
    "amount_category",
    "transaction_hour",
    "day_of_week",
    "is_weekend",
    "rolling_amount_mean",
    "rolling_tx_count",
    "historical_fraud_rate",
    "is_fraud",
    "created_at",
    "processing_ts",
]


def raw_schema() -> T.StructType:
    """Schema of the landed raw table after scanning (amount as a double)."""
    fields = [T.StructField("id", T.StringType()), T.StructField("seq", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in NUMERIC_FEATURES]
    fields += [
        T.StructField("is_fraud", T.ShortType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
    return T.StructType(fields)


def processed_schema() -> T.StructType:
    """Schema of the processed table: raw rows that passed validation, keyed by content hash."""
    fields = [T.StructField("id", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in NUMERIC_FEATURES]
    fields += [
        T.StructField("is_fraud", T.ShortType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("transaction_hash", T.StringType()),
    ]
    return T.StructType(fields)


def processed_columns() -> list[str]:
    return processed_schema().fieldNames()
