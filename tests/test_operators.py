"""Operators on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from txnlake.functions.hashing import transaction_hash
from txnlake.functions.numbers import parse_number
from txnlake.functions.text import trim_ws
from txnlake.operators.catalog import catalog_merge, latest_versions
from txnlake.operators.clean import dedup_by_key, safe_numeric
from txnlake.operators.drift import feature_psi, to_long
from txnlake.operators.features import amount_category, calendar_columns, time_features
from txnlake.operators.history import history_features
from txnlake.operators.quantiles import exact_quantiles
from txnlake.operators.stats import descriptive_stats, duplicate_count, missing_cells
from txnlake.schema import PAYLOAD


def test_history_of_one_account(spark):
    amounts = [10, 20, 30, 40, 50, 60, 70]
    labels = [0, 1, 0, 0, 1, 0, 0]
    rows = [(i, 7, dt.datetime(2024, 3, 1, 0, i), float(a), l) for i, (a, l) in enumerate(zip(amounts, labels))]
    df = spark.createDataFrame(rows, "seq long, user_id long, created_at timestamp, amount double, is_fraud smallint")
    for blocks in (1, 3, 7):
        got = history_features(df, ["created_at", "seq"], "user_id", blocks=blocks).orderBy("seq").collect()
        assert [r.rolling_amount_mean for r in got] == [None, 10, 15, 20, 25, 30, 40]
        assert [r.rolling_tx_count for r in got] == [0, 1, 2, 3, 4, 5, 5]
        rates = [r.historical_fraud_rate for r in got]
        assert rates[0] is None
        assert [round(x, 6) for x in rates[1:]] == [0.0, 0.5, 0.333333, 0.25, 0.4, 0.333333]


def test_history_null_amounts_and_accounts(spark):
    rows = [
        (1, 5, dt.datetime(2024, 3, 1, 1), None, 1),
        (2, 5, dt.datetime(2024, 3, 1, 1), 4.0, None),
        (3, 5, dt.datetime(2024, 3, 1, 2), 6.0, 0),
        (4, None, dt.datetime(2024, 3, 1, 3), 9.0, 1),
        (5, None, dt.datetime(2024, 3, 1, 4), 9.0, 1),
    ]
    df = spark.createDataFrame(rows, "seq long, user_id long, created_at timestamp, amount double, is_fraud smallint")
    got = {r.seq: r for r in history_features(df, ["created_at", "seq"], "user_id", blocks=4).collect()}
    assert got[2].rolling_amount_mean is None and got[2].rolling_tx_count == 0
    assert got[3].rolling_amount_mean == 4.0 and got[3].rolling_tx_count == 1
    assert got[3].historical_fraud_rate == 1.0
    assert got[5].rolling_amount_mean is None and got[5].rolling_tx_count == 0 and got[5].historical_fraud_rate is None


def test_global_history_ignores_partitioning(spark):
    rows = [(i, dt.datetime(2024, 3, 1) + dt.timedelta(seconds=i // 3), float(i % 7), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, created_at timestamp, amount double, is_fraud smallint")
    a = sorted(history_features(df.repartition(5), ["created_at", "seq"], None, blocks=9).collect())
    b = sorted(history_features(df.coalesce(1), ["created_at", "seq"], None, blocks=2).collect())
    assert a == b


def test_amount_bands(spark):
    df = spark.createDataFrame([(0.0,), (9.99,), (10.0,), (99.99,), (100.0,), (None,), (float("nan"),), (-5.0,)], "amount double")
    got = [r[0] for r in df.select(amount_category(F.col("amount"))).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "Unknown", "Unknown", "Low"]


def test_calendar_friday_to_monday(spark):
    days = [dt.datetime(2024, 1, d, 12) for d in (5, 6, 7, 8)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp").withColumns(calendar_columns(F.col("ts")))
    got = [(r.day_of_week, r.is_weekend) for r in df.collect()]
    assert got == [(4, False), (5, True), (6, True), (0, False), (None, False)]


def test_lenient_time_forms(spark):
    texts = [
        " 2024-03-05 13:45:10 ",
        "2024-03-05T13:45:10.123456Z",
        "2024-03-05T13:45:10+02:00",
        "05/03/2024 13:45",
        "2024-02-30 10:00:00",
        "2024-13-01 10:00:00",
        "yesterday",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "txn_time string")
    got = [r.event_time for r in time_features(df, "txn_time", "event_time").collect()]
    assert got[0] == dt.datetime(2024, 3, 5, 13, 45, 10)
    assert got[1] == dt.datetime(2024, 3, 5, 13, 45, 10, 123456)
    assert got[2] == dt.datetime(2024, 3, 5, 11, 45, 10)
    assert got[3] == dt.datetime(2024, 3, 5, 13, 45)
    assert got[4:] == [None, None, None, None]


def test_number_grammar(spark):
    texts = ["1e3", " 12.5 ", "-0.5", ".5", "5.", "NaN", "nan", "inf", "12,50", "$4.00", "USD 4.00", "-", "", None, "1e999", " 7　"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_number(F.col("x"))).collect()]
    assert got == [1000.0, 12.5, -0.5, 0.5, 5.0, None, None, None, None, None, None, None, None, None, None, 7.0]


def test_trim_unicode_white_space(spark):
    texts = ["\t a b \n", " x　", "   ", None, "é "]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert [r[0] for r in df.select(trim_ws(F.col("x"))).collect()] == ["a b", "x", "", None, "é"]


def test_safe_numeric_skips_absent_columns(spark):
    df = spark.createDataFrame([("1", "x")], "Time string, memo string")
    out = safe_numeric(df)
    assert out.dtypes == [("Time", "double"), ("memo", "string")]


def test_statistics(spark):
    df = spark.createDataFrame([(10.0, 0), (20.0, 1), (20.0, 1), (None, 0)], "amount double, is_fraud smallint")
    s = descriptive_stats(df).first()
    assert (s.rows, s.fraud_count, s.fraud_pct) == (4, 2, 50.0)
    assert round(s.amount_mean, 6) == 16.666667 and s.amount_max == 20.0 and s.amount_min == 10.0
    assert round(s.amount_std, 6) == 5.773503
    assert missing_cells(df).first()[0] == 1
    assert duplicate_count(df, ["amount", "is_fraud"]).first()[0] == 1
    empty = spark.createDataFrame([], "amount double, is_fraud smallint")
    e = descriptive_stats(empty).first()
    assert (e.rows, e.fraud_count, e.fraud_pct, e.amount_mean) == (0, 0, 0.0, None)


def _psi(spark, base, cur, buckets=2):
    rows = [("baseline", float(v)) for v in base] + [("current", float(v)) for v in cur]
    df = spark.createDataFrame(rows, "side string, x double")
    long = to_long(df, ["x"], F.col("side"))
    scores, edges = feature_psi(long, ["x"], buckets)
    return scores.first().psi, edges


@pytest.mark.parametrize(
    "current,expected",
    [
        (list(range(1, 11)), 0.0),
        ([1, 2, 3, 8], 0.274653),
        ([1, 8, 20, 30], 0.346574),
        ([1, 2], 9.210340),
        ([], 0.0),
    ],
)
def test_psi_cases(spark, current, expected):
    value, edges = _psi(spark, range(1, 11), current)
    assert edges["x"] == [1.0, 5.5, 10.0]
    assert round(value, 6) == pytest.approx(expected, abs=1e-6)


def test_psi_constant_baseline_scores_zero(spark):
    value, edges = _psi(spark, [3, 3, 3], [1, 2, 9])
    assert edges["x"] == [3.0] and value == 0.0


def test_exact_quantiles_match_interpolation(spark):
    values = [float((i * 37) % 101) for i in range(500)] + [5.0] * 40
    df = spark.createDataFrame([("f", v) for v in values], "feature string, value double")
    got = exact_quantiles(df, [0.0, 0.1, 0.25, 0.5, 0.9, 1.0], accuracy=200)["f"][1]
    s = sorted(values)

    def q(p):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    assert got == pytest.approx([q(p) for p in [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]])


def test_latest_version_is_string_order(spark):
    cat = spark.createDataFrame([("m", "v1", "a"), ("m", "v9", "b"), ("m", "v10", "c"), ("n", " v4", "d"), ("n", "V3", "e")], "model_name string, version string, model_path string")
    got = {r.model_name: (r.latest_version, r.model_path) for r in latest_versions(cat).collect()}
    assert got == {"m": ("v9", "b"), "n": ("V3", "e")}


def test_catalog_merge_is_idempotent(spark):
    def t(h):
        return dt.datetime(2024, 3, 1, h)

    stored = spark.createDataFrame(
        [("m", "v1", "p1", None, False, t(1), t(2))],
        "model_name string, version string, model_path string, metadata string, deployed boolean, created_at timestamp, updated_at timestamp",
    )
    changes = spark.createDataFrame(
        [(1, "m", "v1", "p1b", "{}", True, t(5)), (2, "m", "v2", "p2", None, False, t(6)), (3, "m", "v2", "p2b", "{}", True, t(6)), (4, "M", "v2", "x", None, False, t(7))],
        "change_id long, model_name string, version string, model_path string, metadata string, deployed boolean, changed_at timestamp",
    )
    once = catalog_merge(stored, changes)
    twice = catalog_merge(once, changes)
    got = {(r.model_name, r.version): r for r in once.collect()}
    assert got[("m", "v1")].model_path == "p1b" and got[("m", "v1")].created_at == t(1) and got[("m", "v1")].updated_at == t(5)
    assert got[("m", "v2")].model_path == "p2b" and got[("m", "v2")].created_at == t(6)
    assert ("M", "v2") in got
    assert sorted(once.collect()) == sorted(twice.collect())


def test_dedup_and_hash_treat_nulls_and_signed_zero_alike(spark):
    base = {c: 1.0 for c in PAYLOAD}
    base["is_fraud"] = 0
    a = dict(base, seq=2, v3=None, v4=-0.0)
    b = dict(base, seq=1, v3=None, v4=0.0)
    c = dict(base, seq=3, v3=2.0)
    schema = ", ".join([f"{c} double" for c in PAYLOAD[:-1]] + ["is_fraud smallint", "seq long"])
    df = spark.createDataFrame([tuple(r[k] for k in [*PAYLOAD, "seq"]) for r in (a, b, c)], schema)
    kept = sorted(r.seq for r in dedup_by_key(df, PAYLOAD, "seq").collect())
    assert kept == [1, 3]
    hashes = [r[0] for r in df.orderBy("seq").select(transaction_hash(df)).collect()]
    assert hashes[0] == hashes[1] != hashes[2]
    assert all(len(h) == 32 for h in hashes)


def test_version_metadata_never_falls_back(spark):
    from txnlake.operators.catalog import version_metadata

    cat = spark.createDataFrame(
        [("m", "v1", "p1", "{}"), ("m", "v2", "p2", None), ("n", "v1", "p3", '{"a": 1}')],
        "model_name string, version string, model_path string, metadata string",
    )
    latest = {r.model_name: (r.version, r.metadata, r.found) for r in version_metadata(cat).collect()}
    assert latest == {"m": ("v2", None, False), "n": ("v1", '{"a": 1}', True)}
    missing = version_metadata(cat, "m", "v9").collect()
    assert [(r.version, r.metadata, r.found) for r in missing] == [("v9", None, False)]
