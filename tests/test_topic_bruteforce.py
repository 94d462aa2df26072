"""Topic jobs against a plain-Python reading of the same rules, message by message."""

from __future__ import annotations

import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from txnlake.plans import jobs

WIRE = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v) if math.isfinite(v) else None
    if isinstance(v, str):
        t = v.strip()
        if NUMBER.match(t):
            x = float(t)
            return x if math.isfinite(x) else None
    return None


def _decode(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _reason(obj):
    if obj is None:
        return "malformed_json"
    if any(k not in obj for k in WIRE):
        return "missing_fields"
    t, a, c = _number(obj["Time"]), _number(obj["Amount"]), _number(obj["Class"])
    if t is None:
        return "type_error"
    if t < 0:
        return "negative_time"
    if a is None:
        return "type_error"
    if a < 0:
        return "negative_amount"
    if c is None:
        return "type_error"
    if c not in (0.0, 1.0):
        return "bad_label"
    return None


def _expected(tables):
    msgs = pd.read_parquet(os.path.join(tables, "txn_messages.parquet")).sort_values("msg_offset")
    reasons, stored = {}, {}
    for off, payload in zip(msgs.msg_offset, msgs.payload):
        obj = _decode(payload)
        r = _reason(obj)
        if r is None and any(_number(obj[f"V{i}"]) is None for i in range(1, 29)):
            r = "invalid_feature"
        reasons[int(off)] = r
        if r is None:
            amount = Decimal(str(obj["Amount"]).strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            values = tuple([_number(obj["Time"]), *[_number(obj[f"V{i}"]) for i in range(1, 29)], float(amount), int(_number(obj["Class"]))])
            stored[int(off)] = values
    seen, accepted = set(), {}
    for off in sorted(stored):
        key = tuple(0.0 if v == 0 else v for v in stored[off])
        if key not in seen:
            seen.add(key)
            accepted[off] = stored[off]
    return reasons, accepted


@pytest.fixture(scope="module")
def expected(sf001):
    return _expected(sf001)


def test_record_validate(spark, sf001, expected):
    reasons, _ = expected
    got = {r.msg_offset: r.reason for r in jobs.record_validate(spark, sf001).collect()}
    want = {k: (None if v == "invalid_feature" else v) for k, v in reasons.items()}
    assert got == want


def test_message_quarantine(spark, sf001, expected):
    reasons, _ = expected
    got = {r.msg_offset: r.reason for r in jobs.message_quarantine(spark, sf001).collect()}
    assert got == {k: v for k, v in reasons.items() if v is not None}


def test_topic_backfill_rows(spark, sf001, expected):
    _, accepted = expected
    rows = jobs.topic_backfill(spark, sf001).collect()
    got = {r.msg_offset: tuple([r.time, *[r[f"v{i}"] for i in range(1, 29)], float(r.amount), int(r.is_fraud)]) for r in rows}
    assert set(got) == set(accepted)
    for off, values in accepted.items():
        assert got[off] == pytest.approx(values), off


def _same_value(text, value):
    if value is None:
        return text is None
    if isinstance(value, bool):
        return text == ("true" if value else "false")
    if isinstance(value, (int, float)):
        got = float(text)
        return (math.isnan(got) and math.isnan(value)) or got == float(value)
    if isinstance(value, str):
        return text == value
    return json.loads(text) == value


def test_json_stream_scan(spark, sf001):
    msgs = pd.read_parquet(os.path.join(sf001, "txn_messages.parquet"))
    want = {int(o): _decode(p) for o, p in zip(msgs.msg_offset, msgs.payload)}
    rows = jobs.json_stream_scan(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        obj = want[r.msg_offset]
        assert r.malformed == (obj is None), r.msg_offset
        if obj is None:
            assert r.fields is None
            continue
        assert set(r.fields) == set(obj), r.msg_offset
        for k, v in obj.items():
            assert _same_value(r.fields[k], v), (r.msg_offset, k)
