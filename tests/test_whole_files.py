"""Whole transaction files: parsing, refusals and the way to the feature store.

The small files are made up for these tests; the others are compared with Python's own reader.
"""

from __future__ import annotations

import csv
import io
import math
import os
import re

import pytest

from tests.helpers import norm
from txnlake.plans import jobs
from txnlake.plans.delivery import files_to_features
from txnlake.schema import PAYLOAD, WIRE_PAYLOAD
from txnlake.sources.files import load_files

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def _number(text):
    text = (text or "").strip()
    x = float(text) if NUMBER.fullmatch(text) else None
    return x if x is not None and math.isfinite(x) else None


def _plain_file(content):
    """Records of one file as (number, payload, extra), or None if it is refused."""
    content = content.removeprefix("﻿")
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    if content.count('"') % 2 or not rows or set(WIRE_PAYLOAD) - set(rows[0]) or any(len(r) > len(rows[0]) for r in rows):
        return None
    out = []
    for k, r in enumerate(rows[1:], 1):
        named = dict(zip(rows[0], r + [None] * (len(rows[0]) - len(r))))
        payload = [_number(named[c]) for c in WIRE_PAYLOAD]
        label = payload[-1]
        payload[-1] = int(label) if label is not None and label == int(label) and abs(label) < 32768 else None
        out.append((k, payload, {c: v or None for c, v in named.items() if c not in WIRE_PAYLOAD}))
    return out


def _file(*records, header=WIRE_PAYLOAD, end="\n"):
    return end.join([",".join(header), *(",".join(r) for r in records)])


PLAIN = [str(k) for k in range(30)] + ["1"]
CASES = {
    "plain.csv": _file(PLAIN),
    "mark_and_crlf.csv": "﻿" + _file(PLAIN, PLAIN, end="\r\n") + "\r\n\r\n",
    "quoted.csv": _file([*PLAIN, '"a, ""b""\r\nc"', ""], [*PLAIN, '""', '"x"'], header=[*WIRE_PAYLOAD, "memo", '"user,id"']),
    "reversed.csv": _file(PLAIN[::-1], header=WIRE_PAYLOAD[::-1]),
    "cut_off.csv": _file(PLAIN, PLAIN[:4], [""]),
    "only_header.csv": _file(),
    "empty.csv": "",
    "open_quote.csv": _file([*PLAIN, '"a'], [*PLAIN, '"b"'], header=[*WIRE_PAYLOAD, "memo"]),
    "surplus.csv": _file(PLAIN, [*PLAIN, "7"]),
    "wrong_case.csv": _file(PLAIN, header=["time", *WIRE_PAYLOAD[1:]]),
    "semicolons.csv": _file(PLAIN).replace(",", ";"),
}


def test_made_up_files(spark):
    files = spark.createDataFrame([(k, n, c) for k, (n, c) in enumerate(CASES.items())], "file_id bigint, file_name string, content string")
    loaded = load_files(files)
    got = {(r.file_name, r.record_no): ([r[c] for c in PAYLOAD], r.extra) for r in loaded.rows.collect()}
    plain = {n: _plain_file(c) for n, c in CASES.items()}
    assert got == {(n, k): (payload, extra) for n, rows in plain.items() for k, payload, extra in rows or []}
    assert got["quoted.csv", 1][1] == {"memo": 'a, "b"\r\nc', "user,id": None}
    reasons = {r.file_name: r.reason for r in loaded.refused.collect()}
    assert set(reasons) == {n for n, rows in plain.items() if rows is None}
    assert reasons["wrong_case.csv"] == "missing columns: Time"
    assert load_files(files.limit(0)).rows.count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivered_files_equal_plain_reader(spark, folder, request):
    d = request.getfixturevalue(folder)
    expected = []
    for r in spark.read.parquet(os.path.join(d, "txn_files.parquet")).collect():
        expected += [(r.file_id, r.file_name, k, *payload, sorted(extra.items())) for k, payload, extra in _plain_file(r.content) or []]
    got = [(*r[:-1], sorted(r.extra.items())) for r in jobs.load_files(spark, d).collect()]
    assert sorted(got, key=lambda r: (r[0], r[2])) == sorted(expected, key=lambda r: (r[0], r[2]))


def test_features_of_delivered_files(spark, sf001, tmp_path):
    files = spark.read.parquet(os.path.join(sf001, "txn_files.parquet"))
    paths = [str(tmp_path / n) for n in ("refused", "processed", "features")]
    run = files_to_features(spark, files, *paths)
    got = {(r.file_id, r.record_no): r for r in spark.read.parquet(paths[2]).collect()}

    seen, history, expected = set(), {}, {}
    total = 0
    for f in sorted(files.collect(), key=lambda r: r.file_id):
        for k, payload, extra in _plain_file(f.content) or []:
            total += 1
            repeat = tuple(payload) in seen
            seen.add(tuple(payload))
            if repeat or None in payload or payload[-1] not in (0, 1) or payload[0] < 0 or payload[-2] < 0:
                continue
            user = (extra.get("user_id") or "").strip()
            user = int(user) if re.fullmatch("[+-]?[0-9]+", user) else None
            earlier = history.setdefault(user, []) if user is not None else []
            last = earlier[-5:]
            expected[f.file_id, k] = (user, sum(a for a, _ in last) / len(last) if last else None, len(last), sum(y for _, y in earlier) / len(earlier) if earlier else None)
            earlier.append((payload[-2], payload[-1]))
    assert (run.read, run.accepted, run.rejected) == (total, len(expected), total - len(expected))
    assert {k: norm((r.user_id, r.rolling_amount_mean, r.rolling_tx_count, r.historical_fraud_rate)) for k, r in got.items()} == {k: norm(v) for k, v in expected.items()}
    assert all((r.transaction_hour, r.day_of_week, r.is_weekend) == (None, None, False) for r in got.values())

    again = files.selectExpr("file_id + 1000 as file_id", "concat('again_', file_name) as file_name", "content")
    files_to_features(spark, again, *paths)
    assert spark.read.parquet(paths[2]).count() == len(got)
