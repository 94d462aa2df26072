"""File-row jobs against a plain-Python reading of the same rules, line by line."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from txnlake.plans import jobs

WIRE = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
# Characters with the Unicode White_Space property.
SPACES = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"


def _trim(v):
    return None if v is None else v.strip(SPACES)


def _num(v):
    t = _trim(v)
    if t is None or not NUMBER.match(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def _rows(tables):
    df = pd.read_parquet(os.path.join(tables, "txn_file_rows.parquet"))
    return [dict((k, (None if pd.isna(v) else v)) for k, v in r.items()) for r in df.to_dict("records")]


def _key(values):
    return tuple("<null>" if v is None else (0.0 if isinstance(v, float) and v == 0 else v) for v in values)


def test_trim_strings(spark, sf001):
    want = sorted(_key([r["line_no"], *[_trim(r[c]) for c in list(r)[1:]]]) for r in _rows(sf001))
    got = sorted(_key(list(r)) for r in jobs.trim_strings(spark, sf001).collect())
    assert got == want


def test_clean_table(spark, sf001):
    rows = _rows(sf001)
    best = {}
    for r in rows:
        parsed = [_num(r[c]) for c in WIRE]
        if any(v is None for v in parsed):
            continue
        content = _key([*parsed, _trim(r["user_id"]), _trim(r["txn_time"]), _trim(r["memo"])])
        pos = (_trim(r["source_file"]), r["line_no"])
        if content not in best or pos < best[content]:
            best[content] = pos
    want = sorted(_key([pos[1], pos[0], *content]) for content, pos in best.items())
    got = sorted(_key(list(r)) for r in jobs.clean_table(spark, sf001).collect())
    assert len(got) == len(want)
    assert got == want


def test_validate_split_and_summary(spark, sf001):
    rows = _rows(sf001)
    typed = []
    for r in rows:
        vals = [_num(r[c]) for c in WIRE]
        label = vals[-1]
        label = int(label) if label is not None and label == math.floor(label) and -32768 <= label <= 32767 else None
        typed.append((r, _key([*vals[:-1], label, r["user_id"], r["txn_time"], r["memo"]]), vals, label))
    order = sorted(range(len(typed)), key=lambda i: (typed[i][0]["source_file"], typed[i][0]["line_no"]))
    seen, repeat = set(), {}
    for i in order:
        k = typed[i][1]
        repeat[i] = k in seen
        seen.add(k)
    want = []
    invalid = 0
    for i, (r, _, vals, label) in enumerate(typed):
        bad = repeat[i] or any(v is None for v in vals[:-1]) or label not in (0, 1) or vals[0] < 0 or vals[-2] < 0
        invalid += bad
        want.append((r["source_file"], r["line_no"], not bad, repeat[i]))
    got = [tuple(x) for x in jobs.table_validate_split(spark, sf001).collect()]
    assert sorted(got) == sorted(want)
    s = jobs.validation_summary(spark, sf001).first()
    type_errors = sum(
        any(_trim(r[c]) not in (None, "") and _num(r[c]) is None for c in WIRE) for r in rows
    )
    assert (s.invalid_rows, s.repeats, s.type_errors) == (invalid, sum(repeat.values()), type_errors)
    assert s.unexpected_columns == ["memo", "txn_time", "user_id"] and s.missing_columns == []


ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
DMY = re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$")


def _parse_time(v):
    t = _trim(v)
    if t is None:
        return None
    try:
        m = ISO.match(t)
        if m:
            y, mo, d, h, mi, s, frac, zone = m.groups()
            micros = int((frac[1:] + "000000")[:6]) if frac else 0
            ts = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
            if zone and zone != "Z":
                sign = 1 if zone[0] == "+" else -1
                ts -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
            return ts
        m = DMY.match(t)
        if m:
            d, mo, y, h, mi = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi))
    except ValueError:
        return None
    return None


def test_time_features(spark, sf001):
    want = {}
    for r in _rows(sf001):
        ts = _parse_time(r["txn_time"])
        feat = (ts, ts.hour if ts else None, ts.weekday() if ts else None, bool(ts and ts.weekday() >= 5))
        want.setdefault((r["source_file"], r["line_no"]), []).append(feat)
    got = {}
    for r in jobs.time_features(spark, sf001).collect():
        got.setdefault((r.source_file, r.line_no), []).append((r.event_time, r.transaction_hour, r.day_of_week, r.is_weekend))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in want.items()}


@pytest.mark.parametrize("name", ["csv_scan", "safe_numeric", "drop_missing", "dedup_exact"])
def test_row_counts(spark, sf001, name):
    rows = _rows(sf001)
    n = {
        "csv_scan": len(rows),
        "safe_numeric": len(rows),
        "drop_missing": sum(all(_num(r[c]) is not None for c in WIRE) for r in rows),
        "dedup_exact": len({_key(list(r.values())) for r in rows}),
    }[name]
    assert getattr(jobs, name)(spark, sf001).count() == n
