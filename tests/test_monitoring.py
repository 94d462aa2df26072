"""Drift, quality, scoring and end-to-end jobs against plain calculations with numpy and pandas."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import duck
from tests.helpers import norm
from tests.test_whole_files import _number
from txnlake.operators.scoring import MODEL_FEATURES
from txnlake.plans import jobs
from txnlake.schema import DRIFT_FEATURES, PAYLOAD, V_COLUMNS, WIRE_PAYLOAD

SPLIT = 1_296_000
DECILES = np.arange(11) / 10


@pytest.fixture(scope="module")
def processed(sf001):
    return duck(sf001).execute(jobs.PROCESSED_ROWS_SQL).df()


def _finite(values):
    values = pd.to_numeric(values).astype(float).to_numpy()
    return values[np.isfinite(values)]


def _sides(rows, feature):
    before = rows["time"] < SPLIT
    return _finite(rows.loc[before, feature]), _finite(rows.loc[~before, feature])


def _edges(values):
    return np.unique(np.quantile(values, DECILES)) if len(values) else np.array([])


def _shares(values, edges):
    share = np.histogram(values, edges)[0] / max(len(values), 1)
    return np.where(share == 0, 1e-8, share)


def _psi(base, current, edges=None):
    edges = _edges(base) if edges is None else edges
    if not len(base) or not len(current) or len(edges) < 2:
        return 0.0
    a, b = _shares(base, edges), _shares(current, edges)
    return float(((b - a) * np.log(b / a)).sum())


def test_drift_scores(spark, sf001, processed):
    expected = {f: _psi(*_sides(processed, f)) for f in DRIFT_FEATURES}
    report = {r.feature: r for r in jobs.drift_report(spark, sf001).collect()}
    assert {f: r.psi for f, r in report.items()} == pytest.approx(expected, abs=1e-9)
    assert all(r.drifted == (expected[f] >= 0.1) and r.any_drift == (max(expected.values()) >= 0.1) for f, r in report.items())
    assert jobs.psi(spark, sf001).first().psi == pytest.approx(expected["amount"])
    top = jobs.has_drift(spark, sf001).first()
    assert top.max_psi == pytest.approx(max(expected.values())) and top.has_drift == (top.max_psi >= 0.1)


def test_drift_of_every_column(spark, sf001, processed):
    features = ["id", "time", *V_COLUMNS, "amount", "is_fraud", "user_id"]
    got = {r.feature: r.psi for r in jobs.feature_drift(spark, sf001).collect()}
    assert got == pytest.approx({f: _psi(*_sides(processed, f)) for f in features}, abs=1e-9)


def test_bins(spark, sf001, processed):
    expected = {}
    for f in DRIFT_FEATURES:
        base, current = _sides(processed, f)
        edges = _edges(base)
        if len(edges) > 1:
            shares = zip(edges, edges[1:], _shares(base, edges), _shares(current, edges))
            expected |= {(f, k): tuple(map(float, x)) for k, x in enumerate(shares)}
    got = {(r.feature, r.bin): tuple(r)[2:] for r in jobs.bin_proportions(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_approximate_edges_are_near_and_scored_exactly(spark, sf001, processed):
    plain = {r.feature: r.edges for r in jobs.approx_quantile_edges(spark, sf001).collect()}
    for r in jobs.approx_feature_drift(spark, sf001).collect():
        base, current = _sides(processed, r.feature)
        ranks = np.sort(base)
        assert (r.edges[0], r.edges[-1]) == (ranks[0], ranks[-1]) and plain[r.feature] == r.edges
        for q in DECILES[1:-1]:
            near = [e for e in r.edges if np.searchsorted(ranks, e) - 0.01 * len(ranks) - 1 <= q * (len(ranks) - 1) <= np.searchsorted(ranks, e, "right") + 0.01 * len(ranks)]
            assert near, (r.feature, q)
        assert r.psi == pytest.approx(_psi(base, current, np.array(r.edges)), rel=1e-6, abs=1e-12)


def test_daily_drift(spark, sf001, processed):
    days = np.floor(processed["time"] / 86400)
    expected = {}
    for k in sorted(set(days[processed["time"] >= SPLIT])):
        for f in DRIFT_FEATURES:
            expected[f, dt.date(2024, 3, 1) + dt.timedelta(int(k))] = _psi(_sides(processed, f)[0], _finite(processed.loc[days == k, f]))
    got = {(r.feature, r.day): r for r in jobs.daily_drift(spark, sf001).collect()}
    assert {k: r.psi for k, r in got.items()} == pytest.approx(expected, abs=1e-9)
    assert all(r.drifted == (r.psi >= 0.1) for r in got.values())


def test_scores_in_the_log_and_their_drift(spark, sf001, processed):
    weights = duck(sf001).execute("select distinct term, weight from model_weights where model_name = 'fraud_logit' and version = (select max(version) from model_catalog where model_name = 'fraud_logit')").fetchall()
    weights = dict(weights)
    w = np.array([weights.get(c, 0.0) for c in MODEL_FEATURES])
    x = processed[MODEL_FEATURES].astype(float).to_numpy()
    good = np.isfinite(x[:, w != 0]).all(axis=1)
    margin = np.where(w != 0, x, 0) @ w + weights.get("intercept", 0.0)
    score = pd.Series(np.where(good, 1 / (1 + np.exp(-margin)), np.nan))

    log = jobs.score_and_log(spark, sf001).collect()
    assert len({r.transaction_hash for r in log}) == len(log) == len(processed)
    by_inputs = {tuple(row): (s, int(m > 0)) for row, s, m, ok in zip(x.tolist(), score, margin, good) if ok and np.isfinite(row).all()}
    seen = 0
    for r in log:
        inputs = json.loads(r.features)
        key = tuple(float(inputs[c]) for c in MODEL_FEATURES)
        if key in by_inputs:
            seen += 1
            assert (r.score, r.prediction) == (pytest.approx(by_inputs[key][0]), by_inputs[key][1])
            assert r.probability == pytest.approx([1 - r.score, r.score]) and r.predicted_at is not None
    assert seen >= len(by_inputs)
    assert sum(r.score is None for r in log) == (~good).sum()

    drift = jobs.score_drift(spark, sf001).first()
    rows = pd.DataFrame({"time": processed["time"], "score": score})
    assert drift.psi == pytest.approx(_psi(*_sides(rows, "score"))) and drift.drifted == (drift.psi >= 0.1)


def test_quality_report_and_constraints(spark, sf001, processed):
    con = duck(sf001)
    raw = con.execute(jobs.SCANNED_RAW_SQL).df()
    rules = {f"not_null_{c}": int(raw[c].isna().sum()) for c in ["id", *PAYLOAD, "created_at"]}
    rules |= {"check_time_nonnegative": (raw["time"] < 0).sum(), "check_amount_nonnegative": (raw["amount"] < 0).sum()}
    rules["check_label"] = (raw["is_fraud"].notna() & ~raw["is_fraud"].isin([0, 1])).sum()
    repeats = raw.sort_values("seq").duplicated(PAYLOAD).sum()
    rules |= {"unique_id": raw["id"].duplicated().sum(), "unique_payload": repeats}
    got = {r.rule: r.violations for r in jobs.constraint_audit(spark, sf001).collect()}
    assert got == {k: int(v) for k, v in rules.items()}

    report = jobs.quality_report(spark, sf001).first()
    for sql in (jobs.DESCRIPTIVE_STATS_SQL, jobs.MISSING_CELLS_SQL):
        for name, value in con.execute(sql).df().iloc[0].items():
            assert report[name] == pytest.approx(value)
    assert (report.duplicates, report.repeats) == (repeats, repeats)
    assert report.invalid_rows == len(raw) - len(processed)
    assert report.constraint_violations == sum(got.values())


def test_published_file_lines(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "txn_file_rows.parquet"))
    expected = []
    for r in lines.to_dict("records"):
        payload = [_number(r[c]) for c in WIRE_PAYLOAD]
        if None in (payload[0], payload[-2], payload[-1]) or payload[0] < 0 or payload[-2] < 0 or payload[-1] not in (0, 1):
            continue
        expected.append((r["source_file"], r["line_no"], *payload, *(r[c] for c in ("user_id", "txn_time", "memo"))))
    got = jobs.file_to_topic(spark, sf001).select("source_file", "line_no", *PAYLOAD, "user_id", "txn_time", "memo").collect()
    plain = lambda rows: sorted(repr(tuple(norm(float(x) if isinstance(x, int) else x) for x in r)) for r in rows)
    assert plain(got) == plain(expected)


def test_messages_to_features(spark, sf0001):
    arrived = {r.msg_offset: r.ingested_at for r in spark.read.parquet(os.path.join(sf0001, "txn_messages.parquet")).select("msg_offset", "ingested_at").collect()}
    raw = sorted(jobs.topic_backfill(spark, sf0001).collect(), key=lambda r: (arrived[r.msg_offset], r.msg_offset))
    history, expected = {}, {}
    for r in raw:
        earlier = history.setdefault(r.user_id, []) if r.user_id is not None else []
        last = [a for a, _ in earlier[-5:]]
        expected[r.msg_offset] = (
            arrived[r.msg_offset], float(r.amount), math.log1p(float(r.amount)), sum(last) / len(last) if last else None, len(last),
            sum(y for _, y in earlier) / len(earlier) if earlier else None, r.is_fraud,
        )
        earlier.append((float(r.amount), r.is_fraud))
    got = {r.id: (r.created_at, r.amount, r.amount_log1p, r.rolling_amount_mean, r.rolling_tx_count, r.historical_fraud_rate, r.is_fraud) for r in jobs.messages_to_features(spark, sf0001).collect()}
    assert {k: norm(v) for k, v in got.items()} == {k: norm(v) for k, v in expected.items()}
