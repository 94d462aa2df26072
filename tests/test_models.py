"""Training against a plain Newton method, and model comparison against a count of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnlake.operators.evaluation import ranking_counts
from txnlake.operators.scoring import MODEL_FEATURES, load_linear_model
from txnlake.operators.training import RIDGE
from txnlake.plans import models
from txnlake.plans import processing as proc
from txnlake.schema import MONTH_SPLIT_TIME
from txnlake.sources.tables import read_raw


@pytest.fixture(scope="module")
def processed(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("processed") / "table")
    proc.process_raw(spark, read_raw(spark, f"{sf001}/raw_txn.parquet"), path)
    return proc.read_processed(spark, path)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return spark.read.parquet(f"{sf001}/model_catalog.parquet"), spark.read.parquet(f"{sf001}/model_weights.parquet")


def _arrays(processed):
    rows = [r for r in processed.select("id", "time", "is_fraud", *MODEL_FEATURES).collect() if all(math.isfinite(x) for x in r[3:])]
    return [np.array([r[k] for r in rows], float) for k in (0, 1, 2)] + [np.array([r[3:] for r in rows], float)]


def _optimum(x, y):
    """Newton's method on the penalised mean log loss; weights for standardised values, intercept last."""
    z = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1], 2 * RIDGE), 0)
    w = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(z) + np.diag(penalty), z.T @ (p - y) / len(z) + penalty * w)
    return w


def test_trained_model_is_optimal_and_registered(spark, processed, tables, tmp_path):
    catalog, _ = tables
    weights_path, catalog_path = str(tmp_path / "weights"), str(tmp_path / "catalog")
    model = models.train_model(spark, processed, catalog, weights_path, catalog_path)
    got = {r.id: r.score for r in models.held_out_scores(processed, model).collect()}

    ids, time, y, x = _arrays(processed)
    train = time < MONTH_SPLIT_TIME
    scaled = (x - x[train].mean(0)) / x[train].std(0, ddof=1)
    best = 1 / (1 + np.exp(-np.column_stack([scaled, np.ones(len(x))]) @ _optimum(scaled[train], y[train])))
    expected = dict(zip(ids[~train].astype(int).tolist(), best[~train]))
    assert got.keys() == expected.keys()
    assert all(abs(got[i] - p) <= 0.001 * p for i, p in expected.items())

    snapshot = spark.read.parquet(catalog_path)
    row = snapshot.where(F.col("version") == model.version).first()
    assert snapshot.count() == catalog.count() + 1 and not row.deployed and '"training_rows"' in row.metadata
    assert load_linear_model(snapshot, spark.read.parquet(weights_path), "fraud_logit", model.version) == model
    assert models.new_version(snapshot, "fraud_logit") > model.version


def test_one_class_and_no_rows(spark, processed, tables, tmp_path):
    for label in (0, 1):
        same = processed.withColumn("is_fraud", F.lit(label).cast("smallint"))
        model = models.train_model(spark, same, tables[0], str(tmp_path / f"w{label}"), str(tmp_path / f"c{label}"))
        assert {r.score for r in models.held_out_scores(processed, model).collect()} == {float(label)}
    late = processed.where(F.col("time") >= MONTH_SPLIT_TIME)
    assert models.train_model(spark, late, tables[0], str(tmp_path / "w"), str(tmp_path / "c")) is None
    assert {r.score for r in models.held_out_scores(late, None).collect()} == {None}


def _pairs_won(margin, fraud):
    a, b = margin[fraud][:, None], margin[~fraud][None]
    return ((a > b).mean() + (a == b).mean() / 2) if a.size and b.size else None


def test_ranking_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    cases = {0: (rng.normal(size=3000).round(1), rng.random(3000) < 0.2), 1: (np.zeros(500), rng.random(500) < 0.5), 2: (np.array([1.0, -0.0, 0.0]), np.ones(3, bool)), 3: (np.array([-0.0, 0.0]), np.array([True, False]))}
    rows = [(k, float(m), int(f)) for k, (margin, fraud) in cases.items() for m, f in zip(margin, fraud)]
    got = {r.model: r for r in ranking_counts(spark.createDataFrame(rows, "model int, margin double, label int").repartition(7)).collect()}
    for k, (margin, fraud) in cases.items():
        assert got[k].auc == pytest.approx(_pairs_won(margin, fraud))
        assert (got[k].scored, got[k].frauds) == (len(margin), fraud.sum())
        assert (got[k].true_positives, got[k].false_positives) == ((fraud & (margin > 0)).sum(), (~fraud & (margin > 0)).sum())


def test_registered_models_are_compared(processed, tables):
    catalog, weights = tables
    got = {(r.model_name, r.version): r for r in models.evaluate_models(processed, catalog, weights).collect()}
    terms = {}
    for r in weights.collect():
        terms.setdefault((r.model_name, r.version), {})[r.term] = r.weight
    expected = {(r.model_name, r.version): r.deployed for r in catalog.collect() if (r.model_name, r.version) in terms}
    assert {k: r.deployed for k, r in got.items()} == expected
    rows = processed.select("is_fraud", *MODEL_FEATURES).collect()
    fraud, x = np.array([r[0] == 1 for r in rows]), np.array([r[1:] for r in rows], float)
    for key, r in got.items():
        w = np.array([terms[key].get(c, 0.0) for c in MODEL_FEATURES])
        good = np.isfinite(x[:, w != 0]).all(axis=1)
        margin = np.where(w != 0, x, 0)[good] @ w + terms[key].get("intercept", 0.0)
        hits, alarms = (margin > 0) & fraud[good], (margin > 0) & ~fraud[good]
        assert (r.scored, r.frauds, r.true_positives, r.false_positives) == (good.sum(), fraud[good].sum(), hits.sum(), alarms.sum())
        assert r.auc == pytest.approx(_pairs_won(margin, fraud[good]), abs=1e-9)
        assert r.recall == pytest.approx(hits.sum() / fraud[good].sum())


def test_retraining_promotes_only_a_better_model(spark, processed, tables, tmp_path):
    catalog, weights = tables
    drifting = processed.withColumn("amount", F.when(F.col("time") >= MONTH_SPLIT_TIME, F.col("amount") * 3 + 50).otherwise(F.col("amount")))
    paths = [str(tmp_path / n) for n in ("weights", "catalog", "promoted")]
    run = models.retrain_on_drift(spark, drifting, catalog, weights, *paths)
    assert run.drifted and run.promoted == (run.new_auc > run.current_auc)
    if run.promoted:
        deployed = spark.read.parquet(paths[2]).where("model_name = 'fraud_logit' and deployed").collect()
        assert [r.version for r in deployed] != [run.current_version] and len(deployed) == 1
    constant = processed.where("is_fraud = 0").select(*[F.lit(0.5).alias(c) if c in MODEL_FEATURES else F.col(c) for c in processed.columns])
    quiet = models.retrain_on_drift(spark, constant, catalog, weights, *[p + "2" for p in paths])
    assert (quiet.drifted, quiet.new_auc, quiet.promoted) == (False, None, False)
