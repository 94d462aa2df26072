"""A feature store corrected for late labels equals one that is built with them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import norm
from txnlake.functions.hashing import transaction_hash
from txnlake.plans import feature_store as fs
from txnlake.plans import processing as proc
from txnlake.plans.late_labels import apply_labels
from txnlake.schema import FEATURE_STORE_COLUMNS, PAYLOAD
from txnlake.sources.tables import read_raw


def test_corrected_store_equals_a_new_one(spark, sf001, tmp_path):
    path = lambda name: str(tmp_path / name)
    proc.process_raw(spark, read_raw(spark, f"{sf001}/raw_txn.parquet"), path("true"))
    true = proc.read_processed(spark, path("true"))
    late = F.col("id") % 3 > 0
    unknown = true.withColumn("is_fraud", F.when(late, F.lit(0)).otherwise(F.col("is_fraud")).cast("smallint"))
    unknown.withColumn("transaction_hash", transaction_hash(unknown, PAYLOAD)).write.parquet(path("processed0"))
    fs.build_feature_store(spark, spark.read.parquet(path("processed0")), path("store0"))
    fs.build_feature_store(spark, true, path("expected"))

    labels = true.where(late).select("id", "is_fraud")
    for k, batch in enumerate((labels.where("id % 2 = 0"), labels, labels)):
        apply_labels(spark, spark.read.parquet(path(f"processed{k}")), spark.read.parquet(path(f"store{k}")), batch, path(f"processed{k + 1}"), path(f"store{k + 1}"))
    columns = [c for c in FEATURE_STORE_COLUMNS if c != "processing_ts"]
    rows = lambda name, *more: {r.id: r for r in spark.read.parquet(path(name)).select(*columns, "processing_ts", *more).collect()}
    first, got, again, expected = rows("store0"), rows("store2", "revised"), rows("store3", "revised"), rows("expected")
    assert {i: norm(tuple(r)[:-2]) for i, r in got.items()} == {i: norm(tuple(r)[:-1]) for i, r in expected.items()}
    assert got == again

    history = {}
    labelled = {r.id: r.is_fraud for r in labels.collect()}
    for r in true.orderBy("created_at", "id").select("id", "user_id").collect():
        changed = labelled.get(r.id, 0) == 1
        touched = changed or history.get(r.user_id, False)
        assert got[r.id].revised == touched
        assert touched or got[r.id].processing_ts == first[r.id].processing_ts
        if r.user_id is not None:
            history[r.user_id] = touched
    assert any(r.revised for r in got.values())
