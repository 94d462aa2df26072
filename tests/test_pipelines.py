"""Message rules, idempotent pipelines and streams that stop and resume."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from txnlake.operators.validate import message_reason, with_message_numbers
from txnlake.plans import feature_store as fs
from txnlake.plans import ingestion
from txnlake.plans import processing as proc
from txnlake.sources.files import MissingColumnsError, require_columns
from txnlake.sources.accounts import next_run, read_accounts, write_accounts
from txnlake.sources.tables import read_raw
from txnlake.sources.topic import decode_messages, stream_table
from txnlake.streaming.features import start_stream_features
from txnlake.streaming.ingest import ingest_batch, start_ingest
from txnlake.workspace import Workspace

WIRE = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]


def _record(**over):
    rec = {k: 0.5 for k in WIRE}
    rec.update({"Time": 10.0, "Amount": 5.0, "Class": 0})
    rec.update(over)
    return rec


def test_message_reasons(spark):
    # Made-up messages, one per rule.
    missing = _record()
    del missing["V7"]
    payloads = [
        json.dumps(_record()),
        json.dumps(_record())[:40],
        "[" + json.dumps(_record()) + "]",
        "ping",
        "null",
        "{}",
        json.dumps(missing),
        json.dumps(_record(Amount=None)),
        json.dumps(_record(Class=0.7)),
        json.dumps(_record(Time=-1.0, Amount=-2.0)),
        json.dumps(_record(Amount=" 12.5 ")),
        json.dumps(_record(Amount="abc")),
        json.dumps(_record(Class=True)),
        json.dumps(_record(Class="1")),
        json.dumps(_record()).replace('"Amount": 5.0', '"Amount": NaN'),
    ]
    expected = [None, "malformed_json", "malformed_json", "malformed_json", "malformed_json", "missing_fields",
                "missing_fields", "type_error", "bad_label", "negative_time", None, "type_error", "type_error", None, "type_error"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, payload string")
    decoded = with_message_numbers(decode_messages(df))
    got = [r[0] for r in decoded.orderBy("msg_offset").select(message_reason(F.col("malformed"), F.col("fields"))).collect()]
    assert got == expected


def test_missing_header_fails_before_anything(spark):
    df = spark.createDataFrame([("1",)], "Time string")
    try:
        require_columns(df)
    except MissingColumnsError as e:
        assert "V1" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_process_raw_twice_adds_nothing(spark, sf0001):
    ws = Workspace(spark)
    raw = read_raw(spark, os.path.join(sf0001, "raw_txn.parquet"))
    first = proc.process_raw(spark, raw, ws.table("processed"))
    n1 = proc.read_processed(spark, ws.table("processed")).count()
    proc.process_raw(spark, raw, ws.table("processed"))
    n2 = proc.read_processed(spark, ws.table("processed")).count()
    assert n1 == n2 == first.accepted
    assert first.accepted + first.rejected == first.total == raw.count()


def test_feature_store_rebuild_and_rerun(spark, sf0001):
    ws = Workspace(spark)
    raw = read_raw(spark, os.path.join(sf0001, "raw_txn.parquet"))
    processed = proc.processed_rows(raw)
    fs.build_feature_store(spark, processed, ws.table("store"))
    fs.build_feature_store(spark, processed, ws.table("store"))
    fs.build_feature_store(spark, processed, ws.table("store2"), blocks=5)
    cols = [c for c in fs.FEATURE_STORE_COLUMNS if c != "processing_ts"]
    a = fs.read_store(spark, ws.table("store")).select(*cols)
    b = fs.read_store(spark, ws.table("store2")).select(*cols)
    assert a.count() == processed.count()
    assert _rounded(a, cols) == _rounded(b, cols)


def test_label_change_changes_nothing_at_or_before_it(spark, sf0001):
    raw = read_raw(spark, os.path.join(sf0001, "raw_txn.parquet"))
    processed = proc.processed_rows(raw).persist()
    ordered = processed.orderBy("created_at", "id").select("id", "created_at").collect()
    pivot = ordered[len(ordered) // 3]
    flipped = processed.withColumn("is_fraud", F.when(F.col("id") == pivot.id, 1 - F.col("is_fraud")).otherwise(F.col("is_fraud")))
    cols = ["id", "rolling_amount_mean", "rolling_tx_count", "historical_fraud_rate"]
    before = fs.engineer_features(processed).filter((F.col("created_at") < pivot.created_at) | (F.col("id") == pivot.id)).select(*cols)
    after = fs.engineer_features(flipped).filter((F.col("created_at") < pivot.created_at) | (F.col("id") == pivot.id)).select(*cols)
    assert sorted(before.collect()) == sorted(after.collect())
    processed.unpersist()


def _split_to_files(spark, df, folder, parts, order):
    rows = df.orderBy(order).collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            # File streams take new files in modification order; one write per chunk keeps them in order.
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_resumes_and_equals_backfill(spark, sf0001):
    ws = Workspace(spark)
    messages = spark.read.parquet(os.path.join(sf0001, "txn_messages.parquet"))
    landing = os.path.join(tempfile.mkdtemp(prefix="run-"), "topic")
    _split_to_files(spark, messages, landing, 4, "msg_offset")
    stream = stream_table(spark, landing, messages.schema, max_files=1)
    q = start_ingest(stream, ws.table("raw"), ws.table("quarantine"), ws.checkpoint("ingest"), available_now=True)
    q.awaitTermination()
    q = start_ingest(stream_table(spark, landing, messages.schema, max_files=2), ws.table("raw"), ws.table("quarantine"), ws.checkpoint("ingest"))
    q.awaitTermination()
    ingestion.topic_backfill(spark, messages, ws.table("raw_batch"), ws.table("quarantine_batch"))
    cols = [c for c in ingestion.RAW_FROM_TOPIC if c != "created_at"]
    streamed = ingestion.read_raw_topic_table(spark, ws.table("raw")).select(*cols)
    batch = ingestion.read_raw_topic_table(spark, ws.table("raw_batch")).select(*cols)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    ingestion.topic_backfill(spark, messages, ws.table("raw"), ws.table("quarantine"))
    assert ingestion.read_raw_topic_table(spark, ws.table("raw")).count() == batch.count()
    assert ingestion.read_quarantine(spark, ws.table("quarantine")).count() == ingestion.read_quarantine(spark, ws.table("quarantine_batch")).count()
    acct = ingestion.run_accounting(messages).filter(F.col("hour").isNull()).first()
    assert acct.received == messages.count() == acct.accepted + acct.rejected + acct.repeats
    assert acct.accepted == batch.count()


def test_ingest_in_any_order_equals_backfill(spark, sf001):
    """Later messages arrive first, and every partition counts its own offsets."""
    messages = spark.read.parquet(os.path.join(sf001, "txn_messages.parquet")).withColumn("msg_offset", F.floor(F.col("msg_offset") / 12))
    messages = messages.dropDuplicates(ingestion.MESSAGE_KEY)
    again = messages.where("msg_offset % 5 = 0").withColumn("msg_offset", F.col("msg_offset") + 1000)
    messages = messages.unionByName(again).persist()
    cut = messages.approxQuantile("msg_offset", [0.3, 0.7], 0.01)
    ws = Workspace(spark)
    for part in (F.col("msg_offset") > cut[1], F.col("msg_offset") <= cut[0], F.col("msg_offset").between(*cut), F.lit(True)):
        ingest_batch(spark, messages.where(part), ws.table("raw"), ws.table("quarantine"))
    ingestion.topic_backfill(spark, messages, ws.table("raw_batch"), ws.table("quarantine_batch"))
    cols = [c for c in ingestion.RAW_FROM_TOPIC if c != "created_at"]
    tables = [ingestion.read_raw_topic_table(spark, ws.table(n)).select(*cols) for n in ("raw", "raw_batch")]
    assert sorted(tables[0].collect(), key=repr) == sorted(tables[1].collect(), key=repr)
    assert spark.read.parquet(ws.table("raw")).count() > tables[0].count()
    rejected = [sorted(ingestion.read_quarantine(spark, ws.table(n)).collect(), key=repr) for n in ("quarantine", "quarantine_batch")]
    assert rejected[0] == rejected[1]
    total = ingestion.run_accounting(messages).filter(F.col("hour").isNull()).first()
    assert (total.rejected, total.accepted) == (len(rejected[0]), tables[0].count())
    messages.unpersist()


def test_stream_features_equal_batch_across_batches_and_restart(spark, sf0001):
    ws = Workspace(spark)
    raw = read_raw(spark, os.path.join(sf0001, "raw_txn.parquet"))
    proc.process_raw(spark, raw, ws.table("processed"))
    processed = proc.read_processed(spark, ws.table("processed"))
    landing = os.path.join(tempfile.mkdtemp(prefix="run-"), "processed")
    _split_to_files(spark, processed, landing, 5, ["created_at", "id"])
    schema = proc.processed_schema()
    q = start_stream_features(stream_table(spark, landing, schema, max_files=1), ws.table("stream_store"), ws.checkpoint("f"))
    q.awaitTermination()
    q = start_stream_features(stream_table(spark, landing, schema, max_files=1), ws.table("stream_store"), ws.checkpoint("f"))
    q.awaitTermination()
    fs.build_feature_store(spark, processed, ws.table("store"))
    cols = ["id", "transaction_hash", "rolling_amount_mean", "rolling_tx_count", "historical_fraud_rate", "amount_category", "day_of_week"]
    streamed = spark.read.parquet(ws.table("stream_store"))
    assert streamed.filter("late").count() == 0
    assert _rounded(streamed, cols) == _rounded(fs.read_store(spark, ws.table("store")), cols)


def test_late_rows_give_the_same_features_for_all_batch_sizes(spark):
    # Made-up transactions of one account: id, seconds of created_at, amount, label.
    rows = [(1, 10, 4.0, 0), (2, 5, 100.0, 1), (3, 7, 1.0, 0), (4, 10, 2.0, 0), (5, 20, 8.0, None)]
    expected = [(1, None, 0, None, False), (2, 4.0, 1, 0.0, True), (3, 52.0, 2, 0.5, True), (4, 35.0, 3, 1 / 3, False), (5, 26.75, 4, 0.25, False)]
    given = spark.createDataFrame(rows, "id long, second long, amount double, is_fraud short").select(
        "id", F.col("id").cast("string").alias("transaction_hash"), F.lit(0.0).alias("time"), "amount", "is_fraud", F.timestamp_seconds("second").alias("created_at"), F.lit(7).cast("bigint").alias("user_id")
    )
    for sizes in ([5], [1, 1, 1, 1, 1], [2, 3], [1, 4]):
        ws, first = Workspace(spark), 1
        for size in sizes:
            given.where(F.col("id").between(first, first + size - 1)).coalesce(1).write.mode("append").parquet(ws.table("in"))
            first += size
            start_stream_features(stream_table(spark, ws.table("in"), given.schema), ws.table("out"), ws.checkpoint("f")).awaitTermination()
        got = spark.read.parquet(ws.table("out")).select("id", "rolling_amount_mean", "rolling_tx_count", "historical_fraud_rate", "late")
        assert sorted(map(tuple, got.collect())) == expected, sizes


def test_amount_too_large_to_store_is_quarantined(spark):
    # Made-up messages around the largest amount that the raw table holds.
    amounts = [9999999999.99, 10000000000.0, 1e12]
    messages = spark.createDataFrame([(i, json.dumps(_record(Amount=a))) for i, a in enumerate(amounts)], "msg_offset long, payload string")
    got = ingestion.check_messages(messages).orderBy("msg_offset").select("reason").collect()
    assert [r.reason for r in got] == [None, "amount_too_large", "amount_too_large"]


def _rounded(df, cols):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*cols).collect())


def test_feature_store_reports_input_statistics(spark, sf0001):
    ws = Workspace(spark)
    raw = read_raw(spark, os.path.join(sf0001, "raw_txn.parquet"))
    processed = proc.processed_rows(raw)
    run = fs.build_feature_store(spark, processed, ws.table("store"))
    assert run.stats["rows"] == processed.count()
    assert run.duplicates == 0
    nulls = processed.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in processed.columns]).first()
    assert run.missing_cells == sum(nulls)


def test_full_etl_counts(spark, sf0001):
    ws = Workspace(spark)
    raw = read_raw(spark, os.path.join(sf0001, "raw_txn.parquet"))
    run = fs.full_etl(spark, raw, ws.table("store"))
    assert run.read == raw.count()
    assert run.written == fs.read_store(spark, ws.table("store")).count()
    from txnlake.operators.clean import dedup_by_key
    from txnlake.operators.validate import label_filter
    from txnlake.schema import PAYLOAD

    assert run.cleaned == label_filter(dedup_by_key(raw, PAYLOAD, "seq")).count()
    assert run.written <= run.cleaned <= run.read


def test_bulk_write_modes(spark, sf0001):
    from txnlake.sources.tables import bulk_write
    from txnlake.workspace import path_exists

    ws = Workspace(spark)
    raw = read_raw(spark, os.path.join(sf0001, "raw_txn.parquet"))
    target = ws.table("by_hour")
    assert bulk_write(raw.limit(0), target) is False
    assert not path_exists(spark, target)
    bulk_write(raw, target)
    bulk_write(raw, target)
    out = spark.read.parquet(target)
    assert out.count() == 2 * raw.count()
    assert out.filter(F.col("hour") != F.hour("created_at")).count() == 0
    bulk_write(raw, target, mode="overwrite")
    assert spark.read.parquet(target).count() == raw.count()


def test_stream_score_equals_batch_scoring(spark, sf0001):
    from txnlake.operators.scoring import load_linear_model
    from txnlake.plans import jobs
    from txnlake.streaming.score import score_rows

    streamed = jobs.stream_score(spark, sf0001)
    raw = jobs.topic_backfill(spark, sf0001)
    model = load_linear_model(
        spark.read.parquet(os.path.join(sf0001, "model_catalog.parquet")),
        spark.read.parquet(os.path.join(sf0001, "model_weights.parquet")),
        "fraud_logit",
    )
    cols = ["msg_offset", "transaction_hash", "model_version", "prediction", "score"]
    assert streamed.count() == raw.count()
    assert _rounded(streamed, cols) == _rounded(score_rows(raw, model), cols)


def test_store_check_preview(spark, sf0001):
    from txnlake.plans import jobs

    preview = jobs.store_check(spark, sf0001).collect()
    store = jobs.build_feature_store(spark, sf0001)
    ids = sorted(r.id for r in store.select("id").collect())
    assert [r.id for r in sorted(preview, key=lambda r: r.id)] == ids[:10]
    assert {r.store_rows for r in preview} == {len(ids)}


def test_incremental_features_equal_full_build(spark, sf001):
    """New rows come in three runs; those of the second are partly older than the first's."""
    ws = Workspace(spark)
    proc.process_raw(spark, read_raw(spark, os.path.join(sf001, "raw_txn.parquet")), ws.table("processed"))
    processed = proc.read_processed(spark, ws.table("processed"))
    fs.build_feature_store(spark, processed, ws.table("full"))
    cut = processed.approxQuantile("id", [0.3, 0.7], 0.0)
    old_accounts = F.pmod("user_id", F.lit(3)) == 0
    # The features of a stored row count the rows that were there, so held-back accounts arrive whole.
    runs = [(F.col("id") < cut[0]) & ~old_accounts, F.col("id") < cut[1], F.lit(True)]
    counts = [fs.incremental_features(spark, processed.where(r), ws.table("store"), ws.table("accounts")) for r in [*runs, F.lit(True)]]
    assert sum(counts) == processed.count() and counts[-1] == 0 and min(counts[:3]) > 0
    cols = [c for c in fs.FEATURE_STORE_COLUMNS if c != "processing_ts"]
    assert _rounded_any(fs.read_store(spark, ws.table("store")), cols) == _rounded_any(fs.read_store(spark, ws.table("full")), cols)


def _rounded_any(df, cols):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*cols).collect()), key=repr)


def test_account_history_is_read_from_the_last_whole_run(spark):
    path = Workspace(spark).table("accounts")
    schema = "user_id long, amounts array<double>, label_sum long, label_count long, newest timestamp"
    row = lambda user, run: spark.createDataFrame([(user, [float(run)], 0, run, None)], schema)
    write_accounts(spark, row(1, 3), path, 3)
    write_accounts(spark, row(2, 7), path, 7)
    write_accounts(spark, row(2, 50), path, 50)
    write_accounts(spark, row(3, 60), path, 60)
    read = lambda run: {r.user_id: r.label_count for r in read_accounts(spark, path, run).collect()}
    assert (read(0), read(7), read(50), read(51), read(61)) == ({}, {1: 3}, {1: 3, 2: 7}, {1: 3, 2: 50}, {1: 3, 2: 50, 3: 60})
    assert next_run(spark, path) == 61
