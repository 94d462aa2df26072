"""Runnable jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``raw_txn``, ``txn_file_rows``, ``txn_files``, ``txn_messages``, ``score_requests``,
``model_catalog``, ``catalog_changes``, ``model_weights``, one Parquet table
each) and returns its result as a DataFrame.  Jobs that write tables write
them into a fresh :class:`~txnlake.workspace.Workspace` under the session's
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.hashing import transaction_hash as hash_expr
from txnlake.operators import catalog as cat
from txnlake.operators import clean, stats
from txnlake.operators.drift import has_drift as has_drift_op
from txnlake.operators.features import amount_category as category_expr
from txnlake.operators.features import amount_log1p as log1p_expr
from txnlake.operators.features import time_features as time_features_op
from txnlake.operators.history import history_features
from txnlake.operators.metrics import inference_metrics as inference_metrics_op
from txnlake.operators.scoring import load_linear_model
from txnlake.operators.validate import column_report, flag_repeats, message_reason, table_invalid, type_errors, with_message_numbers
from txnlake.operators.validate import label_filter as label_filter_op
from txnlake.plans import feature_store as fs
from txnlake.plans import delivery, ingestion, models, monitoring
from txnlake.plans import processing as proc
from txnlake.plans import scoring as sc
from txnlake.schema import NUMERIC_FEATURES, PAYLOAD, WIRE_PAYLOAD
from txnlake.sources.files import load_files as load_files_op
from txnlake.sources.files import type_file_rows
from txnlake.sources.tables import append
from txnlake.sources.tables import bulk_write as bulk_write_op
from txnlake.sources.tables import read_raw, scan_raw
from txnlake.sources.topic import decode_messages, stream_table
from txnlake.streaming.features import start_stream_features
from txnlake.streaming.ingest import start_ingest
from txnlake.streaming.score import STREAM_LOG_COLUMNS, start_stream_score
from txnlake.workspace import Workspace, pin

FRAUD_MODEL = "fraud_logit"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_raw(spark, _path(d, "raw_txn"))


def _files(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(_path(d, "txn_file_rows"))


def _messages(spark: SparkSession, d: str) -> DataFrame:
    return spark.read.parquet(_path(d, "txn_messages"))


def _processed_table(spark: SparkSession, d: str) -> DataFrame:
    """Run processing into a fresh processed table and read it, as downstream jobs do."""
    ws = Workspace(spark)
    proc.process_raw(spark, _raw(spark, d), ws.table("processed"))
    return proc.read_processed(spark, ws.table("processed"))


def _fraud_model(spark: SparkSession, d: str):
    catalog = spark.read.parquet(_path(d, "model_catalog"))
    weights = spark.read.parquet(_path(d, "model_weights"))
    return load_linear_model(catalog, weights, FRAUD_MODEL)


# ---- cleaning ---------------------------------------------------------------


def trim_strings(spark: SparkSession, d: str) -> DataFrame:
    return clean.trim_strings(_files(spark, d))


def safe_numeric(spark: SparkSession, d: str) -> DataFrame:
    return clean.safe_numeric(_files(spark, d), WIRE_PAYLOAD)


def drop_missing(spark: SparkSession, d: str) -> DataFrame:
    return clean.drop_missing(clean.safe_numeric(_files(spark, d), WIRE_PAYLOAD), WIRE_PAYLOAD)


def fill_missing(spark: SparkSession, d: str) -> DataFrame:
    return clean.fill_missing(_raw(spark, d), NUMERIC_FEATURES)


def dedup_exact(spark: SparkSession, d: str) -> DataFrame:
    return clean.dedup_exact(_files(spark, d))


def dedup_by_key(spark: SparkSession, d: str) -> DataFrame:
    return clean.dedup_by_key(_raw(spark, d), PAYLOAD, "seq")


def clean_table(spark: SparkSession, d: str) -> DataFrame:
    return clean.clean_table(_files(spark, d))


# ---- scalar features --------------------------------------------------------


def time_features(spark: SparkSession, d: str) -> DataFrame:
    out = time_features_op(_files(spark, d), "txn_time", "event_time")
    return out.select("source_file", "line_no", "event_time", "transaction_hour", "day_of_week", "is_weekend")


def amount_log1p(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select("id", "amount", log1p_expr(F.col("amount")).alias("amount_log1p"))


def amount_category(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select("id", "amount", category_expr(F.col("amount")).alias("amount_category"))


def transaction_hash(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)
    return raw.select("id", hash_expr(raw, PAYLOAD).alias("transaction_hash"))


# ---- history ----------------------------------------------------------------


def _raw_history(spark: SparkSession, d: str, account: str | None) -> DataFrame:
    raw = _raw(spark, d).select("id", "seq", "user_id", "created_at", "amount", "is_fraud")
    return history_features(raw, ["created_at", "seq"], account)


def user_rolling_mean(spark: SparkSession, d: str) -> DataFrame:
    return _raw_history(spark, d, "user_id").select("id", "user_id", "rolling_amount_mean")


def user_rolling_count(spark: SparkSession, d: str) -> DataFrame:
    return _raw_history(spark, d, "user_id").select("id", "user_id", "rolling_tx_count")


def user_fraud_rate(spark: SparkSession, d: str) -> DataFrame:
    return _raw_history(spark, d, "user_id").select("id", "user_id", "historical_fraud_rate")


def global_rolling(spark: SparkSession, d: str) -> DataFrame:
    return _raw_history(spark, d, None).select("id", "rolling_amount_mean", "rolling_tx_count")


def global_fraud_rate(spark: SparkSession, d: str) -> DataFrame:
    return _raw_history(spark, d, None).select("id", "historical_fraud_rate")


def engineer_features(spark: SparkSession, d: str) -> DataFrame:
    return fs.engineer_features(_processed_table(spark, d))


# ---- statistics -------------------------------------------------------------


def descriptive_stats(spark: SparkSession, d: str) -> DataFrame:
    return stats.descriptive_stats(_raw(spark, d))


def missing_cells(spark: SparkSession, d: str) -> DataFrame:
    return stats.missing_cells(spark.read.parquet(_path(d, "raw_txn")))


def duplicate_count(spark: SparkSession, d: str) -> DataFrame:
    return stats.duplicate_count(_raw(spark, d), PAYLOAD)


def quality_report(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.quality_report(_raw(spark, d))


def constraint_audit(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    return monitoring.constraint_audit(spark, _raw(spark, d), ws.table("raw_quarantine"))


def inference_metrics(spark: SparkSession, d: str) -> DataFrame:
    return inference_metrics_op(spark.read.parquet(_path(d, "score_requests")))


# ---- drift ------------------------------------------------------------------


def quantile_edges(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.quantile_edges(_processed_table(spark, d))


def approx_quantile_edges(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.quantile_edges(_processed_table(spark, d), exact=False)


def bin_proportions(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.drift_bins(_processed_table(spark, d))


def psi(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.drift_scores(_processed_table(spark, d), ["amount"]).select("psi")


def feature_drift(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.all_column_drift(_processed_table(spark, d))


def drift_report(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.drift_report(_processed_table(spark, d))


def has_drift(spark: SparkSession, d: str) -> DataFrame:
    return has_drift_op(monitoring.drift_scores(_processed_table(spark, d)))


def approx_feature_drift(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.approx_drift(_processed_table(spark, d))


def daily_drift(spark: SparkSession, d: str) -> DataFrame:
    return monitoring.daily_drift(_processed_table(spark, d))


def score_drift(spark: SparkSession, d: str) -> DataFrame:
    scored = sc.batch_score(_processed_table(spark, d), _fraud_model(spark, d))
    return monitoring.score_drift(scored)


# ---- scoring and the catalog ---------------------------------------------------


def batch_score(spark: SparkSession, d: str) -> DataFrame:
    return sc.batch_score(_processed_table(spark, d), _fraud_model(spark, d))


def score_and_log(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    sc.score_and_log(spark, _processed_table(spark, d), _fraud_model(spark, d), ws.table("inference_log"))
    return sc.read_inference_log(spark, ws.table("inference_log"))


def _model_tables(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(_path(d, "model_catalog")), spark.read.parquet(_path(d, "model_weights"))


def train_model(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    processed, catalog = _processed_table(spark, d), _model_tables(spark, d)[0]
    model = models.train_model(spark, processed, catalog, ws.table("trained_weights"), ws.table("model_catalog_snapshot"))
    return models.held_out_scores(processed, model)


def evaluate_models(spark: SparkSession, d: str) -> DataFrame:
    return models.evaluate_models(_processed_table(spark, d), *_model_tables(spark, d))


def retrain_on_drift(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    tables = [ws.table(n) for n in ("trained_weights", "model_catalog_snapshot", "promoted_catalog_snapshot")]
    run = models.retrain_on_drift(spark, _processed_table(spark, d), *_model_tables(spark, d), *tables)
    return spark.createDataFrame([run], "drifted boolean, current_version string, current_auc double, new_auc double, promoted boolean")


def latest_version(spark: SparkSession, d: str) -> DataFrame:
    return cat.latest_versions(spark.read.parquet(_path(d, "model_catalog")))


def version_catalog(spark: SparkSession, d: str) -> DataFrame:
    return cat.version_catalog(spark.read.parquet(_path(d, "model_catalog")))


def version_metadata(spark: SparkSession, d: str) -> DataFrame:
    return cat.version_metadata(spark.read.parquet(_path(d, "model_catalog")))


def catalog_merge(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    merged = cat.catalog_merge(spark.read.parquet(_path(d, "model_catalog")), spark.read.parquet(_path(d, "catalog_changes")))
    merged.write.parquet(ws.table("model_catalog_snapshot"))
    return spark.read.parquet(ws.table("model_catalog_snapshot")).select(*cat.CATALOG_COLUMNS)


# ---- files and topic -------------------------------------------------------


def csv_scan(spark: SparkSession, d: str) -> DataFrame:
    return type_file_rows(_files(spark, d))


def table_scan(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d)


def json_stream_scan(spark: SparkSession, d: str) -> DataFrame:
    return decode_messages(_messages(spark, d)).select("msg_offset", "ingested_at", "malformed", "fields")


def record_validate(spark: SparkSession, d: str) -> DataFrame:
    decoded = with_message_numbers(decode_messages(_messages(spark, d)))
    reason = message_reason(F.col("malformed"), F.col("fields"))
    return decoded.select("msg_offset", reason.isNull().alias("valid"), reason.alias("reason"))


def label_filter(spark: SparkSession, d: str) -> DataFrame:
    return label_filter_op(_raw(spark, d))


def _validated_files(spark: SparkSession, d: str) -> DataFrame:
    text = _files(spark, d)
    # Rows are joined on their number, so it is stored before it is used.
    text = pin(text.withColumns({"_rid": F.monotonically_increasing_id(), "_type_error": type_errors(text)}))
    typed = type_file_rows(text)
    content = [c for c in typed.columns if c not in ("source_file", "line_no", "_rid", "_type_error")]
    flagged = flag_repeats(typed, content, ["source_file", "line_no", "_rid"], "is_repeat")
    return flagged.withColumn("valid", ~table_invalid(flagged, NUMERIC_FEATURES))


def table_validate_split(spark: SparkSession, d: str) -> DataFrame:
    return _validated_files(spark, d).select("source_file", "line_no", "valid", "is_repeat")


def validation_summary(spark: SparkSession, d: str) -> DataFrame:
    files = _files(spark, d)
    unexpected, missing = column_report(files.columns)
    return _validated_files(spark, d).agg(
        F.count_if(~F.col("valid")).alias("invalid_rows"),
        F.count_if("is_repeat").alias("repeats"),
        F.count_if("_type_error").alias("type_errors"),
    ).select(
        "invalid_rows",
        "repeats",
        "type_errors",
        F.array(*[F.lit(c) for c in unexpected]).cast("array<string>").alias("unexpected_columns"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
    )


def load_files(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    loaded = load_files_op(spark.read.parquet(_path(d, "txn_files")))
    append(loaded.refused, ws.table("refused_files"))
    return loaded.rows


def files_to_features(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    files = spark.read.parquet(_path(d, "txn_files"))
    delivery.files_to_features(spark, files, ws.table("refused_files"), ws.table("processed_files"), ws.table("file_features"))
    return spark.read.parquet(ws.table("file_features"))


def file_to_topic(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    files = _files(spark, d)
    ingestion.file_to_topic(spark, files, ws.table("published_messages"))
    extras = [c for c in files.columns if c not in WIRE_PAYLOAD]
    return ingestion.decode_published(spark, ws.table("published_messages"), extras)


def topic_backfill(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    ingestion.topic_backfill(spark, _messages(spark, d), ws.table("raw_from_topic"), ws.table("message_quarantine"))
    return ingestion.read_raw_topic_table(spark, ws.table("raw_from_topic"))


def message_quarantine(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    ingestion.topic_backfill(spark, _messages(spark, d), ws.table("raw_from_topic"), ws.table("message_quarantine"))
    return ingestion.read_quarantine(spark, ws.table("message_quarantine"))


def run_accounting(spark: SparkSession, d: str) -> DataFrame:
    return ingestion.run_accounting(_messages(spark, d))


def _ingest_stream(spark: SparkSession, d: str, ws: Workspace) -> None:
    path = _path(d, "txn_messages")
    schema = spark.read.parquet(path).schema
    query = start_ingest(stream_table(spark, path, schema), ws.table("raw_from_topic"), ws.table("message_quarantine"), ws.checkpoint("ingest"))
    query.awaitTermination()


def stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    _ingest_stream(spark, d, ws)
    return ingestion.read_raw_topic_table(spark, ws.table("raw_from_topic"))


def stream_score(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    _ingest_stream(spark, d, ws)
    raw_stream = stream_table(spark, ws.table("raw_from_topic"), ingestion.raw_topic_schema())
    query = start_stream_score(raw_stream, _fraud_model(spark, d), ws.table("stream_inference_log"), ws.checkpoint("score"))
    query.awaitTermination()
    return spark.read.parquet(ws.table("stream_inference_log")).select(*STREAM_LOG_COLUMNS)


# ---- pipelines --------------------------------------------------------------


def process_raw(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    proc.process_raw(spark, _raw(spark, d), ws.table("processed"))
    return proc.read_processed(spark, ws.table("processed"))


def build_feature_store(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    fs.build_feature_store(spark, _processed_table(spark, d), ws.table("feature_store"))
    return fs.read_store(spark, ws.table("feature_store"))


def store_check(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    fs.build_feature_store(spark, _processed_table(spark, d), ws.table("feature_store"))
    return fs.store_check(spark, ws.table("feature_store"))


def full_etl(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    fs.full_etl(spark, _raw(spark, d), ws.table("feature_store"))
    return fs.read_store(spark, ws.table("feature_store"))


def stream_features(spark: SparkSession, d: str, arrivals: int = 3) -> DataFrame:
    """Processed rows arrive in ``arrivals`` parts in order of ids; the stream stops and resumes in between."""
    ws = Workspace(spark)
    processed = _processed_table(spark, d)
    bounds = processed.approxQuantile("id", [k / arrivals for k in range(1, arrivals)], 0.01)
    part = sum((F.when(F.col("id") > b, 1).otherwise(0) for b in bounds), F.lit(0))
    for k in range(arrivals):
        processed.where(part == k).write.mode("append").parquet(ws.table("arrived"))
        source = stream_table(spark, ws.table("arrived"), proc.processed_schema())
        start_stream_features(source, ws.table("stream_feature_store"), ws.checkpoint("features")).awaitTermination()
    out = spark.read.parquet(ws.table("stream_feature_store"))
    return out.select(*fs.FEATURE_STORE_COLUMNS, "late")


def topic_raw_as_scanned(raw_topic: DataFrame) -> DataFrame:
    """Raw rows landed from the topic in the scanned raw schema: ``seq`` and ``id`` are the offset."""
    staged = raw_topic.select(
        F.col("msg_offset").cast("string").alias("id"),
        F.col("msg_offset").alias("seq"),
        *[F.col(c) for c in ["time", *[f"v{i}" for i in range(1, 29)], "amount", "is_fraud", "user_id", "created_at"]],
    )
    return scan_raw(staged)


def messages_to_features(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    ingestion.topic_backfill(
        spark, _messages(spark, d), ws.table("raw_from_topic"), ws.table("message_quarantine"), F.col("ingested_at")
    )
    raw = topic_raw_as_scanned(ingestion.read_raw_topic_table(spark, ws.table("raw_from_topic")))
    proc.process_raw(spark, raw, ws.table("processed"))
    fs.build_feature_store(spark, proc.read_processed(spark, ws.table("processed")), ws.table("feature_store"))
    return fs.read_store(spark, ws.table("feature_store"))


def bulk_write(spark: SparkSession, d: str) -> DataFrame:
    ws = Workspace(spark)
    bulk_write_op(_raw(spark, d), ws.table("raw_by_hour"), "append")
    return spark.read.parquet(ws.table("raw_by_hour"))


# ---- reference SQL -------------------------------------------------------
# DuckDB SQL over the source tables (registered as views under their names)
# that states what some jobs return; tests compare the jobs with it.

_V = [f"v{i}" for i in range(1, 29)]


def _is_nan_sql(c: str) -> str:
    # DuckDB's isnan misses NaNs with the sign bit set; their text form still reads 'nan'.
    return f"(isnan({c}) or lower({c}::varchar) like '%nan%')"


_NAN_TO_NULL = ", ".join(f"case when {_is_nan_sql(c)} then null else {c} end as {c}" for c in ["time", *_V])
_PAYLOAD_SQL = ", ".join(["time", *_V, "amount", "is_fraud"])

SCANNED_RAW_SQL = f"""
select id, seq, {_NAN_TO_NULL}, amount::double as amount, is_fraud::smallint as is_fraud,
       user_id, created_at
from raw_txn
"""

AMOUNT_LOG1P_SQL = f"""
select id, amount, case when amount > -1 then ln(1 + amount) end as amount_log1p
from ({SCANNED_RAW_SQL})
"""

AMOUNT_CATEGORY_SQL = f"""
select id, amount,
       case when amount is null then 'Unknown' when amount < 10 then 'Low'
            when amount < 100 then 'Medium' else 'High' end as amount_category
from ({SCANNED_RAW_SQL})
"""

FILL_MISSING_SQL = f"""
select id, seq, {", ".join(f"coalesce({c}, 0.0) as {c}" for c in ["time", *_V, "amount"])},
       is_fraud, user_id, created_at
from ({SCANNED_RAW_SQL})
"""

LABEL_FILTER_SQL = f"select * from ({SCANNED_RAW_SQL}) where is_fraud in (0, 1)"

DEDUP_BY_KEY_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by {_PAYLOAD_SQL} order by seq, id) as rn
  from ({SCANNED_RAW_SQL})
) where rn = 1
"""

DESCRIPTIVE_STATS_SQL = f"""
select count(*) as rows, coalesce(sum(is_fraud), 0)::bigint as fraud_count,
       case when count(*) > 0 then 100.0 * coalesce(sum(is_fraud), 0) / count(*) else 0.0 end as fraud_pct,
       avg(amount) as amount_mean, max(amount) as amount_max, min(amount) as amount_min,
       stddev_samp(amount) as amount_std
from ({SCANNED_RAW_SQL})
"""

DUPLICATE_COUNT_SQL = f"""
select coalesce(sum(n - 1), 0)::bigint as duplicates
from (select count(*) as n from ({SCANNED_RAW_SQL}) group by {_PAYLOAD_SQL})
"""

_RAW_COLUMNS = ["id", "seq", "time", *_V, "amount", "is_fraud", "user_id", "created_at"]
MISSING_CELLS_SQL = "select (" + " + ".join(
    f"count(*) filter (where {c} is null{' or ' + _is_nan_sql(c) if c in ['time', *_V] else ''})" for c in _RAW_COLUMNS
) + ")::bigint as missing_cells from raw_txn"

USER_HISTORY_SQL = f"""
select id, user_id,
  case when user_id is not null then avg(amount) over (w rows between 5 preceding and 1 preceding) end as rolling_amount_mean,
  case when user_id is not null then count(amount) over (w rows between 5 preceding and 1 preceding) else 0 end::int as rolling_tx_count,
  case when user_id is not null then avg(is_fraud) over (w rows between unbounded preceding and 1 preceding) end as historical_fraud_rate
from ({SCANNED_RAW_SQL})
window w as (partition by user_id order by created_at, seq)
"""

GLOBAL_HISTORY_SQL = f"""
select id,
  avg(amount) over (w rows between 5 preceding and 1 preceding) as rolling_amount_mean,
  count(amount) over (w rows between 5 preceding and 1 preceding)::int as rolling_tx_count,
  avg(is_fraud) over (w rows between unbounded preceding and 1 preceding) as historical_fraud_rate
from ({SCANNED_RAW_SQL})
window w as (order by created_at, seq)
"""

USER_ROLLING_MEAN_SQL = f"select id, user_id, rolling_amount_mean from ({USER_HISTORY_SQL})"
USER_ROLLING_COUNT_SQL = f"select id, user_id, rolling_tx_count from ({USER_HISTORY_SQL})"
USER_FRAUD_RATE_SQL = f"select id, user_id, historical_fraud_rate from ({USER_HISTORY_SQL})"
GLOBAL_ROLLING_SQL = f"select id, rolling_amount_mean, rolling_tx_count from ({GLOBAL_HISTORY_SQL})"
GLOBAL_FRAUD_RATE_SQL = f"select id, historical_fraud_rate from ({GLOBAL_HISTORY_SQL})"

LATEST_VERSION_SQL = """
select model_name, max(version) as latest_version, arg_max(model_path, version) as model_path
from model_catalog group by model_name
"""

VERSION_CATALOG_SQL = """
select model_name, version, position, model_path, metadata, deployed from (
  select *, (row_number() over (partition by model_name order by version))::int as position from model_catalog
) where metadata is not null
"""

VERSION_METADATA_SQL = f"""
select l.model_name, l.latest_version as version, c.metadata, c.metadata is not null as found
from ({LATEST_VERSION_SQL}) l left join model_catalog c
  on c.model_name = l.model_name and c.version = l.latest_version
"""

_LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]
INFERENCE_METRICS_SQL = f"""
select model_name, model_version, count(*) as requests,
       count(*) filter (where status <> 'ok') as errors,
       count(latency_s) as latency_count, coalesce(sum(latency_s), 0.0) as latency_sum,
       [{", ".join(f"count(*) filter (where latency_s <= {b})" for b in _LATENCY_BOUNDS)}, count(latency_s)] as latency_le
from (select distinct request_id, model_name, model_version, status, latency_s from score_requests)
group by model_name, model_version
"""

PROCESSED_ROWS_SQL = f"""
select seq as id, {", ".join(["time", *_V, "amount"])}, is_fraud, user_id, created_at from (
  select *, row_number() over (partition by {_PAYLOAD_SQL} order by seq, id) as rn from ({SCANNED_RAW_SQL})
) where rn = 1 and {" and ".join(f"{c} is not null" for c in ["time", *_V, "amount"])}
  and is_fraud in (0, 1) and time >= 0 and amount >= 0
"""

ENGINEER_HISTORY_SQL = f"""
select id, user_id, created_at, amount, is_fraud,
  case when user_id is not null then avg(amount) over (w rows between 5 preceding and 1 preceding) end as rolling_amount_mean,
  case when user_id is not null then count(amount) over (w rows between 5 preceding and 1 preceding) else 0 end::int as rolling_tx_count,
  case when user_id is not null then avg(is_fraud) over (w rows between unbounded preceding and 1 preceding) end as historical_fraud_rate
from ({PROCESSED_ROWS_SQL})
window w as (partition by user_id order by created_at, id)
"""

QUANTILE_EDGES_SQL = f"""
with p as ({PROCESSED_ROWS_SQL}),
long as (
  select feature, value from (unpivot (select {", ".join(f"{c}::double as {c}" for c in ["amount", "is_fraud", *_V])}
                                       from p where time < 1296000)
                              on {", ".join(["amount", "is_fraud", *_V])} into name feature value value)
  where value is not null and isfinite(value)
)
select feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) as edges
from long group by feature
"""
