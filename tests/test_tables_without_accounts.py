"""Feature stores over tables without account ids or load times, against DuckDB windows."""

from __future__ import annotations

from tests.conftest import duck
from tests.helpers import assert_same, rows_of_duck, rows_of_spark
from txnlake.plans import feature_store as fs
from txnlake.plans import jobs
from txnlake.plans import processing as proc
from txnlake.schema import PAYLOAD
from txnlake.sources.tables import read_raw

HISTORY = """avg(amount) over (w rows between 5 preceding and 1 preceding), (count(*) over (w rows between 5 preceding and 1 preceding))::int,
             avg(is_fraud) over (w rows between unbounded preceding and 1 preceding)"""
TABLE_WIDE_FEATURES_SQL = f"select id, amount, {HISTORY} from ({jobs.PROCESSED_ROWS_SQL}) window w as (order by created_at, id)"
UNTIMED_ETL_SQL = f"""
with filled as (select seq, is_fraud, {", ".join(f"coalesce({c}, 0) as {c}" for c in PAYLOAD[:-1])} from ({jobs.DEDUP_BY_KEY_SQL}) where is_fraud in (0, 1)),
     features as (select seq, amount, {HISTORY}, row_number() over (partition by {", ".join(PAYLOAD)} order by seq) as copy from filled window w as (order by seq))
select * exclude (copy) from features where copy = 1
"""
COLUMNS = ["id", "amount", "rolling_amount_mean", "rolling_tx_count", "historical_fraud_rate"]


def test_table_wide_features(spark, sf001, tmp_path):
    raw = read_raw(spark, f"{sf001}/raw_txn.parquet")
    proc.process_raw(spark, raw, str(tmp_path / "processed"))
    processed = proc.read_processed(spark, str(tmp_path / "processed")).drop("user_id")
    for _ in range(2):
        fs.build_feature_store(spark, processed, str(tmp_path / "store"))
    store = fs.read_store(spark, str(tmp_path / "store"))
    assert_same(rows_of_spark(store.select(*COLUMNS)), rows_of_duck(duck(sf001), TABLE_WIDE_FEATURES_SQL))


def test_raw_table_without_time_and_accounts(spark, sf001, tmp_path):
    raw = read_raw(spark, f"{sf001}/raw_txn.parquet").select("seq", *PAYLOAD)
    runs = [fs.full_etl(spark, raw, str(tmp_path / "store")) for _ in range(2)]
    assert runs[0].written > 0 == runs[1].written
    store = fs.read_store(spark, str(tmp_path / "store"))
    assert_same(rows_of_spark(store.select(*COLUMNS)), rows_of_duck(duck(sf001), UNTIMED_ETL_SQL))
    assert store.where("transaction_hour is not null or day_of_week is not null or is_weekend").isEmpty()
