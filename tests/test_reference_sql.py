"""Jobs against DuckDB SQL that states what they return, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tests.helpers import assert_same, rows_of_duck, rows_of_spark
from txnlake.plans import jobs

CASES = [
    (jobs.table_scan, jobs.SCANNED_RAW_SQL),
    (jobs.amount_log1p, jobs.AMOUNT_LOG1P_SQL),
    (jobs.amount_category, jobs.AMOUNT_CATEGORY_SQL),
    (jobs.fill_missing, jobs.FILL_MISSING_SQL),
    (jobs.label_filter, jobs.LABEL_FILTER_SQL),
    (jobs.dedup_by_key, jobs.DEDUP_BY_KEY_SQL),
    (jobs.descriptive_stats, jobs.DESCRIPTIVE_STATS_SQL),
    (jobs.duplicate_count, jobs.DUPLICATE_COUNT_SQL),
    (jobs.missing_cells, jobs.MISSING_CELLS_SQL),
    (jobs.user_rolling_mean, jobs.USER_ROLLING_MEAN_SQL),
    (jobs.user_rolling_count, jobs.USER_ROLLING_COUNT_SQL),
    (jobs.user_fraud_rate, jobs.USER_FRAUD_RATE_SQL),
    (jobs.global_rolling, jobs.GLOBAL_ROLLING_SQL),
    (jobs.global_fraud_rate, jobs.GLOBAL_FRAUD_RATE_SQL),
    (jobs.latest_version, jobs.LATEST_VERSION_SQL),
    (jobs.version_catalog, jobs.VERSION_CATALOG_SQL),
    (jobs.version_metadata, jobs.VERSION_METADATA_SQL),
    (jobs.inference_metrics, jobs.INFERENCE_METRICS_SQL),
    (jobs.quantile_edges, jobs.QUANTILE_EDGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    con = duck(sf001)
    assert_same(rows_of_spark(job(spark, sf001)), rows_of_duck(con, sql))


@pytest.mark.parametrize("job,sql", CASES[:14], ids=[c[0].__name__ for c in CASES[:14]])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    con = duck(odd)
    assert_same(rows_of_spark(job(spark, odd)), rows_of_duck(con, sql))
