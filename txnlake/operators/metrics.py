"""Service metrics from the scoring request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.schema import LATENCY_BUCKETS


def inference_metrics(requests: DataFrame, bounds: Sequence[float] = LATENCY_BUCKETS) -> DataFrame:
    """Per (model_name, model_version): requests, errors and a cumulative latency histogram.

    Requests logged twice (same id, identical rows) count once.  Every status
    other than ``ok`` is an error, and failed requests still record latency.
    ``latency_le`` holds the counts at or below each bound, then +inf.
    Both aggregations combine map-side, so one busy model costs no more
    shuffle than a quiet one.
    """
    once = requests.select("request_id", "model_name", "model_version", "status", "latency_s").distinct()
    lat = F.col("latency_s")
    buckets = [F.count_if(lat <= F.lit(float(b))) for b in bounds] + [F.count(lat)]
    return once.groupBy("model_name", "model_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != "ok").alias("errors"),
        F.count(lat).alias("latency_count"),
        F.coalesce(F.sum(lat), F.lit(0.0)).alias("latency_sum"),
        F.array(*buckets).cast("array<bigint>").alias("latency_le"),
    )
