"""Files of partitioned tables: few for each value, and large values split by size."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnlake.sources.tables import bulk_write, write_rows


def _files(path):
    return {folder.name: len(list(folder.glob("*.parquet"))) for folder in path.glob("*=*")}


def test_each_hour_gets_one_small_file(spark, tmp_path):
    rows = spark.range(5000).repartition(40).select("id", F.timestamp_seconds(F.col("id") * 3600).alias("created_at"))
    bulk_write(rows, str(tmp_path / "out"))
    assert _files(tmp_path / "out") == {f"hour={h}": 1 for h in range(24)}
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5000


def test_a_large_value_is_split(spark, tmp_path):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "200k")
    try:
        rows = spark.range(200_000).repartition(40).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(100).alias("value"))
        write_rows(rows, str(tmp_path / "out"), partition_by=["value"])
    finally:
        spark.conf.set(name, before)
    files = _files(tmp_path / "out")
    assert files.pop("value=100") > 10
    assert sum(files.values()) <= 3 * len(files) == 21
