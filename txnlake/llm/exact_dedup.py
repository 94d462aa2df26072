"""Exact duplicates, with very frequent texts removed before the shuffle.

A frequent-items sketch (Misra-Gries counters) over the digests of all texts names
every digest that more than a set share of rows hold.  The exact size and winner of
each is worked out with map-side aggregation and broadcast, so that rows of large
groups are settled where they are read.  All other digests are rare by the sketch's
guarantee and go through an ordinary shuffle, where no group can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.workspace import pin

#: A digest held by a larger share of rows is certain to be found by the sketch, which keeps at most 1 / share digests.
FREQUENT_SHARE = 0.001


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent_share: float = FREQUENT_SHARE, row_column: str | None = None) -> DataFrame:
    """Per document row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; null counts as empty.  Of equal texts the row with
    the largest id stays, rows without an id last; of repeated rows with that id, one
    stays.  Other columns are ignored and an empty table gives an empty result.

    ``row_column`` names a column of whole numbers that tells all rows apart.  It is
    returned as ``row``, so that callers can pick rows whose ids repeat.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_column).cast("string"), F.lit("")), 256))
    rows = pin(documents.select(F.col(id_column).cast("bigint").alias("doc_id"), digest.alias("digest"), (F.col(row_column) if row_column else F.monotonically_increasing_id()).alias("row")))

    named = rows.select(F.hex("digest").alias("name"))
    frequent = named.stat.freqItems(["name"], frequent_share).select(F.explode("name_freqItems").alias("name")).select(F.unhex("name").alias("digest"))
    copies = rows.join(F.broadcast(frequent), "digest")
    sizes = copies.groupBy("digest").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    is_last = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    winners = pin(copies.join(F.broadcast(sizes), "digest").where(is_last).groupBy("digest", "group_size", "keep_id").agg(F.max("row").alias("keep_row")))

    settled = rows.join(F.broadcast(winners), "digest").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest", "row")
    alike = Window.partitionBy("digest")
    best_first = alike.orderBy(F.col("doc_id").desc_nulls_last(), F.col("row").desc())
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "anti").select(
        "doc_id",
        F.first("doc_id").over(best_first).alias("keep_id"),
        F.count("*").over(alike).alias("group_size"),
        (F.row_number().over(best_first) == 1).alias("kept"),
        "digest",
        "row",
    )
    return settled.unionByName(others).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), *(["row"] if row_column else []))


def exact_dedup(spark, sf_dir: str) -> DataFrame:
    """Every document's group of identical texts and whether it is the one that stays."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
