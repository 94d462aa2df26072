"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word budget.  Whole budgets' worth of a source are complete epochs
over all its documents.  The fraction that is left is drawn by Efraimidis-Spirakis
sampling: every document gets an exponential key scaled by its quality weight, and
documents are taken in key order until the budget is filled.

The prefix sum over a source's keys is worked out in two levels, so that a source of
any size is spread over all tasks: words are added up for each key range first, and
only the one range in which the budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.workspace import pin

#: Weights by rank of the source name, repeating.
RANK_WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more than this many times.
MOST_EPOCHS = 3
#: Key ranges for each source: one range holds about this part of a source.
KEY_RANGES = 4096

_WORD = r"[^\x20\x09-\x0D]+"
_MARKS = "!*&%$#|<>{}[]^~_=+\\"


def word_count(text: Column) -> Column:
    """Words are runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: lower the more of a text is symbols that prose rarely has."""
    marks = F.length(text) - F.length(F.translate(text, _MARKS, ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * marks / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def source_targets(sources: DataFrame, rank_weights: tuple[float, ...] = RANK_WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Word targets of sources from ``source`` and ``source_size``.

    Sources share all words by weight.  A target stops at ``most_epochs`` times its
    source's size, and the excess is shared again by weight.  That settles at one common
    rate of words for each unit of weight, found by going through the sources in the
    order in which they reach their limits.
    """
    everything = Window.partitionBy(F.lit(1))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in rank_weights]), (rank % len(rank_weights) + 1).cast("int"))
    weighted = sources.select("source", "source_size", weight.alias("weight"), (most_epochs * F.col("source_size")).cast("double").alias("limit"))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limited = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rated = weighted.withColumn("rate", (F.sum("source_size").over(everything) - limited) / open_weight)
    fits = F.when(F.col("rate") <= F.col("limit") / F.col("weight"), F.col("rate"))
    settled = F.first(fits, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.select("source", "source_size", F.least("limit", F.coalesce(settled, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    rank_weights: tuple[float, ...] = RANK_WEIGHTS,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """Per document row: ``doc_id``, ``row``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` says how often the mix holds the document and ``taken`` is that times its
    words.  The draw depends on ids, texts and ``seed`` only, so reruns agree.  A
    document that crosses the end of its source's budget is taken if that brings the
    source nearer to its target.  Null and blank texts have size 0 and take no words;
    null is a source of its own; repeated rows are drawn one by one; an empty table gives
    an empty result.  ``row`` numbers the rows of the input as Spark reads them.
    """
    text = F.col(text_column).cast("string")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column).cast("string"), text), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    key = -F.log(chance) / quality_weight(text)
    rows = pin(
        documents.select(
            F.col(id_column).cast("bigint").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
            F.col(source_column).cast("string").alias("source"),
            word_count(text).alias("size"),
            key.alias("key"),
        ).withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    )
    ranges = pin(rows.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), rank_weights, most_epochs)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budgets = targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    started = ranges.withColumn("words_before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    plan = pin(
        started.join(budgets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
            F.col("of").alias("plan_source"), F.col("range").alias("plan_range"), "source_size", "target", "epochs", "budget", "words_before", (F.col("words_before") + F.col("words")).alias("words_after")
        )
    )
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("range") == F.col("plan_range")))
    whole = F.col("words_after") <= F.col("budget")
    border = ~whole & (F.col("words_before") < F.col("budget"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("words_before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    drawn = placed.where(border).withColumn("drawn", (before + F.col("size") / 2 <= F.col("budget")).cast("int"))
    settled = placed.where(~border).withColumn("drawn", whole.cast("int"))
    copies = (F.col("epochs") + F.col("drawn")).cast("int")
    return settled.unionByName(drawn).select("doc_id", "row", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def source_mixing(spark, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
