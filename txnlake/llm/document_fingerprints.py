"""Fingerprints of documents from the words that follow very common words.

Common words such as articles and prepositions occur throughout running text, but hardly in
menus, lists and other noise.  Each one is an anchor: the next content words, common ones
skipped, form a signature, and a document's fingerprint is the set of its signatures.  An
edit changes only the signatures beside it.

Fingerprints are compared by Jaccard likeness.  Two sets can't be more alike than the
smaller is in size to the larger, so sets fall into partitions by length, and sets that are
not in the same or neighbouring partitions are never compared in full.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: So many of the most frequent short words are anchors.
ANCHORS = 16
#: Words of the kind that anchors are have so many letters at most.
ANCHOR_LETTERS = 4
#: Likeness under this counts as none.
LEAST_LIKENESS = 0.05
#: Documents are cut into so many ranges of ids for each shuffle partition.
RANGES = 4

MARK = "\u0001"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it: as the element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def plain_words(text: Column) -> Column:
    """Lower-case words with single spaces between them; the text itself if it has no letter or digit."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return _once(plain, lambda found: F.when(found == "", text).otherwise(found))


def common_words(documents: DataFrame, count: int = ANCHORS, letters: int = ANCHOR_LETTERS) -> list[str]:
    """The ``count`` most frequent words of up to ``letters`` letters over all whole texts, of equals the first by code point."""
    words = documents.select(F.explode(F.split(plain_words(F.col("text")), " ")).alias("word"))
    short = words.where((F.length("word") <= letters) & F.col("word").rlike(r"^\p{L}+$"))
    return [r.word for r in short.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count).collect()]


def signatures(text: Column, anchors: Sequence[str]) -> Column:
    """The sorted set of signatures: a hash of the next two content words after each anchor.

    The start of a text is an anchor too, so every text with a word has a signature.
    """
    spaced = F.concat(F.lit(" "), plain_words(text), F.lit(" "))
    marked = F.regexp_replace(spaced, f"(?<= )(?:{'|'.join(anchors)}) ", MARK) if anchors else spaced
    bare = lambda word: F.ltrim(word, F.lit(MARK))

    def chains(words: Column) -> Column:
        chain = lambda word, i: F.when(((i == 0) | word.startswith(MARK)) & (bare(word) != ""), F.hash(bare(word), bare(F.get(words, i + 1))))
        return F.array_compact(F.transform(words, chain))

    return F.array_sort(F.array_distinct(_once(F.split(F.trim(marked), " "), chains)))


def fingerprint_text(found: Column) -> Column:
    """A set of signatures as text, eight hexadecimal digits each."""
    digits = F.transform(found, lambda x: F.lpad(F.lower(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0"))
    return F.array_join(digits, "")


def _length_partition(found: Column) -> Column:
    return F.floor(F.log(F.size(found)) / F.lit(-math.log(LEAST_LIKENESS)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two sets of signatures, 0 to 1; equal sets, empty ones too, are 1 alike."""
    far = F.abs(_length_partition(a) - _length_partition(b)) > 1
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).when((F.size(a) == 0) | (F.size(b) == 0) | far | (bound < LEAST_LIKENESS), 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def _in_ranges(documents: DataFrame) -> DataFrame:
    """Documents with ``block``, a range of descending ids, and ``guest``.

    The first documents of each range also visit the range before it, and those of the first
    range the last one, as guests.  So each document finds the next one in its own range.
    """
    spark = documents.sparkSession
    count = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = documents.select("doc_id").repartitionByRange(count, F.desc_nulls_last("doc_id")).groupBy(F.spark_partition_id()).agg(F.max("doc_id").alias("top"))
    tops = sorted((r.top for r in ranges.collect() if r.top is not None), reverse=True) or [None]
    top = F.array(*[F.lit(t).cast("bigint") for t in tops])
    # Binary search for the last range whose top is not below the id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(tops).bit_length()))])
    found = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(F.get(top, at + step) >= F.col("doc_id"), at + step).otherwise(at))
    block = F.when(F.col("doc_id").isNull(), len(tops) - 1).otherwise(found)
    place = lambda at, guest: F.struct(at.alias("block"), F.lit(guest).alias("guest"))
    placed = documents.withColumn("at", block)
    first = F.col("doc_id").eqNullSafe(F.get(top, F.col("at")))
    places = F.when(first, F.array(place(F.col("at"), False), place(F.pmod(F.col("at") - 1, F.lit(len(tops))), True))).otherwise(F.array(place(F.col("at"), False)))
    return placed.withColumn("place", F.explode(places)).select("doc_id", "text", "place.block", "place.guest")


def document_fingerprints(documents: DataFrame, anchors: Sequence[str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint, and how much of it is left after half of the text was replaced.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  The edited text has its last half replaced by the
    beginning of the next document by descending id; the first follows the last.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and to the next document.

    ``anchors`` are the most frequent short words of these documents unless given; give them
    to compare with fingerprints of other documents.  Null texts count as empty.  Rows that
    share an id follow each other in order of their texts, rows without an id come last.
    Other columns are ignored.  An empty table gives an empty result.
    """
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    anchors = common_words(docs) if anchors is None else anchors
    block = Window.partitionBy("block")
    in_order = block.orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    paired = _in_ranges(docs).select("*", F.lead("text").over(in_order).alias("next"), F.row_number().over(in_order).alias("row"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next", F.lit("")), F.lit(1), half))
    signed = paired.select("doc_id", "block", "guest", "row", n.cast("bigint").alias("n_chars"), "text", edited.alias("edited")).select(
        "doc_id", "block", "guest", "row", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), signatures(F.col("text"), anchors).alias("own"), signatures(F.col("edited"), anchors).alias("other")
    )
    compared = signed.withColumn("following", F.lead("own").over(block.orderBy("row"))).where("not guest")
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def fingerprints(spark, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with those of its edited text and of the next document."""
    return document_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
