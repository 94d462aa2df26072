"""Groups of near-duplicate texts by an exact Jaccard join over word shingles.

The join is a grouped prefix join.  Two sets that are similar enough share some of
their first few elements under any common order, so each set is looked up by that
prefix only.  The order puts rare shingles first, by rough counts over all texts.  Texts
with the same prefix and size are collapsed into one group, pairs of groups are
filtered by size and position, and only then are members expanded and verified.

Rough counts don't tell a passage that some dozens of texts share from rare shingles.
Prefixes are therefore longer than they need to be, their shingles' holders are counted
exactly, and each group leaves out as many of its most common shingles as were added.

Large groups of near copies stay cheap: members are first verified against one pivot
for each shared shingle, which links most of them with as many comparisons as there
are members.  Texts that may still link with another component are looked up once more,
by whole sets under exact counts: first against pivots again, then against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm import text_hash
from txnlake.llm.components import connected_components
from txnlake.llm.counting import total_counts
from txnlake.workspace import pin

BUCKETS = 1 << 18
SKETCH_WORDS = 16
#: Texts are looked up again by a hash of their id into so many cells, so the list of cells to look for is never longer.
ID_CELLS = 1 << 20
#: Prefixes are longer by the number of shingles that a similar set must share, divided by this.
SPARE_PART = 8


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many texts hold the shingles of each hash bucket, over all of ``texts``.

    The table has a fixed size.  Common shingles stand out from the evenly spread
    rest of their bucket at any size of the input, which is all that an order by
    rarity needs.
    """

    def count(column: pa.Array) -> np.ndarray:
        total = np.zeros(BUCKETS, np.int64)
        for _, _, data, offsets in text_hash.chunks(column):
            total += np.bincount(_bucket(text_hash.shingle_sets(data, offsets, width)[0]), minlength=BUCKETS)
        return total

    return total_counts(texts, count, BUCKETS)


def _set_id(values: np.ndarray) -> int:
    """One 64-bit number for a whole set of shingles."""
    powers = text_hash.mix(values * np.uint64(0xD6E8FEB86659FD93))
    return int(text_hash.mix(np.array([powers.sum(dtype=np.uint64) + np.uint64(len(values))], np.uint64)).view(np.int64)[0])


def _sketch(values: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parities of the set's elements over 64 * ``words`` cells: two sets differ in at least as many elements as cells.

    ``words`` is a power of two.  Words that lie a smaller power apart add up, by exclusive
    or, to the sketch of that length.
    """
    cells = np.bincount((values >> np.uint64(32)).astype(np.int64) & (64 * words - 1), minlength=64 * words)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _long_sketch(values: np.ndarray) -> np.ndarray:
    """A sketch with at least a cell for each element; empty for sets that the short sketch is enough for."""
    if len(values) <= 64 * SKETCH_WORDS:
        return np.zeros(0, np.int64)
    return _sketch(values, 1 << (-(-len(values) // 64) - 1).bit_length())


def _differing_cells(x, y):
    """In how many cells two sketches differ, at the length of the shorter one."""
    words = F.least(F.size(x), F.size(y))
    folded = lambda sketch, i: F.aggregate(F.sequence(i, F.size(sketch) - 1, words), F.lit(0).cast("bigint"), lambda total, j: total.bitwiseXOR(F.get(sketch, j)))
    return F.aggregate(F.sequence(F.lit(0), words - 1, F.lit(1)), F.lit(0), lambda total, i: total + F.bit_count(folded(x, i).bitwiseXOR(folded(y, i))))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def prefixes(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document: set size, set id, sketches and the prefix under the rarity order.

    The prefix has some shingles to spare.  Similar sets share at least ``percent`` per cent
    of either one.  Say the prefix of x ends first in the common order.  Then both prefixes
    hold more shared shingles than x has to spare.  For a larger y, the shared part is larger
    by at least what y has to spare beyond x.  So when both leave out as many of their most
    common shingles as they have to spare, the rarest shared one stays in both.
    """
    rank = np.unique(counts, return_inverse=True)[1].astype(np.uint32)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_hash.chunks(batch.column(1)):
                values, bounds = text_hash.shingle_sets(data, offsets, width)
                ranks = rank[_bucket(values)]
                n = np.diff(bounds)
                ids, prefix, sketches, long_sketches = [], [], [], []
                for i in range(last - first):
                    own, r = values[bounds[i] : bounds[i + 1]], ranks[bounds[i] : bounds[i + 1]]
                    shared = -(-percent * int(n[i]) // 100)
                    size = int(n[i]) - shared + 1 + shared // SPARE_PART if n[i] else 0
                    if size < len(own):
                        near = np.flatnonzero(r <= np.partition(r, size - 1)[size - 1])
                        own_first, r = own[near], r[near]
                    else:
                        own_first = own
                    prefix.append(own_first[np.lexsort((own_first, r))[:size]])
                    ids.append(_set_id(own) if n[i] else None)
                    sketches.append(_sketch(own))
                    long_sketches.append(_long_sketch(own))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), _lists(prefix), _lists(sketches), _lists(long_sketches)], ["doc_id", "n", "node", "prefix", "sketch", "long_sketch"])

    return docs.mapInArrow(find, "doc_id bigint, n bigint, node bigint, prefix array<bigint>, sketch array<bigint>, long_sketch array<bigint>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_hash.chunks(batch.column(0)):
                values, bounds = text_hash.shingle_sets(data, offsets, width)
                own = [values[bounds[i] : bounds[i + 1]] for i in range(last - first)]
                own = [x for x in own if len(x)]
                if own:
                    yield pa.RecordBatch.from_arrays([pa.array([_set_id(x) for x in own], pa.int64()), _lists(own)], ["node", "shingles"])

    return docs.mapInArrow(find, "node bigint, shingles array<bigint>")


def _meetings(lists: DataFrame, length, left_out) -> DataFrame:
    """The shingles by which sets find each other: ``token``, ``owner``, its size ``n``, ``pos`` and the ``pivot``.

    ``lists`` has the columns ``owner``, ``n`` and ``shingles``, of which there are ``length``.
    Each owner leaves out its ``left_out`` most common ones, by exact counts over all lists.
    ``pos`` is the number of rarer shingles in its list.  The pivot is the holder with the
    fewest of them.
    """
    holders = Window.partitionBy("token")
    commonest = Window.partitionBy("owner").orderBy(F.desc("holders"), F.desc("token"))
    shared = lists.select("owner", "n", F.explode("shingles").alias("token")).withColumn("holders", F.count("*").over(holders)).where("holders > 1")
    kept = shared.withColumn("place", F.row_number().over(commonest)).where(F.col("place") > left_out).select("token", "owner", "n", (length - F.col("place")).alias("pos"))
    met = kept.withColumn("holders", F.count("*").over(holders)).withColumn("pivot", F.min(F.struct("pos", "owner")).over(holders)["owner"])
    return met.where("holders > 1").drop("holders")


def _with_components(entries: DataFrame, comps: DataFrame) -> DataFrame:
    """Entries with the component ``comp`` of their owner and ``pivot_comp`` of their pivot."""
    return entries.join(comps, "owner").join(comps.select(F.col("owner").alias("pivot"), F.col("comp").alias("pivot_comp")), "pivot")


def _enough(overlap, n, m, percent: int):
    return (100 + percent) * overlap >= percent * (n + m)


def _whole_sets(needed: DataFrame, nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of the nodes in ``needed``, built from their texts again."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(ID_CELLS)).alias("cell")
    cells = nodes.join(needed, "node", "semi").select(cell).distinct()
    texts = docs.select("text", cell).join(F.broadcast(cells), "cell", "semi").select("text")
    return pin(_sets(texts, width).join(needed, "node", "semi").dropDuplicates(["node"]))


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets are similar enough.

    Short sketches rule out most other pairs, and sketches as long as the sets need most
    of the rest.  Whole sets are then built for the nodes that are left, and compared.
    """
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("sketch").alias(f"{name}_sketch"))
    differ = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    most = (F.col("a_n") + F.col("b_n") - differ) / 2
    close = pin(pairs.join(side("a"), "a").join(side("b"), "b").where(_enough(most, F.col("a_n"), F.col("b_n"), percent)).select("a", "b", "a_n", "b_n"))
    longer = nodes.where(F.size("long_sketch") > 0)
    sketched = close.join(longer.select(F.col("node").alias("a"), F.col("long_sketch").alias("x")), "a").join(longer.select(F.col("node").alias("b"), F.col("long_sketch").alias("y")), "b")
    unlike = sketched.where(~_enough((F.col("a_n") + F.col("b_n") - _differing_cells(F.col("x"), F.col("y"))) / 2, F.col("a_n"), F.col("b_n"), percent))
    left = pin(close.join(unlike.select("a", "b"), ["a", "b"], "anti"))
    needed = left.select(F.col("a").alias("node")).unionByName(left.select(F.col("b").alias("node"))).distinct()
    sets = _whole_sets(needed, nodes, docs, width)
    with_sets = left.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    return with_sets.where(_enough(F.size(F.array_intersect("x", "y")), F.col("a_n"), F.col("b_n"), percent)).select("a", "b")


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_components(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document row: ``doc_id``, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``width`` words, A-Z in lower case; a
    shorter text is one shingle.  Texts link when the shared part is at least
    ``percent`` per cent of the union.  ``component_id`` is the smallest id reachable
    by links.  Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows and rows without an id stay separate rows, and other columns are
    ignored.  An empty table gives an empty result.
    """
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    counts = shingle_counts(docs.select("text"), width)
    rows = pin(prefixes(docs, width, percent, counts).withColumn("grp", F.when(F.col("n") > 0, F.xxhash64("prefix", "n"))))

    filled = rows.where("n > 0")
    members = pin(filled.groupBy("grp", "node").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("long_sketch").alias("long_sketch")))
    slim = members.select("grp", "node")
    needed = F.ceil(percent * F.col("n") / 100)
    spare = F.floor(needed / SPARE_PART)
    groups = filled.select(F.col("grp").alias("owner"), "n", F.col("prefix").alias("shingles")).dropDuplicates(["owner"])
    entries = pin(_meetings(groups, F.col("n") - needed + 1 + spare, spare))

    heads = slim.groupBy("grp").agg(F.min("node").alias("head"))
    to_pivot = entries.where("owner <> pivot").select(F.col("owner").alias("grp"), "pivot").distinct().join(heads.withColumnRenamed("grp", "pivot"), "pivot").select("grp", "head")
    first = slim.join(to_pivot.unionByName(heads), "grp").where("node <> head").select(*_ordered("node", "head")).distinct()
    links = pin(_linked(first, members, docs, width, percent))
    found = pin(connected_components(links, most_steps=1))

    placed = pin(slim.join(found, "node", "left").select("grp", "node", F.coalesce("component", "node").alias("comp")))
    single = placed.groupBy(F.col("grp").alias("owner")).agg(F.min("comp").alias("low"), F.max("comp").alias("high")).select("owner", F.when(F.col("low") == F.col("high"), F.col("low")).alias("comp"))
    apart = "not coalesce(comp = pivot_comp, false)"
    unsettled = _with_components(entries, single).where(apart).select("token").distinct()
    open_groups = entries.join(unsettled, "token", "semi").select("owner").unionByName(single.where("comp is null").select("owner")).distinct()
    open_nodes = pin(placed.join(open_groups.withColumnRenamed("owner", "grp"), "grp", "semi").select("node", "comp"))

    # Under exact counts over whole sets, positions rule out nearly all pairs that don't link.
    whole = _whole_sets(open_nodes.select("node"), members, docs, width).select(F.col("node").alias("owner"), F.size("shingles").cast("bigint").alias("n"), "shingles")
    met = pin(_meetings(whole, F.col("n"), needed - 1))
    second = _with_components(met, open_nodes.withColumnRenamed("node", "owner")).where(apart).select(*_ordered("owner", "pivot")).distinct()
    again = pin(_linked(second, members, docs, width, percent))
    joined = connected_components(open_nodes.select(F.col("node").alias("a"), F.col("comp").alias("b")).unionByName(again), most_steps=2)
    comps = open_nodes.join(joined, "node", "left").select(F.col("node").alias("owner"), F.coalesce("component", "comp").alias("comp"))
    known = pin(_with_components(met, comps))
    right = known.select("token", F.col("owner").alias("other"), F.col("n").alias("m"), F.col("pos").alias("other_pos"), F.col("comp").alias("other_comp"))
    rest = known.where(apart).join(right, "token").where(
        (F.col("comp") != F.col("other_comp"))
        & (F.col("other") != F.col("pivot"))
        & _enough(F.least(F.col("n") - F.col("pos"), F.col("m") - F.col("other_pos")), F.col("n"), F.col("m"), percent)
    ).select(*_ordered("owner", "other")).distinct()
    more = _linked(rest, members, docs, width, percent)
    component = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links).unionByName(again).unionByName(more))

    rooted = rows.select("doc_id", "n", "node").join(component, "node", "left").select("doc_id", "n", F.coalesce("component", "node").alias("root"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Every document's shingle count and group of near copies: three-word shingles, 90 per cent alike."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
