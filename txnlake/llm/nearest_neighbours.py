"""Approximate nearest neighbours by an inverted multi-index.

The two halves of every vector are quantised separately, so a few centroids make many
cells.  A query goes through pairs of centroids in order of their summed distance, kept
in a heap, until the cells that it has met hold enough vectors.  Those are compared with
the query exactly.  How many are enough is measured: on the vectors that the centroids
were fitted on, it is the share that holds the wanted part of the true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.workspace import pin

#: Different vectors that the centroids are fitted on.
TRAINING_ROWS = 20_000
#: Mean number of vectors in a cell; the number of centroids follows from it.
CELL_ROWS = 3
MOST_CENTROIDS = 1024
#: Part of the true nearest neighbours to find.
RECALL = 0.96
#: Vectors near one left centroid that are compared at once.
PART_ROWS = 2000
#: Queries that meet such a part in one group, on average at most, and those compared in one matrix.
BLOCK_QUERIES = 10_000
SLICE_QUERIES = 500


def fit_centroids(points: np.ndarray, k: int, steps: int = 12, seed: int = 11) -> np.ndarray:
    """k-means; a centroid without points stays where it is."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(steps):
        nearest = distances(points, centroids).argmin(1)
        count = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, points)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
    return centroids


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def share_to_visit(points: np.ndarray, left: np.ndarray, right: np.ndarray, neighbours: int, recall: float, queries: int = 200) -> float:
    """The share of all vectors that queries have to meet to find ``recall`` of their neighbours."""
    half, k = left.shape[1], len(left)
    cell = distances(points[:, :half], left).argmin(1) * k + distances(points[:, half:], right).argmin(1)
    sizes = np.bincount(cell, minlength=k * k)
    shares = []
    for i in np.linspace(0, len(points) - 1, min(queries, len(points))).astype(int):
        near = points @ points[i]
        near[i] = -2
        far = (distances(points[i : i + 1, :half], left)[0][:, None] + distances(points[i : i + 1, half:], right)[0]).reshape(-1)
        order = np.argsort(far)
        met = np.empty(k * k)
        met[order] = np.cumsum(sizes[order])
        shares += (met[cell[np.argsort(-near)[:neighbours]]] / len(points)).tolist()
    return float(np.quantile(shares, recall))


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> Iterator[tuple[int, int]]:
    """Cells that hold vectors, by summed distance, until they hold ``enough``.

    ``left`` and ``right`` are the distances of a query's halves to the centroids.
    """
    a, b = np.argsort(left), np.argsort(right)
    heap, seen, met = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}, 0
    while heap and met < enough:
        _, i, j = heapq.heappop(heap)
        size = int(sizes[a[i], b[j]])
        if size:
            met += size
            yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (left[a[x]] + right[b[y]], x, y))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def closest_met(queries: pa.Table, stored: pa.Table, centroids: int, most: int) -> pa.Table:
    """Per query the ``most`` nearest of the stored vectors in the cells that it visits.

    Queries are taken in slices, so the matrix of scores stays small for any number of them.
    """
    y, heads, column = _matrix(stored["vector"]), stored["head"].to_numpy(), stored["cell"].to_numpy() % centroids
    length, groups = (y**2).sum(1), stored["group"].to_numpy()
    out = []
    for first in range(0, len(queries), SLICE_QUERIES):
        part = queries.slice(first, SLICE_QUERIES)
        x = _matrix(part["vector"])
        score = (x @ y.T) / np.sqrt((x**2).sum(1)[:, None] * length[None])
        query, best = [], []
        for i, cells in enumerate(part["cells"].to_pylist()):
            met = np.flatnonzero(np.isin(column, cells))
            best.append(met[np.lexsort((heads[met], -score[i, met]))[:most]])
            query.append(np.full(len(best[-1]), i))
        rows, found = np.concatenate(query), np.concatenate(best)
        out.append(pa.table({"query": part["query"].to_numpy()[rows], "group": groups[found], "head": heads[found], "score": score[rows, found]}))
    return pa.concat_tables(out)


def nearest_neighbours(vectors: DataFrame, is_query, neighbours: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", recall: float = RECALL) -> DataFrame:
    """Per query and rank: ``query_id``, ``rank``, ``vec_id`` and the cosine ``score``.

    ``is_query`` is a condition on the id column.  Every other row is a candidate; equal
    scores go to the smaller id.  Rows without an id and vectors that are null, empty, zero
    or hold null or non-finite numbers take no part.  Equal vectors are compared once: of
    each group only the smallest ids can be among the nearest.  Repeated rows count once.
    Other columns are ignored; an empty table gives an empty result.
    """
    value = F.col("vector")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & sound)
    keyed = pin(rows.withColumn("group", F.xxhash64("vector")))
    in_group = Window.partitionBy("group").orderBy("id")
    members = pin(keyed.select("group", "id").distinct().withColumn("place", F.row_number().over(in_group)).where(F.col("place") <= neighbours + 1).select("group", "id"))
    heads = members.groupBy("group").agg(F.min("id").alias("head"))
    distinct = pin(keyed.join(heads, "group").where("id = head").dropDuplicates(["group"]).select("group", "head", "vector"))

    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("group"), "group").limit(TRAINING_ROWS).select("vector").toArrow()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    points = _unit(_matrix(sample["vector"]))
    half = points.shape[1] // 2
    k = min(MOST_CENTROIDS, len(points), max(1, math.isqrt(total // CELL_ROWS)))
    left, right = fit_centroids(points[:, :half], k), fit_centroids(points[:, half:], k)
    enough = neighbours + 1 + math.ceil(total * share_to_visit(points, left, right, neighbours, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column("vector")))
                cell = distances(unit[:, :half], left).argmin(1) * k + distances(unit[:, half:], right).argmin(1)
                yield batch.append_column("cell", pa.array(cell, pa.int64()))

    index = pin(distinct.mapInArrow(place, "`group` bigint, head bigint, vector array<double>, cell bigint"))
    sizes = np.zeros(k * k, np.int64)
    for r in index.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    parts = np.maximum(1, -(-sizes.reshape(k, k).sum(1) // PART_ROWS))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sizes.reshape(k, k)
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column("vector")))
            a, b = distances(unit[:, :half], left), distances(unit[:, half:], right)
            row, shelf, part, cells = [], [], [], []
            for i in range(len(unit)):
                met: dict[int, list[int]] = {}
                for x, y in nearest_cells(a[i], b[i], table, enough):
                    met.setdefault(x, []).append(y)
                for x, ys in met.items():
                    for p in range(parts[x]):
                        row.append(i)
                        shelf.append(x)
                        part.append(p)
                        cells.append(ys)
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([taken.column("group"), taken.column("vector"), pa.array(shelf, pa.int64()), pa.array(part, pa.int64()), pa.array(cells, pa.list_(pa.int32()))], ["query", "vector", "shelf", "part", "cells"])

    def compare(queries: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(queries) or not len(stored):
            return pa.table({n: pa.array([], t) for n, t in (("query", pa.int64()), ("group", pa.int64()), ("head", pa.int64()), ("score", pa.float64()))})
        return closest_met(queries, stored, k, neighbours + 1)

    asked = keyed.where(is_query(F.col("id"))).select("group", F.col("id").alias("query_id")).distinct()
    asked_groups = asked.select("group").distinct()
    blocks = max(1, -(-asked_groups.count() // BLOCK_QUERIES))
    wanted = distinct.join(asked_groups, "group", "semi").select("group", "vector").repartition("group")
    visits = wanted.mapInArrow(visit, "query bigint, vector array<double>, shelf bigint, part bigint, cells array<int>").withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks).cast("bigint")))
    share = F.element_at(F.array(*[F.lit(int(p)) for p in parts]), (F.col("shelf") + 1).cast("int"))
    stored = index.withColumn("shelf", F.floor(F.col("cell") / k)).withColumn("part", F.pmod(F.xxhash64("group"), share.cast("bigint")))
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    met = visits.groupBy("shelf", "part", "block").cogroup(stored.groupBy("shelf", "part", "block")).applyInArrow(compare, "query bigint, `group` bigint, head bigint, score double")
    closest = Window.partitionBy("query").orderBy(F.col("score").desc(), "head")
    groups = met.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= neighbours + 1).select("query", "group", "score")
    pairs = groups.join(members, "group").join(asked.withColumnRenamed("group", "query"), "query").where("id <> query_id")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return pairs.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_search(spark, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), lambda vec_id: vec_id % 50 == 0)
