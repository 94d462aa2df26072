"""Clusters of vectors around centroids, with distances looked up instead of computed.

Vectors of small integers repeat themselves in parts: two neighbouring dimensions take few
different pairs of values.  So each stored segment of vectors keeps, for each block of
dimensions, a dictionary of its distinct subvectors and one code per vector.  No value is
lost.  In each round the distinct subvectors meet the centroids once; a vector's distance is
then the sum of the partial distances under its codes.  New centroids come from how often
each cluster uses each subvector, so sums are exact too.

A segment has a fixed number of vectors, which bounds its dictionaries whatever the values
are.  Between rounds only the centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.workspace import pin

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: Values become ``floor(SCALE * x)``.
SCALE = 64
#: Dimensions of one subvector.
BLOCK = 2
#: Vectors of one segment at most; codes take two bytes.
SEGMENT = 1 << 14
#: Larger values count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 27

SEGMENT_SCHEMA = "ids binary, known binary, codes binary, starts binary, subvectors binary"


def usable(vectors: DataFrame, dimensions: int, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the vectors with the right length and finite values only."""
    vector = F.col(vector_column).cast("array<double>")
    whole = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector")).where(F.coalesce(whole, F.lit(False)))


def quantised(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _encoded(ids: np.ndarray, known: np.ndarray, values: np.ndarray) -> list[bytes]:
    """One segment: ids, codes by block and the dictionaries one after another."""
    codes, dictionaries = [], []
    for k in range(0, values.shape[1], BLOCK):
        distinct, code = np.unique(values[:, k : k + BLOCK], axis=0, return_inverse=True)
        codes.append(code.astype(np.uint16).reshape(-1))
        dictionaries.append(distinct)
    starts = np.cumsum([0, *map(len, dictionaries)])
    return [ids.tobytes(), known.tobytes(), np.concatenate(codes).tobytes(), starts.tobytes(), b"".join(x.tobytes() for x in dictionaries)]


def segments(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The vectors as dictionary-encoded segments, one row each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def rows() -> pa.RecordBatch:
            parts = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            out = [_encoded(*(x[k : k + SEGMENT] for x in parts)) for k in range(0, len(parts[0]), SEGMENT)]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*out)], ["ids", "known", "codes", "starts", "subvectors"])

        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0)
                held.append((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), quantised(batch.column(1).flatten().to_numpy().reshape(-1, dimensions))))
                if sum(len(x[0]) for x in held) >= SEGMENT:
                    yield rows()
        if held:
            yield rows()

    return vectors.mapInArrow(encode, SEGMENT_SCHEMA)


class _Segment:
    """A decoded segment that assigns its vectors to centroids."""

    def __init__(self, row: dict[str, bytes], dimensions: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.known = np.frombuffer(row["known"], bool)
        self.codes = np.frombuffer(row["codes"], np.uint16).reshape(-1, len(self.ids))
        starts, flat, self.dictionaries = np.frombuffer(row["starts"], np.int64), np.frombuffer(row["subvectors"], np.int64), []
        for block, (first, last) in enumerate(zip(starts[:-1], starts[1:])):
            width = min(BLOCK, dimensions - block * BLOCK)
            self.dictionaries.append(flat[first * BLOCK : first * BLOCK + (last - first) * width].reshape(-1, width))

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each vector, of equals the first, and the squared distance."""
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for block, (code, distinct) in enumerate(zip(self.codes, self.dictionaries)):
            own = centroids[:, block * BLOCK : (block + 1) * BLOCK]
            partial = ((distinct[:, None, :] - own[None]) ** 2).sum(axis=2)
            total += partial[code]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Sums by cluster and dimension: subvectors times how often each cluster uses them."""
        parts = []
        for code, distinct in zip(self.codes, self.dictionaries):
            uses = np.bincount(cluster * len(distinct) + code, minlength=clusters * len(distinct)).reshape(clusters, -1)
            parts.append(uses @ distinct)
        return np.concatenate(parts, axis=1)


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in order of the hash."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.withColumn("order", order).orderBy("order", "vector").limit(clusters).collect()
    return quantised(np.array([r.vector for r in chosen], float))


def next_centroids(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of each cluster's mean; a centroid without vectors stays."""
    clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, dimensions), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                segment = _Segment(row, dimensions)
                cluster, _ = segment.assign(centroids)
                counts += np.bincount(cluster, minlength=clusters)
                sums += segment.sums(cluster, clusters)
        used = np.flatnonzero(counts)
        place = np.repeat(used, dimensions + 1)
        at = np.tile(np.arange(-1, dimensions), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(at, pa.int32()), pa.array(np.column_stack([counts, sums])[used].reshape(-1), pa.int64())], ["cluster", "dimension", "total"])

    totals = stored.mapInArrow(add, "cluster int, dimension int, total bigint").groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = {(r.cluster, r.dimension): int(r.total) for r in totals.collect()}
    return np.array([[found[c, d] // found[c, -1] if (c, -1) in found else int(centroids[c, d]) for d in range(dimensions)] for c in range(clusters)], np.int64)


def assigned(stored: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every stored vector."""
    dimensions = centroids.shape[1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment = _Segment(row, dimensions)
                cluster, distance = segment.assign(centroids)
                yield pa.RecordBatch.from_arrays([pa.array(segment.ids, mask=~segment.known), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return stored.mapInArrow(find, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Distances are squared and Euclidean between vectors of integers ``floor(64 * x)``; ties
    go to the smaller cluster number.  Vectors that are null, of another length, or hold a
    null or non-finite value take no part.  Values beyond two million count as two million.
    Repeated rows count each time, and rows without an id keep a null id.  With fewer
    vectors than clusters every vector starts one.  No vectors give an empty result.
    """
    spark = vectors.sparkSession
    kept = usable(vectors, dimensions, id_column, vector_column)
    centroids = first_centroids(kept, clusters)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    stored = pin(segments(kept, dimensions))
    for _ in range(rounds):
        centroids = next_centroids(stored, centroids)
    result = pin(assigned(stored, centroids))
    inertia = {r.cluster: int(r.total) for r in result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    fits = lambda total: min(total, (1 << 63) - 1)
    about = spark.createDataFrame([(c, fits(total), fits(sum(inertia.values())), digest[c]) for c, total in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return result.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark, sf_dir: str) -> DataFrame:
    """Every embedding's cluster and its distance from the cluster's centroid."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
