"""Counts over a whole column, and samples of labelled rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 16
#: Different terms that a task counts before it passes the counts on.
TERMS_HELD = 500_000


def total_counts(column: DataFrame, count: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``count`` over all batches of a one-column table.

    ``count`` returns ``size`` integers, a multiple of 16.  Every task adds up its own
    rows, then tasks are added up in two steps, so no step reads a table from every task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            total += count(batch.column(0))
        if rows:
            parts = [x.tobytes() for x in total.reshape(BLOCKS, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([int(total.sum()) % 64] * BLOCKS, pa.int32()), pa.array(parts, pa.binary())], ["block", "part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(size // BLOCKS, np.int64)
        for part in table["counts"].to_pylist():
            total += np.frombuffer(part, np.int64)
        return pa.table({"block": table["block"][:1], "part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, part int, counts binary"
    some = column.mapInArrow(read, schema).groupBy("block", "part").applyInArrow(add, schema)
    out = np.zeros((BLOCKS, size // BLOCKS), np.int64)
    for r in some.groupBy("block").applyInArrow(add, schema).collect():
        out[r.block] = np.frombuffer(r.counts, np.int64)
    return out.reshape(-1)


def rows_holding(rows: DataFrame, terms: Callable[..., Iterable[str]]) -> DataFrame:
    """In how many rows each term stands: ``term``, ``kind`` and ``rows``.

    ``rows`` has two columns: a value, whose distinct terms ``terms`` returns, and a whole
    number, the kind of row; kinds are counted apart.  The term null stands in every row.
    Tasks add up their own rows before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for kind, counts in held.items():
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array([kind] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())], ["term", "kind", "rows"])
            held.clear()

        for batch in batches:
            for value, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = held.setdefault(kind, Counter())
                counts.update(terms(value))
                counts[None] += 1
                if len(counts) > TERMS_HELD:
                    yield from counted()
        yield from counted()

    return rows.mapInArrow(count, "term string, kind int, rows bigint").groupBy("term", "kind").agg(F.sum("rows").alias("rows"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, most_chars: int = 20_000) -> tuple[list[str], np.ndarray]:
    """The texts of at most ``rows`` labels, of up to ``most_chars`` characters, chosen by a hash of the id.

    Bounds what a classifier is fitted on; scoring always reads whole texts.  Both tables
    hold ``doc_id``; rows without an id, text or label are left out.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col(label).alias("label")).where("labelled is not null and label is not null").dropDuplicates(["labelled"])
    chosen = known.withColumn("place", F.xxhash64("labelled")).orderBy("place", "labelled").limit(rows)
    texts = documents.select("doc_id", "text").where(F.length("text") <= most_chars)
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("place", "text", "label").collect()
    found.sort(key=lambda r: (r.place, r.text))
    return [r.text for r in found], np.array([r.label for r in found], float)
