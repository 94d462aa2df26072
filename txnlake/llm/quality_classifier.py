"""Text quality by a small convolutional network over bytes.

Learned filters, four bytes wide, slide over the whole text.  Their responses are
averaged in overlapping chunks, and the strongest chunk counts for each filter.  One
more channel tells how well a chunk matches itself a few bytes on, which shows repeated
words.  A logistic unit combines all into one probability.  Everything is numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm import text_hash
from txnlake.llm.counting import labelled_sample
from txnlake.llm.logistic import fit_logistic, logistic

WIDTH = 4
FILTERS = 8
#: Chunks are two steps long and start at every step.
STEP = 128
LAGS = range(2, 34)
TRAINING_ROWS = 3000


def _chunks(steps: np.ndarray) -> np.ndarray:
    """Means over two steps each, from means over one."""
    return (steps[1:] + steps[:-1]) / 2 if len(steps) > 1 else steps


def responses(data: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Filter responses averaged in each chunk of one text."""
    padded = np.zeros(-(-max(len(data), 1) // STEP) * STEP + WIDTH - 1, np.uint8)
    padded[: len(data)] = data
    n = len(padded) - WIDTH + 1
    total = np.take(filters[0], padded[:n], axis=0)
    for k in range(1, WIDTH):
        total += np.take(filters[k], padded[k : k + n], axis=0)
    np.maximum(total, 0, out=total)
    return _chunks(total.reshape(-1, STEP, FILTERS).mean(1))


def self_match(data: np.ndarray) -> list[float]:
    """How well chunks match themselves at the best lag: the strongest chunk, and the share of chunks that do."""
    if len(data) < STEP:
        return [0.0, 0.0]
    best = np.zeros(len(data) // STEP)
    for lag in LAGS:
        same = data[lag:] == data[:-lag]
        rows = len(same) // STEP
        np.maximum(best[:rows], same[: rows * STEP].reshape(-1, STEP).mean(1), out=best[:rows])
    return [float(best.max()), float((best > 0.5).mean())]


def fit_filters(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.02, seed: int = 5) -> np.ndarray:
    """Filters by gradient descent (Adam) through the chunk that won the maximum."""
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    out = np.append(rng.normal(0, 0.5, FILTERS), 0.0)
    state = [np.zeros_like(filters), np.zeros_like(filters), np.zeros_like(out), np.zeros_like(out)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), 32):
            slopes = [np.zeros_like(filters), np.zeros_like(out)]
            batch = order[start : start + 32]
            for i in batch:
                data = texts[i]
                chunks = responses(data, filters)
                winner = chunks.argmax(0)
                pooled = chunks[winner, np.arange(FILTERS)]
                error = float(logistic(pooled, out) - labels[i]) / len(batch)
                slopes[1] += error * np.append(pooled, 1.0)
                for f, chunk in enumerate(winner):
                    part = data[chunk * STEP : (chunk + 2) * STEP + WIDTH - 1]
                    n = len(part) - WIDTH + 1
                    if n > 0:
                        active = sum(filters[k, part[k : k + n], f] for k in range(WIDTH)) > 0
                        for k in range(WIDTH):
                            slopes[0][k, :, f] += error * out[f] * np.bincount(part[k : k + n][active], minlength=256) / (2 * STEP)
            step += 1
            for k, (value, slope) in enumerate(zip((filters, out), slopes)):
                mean, square = state[2 * k], state[2 * k + 1]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return filters


def features(data: np.ndarray, filters: np.ndarray) -> list[float]:
    return [*responses(data, filters).max(0).tolist(), *self_match(data)]


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per document row: ``doc_id`` and a quality ``score`` from 0 to 1.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1) of the documents to learn from;
    at most ``training_rows`` of them are used.  Whole texts are scored.  Null counts as
    empty, and empty texts get the score of a text without any signal.  Without usable
    labels every score is 0.5.  Repeated rows stay, other columns are ignored, and an
    empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts, good = labelled_sample(docs, labels, "quality", training_rows, most_chars=8000)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    filters = fit_filters(data, good)
    weights = fit_logistic(np.array([features(d, filters) for d in data]).reshape(-1, FILTERS + 2), good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, offsets = text_hash.texts(batch.column(1))
            found = np.array([features(column[a:b], filters) for a, b in zip(offsets[:-1], offsets[1:])]).reshape(-1, FILTERS + 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logistic(found, weights))], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id bigint, score double")


def text_quality(spark, sf_dir: str) -> DataFrame:
    """Every document's quality; a quarter of the labels is held out by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
