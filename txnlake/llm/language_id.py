"""Languages of texts, word by word, by a linear-chain conditional random field.

A word's features are itself, its first and last letters and all its three-byte pieces.
Learned transitions say how likely the language changes from one word to the next, so
code-switched texts are labelled in runs.  The forward-backward algorithm gives every
word's probabilities; a text's language is the one with the most expected words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm import text_hash
from txnlake.llm.counting import labelled_sample

CELLS = 1 << 16
#: Labelled texts that the field is fitted on.
TRAINING_ROWS = 800
#: Words that the recursions go through at once; longer texts are chained block by block.
BLOCK = 64
#: Words of one language in a training sequence before another may follow.
RUN = 16

UNKNOWN = "und"
_LETTER = re.compile(rb"[A-Za-z]")


def _cell(code: np.ndarray, kind: int) -> np.ndarray:
    return (((code.astype(np.uint64) << np.uint64(3)) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)


class Features:
    """Cells of the features of all words in a run of texts: five for each word, and one for each piece inside it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        hashes, self.text, start, end = text_hash.word_hashes(data, offsets)
        low = np.append(_lower(data), [0, 0, 0])
        size = end - start
        first, second = low[start], np.where(size > 1, low[start + 1], 0)
        third = np.where(size > 2, low[start + 2], 0)
        last, before = low[end - 1], np.where(size > 1, low[end - 2], 0)
        earlier = np.where(size > 2, low[end - 3], 0)
        self.whole = np.stack(
            [
                _cell(hashes >> np.uint64(8), 0),
                _cell(first * 256 + second, 1),
                _cell((first * 256 + second) * 256 + third, 2),
                _cell(before * 256 + last, 3),
                _cell((earlier * 256 + before) * 256 + last, 4),
            ]
        ) if len(start) else np.zeros((5, 0), np.int64)
        self.pieces = _cell((low[:-3] * 256 + low[1:-2]) * 256 + low[2:-1], 5)
        self.start, self.end = start, np.maximum(start, end - 2)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Words by labels."""
        total = np.zeros((len(self.pieces) + 1, weights.shape[1]))
        np.cumsum(weights[self.pieces], axis=0, out=total[1:])
        out = total[self.end] - total[self.start]
        for cells in self.whole:
            out += weights[cells]
        return out


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def marginals(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of labels for the words of several texts, by forward-backward.

    ``bounds`` are the texts' limits in ``scores``.  Texts are cut into blocks.  The
    product of a block's steps carries both recursions across it, so all blocks are gone
    through at once and the result is that of one chain over the whole text.
    """
    labels = scores.shape[1]
    step = np.exp(transitions)
    per_text = -(-np.diff(bounds) // BLOCK)
    text_of = np.repeat(np.arange(len(per_text)), per_text)
    first_block = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(len(text_of)) - first_block[text_of]
    start = bounds[text_of] + place * BLOCK
    length = np.minimum(BLOCK, bounds[text_of + 1] - start)
    local = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
    index = np.minimum(start[:, None] + np.arange(BLOCK), len(scores) - 1)
    inside = np.arange(BLOCK) < length[:, None]
    emit = local[index]

    whole = np.broadcast_to(np.eye(labels), (len(start), labels, labels)).copy()
    for t in range(BLOCK):
        moved = (whole.reshape(-1, labels) @ step).reshape(whole.shape) * emit[:, t, None, :]
        moved /= moved.sum((1, 2), keepdims=True)
        whole = np.where(inside[:, t, None, None], moved, whole)

    before = np.full((len(start), labels), 1 / labels)
    after = np.ones((len(start), labels))
    order = np.argsort(place, kind="stable")
    limits = np.searchsorted(place[order], np.arange(int(place.max(initial=0)) + 2))
    for k in range(1, len(limits) - 1):
        now = order[limits[k] : limits[k + 1]]
        before[now] = _normal(np.einsum("ni,nij->nj", before[now - 1], whole[now - 1]))
    for k in range(len(limits) - 3, -1, -1):
        now = order[limits[k] : limits[k + 1]]
        now = now[place[now] + 1 < per_text[text_of[now]]]
        after[now] = _normal(np.einsum("nij,nj->ni", whole[now + 1], after[now + 1]))

    forward = np.empty(emit.shape)
    state = before
    for t in range(BLOCK):
        state = np.where(inside[:, t, None], _normal((state @ step) * emit[:, t]), state)
        forward[:, t] = state
    state = after
    for t in range(BLOCK - 1, -1, -1):
        forward[:, t] *= state
        state = np.where(inside[:, t, None], _normal((state * emit[:, t]) @ step.T), state)
    return _normal(forward[inside])


def fit_field(texts: list[str], labels: np.ndarray, kinds: int, steps: int = 25, rate: float = 0.3, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions by gradient ascent on the likelihood (Adagrad).

    Runs of words from texts of all languages follow each other at random in the training
    sequences, so that changes of language are seen.
    """
    raw = [t.encode() for t in texts]
    found = Features(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64))
    weights, transitions = np.zeros((CELLS, kinds)), np.zeros((kinds, kinds))
    runs = len(found.text) // RUN
    if not runs:
        return weights, transitions
    rng = np.random.default_rng(seed)
    order = (rng.permutation(runs)[:, None] * RUN + np.arange(RUN)).reshape(-1)
    truth = labels[found.text[order]]
    target = np.eye(kinds)[truth]
    bounds = np.append(np.arange(0, len(order), 4 * RUN), len(order))
    linked = np.ones(len(order) - 1, bool)
    linked[bounds[1:-1] - 1] = False
    seen = np.zeros((kinds, kinds))
    np.add.at(seen, (truth[:-1][linked], truth[1:][linked]), 1)
    transitions = np.log(_normal(seen + np.eye(kinds) * len(order) * 0.5 + 1))
    squares = np.full((CELLS, kinds), 1e-6)
    words = found.whole[:, order]
    inner = found.start[order], found.end[order]
    sizes = inner[1] - inner[0]
    at = np.repeat(inner[0] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    pieces, owner = found.pieces[at], np.repeat(np.arange(len(order)), sizes)
    for _ in range(steps):
        error = target - marginals(found.scores(weights)[order], bounds, transitions)
        slope = np.stack([sum((np.bincount(c, error[:, k], CELLS) for c in words), np.bincount(pieces, error[owner, k], CELLS)) for k in range(kinds)], 1) / len(order)
        slope -= 1e-7 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
    return weights, transitions


def _has_letter(text: bytes) -> bool:
    return bool(_LETTER.search(text)) or any(map(str.isalpha, text.decode()))


def identify_languages(documents: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per document row: ``doc_id``, ``lang_pred`` and its ``score``, the expected share of words.

    ``labelled`` holds ``doc_id``, ``text`` and ``lang`` of the documents to learn from, of
    which at most ``training_rows`` are used.  Whole texts are labelled.  Null texts and
    texts without a letter get ``und`` and score 0, and so does everything if there is
    nothing to learn from.  Repeated rows stay, other columns are ignored, and an empty
    table gives an empty result.
    """
    names = sorted(r.lang for r in labelled.where("lang is not null").select("lang").distinct().collect())
    numbered = labelled.select("doc_id", F.array_position(F.array(*map(F.lit, names)) if names else F.array().cast("array<string>"), F.col("lang")).alias("number")).where("number > 0")
    texts, labels = labelled_sample(labelled.where("lang is not null"), numbered, "number", training_rows, most_chars=5000)
    weights, transitions = fit_field(texts, labels.astype(int) - 1, max(1, len(names)))
    weights = weights.astype(np.float32)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_hash.chunks(batch.column(1), 1 << 18):
                n = last - first
                shares = np.zeros((n, weights.shape[1]))
                found = Features(data, offsets)
                if len(found.text):
                    bounds = np.searchsorted(found.text, np.arange(n + 1))
                    total = np.zeros((len(found.text) + 1, weights.shape[1]))
                    np.cumsum(marginals(found.scores(weights), bounds, transitions), axis=0, out=total[1:])
                    shares = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, np.diff(bounds))[:, None]
                raw = data.tobytes()
                known = [bool(names) and _has_letter(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                best = shares.argmax(1)
                score = np.where(known, np.clip(shares[np.arange(n), best], 0, 1), 0.0)
                out = [names[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(out, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(label, "doc_id bigint, lang_pred string, score double")


def language_id(spark, sf_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is held out by a checksum of the id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, docs.select("doc_id", "text", "lang").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
