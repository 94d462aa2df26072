"""Groups of spelling variants: rare words one edit away from a much more frequent one.

Comparing all words with each other is out of the question, and so is looking up every
possible edit of every word: an alphabet of 90 letters gives thousands of them.  So the
letters are first hashed to a few symbols.  One edit of a word is at most one edit of its
reduced word, and a reduced word has few possible edits.  Each reduced word generates its
one-edit neighbourhood, the neighbourhoods are joined with the reduced vocabulary, and the
words behind each pair that meets are then compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.workspace import pin

#: Letters are hashed to so many symbols.  More symbols mean more neighbours, but fewer words that meet by chance.
SYMBOLS = 8
#: A variant is a word with a near word at least so many times as frequent.
TIMES_AS_FREQUENT = 10
LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
#: One of so many pairs of document and word loses a letter, as typing errors would.
ERROR_EVERY = 31
#: A task hands on its counts when it holds so many words.
WORDS_IN_TASK = 500_000
#: Neighbours are generated for so many symbols at a time.
SYMBOLS_AT_ONCE = 1 << 17

# Latin-1 bytes: A-Z become a-z, other letters (from 0xC0 on) stay, the rest separates words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

# Neighbours are found by a polynomial in an odd number, modulo 2**64; its inverse moves symbols one place down.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _with_error(word: bytes, start: int, every: int) -> bytes:
    """The word, or the word without one letter, decided by a checksum of document and word."""
    h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    if h % every:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least: int = LEAST_OCCURRENCES, error_every: int = ERROR_EVERY) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all whole texts (columns ``doc_id``, ``text``)."""
    long_words = re.compile(rb"[^ ]{%d,}" % least_letters)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                if not text.is_valid:
                    continue
                start = zlib.crc32(b"%d:" % i.as_py() if i.is_valid else b":")
                folded = text.as_py().encode("latin-1", "replace").translate(FOLD)
                for word, n in Counter(long_words.findall(folded)).items():
                    word = _with_error(word, start, error_every)
                    if len(word) >= least_letters:
                        counts[word] += n
                if len(counts) > WORDS_IN_TASK:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length and their symbols, 1 to ``SYMBOLS``, one row a word."""
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in coded])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, SYMBOLS_AT_ONCE // int(length))
        for k in range(0, len(places), step):
            own = places[k : k + step]
            letters = np.frombuffer(b"".join(coded[i] for i in own), np.uint8).reshape(len(own), length)
            yield own, letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    out = np.full(length, BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _codes(symbols: np.ndarray) -> np.ndarray:
    return (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def _neighbours(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and codes: the word itself, every deletion, every replacement by a higher symbol.

    Insertions and replacements by lower symbols are the same pairs seen from the other word.
    """
    m, length = symbols.shape
    powers = _powers(length)
    terms = symbols * powers
    through = np.cumsum(terms, axis=1, dtype=np.uint64)
    code = through[:, -1]
    deleted = (through - terms) + (code[:, None] - through) * np.uint64(INVERSE)
    # Deleting any symbol of a run gives the same word; the last one stands for the run.
    last = np.ones((m, length), bool)
    last[:, :-1] = symbols[:, 1:] != symbols[:, :-1]
    rows, codes = [np.arange(m), np.nonzero(last)[0]], [code, deleted[last]]
    for up in range(1, SYMBOLS):
        possible = symbols + np.uint64(up) <= SYMBOLS
        rows.append(np.nonzero(possible)[0])
        codes.append((code[:, None] + np.uint64(up) * powers)[possible])
    return np.concatenate(rows), np.concatenate(codes)


def with_codes(words: DataFrame) -> DataFrame:
    """Adds ``code``, the number of each word's reduced word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(batch.num_rows, np.uint64)
            for places, symbols in _by_length(batch.column(0)):
                codes[places] = _codes(symbols)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], ["word", "n", "code"])

    return words.select("word", "n").mapInArrow(find, "word string, n bigint, code bigint")


def neighbourhoods(reduced: DataFrame) -> DataFrame:
    """``code`` and ``near`` for each reduced word, of which ``word`` is one original."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, symbols in _by_length(batch.column(0)):
                rows, near = _neighbours(symbols)
                yield pa.RecordBatch.from_arrays([pa.array(_codes(symbols)[rows].view(np.int64)), pa.array(near.view(np.int64))], ["code", "near"])

    return reduced.select("word").mapInArrow(find, "code bigint, near bigint")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by exactly one letter inserted, deleted or replaced, with ``a_n`` and ``b_n``.

    ``words`` comes from :func:`with_codes`.  Each pair comes once, in either order.
    """
    reduced = words.groupBy("code").agg(F.min("word").alias("word"))
    met = neighbourhoods(reduced).join(reduced.select(F.col("code").alias("near")), "near")
    side = lambda name, code: words.select(F.col("word").alias(name), F.col("n").alias(f"{name}_n"), F.col("code").alias(code))
    one_edit = F.levenshtein("a", "b", 1) == 1
    pairs = met.join(side("a", "code"), "code").join(side("b", "near").hint("merge"), "near").where(((F.col("code") != F.col("near")) | (F.col("a") < F.col("b"))) & one_edit)
    return pairs.select("a", "b", "a_n", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for each word that has a form.

    Frequencies grow tenfold along a chain, so chains are short; each step doubles the part that is followed.
    """
    now = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = pin(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return now
        now = longer.select("word", "root")


def spelling_groups(documents: DataFrame, least_letters: int = LEAST_LETTERS, least: int = LEAST_OCCURRENCES, times: int = TIMES_AS_FREQUENT, error_every: int = ERROR_EVERY) -> DataFrame:
    """Per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z in lower case.
    ``form`` is the most frequent word one edit away if it is at least ``times`` as frequent,
    of equals the first by code point, else null.  ``root`` follows forms to the last one.
    Null and empty texts have no words; repeated rows count each time; rows without an id
    count as one document id.  Other columns are ignored.  No words give an empty result.
    """
    words = pin(with_codes(pin(word_counts(documents, least_letters, least, error_every))))
    pairs = pin(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("near"))
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    frequent = -F.col("near.less") >= times * F.col("n")
    grouped = pin(
        words.join(best, "word", "left").select(
            "word", F.when(frequent, F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("near.less")).alias("form_n")
        )
    )
    roots = _roots(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark, sf_dir: str) -> DataFrame:
    """Every longer word of the documents with the more frequent form that it is likely to stand for."""
    return spelling_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
