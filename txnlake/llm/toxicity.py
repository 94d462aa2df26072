"""Toxicity scores that see through disguised spelling.

Writers hide words by leetspeak, by spacing letters out and by repeating them.  Each
suspicious token is a noisy reading of a hidden word: a lattice of possible letters is
decoded by the Viterbi algorithm under a character language model of the corpus.  The
restored words are then scored by a lexicon and a logistic model.  Both are learned from
every labelled text: Spark adds up in how many toxic and clean ones each word stands.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.llm import text_hash
from txnlake.llm.counting import rows_holding, total_counts
from txnlake.llm.logistic import logistic
from txnlake.operators.training import fit_logistic
from txnlake.workspace import pin

#: Letters that a symbol may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "(": "c", "€": "e"}
#: Symbols put between letters.
SILENT = frozenset(".-_*~ '")
#: A word is known if it stands in so many texts, and in this share of them: misspellings are as common in larger tables.
LEAST_TEXTS = 4
LEAST_SHARE = 1 / 1500
#: Weight of the squared coefficients beside the mean log loss.
RIDGE = 0.00025
FEATURES = ["strong", "top_five", "top_twenty", "share"]
PREFIXES = range(4, 8)
START = PREFIXES[0]
#: Longest token that is read as one word only.
WORD_CHARS = 40
#: Log-probability that a word is not a listed one.
UNLISTED = -4.0

_SYMBOLS = 28
_PUNCTUATION = ".,;:!?\"'`()[]{}<>*&%$#|~_-+=/\\"
_SPACED = re.compile(r"(?<!\S)[\"'(\[]*((?:[^\s][ .\-_*]){3,}[^\s])(?=[.,;:!?\"')\]]*(?:\s|\Z))")
#: Marks at a token's ends that may be letters, or punctuation.
_ENDS = frozenset(_PUNCTUATION) & READINGS.keys()
_MARKS = "".join(c for c in _PUNCTUATION if c not in READINGS)
_SAME = re.compile(r"(.)\1*", re.DOTALL)
_LETTER = re.compile(r"[^\W\d_]")
_TRIPLE = re.compile(r"(\w)\1\1")

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27


def _trigrams(column: pa.Array) -> np.ndarray:
    total = np.zeros(_SYMBOLS**3, np.int64)
    for _, _, data, _ in text_hash.chunks(column):
        s = _SYMBOL[data]
        total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
    return total


def character_model(texts: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, from all texts of a one-column table.

    Index 0 is a word's edge, 1 to 26 are the letters a to z, 27 is any other letter.
    """
    counts = total_counts(texts, _trigrams, _SYMBOLS**3).reshape([_SYMBOLS] * 3) + 0.0
    pairs = counts.sum(0) + 1.0
    backed = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * backed[None]) / (counts.sum(2, keepdims=True) + 5))


def disguised_ends(token: str) -> set[str]:
    """The token with marks at its ends that may be letters: ``$tupid!`` may be ``$tupid`` or ``$tupid!``.

    Equal marks belong together.  Of longer mixtures, the four kinds next to the word and
    the whole of them are tried.
    """
    core = token.strip(_PUNCTUATION)
    if not core:
        return {token}
    first = token.index(core)
    last = first + len(core)
    starts = [m.start() for m in _SAME.finditer(token, 0, first) if m[1] in _ENDS]
    ends = [m.end() for m in _SAME.finditer(token, last) if m[1] in _ENDS]
    return {token[a:b] for a in {first, *starts[:1], *starts[-4:]} for b in {last, *ends[:4], *ends[-1:]}} - {core}


def plain_words(text: str | None) -> set[str]:
    """The distinct words of a text that are letters only, in lower case."""
    given = set((text or "").lower().split())
    plain = set(filter(str.isalpha, given))
    return plain.union(filter(str.isalpha, [t.strip(_PUNCTUATION) for t in given - plain]))


def word_model(texts: list[str], least_texts: int = LEAST_TEXTS) -> dict[str, float]:
    """Log-probability of each word that stands in at least so many of the texts."""
    counts = Counter(w for t in texts for w in plain_words(t))
    total = sum(counts.values())
    return {w: math.log(n / total) for w, n in counts.items() if n >= least_texts}


def known_words(texts: DataFrame) -> dict[str, float]:
    """The :func:`word_model` of all texts of a one-column table."""
    counts = pin(rows_holding(texts.withColumn("kind", F.lit(0)), plain_words))
    words = counts.where("term is not null")
    least = max(LEAST_TEXTS, LEAST_SHARE * (counts.where("term is null").agg(F.sum("rows")).first()[0] or 0))
    total = words.agg(F.sum("rows")).first()[0]
    return {r.term: math.log(r.rows / total) for r in words.where(F.col("rows") >= least).collect()}


class Restorer:
    """Turns a text into its set of words, with disguised ones decoded.

    ``listed`` holds log-probabilities of known words.  They guide where the words of a
    run of single letters begin and end; other words are spelled by the character model.
    """

    def __init__(self, model: np.ndarray, listed: dict[str, float] | None = None):
        self.model = model
        self.listed = listed or {}
        self.unlisted = UNLISTED if self.listed else 0.0
        self.beginnings = {w[:k] for w in self.listed for k in range(1, len(w) + 1)}
        self.decode = lru_cache(50_000)(self._decode)

    def _decode(self, token: str) -> str:
        """The likeliest word behind a token.

        A hypothesis is the letters so far; its state is the last two.  A symbol may be
        any of its readings, and separators and repeats of the letter before may be silent.
        """
        best = {(0, 0): (0.0, "")}
        for c in token:
            letters = c if c.isalpha() else READINGS.get(c, "")
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, word) in best.items():
                options = [(x, 0.0 if x == c else -0.5) for x in letters]
                if c in SILENT or not letters or word[-1:] in letters and word:
                    options.append(("", -1.5 if letters else -0.1))
                for x, cost in options:
                    k = (ord(x) - 96 if "a" <= x <= "z" else 27) if x else b
                    state = (b, k) if x else (a, b)
                    reached = score + cost + (self.model[a, b, k] if x else 0.0)
                    if state not in following or following[state][0] < reached:
                        following[state] = (reached, word + x)
            best = following
        return max(((score + self.model[a, b, 0], word) for (a, b), (score, word) in best.items()), default=(0, ""))[1]

    def split(self, run: str) -> list[str]:
        """The likeliest words behind letters that stand without word boundaries.

        A hypothesis is a path of letters and spaces.  Its state is the beginning of a
        listed word, or the last two letters of any other word.  Each step extends every
        word and begins new ones after the best finished path, so time grows in
        proportion to the run.
        """
        best: dict[str | tuple[int, int], tuple[float, tuple | None]] = {"": (0.0, None)}
        for c in run:
            letters = c if c.isalpha() else READINGS.get(c, "")
            score, path = self._finished(best)
            begun = path and (path, " ")
            following: dict[str | tuple[int, int], tuple[float, tuple | None]] = {}
            for state, (score, path) in [*best.items(), ("", (score, begun)), ((0, 0), (score + self.unlisted, begun))]:
                options = [(x, 0.0 if x == c else -0.5) for x in letters]
                if c in SILENT or not letters or path and path[1] in letters:
                    options.append(("", -1.5 if letters else -0.1))
                for x, cost in options:
                    reached, after = score + cost, state
                    if x and isinstance(state, str):
                        after = state + x
                        if after not in self.beginnings:
                            continue
                    elif x:
                        k = ord(x) - 96 if "a" <= x <= "z" else 27
                        reached += self.model[state[0], state[1], k]
                        after = (state[1], k)
                    if after not in following or following[after][0] < reached:
                        following[after] = (reached, (path, x) if x else path)
            best = following
        path, spelled = self._finished(best)[1], []
        while path:
            path, x = path
            spelled.append(x)
        return "".join(reversed(spelled)).split()

    def _finished(self, best: dict) -> tuple[float, tuple | None]:
        """The best path if its last word ends here."""
        ends = ((score + (self.model[state[0], state[1], 0] if isinstance(state, tuple) else self.listed.get(state, -math.inf) if state else 0.0), path) for state, (score, path) in best.items())
        return max(ends, key=lambda end: end[0])

    def _punctuated(self, token: str) -> bool:
        """Whether a bracket before the word or an exclamation mark after it is just that.

        It is a letter only if a known word comes of it and the word without it is unknown.
        """
        bare = token.lstrip("(").rstrip("!")
        if bare.strip(_PUNCTUATION) != bare or len(token) > WORD_CHARS:
            return False
        if bare in self.listed or not _LETTER.search(bare):
            return True
        word = self.decode(token)
        return not any(word[:k] in self.listed for k in range(3, len(word) + 1))

    def words(self, text: str) -> set[str]:
        lower = text.lower()
        given = set(lower.split())
        plain = set(filter(str.isalpha, given))
        marked = given - plain
        tokens = {t.strip(_PUNCTUATION) for t in marked}
        plain.update(filter(str.isalpha, tokens))
        odd = [t for t in tokens - plain if len(t) > 3]
        if _TRIPLE.search(lower):
            odd += [t for t in plain if _TRIPLE.search(t)]
        for t in {t.strip(_MARKS) for t in marked}:
            if t[:1] in _ENDS or t[-1:] in _ENDS:
                odd += [x for x in disguised_ends(t) if len(x) > 2 and not self._punctuated(x)]
        runs = {m[1][::2] for m in _SPACED.finditer(lower)}
        for t in filter(_LETTER.search, runs.union(odd)):
            if len(t) <= WORD_CHARS:
                plain.add(self.decode(t))
            if len(t) > WORD_CHARS or t in runs:
                plain.update(self.split(t))
        return plain


def parts(words: list[str]) -> set[str]:
    """The words, each with an end mark, and their beginnings."""
    found = {w + "$" for w in words}
    for k in PREFIXES:
        words = [w for w in words if len(w) >= k]
        found.update([w[:k] for w in words])
    return found


def learn_lexicon(texts: DataFrame, least_texts: int = LEAST_TEXTS) -> dict[str, float]:
    """How much more often whole words and beginnings of words occur in toxic texts, as a cautious log-ratio.

    ``texts`` holds each text's distinct words, in one string, and its label, 1 if it is toxic and 0 if not.
    """
    counts = rows_holding(texts, lambda words: parts(words.split()))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rows")).otherwise(0))
    found = pin(counts.groupBy("term").agg(of(0).alias("clean"), of(1).alias("toxic")).where(F.col("term").isNull() | (F.col("toxic") >= least_texts)))
    texts_of = found.where("term is null").first()
    if texts_of is None:
        return {}
    clean, toxic = max(1, texts_of.clean), max(1, texts_of.toxic)
    ratio = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean) - 1 / F.sqrt("toxic")
    return {r.term: r.ratio for r in found.where("term is not null").select("term", ratio.alias("ratio")).where("ratio > 1").collect()}


def features(words: list[str], lexicon: dict[str, float], starts: set[str]) -> list[float]:
    """How many words are suspect, how strongly, and what share of all words they are.

    ``starts`` holds the first characters of all entries of the lexicon; most words have none of them.
    """
    weight = lexicon.get
    near = [w for w in words if (w + "$")[:START] in starts]
    found = sorted((v for w in near if (v := max([weight(w + "$", 0.0), *[weight(w[:k], 0.0) for k in PREFIXES]])) > 0), reverse=True)
    strong = sum(v > 2 for v in found)
    return [math.log1p(strong), sum(found[:5]) / 5, sum(found[:20]) / 20, math.log1p(100 * strong / (len(words) + 5))]


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document row: ``doc_id`` and a toxicity ``score`` from 0 to 1.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn from; all
    of them are used.  Whole texts are read.  Null and empty texts score like a text
    without suspect words.  Without usable labels every score is 0.5.  Repeated rows stay,
    other columns are ignored, and an empty table gives an empty result.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_toxicity(docs, labels, "score")


def with_restored_words(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with each text cut down to its distinct words, disguised ones decoded."""
    model, listed = character_model(docs.select("text")), known_words(docs.select("text"))
    at = docs.columns.index("text")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model, listed)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                words = pa.array([" ".join(sorted(restorer.words(t or ""))) for t in part.column(at).to_pylist()], pa.string())
                yield part.set_column(at, "text", words)

    return docs.mapInArrow(restore, docs.schema)


def _with_features(rows: DataFrame, lexicon: dict[str, float], finish: Callable[[np.ndarray], np.ndarray], names: list[str]) -> DataFrame:
    """``rows`` with columns made of the features of their words, which are dropped."""
    at = rows.columns.index("text")
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = {part[:START] for part in lexicon}
        for batch in batches:
            found = finish(np.array([features(words.split(), lexicon, starts) for words in batch.column(at).to_pylist()]).reshape(-1, len(FEATURES)))
            columns = [c for k, c in enumerate(batch.columns) if k != at]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x) for x in found.T)], [*(f.name for f in kept), *names])

    return rows.mapInArrow(add, T.StructType([*kept, *(T.StructField(n, T.DoubleType()) for n in names)]))


def with_toxicity(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Every row of ``docs`` with its toxicity score in a new column ``name`` in place of its text.

    Scores go with rows, not ids, so missing and repeated ids do no harm.  Two thirds of
    the labelled texts make the lexicon, and the rest weigh what it finds.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("labelled")).agg((F.max("toxic") > 0).cast("int").alias(name))
    # Labels are as many as texts, so they are not sent to every machine.  Until it holds the score, the new column holds the label.
    restored = pin(with_restored_words(docs).join(known.hint("shuffle_hash"), F.col("doc_id") == F.col("labelled"), "left").drop("labelled"), codec="zstd")
    labelled = restored.where(F.col(name).isNotNull()).select("doc_id", "text", F.col(name).alias("label"))
    weighs = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    lexicon = learn_lexicon(labelled.where(~weighs).select("text", "label"))
    found = pin(_with_features(labelled.where(weighs).select("text", "label"), lexicon, lambda found: found, FEATURES))
    fitted = fit_logistic(found, "toxicity", "", FEATURES, "label", RIDGE)
    weights = np.array([*fitted.weights.values(), fitted.intercept]) if fitted else np.zeros(len(FEATURES) + 1)
    return _with_features(restored.drop(name), lexicon, lambda found: logistic(found, weights)[:, None], [name])


def toxicity(spark, sf_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
