"""Finding credentials in texts.

An Aho-Corasick automaton goes over each text once and reports where a keyword of any
kind of credential occurs.  A kind's regular expression is tried only at those places,
anchored there.  Tokens that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """``keywords`` start every match of ``pattern``; ``accept`` decides whether a match counts."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


def _any_case(word: str) -> tuple[str, ...]:
    return tuple("".join(x) for x in itertools.product(*({c.lower(), c.upper()} for c in word)))


def base62_checksum(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of the rest, after the prefix, in base 62."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    body, check = token.split("_", 1)[1][:-6], token[-6:]
    value = 0
    for c in check:
        value = value * 62 + digits.index(c)
    return value == zlib.crc32(body.encode())


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    digits = [int(c) for c in number if c.isdigit()]
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0


_HEX = "0123456789abcdef"
_PREFIXED = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

#: In the order in which spans with the same start are listed.
KINDS = (
    Kind(
        "assign",
        tuple(v for stem in ("pass", "secr", "toke", "api") for v in _any_case(stem)),
        re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        lambda m: len(m[1]) >= 6,
    ),
    Kind("access", ("AKIA",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", tuple("".join(x) for x in itertools.product(_HEX, repeat=4)), re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    Kind("checked_token", _PREFIXED, re.compile(r"[a-z]{3}_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: base62_checksum(m[0])),
    Kind(
        "card",
        tuple(f"{a}{b:03}" for a in "3456" for b in range(1000)),
        re.compile(r"(?<![0-9A-Za-z])[3-6]\d{3}(?:[ -]?\d{4}){3}(?![0-9A-Za-z])", re.ASCII),
        lambda m: luhn(m[0]),
    ),
)


def automaton():
    """All keywords; each tells which kinds it starts."""
    import ahocorasick

    starts: dict[str, list[int]] = {}
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            starts.setdefault(word, []).append(k)
    found = ahocorasick.Automaton()
    for word, kinds in starts.items():
        found.add_word(word, (len(word), tuple(kinds)))
    found.make_automaton()
    return found


def find_secrets(text: str, keywords) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every credential; matches of one kind do not overlap.

    Hits of a kind come in order of their start, since its keywords have one length or
    differ in their first letters.  A match that is not accepted still uses up its text.
    """
    used = [0] * len(KINDS)
    spans = []
    for last, (length, kinds) in keywords.iter(text):
        start = last + 1 - length
        for k in kinds:
            if start >= used[k] and (match := KINDS[k].pattern.match(text, start)):
                used[k] = match.end()
                if KINDS[k].accept(match):
                    spans.append((start, match.end(), k))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k].name}:{start}:{end}" for start, end, k in spans)


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document row: how many credentials of each general kind it holds, and where all are.

    ``spans`` lists kind:start:end in code points, the end exclusive, by start and then
    kind; ``base_sha256`` is the SHA-256 of that list for the kinds without a checksum.
    Null counts as empty text and gives an empty list.  Repeated rows stay; other columns
    are ignored; an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = automaton()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                counts: list[list[int]] = [[], [], []]
                digests, listed = [], []
                for text in part.column(1).to_pylist():
                    spans = find_secrets(text or "", keywords)
                    base = [s for s in spans if s[2] < 3]
                    for k, column in enumerate(counts):
                        column.append(sum(s[2] == k for s in base))
                    digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                    listed.append(_listed(spans))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(listed, pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def secret_scan(spark, sf_dir: str) -> DataFrame:
    """The credentials in every document."""
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
