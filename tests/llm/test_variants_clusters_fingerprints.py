"""Spelling variants, vector clusters and document fingerprints against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from txnlake.llm.centroid_clusters import cluster_vectors
from txnlake.llm.document_fingerprints import common_words, document_fingerprints
from txnlake.llm.spelling_variants import spelling_groups

DOCS = "doc_id bigint, text string, word string, block int, n bigint"


def _docs(spark, rows):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], DOCS).repartition(3)


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _plain_groups(rows):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


def test_spelling_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice(list("abcdeéÿ"), int(rng.integers(7, 12)))) for _ in range(40)]
    rows = []
    for k in range(150):
        words = []
        for w in rng.choice(base[: 5 + k % 35], 30):
            if rng.random() < 0.08:
                at = int(rng.integers(len(w)))
                w = w[:at] + str(rng.choice(list("abcdé"))) * int(rng.integers(0, 3)) + w[at + 1 :]
            words.append(w.upper() if rng.random() < 0.1 else w)
        rows.append((k, " ".join(words)))
    # A chain of ever more frequent forms, runs of one letter, and a word of 3,000 letters.
    rows += [(1000 + k, "chained " * 100 + "chainee " * 10 * (k < 4)) for k in range(10)] + [(2000, "chaineee chaineee")]
    rows += [(3000, "aaaaaaaa aaaaaaaa aaaaaaa aaaaaaa"), (3001, "b" * 3000 + " " + "b" * 3000), (3002, "b" * 2999 + "c " + "b" * 2999 + "c")]
    rows += [(4000, None), (4001, ""), (4002, "日本語 ~~ 12"), (None, "nothing nothing Straße Straße"), (5, rows[5][1]), (5000, "a×b÷cdefg a×b÷cdefg")]
    got = sorted(tuple(r) for r in spelling_groups(_docs(spark, rows)).collect())
    expected = _plain_groups(rows)
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert any(root != form and form for _, form, root, *_ in got)
    assert spelling_groups(_docs(spark, [(1, "few")])).collect() == []
    assert spelling_groups(_docs(spark, [(1, "few")]).limit(0)).collect() == []


def _plain_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, k, d, sum(e for e, other in found if other == k), total, digest[k]) for (i, _), (d, k) in zip(kept, found))


@pytest.mark.parametrize("count", [3, 300])
def test_clusters_equal_plain_rounds(spark, count):
    rng = np.random.default_rng(count)
    rows = [(k, (rng.normal(size=64) / 8).tolist()) for k in range(count)]
    rows += [(1000 + k, [0.5] * 64) for k in range(40)] + [(7, rows[1][1]), (2000, [-0.001] * 64), (2001, [900.0, -900.0] * 32)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [float("nan")] * 64), (3004, [None] + [1.0] * 63), (3005, [float("inf")] * 64), (None, [0.1] * 64)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id bigint, embedding array<double>, cluster int, ids string").repartition(5)
    assert Counter(tuple(r) for r in cluster_vectors(table).collect()) == _plain_clusters(rows)
    assert cluster_vectors(table.where("vec_id > 5000")).collect() == []


def _signatures(text, anchors):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    content = [(w, k == 0 or words[k - 1] in anchors) for k, w in enumerate(words) if w not in anchors]
    return {(w, content[k + 1][0] if k + 1 < len(content) else "") for k, (w, after) in enumerate(content) if after or k == 0}


def _jaccard(a, b):
    if a == b:
        return 1.0
    shared = len(a & b) / len(a | b)
    return shared if a and b and min(len(a), len(b)) / max(len(a), len(b)) >= 0.05 else 0.0


def test_fingerprints_equal_plain_sets(spark):
    rng = np.random.default_rng(9)
    words = [f"wort{k}" for k in range(300)] + ["the", "of", "and", "un"] * 25
    rows = [(int(k) * 3, ", ".join(rng.choice(words, int(rng.integers(1, 200))))) for k in rng.permutation(60)]
    rows += [(500 + k, rows[0][1]) for k in range(5)] + [(900, None), (901, ""), (902, "Émile"), (903, "x" * 101), (904, "the of " * 5000 + "end"), (905, "the of and")]
    anchors = common_words(_docs(spark, rows), 4)
    assert set(anchors) == {"the", "of", "and", "un"}
    got = {r.doc_id: r for r in document_fingerprints(_docs(spark, rows), anchors).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(order):
        after = order[(k + 1) % len(order)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, r = _signatures(text, anchors), got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert len(r.fingerprint) == 8 * len(own)
        assert r.near_edited == pytest.approx(_jaccard(own, _signatures(edited, anchors)))
        assert r.near_next == pytest.approx(_jaccard(own, _signatures(after, anchors)))
    assert len({got[i].fingerprint for i in (rows[0][0], 500, 501, 504)}) == 1


def test_fingerprints_of_odd_tables(spark):
    odd = [(None, "no id"), (None, None), (1, "same id"), (1, "same id"), (2, "?! ..."), (2, "...")]
    assert Counter(r.doc_id for r in document_fingerprints(_docs(spark, odd)).collect()) == Counter(i for i, _ in odd)
    alone = document_fingerprints(_docs(spark, [(1, "one text alone")])).first()
    assert alone.near_next == 1.0
    assert document_fingerprints(_docs(spark, [(None, "x y"), (None, "z")])).count() == 2
    assert document_fingerprints(_docs(spark, odd).limit(0)).collect() == []
