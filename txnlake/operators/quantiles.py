"""Quantiles of many features at once, exact or approximate, without buffering a feature in one task.

Input is a long table ``(feature, value)`` of finite values; the result is a
small dictionary ``feature -> (n, [quantiles])``, one entry per feature with
values.  Its size is bounded by features × probabilities, so it is collected.

*Exact* quantiles interpolate linearly between the sorted values at positions
``q·(n−1)`` (counting from 0), like ``quantile_cont``.  Spark's exact
``percentile`` keeps every distinct value of a group in one buffer, which does
not scale, so the exact values are found in two passes instead:

1. one aggregation gives ``n``, min, max and an approximate quantile sketch at
   ``q ± margin`` for every interior ``q``; the two sketch values bracket the
   wanted order statistics (the sketch's rank error is at most ``n/accuracy``);
2. a second pass counts the distinct values inside the brackets with their
   multiplicities, and the values of each gap between brackets as one number.  A
   running count over that small table, cut into ranges of values, gives the exact
   values at the wanted ranks.  Brackets hold about ``6·n/accuracy`` values and stay
   distributed.

The margin is the narrowest of a few that spans at least four values of a feature,
so a feature of any size is handled alike.  A bracket that misses its rank is
widened to the next margin; the widest spans the whole feature.

*Approximate* quantiles use ``percentile_approx`` with exact min and max.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.ranks import totals_before

DECILES = [i / 10 for i in range(11)]


def _interior(probs: Sequence[float]) -> list[float]:
    return [float(p) for p in probs if 0.0 < p < 1.0]


def _assemble(probs: Sequence[float], lo: float, hi: float, inner: list[float]) -> list[float]:
    out, j = [], 0
    for p in probs:
        if p <= 0.0:
            out.append(lo)
        elif p >= 1.0:
            out.append(hi)
        else:
            out.append(inner[j])
            j += 1
    return out


def approx_quantiles(long: DataFrame, probs: Sequence[float] = DECILES, accuracy: int = 10_000) -> dict[str, tuple[int, list[float]]]:
    """``feature -> (n, quantiles)``: approximate interior quantiles, exact at 0 and 1."""
    inner = _interior(probs)
    sketch = F.percentile_approx("value", inner, accuracy) if inner else F.array().cast("array<double>")
    rows = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"), sketch.alias("q")
    ).collect()
    return {r["feature"]: (int(r["n"]), _assemble(probs, r["lo"], r["hi"], list(r["q"] or []))) for r in rows}


def _disjoint(brackets: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Closed intervals in ascending order, overlapping ones joined."""
    out: list[tuple[float, float]] = []
    for lo, hi in sorted(brackets):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _values_at(long: DataFrame, brackets: dict[str, list[tuple[float, float]]], ranks: dict[str, list[int]]) -> dict[str, dict[int, float]]:
    """``feature -> rank -> value`` for the ranks, counted from 0, whose values lie in the feature's brackets."""
    spans = {f: _disjoint(b) for f, b in brackets.items()}
    lookup = lambda by_feature, kind: F.element_at(F.create_map(*[x for f, v in by_feature.items() for x in (F.lit(f), F.array(*map(F.lit, v)).cast(kind))]), F.col("feature"))
    lows, highs = (lookup({f: [s[k] for s in v] for f, v in spans.items()}, "array<double>") for k in (0, 1))
    # How many brackets start at or below the value; above the end of the last of them it lies in a gap.
    placed = long.where(F.col("feature").isin(list(spans))).select("feature", "value", F.size(F.filter(lows, lambda lo: lo <= F.col("value"))).alias("place"))
    gap = F.coalesce(F.col("value") > F.get(highs, F.col("place") - 1), F.lit(True))
    counts = placed.select("feature", "place", gap.alias("gap"), F.when(~gap, F.col("value")).alias("value")).groupBy("feature", "place", "gap", "value").agg(F.count("*").alias("copies"))
    ranked = totals_before(counts, "feature", ["place", "gap", "value"], "copies")
    here = F.filter(lookup(ranks, "array<bigint>"), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("copies")))
    found: dict[str, dict[int, float]] = {f: {} for f in spans}
    for r in ranked.where("not gap").select("feature", "value", here.alias("ranks")).where(F.size("ranks") > 0).collect():
        found[r.feature].update(dict.fromkeys(r.ranks, r.value))
    return found


def exact_quantiles(long: DataFrame, probs: Sequence[float] = DECILES, accuracy: int = 10_000) -> dict[str, tuple[int, list[float]]]:
    """``feature -> (n, quantiles)``: exact interpolated quantiles at ``probs``."""
    probs = [float(p) for p in probs]
    inner = _interior(probs)
    margins = [3.0 / accuracy, 30.0 / accuracy, 0.05, 1.0]
    sketch_probs = sorted({min(1.0, max(0.0, q + side * m)) for q in inner for m in margins for side in (-1, 1)})
    sketch = F.percentile_approx("value", sketch_probs, accuracy) if sketch_probs else F.array().cast("array<double>")
    stats = {
        r.feature: r
        for r in long.groupBy("feature").agg(F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"), sketch.alias("s")).collect()
    }
    ranks = {f: sorted({edge(q * (r.n - 1)) for q in inner for edge in (math.floor, math.ceil)}) for f, r in stats.items()}
    widths = {f: next((i for i, m in enumerate(margins) if r.n * m >= 4), len(margins) - 1) for f, r in stats.items()}
    found: dict[str, dict[int, float]] = {}
    while missing := [f for f in stats if len(found.get(f, {})) < len(ranks[f])]:
        brackets = {}
        for f in missing:
            r, margin = stats[f], margins[min(widths[f], len(margins) - 1)]
            at = dict(zip(sketch_probs, r.s or [])) | {0.0: r.lo, 1.0: r.hi}
            brackets[f] = [(at[max(0.0, q - margin)], at[min(1.0, q + margin)]) for q in inner]
            widths[f] += 1
        found |= _values_at(long, brackets, {f: ranks[f] for f in missing})

    result = {}
    for f, r in stats.items():
        at = [(q * (r.n - 1), found[f]) for q in inner] if inner else []
        between = [v[math.floor(p)] + (p - math.floor(p)) * (v[math.ceil(p)] - v[math.floor(p)]) for p, v in at]
        result[f] = (int(r.n), _assemble(probs, r.lo, r.hi, between))
    return result


def edges_from_quantiles(quantiles: dict[str, tuple[int, list[float]]]) -> dict[str, list[float]]:
    """``feature -> edges``: the distinct quantile values in ascending order."""
    return {f: sorted(set(float(v) for v in q)) for f, (_, q) in quantiles.items()}
