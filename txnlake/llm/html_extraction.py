"""Main text of web pages by tag-path ratios.

Every piece of text on a page belongs to a path of open elements from the root.  Text
length and punctuation are added up for each path, smoothed along the page, and fused
into one score.  Paths whose score is high enough hold the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe".split())
#: Elements that hold no article text wherever they stand.
BOILERPLATE = frozenset("nav footer aside form header head button select dialog menu".split())
#: Words in class, id or role names of such parts.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|replies|reply|respond|disqus|related|recommend\w*|share|sharing|social|newsletter|subscribe|login|signup|search|widget|pagination|tags|toolbar|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
BLOCKS = frozenset(
    "address article blockquote body br caption center dd div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section table tbody td tfoot th thead tr ul".split()
) | BOILERPLATE
#: Elements that a new one of the same group closes if it was left open.
_CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Elements that may hold a whole article, and those that say so; their names don't exclude them.
_HOLDERS = frozenset("html body main article section div td".split())
_ARTICLES = frozenset("main article".split())
_NEVER_NAMED = _ARTICLES | {"html", "body"}
_INLINE = frozenset("b i em strong span a u s small font code tt sub sup mark".split())


class Block(NamedTuple):
    path: str
    text: str
    link_share: float
    excluded: bool
    #: Number and tag of each open element that may hold an article.
    holders: tuple[tuple[int, str], ...] = ()
    #: Numbers of open elements whose names are those of boilerplate.
    named: tuple[int, ...] = ()


def _without_named(found: list[Block]) -> list[Block]:
    """Blocks marked as excluded by the names of their elements too.

    An element that holds most of the page's text is no boilerplate whatever its name,
    unless an article stands outside all such elements.
    """
    free = [b for b in found if not b.excluded]
    if not any(b.named for b in free):
        return found
    held = Counter()
    for b in free:
        held.update(dict.fromkeys(b.named, len(b.text)))
    most = sum(len(b.text) for b in free) / 2
    apart = any(not b.named and any(tag in _ARTICLES for _, tag in b.holders) for b in free)
    spared = set() if apart else {n for n, size in held.items() if size > most}
    return [b._replace(excluded=b.excluded or not spared.issuperset(b.named)) for b in found]


def _in_article(found: list[Block], chosen: list[bool]) -> list[bool]:
    """Which blocks stand in the element that holds most of the chosen text.

    An ``article`` or ``main`` element counts as a whole.  Any other may hold menus too, so
    it counts from the first chosen block on, and the page's body only up to the last one.
    """
    held = Counter()
    for b, c in zip(found, chosen):
        if c:
            held.update(dict.fromkeys(b.holders, len(b.text)))
    most = sum(len(b.text) for b, c in zip(found, chosen) if c) / 2
    around = [h for h, size in held.items() if size > most]
    if not around:
        return [False] * len(found)
    article = max(around, key=lambda h: (h[1] in _ARTICLES, h[0]))
    first, last = chosen.index(True), len(chosen) - 1 - chosen[::-1].index(True)
    if article[1] in _ARTICLES:
        first, last = 0, len(found)
    elif article[1] not in _NEVER_NAMED:
        last = len(found)
    return [first <= k <= last and article in b.holders for k, b in enumerate(found)]


def _raw_end(page: str, tag: str, start: int) -> int:
    """Where the content of an element ends that holds no markup."""
    found = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, start)
    return found.start() if found else len(page)


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, each with the path of elements that it stands in."""
    out: list[Block] = []
    stack: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    linked = at = number = 0
    path, excluded, holders, named = "", False, (), ()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(path, text, linked / len(text), excluded, holders, named))
        parts.clear()
        linked = 0

    while True:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            parts.append(text)
            if any(tag == "a" for tag, *_ in stack):
                linked += len(text)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close()
        if found[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag in RAW:
            at = _raw_end(page, tag, at)
            continue
        elif tag not in VOID:
            if tag in _CLOSES:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] in _CLOSES[tag]:
                        del stack[k:]
                        break
                    if stack[k][0] not in _INLINE:
                        break
            names = " ".join(_NAMED.findall(found[3])).replace('"', " ").replace("'", " ") if found[3] and tag not in _NEVER_NAMED else ""
            number += 1
            stack.append((tag, bool(names and BOILERPLATE_NAMES.search(names)), number))
        if tag in BLOCKS:
            path = "/".join(t for t, *_ in stack if t not in _INLINE)
            excluded = any(t in BOILERPLATE for t, *_ in stack)
            holders = tuple((n, t) for t, _, n in stack if t in _HOLDERS)
            named = tuple(n for _, bad, n in stack if bad)
    close()
    return _without_named(out)


def main_text(page: str, smoothing: int = 1, threshold: float = 0.2) -> str:
    """The article's blocks, joined by single spaces.

    A path's ratio is its text per block outside links, and its punctuation likewise; the
    product of both is smoothed over neighbouring blocks.  Blocks count as content when
    their path, or one that it shares a parent with, reaches ``threshold`` times the mean.
    Headings and short paragraphs are kept with the article that way.  Blocks of links only
    are kept where they stand inside the article.
    """
    found = [b for b in blocks(page) if not b.excluded]
    if not found:
        return ""
    paths: dict[str, list[float]] = {}
    for b in found:
        total = paths.setdefault(b.path, [0, 0, 0])
        total[0] += 1
        total[1] += len(b.text) * (1 - min(1.0, b.link_share))
        total[2] += sum(map(b.text.count, ".,;:!?"))
    ratio = {p: (chars / n) * (1 + marks / n) for p, (n, chars, marks) in paths.items()}
    score = np.array([ratio[b.path] for b in found])
    padded = np.pad(score, smoothing, mode="edge")
    smooth = np.convolve(padded, np.full(2 * smoothing + 1, 1 / (2 * smoothing + 1)), "valid")
    fused = np.sqrt(score * smooth)
    enough = threshold * fused.mean()
    content = {b.path.rpartition("/")[0] for b, s in zip(found, fused) if s >= enough and b.link_share < 0.5}
    inside = tuple(p + "/" for p in content)
    chosen = [b.link_share < 0.9 and (b.path.rpartition("/")[0] in content or b.path in content or b.path.startswith(inside)) for b in found]
    if any(b.link_share >= 0.9 for b in found):
        chosen = [c or b.link_share >= 0.9 and held for b, c, held in zip(found, chosen, _in_article(found, chosen))]
    return " ".join(b.text for b, c in zip(found, chosen) if c)


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per page row: ``page_id``, ``url``, the main ``text`` and its length ``n_chars``.

    Null and empty pages and pages without an article give empty text.  Unclosed and
    stray tags are allowed.  Repeated rows stay; other columns are ignored; an empty table
    gives an empty result.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [main_text(page or "") for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def html_extraction(spark, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
