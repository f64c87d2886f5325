"""Main text of web pages, from boosted trees over the nodes of a page's DOM.

Each element is judged by its text and link density, its tag, the words in its class
and id, its depth and its siblings.  The verdicts are then made consistent: an element
is kept only inside kept elements, and of all such choices the likeliest wins.

Training pages are laid out from text of the given pages in many known arrangements,
so it is known of each of their elements whether it belongs to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintrace.llm.boosting import BoostedTrees, train
from raintrace.llm.common import hash_share
from raintrace.llm.html_layouts import training_page

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role|itemprop|aria-label|hidden)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
PAGES_TOGETHER = 100
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "option", "button"}
UNREAD = {"script", "style", "title", "textarea"}  # without an end tag they hold the rest of the page
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "html"}
TAGS = ["body", "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "ul", "li", "p", "h1", "h2", "h3",
        "table", "td", "blockquote", "pre", "figure", "a", "span"]
TAG_NUMBERS = {tag: i for i, tag in enumerate(TAGS)}


@dataclass
class Page:
    """Elements in page order; each text run names its element and its block."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    words: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    runs: list[tuple[int, int, str]] = field(default_factory=list)


def parse(source: str | None) -> Page:
    """Read a page leniently: unclosed and misnested tags are closed where browsers do."""
    source = source or ""
    page, stack, block, at = Page(), [(0, "html")], 0, 0
    while at < len(source):
        tag = _MARKUP.search(source, at)
        end = tag.start() if tag else len(source)
        if end > at:
            page.runs.append((stack[-1][0], block, html.unescape(source[at:end])))
        if not tag:
            break
        at = tag.end()
        closing, name, rest = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if closing:
            if name not in INLINE:
                block += 1
            if any(n == name for _, n in stack[1:]):
                while stack.pop()[1] != name:
                    pass
            continue
        if name in RAW:
            close = None if name == "svg" and rest.endswith("/") else re.compile(rf"</{name}\s*>", re.I).search(source, at)
            at = close.end() if close else len(source) if name in UNREAD else at
            continue
        if name in EMPTY:
            page.runs.append((stack[-1][0], block, " "))
            block += name == "hr"
            continue
        if name == "html":
            continue
        if name not in INLINE:
            block += 1
            for depth in range(len(stack) - 1, 0, -1):  # a block ends an open paragraph, an item the last item
                if stack[depth][1] == "p" or stack[depth][1] in CLOSES.get(name, ()):
                    del stack[depth:]
                    break
                if stack[depth][1] in SCOPES or stack[depth][1] not in INLINE and name not in CLOSES:
                    break
        names = tuple(w.lower() for m in _NAMES.finditer(rest) for w in _WORDS.findall(m[1] or m[2] or m[3] or "")) if rest else ()
        if name in INLINE and not names and name != "a":
            stack.append((stack[-1][0], name))  # plain emphasis is part of its element
            continue
        page.tags.append(name)
        page.parents.append(stack[-1][0])
        page.words.append(names)
        stack.append((len(page.tags) - 1, name))
    return page


def features(page: Page, odds: dict[str, float]) -> np.ndarray:
    """One row per element; ``odds``: how much each class or id word speaks for text."""
    n = len(page.tags)
    runs = [(node, size, size * (page.tags[node] == "a"), text.count(",") + text.count("."), text.count(" ") + 1)
            for node, _, text in page.runs if (size := len(text.strip()))]
    own = np.zeros((n, 4))  # characters, of these in links, marks that end or part sentences, words
    if runs:
        runs = np.array(runs)
        np.add.at(own, runs[:, 0], runs[:, 1:])
    parents = np.array(page.parents)
    total = np.column_stack([own, np.ones(n), [t == "p" for t in page.tags]])
    name = np.array([[sum(s := [odds.get(w, 0.0) for w in ws]), min(s, default=0), max(s, default=0)] for ws in page.words])
    above = name[:, 1].copy()
    deep, nth, below, lowest = [0] * n, [0] * n, [0] * n, above.tolist()
    for i, up in enumerate(page.parents[1:], 1):
        deep[i] = deep[up] + 1
        nth[i] = below[up]
        below[up] += 1
        lowest[i] = min(lowest[i], lowest[up])
    depth, place, children, above = map(np.array, (deep, nth, below, lowest))
    for level in range(max(deep), 0, -1):
        at = np.flatnonzero(depth == level)
        np.add.at(total, parents[at], total[at])
    text = total[:, 0]
    up = np.maximum(parents, 0)
    tag = np.array([TAG_NUMBERS.get(t, len(TAGS)) for t in page.tags])
    return np.column_stack([
        np.log1p(text), np.log1p(own[:, 0]), total[:, 1] / np.maximum(text, 1), total[:, 2] / np.maximum(text, 1), text / total[:, 4],
        text / np.maximum(text[0], 1), text / np.maximum(text[up], 1), depth, place, children, children[up], place / np.maximum(children[up], 1),
        total[:, 5], text[up] / np.maximum(children[up], 1), total[:, 1][up] / np.maximum(text[up], 1), name, above,
        tag[:, None] == np.arange(len(TAGS) + 1), tag[up][:, None] == np.arange(12)])


def consistent(parents: list[int], probability: np.ndarray) -> np.ndarray:
    """The likeliest choice in which nothing is kept inside a dropped element."""
    p = np.clip(probability, 1e-6, 1 - 1e-6)
    drop, keep = np.log(1 - p).tolist(), np.log(p).tolist()
    for i in range(len(p) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = np.ones(len(p), bool)
    for i in range(1, len(p)):
        kept[i] = kept[parents[i]] and keep[i] > drop[i]
    return kept


def text_of(page: Page, kept: np.ndarray) -> str:
    """Text of the kept elements: one line per block, single spaces within."""
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.runs:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(line for parts in blocks.values() if (line := " ".join("".join(parts).split())))


def all_text(source: str | None) -> str:
    """Every text of a page, main or not."""
    page = parse(source)
    return text_of(page, np.ones(len(page.tags), bool))


@dataclass
class TextExtractor:
    """The boosted trees and what they know about class and id words."""

    trees: BoostedTrees
    odds: dict[str, float]

    def __call__(self, sources: Iterable[str | None]) -> Iterator[str]:
        """The main text of each page; the trees judge many pages' elements at once."""
        for sources in batched(sources, PAGES_TOGETHER):
            pages = [parse(source) for source in sources]
            found = self.trees.probability(np.concatenate([features(page, self.odds) for page in pages]))
            start = 0
            for page in pages:
                yield text_of(page, consistent(page.parents, found[start:start + len(page.tags)]))
                start += len(page.tags)


def learn(texts: list[str], layouts: int = 500, seed: int = 23) -> TextExtractor:
    """Train on ``layouts`` pages built from the given lines of text."""
    rng = np.random.default_rng(seed)
    pages = []
    for _ in range(layouts):
        page = parse(training_page(texts, rng))
        wanted = np.array(["maintext" in words for words in page.words])
        other = np.array(["othertext" in words for words in page.words])
        for i in range(1, len(wanted)):  # a mark holds until the next one below it
            wanted[i] |= wanted[page.parents[i]] and not other[i]
        for i in range(len(wanted) - 1, 0, -1):  # what holds main text must be kept to reach it
            wanted[page.parents[i]] |= wanted[i]
        page.words = [tuple(w for w in words if w not in ("maintext", "othertext")) for words in page.words]
        pages.append((page, wanted))
    seen: dict[str, np.ndarray] = {}
    for page, wanted in pages:
        for words, good in zip(page.words, wanted):
            for word in set(words):
                seen.setdefault(word, np.ones(2))[int(good)] += 1
    odds = {word: float(np.log(good / bad)) for word, (bad, good) in seen.items()}
    x = np.concatenate([features(page, odds) for page, _ in pages])
    return TextExtractor(train(x, np.concatenate([wanted for _, wanted in pages]).astype(float)), odds)


def fit(pages: DataFrame, sample_size: int = 300) -> TextExtractor:
    """Learn from text lines of about ``sample_size`` pages, chosen by a hash of their address."""
    rate = min(1.0, sample_size / max(1, pages.count()))
    rows = pages.where(hash_share(F.col("page_id")) < rate).select(F.substring("html", 1, 20_000).alias("html")).collect()
    lines = sorted({line for r in rows for line in all_text(r["html"]).split("\n")})
    return learn([line for line in lines if line] or ["Text."])


def extract(pages: DataFrame, extractor: TextExtractor) -> DataFrame:
    """(page_id, url, text, n_chars) for every whole page; null or empty pages give ''."""

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series(list(extractor(sources)), dtype=object)

    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
