"""The main text of web pages, as the contiguous region with the largest sum of scores.

A page is read as a row of words and tags. Words score above zero and tags below, so running
text adds up while menus and link lists don't, and one linear scan finds the best region. How
much each kind of token scores is learned from pages that mark their article themselves.

Elements that are no part of an article wherever they stand (menus, adverts, forms, reader
comments, ...) are known by their tag or by the words of their class, id or role. They are
left out of the region's text, and their words score nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</(?![a-zA-Z])[^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option
    p pre section summary table tbody tfoot thead tr ul""".split())

# Tags that part words within a block.
GAPS = frozenset("br td th".split())

# Elements that are never part of an article; a header may be, inside one.
APART = frozenset("""aside audio button canvas datalist dialog footer form iframe menu nav noscript object script select
    style svg template textarea title video""".split())

# Words in a class, id or role that say the same of any element.
APART_WORDS = frozenset("""ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar
    navigation newsletter notice notices pager pagination popup promo promotion recommended related respond search share
    sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
HEADER_WORDS = frozenset("header masthead".split())

# Before such a word, these say that an element has or lacks one, not that it is one.
OWNING = frozenset("has no with without".split())
# Elements whose id names a part of the page, and not a place in its text.
CONTAINERS = frozenset("div section ul ol table details".split())

# Kinds of texts: in a link or not, by the number of digits of their number of words as a binary number.
PLAIN, LINKED = ([f"{name} {digits}" for digits in range(7)] for name in ("word", "link"))

# Share of content that each kind is taken to have before any page is seen, and the weight of that in tokens.
WORD_PRIOR, TAG_PRIOR, PRIOR_TOKENS = 0.9, 0.25, 20

# Least distance of a score from zero.
LEAST = 0.001


class Token(NamedTuple):
    """A tag, or the text between two tags."""

    kind: str
    words: int
    text: str
    block: int
    article: int
    apart: bool


@lru_cache(maxsize=4096)
def _named_apart(name: str, attributes: str, article: bool) -> bool:
    """Whether an element's class, id or role says that it is no part of an article."""
    if name in ("html", "body", "main"):
        return False
    for kind, *values in NAMES.findall(attributes):
        if kind.lower() == "id" and name not in CONTAINERS:
            continue
        words = [w.lower() for w in NAME_WORD.findall("".join(values))]
        if name == "article":
            return "comment" in words
        for before, word in zip(["", *words], words):
            if word in APART_WORDS and before not in OWNING:
                return True
        if not article and HEADER_WORDS.intersection(words) and not {"article", "entry", "post", "story"}.intersection(words):
            return True
    return False


def tokens(page: str) -> Iterator[Token]:
    """The page's tags and texts in order, without scripts, styles and comments in the markup.

    Elements end as in browsers where it matters here: with their end tag, with that of an
    element around them, and paragraphs also where the next block starts.
    """
    at, block, links = 0, 0, 0
    opened: list[tuple[str, int, bool]] = []
    count: Counter = Counter()
    article, articles, apart = 0, 0, False

    def close(place: int) -> None:
        nonlocal links
        for name, _, _ in opened[place:]:
            count[name] -= 1
            links -= name == "a"
        del opened[place:]

    while at < len(page):
        found = TAG.search(page, at)
        end = found.start() if found else len(page)
        if end > at:
            text = html.unescape(page[at:end])
            words = len(text.split())
            yield Token((LINKED if links else PLAIN)[min(words, 63).bit_length()], words, text, block, article, apart)
        if not found:
            return
        at, (ending, name, attributes) = found.end(), found.groups()
        if not name:
            continue
        name = name.lower()
        block += name in BLOCKS
        if ending:
            if count[name]:
                place = len(opened) - 1
                while opened[place][0] != name:
                    place -= 1
                close(place)
        else:
            if name in RAW:
                finish = re.compile(f"</{name}(?![a-z])[^>]*>?", re.I).search(page, at)
                at = finish.end() if finish else len(page)
                continue
            if name in BLOCKS and count["p"]:
                place = len(opened) - 1
                while place >= 0 and opened[place][0] not in BLOCKS:
                    place -= 1
                if place >= 0 and opened[place][0] == "p":
                    close(place)
            around = opened[-1] if opened else ("", 0, False)
            own = around[1]
            if name == "article" and not own:
                articles += 1
                own = articles
            outside = around[2] or name in APART or (name == "header" and not own) or (
                attributes != "" and name != "a" and _named_apart(name, attributes, own > 0))
            if name not in VOID:
                opened.append((name, own, outside))
                count[name] += 1
                links += name == "a"
        _, article, apart = opened[-1] if opened else ("", 0, False)
        yield Token(name, 0, " " if name in GAPS else "", block, article, apart)


def marked_article(page: list[Token]) -> int:
    """The number of the article element with the most words, or 0."""
    words: Counter = Counter()
    for token in page:
        if token.article and not token.apart:
            words[token.article] += token.words
    return max(words, key=lambda k: (words[k], -k)) if words.total() else 0


class Scores:
    """What each kind of token adds to a region, from its numbers inside and outside of marked articles."""

    def __init__(self, inside: dict[str, int], outside: dict[str, int]):
        self.of_kind: dict[str, float] = {}
        for kind in {*inside, *outside}:
            self.of_kind[kind] = self._score(kind, inside.get(kind, 0), outside.get(kind, 0))

    @staticmethod
    def _score(kind: str, inside: int, outside: int) -> float:
        word = " " in kind
        share = (inside + PRIOR_TOKENS * (WORD_PRIOR if word else TAG_PRIOR)) / (inside + outside + PRIOR_TOKENS)
        return max(share - 0.5, LEAST) if word else min(share - 0.5, -LEAST)

    def region(self, page: list[Token]) -> tuple[int, int]:
        """First token and end of the best region; the first one of several.

        In a page that marks its article, all words outside of it count against a region, and
        tags inside cost next to nothing.
        """
        marked, total, start, best, found = marked_article(page), 0.0, 0, 0.0, (0, 0)
        for place, token in enumerate(page):
            if marked and token.article != marked:
                total -= 0.5 * (token.words or 1)
            elif token.words and not token.apart:
                total += token.words * (0.5 if marked else self._of(token.kind))
            elif not token.words:
                total -= LEAST / 1000 if marked else -self._of(token.kind)
            if total > best:
                best, found = total, (start, place + 1)
            if total <= 0:
                total, start = 0.0, place + 1
        return found

    def _of(self, kind: str) -> float:
        return self.of_kind.get(kind) or self._score(kind, 0, 0)

    def text(self, source: str | None) -> str:
        """The main text: a line of text for each block, with an empty line between two."""
        page = list(tokens(source or ""))
        start, end = self.region(page)
        blocks: dict[int, list[str]] = {}
        for token in page[start:end]:
            if not token.apart:
                blocks.setdefault(token.block, []).append(token.text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(line for line in lines if line)


def learn_scores(pages: DataFrame, html_column: str = "html") -> Scores:
    """Count each kind of token inside and outside of the articles of all pages that mark one.

    Without such pages, the scores are those of the prior shares.
    """
    def run(batches):
        inside, outside = Counter(), Counter()
        for batch in batches:
            for source in batch["html"]:
                page = list(tokens(source.as_py() or ""))
                if marked := marked_article(page):
                    for token in page:
                        content = token.article == marked and not token.apart
                        (inside if content else outside)[token.kind] += token.words or " " not in token.kind
        kinds = [*{*inside, *outside}]
        yield pa.RecordBatch.from_pydict({
            "kind": pa.array(kinds, pa.string()), "inside": pa.array([inside[k] for k in kinds], pa.int64()),
            "outside": pa.array([outside[k] for k in kinds], pa.int64())})

    known = [*BLOCKS, *GAPS, "a", "b", "i", "em", "strong", "span", "img", "code", "sup", "sub", "small", "u"]
    counts = pages.select(F.col(html_column).cast("string").alias("html")).mapInArrow(
        run, "kind string, inside bigint, outside bigint").filter(
        F.col("kind").contains(" ") | F.col("kind").isin(known)).groupBy("kind").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()  # one row for each kind
    return Scores({r["kind"]: r["inside"] for r in counts}, {r["kind"]: r["outside"] for r in counts})


def extract_main_text(pages: DataFrame, scores: Scores, html_column: str = "html") -> DataFrame:
    """``pages`` without its markup, with ``text`` (the main text) and ``n_chars`` (its code points).

    Blocks of text are in page order, parted by an empty line; white space within a block is one
    space. NULL and empty pages, and pages without words, have an empty text. Each row is
    handled by itself. Columns of ``pages`` named ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    source = pages.select(*kept, F.col(html_column).cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            texts = [scores.text(source.as_py()) for source in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(texts, batch["text"].type),
                 pa.array(np.array([len(t) for t in texts], np.int64))], names=[*kept, "text", "n_chars"])

    return source.mapInArrow(run, source.withColumn("n_chars", F.lit(0).cast("bigint")).schema)
