"""Main text of web pages by a maximum-scoring run of tokens.

A page is read as a row of words and tags. Words score above zero and tags below, and the contiguous run
with the largest sum is the content region: an article is long stretches of words, while menus and link
lists are cut up by tags. How much each kind counts is learned from pages that mark their article
themselves; on the page whose text is wanted, such marks count for nothing. Text in elements that do not
belong to the article is left out of the region.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetspark.llm.common import slices

LABELLED_PAGES = 2000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.S
)
# Elements whose content is not text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas"}
# The end of a raw element, looked up where the page stands: lower-casing can change the length of a text.
RAW_ENDS = {tag: re.compile("</" + tag, re.I | re.A) for tag in RAW}
# Elements beside the article.
ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    *("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6".split()),
    *("header hr li main ol p pre section summary table tbody td th tfoot thead tr ul".split()),
}
# End tags that may be left out: which open elements a start tag ends, and within which element it looks for them.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot"), ("table",))),
    "option": (("option",), ("select",)),
}
# Elements that an end tag of an element within a line does not end.
BOUNDS = BLOCKS | ASIDE | {"form"}
# Words in class, id or role that mark menus, adverts, notices and reader comments.
ASIDE_NAMES = re.compile(
    r"(?:^|(?<=[\s_-]))(?<!has[_-])(?<!no[_-])(?<!with[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notice|pagination|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
# Those of them that mark what readers wrote, which may well be longer than the article.
READERS = frozenset({"comment", "comments", "disqus", "replies", "respond"})
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Names are believed as long as this share of the best region is left without the elements that bear them; names
# that cover fewer words than a wrapper of an article would, as long as anything is left.
LEAST_LEFT = 0.25
WRAPPED_WORDS = 50
# A page's title outside the region's element belongs to a region that begins at most so many words after it.
TITLE_WITHIN = 30
# The kinds of token that have a weight each.
KINDS = ("word", "linked word", "tag", "list or link tag")


class Element(NamedTuple):
    """An open element, and the one around it."""

    tag: str
    depth: int
    parent: "Element | None"


def _shared(a: Element | None, b: Element | None) -> Element | None:
    """The innermost element around both."""
    while a is not b:
        if a is None or b is None:
            return None
        deeper = max(a.depth, b.depth)
        a, b = (a.parent if a.depth == deeper else a), (b.parent if b.depth == deeper else b)
    return a


@dataclass(eq=False)
class Mark:
    """An element that its tag or its names place beside the article; ``names`` is empty if the tag alone does."""

    names: frozenset[str]
    titled: bool = False


class Token(NamedTuple):
    """A tag or a stretch of text. The text of a tag is "block" if it parts blocks, " " if it only parts words, and else empty; its size is 1."""

    kind: str
    text: str
    size: int
    in_article: bool
    in_title: bool
    marks: tuple[Mark, ...]
    element: Element | None


def _mark(tag: str, attributes: str, in_article: bool) -> Mark | None:
    if tag in ASIDE:
        return Mark(frozenset())
    if tag in ("html", "body", "main", "article"):
        return None
    names = {name.lower() for a, b, c in NAMES.findall(attributes) for name in ASIDE_NAMES.findall(a or b or c)}
    if tag == "form" or (tag == "header" and not in_article):
        names.add(tag)
    return Mark(frozenset(names)) if names else None


class OpenElements:
    """The elements open at a place of a page, also where end tags are left out."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, tuple[Mark, ...]]] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.bounds: list[int] = []
        self.inner: Element | None = None

    def marks(self) -> tuple[Mark, ...]:
        return self.stack[-1][1] if self.stack else ()

    def last(self, tags: Iterable[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def cut(self, place: int) -> None:
        """End the element at ``place`` and all within it."""
        while len(self.stack) > place:
            tag, _ = self.stack.pop()
            self.places[tag].pop()
            self.inner = self.inner.parent
            if tag in BOUNDS:
                self.bounds.pop()

    def start(self, tag: str, mark: Mark | None) -> None:
        self.places[tag].append(len(self.stack))
        if tag in BOUNDS:
            self.bounds.append(len(self.stack))
        self.stack.append((tag, (*self.marks(), mark) if mark else self.marks()))
        self.inner = Element(tag, len(self.stack), self.inner)

    def before(self, tag: str) -> None:
        """End what the start of ``tag`` ends without an end tag."""
        ended, within = ENDS.get(tag, ((), ()))
        if tag in BOUNDS:
            ended = (*ended, "p")
        for other in (*ended, "head"):
            place = self.last((other,))
            if place > (self.last(within) if other in ENDS else -1):
                self.cut(place)

    def end(self, tag: str) -> None:
        place = self.last((tag,))
        if place >= 0 and (tag in BOUNDS or not self.bounds or self.bounds[-1] < place):
            self.cut(place)


def page_tokens(html: str) -> list[Token]:
    """Every tag and stretch of text of a page, with the elements around it that seem to lie beside the article."""
    tokens, at, elements = [], 0, OpenElements()

    def add(kind: str, text: str) -> None:
        size = len(text.split()) if kind.endswith("word") else 1
        in_article, in_title = bool(elements.places["article"] or elements.places["main"]), bool(elements.places["h1"])
        tokens.append(Token(kind, text, size, in_article, in_title, elements.marks(), elements.inner))

    def text(part: str) -> None:
        if part:
            add("linked word" if elements.places["a"] else "word", part)

    found = MARKUP.search(html)
    while found:
        text(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if tag in RAW and not closing:
            end = RAW_ENDS[tag].search(html, at)
            at = end.start() if end else len(html)
        elif tag and tag not in RAW:
            if closing:
                elements.end(tag)
            elif tag not in VOID:
                elements.before(tag)
                elements.start(tag, _mark(tag, attributes, bool(elements.places["article"])))
                if tag in ("h1", "h2", "h3"):
                    for mark in elements.marks():
                        # Any heading makes a header part of the text; of other elements only the page's title does.
                        mark.titled |= tag == "h1" or mark.names <= {"header"}
            kind = "list or link tag" if tag in ("a", "li", "ul", "ol", "td", "option") else "tag"
            add(kind, "block" if tag in BLOCKS else " " if tag == "br" else "")
        found = MARKUP.search(html, at)
    text(html[at:])
    return tokens


def _visible(tokens: list[Token], believed: frozenset[str]) -> list[Token]:
    """The tokens outside elements that lie beside the article by their tag or by a ``believed`` name."""

    @cache
    def hidden(marks: tuple[Mark, ...]) -> bool:
        return any(not mark.names or (not mark.titled and not believed.isdisjoint(mark.names)) for mark in marks)

    return [token for token in tokens if not hidden(token.marks)]


def label_counts(html: str) -> Counter:
    """How many tokens of each kind a page has inside and outside the article that it marks.

    Nothing is counted on a page whose marks hold the lesser part of its visible words: they mark teasers there.
    """
    counts: Counter = Counter()
    tokens = page_tokens(html)
    for token in _visible(tokens, frozenset(name for token in tokens for mark in token.marks for name in mark.names)):
        counts[token.kind, token.in_article] += token.size
    if counts["word", True] <= counts["word", False]:
        return Counter()
    return counts


def token_weights(counts: Counter) -> dict[str, float]:
    """Log-likelihood ratio of each kind inside and outside articles; words stay above zero and tags below."""
    total = {inside: sum(counts[kind, inside] + 1 for kind in KINDS) for inside in (True, False)}
    weights = {kind: math.log((counts[kind, True] + 1) / total[True] * total[False] / (counts[kind, False] + 1)) for kind in KINDS}
    return {kind: max(0.1, value) if kind.endswith("word") else min(-0.05, value) for kind, value in weights.items()}


def _best_region(tokens: list[Token], weights: dict[str, float]) -> tuple[float, int, int]:
    """Score, start and stop of the contiguous run of tokens with the largest sum of weights."""
    total, start, best = 0.0, 0, (0.0, 0, 0)
    for i, token in enumerate(tokens):
        total += weights[token.kind] * token.size
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best[0]:
            best = (total, start, i + 1)
    return best


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring region, parted by empty lines; white space becomes one space.

    Elements named like menus are left out, unless hardly anything would remain: then the name that
    covers most words stands on a wrapper of the text, and is not believed on this page. Readers' comments are left out
    as long as any text remains. The region grows to the whole of the innermost element that holds it, unless that is the
    page, so that a closing table or list of short items is not lost.
    """
    page = page_tokens(html or "")
    covered: Counter = Counter()
    for token in page:
        if token.marks and token.kind.endswith("word"):
            covered.update(dict.fromkeys({name for mark in token.marks if not mark.titled for name in mark.names - READERS}, token.size))
    names = [name for name, _ in sorted(covered.items(), key=lambda item: (-item[1], item[0]))]
    wraps = bool(names) and covered[names[0]] >= WRAPPED_WORDS
    least = LEAST_LEFT * _best_region(_visible(page, READERS), weights)[0] if wraps else 0.0
    for believed in [READERS.union(names[i:]) for i in range(len(names) + 1)] + [frozenset()]:
        tokens = _visible(page, believed)
        score, first, last = _best_region(tokens, weights)
        if score > 0 and score >= least:
            break
    around = _shared(tokens[first].element, tokens[last - 1].element) if last > first else None
    if around and around.tag in ("html", "body"):
        around = None

    def within(place: int) -> bool:
        return around is not None and _shared(around, tokens[place].element) is around

    while last > first and last < len(tokens) and within(last):
        last += 1
    while last > first and first > 0 and within(first - 1):
        first -= 1
    place, between = first, 0
    while last > first and place > 0 and between <= TITLE_WITHIN:
        place -= 1
        if tokens[place].kind.endswith("word"):
            if tokens[place].in_title:
                first = place
            between += tokens[place].size
    # A region begins and ends with whole blocks.
    while first < last and first > 0 and tokens[first - 1].text != "block":
        first -= 1
    while first < last < len(tokens) and tokens[last].text != "block":
        last += 1
    blocks, parts = [], []
    for kind, text, *_ in [*tokens[first:last], Token("tag", "block", 1, False, False, (), None)]:
        if kind.endswith("word"):
            parts.append(text)
        elif text == " ":
            parts.append(" ")
        elif text == "block" and parts:
            block = " ".join(unescape("".join(parts)).split())
            if block:
                blocks.append(block)
            parts = []
    return "\n\n".join(blocks)


def learn_weights(pages: DataFrame, html_col: str = "html", labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Token weights from ``labelled_pages`` different pages with an article element, chosen by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in slices(batches):
            for html in batch.column(0).to_pylist():
                counts.update(label_counts(html))
        rows = [(kind, inside, n) for (kind, inside), n in counts.items()]
        yield pa.RecordBatch.from_pylist(
            [{"kind": kind, "inside": inside, "n": n} for kind, inside, n in rows],
            pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]),
        )

    html = F.col(html_col)
    labelled = pages.where(html.rlike("(?i)<article[\\s>]")).select(html.alias("html"), F.xxhash64(html).alias("draw"))
    last = labelled.select("draw").distinct().orderBy("draw").limit(labelled_pages).agg(F.max("draw")).first()[0]
    sample = labelled.where(F.col("draw") <= F.lit(last).cast("long")).dropDuplicates(["draw"]).select("html")
    totals = sample.mapInArrow(run, "kind string, inside boolean, n bigint").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    return token_weights(Counter({(row.kind, row.inside): row.n for row in totals.collect()}))


def extract_main_text(pages: DataFrame, html_col: str = "html", weights: dict[str, float] | None = None) -> DataFrame:
    """The columns of ``pages`` but the html, with ``text`` and ``n_chars`` for every row.

    A null or empty page, or one without words, gives an empty text.
    """
    weights = weights or learn_weights(pages, html_col)
    others = [name for name in pages.columns if name not in (html_col, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(html, weights) for html in batch.column(len(others)).to_pylist()]
            columns = [*batch.columns[: len(others)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "text", "n_chars"])

    source = pages.select(*others, html_col)
    added = [StructField("text", StringType()), StructField("n_chars", LongType())]
    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], *added]))
