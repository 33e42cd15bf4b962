"""The main text of web pages, as the maximum-scoring stretch of their words and tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^>]*+)>|<[!?][^>]*+>|(?P<text>[^<]++|<)""",
    re.I | re.S,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
MARK_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br td th".split())
#: Elements that a new one of their kind ends.
SELF_ENDING = frozenset("p li tr dt dd".split())
LANDMARKS = frozenset({"article", "main"})
#: Elements that never hold main text.
ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, an id or a role that tell the same, and those that tell of main text in spite of them.
ASIDE_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus "
    "colophon foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion recommended related replies reply "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar widget".split()
)
MAIN_MARKS = frozenset("article body content entry main page post story text wrapper container layout".split())
ALWAYS_ASIDE = frozenset("ad ads advert adverts advertisement comment comments sponsored".split())
#: Of the former, words that mean something else in longer names, as in share-holders: there, long prose outweighs them.
DOUBTFUL = frozenset("discussion header promotion reply replies respond search share skip social tags".split())
PROSE_WORDS = 20

#: What a tag costs, in words, before labelled pages are seen: the cost, as if found so often.
PRIOR_COST, PRIOR_COUNT = 0.5, 20.0
TAG_COST = 4.0
#: What a word in a menu, an advert and the like scores: an article may go on behind it.
ASIDE_WORD = -0.01


class Element(NamedTuple):
    tag: str
    aside: bool
    landmark: bool
    doubt: int


class Piece(NamedTuple):
    """A tag without text, or text without a tag; `aside` if it belongs to a menu, an advert and the like."""

    tag: str
    text: str
    aside: bool
    landmark: bool
    depth: int


def is_aside(tag: str, attributes: str, in_landmark: bool) -> bool | None:
    """Whether an element holds something other than main text; None if only its text can tell."""
    if tag in ASIDE_TAGS or (tag == "header" and not in_landmark):
        return True
    if tag in ("html", "body", "main") or not attributes:
        return False
    names = [{w.lower() for w in MARK_WORD.findall(name)} for m in MARKS.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]
    marks = set().union(*names)
    if marks & ALWAYS_ASIDE:
        return True
    if tag in ("header", "article") or marks & MAIN_MARKS or not marks & ASIDE_MARKS:
        return False
    return True if any(n & ASIDE_MARKS and (n <= ASIDE_MARKS or n & ASIDE_MARKS - DOUBTFUL) for n in names) else None


def pieces(html: str) -> list[Piece]:
    """The pieces of a page in order. Elements left open end with the one around them."""
    found: list[tuple[Piece, int]] = []
    open_, count = [Element("", False, False, 0)], Counter[str]()
    # Doubtful elements by number: the one around each, and whether it holds prose.
    around, prose = [0], [True]
    for m in TOKEN.finditer(html):
        here = open_[-1]
        if m["text"]:
            if not here.aside and len(m["text"].split()) >= PROSE_WORDS:
                doubt = here.doubt
                while not prose[doubt]:
                    prose[doubt], doubt = True, around[doubt]
            found.append((Piece("", m["text"], here.aside, here.landmark, len(open_)), here.doubt))
        elif m["tag"]:
            tag = m["tag"].lower()
            if m["end"]:
                while count[tag]:
                    ended = open_.pop().tag
                    count[ended] -= 1
                    if ended == tag:
                        break
            elif tag not in VOID and not m["attributes"].endswith("/"):
                if tag not in INLINE and here.tag in ({"p", tag} & SELF_ENDING):
                    count[open_.pop().tag] -= 1
                around_it = open_[-1]
                own = is_aside(tag, m["attributes"], around_it.landmark)
                doubt = around_it.doubt
                if own is None and not around_it.aside:
                    around.append(doubt)
                    prose.append(False)
                    doubt = len(around) - 1
                aside = around_it.aside or bool(own)
                if tag not in INLINE | {"html", "body", "p"} or aside > around_it.aside or doubt != around_it.doubt:
                    open_.append(Element(tag, aside, around_it.landmark or (tag in LANDMARKS and not aside), doubt))
                    count[tag] += 1
            found.append((Piece(tag, "", open_[-1].aside, here.landmark, len(open_)), open_[-1].doubt))
    hidden = [False]
    for number in range(1, len(around)):
        hidden.append(hidden[around[number]] or not prose[number])
    return [piece._replace(aside=True) if hidden[doubt] else piece for piece, doubt in found]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """(first, end) of the neighbouring scores with the highest sum, the first of several; nothing if none is above 0."""
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
        elif total < 0:
            total, start = 0.0, i + 1
    return best_range


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The text of the best stretch, an empty line between its blocks.

    A word scores 1 and a tag what it costs. Words in menus, footers, adverts and the like
    score next to nothing and are left out of the stretch's text too. If a page has more
    words inside article or main elements than outside, tags cost nothing inside, and words
    outside score as badly as those inside do well. Articles that hold less than a quarter of
    the words are teasers of other pages, which count as adverts do. The stretch then grows to the edges of the element
    that it lies in, below the body.
    """
    page = [p._replace(text=unescape(p.text)) for p in pieces(html or "")]
    words = [0 if p.aside else len(p.text.split()) for p in page]
    inside = sum(n for p, n in zip(page, words, strict=True) if p.landmark)
    marked = inside > 0 and 2 * inside >= sum(words)
    if 4 * inside < sum(words):
        page = [p._replace(aside=True) if p.landmark else p for p in page]

    def score(piece: Piece) -> float:
        if piece.tag:
            return 0.0 if marked and piece.landmark else -TAG_COST if piece.tag in LANDMARKS else -costs.get(piece.tag, PRIOR_COST)
        return len(piece.text.split()) * (ASIDE_WORD if piece.aside else -1.0 if marked and not piece.landmark else 1.0)

    first, last = best_stretch([score(p) for p in page])
    level = min((p.depth for p in page[first:last] if p.text.strip() and not p.aside), default=1)
    while level > 1 and first > 0 and page[first - 1].depth >= level:
        first -= 1
    while level > 1 and last < len(page) and page[last].depth >= level:
        last += 1
    blocks, line = [], []
    for p in page[first:last]:
        if p.tag and p.tag not in INLINE:
            blocks.append("".join(line))
            line = []
        elif p.tag in ("br", "td", "th"):
            line.append(" ")
        elif not p.aside and (p.landmark or not marked):
            line.append(p.text)
    return "\n\n".join(x for x in (" ".join(b.split()) for b in [*blocks, "".join(line)]) if x)


def tag_costs(pages: DataFrame, html_col: str = "html", most_pages: int = 2_000) -> dict[str, float]:
    """What each tag costs, learned from labelled pages: those that mark their main text as an article.

    A tag costs more the more often it lies outside the articles. The labelled pages with the
    `most_pages` smallest hashes are read, copies of them included; only hashes are compared to
    find them. A table without labelled pages gives no costs, and all tags then cost the same.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                seen.update((p.tag, p.landmark) for p in pieces(html) if p.tag)
        yield pa.RecordBatch.from_pydict({"tag": [t for t, _ in seen], "inside": [x for _, x in seen], "n": list(seen.values())}, pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    labelled = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<article")).withColumn("order", F.xxhash64("html"))
    last = labelled.select("order").distinct().orderBy("order").limit(most_pages).agg(F.max("order")).first()[0]
    if last is None:
        return {}
    found: dict[str, Counter[bool]] = {}
    sample = labelled.where(F.col("order") <= last).select("html")
    for row in sample.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag", "inside").sum("n").collect():
        found.setdefault(row[0], Counter())[row[1]] += row[2]
    return {tag: (PRIOR_COST * PRIOR_COUNT + TAG_COST * n[False]) / (PRIOR_COUNT + n.total()) for tag, n in found.items()}


def extracted(html: Column, costs: dict[str, float]) -> Column:
    """The main text of each page, repeated ones included; null and empty html give an empty text."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py(), costs) for x in pages], pa.string())

    return run(html)
