"""The main text of web pages, without the templates of their sites.

A menu, footer or notice is the same on many pages of a site. Every part of a page
is hashed with all that it contains, the hashes are counted per host, and parts that
recur on many pages with otherwise different text are deleted. What a site has too few
pages to show is told by the names of elements and classes. If what is left has an
``article`` or ``main`` element, its text is the page's text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import arrow_type, map_rows, stored
from .hosts import host_of

PAGES = 5
"""Pages of a host on which a template stands, at least."""

DIFFERENT = 0.3
"""Share of a template's pages that differ in their longest block, at least; copies of one article don't."""

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)

PARTS = set("article aside details dialog div dl fieldset footer form header main menu nav ol search section table ul".split())
"""Elements that can be a template."""

NEVER_TEXT = set(
    "aside audio button canvas dialog footer head iframe menu nav noscript object search select svg template textarea title video".split()
)
BLOCKS = PARTS | NEVER_TEXT | set(
    "address blockquote body caption center dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html legend li"
    " option p pre summary tbody td tfoot th thead tr".split()
)
BESIDE_TEXT = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter"
    " notice notices pager pagination popup promo promotion related replies reply respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
"""Words in the class, id or role of elements that stand beside the text."""


@dataclass
class Part:
    """An element with the blocks ``start`` to ``end`` (excluded) of a page."""

    tag: str
    aside: bool
    start: int
    mark: int
    end: int = 0
    hash: int = 0

    def holds(self, others: list[Part]) -> bool:
        """Whether all of ``others`` lie within this part."""
        return all(self.start <= p.start and p.end <= self.end for p in others)


def _names(attributes: str) -> set[str]:
    """The words in the names that an element bears; ``has-menu`` says something of what is around."""
    values = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    return {w for v in values if not v.startswith(("has-", "with-", "no-")) for w in re.split("[^a-z]+", v)}


def read_page(html: str) -> tuple[list[str], list[Part]]:
    """The text blocks of a page in order, and its parts, inner ones first."""
    blocks: list[str] = []
    seen: list[str] = []  # tags and blocks, to be hashed
    text: list[str] = []
    open_: list[Part] = []
    parts: list[Part] = []

    def end_block() -> None:
        if words := "".join(text).split():
            blocks.append(" ".join(words))
            seen.append(blocks[-1])
        text.clear()

    def close(down_to: int) -> None:
        while len(open_) > down_to:
            part = open_.pop()
            part.end = len(blocks)
            if part.end > part.start:
                part.hash = xxhash.xxh64_intdigest("\n".join(seen[part.mark :])) - (1 << 63)
                parts.append(part)

    at = 0
    for token in _TOKEN.finditer(html):
        if at < token.start():
            text.append(unescape(html[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if token["end"]:
            close(next((i for i in reversed(range(len(open_))) if open_[i].tag == tag), len(open_)))
            continue
        if tag == "body":
            close(0)
        if open_ and open_[-1].tag == tag and tag in ("p", "li", "option"):
            close(len(open_) - 1)  # such elements often have no end
        attributes = token["attributes"]
        names = _names(attributes) if attributes else set()
        aside = bool(names & BESIDE_TEXT) or bool(attributes and _HIDDEN.search(attributes))
        if tag in ("header", "form") or "header" in names:
            aside = aside or not any(p.tag in ("article", "main") for p in open_)
        if (tag in PARTS or tag in NEVER_TEXT or aside) and tag not in ("html", "body", "main"):
            open_.append(Part(tag, aside, len(blocks), len(seen)))
        elif tag == "main":
            open_.append(Part(tag, False, len(blocks), len(seen)))
        seen.append(f"<{tag}>")
    if at < len(html):
        text.append(unescape(html[at:]))
    end_block()
    close(0)
    return blocks, parts


def _candidates(blocks: list[str], parts: list[Part]) -> list[Part]:
    """The parts that can be a template: all but those with the page's longest block or the only article."""
    longest = max(range(len(blocks)), key=lambda i: len(blocks[i]), default=0)
    texts = _articles(parts) or [p for p in parts if p.tag == "main"]
    return [p for p in parts if p.tag in PARTS and not p.start <= longest < p.end and not (texts and p.holds(texts))]


def _articles(parts: list[Part]) -> list[Part]:
    """Articles that stand in no other article."""
    found: list[Part] = []
    for part in reversed(parts):  # outer ones first
        if part.tag == "article" and not part.aside and not any(a.holds([part]) for a in found):
            found.append(part)
    return found


def _sample(block: str) -> int:
    """The lowest hash of three words in a row: alike blocks mostly share it."""
    words = block.encode().split()
    return min(crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2)))


def page_parts(html: str) -> list[tuple[int, int]]:
    """The hash of each part that can be a template, with a sample of the page's longest block."""
    blocks, parts = read_page(html)
    found = _candidates(blocks, parts)
    sample = _sample(max(blocks, key=len)) if found else 0
    return [(p.hash, sample) for p in found]


def main_text(html: str, templates: set[int]) -> tuple[str, int]:
    """The page's text without the given templates and without what is named as standing beside it; how many of its parts were templates."""
    blocks, parts = read_page(html)
    kept = [True] * len(blocks)

    def drop(part: Part) -> None:
        kept[part.start : part.end] = [False] * (part.end - part.start)

    found = [p for p in _candidates(blocks, parts) if p.hash in templates] if templates else []
    for part in found:
        drop(part)
    for part in parts:
        if part.tag in NEVER_TEXT or part.aside and part.tag == "article":
            drop(part)
    left = [p for p in parts if any(kept[p.start : p.end])]
    chosen = _articles(left) or [p for p in left if p.tag == "main"]
    for part in parts:
        if part.aside and not (chosen and part.holds(chosen)):
            drop(part)
    if chosen:
        inside = {i for p in chosen for i in range(p.start, p.end)}
        kept = [k and i in inside for i, k in enumerate(kept)]
    return " ".join(b for b, k in zip(blocks, kept) if k), len(found)


def extract_texts(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Each page's ``id``, ``url``, main ``text`` and how many of its parts were ``template_parts``.

    White space within a block counts as one space, and blocks are joined by one space.
    A null or empty page has an empty text. Pages whose url names no host count as one
    site. Repeated rows are kept, and count as pages.
    """
    keyed = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), host_of(url_col).alias("host"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    )
    id_type = arrow_type(pages, id_col)

    def parts(ids: list, hosts: list[str], texts: list[str]):
        return ((i, h, *part) for i, h, text in zip(ids, hosts, texts) for part in set(page_parts(text)))

    seen = stored(
        map_rows(keyed.select("id", "host", "html"), parts, pa.schema({
            "id": id_type, "host": pa.string(), "part": pa.int64(), "others": pa.int64(),
        })),
        "page-parts",
    )
    recurring = (
        seen.groupBy("host", "part", "others").count()
        .groupBy("host", "part").agg(F.sum("count").alias("pages"), F.count("*").alias("texts"))
        .where((F.col("pages") >= PAGES) & (F.col("texts") >= F.greatest(F.lit(PAGES), DIFFERENT * F.col("pages"))))
    )
    by_page = seen.join(recurring, ["host", "part"]).groupBy("id", "host").agg(F.collect_set("part").alias("templates"))
    p, t = keyed.alias("p"), by_page.alias("t")
    same = F.col("p.id").eqNullSafe(F.col("t.id")) & (F.col("p.host") == F.col("t.host"))
    marked = p.join(t, same, "left").select("p.id", "url", "html", "templates")

    def texts(ids: list, urls: list, pages_: list[str], templates: list[list[int] | None]):
        return ((i, u, *main_text(h, set(t or ()))) for i, u, h, t in zip(ids, urls, pages_, templates))

    return map_rows(marked, texts, pa.schema({
        "id": id_type, "url": pa.string(), "text": pa.string(), "template_parts": pa.int32(),
    }))
