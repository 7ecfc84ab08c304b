"""Main text of web pages, by removing each site's template.

Menus, banners and notices of a site repeat on its pages. Every element is hashed with all it
contains; Spark counts on how many different pages of a host each hash occurs, and elements on
a good share of them are deleted. Pages count as different by their longest
text, so copies of one article do not look like a template. What only one page has cannot
recur: elements that name themselves as menu, advert, form, comment and so on go too.

Within an article, boxes, lists and sections that recur are deleted. Its headings and paragraphs are text even if
many pages have the same ones, such as "References"; they only go with a box around them.

Every page is parsed once. Its text blocks are stored with the hash of the innermost element around them that can be
template: where an element recurs, all within it recurs too, so the innermost one decides for all around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editflow.llm.url_filter import host_of
from editflow.session import materialize
from editflow.sources.tables import read_table

# An element is part of a host's template if it occurs on this share of the host's different pages,
# and on so many at least.
RECURRING_SHARE, LEAST_PAGES = 0.25, 3

# Quotes count only where a value starts. Nothing read is given up again, so a page is read once from end to end.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")
UNSHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
SPACE = re.compile(r"\s+")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr output picture q rb "
    "rp rt rtc ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Content of these is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
NOT_TEXT = RAW | set("head nav footer aside button select svg canvas object audio video dialog menu".split())
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Within an article these are text, not boxes that a template puts there.
PROSE = INLINE | HEADINGS | set(
    "address blockquote caption dd dt figcaption li p pre summary tbody td tfoot th thead tr".split()
)
# These hold the whole page.
WRAPPERS = {"", "html", "body", "form"}
# A form with one of these inside is wrapped around the page and no form to fill in.
PAGE_PARTS = MAIN | {"h1", "header", "nav", "footer"}
# Whole names in class, id or role of elements that are not part of an article.
NOT_TEXT_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# An opening tag that ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}


class Element:
    """``main`` is 2 within an article, 1 if the article is named as something else or lies in such an element.

    ``body`` tells whether there is more text inside than headings.
    """

    __slots__ = ("tag", "removed", "named", "main", "form", "wraps", "parts", "hash", "body", "part")

    def __init__(self, tag: str, removed: bool, named: bool, main: int, form: Element | None, label: str):
        self.tag, self.removed, self.named, self.main, self.parts = tag, removed, named, main, [label]
        self.form, self.wraps, self.hash = self if tag == "form" else form, False, 0
        self.body, self.part = False, None

    @property
    def dropped(self) -> bool:
        return self.removed or self.named

    @property
    def can_recur(self) -> bool:
        """Whether a template can consist of this element."""
        return self.tag not in WRAPPERS and (not self.main or (self.body and self.tag not in PROSE))


def read_attributes(source: str) -> tuple[set[str], bool]:
    """The names in class, id and role, and whether the element is hidden."""
    names, hidden = set(), False
    for name, double, single, bare in ATTRIBUTE.findall(source):
        name, value = name.lower(), double or single or bare
        if name in ("class", "id", "role"):
            names.update(value.lower().split())
        elif name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            hidden = True
        elif name == "style" and UNSHOWN.search(value):
            hidden = True
    return names, hidden


class Page:
    """Text blocks of a page, each with the element it lies in."""

    def __init__(self, source: str):
        self.found: list[tuple[str, Element]] = []
        self.stack = [Element("", False, False, 0, None, "")]
        self.elements: list[tuple[Element, Element]] = []  # with the one above, which comes earlier
        self.open: Counter[str] = Counter()  # elements in the stack by tag
        self.text: list[str] = []
        at, last = 0, source.rfind(">") + 1  # beyond it there is no tag
        while match := TAG.search(source, at, last):
            self._add_text(source[at : match.start()])
            at = match.end()
            if not match[2]:
                if match[0].startswith("<!--") and not match[0].endswith("-->"):
                    at = len(source)
                continue
            tag = match[2].lower()
            if match[1]:
                self._close(tag)
                continue
            self._open(tag, match[3])
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(source, at)
                at = end.start() if end else len(source)
        self._add_text(source[at:])
        self._end_block()
        while len(self.stack) > 1:
            self._pop()
        for element, above in self.elements:
            element.part = element if element.can_recur else above.part

    def _add_text(self, text: str) -> None:
        if text and not self.stack[-1].dropped:
            self.text.append(text)
        if text:
            self.stack[-1].parts.append(text)

    def _end_block(self) -> None:
        if self.text:
            block = SPACE.sub(" ", html.unescape("".join(self.text))).strip()
            self.text = []
            if block:
                self.found.append((block, self.stack[-1]))
                if not any(self.open[tag] for tag in HEADINGS):
                    for element in reversed(self.stack):
                        if element.body:
                            break
                        element.body = True

    def _open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_block()
            while self.stack[-1].tag == "p" or self.stack[-1].tag in ENDS.get(tag, ()) or (
                self.stack[-1].tag in INLINE and self.open["p"]
            ):
                self._pop()
        elif tag == "br":
            self._add_text(" ")
        if tag in EMPTY:
            return
        above = self.stack[-1]
        names, hidden = read_attributes(attributes) if attributes and not attributes.isspace() else (set(), False)
        named = above.named or (tag not in ("html", "body") and bool(names & NOT_TEXT_NAMES))
        main = above.main
        if tag in MAIN and not main:  # a name alone does not take the article away
            main, named = 1 if named else 2, False
        removed = above.removed or hidden or tag in NOT_TEXT or (tag == "header" and not main)
        if above.form and tag in PAGE_PARTS:
            above.form.wraps = True
        self.open[tag] += 1
        self.stack.append(Element(tag, removed, named, main, above.form, f"<{tag} {' '.join(sorted(names))}>"))
        self.elements.append((self.stack[-1], above))

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        element.hash = xxhash.xxh64_intdigest("".join(element.parts)) - 2**63
        self.stack[-1].parts.append(f"{element.hash}")
        return element.tag

    def blocks(self) -> list[tuple[str, int | None]]:
        """The text blocks of the article, or of the whole page if it has none, and the hash that tells if each is template."""
        shown = [(text, inner) for text, inner in self.found if not inner.form or inner.form.wraps]
        best = max((inner.main for _, inner in shown), default=0)
        return [(text, inner.part and inner.part.hash) for text, inner in shown if inner.main == best]


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``longest`` text and ``blocks`` of every row; a block has its text and the element around it."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Page(source).blocks() for source in batch["html"]]
            longest = [max((text for text, _ in blocks), key=len, default="") for blocks in found]
            yield pd.DataFrame({
                "page_id": batch["page_id"], "url": batch["url"], "host": batch["host"],
                "longest": [xxhash.xxh64_intdigest(text) - 2**63 for text in longest],
                "blocks": [[{"text": text, "element": element} for text, element in blocks] for blocks in found],
            })

    return pages.select(
        "page_id", "url", F.xxhash64(host_of(F.col("url"))).alias("host"), F.coalesce("html", F.lit("")).alias("html")
    ).mapInPandas(
        parse, "page_id long, url string, host long, longest long, blocks array<struct<text:string,element:long>>"
    )


def find_templates(parsed: DataFrame) -> DataFrame:
    """``host`` and ``template``: hashes of the elements that recur on the pages of a host.

    A template is short: its elements are on a good share of the pages, so there are only a few times as many as on one page.
    """
    found = parsed.select("host", "longest", F.explode("blocks.element").alias("element")).where("element is not null")
    sizes = parsed.select("host", "longest").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    return (
        found.distinct().groupBy("host", "element").count().where(F.col("count") >= LEAST_PAGES)
        .join(sizes, "host").where(F.col("count") >= RECURRING_SHARE * F.col("pages"))
        .groupBy("host").agg(F.collect_set("element").alias("template"))
    )


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Character references are decoded, white space within a block is one space, blocks are
    joined by line breaks. A null or empty page has an empty text. Repeated rows are extracted
    each, extra columns are ignored, an empty table gives no rows.
    """
    parsed = materialize(spark, parse_pages(pages), "parsed-pages")
    # Stored first, so that Spark knows its size and sends a small table to the pages instead of moving all texts.
    templates = materialize(spark, find_templates(parsed), "page-templates")
    own = F.filter("blocks", lambda block: ~F.coalesce(F.array_contains("template", block["element"]), F.lit(False)))
    return (
        parsed.join(templates, "host", "left")
        .select("page_id", "url", F.array_join(F.transform(own, lambda block: block["text"]), "\n").alias("text"))
        .select("*", F.char_length("text").cast("long").alias("n_chars"))
    )


def extract_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_pages(spark, read_table(spark, tables_dir, "pages"))
