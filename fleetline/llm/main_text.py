"""Extract the main text of web pages by composite text density.

Each element's density is its characters per tag, lowered by the share of them
in links.  The element whose children's densities add up to most holds the
article.  Elements beside the path from it to the body join in if they are as
dense as the thinnest element on that path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "math", "canvas"}
BESIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li",
    "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that end where one of the same group begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
#: Words in class or id that name what is not the article.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


class Element:
    __slots__ = ("tag", "parent", "children", "hidden", "suspect", "beside", "plain", "chars", "linked", "tags", "links",
                 "first", "last", "density")

    def __init__(self, tag: str, parent: Element | None, hidden: bool, suspect: bool, first: int):
        self.tag, self.parent, self.hidden, self.suspect, self.first = tag, parent, hidden, suspect, first
        self.beside = hidden
        self.children: list[Element] = []
        self.plain = self.chars = self.linked = self.tags = self.links = self.last = 0
        self.density = 0.0


class Page(HTMLParser):
    """Elements and text blocks of a page, and which elements are beside the article."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.body = self.at = Element("body", None, False, False, 0)
        self.elements = [self.body]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self.unseen: list[str] = []
        self.feed(html)
        self.close()
        while self.at is not None:
            self._leave()
        self._leave_out()

    def _leave_out(self) -> None:
        """Leave out what looks like no article, unless it holds most of the text or the longest article or main element."""
        for e in reversed(self.elements):
            e.plain += e.chars - e.linked
            if e.parent is not None:
                e.parent.plain += e.plain
        around, at = set(), max((e for e in self.elements if e.tag in ("article", "main")), key=lambda e: e.plain, default=self.body)
        while at.parent is not None:
            at = at.parent
            around.add(at)
        for e in self.elements[1:]:
            few = 2 * e.plain <= self.body.plain and e not in around
            e.beside = e.hidden or e.parent.beside or e.suspect and few
            if e.beside:
                e.chars = e.linked = 0

    def _leave(self) -> None:
        element = self.at
        element.last = len(self.blocks)
        if element.tag in BLOCKS:
            self.blocks.append([])
        self.at = element.parent

    def _end(self, tags: set[str], until: set[str]) -> None:
        """Leave the innermost element of ``tags`` unless one of ``until`` is around it."""
        element = self.at
        while element is not self.body and element.tag not in tags and element.tag not in until:
            element = element.parent
        if element is not self.body and element.tag in tags:
            while self.at is not element:
                self._leave()
            self._leave()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in UNSEEN and tag != "head":
            if not self.unseen or self.unseen[0] == tag:
                self.unseen.append(tag)
            return
        if self.unseen or tag in ("html", "body", "head"):
            return
        if tag in EMPTY:
            self.handle_data(" ")
            if tag == "hr":
                self.blocks.append([])
            return
        if tag in BLOCKS:
            self._end({"p"}, {"button", "table", "td", "th", "li", "div", "article", "section"})
        if tag in ENDS:
            self._end(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in BLOCKS:
            self.blocks.append([])
        named = any(k in ("class", "id", "role") and v and NAMES.search(v) for k, v in attrs)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        top = tag == "header" and not self._inside({"article", "main"})
        suspect = tag in BESIDE or top or named and (tag not in ("article", "main") or self._inside({"article", "main"}))
        element = Element(tag, self.at, self.at.hidden or hidden, suspect, len(self.blocks) - 1)
        self.at.children.append(element)
        self.elements.append(element)
        self.at = element

    def _inside(self, tags: set[str]) -> bool:
        element = self.at
        while element is not None and element.tag not in tags:
            element = element.parent
        return element is not None

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag not in EMPTY and tag not in ("html", "body", "head"):
            self._end({tag}, {"td", "th"} - {tag} if tag not in ("table", "tr", "tbody") else set())

    def handle_data(self, data: str) -> None:
        if self.unseen or self.at.hidden:
            return
        self.blocks[-1].append((self.at, data))
        n = len(data.strip())
        self.at.chars += n
        if n and self._inside({"a"}):
            self.at.linked += n


def _densities(page: Page) -> None:
    for e in reversed(page.elements):
        e.links += e.tag == "a"
        if e.parent is not None and not e.beside:
            up = e.parent
            up.chars += e.chars
            up.linked += e.linked
            up.tags += e.tags + 1
            up.links += e.links
    share = page.body.linked / max(page.body.chars, 1)
    for e in page.elements:
        if e.chars:
            tags, links, linked = max(e.tags, 1), max(e.links, 1), max(e.linked, 1)
            base = math.log(e.chars / max(e.chars - e.linked, 1) * e.linked + share * e.chars + math.e)
            e.density = e.chars / tags * math.log(max(e.chars / linked * tags / links, 1.0) + 1e-9) / base if base > 0 else 0.0


def main_text(html: str) -> str:
    """The article's text: blocks in page order, one per line, white space made single blanks."""
    page = Page(html)
    _densities(page)
    best = max(page.elements, key=lambda e: (sum(c.density for c in e.children if not c.beside), e.density))
    around = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    chosen, thinnest, at = [best], best.density, best
    while at.parent is not None:
        thinnest = min(thinnest, at.parent.density)
        at = at.parent
    at = best
    while at.parent is not None:
        chosen += [c for c in at.parent.children if c is not at and not c.beside and c.chars and c.density >= thinnest > 0
                   and around is None]
        at = at.parent
    wanted = sorted({i for e in chosen for i in range(e.first, e.last)})
    lines = (" ".join("".join(x for e, x in page.blocks[i] if not e.beside).split()) for i in wanted)
    return "\n".join(x for x in lines if x)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            texts = [main_text(x or "") for x in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; a null or empty page has an empty text."""
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        _extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
