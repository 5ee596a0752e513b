"""Main text of web pages by tree scoring, as in Readability.

Every block of text passes points to the elements around it: one, one for each
comma and up to three for its length.  An element's score is discounted by the
share of its text that is links.  The article is the ``article`` or ``main`` around
the best element, or else that element itself, with those siblings that score like
it and the headings, paragraphs, lists and sections beside it that aren't mostly
links.  Menus, adverts and other page furniture inside or around it are left out.
Names of classes mark furniture only where they can't mean the page's frame: never
around the article, or around most of the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slowship.sources.tables import table_path

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style noscript template title iframe object svg math canvas audio video select button textarea".split())
#: Elements, roles and words of class or id that mark page furniture.
FURNITURE_TAGS = frozenset("head nav footer aside menu dialog".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert".split())
FURNITURE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs colophon consent cookie cookies copyright footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promotion related share sharing sidebar "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that mark what readers wrote below the article.
COMMENT_WORDS = frozenset("comment comments discussion disqus replies responses".split())
#: First words of names that tell what an element is a part of, or what it has, rather than what it is.
PART_WORDS = frozenset("article entry has no page post story with without".split())
#: Elements that are the article or hold it, whatever they are called.
CONTENT_TAGS = frozenset("html body main article".split())
#: An open element that the start of another one ends, and where the search for it stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
#: Points reach this many elements upwards: all, a half, then a sixth, a ninth ...
LEVELS = 5
#: Share of the best score that makes a sibling part of the article.
SIBLING_SHARE = 0.2
#: Siblings that pass their points on or may be short: their own text decides, if less than this share of it is links.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 hgroup ul ol dl blockquote pre table figure".split())
MAX_LINKS = 0.25
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile("[a-z]+")
_COPYRIGHT = re.compile(r"(?i)(©|\(c\)|copyright (©|\(c\)|\d{4})).{0,200}|.{0,200}all rights reserved\.?")


class _Element:
    __slots__ = ("tag", "parent", "mark", "size", "heading", "holds_article", "furniture", "points", "text", "links", "kept")

    def __init__(self, tag: str, parent: _Element | None, mark: str):
        self.tag, self.parent, self.mark = tag, parent, mark  # mark: '', 'tag', 'name' or 'comments'
        self.size, self.heading = 0, int(tag[1]) if tag in HEADINGS else 9  # of all the text inside
        self.holds_article = self.furniture = False
        self.points, self.text, self.links, self.kept = 0.0, 0, 0, False

    def score(self) -> float:
        return self.points * (1 - self.links / self.text) if self.text else 0.0


class _Page(HTMLParser):
    """Collects the blocks of text with the block elements that hold them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.here = _Element("", None, "")
        self.elements = [self.here]
        self.open = {}  # number of open elements by tag
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[_Element, str, int]] = []
        self.hidden, self.in_link = None, False

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((self.here, text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def leave(self, tags: set[str], stop: set[str] | tuple = ()) -> None:
        """Close the innermost open element of ``tags`` and all inside it, unless one of ``stop`` comes first."""
        if any(self.open.get(t) for t in tags):
            element = self.here
            while element.parent and element.tag not in tags:
                if element.tag in stop:
                    return
                element = element.parent
            while self.here is not element.parent:
                self.open[self.here.tag] -= 1
                self.here = self.here.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden:
            return
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in HIDDEN:
            self.hidden = tag
        elif tag in BLOCKS:
            self.end_block()
            self.leave({"p"}, {"table", "td", "button"})
            if tag in ENDS:
                self.leave(*ENDS[tag])
            if tag != "hr":
                self.here = _Element(tag, self.here, self.mark(tag, dict(attrs)))
                self.elements.append(self.here)
                self.open[tag] = self.open.get(tag, 0) + 1

    def mark(self, tag: str, attrs: dict) -> str:
        """How the element is marked as furniture: by its tag or role, by a name, as readers' comments, or not at all."""
        if tag in CONTENT_TAGS:
            return ""
        if tag in FURNITURE_TAGS or attrs.get("role") in FURNITURE_ROLES or tag == "header" and not self.open.get("article"):
            return "tag"  # an article's own header holds its title
        names = [_WORDS.findall(name) for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()]
        if any(not COMMENT_WORDS.isdisjoint(name) for name in names):
            return "comments"
        marked = [not FURNITURE_WORDS.isdisjoint(name) and name[0] not in PART_WORDS for name in names]
        # A paragraph or heading can be a notice of the article's own, so all of its names must agree.
        return "name" if tag == "form" or marked and (all(marked) if tag in TEXT_TAGS else any(marked)) else ""

    def find_furniture(self) -> None:
        """Decide which elements are furniture, now that the whole page is known."""
        for element, text, _ in self.blocks:
            element.size += len(text)
        for element in reversed(self.elements[1:]):
            element.parent.size += element.size
            element.parent.heading = min(element.parent.heading, element.heading)
        articles = [e for e in self.elements if e.tag in ("article", "main")]
        for element in articles:
            if element.tag == "main" or element.heading == 1 or len(articles) == 1:
                while element and not element.holds_article and (element.mark != "comments" or element.heading == 1):
                    element.holds_article = True
                    element = element.parent
        for element in self.elements[1:]:
            frame = element.holds_article or element.mark == "name" and element.heading < 9 and 2 * element.size >= self.elements[0].size
            element.furniture = element.parent.furniture or bool(element.mark) and not frame

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN and tag in ("svg", "math", "iframe", "object"):
            return
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden:
                self.hidden = None
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by two line breaks; empty if there is none."""
    page, html = _Page(), html or ""
    page.feed(html)
    if page.rawdata.startswith("<!--"):  # a comment that never ends holds the rest of the page
        page.rawdata = ""
    page.close()
    page.end_block()
    page.find_furniture()
    blocks = [b for b in page.blocks if not b[0].furniture]
    if not blocks:
        return ""
    for element, text, linked in blocks:
        element.text += len(text)
        element.links += linked
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        # A paragraph passes its points on; loose text counts for the element that holds it.
        holder = element if element.tag in CONTENT_TAGS or element.tag in ("div", "section", "") else element.parent
        for level in range(LEVELS):
            if holder is None:
                break
            holder.points += points / (1, 2, 6, 9, 12)[level]
            holder = holder.parent
    for element in reversed(page.elements):
        if element.parent:
            element.parent.text += element.text
            element.parent.links += element.links
    best = max(page.elements, key=_Element.score)
    least = SIBLING_SHARE * best.score()
    around = best
    while around and around.tag not in ("article", "main"):
        around = around.parent
    whole = around or best
    # What stands in the body beside a marked article is the site's, not the article's.
    beside = TEXT_TAGS | ({"section"} & {whole.tag})
    if around and around.parent.tag in ("body", "html", ""):
        beside = frozenset() if whole.heading == 1 else frozenset(["h1"])  # but a title may stand before it
    for element in page.elements:
        element.kept = element is whole or bool(element.parent) and (
            element.parent.kept or element.parent is whole.parent and least > 0 and (
                element.score() >= least or element.tag in beside and element.links < MAX_LINKS * element.text))
    article = [text for element, text, _ in blocks if element.kept and (around or not _COPYRIGHT.fullmatch(text))]
    return "\n\n".join(article or [text for _, text, _ in blocks])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars, its number of code points.  A null or
    empty html, and one without an article, give an empty text.  Markup that is
    cut off or not closed is read as browsers do.  Repeated rows are read alike;
    other columns are ignored.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch["html"]]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")


def extract_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of the ``pages`` table under ``root``."""
    return extract_pages(spark.read.parquet(table_path(root, "pages")))
