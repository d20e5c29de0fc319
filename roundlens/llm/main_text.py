"""Extract the main text of web pages by scoring their element trees.

Every paragraph earns points for its length and its commas and passes them to
its ancestors, fewer with each step up.  Points count less the more of an
element's text stands in links.  The best element is part of the article.  What
holds all of it is the article or main element around, or else the first element
further up that adds more links than plain text; parts of it that consist of
links are left out.  Siblings that score well or continue its text are kept too.  Elements that are
page furniture by their tag, role or class name do not count, unless a form or
a class name marks what holds the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roundlens.llm import arrow_text

#: Elements whose content is never part of an article.
FURNITURE = set("""aside button canvas datalist dialog embed footer head iframe input label menu nav
    noscript object optgroup option script select style svg template textarea title""".split())
#: Class names, ids and roles that mark such elements.
FURNITURE_NAMES = set("""ad ads adbox advert advertisement adverts alert author-box banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr hidden login masthead
    menu modal nav navbar navigation newsletter notice notices overlay pagination paywall popup promo promoted
    promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor
    sponsored subscribe tags toolbar widget""".split())
#: Words that may stand beside them in a name, as in site-footer; others, as
#: in has-sidebar or no-comments, make it a name of something else.
NAME_PARTS = set("""area article articles bar block body bottom box button buttons col column container content
    desktop entry form global group header heading icons inner item items left link links list main mobile module
    outer page panel policy post posts primary right row secondary section site slot stories text title top unit
    wrap wrapper x""".split())
#: Names of readers' comments, which may well be longer than the article.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply", "respond"}
#: Ids that mark an element inside an article, too.  Other single words, such
#: as search, are anchors there: manuals give them to sections.
SURE_IDS = COMMENT_NAMES | set("ad ads adbox advert advertisement adverts sponsor sponsored".split())
#: Elements that hold the article by their meaning.
ARTICLES = {"article", "main"}
#: Elements that stay within a line of text.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same group, up to its list or table.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "menu"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "blockquote"}
NAME = re.compile(r"[a-z]+")


def furniture_words(names: str) -> set[str]:
    """The words that make any of the names one of page furniture."""
    found = set()
    for name in names.lower().split():
        words = {name} if name in FURNITURE_NAMES else set(NAME.findall(name))
        if words <= FURNITURE_NAMES | NAME_PARTS:
            found |= words & FURNITURE_NAMES
    return found


class Element:
    __slots__ = ("tag", "parent", "furniture", "mark", "article", "comments", "points", "length", "linked", "blocks",
                 "scorer", "own", "near", "far", "after")

    def __init__(self, tag: str, parent: Element | None, furniture: bool, marked: bool = False,
                 comments: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        # The nearest elements, from this one up, that are marked as furniture
        # by name or as a form, and that are an article.
        self.mark: Element | None = self if marked else parent and parent.mark
        self.article: Element | None = self if tag in ARTICLES else parent and parent.article
        self.comments = comments
        self.points, self.length, self.linked = 0.0, 0, 0
        self.blocks = 0  # blocks with text inside
        # Paragraphs leave their points to what is around them.
        self.scorer: Element = parent.scorer if parent and tag in PARAGRAPHS else self
        self.own, self.near, self.far = 0.0, 0.0, 0.0  # points from here, one step and more steps down
        self.after: Element | None = None  # the block element before this one

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


class PageReader(HTMLParser):
    """Builds the element tree and the blocks of text in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("html", None, False)
        self.every = [self.root]
        self.elements = [self.root]  # without those inside a line
        self.open = Counter(["html"])
        self.latest: dict[Element, Element] = {}  # the last block element inside each element
        self.blocks: list[tuple[Element, str]] = []
        self.found: list[tuple[Element, str, int, float]] = []  # also linked length and points
        self.pieces: list[str] = []
        self.linked, self.link_depth = 0, 0

    def end_block(self) -> None:
        """Close the current block."""
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        linked, self.linked = min(self.linked, len(text)), 0
        if not text or self.here.furniture:
            return
        owner = self.here
        while owner.tag in INLINE and owner.parent:
            owner = owner.parent
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        if owner.tag in HEADINGS or owner.tag == "li":
            points = 0
        self.found.append((owner, text, linked, points))

    def settle(self) -> None:
        """Drop the blocks of marked elements; the others earn their points."""
        lifted = self.lifted_marks() if any(block[0].mark for block in self.found) else set()
        dropped = set()
        for element in self.elements:  # outer ones first
            if element.mark is element and (element not in lifted or element.parent.mark in dropped):
                dropped.add(element)
            element.furniture |= element.mark in dropped
        for owner, text, linked, points in self.found:
            if not owner.furniture:
                self.blocks.append((owner, text))
                owner.length += len(text)
                owner.linked += linked
                owner.blocks += 1
                owner.scorer.own += points
        self.pass_up()

    def pass_up(self) -> None:
        """Add lengths and points up from the leaves: points count in full, then
        by half, then by a quarter, and by a fifth less with each further step.
        """
        for element in reversed(self.every):
            element.points = element.own + element.near / 2 + element.far / 4
            around = element.parent
            if around:
                around.length += element.length
                around.linked += element.linked
                around.blocks += element.blocks
                around.near += element.own
                around.far += element.near + 0.8 * element.far

    def lifted_marks(self) -> set[Element]:
        """Marked elements that hold the article, from the outermost on."""
        lifted, around = set(), {None: []}
        for element in self.elements:
            if element.mark is element:
                around[element] = [*around[element.parent.mark], element]
        depth = [0] * len(self.found)  # how many of the marks around each block are lifted
        while True:
            rest, article, title = 0.0, False, False  # what stands outside of marked elements
            held, articles, titles = {}, set(), set()  # the same of each outermost marked element
            for i, (owner, _, _, points) in enumerate(self.found):
                outer = around[owner.mark]
                if depth[i] < len(outer) and outer[depth[i]] in lifted:
                    depth[i] += 1
                if depth[i] == len(outer):
                    rest += points
                    article |= bool(owner.article and points)
                    title |= owner.tag == "h1"
                    continue
                mark = outer[depth[i]]
                held[mark] = held.get(mark, 0.0) + points
                if points and owner.article and len(around[owner.article.mark]) > depth[i]:
                    articles.add(mark)
                if owner.tag == "h1":
                    titles.add(mark)
            more = {mark for mark, points in held.items() if mark in articles and not article or points > rest * (
                1 if mark in titles and not title else 4) and not (mark.comments and rest)}
            if not more:
                return lifted
            lifted.add(max(more, key=lambda mark: (mark in articles, held[mark])))

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag not in INLINE:
            self.end_block()
            self.close_implied(tag)
            if tag == "hr":
                return
        elif tag == "a":
            self.link_depth += 1
        furniture = self.here.furniture or tag in FURNITURE or (
            tag == "header" and not self.here.article)
        words = set()
        if not furniture and attrs and tag not in ("html", "body", "article", "main"):
            words = furniture_words(" ".join(
                value for key, value in attrs if value and (key in ("class", "role") or key == "id" and (
                    not self.here.article or not value.isalpha() or value.lower() in SURE_IDS))))
            furniture = bool(words) and tag in INLINE
            furniture |= any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)
        self.here = Element(tag, self.here, furniture, tag == "form" or bool(words), not words.isdisjoint(COMMENT_NAMES))
        self.open[tag] += 1
        self.every.append(self.here)
        if tag not in INLINE:
            self.elements.append(self.here)
            self.here.after = self.latest.get(self.here.parent)
            self.latest[self.here.parent] = self.here

    handle_startendtag = handle_starttag

    def leave(self, element: Element) -> None:
        """Close an open element with all that is open inside."""
        while self.here is not element.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph; a list item the one before."""
        closed = CLOSES.get(tag, set()) | {"p"} | (HEADINGS if tag in HEADINGS else set())
        element = self.here
        while element.parent and element.tag not in SCOPES:
            if element.tag in closed:
                self.leave(element)
                if element.tag == "p":
                    break
            elif element.tag not in INLINE and element.tag not in ("td", "th"):
                break
            element = element.parent

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag == "a":
            self.link_depth = max(0, self.link_depth - 1)
        element = self.here if self.open[tag] else None
        while element and element.tag != tag:
            if tag in INLINE and element.tag not in INLINE:
                return
            element = element.parent
        if element is None or element.parent is None:
            return
        if tag not in INLINE:
            self.end_block()
        self.leave(element)

    def handle_data(self, data):
        if not self.here.furniture:
            self.pieces.append(data)
            if self.link_depth:
                self.linked += len(data)


def container(page: PageReader, best: Element) -> tuple[Element, set[Element]]:
    """What holds the whole article of which ``best`` is a part, and the parts
    of it that consist of links.
    """
    if best.article:
        found = best.article
        while found.parent and found.parent.article and (found.tag, found.parent.article.tag) != ("article", "main"):
            found = found.parent.article
        return found, set()
    inside = {}
    for element in page.elements:
        if element.length and element.parent:
            inside.setdefault(element.parent, []).append(element)
    left_out = set()
    while best.parent:
        others = [element for element in inside.get(best.parent, []) if element is not best]
        links = {element for element in others if element.linked > element.length / 2}
        left_out |= {e for e in links if e.tag not in HEADINGS | PARAGRAPHS}
        best = best.parent
        if sum(e.length for e in links) > sum(e.length for e in others) / 2:
            break
    return best, left_out


def is_menu(element: Element) -> bool:
    """Whether a list consists of links and is no list of an article, such as
    its sources: one inside an article element, or under a heading.
    """
    if element.tag not in ("ul", "ol") or element.blocks < 3 or element.linked <= element.length / 2:
        return False
    titled = element.after and element.after.tag in HEADINGS and element.after.length
    return not titled and not (element.article and element.article.tag == "article")


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    page = PageReader()
    page.feed(html or "")
    page.close()
    page.end_block()
    page.settle()
    if not page.blocks:
        return ""
    best = max(page.elements, key=Element.score)
    if best.score() <= 0:
        best = page.root
    best, left_out = container(page, best)
    least = max(1.0, best.score() / 5)
    kept = {best}
    for element in page.elements:
        if element.parent is best.parent and element.parent and best.tag != "main" and not element.furniture:
            dense = element.linked > element.length / 4
            if element.score() >= least or not dense and element.tag in HEADINGS | PARAGRAPHS:
                kept.add(element)
    dropped = left_out | {e for e in page.elements if is_menu(e)}
    wanted = {None: False}
    for element in page.every:  # outer ones first; the nearest decision holds
        wanted[element] = element in kept or element not in dropped and wanted[element.parent]
    return "\n".join(text for element, text in page.blocks if wanted[element])


def add_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``page``, each row of ``pages`` as it was, and ``text``, its main text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by newlines in page order.  Null, empty and
    textless pages have an empty text.
    """
    packed = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, html in arrow_text.slices(batches, f"page.{html_column}"):
            texts = pa.array([main_text(h) for h in html.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page"], texts], ["page", "text"])

    return packed.mapInArrow(extract, StructType([packed.schema["page"]]).add("text", "string"))
