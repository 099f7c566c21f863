"""Main text of web pages by scoring the element tree.

Every text block passes points for its length and commas to its ancestors, less
to those further up; an element loses the share of its points that its link text
has of all its text. The element with most points holds the article. If the page marks articles, the
one around it is kept with its siblings that have a good share of its points, and with headings, paragraphs
and loose text beside it. Otherwise the article grows to the elements around as long as they
add text that is not mostly links, and only menus are left out of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from viewsight.llm.frames import with_columns, with_fields

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are no part of an article wherever they stand.
NEVER_TEXT = frozenset(
    "script style title noscript template nav footer aside button select textarea label iframe object svg canvas dialog menu".split()
)
# Elements that leave a text running; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Start tags that end an open element of the same kind, and how far up it is looked for.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table body article main section div".split())
ARTICLE = frozenset(["article", "main"])
# Words in the class or id of elements that accompany an article; those of reader comments apart.
COMMENTS = re.compile(r"comments?|disqus|replies|respond")
SIDE_NAMES = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|masthead|menu|modal|nav(?!y)\w*|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
# Words before or after them in a name that tells of the layout around: no-sidebar, with-banner, nav-open.
LAYOUT_BEFORE = frozenset("no not has with without".split())
LAYOUT_AFTER = frozenset("open opened closed enabled disabled".split())
NAMED = frozenset("div section ul ol p span table header li dl figure details".split())

SIBLING_SHARE = 0.2
# Text that belongs to the article beside it, unless this share of it is links.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
LINK_SHARE = 0.5


@lru_cache(10_000)
def side_kind(names: str) -> str:
    """"comments", "side" or "" for the class names and id of an element."""
    kinds = set()
    for name in names.lower().split():
        words = re.split("[_-]+", name)
        for i, word in enumerate(words):
            if LAYOUT_BEFORE.isdisjoint(words[:i]) and LAYOUT_AFTER.isdisjoint(words[i + 1 :]):
                kinds.add("comments" if COMMENTS.fullmatch(word) else "side" if SIDE_NAMES.fullmatch(word) else "")
    return "comments" if "comments" in kinds else "side" if "side" in kinds else ""


class Element:
    __slots__ = ("tag", "parent", "hidden", "side", "link", "in_article", "in_comments", "block", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, hidden: bool = False, side: str = ""):
        self.tag, self.parent, self.hidden, self.side = tag, parent, hidden, side
        self.link = tag == "a" or (parent is not None and parent.link)
        self.in_article = tag in ARTICLE or (parent is not None and parent.in_article)
        self.in_comments = side == "comments" or (parent is not None and parent.in_comments)
        self.block: Element = parent.block if parent is not None and tag in INLINE else self
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def above(self) -> Iterator[Element]:
        element: Element | None = self
        while element is not None:
            yield element
            element = element.parent


class Page(HTMLParser):
    """Reads a page into text blocks, each with the element that holds it and the number of its characters in links.

    `elements` has every element after its parent, so sums over all that an element holds take one pass from the end.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None)
        self.elements = [self.at]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in INLINE:
                self.parts.append(" " if tag == "br" else "")
            else:
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            self._leave(("p",), SCOPES)
            if tag in CLOSES:
                self._leave(CLOSES[tag], SCOPES)
        named = dict(attrs)
        side = side_kind(f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}") if tag in NAMED else ""
        if tag == "form":
            side = "side"
        # Part of a running text is left out at once; blocks wait until the whole page is known.
        self.at = Element(tag, self.at, self.at.hidden or self._is_aside(tag, named) or (side != "" and tag in INLINE), side)
        self.elements.append(self.at)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._leave((tag,), frozenset() if tag not in INLINE else SCOPES | {"p", "td", "li"})

    def handle_data(self, data: str) -> None:
        if not self.at.hidden:
            self.parts.append(data)
            if self.at.link:
                self.link_chars += len(data)

    def _is_aside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in NEVER_TEXT or "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", ""):
            return True
        return tag == "header" and not self.at.in_article

    def _leave(self, tags: tuple[str, ...], scope: frozenset[str]) -> None:
        """Close the nearest open element of `tags`, unless one of `scope` stands before it."""
        if not any(self.open[tag] for tag in tags):
            return
        for element in self.at.above():
            if element.tag in tags and element.parent is not None:
                while self.at is not element.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            if element.tag in scope:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.at.block, text, min(self.link_chars, len(text))))
        self.parts, self.link_chars = [], 0

    def _inherited(self, ends: Callable[[Element], bool]) -> set[Element]:
        """Elements that `ends` holds for, and all within them."""
        found: set[Element] = set()
        for x in self.elements:
            if x.parent in found or ends(x):
                found.add(x)
        return found

    def _shown(self) -> list[tuple[Element, str, int]]:
        """The blocks outside of forms and of elements named as company of the article.

        The name does not count if the element holds the main part or the only article; on pages
        without these, if it holds most of the text, and articles if there are any. Reader comments
        are left out of this: they can be longer than the article, each an article of its own.
        """
        articles = [x for x in self.elements if x.tag in ARTICLE and not x.hidden and not x.in_comments]
        # Comments around the main part are only named so.
        main = [x for x in self.elements if x.tag == "main" and not x.hidden] or (articles if len(articles) == 1 else [])
        holds = {y for x in main for y in x.above()}
        if not main:
            comments = self._inherited(lambda x: x.side == "comments")
            chars = dict.fromkeys(self.elements, 0)
            for holder, text, link_chars in self.blocks:
                if holder not in comments:
                    chars[holder] += len(text) - link_chars
            around = set(articles)
            for x in reversed(self.elements[1:]):
                chars[x.parent] += chars[x]
                if x in around:
                    around.add(x.parent)
            total = chars[self.elements[0]]
            holds = {x for x in self.elements if x.side and 2 * chars[x] > total and (x in around or not articles)}
        left_out = self._inherited(lambda x: x.side != "" and x not in holds)
        return [block for block in self.blocks if block[0] not in left_out]

    def article(self) -> str:
        """The blocks of the best element and of those beside it that belong to it, in page order."""
        blocks = self._shown()
        if not blocks:
            return ""
        for holder, text, link_chars in blocks:
            holder.points += 1 + text.count(",") + len(text) / 100
            holder.chars += len(text)
            holder.link_chars += link_chars
        for x in reversed(self.elements[1:]):
            # A paragraph passes its points on in full, all others half of theirs.
            x.parent.points += x.points if x.tag == "p" else x.points / 2
            x.parent.chars += x.chars
            x.parent.link_chars += x.link_chars
        score = {x: x.points * (1 - x.link_chars / x.chars) for x in self.elements if x.chars}
        best = max((x for x in score if x.tag != "p"), key=score.__getitem__)
        marked = next((x for x in reversed(list(best.above())) if x.tag in ARTICLE), None)
        belongs = self._grown(best) if marked is None else self._beside(marked, score)
        return "\n".join(text for holder, text, links in blocks if belongs(holder, text, links))

    def _beside(self, best: Element, score: dict[Element, float]) -> Callable[[Element, str, int], bool]:
        """Whether a block is part of a marked article, or stands beside it and belongs to it."""
        parts: dict[Element, Element] = {}
        for x in self.elements:
            if x.parent is best.parent:
                parts[x] = x
            elif x.parent in parts:
                parts[x] = parts[x.parent]
        least = SIBLING_SHARE * score[best]

        def belongs(holder: Element, text: str, link_chars: int) -> bool:
            part = parts.get(holder)
            if part is best or (part is not None and (part.tag in ARTICLE or score[part] > least)):
                return True
            prose = holder is best.parent or holder.tag == "h1"
            prose |= part is not None and holder.tag in PROSE and part.link_chars < LINK_SHARE * part.chars
            return prose and link_chars < LINK_SHARE * len(text)

        return belongs

    def _grown(self, best: Element) -> Callable[[Element, str, int], bool]:
        """Whether a block is part of the best element or of the text around it, menus left out."""
        top = best
        for x in best.above():
            around = x.parent
            if around is not None and around.link_chars - x.link_chars < LINK_SHARE * (around.chars - x.chars):
                top = around
        inside, article, path = self._inherited(lambda x: x is top), self._inherited(lambda x: x is best), set(best.above())
        menus = self._inherited(lambda x: x not in path and x.link_chars > 0 and x.link_chars >= LINK_SHARE * x.chars)

        def belongs(holder: Element, text: str, link_chars: int) -> bool:
            return holder in article or (holder in inside and holder not in menus and link_chars < LINK_SHARE * len(text))

        return belongs


def extract_text(pages: DataFrame) -> DataFrame:
    """The table with the main text of `html` as `text`, in place of `html`.

    Blocks are joined by one line feed; white space inside a block is one
    space. Menus, page headers, footers, sidebars, notices, adverts, forms and reader
    comments are left out. A page without text, or null, has an empty text. An input
    column `text` is replaced.
    """
    schema = with_fields(pages, T.StructField("text", T.StringType()), without=("html",))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column(batch.schema.get_field_index("html"))
            yield with_columns(batch, schema, text=pa.array([Page(x.as_py() or "").article() for x in html], pa.string()))

    return pages.mapInArrow(run, schema)
