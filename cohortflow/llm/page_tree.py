"""HTML pages as trees of block elements and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as reading matter.
UNREAD = frozenset("script style head title noscript template select option button textarea iframe svg object".split())
# What an element ends when it opens without the end tag before it.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
# An element of these keeps what is open around it from being ended from inside.
WALLS = frozenset("ul ol dl table td th body html article section div".split())

# Words in class, id and role, by the part of a page that they name.
PARTS = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs topbar toolbar tabs pagination pager skip sitemap toc",
    "header": "header masthead banner logo branding",
    "footer": "footer foot bottom copyright legal colophon imprint",
    "sidebar": "sidebar side aside widget widgets related recommended recommendations popular trending more rail",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion promoted adsense",
    "comments": "comment comments reply replies discussion respond disqus reviews thread",
    "notice": "cookie cookies consent notice notification alert popup modal overlay gdpr newsletter subscribe paywall warning",
    "share": "share sharing social follow tweet like",
    "form": "form search login signup signin register contact poll survey",
    "content": "article content post entry story main body text blog page prose",
}
PART_OF = {word: part for part, words in PARTS.items() for word in words.split()}
NAME_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Node:
    """An element, or a block of text when ``tag`` is empty.  ``parent`` is an index, -1 at the top."""

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    text: str = ""
    linked: int = 0
    main: bool | None = None  # the label, on pages made for training


@dataclass
class _Open:
    tag: str
    node: int
    unread: bool = False


class PageTree(HTMLParser):
    """Builds ``nodes``, parents before children and text blocks in page order."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "page")]
        self.open = [_Open("page", 0)]
        # Where in ``open`` the elements of each tag stand, and the walls among them.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.walls: list[int] = []
        self.pieces: list[str] = []
        self.linked = self.links = 0
        self.feed(html or "")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        """White space inside a block becomes one space; an empty block leaves no node."""
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.nodes.append(Node(self.open[-1].node, "", text=text, linked=min(self.linked, len(text))))
            self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
            return
        self._end_block()
        self.links = 0
        if tag in VOID:
            return
        self._imply_ends(tag)
        values = dict(attrs)
        words = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        names = frozenset(PART_OF[w] for x in NAME_WORDS.findall(words) if (w := x.lower()) in PART_OF)
        mark = values.get("data-main")
        self.nodes.append(Node(self.open[-1].node, tag, names, main=None if mark is None else mark == "1"))
        self.places[tag].append(len(self.open))
        if tag in WALLS:
            self.walls.append(len(self.open))
        self.open.append(_Open(tag, len(self.nodes) - 1, self.open[-1].unread or tag in UNREAD))

    def _end_from(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag in WALLS:
                self.walls.pop()

    def _imply_ends(self, tag: str) -> None:
        """Ends the innermost element that this tag ends, if no wall stands inside it."""
        last = max((self.places[end][-1] for end in (*ENDS.get(tag, ()), "p") if self.places[end]), default=0)
        if last and last >= (self.walls[-1] if self.walls else 0):
            self._end_from(last)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self._end_block()
        if self.places[tag]:
            self._end_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.pieces.append(data)
            self.linked += len(data) * bool(self.links)
