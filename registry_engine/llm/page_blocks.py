"""Text blocks of a web page, with where they stand in its element tree.

A block is the text between two block-level tags.  Character references are
decoded and white space inside a block becomes one space.  Scripts, styles,
titles, comments and the labels of form fields are no text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("script style title template textarea select button iframe object svg noscript".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
# Elements that end when the next of their kind starts, and the ones that hold them.
REPEATED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
            "th": {"tr", "table"}}

# What element names and the words of class, id and role say about their content.
MAIN_TAGS = frozenset(("article", "main"))
ASIDE_TAGS = frozenset(("nav", "footer", "aside"))
MAIN_WORDS = frozenset("article body content entry main post prose story text".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
READER_WORDS = frozenset("comment comments disqus replies reply respond".split())


@dataclass
class Block:
    """One run of text: ``hint`` is 1 in an element named as main text, -1 elsewhere, 0 if nothing is said."""

    text: str
    linked: float       # share of its characters inside links
    tag: str
    hint: int
    holder: int         # number of the element that holds the block's own element
    apart: int          # tree steps from the block before it


@dataclass
class _Open:
    tag: str
    number: int
    hint: int
    fixed: bool         # nothing inside can be main text
    unseen: bool


def _hint(tag: str, attrs: list, above: _Open) -> tuple[int, bool]:
    """The hint of an element, and whether it holds for everything inside."""
    if above.fixed or tag in ASIDE_TAGS:
        return -1, True
    words = set(re.findall(r"[a-z]+", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()))
    if tag in ("html", "body"):
        words = set()
    if words & READER_WORDS:
        return -1, True
    if tag == "header" or "header" in words:        # an article's own header holds its headline
        return (above.hint, False) if above.hint > 0 or words & MAIN_WORDS else (-1, False)
    if words & ASIDE_WORDS or tag == "form":
        return -1, False
    return (1, False) if tag in MAIN_TAGS or words & MAIN_WORDS else (above.hint, False)


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open, self.names, self.count = [_Open("", 0, 0, False, False)], {}, 0
        self.parts, self.linked = [], 0         # of the block that is being read
        self.depth = self.lowest = 0            # of the last block, and the least since

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![CDATA[`` are comments up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            at = len(self.open) - 1
            while at and self.open[at].tag in INLINE:
                at -= 1
            own = self.open[at]
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), own.tag, own.hint,
                                     self.open[max(at - 1, 0)].number, len(self.open) + self.depth - 2 * self.lowest))
            self.depth = self.lowest = len(self.open)
        self.parts, self.linked = [], 0

    def close_to(self, at: int):
        for gone in self.open[at:]:
            self.names[gone.tag] -= 1
        del self.open[at:]
        self.lowest = min(self.lowest, at)

    def last(self, tag: str, held_by=frozenset()) -> int:
        """Where the innermost open ``tag`` is, unless an element of ``held_by`` is nearer; or 0."""
        if self.names.get(tag):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == tag:
                    return at
                if self.open[at].tag in held_by:
                    break
        return 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and tag not in EMPTY or tag == "hr":
            self.end_block()
            if at := self.last("p") or self.last(tag, REPEATED.get(tag, {tag})) * (tag in REPEATED):
                self.close_to(at)
        if tag in EMPTY:
            return
        self.count += 1
        above = self.open[-1]
        hint, fixed = (above.hint, above.fixed) if tag in INLINE else _hint(tag, attrs, above)
        self.open.append(_Open(tag, self.count, hint, fixed, above.unseen or tag in UNSEEN))
        self.names[tag] = self.names.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if at := self.last(tag):
            self.close_to(at)

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.parts.append(data)
            if self.names.get("a"):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in page order; none for a null or empty page."""
    html = html or ""
    reader = _Reader()
    reader.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)
    reader.close()
    reader.end_block()
    return reader.blocks
