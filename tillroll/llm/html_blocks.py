"""Parse HTML into blocks of visible text, each with its position in the element tree. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_DOCUMENT_TAGS = frozenset({"body", "head", "html"})
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    names: str
    parent: Element | None
    depth: int


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with its enclosing block element ``box`` and innermost element ``holder``."""

    text: str
    link_share: float
    has_breaks: bool
    box: Element
    holder: Element


@dataclass(slots=True)
class Page:
    """A parsed page. Both lists are in document order, so parents precede their children."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    parser = _BlockParser()
    # HTMLParser can raise on marked sections and huge numeric references. Browsers treat them as comments and U+FFFD.
    parser.feed(
        re.sub(
            "&#[0-9]{100,}", "&#0", html.removeprefix("\ufeff").replace("<![", "<!-[")
        )
    )
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("body", "", None, 0)
        self.page = Page([root], [])
        self._open, self._boxes = [root], [root]
        self._open_tags: Counter[str] = Counter()
        self._hidden_by: Element | None = None
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._chars = self._link_chars = 0
        self._has_breaks = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (
            self._hidden_by and self._hidden_by.tag in _SKIPPED_TAGS
        ):
            self.end_block()
            while self._boxes[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._boxes[-1].tag)
        elif tag == "br":
            self._has_breaks = True
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "a" and "href" not in attributes:
            return
        names = " ".join(
            attributes[name]
            for name in ("class", "id", "itemprop", "role")
            if name in attributes
        )
        element = Element(tag, names, self._open[-1], len(self._open))
        self.page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._boxes.append(element)
        if not self._hidden_by and (tag in _SKIPPED_TAGS or _is_hidden(attributes)):
            self._hidden_by = element

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._boxes[-1]:
                if not self._hidden_by:
                    self.end_block()
                self._boxes.pop()
            if element is self._hidden_by:
                self._hidden_by = None

    def handle_data(self, data: str) -> None:
        if self._hidden_by:
            return
        self._pieces.append(data)
        if n_chars := len(data.strip()):
            self._chars += n_chars
            self._link_chars += n_chars if self._open_tags["a"] else 0
            if not self._holder or self._open[-1].depth < self._holder.depth:
                self._holder = self._open[-1]

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._pieces).split())
            link_density = self._link_chars / self._chars
            self.page.blocks.append(
                Block(
                    text, link_density, self._has_breaks, self._boxes[-1], self._holder
                )
            )
        self._pieces, self._holder, self._chars, self._link_chars, self._has_breaks = (
            [],
            None,
            0,
            0,
            False,
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
