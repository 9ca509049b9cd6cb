"""Parse a page's visible text into blocks, each with its position in the element tree. Tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

CONTENT = 1
FURNITURE = 2
HIDDEN = 4
LINK = 8
HEADER = 16

# Inline elements do not split a block, void elements have no content, and raw text elements contain no markup.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Elements whose end tag may be omitted before another element of the same type.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Flags implied by the tag name. FURNITURE marks boilerplate such as navigation, sidebars and footers.
_TAG_FLAGS = {
    **dict.fromkeys(("article", "main"), CONTENT),
    **dict.fromkeys(("aside", "dialog", "footer", "form", "menu", "nav"), FURNITURE),
    **dict.fromkeys(
        ("audio", "button", "canvas", "object", "select", "svg", "template", "video"),
        HIDDEN,
    ),
    "a": LINK,
    "header": HEADER,
}
# Flags implied by keywords in the class, id, role and itemprop attributes.
_KEYWORD_FLAGS = {
    **dict.fromkeys("article content entry main post story".split(), CONTENT),
    **dict.fromkeys(
        "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
        "contentinfo cookie cookies copyright disclaimer discussion foot footer menu modal nav navbar navigation "
        "newsletter notice pagination popup promo related replies reply share sharing side sidebar social sponsor "
        "sponsored subscribe toolbar widget".split(),
        FURNITURE,
    ),
    **dict.fromkeys(("header", "masthead", "topbar"), HEADER),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``marks`` holds the bit flags from its own tag and attributes, not inherited ones."""

    tag: str
    marks: int
    parent: Element | None
    depth: int


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``hops`` is the tree distance from the previous block."""

    text: str
    link_chars: int
    element: Element
    hops: int


class PageParser:
    """Parse one page into ``elements`` (parents first) and non-empty ``blocks``, both in document order."""

    def __init__(self, html: str):
        self.elements = [Element("", 0, None, 0)]
        self.blocks = []
        # Stack of open elements as (element, nearest block-level container, own and inherited flags).
        self._open = [(self.elements[0], self.elements[0], 0)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._shallowest = 0
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                position = (
                    position
                    if attributes.endswith("/")
                    else _RAW_TEXT_END[tag].search(html, position).end()
                )
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        flags = self._open[-1][2]
        if not flags & HIDDEN:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if flags & LINK:
                self._link_chars += len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        flags = _get_element_flags(tag, attributes)
        if tag in _INLINE_TAGS:
            if tag == "a" and self._open[-1][0].tag == "a":
                self._end(tag)
        elif not (flags | self._open[-1][2]) & HIDDEN:
            self._end_block()
            if self._open[-1][1].tag == "p":
                self._end("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][1].tag == tag:
                self._end(tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parent, container, inherited = self._open[-1]
        element = Element(tag, flags, parent, len(self._open))
        self.elements.append(element)
        self._open.append(
            (
                element,
                container if tag in _INLINE_TAGS or flags & HIDDEN else element,
                inherited | flags,
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            element, container, flags = self._open[-1]
            if element is container and not flags & HIDDEN:
                self._end_block()
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._shallowest = min(self._shallowest, element.depth - 1)
            if element.tag == tag:
                break

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            container = self._open[-1][1]
            prev_depth = self.blocks[-1].element.depth if self.blocks else 0
            hops = (
                prev_depth
                + container.depth
                - 2 * min(self._shallowest, container.depth)
            )
            self.blocks.append(Block(text, self._link_chars, container, hops))
            self._shallowest = container.depth
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _get_element_flags(tag: str, attributes: str) -> int:
    flags = _TAG_FLAGS.get(tag, 0)
    if tag in ("html", "body"):
        return flags
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            flags |= HIDDEN
        elif name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(value):
                flags |= _KEYWORD_FLAGS.get(word.lower(), 0)
    return flags
