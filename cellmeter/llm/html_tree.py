"""A lenient, linear-time HTML parser that produces elements and text blocks."""

import re
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that end a block of text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, plus elements whose tags do not reliably delimit their content.
_VOID_OR_IGNORED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, tags that limit the scope of that closing).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
}
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]){_TAG_BODY_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Character references far outside the Unicode range that may exceed Python's int conversion limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element. `parent` and `holder` (nearest block-level ancestor or self) are indexes."""

    tag: str
    attributes: str
    parent: int
    holder: int
    in_link: bool


@dataclass(slots=True)
class Page:
    """Elements in document order, root first, and blocks of (element index, decoded text) pairs."""

    elements: list[Element]
    blocks: list[list[tuple[int, str]]]


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`, skipping comments, scripts, styles and the title.

    Missing end tags are inferred and unmatched end tags are ignored.
    """
    builder, position = _PageBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        _, end_slash, tag, attributes = markup.groups()
        if end_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    return builder.page


class _PageBuilder:
    def __init__(self):
        self.page = Page([Element("body", "", 0, 0, False)], [[]])
        self._open = [0]
        self._depths: dict[str, list[int]] = {}

    def text(self, text: str) -> None:
        decoded = unescape(
            _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        )
        self.page.blocks[-1].append((self._open[-1], decoded))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end("p")
        elif tag == "br":
            self.text(" ")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close_from(depth)
        if tag in _VOID_OR_IGNORED_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        elements = self.page.elements
        parent = self._open[-1]
        nearest_block = len(elements) if tag in _BLOCK_TAGS else elements[parent].holder
        in_link = elements[parent].in_link or (
            tag == "a" and "href" in attributes.lower()
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(len(elements))
        elements.append(Element(tag, attributes, parent, nearest_block, in_link))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self.page.blocks[-1]:
            self.page.blocks.append([])
        elif tag == "br":
            self.text(" ")
        if depths := self._depths.get(tag):
            self._close_from(depths[-1])

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self.page.elements[self._open.pop()].tag].pop()
