"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors. A
container's score is discounted by its link density. The top-scoring container is selected along
with any siblings that appear to continue the article. Pages are independent, so there is no shuffle.
"""

import operator
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.arrays import iter_bounded_chunks
from cellmeter.llm.html_tree import HEADINGS, Element, Page, parse_page

_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer label menu nav object search select svg
    template video""".split()
)
# Class, id or role tokens that always indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """advert advertisement advertising adsbygoogle breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies disqus gdpr newsletter pagination
    popup promo recommended related replies reply sponsor sponsored subscribe""".split()
)
# Tokens that suggest boilerplate but also occur on whole-page wrappers (e.g. "has-sidebar").
_LAYOUT_NAMES = frozenset(
    """ad ads alert aside banner dialog foot footer header login masthead menu modal nav navbar
    navigation notice pager search share sharing side sidebar signup social toolbar topbar
    widget""".split()
)
_ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
# Elements that belong to the text flow and are never article containers.
_FLOW_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_ARTICLE_FACTOR = 2
_HEADLINE_SCORE = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5
_CHUNK_BYTES = 2**20


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main article text extracted from each row's full `html`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and
    reader comments are removed. Entities are decoded, whitespace is collapsed, and blocks are
    joined with a space in document order. Null or empty HTML, or HTML with no article, yields an
    empty string. Malformed, deeply nested and very long markup is parsed without truncation. Score
    ties go to the first container. All rows are preserved, including duplicates, and an existing
    `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_bounded_chunks(batches, _CHUNK_BYTES):
            yield pa.array(
                [main_text(html or "") for html in chunk.to_pylist()], pa.string()
            )

    return pages.withColumn("text", main_text_udf(F.make_valid_utf8("html")))


def main_text(html: str) -> str:
    """Return the main article text of a single page."""
    page = parse_page(html.removeprefix("\ufeff"))
    names = [
        _extract_name_tokens(element) if element.attributes else frozenset()
        for element in page.elements
    ]
    paragraphs = list(_iter_paragraphs(page, _flag_boilerplate(page, names)))
    is_selected = _ScoredTree(page.elements, names, paragraphs).article()
    return " ".join(
        paragraph.text for paragraph in paragraphs if is_selected[paragraph.holder]
    )


class _Paragraph(NamedTuple):
    holder: int
    text: str
    link_chars: int

    def points(self) -> float:
        n_commas = sum(map(self.text.count, ",，、،"))
        return (
            min(len(self.text) / _FULL_PARAGRAPH_CHARS, 1)
            + n_commas
            + len(self.text) / 100
        )


class _ScoredTree:
    """Text length, link density and score of every element, by index."""

    def __init__(
        self, elements: list[Element], names: list[set], paragraphs: list[_Paragraph]
    ):
        self.elements = elements
        chars, link_chars, raw_scores = ([0] * len(elements) for _ in range(3))
        containers, articles = [], [0] * len(elements)
        for idx, element in enumerate(elements):
            in_flow = element.tag in _FLOW_TAGS or element.holder != idx
            containers.append(containers[element.parent] if in_flow else idx)
            articles[idx] = (
                idx if element.tag in _ARTICLE_TAGS else articles[element.parent]
            )
        for paragraph in paragraphs:
            chars[paragraph.holder] += len(paragraph.text)
            link_chars[paragraph.holder] += paragraph.link_chars
            if elements[paragraph.holder].tag == "h1" and articles[paragraph.holder]:
                raw_scores[articles[paragraph.holder]] += _HEADLINE_SCORE
            ancestor, score = containers[paragraph.holder], paragraph.points()
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                raw_scores[ancestor] += weight * score
                if not ancestor:
                    break
                ancestor = containers[elements[ancestor].parent]
        self.chars = _aggregate_subtrees(elements, chars)
        char_counts = zip(
            _aggregate_subtrees(elements, link_chars), self.chars, strict=True
        )
        self.link_density = [
            links / total if total else 0 for links, total in char_counts
        ]
        self.scores = [
            score
            and score
            * (1 - density)
            * (_ARTICLE_FACTOR if _is_article(*node_info) else 1)
            for score, density, *node_info in zip(
                raw_scores, self.link_density, elements, names
            )
        ]

    def article(self) -> list[bool]:
        """Flag the elements in the best container or a qualifying sibling, excluding link lists."""
        top_score = max(self.scores)
        best = self._widen(self.scores.index(top_score))
        max_subtree_scores = _aggregate_subtrees(self.elements, self.scores, max)
        is_selected = [False] * len(self.elements)
        for idx, element in enumerate(self.elements):
            if idx == best:
                is_selected[idx] = top_score > 0
            elif (
                element.tag in _LINK_LIST_TAGS
                and self.link_density[idx] > _MAX_LINK_DENSITY
            ):
                continue
            elif idx and best and element.parent == self.elements[best].parent:
                is_selected[idx] = self._continues(
                    best, idx, max_subtree_scores[idx] / top_score
                )
            else:
                is_selected[idx] = is_selected[element.parent]
        return is_selected

    def _widen(self, best: int) -> int:
        """Return the nearest `article` enclosing `best`, or its outermost same-text wrapper."""
        ancestors = [best]
        while ancestors[-1]:
            ancestors.append(self.elements[ancestors[-1]].parent)
        articles = [idx for idx in ancestors if self.elements[idx].tag == "article"]
        wrappers = [idx for idx in ancestors if self.chars[idx] == self.chars[best]]
        return articles[0] if articles else wrappers[-1]

    def _continues(self, best: int, sibling: int, relative_score: float) -> bool:
        """Return whether a sibling of the best container continues the same article."""
        best_node = self.elements[best]
        sibling_node = self.elements[sibling]
        if best_node.tag in _ARTICLE_TAGS:
            return (
                sibling_node.tag == best_node.tag
                and relative_score >= _SIBLING_SCORE_RATIO
            )
        if self.link_density[sibling] > _MAX_LINK_DENSITY / 2:
            return False
        if sibling_node.tag in HEADINGS:
            return sibling < best
        if sibling_node.tag in _FLOW_TAGS:
            return self.chars[sibling] >= _LONG_PARAGRAPH_CHARS
        same_attrs = (
            bool(best_node.attributes)
            and sibling_node.attributes == best_node.attributes
        )
        return same_attrs or relative_score >= _SIBLING_SCORE_RATIO


def _extract_name_tokens(element: Element) -> set[str]:
    """Return the element's class, id and role tokens, plus "(hidden)" if it is not displayed."""
    names = set()
    for attribute, value in _ATTRIBUTE_PATTERN.findall(element.attributes):
        attribute = attribute.lower()
        if attribute in ("class", "role") or (
            attribute == "id" and element.tag not in HEADINGS
        ):
            names.update(map(str.lower, _NAME_TOKEN_PATTERN.findall(value)))
        elif attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names.add("(hidden)")
    return names


def _is_article(element: Element, names: set[str]) -> bool:
    return element.tag in _ARTICLE_TAGS or not _ARTICLE_NAMES.isdisjoint(names)


def _flag_boilerplate(page: Page, names: list[set]) -> list[bool]:
    """Flag each element that is boilerplate or is nested inside boilerplate.

    A form, a header or an element with a layout name may instead wrap the article or its headline.
    Such a wrapper is retained if it has at least two of three signals: a headline, an `article` or
    `main`, and most of the page's text.
    """
    elements = page.elements
    chars = [0] * len(elements)
    for block in page.blocks:
        for idx, text in block:
            chars[idx] += 0 if elements[idx].in_link else len(text.strip())
    chars = _aggregate_subtrees(elements, chars)
    has_headline = [False] * len(elements)
    has_article = [False] * len(elements)
    for idx in range(len(elements) - 1, 0, -1):
        element = elements[idx]
        has_headline[element.parent] |= has_headline[idx] or element.tag == "h1"
        has_article[element.parent] |= has_article[idx] or element.tag in _ARTICLE_TAGS

    is_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    for idx, element in enumerate(elements):
        in_article[idx] = in_article[element.parent] or element.tag in _ARTICLE_TAGS
        if is_boilerplate[element.parent] or element.tag in _BOILERPLATE_TAGS:
            is_boilerplate[idx] = True
        elif "(hidden)" in names[idx] or names[idx] & _BOILERPLATE_NAMES:
            is_boilerplate[idx] = not (
                element.tag in _ARTICLE_TAGS and has_headline[idx]
            )
        elif element.tag in ("form", "header") or names[idx] & _LAYOUT_NAMES:
            wraps_article = has_article[idx] or element.tag in _ARTICLE_TAGS
            has_most_text = 2 * chars[idx] > chars[0] and element.tag != "header"
            n_signals = (
                has_headline[idx] + (wraps_article or in_article[idx]) + has_most_text
            )
            is_boilerplate[idx] = n_signals < 2 or not (
                wraps_article or has_headline[idx]
            )
    return is_boilerplate


def _iter_paragraphs(page: Page, is_boilerplate: list[bool]) -> Iterator[_Paragraph]:
    for block in page.blocks:
        fragments = [
            (page.elements[idx], text) for idx, text in block if not is_boilerplate[idx]
        ]
        if text := " ".join("".join(text for _, text in fragments).split()):
            link_text = " ".join(
                " ".join(text for node, text in fragments if node.in_link).split()
            )
            yield _Paragraph(
                fragments[0][0].holder, text, min(len(link_text), len(text))
            )


def _aggregate_subtrees(
    elements: list[Element], values: list, combine=operator.add
) -> list:
    """Aggregate each element's value with those of all its descendants using `combine`."""
    aggregates = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        if aggregates[idx]:
            parent = elements[idx].parent
            aggregates[parent] = combine(aggregates[parent], aggregates[idx])
    return aggregates
