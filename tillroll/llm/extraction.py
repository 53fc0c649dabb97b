"""Extract the main text of web pages by labelling their text blocks with a minimum cut.

A log-linear classifier computes each block's log odds of being content, which set the capacity of its edge to the
source or the sink. Smoothing edges connect consecutive blocks, weighted by proximity in the element tree, and similar
sibling blocks. The cut therefore keeps short or link-heavy lines inside an article and drops prose surrounded by menus.

Pages are processed independently, so the job runs in a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import sanitize_text
from tillroll.llm.html_blocks import Block, Element, Page, parse_page
from tillroll.llm.min_cut import min_cut_labels
from tillroll.llm.tasks import (
    Batches,
    Columns,
    schema_with_row,
    map_batches,
    text_blocks,
)

# Tags and class, id or role keywords that sites commonly use to mark boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adslot adv alert aside byline complementary contentinfo crumbs cta dialog foot ftr hdr legal login "
    "meta modal pager popular rail replies reply respond side tags teaser trending".split()
)
# These keywords also match as substrings, as in "cookiebar".
_BOILERPLATE_PATTERN = re.compile(
    "adsbygoogle|advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|disclaimer|discussion|disqus|footer|"
    "gdpr|header|masthead|menu|^nav|nav$|newsletter|notice|pagination|popup|promo|recommended|^related|^shar(e|ing)|"
    "sidebar|signup|social|sponsor|subscribe|toolbar|topbar|widget"
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Text directly inside one of these tags counts towards the element itself, not as a paragraph of its parent.
_CONTAINER_TAGS = frozenset("article body main section td".split())

_CAPACITY_PER_LOG_ODDS = 100
_LONG_BLOCK_CHARS = 600


@dataclass(frozen=True)
class BlockModel:
    """Feature weights and the two smoothing weights of the block classifier, all in log odds."""

    bias: float = -1.5
    in_densest_part: float = 3.5
    in_marked_article: float = 0.8
    in_furniture: float = -9.0
    link_share: float = -5.0
    length: float = 1.2
    outer_headline: float = 1.8
    adjacency: float = 0.7
    kinship: float = 0.7


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` from ``html`` and length in code points, ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Pages are never
    truncated. Null, empty or content-free pages yield an empty string. IDs and URLs pass through unchanged, including
    nulls and duplicates. A block tied between the two labels is dropped. Empty input returns no rows.
    """
    html_df = pages.select(
        F.struct("page_id", "url").alias("row"), sanitize_text("html")
    )

    def extract_batches(batches: Batches) -> Iterator[Columns]:
        for block in text_blocks(batches, column="html"):
            yield block["row"], [
                extract_page_text(html, model) for html in block["html"].to_pylist()
            ]

    extracted_df = map_batches(
        html_df, extract_batches, schema_with_row(html_df, "text string")
    )
    return extracted_df.select(
        "row.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def extract_page_text(html: str, model: BlockModel = BlockModel()) -> str:
    page = parse_page(html)
    gains = [
        round(_CAPACITY_PER_LOG_ODDS * log_odds)
        for log_odds in _block_log_odds(page, model)
    ]
    edges = [
        (a, b, round(_CAPACITY_PER_LOG_ODDS * weight))
        for a, b, weight in _smoothing_edges(page.blocks, model)
    ]
    return " ".join(
        block.text
        for block, is_content in zip(page.blocks, min_cut_labels(gains, edges))
        if is_content
    )


def _block_log_odds(page: Page, model: BlockModel) -> Iterator[float]:
    article_elements = _with_descendants(
        page, {element for element in page.elements if _has_article_marker(element)}
    )
    boilerplate = _find_boilerplate(page)
    densest_subtree = _with_descendants(
        page, {_find_densest_element(page, boilerplate, article_elements)}
    )
    has_headline = any(element.tag == "h1" for element in densest_subtree - boilerplate)
    for block in page.blocks:
        yield (
            model.bias
            + model.in_densest_part * (block.box in densest_subtree)
            + model.in_marked_article * (block.box in article_elements)
            + model.in_furniture * (block.holder in boilerplate)
            + model.link_share * block.link_share
            + model.length * math.sqrt(min(len(block.text) / _LONG_BLOCK_CHARS, 1))
            + model.outer_headline * (block.box.tag == "h1" and not has_headline)
        )


def _smoothing_edges(
    blocks: list[Block], model: BlockModel
) -> Iterator[tuple[int, int, float]]:
    last_index: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, model.adjacency * _tree_proximity(
                blocks[index - 1].box, block.box
            )
        if (signature := _sibling_signature(block.box)) in last_index:
            # Unnamed divs can contain anything, so a matching signature is only weak evidence.
            yield last_index[signature], index, model.kinship * (
                0.25 if signature[1:] == ("div", "") else 1
            )
        last_index[signature] = index


def _sibling_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _tree_proximity(a: Element, b: Element) -> float:
    """Return 1 up to a tree distance of 2 (siblings), halving with each further step, and 0 at 8 or more."""
    for distance in range(8):
        if a is b:
            return 0.5 ** max(distance - 2, 0)
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
    return 0.0


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements inside menus, ads and other boilerplate.

    Boilerplate markers are ignored on elements that wrap the whole article, such as ``<div class="with-sidebar">``.
    The headline in an article's own header is treated as part of the article.
    """
    flagged = {element for element in page.elements if _has_boilerplate_marker(element)}
    flagged -= _with_ancestors(page, _find_article_wrappers(page, flagged))
    article_headers = {
        element
        for element in flagged
        if _is_header(element) and _has_article_marker(element.parent)
    }
    headlines = {
        element
        for element in page.elements
        if element.tag == "h1" and element.parent in article_headers
    }
    bylines = _with_descendants(page, article_headers) - _with_descendants(
        page, headlines
    )
    return _with_descendants(page, flagged - article_headers) | bylines


def _find_article_wrappers(page: Page, flagged: set[Element]) -> set[Element]:
    """Return ``<main>`` and any flagged element with a headline and far more text than the page's unflagged part."""
    char_counts: Counter[Element | None] = Counter()
    for block in page.blocks:
        char_counts[block.box] += _non_link_chars(block)
    for element in reversed(page.elements):
        char_counts[element.parent] += 0 if element in flagged else char_counts[element]
    h1_ancestors = _with_ancestors(
        page, {element for element in page.elements if element.tag == "h1"}
    )
    mains = {element for element in page.elements if element.tag == "main"}
    return mains | {
        element
        for element in h1_ancestors & flagged
        if char_counts[element] > 2 * char_counts[None] + 100
    }


def _find_densest_element(
    page: Page, boilerplate: set[Element], article_elements: set[Element]
) -> Element:
    """Return the element with the most non-link text directly below it, or its enclosing ``<article>`` if any."""
    h1_parents = {
        element.parent
        for element in page.elements
        if element.tag == "h1" and element not in boilerplate
    }
    sibling_counts = Counter(
        map(
            _sibling_signature,
            {block.box for block in page.blocks if block.has_breaks or block.box.names}
            | h1_parents,
        )
    )
    scores: Counter[Element] = Counter({page.elements[0]: 0})
    for block in page.blocks:
        if block.holder not in boilerplate and (box := block.box).tag != "h1":
            weighted_chars = _non_link_chars(block) * (
                10 if box in article_elements else 1
            )
            is_container_div = box.tag == "div" and (
                block.has_breaks or box in h1_parents or _has_article_marker(box)
            )
            container = (
                box
                if box.tag in _CONTAINER_TAGS
                or (is_container_div and sibling_counts[_sibling_signature(box)] == 1)
                else box.parent
            )
            scores[container] += weighted_chars
            scores[container.parent or container] += (
                0.45 * weighted_chars if container.parent else 0
            )
    best = ancestor = max(
        scores,
        key=lambda element: scores[element] * (3 if element in h1_parents else 1),
    )
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or best


def _non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements if result else ():
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(page: Page, elements: set[Element]) -> set[Element]:
    """Return the given elements and all of their ancestors."""
    result = set(elements)
    for element in reversed(page.elements) if result else ():
        if element.parent and element in result:
            result.add(element.parent)
    return result


def _has_boilerplate_marker(element: Element) -> bool:
    has_keyword = any(
        word in _BOILERPLATE_WORDS or _BOILERPLATE_PATTERN.search(word)
        for word in _tokenize_names(element.names)
    )
    return has_keyword or element.tag in _BOILERPLATE_TAGS


def _has_article_marker(element: Element) -> bool:
    return element.tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(
        _tokenize_names(element.names)
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in _tokenize_names(element.names)


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    )
