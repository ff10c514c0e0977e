"""Select the main content nodes of a layout, using slot statistics from all of the host's pages.

Constant slots belong to the template. Menus, ads and comments also vary between pages, so the
variable slots are filtered further: by tag and class/id/role keywords, by link density, and to the
single region where their text is concentrated.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from tallyhouse.llm.web.dom import HEADINGS, REGION_TAGS, Node

# Tags and class/id/role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright footer masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies respond
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
CONTAINER_TAGS = REGION_TAGS | {"article", "center", "form", "main"}
MAX_LINK_DENSITY = 0.8
# Minimum share of the variable text for a region, or an untitled <article>, to be the main region.
MAIN_REGION_SHARE = 2 / 3
MAIN_ARTICLE_SHARE = 1 / 3


class SlotStats(NamedTuple):
    """Text statistics for one slot of a host's template, across all pages that populate it."""

    is_constant: bool
    mean_chars: float
    link_share: float


def select_content_nodes(
    nodes: Sequence[Node], slots: Mapping[int, SlotStats]
) -> list[int]:
    """Return the indices of the content nodes. ``slots`` has an entry for each node with text."""
    has_tag = _TagIndex(nodes)
    boilerplate = _find_boilerplate_nodes(
        nodes, _SubtreeTextSize(nodes, slots), has_tag
    )
    candidates = {
        index: slot
        for index, slot in slots.items()
        if index not in boilerplate
        and (slot.link_share < MAX_LINK_DENSITY or nodes[index].tag in HEADINGS)
    }
    variable = {
        index: slot for index, slot in candidates.items() if not slot.is_constant
    }
    # A titled <article> with no variable slots is duplicated content, not template, so restore it.
    variable_indices = sorted(variable)
    restored_end = 0
    for article in (
        node for node in nodes if node.tag == "article" and has_tag(node, "h1")
    ):
        if article.number >= restored_end and not _any_in_subtree(
            variable_indices, article
        ):
            subtree, restored_end = range(article.number, article.end), article.end
            variable |= {
                index: candidates[index] for index in subtree if index in candidates
            }
    region = _find_main_region(nodes, _SubtreeTextSize(nodes, variable), has_tag)

    # Iterate in reverse: a heading shared by many pages still belongs to the content after it.
    selected, is_content = [], False
    for node in reversed(nodes[region.number : region.end]):
        if node.number in candidates:
            is_content = node.number in variable or (
                is_content and node.tag in HEADINGS
            )
            if is_content:
                selected.append(node.number)
    titles = [
        node.number for node in nodes if node.tag == "h1" and node.number in variable
    ]
    if not set(titles) & set(selected):
        selected += [title for title in titles if title < region.number][-1:]
    return selected[::-1]


class _SubtreeTextSize:
    """Prefix-sum lookup of the total text length of the given slots in a node's subtree."""

    def __init__(self, nodes: Sequence[Node], slots: Mapping[int, SlotStats]) -> None:
        sizes = (
            slots[node.number].mean_chars if node.number in slots else 0
            for node in nodes
        )
        self._before = [0, *accumulate(sizes)]

    def __call__(self, node: Node) -> float:
        return self._before[node.end] - self._before[node.number]


class _TagIndex:
    """Index for checking whether a node or any of its descendants has a given tag."""

    def __init__(self, nodes: Sequence[Node]) -> None:
        self._numbers = defaultdict(list)
        for node in nodes:
            self._numbers[node.tag].append(node.number)

    def __call__(self, node: Node, tag: str) -> bool:
        return _any_in_subtree(self._numbers[tag], node)


def _any_in_subtree(sorted_indices: Sequence[int], node: Node) -> bool:
    return bisect_left(sorted_indices, node.number) < bisect_left(
        sorted_indices, node.end
    )


def _find_boilerplate_nodes(
    nodes: Sequence[Node], text_size: _SubtreeTextSize, has_tag: _TagIndex
) -> set[int]:
    """Return the indices of all nodes in subtrees marked as a menu, header, ad or similar."""
    boilerplate, article_end = set(), 0
    for node in nodes:
        if node.tag in ("article", "main") or node.words & {"article", "entry", "post"}:
            article_end = max(article_end, node.end)
        is_header = node.tag == "header" or "header" in node.words
        is_flagged = node.tag in BOILERPLATE_TAGS or (
            node.words & BOILERPLATE_WORDS and node.tag != "h1"
        )
        if is_flagged or (
            is_header and node.number >= article_end and node.tag not in HEADINGS
        ):
            # A match may wrap the article itself, e.g. class "has-sidebar" or a page-wide form.
            wraps_article = has_tag(node, "main") or (
                has_tag(node, "h1")
                and (
                    has_tag(node, "article")
                    or 2 * text_size(node) > text_size(nodes[0])
                )
            )
            if not wraps_article and node.number not in boilerplate:
                boilerplate.update(range(node.number, node.end))
    return boilerplate


def _find_main_region(
    nodes: Sequence[Node], text_size: _SubtreeTextSize, has_tag: _TagIndex
) -> Node:
    """Return the main <article>, falling back to the smallest region with most of the text."""
    articles = [node for node in nodes if node.tag == "article" and text_size(node) > 0]
    titled = [node for node in articles if has_tag(node, "h1")]
    large = [
        node
        for node in articles
        if text_size(node) >= MAIN_ARTICLE_SHARE * text_size(nodes[0])
    ]
    if titled or large:
        return max(titled or large, key=text_size)

    region = next(
        (node for node in nodes if node.tag == "main" and text_size(node) > 0), nodes[0]
    )
    while text_children := [child for child in region.children if text_size(child) > 0]:
        largest = max(text_children, key=text_size)
        # Sibling paragraphs, headings or sections mean the article spans the current region.
        content_tags = {"p", "section"} | (HEADINGS if region.number else set())
        has_content_siblings = any(
            child.tag in content_tags or (child.words and child.words == largest.words)
            for child in text_children
            if child is not largest
        )
        is_dominant = text_size(largest) >= MAIN_REGION_SHARE * text_size(region)
        if has_content_siblings or not is_dominant or largest.tag not in CONTAINER_TAGS:
            break
        region = largest
    return region
