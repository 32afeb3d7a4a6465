"""Main text extraction from web pages by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, weighted up when it has little link text and down when
it has a lot. The main content is the subtree with the highest sum of child densities. The minimum
density on the path from that subtree to the body is the threshold used to include other dense
regions and to exclude link lists inside them. Markup that identifies articles or boilerplate, such
as menus, adverts and comments, narrows the search.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellkpi.functions.literals import named
from cellkpi.llm.documents import map_texts
from cellkpi.llm.html_tree import Node, parse_attributes, parse

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())

# Restrict the search to marked articles if they exceed this share of the non-boilerplate prose.
MIN_ARTICLE_SHARE = 0.2

# A separate content region must reach this share of the maximum density sum.
MIN_REGION_SHARE = 0.3

# A block counts as a link list if more than this share of its characters are in links.
MAX_LINK_DENSITY = 0.5

_TITLE_TAGS = ("h1", "main")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the main ``text`` of each row's ``html``, one block per line.

    Produces one row per input row, including duplicates, without a shuffle. Null, empty and
    boilerplate-only pages yield an empty string. Any markup is accepted, regardless of length or
    nesting depth. Density ties go to the later or deeper subtree.
    """
    keep_cols = [named(name) for name in keep if name.lower() != "text"]
    input_df = pages.select(*keep_cols, F.col("html").alias("text"))

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(page) for page in html_batch.to_pylist()]]

    return map_texts(input_df, extract_batch, "text string", keep)


@dataclass(slots=True)
class _SubtreeStats:
    """Totals for a node and its descendants, plus context inherited from its ancestors."""

    chars: int
    link_chars: int
    links: int
    tags: int
    has_title: bool
    furniture: bool = False
    article: int | None = None
    density: float = 0.0
    density_sum: float = 0.0


def extract_page_text(page: str) -> str:
    """Extract the main text of a single HTML page."""
    nodes = parse(page)
    subtrees = _compute_subtree_stats(nodes)
    regions, threshold = _find_content_regions(nodes, subtrees)
    selected = []
    for idx, (node, stats) in enumerate(zip(nodes, subtrees)):
        is_link_list = (
            stats.links > 1 and stats.link_chars > MAX_LINK_DENSITY * stats.chars
        )
        excluded = stats.furniture or (is_link_list and stats.density <= threshold)
        selected.append(
            not excluded and (idx in regions or (idx > 0 and selected[node.parent]))
        )
    return "\n".join(
        node.text
        for node, is_selected in zip(nodes, selected)
        if is_selected and node.text
    )


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_share: float
) -> float:
    """Return characters per tag times a log of the inverse link ratio. Zero divisors count as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = (
        chars * link_chars / max(chars - link_chars, 1) + page_link_share * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return chars / tags * math.log(inverse_link_ratio, math.log(link_weight + math.e))


def _compute_subtree_stats(nodes: list[Node]) -> list[_SubtreeStats]:
    subtrees = [
        _SubtreeStats(
            len(node.text),
            node.link_chars,
            node.links,
            node.links,
            node.tag in _TITLE_TAGS,
        )
        for node in nodes
    ]
    for node, stats in zip(nodes[:0:-1], subtrees[:0:-1]):
        parent = subtrees[node.parent]
        parent.chars += stats.chars
        parent.link_chars += stats.link_chars
        parent.links += stats.links
        parent.tags += stats.tags + bool(node.tag)
        parent.has_title |= stats.has_title
    body = subtrees[0]
    link_share = max(body.link_chars, 1) / max(body.chars, 1)
    for idx, (node, stats) in enumerate(zip(nodes, subtrees)):
        stats.density = composite_density(
            stats.chars, stats.link_chars, stats.tags, stats.links, link_share
        )
        if idx:
            parent = subtrees[node.parent]
            markers = _extract_markers(node)
            is_article = not markers.isdisjoint(("<article>", "<main>"))
            has_most_prose = 2 * stats.chars > body.chars - body.link_chars
            has_main_text = stats.has_title and (is_article or has_most_prose)
            stats.article = idx if is_article else parent.article
            stats.furniture = parent.furniture or (
                _is_boilerplate(markers, stats) and not has_main_text
            )
            parent.density_sum += 0 if stats.furniture else stats.density
    return subtrees


def _extract_markers(node: Node) -> set[str]:
    """Return the node's tag and role in angle brackets, and the words in its class, id and role."""
    markers = {f"<{node.tag}>"}
    if node.attributes:
        attrs = parse_attributes(node.attributes)
        attr_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        markers.update(
            map(str.lower, _WORD.findall(attr_text)),
            [f"<{attrs.get('role', '').lower()}>"],
        )
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE.search(attrs.get("style", "")):
            markers.add("<hidden>")
    return markers


_BOILERPLATE_MARKERS = BOILERPLATE_WORDS | {
    f"<{tag}>" for tag in (*BOILERPLATE_TAGS, "hidden")
}


def _is_boilerplate(markers: set[str], stats: _SubtreeStats) -> bool:
    """Check for boilerplate markers. An article's header is exempt because it holds the title."""
    is_page_header = stats.article is None and not markers.isdisjoint(
        ("<header>", "header")
    )
    return is_page_header or not markers.isdisjoint(_BOILERPLATE_MARKERS)


def _find_content_regions(
    nodes: list[Node], subtrees: list[_SubtreeStats]
) -> tuple[set[int], float]:
    """Return the root indices of the content regions and the density threshold."""
    candidates = [idx for idx, stats in enumerate(subtrees) if not stats.furniture]
    article_candidates = [
        idx for idx in candidates if subtrees[idx].article is not None
    ]

    def count_prose_chars(indices: list[int]) -> int:
        return sum(len(nodes[idx].text) - nodes[idx].link_chars for idx in indices)

    if count_prose_chars(article_candidates) > MIN_ARTICLE_SHARE * count_prose_chars(
        candidates
    ):
        candidates = article_candidates
    elements = [
        idx for idx in candidates if nodes[idx].tag and subtrees[idx].chars
    ] or [0]
    densest = max(elements, key=lambda idx: (subtrees[idx].density_sum, idx))
    path = [densest]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(subtrees[idx].density for idx in path)

    meets_threshold = [True]
    for node, stats in zip(nodes[1:], subtrees[1:]):
        meets_threshold.append(
            meets_threshold[node.parent] and stats.density >= threshold
        )
    min_sum = MIN_REGION_SHARE * subtrees[densest].density_sum
    ancestors = set(path[1:])
    regions = {
        subtrees[idx].article or idx
        for idx in elements
        if meets_threshold[idx]
        and idx not in ancestors
        and subtrees[idx].density_sum >= min_sum
    }
    siblings = {
        idx
        for idx in _find_prose_siblings(nodes, subtrees, regions)
        if meets_threshold[idx]
    }
    return regions | siblings | _find_related_nodes(nodes, subtrees, regions), threshold


def _find_prose_siblings(
    nodes: list[Node], subtrees: list[_SubtreeStats], regions: set[int]
) -> list[int]:
    """Find prose siblings of regions outside articles, or of their wrappers that add no text."""
    roots = {idx for idx in regions if subtrees[idx].article is None}
    parents = set()
    for idx in range(max(roots, default=0), 0, -1):
        if idx in roots:
            parents.add(parent := nodes[idx].parent)
            if subtrees[parent].chars == subtrees[idx].chars:
                roots.add(parent)
    return [
        idx
        for idx, (node, stats) in enumerate(zip(nodes, subtrees))
        if node.parent in parents and stats.link_chars <= MAX_LINK_DENSITY * stats.chars
    ]


def _find_related_nodes(
    nodes: list[Node], subtrees: list[_SubtreeStats], regions: set[int]
) -> set[int]:
    """Find siblings with the same tag and attributes as a region outside any article.

    If no region contains a title, also include the nearest preceding ``h1`` without links.
    """
    non_article_nodes = [nodes[idx] for idx in regions if subtrees[idx].article is None]
    signatures = {
        (node.parent, node.tag, node.attributes) for node in non_article_nodes
    }
    matches = {
        idx
        for idx, node in enumerate(nodes)
        if (node.parent, node.tag, node.attributes) in signatures
        and (node.attributes or node.tag not in ("div", "td"))
    }
    if any(subtrees[idx].has_title for idx in regions):
        return matches
    preceding = range(min(regions))
    titles = [
        idx for idx in preceding if nodes[idx].tag == "h1" and not subtrees[idx].links
    ]
    return matches.union(titles[-1:])
