"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each node is scored with this density and a *density sum*, the
total of its children's densities. The node with the highest sum is assumed to be content, and the minimum density on
its path from the body is the threshold for finding additional content.

Density alone cannot distinguish an article from a long advert or comment, or a headline from a menu item, so semantic
markup is also used: elements marked as boilerplate are removed, and content inside an ``article`` selects the whole
element. On pages without an ``article``, the headline's position determines which dense subtrees belong together.
"""

import math
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from tallyshelf.llm.frames import (
    pack_row_struct,
    prepare_python_tasks,
    sanitize_text,
    unpack_row_struct,
)
from tallyshelf.llm.html_blocks import Node, parse_blocks

# Without this floor, the logarithm in the density formula would have base 1 on a page with no links.
_MIN_PAGE_LINK_RATIO = 0.02
# A separate block after the article that is shorter than this is treated as a notice or footer, regardless of density.
_MAX_NOTICE_CHARS = 250
# A list or container with multiple links is treated as a menu if its link text ratio exceeds this limit.
_MENU_TAGS = frozenset({"div", "ol", "section", "ul"})
_MENU_LINK_RATIO = 0.8


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, weighted in favour of nodes with few link characters and link tags."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_weight = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    base = math.log(link_weight + page_link_ratio * node.chars + math.e)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    )
    return node.chars / tags * math.log(inverse_link_ratio, base)


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Drop boilerplate subtrees, except wrappers that contain an ``h1`` or ``main`` and most of the page's text."""
    subtree_chars = {node: node.chars for node in nodes}
    main_containers = {node for node in nodes if node.tag in ("main", "h1")}
    for node in reversed(nodes[1:]):
        subtree_chars[node.parent] += subtree_chars[node]
        if node in main_containers:
            main_containers.add(node.parent)
    retained = {nodes[0]}
    for node in nodes[1:]:
        is_wrapper = (
            node in main_containers
            and node.tag not in ("header", "nav")
            and 2 * subtree_chars[node] > subtree_chars[nodes[0]]
        )
        if node.parent in retained and (is_wrapper or not node.is_furniture):
            retained.add(node)
    return [node for node in nodes if node in retained]


def _path_to_body(node: Node | None) -> list[Node]:
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def _compute_densities(
    nodes: list[Node], page_link_ratio: float
) -> tuple[dict[Node, float], dict[Node, float]]:
    """Add each node's counts to its ancestors in place, and return all densities and density sums.

    Text directly inside a block has no tags of its own, so it contributes a proportional share of the block's density.
    """
    density = {}
    density_sum = dict.fromkeys(nodes, 0.0)
    direct_chars = dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        density[node] = composite_density(node, page_link_ratio)
        density_sum[node] += density[node] * (direct_chars[node] / max(node.chars, 1))
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags
            parent.link_tags += node.link_tags
            if node.text:
                direct_chars[parent] += node.chars
            else:
                density_sum[parent] += density[node]
    return density, density_sum


def _find_dense_subtrees(nodes: list[Node], page_link_ratio: float) -> list[Node]:
    """Traverse from the body through nodes that meet the density threshold, selecting the best subtree of each.

    The best subtree has the highest density sum. Roots are returned in descending order of that sum.
    """
    density, density_sum = _compute_densities(nodes, page_link_ratio)
    best_subtree: dict[Node | None, Node] = {}
    for node in reversed(nodes):
        best_subtree[node] = max(
            node, best_subtree.get(node, node), key=density_sum.get
        )
        best_subtree[node.parent] = max(
            best_subtree[node], best_subtree.get(node.parent, node), key=density_sum.get
        )
    threshold = min(density[node] for node in _path_to_body(best_subtree[nodes[0]]))
    visited = {nodes[0]}
    for node in nodes:
        if node.parent in visited and density[node] >= threshold:
            visited.add(node)
    roots = {
        root for root in map(best_subtree.get, visited) if root.link_chars < root.chars
    }
    return sorted(
        (node for node in nodes if node in roots), key=density_sum.get, reverse=True
    )


def _collect_subtree_nodes(nodes: list[Node], roots: set[Node]) -> set[Node]:
    """Return ``roots`` and all their descendants."""
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _find_explicit_articles(nodes: list[Node], roots: list[Node]) -> set[Node]:
    """Return the ``article`` elements that contain any of ``roots``.

    If any of them has a headline, those without one are treated as comments and excluded.
    """
    article_by_node: dict[Node | None, Node | None] = {None: None}
    for node in nodes:
        article_by_node[node] = article_by_node[node.parent] or (
            node if node.tag == "article" else None
        )
    articles = {article_by_node[root] for root in roots} - {None}
    return (
        articles & {article_by_node[node] for node in nodes if node.tag == "h1"}
        or articles
    )


def _find_headline(nodes: list[Node], main_block: Node) -> Node | None:
    """Return the first ``h1`` in ``main_block``, falling back to the last one before it.

    An ``h1`` with link text is assumed to be the site name and is skipped.
    """
    subtree_nodes = _collect_subtree_nodes(nodes, {main_block})
    preceding_nodes = reversed(nodes[: nodes.index(main_block)])
    candidates = chain(
        (node for node in nodes if node in subtree_nodes), preceding_nodes
    )
    return next(
        (node for node in candidates if node.tag == "h1" and not node.link_chars), None
    )


def _are_similar_siblings(left: Node, right: Node) -> bool:
    return (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )


def _parts_cover_block(parts: list[Node], block: Node) -> bool:
    """Check whether ``parts`` account for most of the non-link text in ``block``.

    The remainder must be shorter than two notices (one at each end) or a third of that text, whichever is larger.
    """
    covered_chars = sum(part.chars - part.link_chars for part in parts)
    return block.chars - block.link_chars - covered_chars < max(
        covered_chars / 2, 2 * _MAX_NOTICE_CHARS
    )


def _infer_article(nodes: list[Node], roots: list[Node]) -> set[Node]:
    """Return the top-scoring root, its headline and any continuation blocks, for a page without an ``article``.

    A *lead block* contains both the headline and paragraphs, and is continued only by siblings with the same tag and
    classes. If those miss much of the top-scoring root, every root after the headline within the common ancestor of
    the headline and that root is included. Short trailing parts are dropped as closing notices.
    """
    main_block, body = roots[0], nodes[0]
    headline = _find_headline(nodes, main_block)
    headline_path = _path_to_body(headline)
    main_ancestors = set(_path_to_body(main_block))
    scope = next((node for node in headline_path if node in main_ancestors), body)
    in_scope = _collect_subtree_nodes(nodes, {scope})
    paragraph_parents = {
        node.parent
        for node in nodes
        if node.tag == "p" and node.chars > node.link_chars
    }
    if scope in paragraph_parents and scope is not body:
        main_block = scope
    lead_block = next(
        (
            node
            for node in reversed(headline_path)
            if node in in_scope and node in paragraph_parents
        ),
        None,
    )
    parts = [
        node
        for node in nodes
        if lead_block
        and node in paragraph_parents
        and _are_similar_siblings(node, lead_block)
    ]

    if parts and scope is main_block and _parts_cover_block(parts, main_block):
        main_block = lead_block
    else:
        dense_blocks = (in_scope & {*roots, lead_block}) - main_ancestors | {main_block}
        parts = [
            node
            for node in nodes[nodes.index(lead_block or headline or scope) :]
            if node in dense_blocks
        ]
    while parts and parts[-1] is not main_block and parts[-1].chars < _MAX_NOTICE_CHARS:
        parts.pop()
    return {main_block, headline, *parts} - {None}


def _is_menu(node: Node) -> bool:
    return (
        node.tag in _MENU_TAGS
        and node.link_tags > 1
        and node.link_chars > _MENU_LINK_RATIO * node.chars
    )


def parse_main_text(html: str) -> str:
    """Return a page's main content in document order, one block per line, with whitespace collapsed."""
    nodes = parse_blocks(html)
    link_ratio = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    nodes = _remove_boilerplate(nodes)
    if not (
        roots := _find_dense_subtrees(nodes, max(link_ratio, _MIN_PAGE_LINK_RATIO))
    ):
        return ""
    selected = _find_explicit_articles(nodes, roots) or _infer_article(nodes, roots)
    for node in nodes:
        if node.parent in selected and not _is_menu(node):
            selected.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, in one pass without a shuffle.

    Pages are parsed in full, even if long, deeply nested or malformed. Null or empty HTML, or a page with only links
    and boilerplate, produces an empty string. Ties in density sum go to the outermost subtree, then the first. Rows
    are processed independently and are not deduplicated. Existing columns with the same names are overwritten.
    """
    prepare_python_tasks(pages.sparkSession)

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array((parse_main_text(page.as_py()) for page in markup), pa.string())

    extracted = pages.select(
        pack_row_struct(pages), extract(sanitize_text(html_column)).alias("text")
    )
    return unpack_row_struct(
        extracted, {"text": col("text"), "n_chars": length("text").cast("long")}
    )
