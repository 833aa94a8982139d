"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and little link text. The node with the highest sum of
child densities is the content root, and the minimum density on its path to the body is the
threshold that other content must reach. Pages are processed per partition, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from eventloom.functions.values import column
from eventloom.llm.batches import split_text_batches
from eventloom.llm.expressions import sanitise_text
from eventloom.llm.html_tree import HEADING_TAGS, Node, parse_page

_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
# Minimum link text ratio for a low-density node with several links to count as a link list.
_LINK_LIST_SHARE = 0.7
# Minimum fraction of the content root's density sum for a classless sibling to be included.
_CONTINUATION_SHARE = 0.25


def extract_main_text(
    pages: DataFrame, carry: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``carry`` columns, the ``main_text`` of ``html`` as ``text``, and ``n_chars``.

    Null, empty and textless pages produce an empty string. Pages are parsed in full, regardless of
    length or nesting depth. Duplicate rows and nulls in ``carry`` columns are preserved, and other
    columns are ignored. Empty input produces empty output.
    """
    source_df = pages.select(*map(column, carry), sanitise_text("html").alias("text"))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = pa.array(
                map(main_text, batch["text"].to_pylist()), batch["text"].type
            )
            yield batch.set_column(batch.num_columns - 1, "text", texts)

    extracted_df = source_df.mapInArrow(extract_batches, source_df.schema)
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Whitespace within each block is collapsed to single spaces. Ties on density sum go to the
    innermost node, then to the first.
    """
    page = ScoredPage(parse_page(html))
    content_root = page.nearer_to_headline(page.densest_subtree())
    path = list(_path_to_body(content_root))
    threshold = min(page.density[node] for node in path)

    article = next((node for node in path if node.is_article), None)
    regions = (
        [article]
        if article
        else [
            *_trim_to_paragraphs(content_root),
            *page.continuations(content_root, threshold),
        ]
    )

    def is_content(node: Node) -> bool:
        is_link_heavy = (
            node.link_tags > 1 and node.link_chars >= _LINK_LIST_SHARE * node.chars
        )
        return not node.is_furniture and not (
            is_link_heavy and page.density[node] < threshold
        )

    regions = [
        region
        for region in regions
        if region in (article, content_root) or is_content(region)
    ]
    selected = {
        node for region in regions for node in _iter_subtree(region, is_content)
    }
    first_leaf = next(
        (node for node in page.nodes if node.text and node in selected), None
    )
    if page.headline and not (first_leaf and first_leaf.parent.tag in HEADING_TAGS):
        selected.update(_iter_subtree(page.headline, is_content))
    return "\n\n".join(
        node.text for node in page.nodes if node.text and node in selected
    )


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, penalised by the proportion of link characters and link tags."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_tags = max(node.link_tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class ScoredPage:
    """A page's nodes and their densities. Traversals are iterative, so deep nesting is safe."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self._headlined = _with_ancestors(
            node.parent for node in nodes if node.text and node.parent.tag == "h1"
        )
        self._settle_furniture()
        self._add_up_counts()

        headlines = (
            node for node in nodes if node.tag == "h1" and _count_content_chars(node)
        )
        self.headline = max(headlines, key=_count_content_chars, default=None)

        body = nodes[0]
        link_ratio = body.link_chars / max(body.chars, 1)
        self.density = {node: composite_density(node, link_ratio) for node in nodes}
        self.density_sum = {
            node: sum(
                self.density[child] for child in node.children if not child.is_furniture
            )
            for node in nodes
        }

    def densest_subtree(self) -> Node:
        """Return the element with the highest density sum, preferring articles with a headline."""
        article_nodes = {
            node for node in self._headlined if node.is_article or node.tag == "main"
        }
        for node in self.nodes:
            if node.parent in article_nodes:
                article_nodes.add(node)
        elements = [node for node in self.nodes if node.tag and not node.is_furniture]
        preferred = [node for node in elements if node in article_nodes]
        densest = max(preferred or elements, key=self.density_sum.get)
        while dense_children := [
            child
            for child in densest.children
            if child.tag
            and not child.is_furniture
            and self.density_sum[child] >= self.density_sum[densest] > 0
        ]:
            densest = dense_children[0]
        return densest

    def nearer_to_headline(self, content_root: Node) -> Node:
        """Return the parent of the first paragraph after the headline if it is a better root.

        A short article can be outscored by a wrapper or comment list with no paragraphs of its own.
        """
        if not self.headline:
            return content_root
        following = self.nodes[self.nodes.index(self.headline) :]
        candidate = next(
            (node.parent for node in following if _is_paragraph(node)), content_root
        )
        is_subsection = (
            content_root in _path_to_body(candidate)
            and candidate is not self.headline.parent
        )
        return (
            candidate
            if not is_subsection
            and _count_paragraph_chars(candidate) > _count_paragraph_chars(content_root)
            else content_root
        )

    def continuations(self, content_root: Node, threshold: float) -> Iterator[Node]:
        """Yield subtrees that meet the threshold and continue an article with no enclosing element.

        These are paragraphs and headings that are siblings of the content root, or other blocks
        with the same tag and class.
        """
        path = set(_path_to_body(content_root))

        def is_continuation(node: Node) -> bool:
            is_sibling = node.parent is content_root.parent
            if (node.tag, node.css_class) != (content_root.tag, content_root.css_class):
                return is_sibling and node.tag in _PROSE_TAGS
            has_high_score = (
                self.density_sum[node]
                >= _CONTINUATION_SHARE * self.density_sum[content_root]
            )
            has_prose = any(child.tag in _PROSE_TAGS for child in node.children)
            is_article_section = (
                is_sibling and has_prose and (has_high_score or node.tag == "section")
            )
            return bool(node.css_class) or is_article_section

        def is_dense(node: Node) -> bool:
            return self.density[node] >= threshold or node.tag in HEADING_TAGS

        stack = [self.nodes[0]]
        while stack:
            node = stack.pop()
            if node not in path and is_continuation(node):
                yield node
            elif node is not content_root:
                stack += (
                    c for c in node.children if not c.is_furniture and is_dense(c)
                )

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants.

        A node's own flag is ignored if it contains a headline and most of the paragraph text.
        """
        paragraph_chars = dict.fromkeys(self.nodes, 0)
        for node in reversed(self.nodes[1:]):
            if node.parent.tag == "p":
                paragraph_chars[node] += node.chars - node.link_chars
            paragraph_chars[node.parent] += paragraph_chars[node]
        for node in self.nodes[1:]:
            wraps_article = (
                node in self._headlined
                and 2 * paragraph_chars[node] > paragraph_chars[self.nodes[0]]
            )
            is_boilerplate = node.is_furniture and not wraps_article
            node.is_furniture = is_boilerplate or node.parent.is_furniture

    def _add_up_counts(self) -> None:
        """Aggregate character and tag counts bottom-up.

        Boilerplate subtrees count only towards the body, as link text, and skip other ancestors.
        """
        body = self.nodes[0]
        for node in reversed(self.nodes[1:]):
            is_boilerplate_root = node.is_furniture and not node.parent.is_furniture
            target = body if is_boilerplate_root else node.parent
            target.chars += node.chars
            target.link_chars += node.chars if is_boilerplate_root else node.link_chars
            target.tags += node.tags + bool(node.tag)
            target.link_tags += node.link_tags


def _count_content_chars(node: Node) -> int:
    return 0 if node.is_furniture else node.chars - node.link_chars


def _is_paragraph(node: Node) -> bool:
    """Return whether the node is a text leaf or text-only element, excluding headings and links."""
    is_heading = node.tag in HEADING_TAGS or node.parent.tag in HEADING_TAGS
    return (
        _count_content_chars(node) > 0
        and not is_heading
        and not any(c.tag for c in node.children)
    )


def _count_paragraph_chars(node: Node) -> int:
    return sum(map(_count_content_chars, filter(_is_paragraph, node.children)))


def _trim_to_paragraphs(content_root: Node) -> list[Node]:
    """If the root is the body, drop child elements before its first or after its last paragraph."""
    prose_indices = [
        i for i, child in enumerate(content_root.children) if child.tag in _PROSE_TAGS
    ]
    has_paragraphs = any(child.tag == "p" for child in content_root.children)
    if content_root.parent or not has_paragraphs:
        return [content_root]
    text_nodes = [child for child in content_root.children if child.text]
    return [
        *content_root.children[prose_indices[0] : prose_indices[-1] + 1],
        *text_nodes,
    ]


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _with_ancestors(nodes: Iterator[Node]) -> set[Node]:
    visited: set[Node] = set()
    for start in nodes:
        for node in _path_to_body(start):
            if node in visited:
                break
            visited.add(node)
    return visited


def _iter_subtree(root: Node, should_visit: Callable[[Node], bool]) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack += filter(should_visit, node.children)
