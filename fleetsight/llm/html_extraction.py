"""Main text extraction from web pages using wrapper induction.

Pages from the same host share a template. Their trees are aligned by simple tree matching
(Yang, 1991) and merged into a wrapper, where each slot collects the text found at that position
across pages. Slots with constant text are treated as template, and variable slots as content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from fleetsight.llm.columns import sanitize_text
from fleetsight.llm.dealing import SALT, salt_skewed_keys
from fleetsight.llm.html_tree import FLOW_TAGS, TEXT_ELEMENT, Element, Node, parse_html
from fleetsight.llm.tasks import Columns, map_groups
from fleetsight.llm.url_filters import url_host
from fleetsight.sources.workspace import stage

# Unnamed siblings of the same type beyond this count are treated as list items, not layout parts.
_MAX_LAYOUT_PARTS = 12
# Minimum number of distinct pages required to classify text as constant.
_MIN_SUPPORTING_PAGES = 3
# A slot is template if this fraction of its pages share their text with another page, which also
# catches rotating notices and ads. A single line is template if its frequency reaches the line ratio.
_RECURRING_SLOT_RATIO = 0.6
_CONSTANT_LINE_RATIO = 0.9
_MENU_LINK_DENSITY = 0.8


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, cohort_bytes: int = 8 << 20
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's `html`, one line per block.

    Each host's pages are hash-partitioned into cohorts of at most roughly `cohort_pages` pages and
    `cohort_bytes` bytes, and a wrapper is induced per cohort. This uses every page without sending
    a large host to a single task. Menus, ads and comments also vary, so variable slots are kept
    only if they are in the page's main region and not marked up as boilerplate. A host with a
    single page relies on these two heuristics alone.

    Null or empty HTML yields empty text. URLs that are null or have no host are grouped as one host.
    Duplicate rows are preserved, and salted across cohorts if there are many. Duplicate pages do
    not count as evidence of a template. Other columns are ignored. Pages are never truncated,
    regardless of length or depth. Empty input returns an empty DataFrame.
    """
    pages_with_host = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
        url_host().alias("host"),
        sanitize_text("html"),
    )
    num_cohorts = greatest(
        F.count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    # Include only hosts that need multiple cohorts to keep this side of the join small.
    large_hosts = stage(
        pages_with_host.groupBy("host")
        .agg(ceil(num_cohorts).alias("cohorts"))
        .filter(col("cohorts") > 1)
    )
    cohort = zeroifnull(pmod(xxhash64("page_id", "url", "html", SALT), "cohorts"))
    pages_with_cohort = (
        salt_skewed_keys(pages_with_host, "page_id", "url")
        .join(large_hosts, "host", "left")
        .select(*pages_with_host.columns, cohort.alias("cohort"))
    )
    return map_groups(
        pages_with_cohort,
        ["host", "cohort"],
        _extract_cohort,
        "page_id bigint, url string, text string",
    )


def extract_host_texts(html_pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from one host's pages and use it to extract the main text of each."""
    wrapper = _WrapperSlot(Element("body"))
    shapes_by_html, shapes_by_text = {}, {}
    for html in dict.fromkeys(html_pages):
        shape = shapes_by_html[html] = _PatternNode.of(
            [_remove_boilerplate(parse_html(html))]
        )
        wrapper.absorb(shape)
        lines = tuple(line.text for leaf in shape.leaves for line in leaf.nodes)
        shapes_by_text.setdefault(lines, shape)
    for shape in shapes_by_text.values():
        for leaf in shape.leaves:
            leaf.slot.fillings.append(leaf.nodes)
    wrapper.classify(len(shapes_by_text), ancestors=())
    texts = {html: _extract_content(shape) for html, shape in shapes_by_html.items()}
    return [texts[html] for html in html_pages]


def _extract_cohort(pages: pa.Table) -> Columns:
    pages = pages.sort_by([(name, "ascending") for name in ("page_id", "html")])
    texts = extract_host_texts(pages["html"].to_pylist())
    return {"page_id": pages["page_id"], "url": pages["url"], "text": texts}


@dataclass(slots=True, eq=False)
class _PatternNode:
    """A page tree with repeated siblings collapsed, so that pages of different lengths align."""

    element: Element
    nodes: list[Node]
    children: list[_PatternNode]
    leaves: list[_PatternNode]
    slot: _WrapperSlot | None = None

    @classmethod
    def of(cls, nodes: list[Node]) -> _PatternNode:
        sibling_groups = defaultdict(list)
        for node in nodes:
            element_counts: dict[Element, int] = {}
            for child in node.children:
                element, ordinal = child.element, 0
                if (
                    element is not TEXT_ELEMENT
                    and not element.name
                    and element.tag not in FLOW_TAGS
                ):
                    ordinal = element_counts[element] = min(
                        element_counts.get(element, 0) + 1, _MAX_LAYOUT_PARTS
                    )
                sibling_groups[element, ordinal].append(child)
        children = [cls.of(group) for group in sibling_groups.values()]
        shape = cls(nodes[0].element, nodes, children, [])
        shape.leaves = (
            [shape]
            if shape.element is TEXT_ELEMENT
            else [leaf for child in children for leaf in child.leaves]
        )
        return shape

    def weight(self) -> float:
        """Return the average content length of this subtree across the host's pages."""
        return sum(leaf.slot.weight for leaf in self.leaves)

    def outermost(self, tag: str) -> Iterator[_PatternNode]:
        if self.element.tag == tag:
            yield self
        else:
            for child in self.children:
                yield from child.outermost(tag)


@dataclass(slots=True, eq=False)
class _WrapperSlot:
    """A node in the wrapper. Text slots collect each distinct page's lines at that position."""

    element: Element
    children: list[_WrapperSlot] = field(default_factory=list)
    fillings: list[list[Node]] = field(default_factory=list)
    is_repeated: bool = False
    is_content: bool = True
    constant_lines: frozenset[str] = frozenset()
    weight: float = 0.0

    def absorb(self, shape: _PatternNode, alignment: _Alignment | None = None) -> None:
        """Assign each node of `shape` to a slot, inserting new slots for unmatched nodes."""
        shape.slot = self
        self.is_repeated |= len(shape.nodes) > 1
        matches = (
            simple_tree_matching(self, shape)[1] if alignment is None else alignment
        )
        slots = self.children
        merged = []
        next_slot_idx = 0
        for child_idx, child in enumerate(shape.children):
            if child_idx in matches:
                slot_idx, child_alignment = matches[child_idx]
                merged += slots[next_slot_idx : slot_idx + 1]
                next_slot_idx = slot_idx + 1
            else:
                merged.append(_WrapperSlot(child.element))
                child_alignment = {}
            merged[-1].absorb(child, child_alignment)
        self.children = merged + slots[next_slot_idx:]

    def classify(self, pages: int, ancestors: tuple[str, ...]) -> None:
        """Classify the text of each slot in this subtree as template or content."""
        for child in self.children:
            child.classify(pages, (*ancestors, self.element.tag))
        if not self.fillings:
            return
        # Text inside <article> is likely content, so double the minimum number of supporting pages.
        in_article = "article" in ancestors
        min_support = max(_MIN_SUPPORTING_PAGES * (1 + in_article), pages / 4)
        value_counts = Counter(
            tuple(line.text for line in lines) for lines in self.fillings
        )
        num_recurring = sum(count for count in value_counts.values() if count > 1)
        # Exempt headlines: they recur across near-duplicate articles, but never rotate like ads.
        slot_threshold = max(min_support, _RECURRING_SLOT_RATIO * len(self.fillings))
        is_constant = num_recurring >= slot_threshold and ancestors[-1] != "h1"
        pages_per_line = Counter(
            text for value in value_counts.elements() for text in set(value)
        )
        line_threshold = max(min_support, _CONSTANT_LINE_RATIO * len(self.fillings))
        self.constant_lines = frozenset(
            text for text, count in pages_per_line.items() if count >= line_threshold
        )

        varying_lines = [
            line for lines in self.fillings for line in self.varying(lines)
        ]
        total_chars = sum(len(line.text) for line in varying_lines)
        linked_chars = sum(line.linked_chars for line in varying_lines)
        is_menu = linked_chars > _MENU_LINK_DENSITY * total_chars and ancestors[
            -1
        ] not in ("p", "h1")
        self.is_content = not is_constant and not is_menu
        self.weight = (
            self.is_content * (total_chars - linked_chars) / len(self.fillings)
        )

    def varying(self, lines: list[Node]) -> list[Node]:
        return [line for line in lines if line.text not in self.constant_lines]


# Maps the index of each matched page child to (slot child index, alignment of their subtrees).
_Alignment = dict[int, tuple[int, "_Alignment"]]


def simple_tree_matching(
    left: _WrapperSlot | Node, right: _PatternNode | Node
) -> tuple[int, _Alignment]:
    """Return the size and alignment of the maximum matching between two trees with equal roots.

    The matching preserves order and depth. It uses dynamic programming over the children, as a
    weighted longest common subsequence where equal children score the size of their own matching.
    """
    indices_by_element = defaultdict(list)
    for left_idx, child in enumerate(left.children):
        indices_by_element[child.element].append(left_idx)
    # Best matching so far for each prefix of `left.children`, as (size, linked list of pairs).
    best: list[tuple[int, tuple | None]] = [(0, None)] * (len(left.children) + 1)
    for right_idx, child in enumerate(right.children):
        for left_idx in reversed(indices_by_element.get(child.element, ())):
            size, child_alignment = simple_tree_matching(left.children[left_idx], child)
            candidate = (
                best[left_idx][0] + size,
                (right_idx, left_idx, child_alignment, best[left_idx][1]),
            )
            for prefix_len in range(left_idx + 1, len(best)):
                if best[prefix_len][0] > candidate[0]:
                    break
                if (
                    best[prefix_len][0] < candidate[0]
                    or best[prefix_len][1][0] == right_idx
                ):
                    best[prefix_len] = candidate
    size, link = best[-1]
    alignment = {}
    while link:
        right_idx, left_idx, child_alignment, link = link
        alignment[right_idx] = (left_idx, child_alignment)
    return size + 1, alignment


def _remove_boilerplate(page: Node) -> Node:
    """Remove elements marked up as boilerplate, unless they contain the article."""

    def count_unlinked_chars(node: Node) -> int:
        return sum(len(line.text) - line.linked_chars for line in node.descendants())

    def contains_article(node: Node, parent: Node) -> bool:
        subtree_tags = {part.element.tag for part in (node, *node.descendants())}
        if "h1" not in subtree_tags:
            return "main" in subtree_tags
        has_paragraph_sibling = parent is not page and any(
            c.element.tag == "p" for c in parent.children
        )
        is_article_header = (
            parent.element.tag in ("main", "article") or has_paragraph_sibling
        )
        return (
            "main" in subtree_tags
            or is_article_header
            or 2 * count_unlinked_chars(node) > count_unlinked_chars(page)
        )

    def prune(node: Node) -> None:
        node.children = [
            child
            for child in node.children
            if not child.element.is_furniture or contains_article(child, node)
        ]
        for child in node.children:
            if child.children:
                prune(child)

    prune(page)
    return page


def _extract_content(page: _PatternNode) -> str:
    leaves = {
        leaf
        for part in _find_main_region(page)
        for leaf in part.leaves
        if leaf.slot.is_content
    }
    lines = [line for leaf in leaves for line in leaf.slot.varying(leaf.nodes)]
    return "\n".join(
        line.text for line in sorted(lines, key=lambda line: line.position)
    )


def _find_main_region(shape: _PatternNode) -> list[_PatternNode]:
    """Return the innermost region containing most of the content, plus its headline and lead."""
    parts = _remove_comment_sections(shape.children)
    dominant = None if shape.element.tag == "article" else _find_dominant_part(parts)
    if dominant is None:
        return parts
    end = parts.index(dominant) + 1
    headline_indices = [
        idx for idx, part in enumerate(parts[:end]) if _has_headline(part)
    ]
    if not headline_indices or parts[headline_indices[-1]] is dominant:
        return _find_main_region(dominant)
    if parts[headline_indices[-1]].element.tag != "h1":
        return [
            *parts[headline_indices[-1]].outermost("h1"),
            *_find_main_region(dominant),
        ]
    # A direct <h1> child marks the start of the article, so include any trailing prose as well.
    return parts[headline_indices[-1] : end] + list(filter(_is_prose, parts[end:]))


def _remove_comment_sections(parts: list[_PatternNode]) -> list[_PatternNode]:
    """Filter out record lists, such as comments, that follow a headline and its body text."""
    total_weight = sum(map(_PatternNode.weight, parts))
    weight_before = 0.0
    has_headline = False
    content_parts = []
    for part in parts:
        if not (
            has_headline
            and 5 * weight_before > total_weight
            and _contains_records(part)
        ):
            content_parts.append(part)
            weight_before += part.weight() - sum(
                map(_PatternNode.weight, part.outermost("h1"))
            )
            has_headline = has_headline or _has_headline(part)
    return content_parts


def _contains_records(shape: _PatternNode) -> bool:
    """Detect records: repeated, named elements with multiple fields and no section heading."""
    if shape.element.tag in ("table", "figure", "pre"):
        return False
    if shape.slot.is_repeated and shape.element.name and len(shape.children) > 1:
        return not any(child.element.tag in ("h2", "h3") for child in shape.children)
    records = filter(_contains_records, shape.children)
    return any(2 * child.weight() > shape.weight() for child in records)


def _find_dominant_part(parts: list[_PatternNode]) -> _PatternNode | None:
    """Return the part marked up as the article, falling back to one with over half the weight."""
    total_weight = sum(map(_PatternNode.weight, parts))

    def is_substantial(shape: _PatternNode) -> bool:
        return _has_headline(shape) or 4 * shape.weight() > total_weight

    for tag in ("main", "article"):
        if candidates := [
            part for part in parts if any(map(is_substantial, part.outermost(tag)))
        ]:
            return max(
                candidates, key=lambda part: (_has_headline(part), part.weight())
            )
    heaviest = max(parts, key=_PatternNode.weight, default=None)
    if heaviest is None or 2 * heaviest.weight() <= total_weight:
        return None
    is_text_block = all(child.element is TEXT_ELEMENT for child in heaviest.children)
    has_similar_siblings = sum(part.element == heaviest.element for part in parts) > 1
    return (
        None
        if _is_prose(heaviest) or is_text_block and has_similar_siblings
        else heaviest
    )


def _is_prose(shape: _PatternNode) -> bool:
    element = shape.element
    is_named_section = element.tag == "section" and element.name
    return element is TEXT_ELEMENT or element.tag in FLOW_TAGS and not is_named_section


def _has_headline(shape: _PatternNode) -> bool:
    return any(headline.weight() > 0 for headline in shape.outermost("h1"))
