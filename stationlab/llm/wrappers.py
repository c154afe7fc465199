"""Wrapper induction: infer a site's template by aligning its pages, then extract article text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, takewhile

from stationlab.llm.dom import HEADING_TAGS, HIDDEN_MARKER, Block, Element

# Tags and class, id or role tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "li", "dd", "dt"}
# Elements that are part of the surrounding body text and never act as article containers.
TEXT_TAGS = PROSE_TAGS | {"dl", "figure", "hgroup", "ol", "ul"}
TITLE_TAG = "h1"

# Text counts as template if at least this fraction of distinct pages have it in the same slot.
TEMPLATE_TEXT_RATIO = 0.8
# Prose is more likely to match by chance, so it must appear on this many pages to be template.
MIN_PAGES_FOR_PROSE = 5
# The article slot is the innermost one with at least this fraction of the varying text.
ARTICLE_TEXT_RATIO = 0.6
# Lower threshold for containers with a title and body, as comments may be longer than the article.
TITLED_TEXT_RATIO = 0.15


@dataclass(eq=False, slots=True)
class WrapperNode:
    """A slot in the wrapper tree, with the number of pages on which each text appears in it."""

    tag: str
    names: frozenset[str]
    children: list[WrapperNode] = field(default_factory=list)
    pages_with: Counter[str] = field(default_factory=Counter)
    varying: int = 0


def extract_main_texts(pages: Sequence[Element]) -> list[str]:
    """Extract the article text from each page of a site, one block per line in document order.

    All pages are aligned with a shared wrapper tree, which is extended with any unmatched nodes.
    Text that is constant in its slot is treated as template. The article is the slot where varying
    text is concentrated across all pages, which excludes menus and ads even when they also vary.
    Duplicate pages count once. With a single page, only markup and text lengths are used.
    """
    wrapper = WrapperNode("body", frozenset())
    seen = set()
    aligned_pages = []
    for page in pages:
        _simplify(page)
        slot_of = dict(_align(wrapper, page, {}))
        texts = frozenset(
            (slot_of[node], block.text) for node in slot_of for block in node.blocks
        )
        if texts and texts not in seen:
            seen.add(texts)
            for slot, text in texts:
                slot.pages_with[text] += 1
        aligned_pages.append(_AlignedPage(page, slot_of))
    for page in aligned_pages:
        page.weigh(page.root, len(seen))
    return [page.article_text(len(seen)) for page in aligned_pages]


def match_trees(slot: WrapperNode, element: Element, pairings: dict) -> int:
    """Score the best order-preserving top-down mapping using simple tree matching (Yang, 1991).

    Nodes match if their tags are equal and their names are equal or overlap; equal names score
    double. The child matches under each matched pair of nodes are stored in ``pairings``.
    """
    if slot.tag != element.tag or (
        slot.names != element.names and not slot.names & element.names
    ):
        return 0
    node_score = 1 + (slot.names == element.names)
    if not slot.children or not element.children:
        return node_score
    slots, children = slot.children, element.children
    # A common prefix and suffix belong to an optimal mapping, so the DP table can skip them.
    prefix = _match_common_prefix(children, slots)
    suffix = _match_common_prefix(
        children[len(prefix) :][::-1], slots[len(prefix) :][::-1]
    )
    slots, children = (
        nodes[len(prefix) : len(nodes) - len(suffix)] for nodes in (slots, children)
    )
    # Each cell holds the best score so far and its matched pairs as a linked list.
    prev_row = [(0, None)] * (len(children) + 1)
    for child_slot in slots:
        row = prev_row[:1]
        for column, child in enumerate(children):
            best = (
                prev_row[column + 1]
                if prev_row[column + 1][0] >= row[-1][0]
                else row[-1]
            )
            score = match_trees(child_slot, child, pairings)
            if score and prev_row[column][0] + score > best[0]:
                best = (
                    prev_row[column][0] + score,
                    ((child, child_slot), prev_row[column][1]),
                )
            row.append(best)
        prev_row = row
    (children_score, pair_chain), pairs = prev_row[-1], prefix + suffix
    children_score += sum(2 for child, _ in pairs for _ in child.descendants())
    while pair_chain:
        pair, pair_chain = pair_chain
        pairs.append(pair)
    pairings[slot, element] = dict(pairs)
    return node_score + children_score


def _match_common_prefix(
    elements: list[Element], slots: list[WrapperNode]
) -> list[tuple[Element, WrapperNode]]:
    """Return the leading element-slot pairs whose subtrees have identical tags and names."""
    return list(
        takewhile(lambda pair: _has_same_structure(*pair), zip(elements, slots))
    )


def _has_same_structure(element: Element, slot: WrapperNode) -> bool:
    return (
        (element.tag, element.names) == (slot.tag, slot.names)
        and len(element.children) == len(slot.children)
        and all(map(_has_same_structure, element.children, slot.children))
    )


def _align(
    slot: WrapperNode, element: Element, pairings: dict
) -> Iterator[tuple[Element, WrapperNode]]:
    """Yield element-slot pairs. Unmatched elements get a new slot after the previous sibling's."""
    yield element, slot
    if (slot, element) not in pairings:
        match_trees(slot, element, pairings)
    matched_slots = pairings.get((slot, element), {})
    position = 0
    for child in element.children:
        if child in matched_slots:
            position = slot.children.index(matched_slots[child], position)
        else:
            slot.children.insert(position, WrapperNode(child.tag, child.names))
        yield from _align(slot.children[position], child, pairings)
        position += 1


@dataclass
class _AlignedPage:
    root: Element
    slot_of: dict[Element, WrapperNode]
    varying: dict[Element, int] = field(default_factory=dict)

    def weigh(self, element: Element, n_pages: int) -> int:
        """Count the varying non-link characters in ``element`` and add them to its slot's total."""
        varying_blocks = (
            block
            for block in element.blocks
            if not self._is_constant(element, block, n_pages, 2)
        )
        total = sum(block.unlinked for block in varying_blocks)
        total += sum(self.weigh(child, n_pages) for child in element.children)
        self.varying[element] = total
        self.slot_of[element].varying += total
        return total

    def article_text(self, n_pages: int) -> str:
        """Return the text of the non-template blocks in the article slot."""
        article = self.root
        while inner := self._narrower(article):
            article = inner
        content_blocks, template_blocks = [], []
        for element in article.descendants():
            is_prose = element.tag in TEXT_TAGS | {"td", "th"} and not element.names
            min_pages = MIN_PAGES_FOR_PROSE if is_prose or element is article else 2
            for block in element.blocks:
                is_constant = self._is_constant(element, block, n_pages, min_pages)
                is_template = is_constant and element.tag != TITLE_TAG
                (template_blocks if is_template else content_blocks).append(block)
        # A mostly constant article is a near-duplicate across pages, so keep its shared text.
        if _has_article_marker(article) and _total_text_length(
            template_blocks
        ) > _total_text_length(content_blocks):
            content_blocks += template_blocks
        return "\n".join(block.text for block in sorted(content_blocks))

    def _narrower(self, element: Element) -> Element | None:
        """Return the child containing the article, or None if all of ``element`` is needed."""
        if element.tag == "article":
            return None
        containers = [child for child in element.children if child.tag not in TEXT_TAGS]
        marked = [
            child
            for child in containers
            if any(map(_has_article_marker, child.descendants()))
        ]
        titled = [
            child for child in containers if self._has_title_and_body(child, element)
        ]
        if len(marked) == 1 and (not titled or marked[0] in titled):
            return marked[0]
        best = max(titled or containers, key=self._weight, default=None)
        if best is None or not self.varying[best]:
            return None
        siblings = [
            child
            for child in element.children
            if child is not best and self.varying[child]
        ]
        continuation_weight = sum(
            self._weight(sibling)
            for sibling in siblings
            if _is_continuation(best, sibling)
        )
        if titled:
            return best if 2 * continuation_weight < self._weight(best) else None
        is_dominant = self._weight(best) >= ARTICLE_TEXT_RATIO * self._weight(element)
        return best if is_dominant and not continuation_weight else None

    def _has_title_and_body(self, container: Element, parent: Element) -> bool:
        title_weight = sum(
            self._weight(node)
            for node in container.descendants()
            if node.tag == TITLE_TAG
        )
        threshold = max(3 * title_weight, TITLED_TEXT_RATIO * self._weight(parent))
        return title_weight > 0 and self._weight(container) > threshold

    def _weight(self, element: Element) -> int:
        """Return the length of varying text in this element's slot, summed over all pages."""
        return self.slot_of[element].varying

    def _is_constant(
        self, element: Element, block: Block, n_pages: int, min_pages: int
    ) -> bool:
        return self.slot_of[element].pages_with[block.text] >= max(
            min_pages, TEMPLATE_TEXT_RATIO * n_pages
        )


def _simplify(
    element: Element, in_article: bool = False, in_text: bool = False
) -> None:
    """Remove boilerplate and merge consecutive plain paragraphs, in place.

    Inside the innermost article container, link density and partial name matches are ignored:
    anything not explicitly marked as boilerplate is left for the wrapper to classify.
    """
    in_article = (
        in_article
        or _has_article_marker(element)
        or bool(element.names & ARTICLE_NAMES)
    )
    in_text = in_text or _is_article_container(element)
    content_children = [
        child
        for child in element.children
        if (in_text and not _has_boilerplate_marker(child))
        or not _is_boilerplate(child, in_article)
    ]
    for child in content_children:
        _simplify(child, in_article, in_text)
    element.children = []
    for is_plain, run in groupby(content_children, _is_plain_paragraph):
        if is_plain:
            run = [
                Element(
                    "p",
                    blocks=[block for paragraph in run for block in paragraph.blocks],
                )
            ]
        element.children += run


def _is_article_container(element: Element) -> bool:
    """Check if the element is an article, or is marked or titled like one with none nested."""
    if element.tag in ("article", "body"):
        return element.tag == "article"
    is_marked = _has_article_marker(element) or bool(element.names & ARTICLE_NAMES)
    if not is_marked and all(child.tag != TITLE_TAG for child in element.children):
        return False
    _, *descendants = element.descendants()
    has_text = is_marked or any(node.tag == "p" for node in descendants)
    return has_text and not any(map(_has_article_marker, descendants))


def _has_boilerplate_marker(element: Element) -> bool:
    is_marked = HIDDEN_MARKER in element.names or bool(
        element.labels & BOILERPLATE_NAMES
    )
    is_comment_thread = (
        element.names == {"comments"} and element.tag not in HEADING_TAGS
    )
    return is_marked or is_comment_thread or element.tag in BOILERPLATE_TAGS


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    if HIDDEN_MARKER in element.names:
        return True
    if element.tag in BOILERPLATE_TAGS or element.names & BOILERPLATE_NAMES:
        # Keep forms that wrap the whole page, "has-sidebar" containers and article headers.
        descendants = list(element.descendants())
        if any(node.tag == "main" for node in descendants):
            return False
        contains_article = (
            any(map(_has_article_marker, descendants))
            or sum(map(_is_prose, descendants)) > 2
        )
        return not (_has_title(element) and (in_article or contains_article))
    if element.tag in PROSE_TAGS:
        return False
    blocks = [block for node in element.descendants() for block in node.blocks]
    return all(
        3 * block.unlinked < len(block.text) for block in blocks
    ) and not _has_title(element)


def _is_continuation(container: Element, sibling: Element) -> bool:
    """Check if a sibling continues a container as body text, its title or a matching element."""
    has_same_markup = (sibling.tag, sibling.names) == (container.tag, container.names)
    are_leaves = not container.children and not sibling.children
    if has_same_markup and (
        container.names or container.tag == "section" or are_leaves
    ):
        return True
    return sibling.tag in TEXT_TAGS or (
        _has_title(sibling) and not _has_title(container)
    )


def _is_plain_paragraph(element: Element) -> bool:
    return _is_prose(element) and element.tag != TITLE_TAG and not element.children


def _is_prose(element: Element) -> bool:
    return element.tag in PROSE_TAGS and not element.names


def _has_article_marker(element: Element) -> bool:
    return element.tag in ("article", "main")


def _has_title(element: Element) -> bool:
    return any(node.tag == TITLE_TAG for node in element.descendants())


def _total_text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)
