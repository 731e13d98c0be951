"""Extract features for each piece of a page from its text, ancestors and position relative to the page's landmarks.

Landmarks are found heuristically: the most likely *headline*; the *core*, the first container of body text after it;
and the *story*, which contains both. The path from the core to the root is the *spine*; every other element is in a
*branch*, a subtree off that path. A class or id on the spine covers both content and boilerplate, so it is a weak
signal. One on a branch is specific to that subtree and is combined with its tag and shape. This module does not assign
labels. Runtime is linear in page size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

from careledger.llm.element_names import BoilerplateHint, NameModel
from careledger.llm.html_blocks import GROUPING_TAGS, HEADINGS, Block, Element, Page
from careledger.llm.named_field import Chain

# Edge types between consecutive pieces. BORDER marks the boundary of a landmark or of a likely boilerplate element.
BORDER, NEW_CONTAINER, SAME_CONTAINER, SAME_BLOCK = EDGE_KINDS = range(4)

_CONTENT_TAGS = ("article", "main")
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_FEATURE_TAGS = _BOILERPLATE_TAGS.union(
    _CONTENT_TAGS, "blockquote dl figure form header ol pre section table ul".split()
)
_SENTENCE_ENDS = tuple(".!?…。”")
# A block with this many non-link characters counts as a full paragraph.
_PARAGRAPH_CHARS = 120
# Weight of each paragraph relative to the previous one, set so the first container with two outscores any later one.
_DECAY_FACTOR = 0.68


@dataclass(slots=True, eq=False)
class _Node:
    """A DOM element with subtree aggregates and, in the fields from ``hint`` onward, context from its ancestors."""

    element: Element
    parent: _Node | None
    n_blocks: int = 0
    chars: int = 0
    link_chars: float = 0
    flow_chars: int = 0
    record_chars: int = 0
    first_tag: str | None = None
    first_paragraph: float = math.inf
    has_controls: bool = False
    is_record: bool = False
    hint: BoilerplateHint = BoilerplateHint.NAMELESS
    doubts: int = 0
    in_record: bool = False
    box: _Node | None = None
    container: _Node | None = None
    article: _Node | None = None
    on_spine: bool = False
    zone: str = "outside"
    branch: _Node | None = None
    named: _Node | None = None
    tags: frozenset[str] = frozenset()

    @property
    def signature(self) -> tuple:
        return self.parent, self.element.tag, self.element.classes[:1]

    @property
    def shape(self) -> str:
        if 2 * self.link_chars > self.chars:
            return "links"
        if 2 * self.record_chars > self.chars:
            return "records"
        if self.has_controls:
            return "controls"
        if self.n_blocks < 2:
            return "line" if self.chars < _PARAGRAPH_CHARS else "paragraph"
        layout = "flow" if 2 * self.flow_chars > self.chars else "boxes"
        return f"headed {layout}" if self.first_tag in HEADINGS else layout

    def upwards(self) -> list[_Node]:
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def extract_page_features(page: Page, names: NameModel) -> Chain:
    """Return a chain with the features of each piece and the edge types between pieces."""
    return _Outline(page, names).chain() if page.blocks else Chain([], [])


class _Outline:
    def __init__(self, page: Page, names: NameModel) -> None:
        self._page = page
        self._nodes = {}
        blocks = page.blocks
        for element in page.elements:
            self._nodes[element] = _Node(
                element,
                self._nodes.get(element.parent),
                has_controls=element.has_controls,
            )
        self._sum_upwards()
        self._hand_down(names)
        prose_scores = (
            _paragraph_score(block) * 0.3 ** self._nodes[block.element].doubts
            for block in blocks
        )
        self._prose_before = [0, *accumulate(prose_scores)]
        heading_indices = [
            index for index, block in enumerate(blocks) if block.element.tag in HEADINGS
        ]
        best_index = max(heading_indices, key=self._headline_merit, default=None)
        self._headline = (
            best_index
            if heading_indices and self._headline_merit(best_index) > 0
            else None
        )
        self._core, self._core_start, self._core_stop = self._find_core()
        self._mark_branches()

    def chain(self) -> Chain:
        features, edges, previous = [], [], self._core
        for index, block in enumerate(self._page.blocks):
            node = self._nodes[block.element]
            default_edge = (
                SAME_CONTAINER
                if node.container is previous.container
                else NEW_CONTAINER
            )
            edges.append(
                default_edge
                if node.doubts == previous.doubts and node.zone == previous.zone
                else BORDER
            )
            edges += [SAME_BLOCK] * (len(block.pieces) - 1)
            position = self._standing(index)
            shared = self._of_block(index, position)
            features += [
                shared + self._of_names(self._nodes[piece.holder], position)
                for piece in block.pieces
            ]
            previous = node
        return Chain(features, edges)

    def _sum_upwards(self) -> None:
        nodes = list(self._nodes.values())
        for node in nodes:
            is_box = (
                node.element.block is node.element
                and node.element.tag not in GROUPING_TAGS
            )
            node.box = node if is_box else node.parent.box
        for block in self._page.blocks:
            node = self._nodes[block.element]
            node.n_blocks += 1
            (node.parent or node).box.flow_chars += len(block.text)
            for piece in block.pieces:
                piece_node = self._nodes[piece.holder]
                n_chars = min(len(piece.text), len(block.text))
                piece_node.chars += n_chars
                piece_node.link_chars += n_chars * (
                    1 if piece.holder.in_link else block.link_share
                )
            while node and not node.first_tag:
                node.first_tag, node = block.element.tag, node.parent
        for node in reversed(nodes[1:]):
            node.parent.n_blocks += node.n_blocks
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.has_controls |= node.has_controls
        # Records, such as comments and teasers, are repeated sibling boxes that are not article sections.
        boxes = [node for node in nodes if node.box is node and node.n_blocks > 1]
        signature_counts = Counter((node.signature, node.first_tag) for node in boxes)
        for node in boxes:
            is_section = node.element.tag == "section" or node.first_tag in (
                "h1",
                "h2",
                "h3",
            )
            node.is_record = (
                signature_counts[node.signature, node.first_tag] > 1 and not is_section
            )
        for node in reversed(nodes[1:]):
            node.parent.record_chars += (
                node.chars if node.is_record else node.record_chars
            )
            if node.chars == node.parent.chars:
                node.parent.flow_chars = max(node.parent.flow_chars, node.flow_chars)

    def _hand_down(self, names: NameModel) -> None:
        root, *descendants = self._nodes.values()
        root.container, get_hint = root, cache(names.hint)
        for node in descendants:
            element, parent = node.element, node.parent
            if element.names:
                node.hint = get_hint(element.kind, element.names)
            tag_flagged = (
                element.tag in _BOILERPLATE_TAGS
                or element.tag == "header"
                and not parent.article
            )
            name_flagged = (
                node.hint >= BoilerplateHint.LIKELY
                and element.tag not in _CONTENT_TAGS
                or element.tag == "form"
            )
            node.doubts = parent.doubts + (
                tag_flagged or name_flagged and node.chars < 0.9 * root.chars
            )
            node.in_record = parent.in_record or node.is_record
            node.article = node if element.tag in _CONTENT_TAGS else parent.article
            is_multi_block = node.box is node and node.n_blocks > 1
            node.container = (
                node if is_multi_block or node.article is node else parent.container
            )
        for index, block in enumerate(self._page.blocks):
            node = self._nodes[block.element]
            if (
                node.article
                and node.doubts == node.article.doubts
                and _paragraph_score(block) == 1
            ):
                node.article.first_paragraph = min(node.article.first_paragraph, index)

    def _is_titled(self, block: Block) -> bool:
        return (
            block.element.tag in HEADINGS
            and len(block.text) > 2
            and block.text[:40] in self._page.title[:400]
        )

    def _headline_merit(self, index: int) -> float:
        """Score a headline candidate, favouring early, high-level headings in the title followed by prose, not links."""
        block = self._page.blocks[index]
        node = self._nodes[block.element]
        next_blocks = self._page.blocks[index + 1 : index + 4]
        return (
            {"h1": 3.5, "h2": 1}.get(block.element.tag, -1.5)
            + self._is_titled(block)
            * (1.5 + 3 * min(len(block.text) / len(self._page.title or " "), 1))
            + (
                0
                if not node.article
                else 3 if index < node.article.first_paragraph else -3
            )
            + 1.5 * min(2 * sum(map(_paragraph_score, next_blocks)), 1)
            - sum(next_block.link_share for next_block in next_blocks)
            - 2.5 * min(node.doubts, 2)
            - 3 * node.in_record
            - (2 if block.element.tag == "h1" else 4) * block.link_share**2
            - 4 * self._prose_before[index] / (self._prose_before[-1] + 1)
        )

    def _find_core(self) -> tuple[_Node, int, int]:
        """Return the core container and the block indices of its own first and last paragraphs."""
        blocks = self._page.blocks
        headline_index = self._headline or 0
        headline = (
            self._nodes[blocks[headline_index].element]
            if self._headline is not None
            else None
        )
        scores = Counter()
        block_indices = defaultdict(list)
        decay = 1.0
        for index, block in enumerate(blocks):
            node = self._nodes[block.element]
            penalty = (
                max(node.doubts - (headline.container.doubts if headline else 0), 0)
                + node.in_record
            )
            if headline:
                penalty += (index < headline_index) + bool(
                    headline.article and headline.article is not node.article
                )
                weight = _paragraph_score(block) * 0.15**penalty
                scores[node.container] += weight * decay
                decay *= _DECAY_FACTOR**weight
            else:
                weight = (
                    _paragraph_score(block)
                    * len(block.text)
                    * 0.15 ** (penalty + (not node.article))
                )
                scores[node.container] += weight
            if weight or index == headline_index:
                block_indices[node.container].append(index)
        core = max(block_indices, key=scores.get)
        return core, block_indices[core][0], block_indices[core][-1]

    def _mark_branches(self) -> None:
        spine = self._core.upwards()
        for node in spine:
            node.on_spine = True
        story = self._core
        if self._headline is not None:
            headline_path = self._nodes[
                self._page.blocks[self._headline].element
            ].upwards()
            story = next(node for node in headline_path if node.on_spine)
        if story.element.tag == "section" and story.first_tag != "h1":
            story = story.parent
        if self._core.article and (
            self._core.article.element.tag == "article" or self._headline is None
        ):
            story = self._core.article
        self._spine_signatures = {node.signature: node for node in spine}
        is_headless = self._headline is None and not self._core.article
        self._setting = (
            f"headless {max(node.hint for node in spine).name}"
            if is_headless
            else "headed"
        )
        # A story with an h1 headline may be nested in an unclosed menu, so ignore its ancestors' tags.
        has_h1 = (
            self._headline is not None
            and self._page.blocks[self._headline].element.tag == "h1"
        )
        nodes_to_check = spine[: spine.index(story) + 1] if has_h1 else spine
        in_boilerplate = any(
            node.element.tag in _BOILERPLATE_TAGS for node in nodes_to_check
        )
        zones = {spine[-1]: "outside"} | (
            {} if in_boilerplate else {story: "story", self._core: "core"}
        )
        for node in self._nodes.values():
            parent = node.parent
            node.zone = zones.get(node) or parent.zone
            if not node.on_spine:
                node.branch = parent.branch or node
                node.named = (
                    node
                    if node.hint > (parent.named.hint if parent.named else 0)
                    else parent.named
                )
                node.tags = (
                    parent.tags | {node.element.tag}
                    if node.element.tag in _FEATURE_TAGS
                    else parent.tags
                )

    def _standing(self, index: int) -> str:
        zone = self._nodes[self._page.blocks[index].element].zone
        if self._headline is not None and index <= self._headline:
            return f"{zone} {'headline' if index == self._headline else 'above'}"
        return (
            zone
            if zone == "core"
            else f"{zone} {'before' if index < self._core_start else 'after'}"
        )

    def _of_block(self, index: int, position: str) -> list[str]:
        block = self._page.blocks[index]
        node = self._nodes[block.element]
        text = block.text
        tag = block.element.tag
        kind = block.element.kind
        link_density = (
            "none"
            if not block.link_share
            else "some" if block.link_share < 0.6 else "most"
        )
        features = [
            position,
            f"{node.zone} links={link_density}",
            f"{position} {kind} links={link_density}",
            f"tag={tag} links={link_density}",
            f"{node.zone} usual_tag={tag == self._page.blocks[self._core_start].element.tag} {kind}",
            f"{node.zone} record={node.in_record}",
            f"{kind} length={min(len(text).bit_length(), 10)}",
            f"sentence={text.endswith(_SENTENCE_ENDS)}",
            f"copyright={'©' in text}",
            *(
                f"{node.zone} within={ancestor} headline={index == self._headline}"
                for ancestor in sorted(node.tags)
            ),
            f"{node.zone} {self._setting}",
            f"{node.zone} loose={node.on_spine}",
        ]
        if tag in HEADINGS:
            features.append(
                f"{position} {tag} titled={self._is_titled(block)} core_opens={self._core.first_tag}"
            )
        if branch := node.branch:
            sibling = self._spine_signatures.get(branch.signature)
            similarity = (
                sibling
                and f"named={bool(branch.element.classes)} opening={sibling.first_tag == branch.first_tag}"
            )
            features += [
                f"{position} branch={branch.shape}",
                f"{node.zone} branch={branch.element.kind} {branch.shape} trailing={index > self._core_stop}",
                f"{node.zone} branch={branch.element.kind} twin={similarity}",
            ]
        return features

    def _of_names(self, node: _Node, position: str) -> list[str]:
        if not (named_node := node.named):
            return [f"{position} nameless"]
        hint = named_node.hint.name
        kind = named_node.element.kind
        region = "outside" if node.zone == "outside" else "inside"
        return [
            f"{region} {hint}",
            f"{position} {hint}",
            f"{region} {hint} {kind} class={bool(named_node.element.classes)}",
            f"{region} {hint} {kind} {named_node.shape}",
            f"{region} {hint} {kind} opening={named_node.first_tag} names={min(len(named_node.element.names), 2)}",
            f"{region} named {kind} {named_node.shape} class={bool(named_node.element.classes)}",
        ]


def _paragraph_score(block: Block) -> float:
    """Score a block from 0 to 1 by its non-link text length relative to a full paragraph. Headings score 0."""
    if block.element.tag in HEADINGS:
        return 0.0
    return min(len(block.text) * (1 - block.link_share) / _PARAGRAPH_CHARS, 1.0)
