"""Main text extraction from web pages.

A linear-chain conditional random field (CRF) labels each leaf block as main text or boilerplate: menus, headers,
footers, sidebars, notices, adverts, forms and reader comments. Scripts, styles and hidden elements are excluded during
parsing. Named inline elements are labelled as separate pieces of their block, so an advert can be removed from within a
paragraph. Class and id names are only features: their weights are learned, and text, position and tag features can
outweigh them.

Training examples pair a page's HTML with its main text. They come from three sources: optional hand-labelled pages,
crawled pages with unambiguous markup, and :mod:`careledger.llm.page_layouts`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from careledger.llm.element_names import NameModel
from careledger.llm.html_blocks import PROSE_TAGS, Block, Page, normalize_whitespace
from careledger.llm.named_field import NamedFeatureCRF
from careledger.llm.page_features import EDGE_KINDS, extract_page_features
from careledger.llm.page_layouts import layout_pages
from careledger.llm.sampling import collect_sample
from careledger.llm.tables import spread, text_or_empty, seeded_uniform
from careledger.llm.tasks import map_slices

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class ExtractorTrainingConfig:
    """Training settings. Sampling from each table stops once it reaches ``sample_pages`` or ``sample_bytes``."""

    sample_pages: int = 200
    sample_bytes: int = 8 * 2**20
    layout_pages: int = 1200
    seed: int = 0

    def fit(
        self, *, crawl: DataFrame | None = None, labelled: DataFrame | None = None
    ) -> MainTextExtractor:
        """Train on generated layouts, ``crawl`` pages (``html``) and ``labelled`` pages (``html`` and ``text``).

        The ``text`` column holds a page's main blocks separated by blank lines. Rows where it is null are skipped.
        """
        labelled_pages = list(layout_pages(self.layout_pages, self.seed))
        if labelled is not None:
            labelled_pages += [
                (row["html"], row["text"])
                for row in self._sample(labelled, "html", "text")
            ]
        examples = [
            (page := Page(html), labels_from_text(page, text))
            for html, text in labelled_pages
        ]
        if crawl is not None:
            pages = [Page(row["html"]) for row in self._sample(crawl, "html")]
            examples += [
                (page, labels) for page in pages if (labels := labels_from_markup(page))
            ]
        name_model = NameModel.fit(
            _label_named_elements(page, labels) for page, labels in examples
        )
        chains = [extract_page_features(page, name_model) for page, _ in examples]
        targets = [label for _, labels in examples for label in labels]
        return MainTextExtractor(
            name_model,
            NamedFeatureCRF.fit(chains, targets, len(EDGE_KINDS), penalty=1, cuts=0.4),
        )

    def _sample(self, pages_df: DataFrame, *columns: str) -> list[dict]:
        non_null_df = pages_df.select(
            *(col(name).cast("string") for name in columns)
        ).dropna()
        sampled_df = non_null_df.withColumn("draw", seeded_uniform(self.seed, *columns))
        sampled_df = sampled_df.filter(
            col("draw") * pages_df.count() < 2 * self.sample_pages
        ).distinct()
        return collect_sample(
            sampled_df, "html", self.sample_pages, self.sample_bytes
        ).to_pylist()


@dataclass(frozen=True)
class MainTextExtractor:
    """A trained main text extractor."""

    names: NameModel
    field: NamedFeatureCRF

    def main_texts(self, htmls: Iterable[str]) -> list[str]:
        """Return each page's main blocks in document order, separated by blank lines."""
        page_blocks, chains = [], []
        for page in map(Page, htmls):
            page_blocks.append(
                [[piece.text for piece in block.pieces] for block in page.blocks]
            )
            chains.append(extract_page_features(page, self.names))
        return [
            _assemble_main_text(blocks, iter(labels))
            for blocks, labels in zip(page_blocks, self.field.decode(chains))
        ]

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

        Null, empty and boilerplate-only pages produce empty text. Long pages are not truncated. Rows are processed
        independently, so ``page_id`` and ``url`` may be null or duplicated. Other columns are ignored. Empty input
        produces empty output.
        """

        def extract_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
            htmls = (
                html.decode(errors="replace")
                for html in batch["html"].cast(pa.large_binary()).to_pylist()
            )
            return batch.drop_columns("html").append_column(
                "text", pa.array(self.main_texts(htmls), pa.string())
            )

        html = text_or_empty("html").alias("html")
        input_df = pages_df.select(
            col("page_id").cast("long"), col("url").cast("string"), html
        )
        text_df = map_slices(
            spread(input_df),
            extract_slice,
            "page_id long, url string, text string",
            column="html",
        )
        return text_df.withColumn("n_chars", length("text").cast("long"))


def labels_from_text(page: Page, main_text: str) -> list[bool]:
    """Label the pieces that make up ``main_text``. Blocks are aligned in order, as a menu may repeat the headline."""
    target_blocks = [
        normalize_whitespace([block]) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    target_set = set(target_blocks)
    variants = [
        next((v for v in _iter_text_variants(block) if v[0] in target_set), ("", []))
        for block in page.blocks
    ]
    matcher = SequenceMatcher(
        None, [text or None for text, _ in variants], target_blocks, autojunk=False
    )
    matched_indices = {
        start + offset
        for start, _, size in matcher.get_matching_blocks()
        for offset in range(size)
    }
    return [
        block_idx in matched_indices and variants[block_idx][1][piece_idx]
        for block_idx, block in enumerate(page.blocks)
        for piece_idx in range(len(block.pieces))
    ]


def labels_from_markup(page: Page) -> list[bool] | None:
    """Label the pieces inside the page's ``article`` as main text.

    Return ``None`` unless there is exactly one article, consisting of a headline and prose with no named elements.
    """
    articles = [element for element in page.elements if element.tag == "article"]
    subtree = set(articles)
    subtree.update(element for element in page.elements if element.parent in subtree)
    blocks = [block for block in page.blocks if block.element in subtree]
    is_prose = all(
        block.element.tag in PROSE_TAGS and block.element.parent.block in articles
        for block in blocks
    )
    is_plain = not any(element.names for element in subtree) and all(
        block.link_share < 0.5 for block in blocks
    )
    if (
        len(articles) == 1
        and blocks
        and blocks[0].element.tag == "h1"
        and is_prose
        and is_plain
    ):
        return [block.element in subtree for block in page.blocks for _ in block.pieces]
    return None


def _iter_text_variants(block: Block) -> Iterator[tuple[str, list[bool]]]:
    """Yield ``(text, keep_mask)`` for each variant of a block.

    The variants are the full block, the block without each group of identically named inline elements, and the block
    without any named inline elements.
    """
    names = [
        None if piece.holder is block.element else piece.holder.names
        for piece in block.pieces
    ]
    inline_names = sorted(set(names) - {None})
    for excluded_names in ([], *([name] for name in inline_names), inline_names):
        keep_mask = [name not in excluded_names for name in names]
        yield _join_kept_pieces(
            [piece.text for piece in block.pieces], keep_mask
        ), keep_mask


def _join_kept_pieces(pieces: list[str], keep_mask: Iterable[bool]) -> str:
    """Join the selected pieces. A dropped piece with leading or trailing whitespace still separates its neighbours."""
    return normalize_whitespace(
        piece if keep else " " * (piece != piece.strip())
        for piece, keep in zip(pieces, keep_mask)
    )


def _assemble_main_text(blocks: list[list[str]], labels: Iterator[bool]) -> str:
    return BLOCK_SEPARATOR.join(
        filter(
            None,
            (
                _join_kept_pieces(pieces, islice(labels, len(pieces)))
                for pieces in blocks
            ),
        )
    )


def _label_named_elements(
    page: Page, labels: list[bool]
) -> set[tuple[str, tuple[str, ...], bool]]:
    """Return the distinct ``(kind, names, has_main_text)`` tuples for named elements that contain text."""
    containers = [piece.holder for block in page.blocks for piece in block.pieces]
    text_elements = set(containers)
    main_elements = set(compress(containers, labels))
    for element in reversed(page.elements):
        for element_set in (text_elements, main_elements):
            if element in element_set:
                element_set.add(element.parent)
    return {
        (el.kind, el.names, el in main_elements)
        for el in page.elements
        if el.names and el in text_elements
    }
