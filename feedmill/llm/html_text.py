"""Extract the main text of a web page with two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block by its length, link density and stop-word density. The second
reclassifies ambiguous blocks, such as headings and one-line paragraphs, using their nearest
GOOD or BAD neighbours.

Ads and reader comments also look like prose, so GOOD blocks must be inside the article as well. The
article is located from the markup, falling back to the element with the most GOOD text. Elements
marked up as menus, ads, comments or other boilerplate are always excluded.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.batches import map_texts
from feedmill.llm.html_blocks import Block, Element, split_blocks
from feedmill.llm.stop_words import STOP_WORDS

_SENTENCE_END_PATTERN = re.compile(r"[.!?。…][\"'”’»)]?$")
# Score multipliers for text that is in the main content area or follows the title.
_MAIN_GAIN, _TITLE_GAIN = 20, 5


class BlockLabel(Enum):
    """Block classification. GOOD and BAD are final; the rest are resolved from neighbouring blocks."""

    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()
    HEADING = auto()


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    min_stop_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the text of the GOOD blocks in document order, joined by single spaces."""
        if not (blocks := split_blocks(html)):
            return ""
        labels = list(map(self.classify, blocks))
        start, stop, has_article_markup = self._article(blocks, labels)
        has_title = any(block.is_title for block in blocks[start:stop])

        def classify_outer_block(index: int) -> BlockLabel:
            """Label a block outside the article.

            Only an untitled article can be extended: by a title or, without article markup, by long prose.
            """
            block = blocks[index]
            is_long_prose = (
                labels[index] is BlockLabel.GOOD and len(block.text) >= self.long_length
            )
            is_continuation = (
                is_long_prose
                and not has_article_markup
                and block.element.in_main == blocks[start].element.in_main
            )
            return (
                BlockLabel.LIKELY
                if not has_title and (block.is_title or is_continuation)
                else BlockLabel.BAD
            )

        article_labels = reclassify_by_context(labels[start:stop], edge=BlockLabel.GOOD)
        page_labels = reclassify_by_context(
            [
                *map(classify_outer_block, range(start)),
                *article_labels,
                *map(classify_outer_block, range(stop, len(blocks))),
            ],
            edge=BlockLabel.BAD,
        )
        return " ".join(
            block.text
            for block, label in zip(blocks, page_labels)
            if label is BlockLabel.GOOD
        )

    def classify(self, block: Block) -> BlockLabel:
        """Classify a block independently of its neighbours (first pass)."""
        is_sentence = (
            bool(_SENTENCE_END_PATTERN.search(block.text[-2:]))
            and not block.ends_in_link
        )
        if block.is_title:
            return BlockLabel.LIKELY
        if block.link_density > self.max_link_density:
            return BlockLabel.SHORT if is_sentence else BlockLabel.BAD
        if block.is_heading:
            return BlockLabel.HEADING
        if block.text.startswith("©") and not block.element.article:
            return BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.LIKELY if is_sentence else BlockLabel.SHORT
        words = block.text.lower().split(" ")
        is_prose = sum(
            map(self.stop_words.__contains__, words)
        ) >= self.min_stop_density * len(words)
        return BlockLabel.GOOD if is_prose else BlockLabel.LIKELY

    def _article(
        self, blocks: list[Block], labels: list[BlockLabel]
    ) -> tuple[int, int, bool]:
        """Return the article's `start, stop` block range and whether it was identified from markup."""
        article_scores: Counter[Element] = Counter()
        container_scores: Counter[Element] = Counter()
        for block, label in zip(blocks, labels):
            score = len(block.text) * (
                1 if label is BlockLabel.GOOD else 0 if label is BlockLabel.BAD else 0.5
            )
            container_scores[block.container] += score
            if block.element.article:
                article_scores[block.element.article] += score

        titled_containers = {
            block.container
            for block, next_block in pairwise(blocks)
            if block.is_title and block.container is next_block.container
        }
        gains = {
            container: _MAIN_GAIN**container.in_main
            * _TITLE_GAIN ** (container in titled_containers)
            for container in container_scores
        }
        best_container = max(
            container_scores,
            key=lambda container: container_scores[container] * gains[container],
        )

        # A teaser can also have article markup, but is much shorter than the main text.
        titled_articles = {
            block.element.article for block in blocks if block.is_title
        } - {None}
        has_article_markup = bool(
            titled_articles
            or article_scores
            and container_scores[best_container]
            <= max(10 * article_scores.total(), 2 * self.long_length)
        )
        if has_article_markup:
            article = max(
                article_scores,
                key=lambda element: (
                    element in titled_articles,
                    article_scores[element],
                ),
            )
            indices = [
                index
                for index, block in enumerate(blocks)
                if block.element.article is article
            ]
        else:
            article_containers = {best_container}
            # Some sites wrap each paragraph or section in its own container.
            if (
                best_container.is_named
                or sum(block.container is best_container for block in blocks) == 1
            ):
                prose_containers = (
                    block.container
                    for block, label in zip(blocks, labels)
                    if label is BlockLabel.GOOD
                )
                article_containers |= {
                    container
                    for container in prose_containers
                    if container.path == best_container.path
                }
            indices = [
                index
                for index, block in enumerate(blocks)
                if block.container in article_containers
            ]
        return indices[0], indices[-1] + 1, has_article_markup


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a `text` column with the article extracted from each row's full `html`.

    Character references are decoded and whitespace is collapsed. Null or empty HTML and pages without
    an article yield an empty string. Unclosed and unmatched tags are tolerated, and ties between article
    candidates go to the first. Rows, including duplicates, are processed independently of their other
    columns. An existing `text` column is replaced. Empty input returns an empty DataFrame.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(map(thresholds.main_text, documents.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts(extract_batch, "html", "string"))


def reclassify_by_context(
    labels: list[BlockLabel], edge: BlockLabel
) -> list[BlockLabel]:
    """Resolve ambiguous labels from the nearest GOOD or BAD neighbour on each side (second pass).

    LIKELY becomes GOOD if either neighbour is GOOD, SHORT if both are, and HEADING if the following
    one is. The list boundaries count as neighbours labelled `edge`.
    """

    def resolve_label(
        label: BlockLabel, prev_label: BlockLabel, next_label: BlockLabel
    ) -> BlockLabel:
        if label is BlockLabel.LIKELY:
            return prev_label if prev_label is BlockLabel.GOOD else next_label
        if label is BlockLabel.SHORT:
            return prev_label if prev_label is BlockLabel.BAD else next_label
        return next_label if label is BlockLabel.HEADING else label

    return list(
        map(
            resolve_label,
            labels,
            _forward_fill_labels(labels, edge),
            _forward_fill_labels(labels[::-1], edge)[::-1],
        )
    )


def _forward_fill_labels(
    labels: list[BlockLabel], edge: BlockLabel
) -> list[BlockLabel]:
    final_labels = (BlockLabel.GOOD, BlockLabel.BAD)
    return list(
        accumulate(
            labels,
            lambda prev_label, label: label if label in final_labels else prev_label,
            initial=edge,
        )
    )[:-1]
