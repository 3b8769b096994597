"""Extract the main text of a web page, removing menus, adverts, notices, forms and comments.

Boosted trees predict the log odds that each DOM node contains main text. Decoding then selects the
nodes with the highest total score, subject to keeping every ancestor of a selected node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit

from halfpast.llm.boosting import BoostedTrees
from halfpast.llm.columns import map_chunks, quoted_col, text_or_empty, expand_struct
from halfpast.llm.dom import parse_page
from halfpast.llm.dom_features import NEUTRAL_HINT, Forest, compute_node_features
from halfpast.llm.page_examples import generate_example_pages
from halfpast.llm.sampling import sample_balanced_by_label, collect_sample

_MIN_SIGHTINGS, _SMOOTHING = 2, 0.1


@dataclass(frozen=True)
class MainTextExtractor:
    """A boosted-tree node classifier, with the main-text rate of each tag and attribute token."""

    trees: BoostedTrees
    hints: dict[str, float]

    @classmethod
    def for_common_layouts(cls, n_pages: int = 900) -> MainTextExtractor:
        """Train an extractor on synthetic pages, for use when no labelled pages are available."""
        return cls.from_examples(generate_example_pages(n_pages))

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        main_text: str = "text",
        *,
        max_rows: int = 600,
        max_page_chars: int = 500_000,
        html: str = "html",
    ) -> MainTextExtractor:
        """Train on at most ``max_rows`` labelled pages of up to ``max_page_chars`` characters.

        The main text must have one block per line. Pages with null main text are skipped.
        """
        labelled = pages.filter(quoted_col(main_text).isNotNull())
        pairs = labelled.select(
            text_or_empty(html).alias("html"), text_or_empty(main_text).alias("text")
        )
        eligible = pairs.filter(
            greatest(length("html"), length("text")) <= max_page_chars
        )
        table = collect_sample(
            sample_balanced_by_label(eligible.withColumn("label", lit(0)), max_rows),
            max_rows,
        )
        return cls.from_examples(
            (row["html"], row["text"]) for row in table.to_pylist()
        )

    @classmethod
    def from_examples(
        cls, examples: Iterable[tuple[str, str]], n_trees: int = 70, depth: int = 6
    ) -> MainTextExtractor:
        """Train on (HTML, main text) pairs. With no examples, the model extracts nothing."""
        pages, is_main = [], []
        for html, text in examples:
            lines = {" ".join(line.split()) for line in text.split("\n")} - {""}
            pages.append(parse_page(html))
            is_main += [node.text in lines for node in pages[-1]]
        forest = Forest(pages)
        labels = forest.subtree_sums(is_main) > 0
        hints = _learn_markup_hints(forest, labels)
        return cls(
            BoostedTrees.fit(
                compute_node_features(forest, hints), labels, n_trees, depth
            ),
            hints,
        )

    def main_texts(self, htmls: Sequence[str]) -> Iterator[str]:
        """Yield the main text of each page, one block per line."""
        forest = Forest(list(map(parse_page, htmls)))
        log_odds = self.trees.log_odds(compute_node_features(forest, self.hints))
        keep_mask = forest.decode(forest.pooled(log_odds)).tolist()
        for start, end in pairwise([*forest.starts, len(keep_mask)]):
            selected_nodes = compress(forest.nodes[start:end], keep_mask[start:end])
            yield "\n".join(node.text for node in selected_nodes if node.text)

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``text`` column with the whole page's main blocks in document order, one per line.

        Character references are decoded and whitespace within a block is collapsed. Duplicate
        blocks are preserved. A page that is null, empty or has no main text yields an empty string.
        """

        def extract_chunk(htmls: list[str]) -> Iterator[tuple[str]]:
            return zip(self.main_texts(htmls))

        return expand_struct(
            pages, map_chunks(extract_chunk, "text string", text_or_empty(html))
        )


def _learn_markup_hints(forest: Forest, labels: np.ndarray) -> dict[str, float]:
    total_counts, main_counts = Counter(), Counter()
    for node, label in zip(forest.nodes, labels.tolist(), strict=True):
        if not node.text:
            tokens = [f"<{node.tag}>", *node.tokens]
            total_counts.update(tokens)
            main_counts.update(tokens * label)
    return {
        token: (main_counts[token] + NEUTRAL_HINT * _SMOOTHING) / (count + _SMOOTHING)
        for token, count in total_counts.items()
        if count >= _MIN_SIGHTINGS
    }
