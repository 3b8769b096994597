"""Vectorised DOM node features, tree aggregation and decoding for batches of pages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np

from halfpast.llm.dom import Node

# Default hint for a tag or attribute token with no learned value.
NEUTRAL_HINT = 0.5

# Generic words that are common in element names and carry no signal on their own.
_GENERIC_WORDS = frozenset(
    "area bar block body box item left list panel right section".split()
)

_PART_SIZES = range(2, 14)
_SUBHEADINGS = ("h2", "h3", "h4")


class Forest:
    """The DOM trees of a batch of pages, flattened into arrays indexed by node."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = list(chain.from_iterable(pages))
        sizes = np.array(list(map(len, pages)), np.intp)
        self.starts = sizes.cumsum() - sizes
        self.roots = np.repeat(self.starts, sizes)
        self.parents = self.roots + np.array(
            [node.parent for node in self.nodes], np.intp
        )
        depths: list[int] = []
        for index, parent in enumerate(self.parents.tolist()):
            depths.append(0 if parent == index else depths[parent] + 1)
        self.depths = np.array(depths, np.intp)
        by_depth = np.argsort(self.depths, kind="stable")
        self._levels = np.split(by_depth, np.bincount(self.depths).cumsum())[1:-1]

    def subtree_sums(self, values: np.ndarray, floor: float = -np.inf) -> np.ndarray:
        """Sum values over each subtree, clamping each child's sum to at least ``floor``."""
        sums = np.array(values, float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], np.maximum(sums[level], floor))
        return sums

    def inherited(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine each node's value with those of all its ancestors."""
        values = values.copy()
        for level in self._levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def pooled(self, log_odds: np.ndarray) -> np.ndarray:
        """Move a block's log odds to its text node when that node is its only child.

        Keeping the block and keeping its text are then a single decision.
        """
        n_children = np.bincount(self.parents, minlength=len(self.nodes))
        is_text = np.array([bool(node.text) for node in self.nodes], bool)
        only_children = np.flatnonzero(is_text & (n_children[self.parents] == 1))
        log_odds = log_odds.copy()
        log_odds[only_children] += log_odds[self.parents[only_children]]
        log_odds[self.parents[only_children]] = 0
        return log_odds

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the node mask that maximises total log odds, keeping no node without its parent.

        A subtree's score is its root's log odds plus the positive scores of its children.
        High-confidence paragraphs can therefore retain a low-scoring wrapper, while a strongly
        negative menu is pruned together with any positive items inside it.
        """
        keep_mask = self.subtree_sums(log_odds, floor=0.0) > 0
        keep_mask[self.starts] = True
        return self.inherited(keep_mask, np.logical_and)


def compute_node_features(forest: Forest, hints: Mapping[str, float]) -> np.ndarray:
    """Build a feature matrix with one row per node.

    ``hints`` maps each tag or attribute token to how often it is associated with main content.
    """
    nodes, roots = forest.nodes, forest.roots
    tags = np.array([node.tag for node in nodes], object)
    node_chars = np.array([len(node.text) for node in nodes], float)
    chars = forest.subtree_sums(node_chars)
    text_runs = forest.subtree_sums(node_chars > 0)
    link_chars = forest.subtree_sums([node.link_chars for node in nodes])
    punctuation = forest.subtree_sums(
        [node.text.count(".") + node.text.count(",") for node in nodes]
    )
    char_offsets = node_chars.cumsum() - node_chars
    density_features = [
        node_chars > 0,
        chars,
        text_runs,
        _ratio(chars, text_runs),
        _ratio(chars, forest.subtree_sums(node_chars == 0)),
        _ratio(link_chars, chars),
        _ratio(punctuation, chars),
        _ratio(forest.subtree_sums(node_chars * (tags == "p")), chars),
        _ratio(chars, chars[roots]),
        _ratio(char_offsets - char_offsets[roots], chars[roots]),
        forest.depths,
    ]
    features = [
        *density_features,
        *_sibling_features(forest, chars, link_chars),
        *_markup_features(forest, tags, hints),
    ]
    return np.column_stack([np.asarray(feature, np.float32) for feature in features])


def _sibling_features(
    forest: Forest, chars: np.ndarray, link_chars: np.ndarray
) -> list[np.ndarray]:
    parents = forest.parents
    is_child = forest.depths > 0
    n_nonempty = np.bincount(parents, is_child & (chars > 0), len(chars))[parents]
    max_child_chars = np.zeros(len(chars))
    np.maximum.at(max_child_chars, parents, chars * is_child)
    sibling_chars = chars[parents] - chars
    return [
        n_nonempty,
        _ratio(chars, max_child_chars[parents]),
        _ratio(sibling_chars, n_nonempty - 1),
        _ratio(link_chars[parents] - link_chars, sibling_chars),
        _ratio(chars[parents], chars[forest.roots]),
    ]


def _markup_features(
    forest: Forest, tags: np.ndarray, hints: Mapping[str, float]
) -> list[np.ndarray]:
    """Compute features from node and ancestor hints and the positions of landmark elements."""
    tag_hint = np.array([hints.get(f"<{tag}>", NEUTRAL_HINT) for tag in tags])
    min_token_hint, max_token_hint = np.full((2, len(tags)), NEUTRAL_HINT)
    for index, node in enumerate(forest.nodes):
        if node.tokens and (token_hints := list(_lookup_hints(node.tokens, hints))):
            min_token_hint[index], max_token_hint[index] = min(token_hints), max(
                token_hints
            )

    is_headline = tags == "h1"
    is_article = tags == "article"
    has_headline, has_article = (
        forest.subtree_sums(mask) > 0 for mask in (is_headline, is_article)
    )
    is_content_section = _is_content_section(forest, tags)
    headlines_before = is_headline.cumsum()
    min_hint = np.minimum(tag_hint, min_token_hint)
    return [
        tag_hint,
        min_token_hint,
        max_token_hint,
        forest.inherited(min_hint, np.minimum),
        forest.inherited(np.where(has_headline, NEUTRAL_HINT, min_hint), np.minimum),
        forest.inherited(
            np.where(has_headline | is_content_section, NEUTRAL_HINT, min_hint),
            np.minimum,
        ),
        forest.inherited(is_content_section, np.logical_or),
        forest.inherited(max_token_hint, np.maximum),
        has_headline,
        has_headline[forest.roots],
        forest.inherited(
            np.bincount(forest.parents, is_headline, len(tags)) > 0, np.logical_or
        ),
        forest.inherited(1.0 - has_headline, np.add),
        headlines_before > headlines_before[forest.roots],
        has_article,
        has_article[forest.roots] * 1.0 + forest.inherited(is_article, np.logical_or),
        forest.inherited(tags == "main", np.logical_or),
    ]


def _is_content_section(forest: Forest, tags: np.ndarray) -> np.ndarray:
    """Flag sections that have a subheading and a paragraph as direct children.

    The naming attributes of these sections often just repeat the heading.
    """
    is_element = np.array([not node.text for node in forest.nodes], bool)
    has_heading, has_paragraph = (
        np.bincount(forest.parents, is_element & np.isin(tags, child_tags), len(tags))
        > 0
        for child_tags in (_SUBHEADINGS, ("p",))
    )
    return (tags == "section") & has_heading & has_paragraph


def _lookup_hints(tokens: Sequence[str], hints: Mapping[str, float]) -> Iterator[float]:
    """Yield the hints for the given tokens, skipping generic words.

    An unknown token counts only if it splits into two known words: "commentlist", not "research".
    """
    for token in tokens:
        segmentations = [(token,)]
        if token not in hints and token.isalpha():
            segmentations = ((token[:size], token[size:]) for size in _PART_SIZES)
        for words in segmentations:
            if all(word in hints or word in _GENERIC_WORDS for word in words):
                yield from (hints[word] for word in words if word not in _GENERIC_WORDS)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
