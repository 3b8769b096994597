"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into words.

Words are the matches of :data:`PATTERN`. Each alternative needs only one or two characters of
lookahead, so all word boundaries can be computed at once from adjacent character classes.
Any other pattern falls back to slower per-text regex matching.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from halfpast.llm.buffers import to_byte_buffer, from_byte_buffer

# The standard byte-level BPE split pattern, its contractions, and Unicode whitespace characters.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"

OTHER, LETTER, NUMBER, SPACE = range(4)

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def _classify_characters(characters: pa.Array) -> np.ndarray:
    is_space = pc.is_in(characters, pa.array(list(_WHITE_SPACE), characters.type))
    masks = pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space
    return np.select(
        list(map(np.asarray, masks)), [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)


_ASCII_CLASSES = np.pad(_classify_characters(pa.array(map(chr, range(128)))), (0, 128))


def classify_utf8_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    classes = _ASCII_CLASSES.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = from_byte_buffer(data[non_ascii], offsets).view(pa.large_string())
    classes[non_ascii] = np.repeat(_classify_characters(characters), np.diff(offsets))
    return classes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of non-null texts in order, as bytes, and the word count per text."""
    data, text_offsets = to_byte_buffer(texts)
    classes = classify_utf8_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    class_changes = (classes[:-1] != classes[1:]) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= class_changes

    # Split off the last whitespace character before a word. An ASCII space becomes its prefix.
    last_spaces = np.flatnonzero(class_changes & (classes[:-1] == SPACE))
    is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    bytes_left = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[bytes_left >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True

    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def make_splitter(pattern: str) -> Splitter:
    """Build a :func:`split_words` equivalent for any pattern. Unmatched text is dropped."""
    if pattern == PATTERN:
        return split_words
    compiled = regex.compile(pattern)

    def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = map(compiled.finditer, texts.to_pylist())
        words = [
            [match[0] for match in text_matches if match[0]] for text_matches in matches
        ]
        word_lists = pa.array(words, pa.large_list(pa.large_binary()))
        return word_lists.flatten(), word_lists.value_lengths().to_numpy()

    return split
