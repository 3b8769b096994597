"""Encode texts with two tokenizers and group the tokens at their shared boundaries.

An *alignment* is one int32 sequence per text, serialized as bytes. It lists the first group's ids
from tokenizer A, then its ids from tokenizer B, then the second group, and so on. B's ids are
stored as their bitwise complement, so they are negative and every sign change marks a boundary.
"""

from __future__ import annotations

import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from halfpast.llm.buffers import (
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    concat_by_ids,
    segment_sums,
)
from halfpast.llm.piece_cache import PieceCache, RaggedArray, gather
from halfpast.llm.tokens import TextEncoder
from halfpast.llm.word_split import SPACE, classify_utf8_bytes

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# An id pair is packed into one integer: (id_a << ID_BITS) | id_b.
ID_BITS = 20

# SentencePiece's space marker, and the bytes that a byte-level vocabulary maps to themselves.
_SPACE_MARKER = "▁"
_PRINTABLE = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# In groups with more links than this, duplicate tokens are aggregated into counts before pairing.
_LINK_COUNT_THRESHOLD = 256


class SentencePieceEncoder:
    """Encoder that exactly matches a SentencePiece model that prepends a space to each text.

    If no piece contains a space after another character, no token crosses a word boundary. In
    that case, texts are split into words and each word's ids are cached.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL
        )
        self._model = SentencePieceProcessor(model_file=path)
        self._cache = PieceCache()
        pieces = self._model.id_to_piece(list(range(self._model.piece_size())))
        self._by_word = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )

    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by id."""

        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            is_byte = self._model.is_byte(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(_SPACE_MARKER, " ").encode()
            )

        return [decode_token(token_id) for token_id in range(self._model.piece_size())]

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`TextEncoder.encode`, for texts that already have the leading space."""
        data, offsets = to_byte_buffer(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (
                classify_utf8_bytes(data)[:-1] != SPACE
            )
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, counts = self._cache.lookup(data, boundaries, self._tokenize)
        return ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _tokenize(self, words: pa.Array) -> RaggedArray:
        unprefixed = (
            pc.utf8_slice_codeunits(words, 1).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = self._model.encode(unprefixed, num_threads=1) if unprefixed else []
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return RaggedArray(np.fromiter(chain.from_iterable(encoded), np.int32), counts)


class TokenizerPair:
    """A byte-level ``tokenizers`` model (A) paired with a SentencePiece model (B).

    Defaults to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, path_a: str | None = None, path_b: str | None = None) -> None:
        self._encoders = a, b = TextEncoder(
            path_a, special_as_text=True
        ), SentencePieceEncoder(path_b)
        vocabs = _decode_byte_level_tokens(a.entries()), b.token_bytes()
        self._tokens = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
        self.n_ids = max(map(len, vocabs))
        if self.n_ids > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} ids")

    def align(self, texts: pa.Array) -> pa.Array:
        """Return the serialized alignments of non-null texts, after prepending a space to each.

        The alignment is empty if the text is empty or fails to round-trip through either tokenizer.
        """
        space, separator = (pa.scalar(value, texts.type) for value in (" ", ""))
        prefixed_texts = pc.binary_join_element_wise(space, texts, separator)
        encoded = [encoder.encode(prefixed_texts) for encoder in self._encoders]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for vocab, (ids, offsets) in zip(self._tokens, encoded, strict=True):
            decoded = concat_by_ids(vocab, ids, offsets)
            is_valid &= np.asarray(pc.equal(decoded, prefixed_texts.cast(decoded.type)))

        valid_ids = [
            ids[np.repeat(is_valid, np.diff(offsets))] for ids, offsets in encoded
        ]
        token_lengths = [pc.binary_length(vocab).to_numpy() for vocab in self._tokens]
        group_sizes = _alignment_group_sizes(
            *(
                lengths[ids].cumsum()
                for lengths, ids in zip(token_lengths, valid_ids, strict=True)
            )
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        signed_ids = np.empty(len(is_a), "<i4")
        signed_ids[is_a], signed_ids[~is_a] = valid_ids[0], ~valid_ids[1]
        n_tokens = sum(np.diff(offsets) for _, offsets in encoded) * is_valid
        return from_byte_buffer(
            signed_ids.view(np.uint8),
            lengths_to_offsets(n_tokens) * signed_ids.itemsize,
        ).cast(pa.binary())


def _decode_byte_level_tokens(tokens: list[str]) -> list[bytes]:
    """Decode tokens to bytes. Code points from U+0100 map to the non-printable bytes, in order."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable)
    }
    return [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _alignment_group_sizes(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Return each group's A and B token counts, given the end offsets of all tokens."""
    end_counts = np.zeros(ends_a.max(initial=0) + 1, np.uint8)
    end_counts[ends_a] = 1
    end_counts[ends_b] += 1
    group_end_indices = (
        np.flatnonzero(end_counts[ends] == 2) for ends in (ends_a, ends_b)
    )
    return np.column_stack(
        [np.diff(indices, prepend=-1) for indices in group_end_indices]
    )


class AlignmentLinks(NamedTuple):
    """Packed id ``pairs``, each entry's count (``times``) and per-text offsets (``bounds``)."""

    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each entry belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Alignments:
    """Deserialized alignments for a batch of texts."""

    def __init__(self, serialized: pa.Array) -> None:
        data, offsets = to_byte_buffer(serialized)
        self._steps = data.view("<i4")
        self._bounds = offsets // 4
        self._runs = _runs(self._steps)
        self._n_a, self._n_b = np.diff(self._runs).reshape(-1, 2).T
        self._group_bounds = np.searchsorted(self._runs[::2], self._bounds)

    def sizes(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts for each text."""
        return {
            "n_a": segment_sums(self._n_a, self._group_bounds),
            "n_b": segment_sums(self._n_b, self._group_bounds),
            "n_groups": np.diff(self._group_bounds),
            "n_links": segment_sums(self._n_a * self._n_b, self._group_bounds),
        }

    def groups(self) -> pa.Array:
        """Return each text's groups as structs with the id lists ``a`` and ``b``."""
        is_a = self._steps >= 0
        sides = (self._n_a, self._steps[is_a]), (self._n_b, ~self._steps[~is_a])
        id_lists = [
            pa.ListArray.from_arrays(np.int32(lengths_to_offsets(n)), ids)
            for n, ids in sides
        ]
        groups = pa.StructArray.from_arrays(id_lists, ["a", "b"])
        return pa.ListArray.from_arrays(np.int32(self._group_bounds), groups)

    def spelt(self, id_strings: pa.Array) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, given :func:`build_id_strings`."""
        delimiter_idx = np.zeros(len(self._steps), np.int32)
        delimiter_idx[self._runs[1::2] - 1], delimiter_idx[self._runs[2::2] - 1] = 1, 2
        delimiter_idx[self._bounds[self._bounds > 0] - 1] = 3
        ids = np.maximum(self._steps, ~self._steps)
        return concat_by_ids(id_strings, 4 * ids + delimiter_idx, self._bounds).cast(
            pa.string()
        )

    def links(self) -> AlignmentLinks:
        """Return the Cartesian product of the A and B tokens within each group."""
        signed_ids = self._steps
        weights = np.ones(len(self._steps), np.int64)
        large_group_runs = 2 * np.flatnonzero(
            self._n_a * self._n_b > _LINK_COUNT_THRESHOLD
        )
        for start, end in zip(
            self._runs[large_group_runs], self._runs[large_group_runs + 2], strict=True
        ):
            _, first_idx, counts = np.unique(
                signed_ids[start:end], return_index=True, return_counts=True
            )
            weights[start:end] = 0
            weights[start + first_idx] = counts
        run_offsets = self._runs
        if len(large_group_runs):
            signed_ids = signed_ids[weights > 0]
            weights = weights[weights > 0]
            run_offsets = _runs(signed_ids)

        n_a, n_b = np.diff(run_offsets).reshape(-1, 2).T
        idx_b, fanout = gather(
            np.arange(len(signed_ids)),
            np.repeat(run_offsets[1::2], n_a),
            np.repeat(n_b, n_a),
        )
        idx_a = np.repeat(np.flatnonzero(signed_ids >= 0), fanout)
        pairs = signed_ids[idx_a].astype(np.int64) << ID_BITS | ~signed_ids[idx_b]
        return AlignmentLinks(
            pairs,
            weights[idx_a] * weights[idx_b],
            lengths_to_offsets(n_a * n_b)[self._group_bounds],
        )


def build_id_strings(n_ids: int) -> pa.Array:
    """Build four strings per id, ending with the id, side or group delimiter, or with none."""
    delimiters = (",", "|", ";", "")
    return pa.array(
        [f"{n}{delimiter}" for n in range(n_ids) for delimiter in delimiters],
        pa.large_binary(),
    )


def _runs(signed_ids: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the alternating runs of A and B ids."""
    return np.flatnonzero(np.diff(signed_ids < 0, prepend=True, append=False))
