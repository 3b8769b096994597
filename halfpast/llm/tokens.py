"""Encode texts with a pretrained tokenizer, caching the ids of repeated words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models, pre_tokenizers

from halfpast.llm.columns import broadcast_model, chunk_slices, text_or_empty
from halfpast.llm.piece_cache import PieceCache, RaggedArray, gather

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_PER_CALL, _WORDS_PER_RUN = 512, 64

# Latin-1 letters with an optional leading space. Byte-level pre-tokenization does not split these.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# The symbol for the NUL byte in a byte-level vocabulary.
_NUL_SYMBOL = "\u0100"


class TextEncoder:
    """Encoder that exactly matches a ``tokenizers`` model, without padding or truncation.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split at those
    boundaries and each piece's ids are cached. Texts that contain an added token are encoded
    without splitting, as are all texts for any other type of tokenizer.
    """

    def __init__(self, path: str | None = None, special_as_text: bool = False) -> None:
        """Load the tokenizer file once. Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        With ``special_as_text``, special token strings in the input are encoded as ordinary text.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._merger = (
            _build_merge_only_tokenizer(self._tokenizer) if self._by_word else None
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        tokens_to_match = [
            token for token in added_tokens if not (special_as_text and token.special)
        ]
        self._added = "|".join(re.escape(token.content) for token in tokens_to_match)
        self._special_as_text = special_as_text
        self._cache = PieceCache()

    def entries(self) -> list[str]:
        """Return the vocabulary's tokens as stored in the tokenizer file, indexed by id."""
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        return [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        _, offsets_buffer, data = pa.concat_arrays([texts.cast(pa.binary())]).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        data = np.frombuffer(data or b"", np.uint8, offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and offsets[-1]:
            is_boundary[1:-1] = _find_word_boundaries(data)
        if self._added:
            for text_idx in np.flatnonzero(
                pc.match_substring_regex(texts, self._added)
            ):
                is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, counts = self._cache.lookup(data, boundaries, self._tokenize)
        return ids, np.append(0, counts.cumsum())[np.searchsorted(boundaries, offsets)]

    def _tokenize(self, pieces: pa.Array) -> RaggedArray:
        """Encode each piece independently."""
        # This setting is lost when the tokenizer is serialized and sent to an executor.
        self._tokenizer.encode_special_tokens = self._special_as_text
        is_plain = np.asarray(
            pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN)
        ) & bool(self._merger)
        plain_chunks, other_chunks = (
            _iter_chunks(np.asarray(pieces.filter(mask)).tolist(), _PIECES_PER_CALL)
            for mask in (is_plain, ~is_plain)
        )
        encoded_chunks = [
            RaggedArray(np.zeros(0, np.int32), np.zeros(0, np.int64)),
            *(_encode_concatenated(self._merger, chunk) for chunk in plain_chunks),
            *(_encode_separately(self._tokenizer, chunk) for chunk in other_chunks),
        ]
        ids, counts = map(np.concatenate, zip(*encoded_chunks, strict=True))
        input_order = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return gather(ids, (counts.cumsum() - counts)[input_order], counts[input_order])


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the full text's token count plus one end token (1 for a null text)."""
    encoder = broadcast_model(docs.sparkSession, TextEncoder(tokenizer_path))

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        encoded_chunks = (
            encoder.value.encode(texts[chunk]) for chunk in chunk_slices(texts)
        )
        return pa.array(
            np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded_chunks])
        )

    return docs.withColumn("n_tokens", count_tokens(text_or_empty(text)))


def _encode_separately(tokenizer: Tokenizer, pieces: list[str]) -> RaggedArray:
    encoded = tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
    counts = np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(pieces))
    return RaggedArray(np.int32(encoded.ids), counts)


def _encode_concatenated(merge_tokenizer: Tokenizer, words: list[str]) -> RaggedArray:
    """Encode words in chunks joined by a NUL separator that never merges, halving the cost."""
    joined = ["\0".join([*chunk, ""]) for chunk in _iter_chunks(words, _WORDS_PER_RUN)]
    ids = np.int32(
        merge_tokenizer.encode(
            joined, is_pretokenized=True, add_special_tokens=False
        ).ids
    )
    is_separator = ids == merge_tokenizer.token_to_id(_NUL_SYMBOL)
    return RaggedArray(
        ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    )


def _iter_chunks(pieces: list[str], size: int) -> Iterator[list[str]]:
    return (pieces[start : start + size] for start in range(0, len(pieces), size))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent UTF-8 byte pairs that no token can span.

    A boundary is guaranteed where an ASCII letter is followed by an ASCII non-letter, and where a
    space or line feed follows a visible ASCII or Latin-1 character.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_ascii = data < 0x80
    is_visible = is_ascii & (data > ord(" "))
    is_visible[1:] |= data[:-1] == 0xC3
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    return (is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]) | (
        is_visible[:-1] & is_whitespace[1:]
    )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _build_merge_only_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return the BPE tokenizer without regex splitting, or None if joining words may alter ids."""
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        not isinstance(model, models.BPE)
        or any(getattr(model, name) for name in unsupported_options)
        or any(re.match(_PLAIN_WORD_PATTERN, token.content) for token in added_tokens)
        or [token for token in tokenizer.get_vocab() if _NUL_SYMBOL in token]
        != [_NUL_SYMBOL]
    ):
        return None
    merge_tokenizer = Tokenizer(model)
    merge_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return merge_tokenizer
