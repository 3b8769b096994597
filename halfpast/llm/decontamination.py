"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are tokenised by lower-casing A to Z and splitting on non-alphanumeric ASCII characters. The
automaton matches word n-grams (windows) over word IDs, so each text is scanned once regardless of
the number of windows. Hits are mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfpast.frames import union_all
from halfpast.llm.buffers import lengths_to_offsets, to_byte_buffer, from_byte_buffer
from halfpast.llm.columns import (
    broadcast_model,
    chunk_slices,
    code_points,
    quoted_col,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from halfpast.llm.window_automaton import GAP, WindowAutomaton
from halfpast.storage import materialize, scratch_tables

WINDOW_WORDS = 10

# An automaton takes about four times the memory of its benchmark text.
MAX_BENCHMARK_BYTES = 64 << 20

# Windows per passage. Items are split into overlapping passages so one item can span shards.
_PASSAGE_WINDOWS = 256

_FIELDS = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hits array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_SEPARATORS = r"[\x00-\x7F&&[^0-9A-Za-z]]+"
_WORD_BATCH_SIZE = 1 << 16


class BenchmarkMatcher:
    """Matches texts against all word windows of a set of benchmark items with one automaton."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words, counts = zip(
            *(_words(texts[rows]) for rows in chunk_slices(texts)), strict=True
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        self._item_ids = item_ids
        self._vocabulary = _Vocabulary(encoded.dictionary)
        word_ids = np.insert(
            encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(counts)), GAP
        )
        self._automaton = WindowAutomaton(word_ids, window)

    def scan(
        self, texts: pa.Array, prior_results: pa.Array | None = None
    ) -> list[tuple]:
        """Return match results for each text, merged with ``prior_results`` from other shards."""
        words, counts = _words(texts)
        matches = self._automaton.find(
            np.insert(self._vocabulary.of(words), lengths_to_offsets(counts), GAP)
        )
        order = np.argsort(matches.ends)
        starts = lengths_to_offsets(counts + 1) + 1
        bounds = matches.ends[order].searchsorted(starts)
        prior_rows = (
            [None] * len(texts) if prior_results is None else prior_results.to_pylist()
        )

        results = [(n_words, 0, [], []) for n_words in counts.tolist()]
        for row in np.flatnonzero(
            np.diff(bounds) + np.array([*map(bool, prior_rows)], int)
        ):
            indices, prior = order[bounds[row] : bounds[row + 1]], prior_rows[row] or {}
            ends = matches.ends[indices] - starts[row]
            ranges = [
                (hit["first_word"], hit["end_word"]) for hit in prior.get("hits", ())
            ]
            ranges += zip(
                (ends - matches.lengths[indices]).tolist(), ends.tolist(), strict=True
            )
            hits = _add_text_offsets(texts[row].as_py(), _merge_ranges(ranges))
            matched_ids = self._item_ids.take(
                self._automaton.items_of(matches.states[indices])
            ).drop_null()
            item_ids = sorted({*matched_ids.to_pylist(), *prior.get("item_ids", ())})
            n_hit = sum(end - start for start, end, *_ in hits)
            results[row] = int(counts[row]), n_hit, item_ids, hits
        return results


class _Vocabulary:
    """Maps benchmark words to IDs by hash lookup, with an equality check to rule out collisions."""

    def __init__(self, words: pa.Array) -> None:
        self._words = pa.concat_arrays([words, pa.array([b""], words.type)])
        for seed in count():
            self._seed = seed
            self._hashes, word_ids = np.unique(self._hashed(words), return_index=True)
            if len(word_ids) == len(words):
                break
        self._numbers = np.append(word_ids, len(words)).astype(np.int32)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's ID, or :data:`GAP` for out-of-vocabulary words."""
        encoded = words.dictionary_encode()
        word_ids = self._numbers[
            self._hashes.searchsorted(self._hashed(encoded.dictionary))
        ]
        is_known = np.asarray(pc.equal(self._words.take(word_ids), encoded.dictionary))
        return np.where(is_known, word_ids, GAP)[encoded.indices.to_numpy()]

    def _hashed(self, words: pa.Array) -> np.ndarray:
        batches = (
            words.slice(offset, _WORD_BATCH_SIZE)
            for offset in range(0, len(words), _WORD_BATCH_SIZE)
        )
        word_bytes = chain.from_iterable(
            batch.to_numpy(zero_copy_only=False) for batch in batches
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes, repeat(self._seed)), np.uint64
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hits`` to every document.

    Each column in ``item_texts``, such as a question or its answer, is split into sliding windows
    of ``window`` words. A shorter text forms one window, and a null or wordless text forms none.
    ``n_hit`` counts the words covered by any matching window. ``hits`` are the maximal spans of
    those words, as word indices and code point offsets in the original text, with exclusive ends.
    ``item_ids`` are distinct and sorted as strings; an item with a null ID still matches but is
    not listed. A null text has no words.

    The automaton is broadcast and the corpus is not shuffled. A benchmark larger than
    ``max_benchmark_bytes``, even in a single item, is matched in shards of about that size with
    the same result. Each additional shard scans the corpus again and stores only its hits, which
    are joined to the corpus at the end.
    """
    if min(window, max_benchmark_bytes) < 1:
        raise ValueError("window and max_benchmark_bytes must be positive")
    passages = _split_into_passages(benchmark, item_id, item_texts, window)
    *prior_shards, last_shard = _shard_passages(passages, max_benchmark_bytes)
    if not prior_shards:
        return expand_struct(
            docs, _match_shard(last_shard, window, text_or_empty(text))
        )

    join_key, prior_col = (
        unique_column_name(docs, name) for name in ("text_digest", "earlier_findings")
    )
    hits = _hits_by_digest(
        docs.select(text_or_empty(text).alias("text")), prior_shards, window
    )
    joined = docs.withColumn(join_key, _digest(text_or_empty(text))).join(
        hits.toDF(join_key, prior_col), join_key, "left"
    )
    matches = _match_shard(last_shard, window, text_or_empty(text), col(prior_col))
    return expand_struct(joined, matches).drop(join_key, prior_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Return rows with no hits, unchanged. ``options`` are passed to :func:`find_contamination`."""
    wrapped = docs.select(struct("*").alias("row"), quoted_col(text).alias("text"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .where("n_hit = 0")
        .select("row.*")
    )


def _split_into_passages(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str], window: int
) -> DataFrame:
    """Split each item into short, overlapping passages that preserve its exact set of windows."""
    word_arrays = [
        array_remove(split(text_or_empty(name), _SEPARATORS), "") for name in item_texts
    ]
    items = benchmark.select(
        quoted_col(item_id).cast("string").alias("item_id"),
        explode(array(*word_arrays)).alias("words"),
    )
    last_start = greatest(size("words") - window + 1, lit(1))
    texts = transform(
        sequence(lit(1), last_start, lit(_PASSAGE_WINDOWS)),
        lambda start: array_join(
            F.slice("words", start, _PASSAGE_WINDOWS + window - 1), " "
        ),
    )
    return items.select("item_id", explode(texts).alias("text")).distinct()


def _shard_passages(passages: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the passages into the fewest shards of about ``max_bytes`` each."""
    row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    total_bytes, n_passages = passages.agg(F.sum(row_bytes), F.count("*")).first()
    n_shards = min(math.ceil((total_bytes or 0) / max_bytes), n_passages)
    if n_shards <= 1:
        return [passages]
    materialized = materialize(passages)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [materialized.where(shard_id == index) for index in range(n_shards)]


def _match_shard(
    shard: DataFrame, window: int, text: Column, *prior_results: Column
) -> Column:
    item_arrays = (column.combine_chunks() for column in shard.toArrow().columns)
    matcher = broadcast_model(
        shard.sparkSession, BenchmarkMatcher(*item_arrays, window)
    )
    schema = StructType.fromDDL(_FIELDS)
    arrow_type = to_arrow_type(schema)

    def scan(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns] for rows in chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [pa.array(matcher.value.scan(*chunk), arrow_type) for chunk in chunks]
        )

    return arrow_udf(scan, schema)(text, *prior_results)


def _hits_by_digest(
    texts: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Match texts against each shard and aggregate the hits by text digest.

    Duplicates are removed before the shuffle, so each digest collects at most one row per shard.
    """

    def find_shard_hits(shard: DataFrame) -> DataFrame:
        matched = expand_struct(texts, _match_shard(shard, window, col("text"))).where(
            "n_hit > 0"
        )
        return matched.select(
            _digest(col("text")).alias("digest"), "item_ids", "hits"
        ).distinct()

    aggregates = [
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "hits")
    ]
    with scratch_tables(texts.sparkSession) as store:
        hits = union_all(store(find_shard_hits(shard)) for shard in shards)
        return materialize(
            hits.groupBy("digest").agg(struct(*aggregates).alias("findings"))
        )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of normalised words in input order, and the word count of each text."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[text_offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[in_word], True))
    return from_byte_buffer(data[in_word], word_offsets), np.diff(
        np.flatnonzero(is_word_start).searchsorted(text_offsets)
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_text_offsets(
    text: str, word_ranges: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Return each word range with its start and end code point offsets in the text."""
    in_word = _IS_WORD_BYTE[np.minimum(code_points(text), 255)]
    bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return [
        (start, end, int(bounds[2 * start]), int(bounds[2 * end - 1]))
        for start, end in word_ranges
    ]
