"""Distributed byte-level BPE encoding and decoding, with words deduplicated before encoding.

1. Texts are split into words and stored in dictionary-encoded blocks. Each block holds its
   distinct words and represents its texts as indices into them.
2. The distinct words of all blocks are hash-partitioned into shards (the ``share`` column) to
   co-locate identical words. Each task applies the vocabulary's merges to its shard.
3. The token ids are cogrouped with their blocks to reassemble the texts. The blocks are
   bucketed, so this step does not shuffle them.

Each block emits a word once regardless of its frequency, so frequent words do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from halfpast.llm.buffers import (
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunks,
    from_byte_buffer,
    compress_ints,
    batch_by_size,
    concat_by_ids,
    segment_sums,
    decompress_ints,
)
from halfpast.llm.columns import broadcast_model, quoted_col, text_or_empty
from halfpast.llm.merge_replay import Vocabulary
from halfpast.llm.piece_cache import gather
from halfpast.llm.shingles import mix_hash64
from halfpast.llm.word_split import PATTERN, Splitter, make_splitter
from halfpast.sources.bucketed import MAX_BUCKETS, BucketSpec
from halfpast.storage import new_shared_path

_BYTE_HASHES = mix_hash64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_TEXT_BATCH_SIZE = 256
_WORD_FIELDS = "word_lengths binary, word_bytes binary"


@dataclass(frozen=True)
class EncodingSizes:
    """Partition sizes for encoding. They do not affect the resulting token ids.

    A block holds about ``block_bytes`` of text, and a shard about ``replay_bytes`` of words.
    Words are deduplicated within pools of about ``pooled_blocks`` blocks (32 GB of text by
    default). This bounds both the copies of a word per shard and the number of shards per block.
    """

    block_bytes: int = 16 << 20
    replay_bytes: int = 8 << 20
    pooled_blocks: int = 2048


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = PATTERN,
    round_trip: bool = False,
    sizes: EncodingSizes = EncodingSizes(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, returning one row of ``doc_id`` and ``ids`` per input row.

    Special tokens are treated as plain text. Null or empty texts produce no token ids. When
    identical pairs overlap, the leftmost is merged. Document ids are passed through and may be of
    any type, null or duplicated. Other columns are not read, and empty input gives empty output.
    Texts may be of any length, but encoding a word takes about 50 times its size in memory.

    Each match of ``pattern`` is encoded separately, so use the vocabulary's training pattern.
    ``round_trip`` adds the :func:`decode_ids` column without a second Python worker per task.
    """
    spark = docs.sparkSession
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"), text_or_empty(text).alias("text")
    )
    blocks = _materialize_blocks(texts, make_splitter(pattern), sizes.block_bytes)
    n_blocks, n_bytes = blocks.agg(
        count("*"), zeroifnull(F.sum("n_word_bytes"))
    ).first()
    n_pools = math.ceil(n_blocks / sizes.pooled_blocks) or 1
    n_shares = math.ceil(n_bytes / n_pools / sizes.replay_bytes) or 1
    vocabulary_bc = broadcast_model(spark, vocabulary)

    def encode_shard(shard: pa.Table) -> pa.Table:
        return _encode_shard(shard, vocabulary_bc.value)

    def assemble_block(block: pa.Table, encoded_shards: pa.Table) -> pa.Table:
        encoded = _assemble_block(block, encoded_shards, n_shares)
        if not round_trip:
            return encoded
        decoded = [
            _decode(ids, vocabulary_bc.value.tokens) for ids in encoded["ids"].chunks
        ]
        return encoded.append_column("decoded", pa.chunked_array(decoded))

    word_shards = blocks.select("block", "word_lengths", "word_bytes").mapInArrow(
        partial(_shard_words, n_shares=n_shares),
        f"block long, share long, {_WORD_FIELDS}",
    )
    encoded_shards = (
        word_shards.withColumn("pool", pmod(xxhash64("block"), lit(n_pools)))
        .repartition(
            max(n_pools * n_shares, _get_shuffle_partitions(docs)), "pool", "share"
        )
        .groupBy("pool", "share")
        .applyInArrow(encode_shard, "block long, share long, counts binary, ids binary")
    )
    output_exprs = [
        "CAST(NULL AS array<int>) AS ids",
        "CAST(NULL AS binary) AS decoded",
    ]
    schema = texts.selectExpr("doc_id", *output_exprs[: 1 + round_trip]).schema
    return (
        blocks.groupBy("block")
        .cogroup(encoded_shards.groupBy("block"))
        .applyInArrow(assemble_block, schema)
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into ``output_column``, replacing it if it exists.

    The result is null if the list is null or contains a null or out-of-vocabulary id. A partial
    token sequence may end mid-character, so the result is binary; cast it to string to get text.
    """
    tokens_bc = broadcast_model(df.sparkSession, vocabulary.tokens)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists) or 1, _TEXT_BATCH_SIZE)
        batches = (id_lists.slice(start, _TEXT_BATCH_SIZE) for start in starts)
        return pa.concat_arrays([_decode(batch, tokens_bc.value) for batch in batches])

    return df.withColumn(output_column, decode(quoted_col(ids_column)))


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    clipped_ids = ids.clip(0, len(tokens) - 1)
    is_unknown = (ids != clipped_ids) | np.asarray(tokens.is_null())[clipped_ids]
    is_valid = np.asarray(id_lists.is_valid()) & (
        segment_sums(is_unknown, offsets) == 0
    )
    return pc.if_else(is_valid, concat_by_ids(tokens, clipped_ids, offsets), None).cast(
        pa.binary()
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _materialize_blocks(
    texts: DataFrame, split: Splitter, block_bytes: int
) -> DataFrame:
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_groups = batch_by_size(
            iter_chunks(batches, "text"), lambda chunk: chunk.nbytes, block_bytes
        )
        return map(partial(_build_block, split=split), chunk_groups)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    fields = (
        f"doc_ids array<{id_type}>, n_words binary, layout binary, n_word_bytes long"
    )
    blocks = texts.mapInArrow(to_blocks, f"{fields}, {_WORD_FIELDS}")
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    bucket_spec = BucketSpec("block", min(_get_shuffle_partitions(texts), MAX_BUCKETS))
    return bucket_spec.store(
        blocks_with_id,
        new_shared_path(texts.sparkSession, "blocks"),
        compression="zstd",
    )


def _build_block(chunks: Sequence[pa.RecordBatch], split: Splitter) -> pa.RecordBatch:
    """Dictionary-encode texts into a single row. ``layout`` holds each word's dictionary index."""
    words, counts = zip(*(split(chunk["text"]) for chunk in chunks), strict=True)
    encoded = pa.chunked_array(words).dictionary_encode().chunks
    doc_ids = pa.concat_arrays([chunk["doc_id"] for chunk in chunks])
    lengths, data = _serialize_words(encoded[-1].dictionary if encoded else words[0])
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "n_words": [compress_ints(np.concatenate(counts))],
            "layout": [
                compress_ints(
                    np.concatenate([np.int32([]), *(c.indices for c in encoded)])
                )
            ],
            "n_word_bytes": [len(data)],
            "word_lengths": [lengths],
            "word_bytes": [data],
        }
    )


def _serialize_words(words: pa.Array) -> tuple[bytes, bytes]:
    data, offsets = to_byte_buffer(words)
    return compress_ints(np.diff(offsets)), data.tobytes()


def _deserialize_words(table: pa.Table | pa.RecordBatch) -> Iterator[pa.Array]:
    for lengths, data in zip(table["word_lengths"], table["word_bytes"], strict=True):
        offsets = lengths_to_offsets(decompress_ints(lengths.as_py()))
        yield from_byte_buffer(np.frombuffer(data.as_py(), np.uint8), offsets)


def _sort_by_shard(words: pa.Array, n_shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by shard, and the offsets of each shard."""
    data, offsets = to_byte_buffer(words)
    hashes = mix_hash64(segment_sums(_BYTE_HASHES[data], offsets).astype(np.uint64))
    shard_ids = (hashes % n_shares).astype(np.min_scalar_type(n_shares))
    return np.argsort(shard_ids, kind="stable"), lengths_to_offsets(
        np.bincount(shard_ids, minlength=n_shares)
    )


def _shard_words(
    batches: Iterator[pa.RecordBatch], n_shares: int
) -> Iterator[pa.RecordBatch]:
    column_names = ["block", "share", "word_lengths", "word_bytes"]
    for batch in batches:
        for block_id, words in zip(
            batch["block"].to_pylist(), _deserialize_words(batch), strict=True
        ):
            order, offsets = _sort_by_shard(words, n_shares)
            rows = [
                (block_id, shard_id, *_serialize_words(words.take(order[start:end])))
                for shard_id, (start, end) in enumerate(pairwise(offsets))
            ]
            yield pa.record_batch(
                list(map(pa.array, zip(*rows, strict=True))), column_names
            )


def _encode_shard(shard: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    """Encode the shard's distinct words once and return the token ids for each input row."""
    block_words = list(_deserialize_words(shard))
    dict_encoded = pa.concat_arrays(block_words).dictionary_encode()
    ids, counts = vocabulary.replay(dict_encoded.dictionary)
    offsets = lengths_to_offsets(counts)
    indices = dict_encoded.indices.to_numpy()
    results = {"counts": [], "ids": []}
    for start, end in pairwise(
        lengths_to_offsets([len(words) for words in block_words])
    ):
        block_tokens = gather(
            ids, offsets[indices[start:end]], counts[indices[start:end]]
        )
        results["counts"].append(compress_ints(block_tokens.counts))
        results["ids"].append(compress_ints(block_tokens.values))
    return pa.table({"block": shard["block"], "share": shard["share"], **results})


def _assemble_block(
    block: pa.Table, encoded_shards: pa.Table, n_shares: int
) -> pa.Table:
    def read_ints(table: pa.Table, column: str) -> np.ndarray:
        return np.concatenate(
            [decompress_ints(payload.as_py()) for payload in table[column]]
        )

    encoded_shards = encoded_shards.sort_by("share")
    token_offsets = lengths_to_offsets(read_ints(encoded_shards, "counts")).astype(
        np.int32
    )
    sharded_tokens = pa.ListArray.from_arrays(
        token_offsets, read_ints(encoded_shards, "ids")
    )
    order, _ = _sort_by_shard(next(_deserialize_words(block)), n_shares)
    tokens_by_word = sharded_tokens.take(np.argsort(order))
    word_indices = read_ints(block, "layout")
    doc_ids = block["doc_ids"][0].values
    text_offsets = lengths_to_offsets(read_ints(block, "n_words"))

    def build_batch(start: int) -> pa.RecordBatch:
        offsets = text_offsets[start : start + _TEXT_BATCH_SIZE + 1]
        tokens = tokens_by_word.take(word_indices[offsets[0] : offsets[-1]])
        ids = pa.ListArray.from_arrays(
            tokens.offsets.take(offsets - offsets[0]), tokens.values
        )
        return pa.record_batch(
            {"doc_id": doc_ids.slice(start, _TEXT_BATCH_SIZE), "ids": ids}
        )

    return pa.Table.from_batches(
        map(build_batch, range(0, len(doc_ids), _TEXT_BATCH_SIZE))
    )
