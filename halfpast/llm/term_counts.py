"""Count the terms in a corpus by language and source, using map-side aggregation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from halfpast.llm.buffers import (
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunks,
    from_byte_buffer,
    batch_by_size,
)

GROUP_KEYS = ["lang", "source"]

_BYTES_PER_CHUNK = 16 << 20
_ROWS_PER_BATCH = 1 << 16


def partial_term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and documents (``n_docs``) per ``lang``, ``source`` and ``term``.

    Counts are partial: a key has one row per chunk that contains it, so the caller must sum them.
    A term is a run of ASCII letters and non-ASCII characters, with ASCII letters lowercased.
    ``docs`` must have non-null ``lang``, ``source`` and ``text``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_size(
            iter_chunks(batches, "text"), lambda chunk: chunk.nbytes, _BYTES_PER_CHUNK
        ):
            yield from _count_terms(pa.concat_batches(chunks)).to_batches(
                _ROWS_PER_BATCH
            )

    # Append a space so that a text's last term does not merge with the next text's first term.
    padded_docs = docs.select(*GROUP_KEYS, concat("text", lit(" ")).alias("text"))
    return padded_docs.mapInArrow(
        count_partition, "lang string, source string, term string, n long, n_docs long"
    )


def _count_terms(docs: pa.RecordBatch) -> pa.Table:
    docs = docs.sort_by([(name, "ascending") for name in GROUP_KEYS])
    key_changes = [pc.not_equal(docs[name][1:], docs[name][:-1]) for name in GROUP_KEYS]
    group_starts = np.maximum.accumulate(
        np.arange(len(docs)) * np.append(False, pc.or_(*key_changes))
    )

    terms, doc_idx = _terms(docs["text"])
    encoded = terms.dictionary_encode()
    term_doc_keys, counts = np.unique(
        np.int64(encoded.indices.to_numpy()) << 32 | doc_idx, return_counts=True
    )
    term_ids = term_doc_keys >> 32
    group_ids = group_starts[term_doc_keys & 0xFFFFFFFF]
    term_group_starts = np.flatnonzero(np.diff(term_ids << 32 | group_ids, prepend=-1))
    return pa.table(
        {
            **{
                name: docs[name].take(group_ids[term_group_starts])
                for name in GROUP_KEYS
            },
            "term": encoded.dictionary.cast(pa.string()).take(
                term_ids[term_group_starts]
            ),
            "n": np.add.reduceat(counts, term_group_starts),
            "n_docs": np.diff(term_group_starts, append=len(term_doc_keys)),
        }
    )


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning all terms in order and the document index of each."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    is_term_byte = (data >= 0x80) | (data - ord("a") < 26)
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    n_terms = np.diff(np.searchsorted(starts, offsets))
    doc_idx = np.repeat(np.arange(len(texts), dtype=np.int32), n_terms)
    return (
        from_byte_buffer(data[is_term_byte], lengths_to_offsets(ends - starts)),
        doc_idx,
    )
