"""Detect and redact email addresses, IP addresses, card numbers, phone numbers and credentials.

Regex patterns match the standard formats. A character-level tagger also scans each text in full to
catch what they miss: national phone numbers, obfuscated addresses and numbers that run together.
Given labelled spans, it also learns PII kinds with no pattern, such as names or account numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from halfpast.llm.columns import (
    map_chunks,
    map_texts,
    quoted_col,
    text_or_empty,
    expand_struct,
)
from halfpast.llm.credentials import find_credential_spans
from halfpast.llm.pii_examples import extract_excerpts, generate_synthetic_examples
from halfpast.llm.pii_patterns import KINDS, is_valid, find_pattern_spans
from halfpast.llm.sampling import sample_balanced_by_label, collect_sample
from halfpast.llm.tagger import Span, Tagger

# Each kind needs two tags, and a tag must fit in one byte.
MAX_KINDS = 127

SECRET = "secret"


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII with regex patterns and a trained tagger. Pattern-based ``kinds`` come first."""

    tagger: Tagger
    kinds: tuple[str, ...] = KINDS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        spans: str | None = None,
        *,
        max_rows: int = 2_000,
        n_invented: int = 6_000,
        n_steps: int = 400,
        units: int = 12,
        text: str = "text",
    ) -> PiiDetector:
        """Train the tagger on excerpts covering all spans of up to ``max_rows`` distinct documents.

        ``spans`` names a column of labelled spans: arrays of ``kind``, ``start`` and ``end``
        structs. Every kind in the sample is learned. If the column is omitted or null, pattern
        matches are used as labels. ``n_invented`` synthetic examples are added, so even an empty
        DataFrame yields a working detector. More LSTM ``units`` help with harder kinds but slow
        down inference.
        """

        def build_excerpts(content: str, labels: list[dict] | None = None) -> tuple:
            kinds, doc_spans = (
                (KINDS, find_pattern_spans(content))
                if labels is None
                else _parse_annotations(content, labels)
            )
            excerpts = [
                (
                    excerpt,
                    [(kinds[kind], start, end) for kind, start, end in excerpt_spans],
                )
                for excerpt, excerpt_spans in extract_excerpts(content, doc_spans)
            ]
            return (excerpts,)

        annotation_cols = [quoted_col(spans).alias("marks")] if spans else []
        labelled_df = docs.select(text_or_empty(text).alias("text"), *annotation_cols)
        sample_df = sample_balanced_by_label(
            labelled_df.withColumn("label", lit(0)), max_rows
        )
        spans_field = "spans: array<struct<kind: string, start: int, end: int>>"
        schema = f"pieces array<struct<excerpt: string, {spans_field}>>"
        excerpts_df = expand_struct(
            sample_df, map_texts(build_excerpts, schema, *map(col, labelled_df.columns))
        )
        excerpts_by_doc = collect_sample(
            excerpts_df.select("draw", "pieces"), max_rows
        )["pieces"]
        rows = [row for excerpts in excerpts_by_doc.to_pylist() for row in excerpts]
        kinds = _collect_kinds([label for row in rows for label in row["spans"]])
        if len(kinds) > MAX_KINDS:
            raise ValueError(
                f"expected at most {MAX_KINDS} kinds of spans, got {len(kinds)}"
            )
        real_examples = [
            (row["excerpt"], _annotations_to_spans(row["spans"], kinds)) for row in rows
        ]
        examples = [
            *real_examples,
            *generate_synthetic_examples(real_examples, n_invented),
        ]
        return cls(Tagger.train(examples, len(kinds), n_steps, units), kinds)

    @property
    def names(self) -> tuple[str, ...]:
        """Kind names for the indices in :meth:`scan`: the tagger's kinds, then ``secret``."""
        return *self.kinds, SECRET

    def scan(self, texts: Sequence[str]) -> Iterator[list[tuple[Span, bool]]]:
        """Yield each text's ``(span, by_pattern)`` pairs, sorted by kind and start offset."""
        for text, tagged_spans in zip(texts, self.tagger.find(texts), strict=True):
            pattern_spans = find_pattern_spans(text)
            extra_spans = (
                _filter_tagged_spans(text, tagged_spans, pattern_spans)
                if tagged_spans
                else []
            )
            pattern_spans += {
                Span(len(self.kinds), *offsets)
                for offsets in find_credential_spans(text)
            }
            yield sorted(
                [(span, True) for span in pattern_spans]
                + [(span, False) for span in extra_spans]
            )

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``spans``, with each detection's ``kind``, ``start``, ``end`` and ``by_pattern``.

        Offsets are in code points and end-exclusive. All valid pattern matches are included. Tagger
        spans are added if they do not duplicate a match and pass their kind's validation, if any.
        Credentials have the kind ``secret``. Null or empty texts have no spans. Texts are not
        truncated, duplicate rows are preserved, empty input gives empty output, and an existing
        ``spans`` column is overwritten.
        """

        def detect_batch(texts: list[str]) -> Iterator[tuple]:
            for detections in self.scan(texts):
                yield (
                    [
                        (self.names[kind], *offsets, by_pattern)
                        for (kind, *offsets), by_pattern in detections
                    ],
                )

        schema = "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
        return expand_struct(
            docs, map_chunks(detect_batch, schema, text_or_empty(text))
        )

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each detected span with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans share one placeholder. Null texts stay null; other columns are unchanged.
        """

        def redact_batch(texts: list[str]) -> Iterator[tuple]:
            for content, detections in zip(texts, self.scan(texts), strict=True):
                yield (
                    (
                        _mask_spans(
                            content, [span for span, _ in detections], self.names
                        )
                        if detections
                        else None
                    ),
                )

        redacted = map_chunks(redact_batch, "text string", text_or_empty(text))["text"]
        return docs.withColumn(text, coalesce(redacted, quoted_col(text)))


def _parse_annotations(
    text: str, labels: list[dict]
) -> tuple[tuple[str, ...], list[Span]]:
    """Return the kinds and spans of the annotations, skipping any with nulls or invalid offsets."""
    non_null = (
        label
        for label in labels
        if label and None not in (label["start"], label["end"])
    )
    valid_labels = [
        label
        for label in non_null
        if label["kind"] and 0 <= label["start"] < label["end"] <= len(text)
    ]
    kinds = _collect_kinds(valid_labels)
    return kinds, _annotations_to_spans(valid_labels, kinds)


def _collect_kinds(labels: list[dict]) -> tuple[str, ...]:
    return *KINDS, *sorted({label["kind"] for label in labels} - set(KINDS))


def _annotations_to_spans(labels: list[dict], kinds: tuple[str, ...]) -> list[Span]:
    return [
        Span(kinds.index(label["kind"]), label["start"], label["end"])
        for label in labels
    ]


def _filter_tagged_spans(
    text: str, tagged_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    """Return the valid tagger spans that neither split a word nor duplicate a pattern match.

    A span is a duplicate if it overlaps a match of the same kind or is fully covered by matches.
    """
    kind_masks = bytearray(len(text))
    for kind, start, end in pattern_spans:
        kind_masks[start:end] = (mask | 1 << kind for mask in kind_masks[start:end])

    def splits_word(offset: int) -> bool:
        adjacent_chars = text[offset - 1 : offset + 1]
        return (
            0 < offset < len(text)
            and adjacent_chars.isascii()
            and adjacent_chars.isalnum()
        )

    return [
        Span(kind, start, end)
        for kind, start, end in tagged_spans
        if not all(kind_masks[start:end])
        and not any(mask >> kind & 1 for mask in kind_masks[start:end])
        and not (splits_word(start) or splits_word(end))
        and (kind >= len(KINDS) or is_valid(kind, text[start:end]))
    ]


def _mask_spans(text: str, spans: list[Span], kinds: tuple[str, ...]) -> str:
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            segments += text[cursor:start], f"[{kinds[kind].upper()}]"
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
