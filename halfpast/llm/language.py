"""Language identification with error-correcting output codes.

Each language has a codeword. One logistic classifier over hashed character n-grams predicts each
bit, and loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the nearest codeword, so
predictions tolerate a few bit errors.
"""

from __future__ import annotations

import math
import random
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from halfpast.llm.columns import (
    code_points,
    map_texts,
    quoted_col,
    prefix_fields,
    text_or_empty,
    expand_struct,
)
from halfpast.llm.logistic import sigmoid
from halfpast.llm.sampling import sample_balanced_by_label, collect_sample

UNDETERMINED = "und"

_MAX_ORDER = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_MAX_EXHAUSTIVE_LANGUAGES = 6
_FEATURE_DTYPE = np.dtype([("bucket", np.int32), ("value", np.float32)])

# Lengths, in words, of the phrases added to each full training text to help classify short texts.
_PHRASE_WORDS = (1, 2, 4, 12)
_EPOCHS = 3
_MIN_STEPS = 20_000
_LEARNING_RATE = 3.0


def ngram_features(text: str, hash_bits: int) -> np.ndarray:
    """Return a sparse unit vector of the square roots of hashed 1- to 3-gram frequencies."""
    codes = code_points(f" {text.lower()} ")
    in_word = (codes > 127) | ((codes >= ord("a")) & (codes <= ord("z")))
    codes = np.where(in_word, codes, _SPACE)[in_word | np.append(True, in_word[:-1])]
    counts = np.zeros(1 << hash_bits, np.int64)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for order in range(_MAX_ORDER):
        hashes = (hashes[:-1] + codes[order:]) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - hash_bits), minlength=len(counts))
    buckets = np.flatnonzero(counts > 0)
    features = np.empty(len(buckets), _FEATURE_DTYPE)
    features["bucket"], features["value"] = buckets, np.sqrt(
        counts[buckets] / counts.sum()
    )
    return features


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 with one row per language.

    A small set of languages gets an exhaustive code. A larger set gets the random candidate with
    the greatest minimum Hamming distance.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, (1 << n_languages) // 2)
        return ((splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1).astype(
            np.float32
        )
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize(np.float32([1, -1]), (n_languages, 1)), n_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(200)),
        key=min_hamming_distance,
    )


def min_hamming_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) / 2
    return int(
        distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier based on error-correcting output codes.

    ``code`` has one codeword per language, ``weights`` has one column per bit, and ``trust`` holds
    the reliability of each bit for each language.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    hash_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        *,
        max_rows: int = 4_000,
        hash_bits: int = 14,
        text: str = "text",
    ) -> LanguageIdentifier:
        """Train on at most ``max_rows`` distinct texts, with an equal quota per language.

        Rows with a null label or no letters are ignored.
        """

        def extract_features(doc_text: str) -> tuple[list[bytes]]:
            return (
                [
                    ngram_features(sample, hash_bits).tobytes()
                    for sample in _make_training_samples(doc_text)
                ],
            )

        labelled = docs.select(
            text_or_empty(text).alias("text"),
            quoted_col(label).cast("string").alias("label"),
        )
        features = map_texts(
            extract_features, "features array<binary>", text_or_empty("text")
        )
        with_features = expand_struct(
            sample_balanced_by_label(labelled, max_rows), features
        ).drop("text")
        table = collect_sample(with_features.filter("size(features) > 0"), max_rows)

        languages = tuple(sorted(set(table["label"].to_pylist())))
        examples = [
            (
                languages.index(row["label"]),
                np.frombuffer(feature_bytes, _FEATURE_DTYPE),
            )
            for row in table.to_pylist()
            for feature_bytes in row["features"]
        ]
        code = build_codewords(len(languages))
        weights = _fit_bit_classifiers(examples, code, hash_bits)
        return cls(
            languages,
            code,
            weights,
            _estimate_bit_reliability(examples, code, weights),
            hash_bits,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability from its reliability-weighted loss over all bits."""
        losses = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        return odds / odds.sum()

    def identify(
        self,
        docs: DataFrame,
        min_lead: float = 0.5,
        text: str = "text",
        prefix: str = "",
    ) -> DataFrame:
        """Add ``lang_pred``, its probability as ``score``, ``runner_up`` and ``ambiguous``.

        A text is ambiguous if the top two probabilities differ by less than ``min_lead``. Ties are
        broken alphabetically. A text that is null or has no letters is labelled ``und`` with score
        0 and marked ambiguous, as is every text if the model has no languages. Texts are not
        truncated, duplicate rows are preserved, and empty input gives empty output. Output column
        names start with ``prefix`` and replace input columns of the same names.
        """

        def predict_language(doc_text: str) -> tuple:
            if not self.languages or not _has_letter(doc_text):
                return UNDETERMINED, 0.0, None, True
            if len(self.languages) == 1:
                return self.languages[0], 1.0, None, False
            probs = self.decode(
                _margins(ngram_features(doc_text, self.hash_bits), self.weights)
            )
            best, runner_up = np.argsort(-probs, kind="stable")[:2]
            ambiguous = bool(probs[best] - probs[runner_up] < min_lead)
            return (
                self.languages[best],
                float(probs[best]),
                self.languages[runner_up],
                ambiguous,
            )

        fields = "lang_pred string, score double, runner_up string, ambiguous boolean"
        return expand_struct(
            docs,
            map_texts(
                predict_language, prefix_fields(fields, prefix), text_or_empty(text)
            ),
        )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _make_training_samples(text: str) -> list[str]:
    """Return the full text and deterministically sampled phrases, excluding any without letters."""
    words = text.split()
    rng = random.Random(zlib.crc32(text.encode()))
    starts = [rng.randint(0, max(len(words) - size, 0)) for size in _PHRASE_WORDS]
    phrases = [
        " ".join(words[start : start + size])
        for start, size in zip(starts, _PHRASE_WORDS, strict=True)
    ]
    return list(filter(_has_letter, [text, *phrases]))


def _margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.dot(features["value"], weights.take(features["bucket"], axis=0))


def _fit_bit_classifiers(
    examples: list[tuple], code: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Train all per-bit classifiers simultaneously with stochastic gradient descent."""
    weights = np.zeros((1 << hash_bits, code.shape[1]), np.float32)
    if len(code) < 2:
        return weights
    n_steps = max(_EPOCHS * len(examples), _MIN_STEPS)
    for step, index in enumerate(
        np.random.default_rng(0).permutation(n_steps) % len(examples)
    ):
        language, features = examples[index]
        bits = code[language]
        errors = bits * sigmoid(-bits * _margins(features, weights))
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        weights[features["bucket"]] += features["value"][:, None] * (
            learning_rate * errors
        )
    return weights


def _estimate_bit_reliability(
    examples: list[tuple], code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy per language, scaled so that loss differences are log odds."""
    n_correct = np.ones(code.shape)
    for language, features in examples:
        n_correct[language] += code[language] * _margins(features, weights) > 0
    return (
        n_correct
        / n_correct.sum(axis=1, keepdims=True)
        * code.shape[1]
        / min_hamming_distance(code)
    )
