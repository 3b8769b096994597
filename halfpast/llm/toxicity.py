"""Score text toxicity from the clauses matched by a weighted finite-state grammar."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfpast.llm.columns import map_texts, prefix_fields, text_or_empty, expand_struct
from halfpast.llm.lexicon import TOKEN, TermIndex, build_word_classes, learn_insults
from halfpast.llm.logistic import fit_lasso, sigmoid
from halfpast.llm.sampling import collect_sample, sample_labelled_docs
from halfpast.llm.transducers import (
    ATTACK,
    END,
    HARM,
    INSULT,
    OTHER,
    build_attack_grammar,
)
from halfpast.storage import scratch_tables

_CALIBRATION_PENALTY = 0.5


class Calibration(NamedTuple):
    """Log-odds coefficients for toxicity. ``length`` offsets spurious matches in longer texts."""

    intercept: float = -3.0
    evidence: float = 5.0
    length: float = 0.0


class ToxicityScorer:
    """Calibrated scorer that runs the attack grammar with built-in terms and weighted ``insults``.

    ``words`` adds terms to any word class in :mod:`halfpast.llm.transducers`, for example
    ``{HARM: ["maim"]}``.
    """

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        calibration: Calibration = Calibration(),
        words: Mapping[int, Sequence[str]] | None = None,
    ) -> None:
        self.insults = dict(insults or {})
        self.calibration = calibration
        self._classes = dict.fromkeys(self.insults, INSULT) | build_word_classes(words)
        self._index = TermIndex(self._classes)
        self._grammar = build_attack_grammar()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        *,
        max_rows: int = 12_000,
        max_terms: int = 4_000,
        words: Mapping[int, Sequence[str]] | None = None,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> ToxicityScorer:
        """Fit insult weights and calibration on at most ``max_rows`` documents, up to half per class.

        Returns the untrained scorer if the labels carry no signal, such as when a class is missing.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            sample_df = materialize(
                sample_labelled_docs(docs, labels, label, max_rows, id_column, text)
            )
            scorer = cls(learn_insults(sample_df, max_rows, max_terms), words=words)
            schema = "evidence double, length double"
            features_col = map_texts(
                lambda doc_text: scorer._measure(doc_text)[:2], schema, col("text")
            )
            table = collect_sample(
                expand_struct(sample_df, features_col).drop("text"), max_rows
            )
        features = np.column_stack(
            [table[name].to_numpy() for name in ("evidence", "length")]
        )
        penalty = _CALIBRATION_PENALTY / max(len(features), 1)
        intercept, weights = fit_lasso(
            features, table["label"].to_numpy(), penalty, lowest=0.0
        )
        if not weights[0]:
            return scorer
        return cls(scorer.insults, Calibration(intercept, *weights.tolist()), words)

    def score_text(self, text: str) -> tuple[float, int, int, str | None]:
        """Score a single text, returning the values that :meth:`score` adds as columns."""
        *features, clauses = self._measure(text)
        score = float(sigmoid(np.dot(self.calibration, (1, *features))))
        worst_clause = max(clauses, key=lambda clause: clause[0], default=(0, None))[1]
        return score, int(score >= 0.5), len(clauses), worst_clause

    def score(self, docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted``, ``n_clauses`` (match count) and ``worst_clause``.

        ``predicted`` is 1 when the score is at least 0.5. ``worst_clause`` holds the lowercased
        tokens of the highest-weighted clause, taking the first on ties. A null or empty text has
        no matches and gets the baseline score. Texts are not truncated, duplicate rows are
        preserved, and empty input produces empty output. Output column names start with
        ``prefix`` and replace any input columns of the same name.
        """
        schema = prefix_fields(
            "score double, predicted int, n_clauses int, worst_clause string", prefix
        )
        return expand_struct(
            docs, map_texts(self.score_text, schema, text_or_empty(text))
        )

    def _measure(self, text: str) -> tuple[float, float, list[tuple[float, str]]]:
        tokens = TOKEN.findall(text.lower())
        clauses = list(self._clauses(tokens))
        evidence = sum(weight for weight, _ in clauses)
        return math.log1p(evidence), -math.log1p(len(tokens) / 1000), clauses

    def _clauses(self, tokens: list[str]) -> Iterator[tuple[float, str]]:
        """Yield the weight and text of each clause in which the grammar emits ``ATTACK``."""
        terms = self._index.known(tokens)
        word_classes = {word: self._classes[term] for word, term in terms.items()}
        # The grammar cannot emit ATTACK unless the input contains INSULT or HARM.
        if not {INSULT, HARM} & set(word_classes.values()):
            return
        symbols = [*map(word_classes.get, tokens, repeat(OTHER)), END]
        clause_start, clause_weight = 0, 0.0
        for position, (output, weight) in enumerate(self._grammar.run(symbols)):
            if output == ATTACK:
                clause_weight += weight * self.insults.get(terms[tokens[position]], 1.0)
            elif output == END:
                if clause_weight:
                    yield clause_weight, " ".join(tokens[clause_start:position])
                clause_start, clause_weight = position + 1, 0.0
