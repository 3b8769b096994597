"""A quality classifier built from a small set of interpretable rules over text statistics.

Boosted trees generate candidate rules, and a lasso selects and weights them (RuleFit; Friedman and
Popescu, 2008). The model is one column expression, so scoring runs in the JVM without a shuffle.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    log1p,
    regexp_replace,
    right,
    size,
    split,
    struct,
    when,
)

from halfpast.llm.boosting import BoostedTrees, Condition
from halfpast.llm.columns import quoted_col, text_or_empty, unique_column_name
from halfpast.llm.logistic import fit_lasso
from halfpast.llm.sampling import collect_sample, sample_labelled_docs

Rule = tuple[Condition, ...]

# Each extra condition raises a rule's penalty by this fraction, so ties favour shorter rules.
_LENGTH_PENALTY = 0.1


def with_statistics(docs: DataFrame, output: str, text: str = "text") -> DataFrame:
    """Add a struct column of statistics over the full text. All are 0 for null or empty text."""
    content = text_or_empty(text)
    parts_name = unique_column_name(docs, f"{output}_parts")
    parts = struct(
        array_remove(split(content, r"\s+"), "").alias("words"),
        array_remove(split(content, "\n"), "").alias("lines"),
        regexp_replace(content, r"[\p{Ll}\p{Lo}\p{M} ]+", "").alias("marks"),
        length(content).alias("n_chars"),
    )
    # explode() stops the optimizer from inlining these expensive expressions into every rule.
    parts_df = docs.withColumn(parts_name, explode(array(parts)))
    return parts_df.withColumn(
        output, explode(array(_compute_statistics(col(parts_name))))
    ).drop(parts_name)


def _compute_statistics(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    n_chars = parts["n_chars"]
    n_words, n_lines = size(words), size(lines)

    def safe_ratio(count: Column, total: Column) -> Column:
        return count / greatest(total, lit(1))

    def char_ratio(char_class: str) -> Column:
        return safe_ratio(
            length(regexp_replace(parts["marks"], f"[^{char_class}]+", "")), n_chars
        )

    consecutive_repeats = F.filter(
        words, lambda word, index: word == get(words, index + 1)
    )
    punctuated_lines = F.filter(lines, lambda line: right(line, lit(1)).isin(*'.?!"。'))
    statistics = {
        "log_words": log1p(n_words),
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio(r"\p{N}"),
        "stop_share": char_ratio(".,;:?"),
        "symbol_share": char_ratio(r"\p{S}!#%&*/@\\_"),
        "repeated_word_share": safe_ratio(
            n_words - size(array_distinct(words)), n_words
        ),
        "echoed_word_share": safe_ratio(size(consecutive_repeats), n_words),
        "repeated_line_share": safe_ratio(
            n_lines - size(array_distinct(lines)), n_lines
        ),
        "finished_line_share": safe_ratio(size(punctuated_lines), n_lines),
    }
    return struct(*[value.alias(name) for name, value in statistics.items()])


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of matching rules."""

    statistics: tuple[str, ...]
    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        max_rows: int = 12_000,
        n_trees: int = 40,
        max_conditions: int = 3,
        penalty: float = 0.3,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> RuleEnsemble:
        """Train on up to ``max_rows`` labelled documents, with at most half that many per class.

        ``penalty`` is the L1 regularization strength, relative to log loss summed over the sample.
        Raises ``ValueError`` unless both classes are present. An empty corpus is exempt and yields
        a model that always scores 0.5.
        """
        sample_df = sample_labelled_docs(docs, labels, label, max_rows, id_column, text)
        features_df = with_statistics(sample_df, "statistics").select(
            "draw", "label", "statistics.*"
        )
        table = collect_sample(features_df, max_rows)
        feature_names = tuple(table.column_names[2:])
        features = np.column_stack([table[name].to_numpy() for name in feature_names])
        targets = table["label"].to_numpy()
        if len(set(targets)) < 2 and not docs.isEmpty():
            raise ValueError(f"the documents need examples of both values of {label!r}")

        forest = BoostedTrees.fit(features, targets, n_trees, max_conditions)
        rules, rule_matrix = _extract_distinct_rules(forest, features)
        penalty_factors = np.array(
            [1 + _LENGTH_PENALTY * (len(rule) - 1) for rule in rules]
        )
        intercept, weights = fit_lasso(
            rule_matrix, targets, penalty_factors * penalty / max(len(features), 1)
        )
        nonzero_weights = {
            rule: float(weight)
            for rule, weight in zip(rules, weights, strict=True)
            if weight
        }
        return cls(feature_names, intercept, nonzero_weights)

    def expression(self, statistics: Column) -> Column:
        """Return the probability of good quality, given a struct from :func:`with_statistics`."""

        def to_predicate(condition: Condition) -> Column:
            value = statistics[self.statistics[condition.feature]]
            return (
                value > condition.threshold
                if condition.above
                else value <= condition.threshold
            )

        terms = [lit(self.intercept)] + [
            when(reduce(operator.and_, map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def score(self, docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
        """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

        Null and empty texts are scored normally, using all-zero statistics. Texts are not
        truncated, duplicate rows are preserved, and empty input gives empty output. Output column
        names start with ``prefix``, and existing columns with the same names are overwritten.
        """
        stats_col = unique_column_name(docs, "statistics")
        score_col = f"{prefix}score"
        scored_df = with_statistics(docs, stats_col, text).withColumn(
            score_col, self.expression(col(stats_col))
        )
        return scored_df.withColumn(
            f"{prefix}predicted", (quoted_col(score_col) >= 0.5).cast("int")
        ).drop(stats_col)

    def keep_good(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, leaving their columns unchanged."""
        stats_col = unique_column_name(docs, "statistics")
        meets_threshold = self.expression(col(stats_col)) >= min_score
        return (
            with_statistics(docs, stats_col, text)
            .filter(meets_threshold)
            .drop(stats_col)
        )

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""

        def format_condition(condition: Condition) -> str:
            op = ">" if condition.above else "<="
            return (
                f"{self.statistics[condition.feature]} {op} {condition.threshold:.4g}"
            )

        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(format_condition, rule))}"
            for rule, weight in ranked
        ]


def _extract_distinct_rules(
    forest: BoostedTrees, features: np.ndarray
) -> tuple[list[Rule], np.ndarray]:
    """Deduplicate tree paths that match the same rows, keeping the shortest.

    Returns the rules and a boolean match matrix of shape ``(n_rows, n_rules)``.
    """
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        (path for tree in forest.trees for path in tree.paths()), key=len
    ):
        masks = [
            (features[:, feature] > threshold) == above
            for feature, above, threshold in rule
        ]
        rules_by_mask.setdefault(np.logical_and.reduce(masks).tobytes(), rule)
    rule_masks = np.frombuffer(b"".join(rules_by_mask), bool).reshape(
        len(rules_by_mask), len(features)
    )
    return list(rules_by_mask.values()), rule_masks.T
