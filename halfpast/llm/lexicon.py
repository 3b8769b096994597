"""Word classes for the attack grammar, and insult terms learned from labelled documents.

A term is either a lower-case word or a stem ending in ``*`` that matches any word with that prefix.
"""

from __future__ import annotations

import heapq
import logging
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sqrt,
    when,
)

from halfpast.llm import transducers as classes
from halfpast.llm.columns import map_texts, expand_struct
from halfpast.llm.sampling import collect_sample

log = logging.getLogger(__name__)

TOKEN = re.compile(r"[^\W\d_]+(?:['’]t\b)?|[,.!?;\n\"“”„«»]")

# Built-in vocabulary that needs no training: English, with some German, French and Spanish.
_WORD_CLASSES = {
    classes.INSULT: (
        "asshole bastard bitch cretin dumbass halfwit idiot imbecile jerk moron scumbag arschloch "
        "vollidiot connard salaud gilipollas idiota"
    ),
    classes.SPEAKER: "i we ich wir je nous yo nosotros",
    classes.INTENT: "will ll shall gonna going want wanna werde vais voy",
    classes.HARM: "kill murder stab shoot strangle hurt beat rape torture hang drown",
    classes.TARGET: "you your ur dich dir toi vous tú usted",
    classes.SELF: "yourself yourselves urself",
    classes.NEGATION: (
        "not never nobody don't doesn't isn't aren't wasn't won't wouldn't nicht kein pas nunca"
    ),
    classes.REPORT: "said says wrote called claimed shouted sagte nannte dijo",
    classes.QUOTE: '" “ ” „ « »',
    classes.PAUSE: ",",
    classes.END: ". ! ? ;",
    classes.BREAK: "\n",
}

_MIN_STEM, _MAX_STEM = 3, 9
_MIN_PRECISION = 0.85

# The first hit in a toxic document adds about 1 to a term's gain, with diminishing returns after.
# The cost per clean hit assumes balanced labels. The minimum gain filters out chance matches.
_PRIOR_HITS, _CLEAN_HIT_COST = 0.6, 0.5
_MIN_GAIN, _MIN_GAIN_PER_DOCUMENT = 2.0, 0.003

# Pseudo-count that smooths a term's weight towards the precision of its stem.
_SMOOTHING = 2.0


def build_word_classes(
    extra_terms: Mapping[int, Iterable[str]] | None = None,
) -> dict[str, int]:
    """Map the built-in words and ``extra_terms`` to their classes, adding plurals for insults."""
    builtin_terms = [
        (symbol, words.split(" ")) for symbol, words in _WORD_CLASSES.items()
    ]
    word_classes = {}
    for symbol, words in (*builtin_terms, *(extra_terms or {}).items()):
        for word in map(str.lower, words):
            word_classes[word] = word_classes[word.replace("'", "’")] = symbol
            if symbol == classes.INSULT:
                word_classes[word + ("es" if word.endswith(("s", "ch")) else "s")] = (
                    symbol
                )
    return word_classes


class TermIndex:
    """Index for looking up the terms that match a word exactly or by prefix."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._terms = frozenset(terms)
        self._beginnings = frozenset(term[:_MIN_STEM] for term in self._terms)

    def terms_of(self, word: str) -> list[str]:
        """Return the terms that match ``word``, most specific first."""
        stems = (
            word[:size] + "*"
            for size in range(min(len(word), _MAX_STEM), _MIN_STEM - 1, -1)
        )
        return [term for term in (word, *stems) if term in self._terms]

    def known(self, words: Iterable[str]) -> dict[str, str]:
        """Map each distinct word to its most specific term, omitting unmatched words."""
        candidates = {word for word in words if word[:_MIN_STEM] in self._beginnings}
        return {word: terms[0] for word in candidates if (terms := self.terms_of(word))}


def learn_insults(sample: DataFrame, max_rows: int, max_terms: int) -> dict[str, float]:
    """Learn the terms that predict toxicity in a labelled sample, weighted by their precision.

    Spark counts every word and stem by label. Terms are then selected greedily from the
    ``max_terms`` most discriminative, for as long as they improve coverage of toxic documents. This
    excludes the many rare words that appear by chance in one toxic document and its duplicates.
    """
    candidates = _find_discriminative_terms(sample, max_terms)
    if not candidates:
        return {}
    index = TermIndex(candidates)

    def count_terms(text: str) -> tuple:
        return (
            list(Counter(index.known(TOKEN.findall(text.lower())).values()).items()),
        )

    hits = map_texts(
        count_terms, "hits array<struct<term: string, n: int>>", col("text")
    )
    table = collect_sample(
        expand_struct(sample, hits).drop("text"), max_rows
    ).combine_chunks()
    postings = defaultdict(list)
    doc_indices = pc.list_parent_indices(table["hits"]).to_pylist()
    for doc_idx, hit in zip(
        doc_indices, pc.list_flatten(table["hits"]).to_pylist(), strict=True
    ):
        postings[hit["term"]] += [doc_idx] * hit["n"]
    return _compute_term_weights(postings, index, table["label"].to_numpy())


def _find_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return terms that are far more frequent in toxic text than in clean text."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))
    counts = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    labelled = sample.select(
        "text", col("label").alias("toxic"), (1 - col("label")).alias("clean")
    )
    sizes = labelled.agg(
        *[F.sum(octet_length("text") * col(label)) for label in ("toxic", "clean")]
    )
    toxic_size, clean_size = sizes.first()
    if not (toxic_size and clean_size):
        return {}

    word_counts = (
        labelled.withColumn("word", explode(words)).groupBy("word").agg(*counts)
    )
    stems = [
        when(length("word") >= size, concat(left("word", lit(size)), lit("*")))
        for size in range(_MIN_STEM, _MAX_STEM + 1)
    ]
    terms = word_counts.withColumn("term", explode(array("word", *stems))).dropna(
        subset="term"
    )
    toxic = col("toxic")
    clean = col("clean")
    base_rate = toxic_size / (toxic_size + clean_size)
    precision = toxic / (toxic + clean * (toxic_size / clean_size))
    score = (toxic - base_rate * (toxic + clean)) / sqrt(toxic + clean)
    candidates = (
        terms.groupBy("term")
        .agg(*counts)
        .filter((toxic >= 2) & (precision >= _MIN_PRECISION))
    )
    top_terms = candidates.orderBy(score.desc(), "term").limit(max_terms + 1).collect()
    if len(top_terms) > max_terms:
        log.warning(
            "more than max_terms=%d terms are telling; the least are left out",
            max_terms,
        )
    return [row.term for row in top_terms[:max_terms]]


def _compute_term_weights(
    postings: Mapping[str, list[int]], index: TermIndex, labels: np.ndarray
) -> dict[str, float]:
    """Compute the smoothed precision of each selected term and of the narrower terms it covers.

    ``postings`` list a document once for each of its words, under the word's most specific term.
    """
    weights = {}
    for term, covered_terms in _choose_terms(postings, index, labels):
        hits_by_term = {subterm: labels[postings[subterm]] for subterm in covered_terms}
        all_hits = np.concatenate(list(hits_by_term.values()))
        weights[term] = prior = float(all_hits.sum() / (len(all_hits) + _SMOOTHING))
        for subterm, hits in hits_by_term.items():
            weights[subterm] = float(
                (hits.sum() + _SMOOTHING * prior) / (len(hits) + _SMOOTHING)
            )
    return weights


def _choose_terms(
    postings: Mapping[str, list[int]], index: TermIndex, labels: np.ndarray
) -> Iterator[tuple[str, list[str]]]:
    """Run lazy greedy selection, yielding each term with the ``postings`` keys it newly covers."""
    subterms = defaultdict(list)
    for term in sorted(postings):
        for broader_term in index.terms_of(term.rstrip("*")):
            if broader_term == term or broader_term.endswith("*"):
                subterms[broader_term].append(term)
    uncovered = dict(postings)
    n_hits = np.full(len(labels), _PRIOR_HITS)
    cost = _CLEAN_HIT_COST * labels.sum() / max(len(labels) - labels.sum(), 1)

    def count_new_hits(term: str) -> tuple[np.ndarray, np.ndarray]:
        doc_indices = [
            idx for subterm in subterms[term] for idx in uncovered.get(subterm, ())
        ]
        return np.unique(np.array(doc_indices, np.intp), return_counts=True)

    def make_heap_entry(term: str) -> tuple[float, bool, int, str]:
        doc_indices, counts = count_new_hits(term)
        gains = np.where(
            labels[doc_indices], np.log1p(counts / n_hits[doc_indices]), -cost * counts
        )
        return -gains.sum(), term.endswith("*"), -len(term), term

    heap = sorted(map(make_heap_entry, subterms))
    while heap and -heap[0][0] >= max(_MIN_GAIN, _MIN_GAIN_PER_DOCUMENT * labels.sum()):
        entry = heapq.heappop(heap)
        term = entry[-1]
        if (updated_entry := make_heap_entry(term)) != entry:
            heapq.heappush(heap, updated_entry)
            continue
        doc_indices, counts = count_new_hits(term)
        n_hits[doc_indices] += counts
        yield term, [
            subterm for subterm in subterms[term] if uncovered.pop(subterm, None)
        ]
