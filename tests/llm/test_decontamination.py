"""Tests for benchmark overlap detection against brute-force search and reference SQL."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfpast.frames import create_local_df
from halfpast.llm import queries, queries_sql
from halfpast.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_sentence,
    run_corpus_sql,
)
from tests.support import assert_same_rows

FRAGMENTS = ["a ", "A-", "b\n", "é ", "É_", "7", "\0"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
TEXTS |= st.lists(st.sampled_from("ab"), max_size=20).map(" ".join)
BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None, max_examples=400)
@given(TEXTS, st.lists(TEXTS, max_size=5), st.integers(1, 6))
def test_automaton_matches_brute_force_search(text, items, ngram_size):
    def tokenize(source):
        lowercased = source.encode().lower().decode()
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    word_matches = tokenize(text)
    hit_positions = set()
    item_ids = set()
    words = [match[0] for match in word_matches]
    for item_id, item_words in enumerate(
        [match[0] for match in tokenize(item)] for item in items
    ):
        starts = range(max(len(item_words) - ngram_size + 1, 1))
        for ngram in filter(
            None, (item_words[pos : pos + ngram_size] for pos in starts)
        ):
            for pos in range(len(words)):
                if words[pos : pos + len(ngram)] == ngram:
                    hit_positions.update(range(pos, pos + len(ngram)))
                    item_ids.add(str(item_id))

    all_item_ids = [str(item_id) for item_id in range(len(items))]
    matcher = BenchmarkMatcher(
        *(pa.array(values, pa.string()) for values in (all_item_ids, items)), ngram_size
    )
    # Repeat the text so it appears at many offsets within the chunks scanned in parallel.
    (*counts, spans), *other_results = matcher.scan(pa.array([text] * 25))
    assert other_results == [(*counts, spans)] * 24
    assert counts == [len(words), len(hit_positions), sorted(item_ids)]
    for word_start, word_end, char_start, char_end in spans:
        assert (char_start, char_end) == (
            word_matches[word_start].start(),
            word_matches[word_end - 1].end(),
        )


def test_question_and_answer_hits_are_independent_of_benchmark_sharding(spark):
    items = [
        (item_id, random_sentence(12, item_id), random_sentence(3, item_id + 50))
        for item_id in range(12)
    ]
    benchmark = create_local_df(
        spark, items, "item_id long, question string, answer string"
    )
    docs = make_documents(
        spark,
        [f"Ünï {items[2][1].upper()} {items[10][2]} more", random_sentence(40, 99)],
    )
    unsharded, sharded = (
        collect_by_id(
            find_contamination(
                docs, benchmark, item_texts=["question", "answer"], **options
            )
        )
        for options in ({}, {"max_benchmark_bytes": 500})
    )
    assert unsharded == sharded
    assert (unsharded[0].n_hit, unsharded[0].item_ids, unsharded[1].n_hit) == (
        15,
        ["10", "2"],
        0,
    )
    assert unsharded[0].hits == [(1, 16, 4, len(unsharded[0].text) - len(". more"))]


def test_item_larger_than_shard_preserves_exact_ngram_set(spark):
    item_words = random_sentence(1_033, 7).split()
    texts = [
        " ".join(item_words[start : start + 10]) for start in range(len(item_words))
    ]
    benchmark = create_local_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA)
    result = find_contamination(
        make_documents(spark, texts), benchmark, max_benchmark_bytes=3_000
    )
    assert [row.n_hit for row in result.orderBy("doc_id").collect()] == [10] * 1_024 + [
        0
    ] * 9


def test_large_benchmark_uses_one_scan_and_no_shuffle(spark):
    words_expr = (
        "transform(sequence(1, 80), n -> hex(pmod(xxhash64(id, n), 50000) + 70000))"
    )
    benchmark = spark.range(15_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    leaked_words = benchmark.filter("item_id = 14321").first().text.split()[30:45]
    result = find_contamination(
        make_documents(spark, [" ".join(["A", *leaked_words, "leak"])]), benchmark
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Scan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert result.select("n_hit", "item_ids").collect() == [(15, ["14321"])]


def test_benchmark_items_and_documents_use_same_word_delimiters(spark):
    texts = [
        f"x{codepoint}{chr(codepoint)}Y"
        for codepoint in (*range(130), 0xA0, 0x2028, 0x1F600)
    ]
    result = find_contamination(
        make_documents(spark, texts),
        create_local_df(spark, enumerate(texts), BENCHMARK_SCHEMA),
    )
    assert all(row.item_ids == [str(row.doc_id)] for row in result.collect())


def test_edge_case_hits_are_independent_of_benchmark_sharding(spark):
    docs = make_edge_case_documents(spark, "hits", "text_digest", "earlier_findings")
    suffix_words = EDGE_CASE_ROWS[3][1].split()[-40:]
    items = [
        (start, " ".join(suffix_words[start : start + 12])) for start in range(0, 28, 4)
    ]
    benchmark = create_local_df(
        spark, [*items, (1, None), (None, "the same"), (2, "an id")], BENCHMARK_SCHEMA
    )
    unsharded, sharded = (
        sorted(find_contamination(docs, benchmark, **options).collect(), key=repr)
        for options in ({}, {"max_benchmark_bytes": 250})
    )
    assert unsharded == sharded
    assert sorted(row.n_hit for row in unsharded) == [0, 0, 0, 2, 2, 2, 36]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "n_hit", "row", "earlier_findings")
    suffix = " ".join(EDGE_CASE_ROWS[3][1].split()[-10:])
    items = [(1, None), (2, "?!"), (None, "the same"), (4, suffix), (4, suffix)]
    benchmark = create_local_df(spark, items, BENCHMARK_SCHEMA)
    rows_by_id = collect_by_id(find_contamination(docs, benchmark))
    assert [
        (rows_by_id[doc_id].n_words, rows_by_id[doc_id].n_hit) for doc_id in (1, 2, 3)
    ] == [(0, 0)] * 3
    assert [
        (rows_by_id[doc_id].n_hit, rows_by_id[doc_id].item_ids) for doc_id in (4, 5)
    ] == [(10, ["4"]), (2, [])]
    assert collect_by_id(drop_contaminated(docs, benchmark)) == collect_by_id(
        docs.filter("coalesce(doc_id, 0) < 4")
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(queries_sql.BENCHMARK_OVERLAP, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
