"""End-to-end tests of the five pipeline stages on the shared documents plus synthetic test cases."""

import re

import corpus_pipeline
from halfpast.frames import create_local_df
from halfpast.llm.queries import read_corpus_table
from tests.llm.support import collect_by_id
from tests.support import data_folder

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    data_dir = data_folder("sf0.01")
    docs, labels, benchmark = (
        read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_docs = docs.join(labels, "doc_id").where(
        "quality = 1 AND n_chars > 1500 AND NOT text RLIKE '[0-9]'"
    )
    texts = sorted({row.text for row in high_quality_docs.collect()}, key=len)
    # Reversing the word order keeps a text high quality without duplicating an existing document.
    clean_text, contamination_base, pii_base = (
        " ".join(text.split(" ")[::-1]) + "." for text in texts[::5][:3]
    )
    injected_texts = {
        1000: clean_text,
        1001: contamination_base.upper().replace(" ", "!! "),
        1002: clean_text + " The end.",
        1003: f"{contamination_base}\n{benchmark.first().text}",
        1004: f'{pii_base} Write to ann@example.org with token = "{"5e" * 20}" today.',
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    rows += [rows[0], (None, None, None, None, None), (1005, "", "en", "web", 0)]
    corpus = docs.unionByName(create_local_df(spark, rows, CORPUS_SCHEMA)).selectExpr(
        "*", "0 AS n_tokens"
    )
    for name, table in (
        ("documents", corpus),
        ("labels", labels),
        ("benchmark", benchmark),
    ):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    stage_inputs = []

    def spy_on(stage):
        def record_input(spark, docs, sf_dir):
            assert docs.columns == corpus.columns
            stage_inputs.append(collect_by_id(docs))
            return stage(spark, docs, sf_dir)

        return record_input

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    dropped_ids = [
        sorted(injected_texts.keys() - stage_input.keys())
        for stage_input in stage_inputs
    ]
    assert dropped_ids == [
        [],
        [1001],
        [1001, 1002],
        [1001, 1002, 1003],
        [1001, 1002, 1003],
    ]
    final_docs = stage_inputs[-1]
    assert final_docs[1000].text == clean_text
    assert (
        final_docs[1004].text
        == f'{pii_base} Write to [EMAIL] with token = "[SECRET]" today.'
    )
    assert not any(
        re.search('(?i)token = "[0-9a-f]', row.text or "")
        for row in final_docs.values()
    )
    assert final_docs[1004].n_chars == len(final_docs[1004].text)
    assert len(final_docs) > 0.65 * docs.count()
    assert set(pieces.doc_id.dropna()) == set(final_docs) - {None}
    assert pieces["copy"].max() == 0


def test_every_stage_handles_empty_corpus(spark, data_dir):
    docs = create_local_df(spark, [], CORPUS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).isEmpty()
