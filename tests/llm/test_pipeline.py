"""Each corpus pipeline stage handles its injected defect and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from storelens.llm.tables import SCHEMAS, read_corpus_table
from storelens.runtime.staging import stage
from storelens.sources.tables import create_small_dataframe, table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

ITEM = generate_text(101, 25)
PASSAGE = generate_text(102, 55)
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(2, 3000),
    10: generate_text(10, 20),
    11: "buy it now " * 40,
    12: None,
    20: generate_text(1, 200),
    21: replace_random_words(generate_text(1, 200), 1, 2),
    30: f"{generate_text(30, 100)}<{PASSAGE}>{generate_text(31, 100)}",
    31: f"{generate_text(32, 100)}({PASSAGE}){generate_text(33, 100)}",
    40: f"{generate_text(40, 100)} {ITEM}",
}


def make_documents(spark, rows):
    rows = [
        (doc_id, text, "xx", "site", text and len(text) or 0) for doc_id, text in rows
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    make_documents(spark, TEXTS.items()).write.parquet(
        table_path(data_dir, "documents")
    )
    create_small_dataframe(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        table_path(data_dir, "benchmark")
    )
    return data_dir


def test_each_stage_removes_its_target_defect(spark, corpus_dir):
    docs, doc_ids_by_stage = read_corpus_table(spark, corpus_dir, "documents"), []
    for name, stage_fn in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = stage(stage_fn(spark, docs, corpus_dir), name)
        assert output_df.dtypes == docs.dtypes
        docs = output_df
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [
        [1, 2, 20, 21, 30, 31, 40],
        [1, 2, 30, 31, 40],
        [1, 2, 30, 31, 40],
        [1, 2, 30, 31],
    ]
    expected = [
        (doc_id, TEXTS[doc_id].replace(PASSAGE, "")) for doc_id in doc_ids_by_stage[-1]
    ]
    assert sort_rows(docs) == sort_rows(make_documents(spark, expected))


def test_run_packs_remaining_documents(spark, corpus_dir):
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {1, 2, 30, 31}
    assert all(
        len(chunk.ids) == 4 * chunk.length and chunk.offset + chunk.length <= 2048
        for chunk in chunks
    )


@pytest.mark.parametrize(("place", "n_rows"), list(enumerate([3, 10, 9, 11, 11])))
def test_every_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, corpus_dir, place, n_rows
):
    _, stage_fn = corpus_pipeline.PIPELINE_STAGES[place]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 80)),
        (50, generate_text(2, 80)),
        (50, generate_text(2, 80)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows).replace("site", None).replace("xx", None)
    )
    result = stage_fn(spark, docs, corpus_dir)
    assert len(result.collect()) == n_rows
    assert stage_fn is corpus_pipeline.pack or result.dtypes == docs.dtypes
    assert stage_fn(spark, docs.limit(0), corpus_dir).collect() == []


def test_cli_writes_sequences_and_prints_stage_report(
    spark, corpus_dir, tmp_path, capsys
):
    corpus_pipeline.main(
        [
            corpus_dir,
            str(tmp_path / "sequences"),
            "--stages-dir",
            str(tmp_path / "stages"),
        ]
    )
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == {
        1,
        2,
        30,
        31,
    }
    assert "benchmark_decontamination" in capsys.readouterr().out
