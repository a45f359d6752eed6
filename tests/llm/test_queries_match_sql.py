"""Compare the exact corpus queries with their SQL, on the sample corpus and a synthetic one with bad sources."""

import duckdb
import pytest

from storelens.llm import queries, queries_sql
from storelens.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    texts_by_source = {
        None: [*EDGE_CASE_TEXTS, "TWO  words", "x\n \nx\n \nx\r\nX", "a a a a"],
        "large": [generate_text(seed, 120) for seed in range(60)],
        "mirror": [
            replace_random_words(generate_text(1, 120), seed, seed % 4)
            for seed in range(20)
        ],
        "spam": [
            generate_text(100, 80),
            *["buy it now " * 30] * 20,
            *(generate_text(seed, 60) + "#" * 99 for seed in range(20)),
        ],
    }
    rows = [
        (text, source) for source, texts in texts_by_source.items() for text in texts
    ]
    data_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "source string"
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    return data_dir


@pytest.mark.parametrize("folder_name", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.document_quality, queries_sql.DOCUMENT_QUALITY, id="quality"
        ),
        pytest.param(
            queries.near_duplicate_classes,
            queries_sql.NEAR_DUPLICATE_CLUSTERS,
            id="near-duplicates",
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, folder_name, query, statement):
    data_dir = request.getfixturevalue(folder_name)
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(table_path(data_dir, "documents")).toArrow()
        )
        assert_same_rows(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_drops_valid_document_from_rejected_source(spark, odd_corpus_dir):
    quality_df = queries.document_quality(spark, odd_corpus_dir)
    assert quality_df.filter("host_rejected").count() == 41
    assert (
        quality_df.filter("NOT base_failed AND NOT kept AND n_symbols = 0").count() == 1
    )
