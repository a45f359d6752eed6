"""Test the corpus queries on the sample tables, using brute-force references or held-out documents."""

import hashlib
import os
import re
import zlib
from statistics import mean

import numpy as np
import pytest
from tokenizers import Tokenizer

from storelens.llm import queries
from storelens.llm.tables import read_corpus_table
from storelens.llm.tokenizer import default_tokenizer_path
from tests.llm import test_host_quality, test_jaccard_join, test_repeats
from tests.llm.corpora import documents, generate_text, sort_rows


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def collect_texts(spark, data_dir):
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def test_every_page_gets_a_verdict(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages")
    classified_pages = (
        queries.classify_urls(spark, sample_dir).join(pages, "page_id").collect()
    )
    assert len(classified_pages) == pages.count()
    for page in classified_pages:
        assert (
            page.url.lower()
            .partition("://")[2]
            .startswith((page.host + page.path).lower())
        )
        if re.search(
            r"(?<!www\.)example\.com/en/|\.net/(es|fr)/", page.host + page.path
        ):
            assert page.rule and page.verdict == "block"


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.predict_document_languages(spark, sample_dir)
        .join(labels, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert mean(row.lang == row.lang_pred for row in rows if row.held_out) > 0.98


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, sample_dir):
    items = [
        item.text.casefold()
        for item in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in collect_texts(spark, sample_dir)
    ]
    flagged_df = queries.detect_benchmark_contamination(spark, sample_dir)
    assert sort_rows(flagged_df.select("doc_id", "contaminated")) == sort_rows(expected)


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        queries.score_document_toxicity(spark, sample_dir)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert mean(row.predicted == row.toxic for row in rows) > 0.97


def test_near_duplicate_classes_match_brute_force(spark, small_dir):
    expected = test_jaccard_join.brute_force(collect_texts(spark, small_dir), 4, 85)
    assert sort_rows(queries.near_duplicate_classes(spark, small_dir)) == sort_rows(
        expected
    )


def test_packing_preserves_tokens_and_fills_sequences(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    ids = {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in collect_texts(spark, small_dir)
    }
    chunks = queries.compute_packing_layout(spark, small_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) < n_tokens / 2048 + 2


def test_low_quality_documents_have_lower_target_similarity(spark, sample_dir):
    scores = queries.score_target_similarity(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    score_by_quality = dict(scores.groupBy("quality").avg("score").collect())
    assert score_by_quality[1] + 0.3 < score_by_quality[0]


def test_repeat_removal_matches_brute_force(spark, small_dir):
    rows = collect_texts(spark, small_dir)
    n_repeated = {
        doc_id: size - len(kept_bytes)
        for doc_id, size, _, kept_bytes in test_repeats.brute_force(rows, 200)
    }
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_repeated[doc_id],
        )
        for doc_id, size, spans, kept_bytes in test_repeats.brute_force(rows, 400)
    ]
    assert sort_rows(queries.summarise_repeat_removal(spark, small_dir)) == sort_rows(
        expected
    )


def test_reports_repeats_below_removal_threshold(spark, tmp_path):
    short = generate_text(1, 51)
    long = generate_text(2, 120)
    n_short = len(short.encode())
    n_long = len(long.encode())
    assert n_short < 400 < n_long
    passages = [short, short, long, long, generate_text(3, 51)]
    rows = [
        (n, f"{generate_text(10 + n, 80)}{n}{passage}{n}{generate_text(20 + n, 80)}")
        for n, passage in enumerate(passages)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.summarise_repeat_removal(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated"
    )
    assert sort_rows(result) == [
        (0, 0, n_short),
        (1, 0, n_short),
        (2, n_long, n_long),
        (3, n_long, n_long),
        (4, 0, 0),
    ]


def test_document_quality_matches_brute_force(spark, sample_dir):
    metrics = [
        (doc_id, *test_host_quality.brute_force(text))
        for doc_id, text in collect_texts(spark, sample_dir)
    ]
    quality_df = queries.document_quality(spark, sample_dir).drop(
        "host_failure_rate", "host_rejected"
    )
    assert sort_rows(quality_df) == sort_rows((*row, not row[-1]) for row in metrics)
