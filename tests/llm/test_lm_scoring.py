"""Test cross-entropy difference scores against a pure-Python n-gram model."""

from collections import Counter
from math import log2

import pytest

from storelens.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, order, weight):
    """Yield each row's id, token count and cross-entropy under the target and background models."""
    texts = [(text or "").encode().lower().split() for _, text, _ in rows]
    target_word_counts = Counter(
        word for words, row in zip(texts, rows) if row[2] for word in words
    )
    vocab_size = 1 + sum(count > 1 for count in target_word_counts.values())
    texts = [
        tuple(word if target_word_counts[word] > 1 else None for word in words)
        for words in texts
    ]
    ngrams = [
        Counter(
            text[end - n : end]
            for end in range(1, len(text) + 1)
            for n in range(min(order, end) + 1)
        )
        for text in texts
    ]
    target = sum(
        (doc_counts for doc_counts, row in zip(ngrams, rows) if row[2]), Counter()
    )
    background = sum(ngrams, Counter())

    def compute_entropy(text, counts, scale):
        loss = 0
        for end in range(1, len(text) + 1):
            prob = 1 / vocab_size
            for n in range(1, min(order, end) + 1):
                ngram = text[end - n : end]
                prior = weight if n > 1 else vocab_size
                prob = (scale * counts[ngram] + prior * prob) / (
                    scale * counts[ngram[:-1]] + prior
                )
            loss -= log2(prob)
        return loss / len(text) if text else None

    for (doc_id, _, is_target), text, doc_counts in zip(rows, texts, ngrams):
        target_entropy = compute_entropy(
            text, target - doc_counts if is_target else target, 1
        )
        yield doc_id, len(text), target_entropy, compute_entropy(
            text, background - doc_counts, target[()] / background[()]
        )


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_rows_across_blocks_match_brute_force(spark, many_partitions, order):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        *(generate_text(n, n, SYLLABLES[:3]).title() for n in range(40)),
    ]
    rows = [(n, text, [True, False, None][n % 3]) for n, text in enumerate(texts)]
    rows += [(None, "ba de", True), rows[-1], rows[-2]]
    docs_df = with_conflicting_columns(documents(spark, rows, "in_target boolean"))
    scored = cross_entropy_difference(
        docs_df, order=order, backoff_weight=5, block_tokens=300
    ).collect()
    actual, expected = (
        sorted(results, key=lambda row: str(row[0]))
        for results in (scored, brute_force(rows, order, 5))
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:4] == pytest.approx(expected_row)
        assert row.score == (
            row.target_entropy - row.background_entropy if row.n_tokens else None
        )


@pytest.mark.parametrize("order, broadcast_words", [(2, 0), (3, 20)])
def test_vocabulary_includes_words_beyond_broadcast_limit(
    spark, many_partitions, order, broadcast_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 2 * n, SYLLABLES[:6]) for n in range(40)),
    ]
    rows = [(n, text, n % 2 == 0) for n, text in enumerate(texts)]
    docs_df = documents(spark, rows, "in_target boolean")
    scored = cross_entropy_difference(
        docs_df, order=order, broadcast_words=broadcast_words, block_tokens=100
    ).collect()
    for row, expected_row in zip(
        sorted(scored), brute_force(rows, order, 200), strict=True
    ):
        assert row[:4] == pytest.approx(expected_row)


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rows = [
        (
            n,
            generate_text(n, 100, SYLLABLES[:4] if n % 2 else SYLLABLES[2:8]),
            n % 4 == 1,
        )
        for n in range(80)
    ]
    scores = dict(
        cross_entropy_difference(documents(spark, rows, "in_target boolean"))[
            "doc_id", "score"
        ].collect()
    )
    assert (
        max(scores[n] for n in range(3, 80, 4))
        < 0
        < min(scores[n] for n in range(0, 80, 2))
    )


def test_scores_are_zero_without_target_text(spark):
    docs_df = documents(
        spark, [(1, "a b a b", False), (2, "", True)], "in_target boolean"
    )
    assert dict(cross_entropy_difference(docs_df)["doc_id", "score"].collect()) == {
        1: 0,
        2: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(documents(spark, [], "in_target boolean")).collect()
        == []
    )
