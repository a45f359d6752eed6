"""Test quality metrics against brute force, and host filtering on hosts of known quality."""

import re
from collections import Counter

import numpy as np
import pytest

from storelens.llm.host_quality import (
    QUALITY_METRICS,
    fit_beta_prior,
    evaluate_document_quality,
)
from storelens.runtime import staging
from storelens.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def brute_force(text):
    """Return a text's quality metrics and whether it fails the base rules."""
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *metrics, n_repeated, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def test_edge_case_metrics_match_brute_force(spark):
    words = [f"w{i}" for i in range(45)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \nx\n \nx\r\nX",
        "<b>#1 & 50%</b>|$*",
        "p q r",
        "p q r",
        generate_text(1, 200_000),
    ]
    texts += [
        generate_text(2, 49),
        generate_text(2, 50),
        " ".join(words + words[:15]),
        " ".join(words + words[:16]),
    ]
    rows = [
        (i // 2 or None, text, None if i % 3 else "host")
        for i, text in enumerate(texts)
    ]
    result_df = evaluate_document_quality(
        with_conflicting_columns(documents(spark, rows, "source string"))
    )
    expected = [
        (doc_id, *brute_force(text), not brute_force(text)[-1])
        for doc_id, text, _ in rows
    ]
    assert sort_rows(
        result_df.select("doc_id", *QUALITY_METRICS, "base_failed", "kept")
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_limit", [staging.MAX_BROADCAST_ROWS, 0])
def test_rejects_good_documents_only_from_hosts_with_enough_failures(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_limit)
    host_counts = {
        "large": (150, 10),
        "spam": (4, 36),
        "unlucky": (1, 2),
        None: (2, 20),
    }
    host_counts |= {f"site{i}": (15, i % 3) for i in range(8)}
    labels = [
        (host, is_good)
        for host, (n_good, n_bad) in host_counts.items()
        for is_good in [True] * n_good + [False] * n_bad
    ]
    rows = [
        (i, generate_text(i, 80 if is_good else 5), host)
        for i, (host, is_good) in enumerate(labels)
    ]
    results = evaluate_document_quality(
        documents(spark, rows, "source string")
    ).collect()
    kept_counts = Counter(row.source for row in results if row.kept)
    assert kept_counts == {
        host: n_good for host, (n_good, _) in host_counts.items() if host != "spam"
    }
    rates = {row.source: row.host_failure_rate for row in results}
    assert (
        rates["large"] < rates["unlucky"] < 2 / 3 < rates["spam"] < 0.9
        and rates[None] is None
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3000)
    host_counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, len(sizes))).tolist()
    )
    prior = fit_beta_prior(
        create_small_dataframe(spark, list(host_counts), "n_docs long, n_failed long")
    )
    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_document_quality(documents(spark, [], "source string")).collect() == []
    )
