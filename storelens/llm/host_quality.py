"""Document-level quality rules and host-level filtering by failure rate.

The observed failure rate is noisy for hosts with few documents. Rates are therefore shrunk towards
a beta prior fitted on all hosts (empirical Bayes), and a host is rejected only on strong evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import text_udf
from storelens.llm.rows import carry, restore_input_columns, text_bytes
from storelens.llm.words import WHITESPACE, TokenizedTexts
from storelens.plans.lookups import join_lookup_table
from storelens.runtime.staging import stage

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
# Lower and upper bounds on the prior strength, as an equivalent number of documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two (base rules) reject a document. The first four count against its host."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbol_pct: int = 10
    max_dup_lines_per_100_words: int = 3
    max_host_failure_rate: float = 0.5
    host_margin_sds: float = 2.0

    def base_failed(self) -> Column:
        too_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_pct * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | too_repetitive

    def any_failed(self) -> Column:
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_pct * F.col(
            "word_chars"
        )
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_lines_per_100_words * F.col("n_words")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_document_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `QUALITY_METRICS`, `base_failed`, `host_failure_rate`, `host_rejected` and `kept` to `docs`.

    The metrics count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words in repeated trigrams. A row is kept if it passes the base rules and its host is not
    rejected. Metrics are computed twice to avoid materialising the texts. If the output does not need the
    texts, materialise `compute_quality_metrics` without them and pass the result to `apply_quality_rules`.

    Null and empty texts have no words and fail, and long texts are not truncated. A null host has a null
    failure rate and is never rejected. Duplicate rows are counted and preserved. A value exactly at a
    threshold passes. Output columns overwrite input columns of the same name. Empty input returns no rows.
    """
    return apply_quality_rules(compute_quality_metrics(docs), host, rules)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` of each row's `text` to `docs`, overwriting columns of the same name."""
    metrics_udf = text_udf(
        _compute_text_metrics, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )
    rows = carry(docs, metrics_udf(text_bytes()).alias("measures"))
    return restore_input_columns(
        rows, **{name: F.col("measures")[name] for name in QUALITY_METRICS}
    )


def apply_quality_rules(
    doc_metrics: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the result columns of `evaluate_document_quality` to rows that already have `QUALITY_METRICS`."""
    rows = carry(
        doc_metrics,
        F.col("doc_id"),
        F.xxhash64(host).alias("host_key"),
        *map(F.col, QUALITY_METRICS),
    )
    host_quality = evaluate_host_quality(doc_metrics, host, rules).select(
        F.xxhash64("host").alias("host_key"), "rate", "rejected"
    )
    joined = join_lookup_table(rows, host_quality, ["host_key"], F.col("doc_id"))
    rejected = F.coalesce("rejected", F.lit(False))
    return restore_input_columns(
        joined,
        *QUALITY_METRICS,
        base_failed=rules.base_failed(),
        kept=~rules.base_failed() & ~rejected,
        host_failure_rate=F.col("rate"),
        host_rejected=rejected,
    )


def evaluate_host_quality(
    doc_metrics: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `n_docs`, `n_failed`, the posterior mean failure `rate` and a `rejected` flag for each `host`.

    A host is rejected if its rate exceeds both `max_host_failure_rate` and the corpus-wide rate by more than
    `host_margin_sds` posterior standard deviations.
    """
    docs_with_host = doc_metrics.select(
        F.col(host).alias("host"), *QUALITY_METRICS
    ).filter(F.col("host").isNotNull())
    host_counts = docs_with_host.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count_if(rules.any_failed()).alias("n_failed")
    )
    host_counts = stage(host_counts, "host-failures")
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    posterior_strength = F.col("n_docs") + prior_strength
    rate = (F.col("n_failed") + prior_mean * prior_strength) / posterior_strength
    margin = rules.host_margin_sds * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return host_counts.withColumns(
        {
            "rate": rate,
            "rejected": rate - margin > max(rules.max_host_failure_rate, prior_mean),
        }
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host failure rates by the method of moments.

    The between-host variance, net of sampling noise, gives the intraclass correlation of documents from
    the same host. In a beta-binomial model this equals 1 / (strength + 1).
    """
    n_docs = F.col("n_docs").cast("double")
    n_failed = F.col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sum_sq_rates = (
        host_counts.agg(
            F.count("*"),
            F.sum(n_docs),
            F.sum(n_failed),
            F.sum(n_docs * n_docs),
            F.sum(n_failed * n_failed / n_docs),
        ).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTHS
    mean = total_failed / total_docs if n_hosts else 0.0
    if n_hosts < 2 or total_docs == n_hosts:
        return mean, max_strength
    mean_sq_between = (weighted_sum_sq_rates - total_failed * mean) / (n_hosts - 1)
    mean_sq_within = (total_failed - weighted_sum_sq_rates) / (total_docs - n_hosts)
    if mean_sq_between <= mean_sq_within:
        return mean, max_strength
    effective_host_size = (total_docs - sum_sq_sizes / total_docs) / (n_hosts - 1)
    return mean, min(
        max(
            effective_host_size * mean_sq_within / (mean_sq_between - mean_sq_within),
            min_strength,
        ),
        max_strength,
    )


def _compute_text_metrics(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts)
    word_chars = [
        len(text.translate(None, WHITESPACE + _UTF8_CONTINUATIONS)) for text in texts
    ]
    n_symbols = [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
    n_dup_lines = [_count_dup_lines(text) for text in texts]
    columns = [
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeat_words(words),
    ]
    return pa.StructArray.from_arrays(columns, QUALITY_METRICS)


def _count_dup_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    shingle_starts, hashes = words.shingles(_REPEAT_WINDOW)
    text_salted_hashes = hashes + words.owners[shingle_starts].astype(np.uint64)
    _, inverse, counts = np.unique(
        text_salted_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.owners), bool)
    is_repeated[
        shingle_starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
