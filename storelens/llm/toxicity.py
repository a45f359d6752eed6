"""Detect toxic passages as the maximal scoring segments of a text's token log-odds.

A token's score is its log-odds between toxic and clean documents under a Dirichlet prior. In clean
text of n tokens, the number of segments scoring at least s is approximately Poisson with mean
K * n * exp(-decay * s) (Karlin and Altschul, 1990), so the maximum score follows a Gumbel
distribution. That mean is a passage's E-value, and the passage is significant if it is below one.
A document's evidence is the sum of -log E over its significant passages, and a logistic regression
fitted to the labels converts it to a probability.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import (
    KEY_COUNTS_SCHEMA,
    count_keys,
    broadcast_model,
    iter_text_chunks,
    text_udf,
)
from storelens.llm.rows import carry, restore_input_columns, text_bytes
from storelens.llm.segments import find_maximal_segments
from storelens.llm.words import TokenizedTexts, mix64, normalise, ngram_hashes
from storelens.runtime.staging import Stager, workspace

# The Dirichlet prior adds one pseudocount per token, split between the classes in proportion to their size.
_PRIOR_OCCURRENCES = 1.0
_MIN_LOG_ODDS = 1.0
# Minimum penalty for a neutral token, so that a passage ends after about fifty of them.
_MAX_NEUTRAL_SCORE = -0.1
_STEM_BYTES = (4, 6)
_MINHASH_BANDS = 4
_SEGMENT_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "log_odds": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic tokens and the calibration parameters that map segment scores to a probability."""

    tokens: np.ndarray
    log_odds: np.ndarray
    neutral: float
    log_k: float = 0.0
    decay: float = 1.0
    intercept: float = -3.0
    slope: float = 0.0

    def word_scores(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the word scores for each text, taking the maximum over each word and its stems."""
        words = TokenizedTexts([normalise(text) for text in texts])
        scores = np.full(len(words.hashes), self.neutral)
        for token_hashes in _token_forms(words) if len(self.tokens) else ():
            vocab_indices = np.searchsorted(self.tokens[:-1], token_hashes)
            matched = np.flatnonzero(self.tokens[vocab_indices] == token_hashes)
            scores[matched] = np.maximum(
                scores[matched], self.log_odds[vocab_indices[matched]]
            )
        return np.split(scores, words.bounds[1:-1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_tokens: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Samples up to `max_examples` labels by ID hash and keeps the `max_tokens` most significant tokens.
    Exact and near duplicates count once. Labels containing nulls are ignored, and conflicting labels
    resolve to toxic. If either class has no examples, the model flags nothing as toxic.
    """
    with workspace(docs.sparkSession, "toxicity") as stager:
        examples = _deduplicate_examples(
            stager(_sample_labelled_examples(docs, labels, max_examples), "examples"),
            stager,
        )
        model = _fit_token_log_odds(examples, max_tokens, stager)
        if not len(model.tokens):
            return model
        scanned = stager(
            examples.select("toxic", _scan_segments(examples, model).alias("scan")),
            "scanned",
        )
        return _fit_probabilities(
            scanned, _fit_extreme_values(scanned.filter(~F.col("toxic")), model)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the significant `passages` to each row, based on its full `text`.

    Each passage has `start` and `stop` word offsets, `log_odds` and `e_value`. Ties resolve to the
    shorter passage. Null and empty texts have no passages and get the same baseline score as any text
    without passages. Duplicate rows are preserved. Output columns overwrite input columns of the same
    name, and empty input returns an empty DataFrame.
    """
    scanned = carry(docs, _scan_segments(docs, model).alias("scan"))
    significant = F.filter(
        "scan.segments", lambda segment: _neg_log_e_value(segment, model) > 0
    )
    passages = F.transform(
        significant,
        lambda segment: segment.withField(
            "e_value", F.exp(-_neg_log_e_value(segment, model))
        ),
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * _evidence_score(model)))
    return restore_input_columns(scanned, score=score, passages=passages)


def _scan_segments(df: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(df.sparkSession, model)

    def scan(texts: list[bytes]) -> pa.Array:
        results = [
            (len(scores), find_maximal_segments(scores))
            for scores in model_broadcast.value.word_scores(texts)
        ]
        return pa.array(
            results,
            pa.struct(
                {"n_words": pa.int64(), "segments": pa.list_(_SEGMENT_ARROW_TYPE)}
            ),
        )

    schema = "n_words long, segments array<struct<start: long, stop: long, log_odds: double>>"
    return text_udf(scan, schema)(text_bytes())


def _neg_log_e_value(segment: Column, model: ToxicityModel) -> Column:
    """Return the negative log of a segment's E-value."""
    return model.decay * segment["log_odds"] - model.log_k - F.log("scan.n_words")


def _evidence_score(model: ToxicityModel) -> Column:
    evidence = F.transform(
        "scan.segments",
        lambda segment: F.greatest(_neg_log_e_value(segment, model), F.lit(0.0)),
    )
    return F.log1p(_array_sum(evidence))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _token_forms(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash each word and its prefix stems to cover unseen inflections. The lowest bit is reserved for the label."""
    stems = [
        mix64(mix64(words.heads(n_bytes)) + np.uint64(n_bytes << 32))
        for n_bytes in _STEM_BYTES
    ]
    return [token_hashes << np.uint64(1) for token_hashes in (words.hashes, *stems)]


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter(F.col("toxic").isin(0, 1))
    )
    labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    sampled_labels = (
        labels.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def _deduplicate_examples(examples: DataFrame, stager: Stager) -> DataFrame:
    """Drop examples that share a MinHash band with a lower `doc_id`, so duplicates do not bias token counts."""
    bands = examples.select(
        "doc_id",
        F.explode(text_udf(_minhash_bands, "array<long>")(text_bytes())).alias("band"),
    )
    first_per_band = bands.groupBy("band").agg(F.min("doc_id").alias("doc_id"))
    canonical_ids = stager(
        first_per_band.groupBy("doc_id")
        .count()
        .filter(F.col("count") >= _MINHASH_BANDS),
        "originals",
    )
    return examples.join(F.broadcast(canonical_ids), "doc_id", "left_semi")


def _minhash_bands(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts)
    multipliers = mix64(
        np.arange(1, 2 * _MINHASH_BANDS + 1, dtype=np.uint64)
    ) | np.uint64(1)
    bands = []
    for hashes in np.split(words.hashes, words.bounds[1:-1]):
        shingles = ngram_hashes(hashes, min(max(len(hashes), 1), 4))
        signature = np.multiply.outer(multipliers, shingles).min(
            axis=1, initial=2**64 - 1
        )
        bands.append(ngram_hashes(signature, 2)[::2].view(np.int64))
    return pa.array(bands)


def _fit_token_log_odds(
    examples: DataFrame, max_tokens: int, stager: Stager
) -> ToxicityModel:
    """Estimate log-odds for tokens significantly more common in toxic text, and one neutral score for the rest."""
    counts = examples.select("toxic", text_bytes()).mapInArrow(
        lambda batches: count_keys(_iter_labelled_tokens(batches)), KEY_COUNTS_SCHEMA
    )
    is_toxic = F.col("key").bitwiseAND(1)
    counts = counts.groupBy((F.col("key") - is_toxic).alias("token")).agg(
        F.sum(is_toxic * F.col("n")).alias("toxic"),
        F.sum((1 - is_toxic) * F.col("n")).alias("clean"),
    )
    counts = stager(counts, "token-counts")
    n_tokens, total_toxic, total_clean = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), _MAX_NEUTRAL_SCORE)

    toxic_share = total_toxic / (total_toxic + total_clean)
    classes = [(F.col("toxic"), toxic_share), (F.col("clean"), 1 - toxic_share)]
    log_toxic, log_clean = (
        F.log(observed / class_share + _PRIOR_OCCURRENCES)
        for observed, class_share in classes
    )
    total = F.col("toxic") + F.col("clean")
    # Correct for multiple testing: the log-likelihood ratio against equal rates must reach log(n_tokens).
    significance = sum(
        F.zeroifnull(observed * F.log(observed / (total * class_share)))
        for observed, class_share in classes
    )
    vocab = counts.withColumn("log_odds", log_toxic - log_clean)
    vocab = vocab.filter(
        (F.col("log_odds") >= _MIN_LOG_ODDS) & (significance >= float(np.log(n_tokens)))
    )
    vocab = vocab.orderBy(significance.desc(), "token").limit(max_tokens).toArrow()

    tokens = vocab["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    toxic_oov_rate = 1 - vocab["toxic"].to_numpy().sum() / (total_toxic + 1)
    clean_oov_rate = 1 - vocab["clean"].to_numpy().sum() / (total_clean + 1)
    neutral_score = min(
        float(np.log(toxic_oov_rate / clean_oov_rate)), _MAX_NEUTRAL_SCORE
    )
    return ToxicityModel(
        tokens[order], vocab["log_odds"].to_numpy()[order], neutral_score
    )


def _iter_labelled_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield token hashes for each text's distinct words, with the text's label packed into the lowest bit."""
    for labels, texts in iter_text_chunks(batches):
        words = TokenizedTexts([normalise(text) for text in texts])
        is_toxic = labels["toxic"].to_numpy(zero_copy_only=False)[words.owners]
        unique_indices = np.unique(
            words.hashes + words.owners.astype(np.uint64), return_index=True
        )[1]
        for token_hashes in _token_forms(words):
            yield (token_hashes | is_toxic)[unique_indices]


def _fit_extreme_values(
    clean_examples: DataFrame, model: ToxicityModel
) -> ToxicityModel:
    """Estimate K and decay from clean text, smoothed with one pseudo-segment at the theoretical score of one."""
    text_stats = [
        F.col("scan.n_words"),
        F.size("scan.segments"),
        _array_sum(F.col("scan.segments.log_odds")),
    ]
    n_words, n_segments, total_score = clean_examples.agg(
        *(1 + F.zeroifnull(F.sum(stat)) for stat in text_stats)
    ).first()
    return replace(
        model, log_k=float(np.log(n_segments / n_words)), decay=n_segments / total_score
    )


def _fit_probabilities(scanned: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression of the label on the evidence, using Newton's method and Platt's smoothed targets."""
    histogram = scanned.groupBy(
        F.round(_evidence_score(model), 2).alias("evidence"), "toxic"
    ).count()
    evidence, is_toxic, counts = np.array(sorted(histogram.collect()), float).T
    n_toxic = counts @ is_toxic
    n_clean = counts @ (1 - is_toxic)
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    ridge = 0.1
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-weights @ features))
        hessian = features * (
            counts * predicted * (1 - predicted)
        ) @ features.T + ridge * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features @ (counts * (predicted - targets)) + ridge * weights
        ).clip(-1, 1)
    return replace(
        model, intercept=float(weights[0]), slope=max(float(weights[1]), 0.0)
    )
