"""Language identification with a byte-level bidirectional GRU.

Texts are split into windows of `WINDOW_BYTES`, the sequence length used in training, so that long
and short texts can be batched together. The network predicts language probabilities for every byte,
and these are mean-pooled to get the document's probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.batches import (
    expand_ragged_indices,
    offsets,
    broadcast_model,
    text_udf,
)
from storelens.llm.gru import PADDING, BiGru
from storelens.llm.rows import carry, restore_input_columns, text_bytes
from storelens.sources.tables import create_small_dataframe

UNDETERMINED = "und"
WINDOW_BYTES = 96
EXCERPT_CHARS = 512

_LETTER = regex.compile(r"\p{L}")
_TRAINING_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its label indices."""

    languages: tuple[str, ...]
    network: BiGru

    def pooled(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, windows in _iter_window_batches(texts):
            valid_mask = (windows != PADDING).astype(np.float32)
            np.add.at(
                totals,
                text_indices,
                np.einsum(
                    "plw,pw->wl", self.network.probabilities(windows), valid_mask
                ),
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)

    def label_bytes(self, text: bytes) -> list[str]:
        """Return the most likely language for each byte, showing where a text switches language."""
        labels = []
        for _, windows in _iter_window_batches([text]):
            labels += (
                self.network.probabilities(windows)
                .argmax(axis=1)
                .T[windows.T != PADDING]
                .tolist()
            )
        return [self.languages[label] for label in labels]

    def predict(self, texts: Sequence[bytes]) -> list[tuple[str, float]]:
        """Return the most likely language and its pooled probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        return [
            (
                (self.languages[probs.argmax()], probs.max())
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, probs in zip(texts, self.pooled(texts))
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8192,
    n_units: int = 16,
    n_steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows with a null in either or an empty text.

    Training uses at most `max_examples` excerpts of `EXCERPT_CHARS` characters, with an equal quota per
    language. Sampling is by text hash, so the model does not depend on how the rows are partitioned,
    and duplicates count once.
    """
    examples = _sample_excerpts(labelled_docs, max_examples)
    languages, labels = np.unique(
        [language for language, _ in examples], return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = BiGru.random(n_units, len(languages), rng)
    if len(languages) > 1:
        network.train(
            _iter_training_batches([excerpt for _, excerpt in examples], labels, rng),
            n_steps,
        )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1) to every row of `docs`, using only the full `text` as input.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are preserved. Output columns
    overwrite existing columns of the same name, and empty input returns an empty DataFrame.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    predict = text_udf(
        lambda texts: pa.array(model_broadcast.value.predict(texts), result_type),
        "lang_pred string, score double",
    )
    predictions = carry(docs, predict(text_bytes()).alias("found"))
    return restore_input_columns(
        predictions, lang_pred=F.col("found.lang_pred"), score=F.col("found.score")
    )


def _sample_excerpts(
    labelled_docs: DataFrame, max_examples: int
) -> list[tuple[str, bytes]]:
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & (F.col("text") != "")
    )
    valid_docs = valid_docs.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(2**53)))
    language_counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_examples + 1)
        .collect()
    )
    if len(language_counts) > max_examples:
        raise ValueError(f"there are more languages than max_examples ({max_examples})")
    quota = max_examples // max(len(language_counts), 1)
    # Pre-filter so that only about twice the quota is shuffled per language, however common the language is.
    thresholds = [
        (language, 2.0**53 * 2 * quota / count) for language, count in language_counts
    ]
    sampled = valid_docs.join(
        F.broadcast(
            create_small_dataframe(
                labelled_docs.sparkSession, thresholds, "lang string, cut double"
            )
        ),
        "lang",
    )
    start = 1 + F.col("draw") % F.greatest(
        F.length("text") - EXCERPT_CHARS + 1, F.lit(1)
    )
    excerpt = F.substring("text", start, EXCERPT_CHARS).cast("binary").alias("excerpt")
    sampled = (
        sampled.filter(F.col("draw") < F.col("cut"))
        .select("lang", "draw", excerpt)
        .distinct()
    )
    ranked = sampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return sorted(
        (row.lang, bytes(row.excerpt))
        for row in ranked.filter(F.col("rank") <= quota).collect()
    )


def _iter_training_batches(
    excerpts: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield language-balanced batches of random windows. A quarter of the windows switch excerpt partway through."""
    symbols, bounds = _encode_texts(excerpts)
    weights = 1 / np.bincount(labels)[labels]
    positions = np.arange(WINDOW_BYTES)[:, None]
    while True:
        indices = rng.choice(
            len(excerpts), _TRAINING_BATCH_SIZE, p=weights / weights.sum()
        )
        stops = bounds[indices + 1]
        starts = rng.integers(
            bounds[indices],
            np.maximum(stops - WINDOW_BYTES, bounds[indices]),
            endpoint=True,
        )
        windows = _extract_windows(symbols, starts, stops)
        switch_mask = positions > rng.integers(
            0, 4 * WINDOW_BYTES, _TRAINING_BATCH_SIZE
        )
        yield (
            np.where(switch_mask, np.roll(windows, 1, axis=1), windows),
            np.where(switch_mask, np.roll(labels[indices], 1), labels[indices]),
        )


def _iter_window_batches(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, windows) batches that cover every byte exactly once."""
    symbols, bounds = _encode_texts(texts)
    text_indices, window_indices = expand_ragged_indices(
        -(-np.diff(bounds) // WINDOW_BYTES)
    )
    starts = bounds[text_indices] + window_indices * WINDOW_BYTES
    stops = bounds[text_indices + 1]
    for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        yield text_indices[batch_slice], _extract_windows(
            symbols, starts[batch_slice], stops[batch_slice]
        )


def _encode_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts).lower(), np.uint8), offsets(
        [len(text) for text in texts]
    )


def _extract_windows(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < stops, symbols.take(positions, mode="clip"), np.int16(PADDING)
    )


def _has_letter(text: bytes) -> bool:
    return _LETTER.search(text.decode(errors="replace")) is not None
