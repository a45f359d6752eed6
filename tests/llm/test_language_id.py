"""Test the GRU's gradients and its accuracy on held-out texts in synthetic languages."""

import numpy as np
import pytest

from storelens.llm.gru import PADDING, BiGru
from storelens.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpora import (
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

# The first two languages have the same letter frequencies, so only letter order distinguishes them.
LANGUAGES = {
    "forth": ["abc", "def", "ghi"],
    "back": ["cba", "fed", "ihg"],
    "wide": ["жи", "ша", "ду"],
}


def make_labelled_documents(spark, seeds):
    rows = [
        (seed, generate_text(seed, 10 + seed % 40, LANGUAGES[lang]), lang)
        for seed in seeds
        for lang in LANGUAGES
    ]
    return documents(spark, rows, "lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = documents(
        spark, [(1, None, "none"), (2, "", "none"), (3, "abc", None)], "lang string"
    )
    return fit_language_model(
        make_labelled_documents(spark, range(40)).union(invalid_df), n_steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = BiGru.random(3, 2, rng, np.float64)
    windows = rng.integers(0, 3, (6, 4))
    labels = rng.integers(0, 2, (6, 4))
    windows[4:, 0] = PADDING
    for weights, gradient in zip(
        network.weights, network.loss_and_gradients(windows, labels)[1], strict=True
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = network.loss_and_gradients(windows, labels)[0]
        weights -= 2 * perturbation
        loss_minus = network.loss_and_gradients(windows, labels)[0]
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-5, abs=0
        )


def test_predicts_language_of_held_out_texts(spark, model):
    predictions = identify_languages(
        make_labelled_documents(spark, range(100, 130)), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_labels_every_byte_and_pools_over_full_text(model):
    prefix = generate_text(1, 300, LANGUAGES["forth"]).encode()
    body = generate_text(2, 20_000, LANGUAGES["back"]).encode()
    labels = model.label_bytes(prefix + body)
    assert len(labels) == len(prefix + body)
    assert labels[: len(prefix)].count("forth") > 0.95 * len(prefix)
    assert model.predict([prefix + body])[0][0] == "back"


def test_padding_and_batching_do_not_affect_probabilities(model):
    unpadded = model.network.probabilities(np.array(list(b"abc fed"))[:, None]).mean(
        axis=(0, 2)
    )
    assert model.pooled([b"cba" * 99, b"abc fed", b""])[1] == pytest.approx(
        unpadded, abs=1e-5
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, "жиша", "wide"),
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 !? 🙂", "und"),
    ]
    rows += [(4, "ABCDEF", "forth")] * 2
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, rows, "lang string")), model
    )
    assert sort_rows(result_df.select("doc_id", "text", "lang_pred")) == sort_rows(rows)
    assert all((row.score == 0) == (row.lang == "und") for row in result_df.collect())


def test_model_is_independent_of_partitioning(spark):
    docs_df = make_labelled_documents(spark, range(60))
    model_a, model_b = (
        fit_language_model(docs_df.repartition(n), max_examples=30, n_steps=2)
        for n in (1, 7)
    )
    assert np.array_equal(model_a.network.read_out, model_b.network.read_out)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_labelled_documents(spark, [])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert model.predict([b"abc"]) == [("und", 0)]
