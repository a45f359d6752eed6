"""Test maximal segments against a brute-force reference, and toxicity scores on held-out documents.

The "toxic" words are made-up nonsense.
"""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.llm.segments import find_maximal_segments
from storelens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grolk", "snarbix", "thrumple"]


def best_segments(scores, low, high):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on either side of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    total, _, start, stop = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *best_segments(scores, low, start),
        (start, stop, total),
        *best_segments(scores, stop, high),
    ]


def make_labelled_documents(spark, seeds, extra_rows=()):
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        words = generate_text(seed, 30 + seed % 200).split()
        for insult in rng.sample(INSULTS, 2) if seed % 5 == 0 else ():
            words.insert(rng.randrange(len(words)), insult)
        rows.append((seed, " ".join(words), int(seed % 5 == 0)))
    return documents(spark, [*rows, *extra_rows], "toxic int")


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = f"bystander {generate_text(9000, 300)} grolk snarbix"
    edge_cases = [
        (1000 + n, replace_random_words(duplicated_text, n, n % 2), 1)
        for n in range(40)
    ]
    edge_cases += [
        (None, "grolk", 0),
        (2000, None, 1),
        (2001, "grolk", None),
        (2002, "", 0),
        (2002, "", 1),
    ]
    docs = make_labelled_documents(spark, range(300), edge_cases)
    return fit_toxicity_model(docs, docs)


@settings(deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == best_segments(
        scores, 0, len(scores)
    )


def test_classifies_held_out_documents_correctly(spark, model):
    scored = score_toxicity(
        make_labelled_documents(spark, range(500, 700)), model
    ).collect()
    assert all((row.score >= 0.5) == row.toxic for row in scored)


def test_locates_passages_in_long_texts_regardless_of_case_and_suffix(spark, model):
    text = f"{generate_text(1, 500)} GROLK, you snarbixes! {generate_text(2, 100_000)} thrumple grolk snarbix thrumple"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [(passage.start, passage.stop) for passage in row.passages] == [
        (500, 503),
        (100_503, 100_507),
    ]
    assert row.passages[1].e_value < row.passages[0].e_value < 1 and row.score > 0.5


def test_edge_cases_and_neutral_words_from_duplicated_toxic_text_score_as_clean(
    spark, model
):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "bystander", "bystander"]]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [row.passages for row in scored] == [[]] * len(rows)
    [score] = {row.score for row in scored}
    assert 0 < score < 0.1


@pytest.mark.parametrize(
    "seeds", [[], [1, 2], [5, 10]], ids=["no rows", "all clean", "all toxic"]
)
def test_predicts_clean_when_training_data_lacks_a_class(spark, seeds):
    docs = make_labelled_documents(spark, seeds)
    scored = score_toxicity(docs, fit_toxicity_model(docs, docs)).collect()
    assert [row.score < 0.5 for row in scored] == [True] * len(seeds)
