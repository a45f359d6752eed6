"""Test packing plans against known bounds, and packed sequences against per-document tokenization."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storelens.llm.configuration_lp import (
    plan_sequences,
    price_configurations,
    solve_relaxation,
)
from storelens.llm.packing import assemble_sequences, pack_documents
from storelens.llm.tokenizer import TextEncoder, default_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(default_tokenizer_path())


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*" \n\t\xa0\x1c\x85'sdé1²文🙂!\0", "  ", "ll", "the", "<|endoftext|>"]
        )
    ).map("".join)
)
def test_fast_encoder_matches_reference_tokenizer(encoder, plain_ids, text):
    assert encoder.encode(text.encode()).tolist() == plain_ids(text)


def test_chunked_encoding_of_long_text_preserves_token_ids(encoder, plain_ids):
    text = generate_text(1, 30_000) + " " * 140_000 + generate_text(2, 10)
    assert encoder.encode(text.encode()).tolist() == plain_ids(text)


def test_other_tokenizer_types_match_reference():
    path = default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
    expected = (
        Tokenizer.from_file(path).encode("Some Words", add_special_tokens=False).ids
    )
    assert TextEncoder(path).encode(b"Some Words").tolist() == expected


def test_pricing_finds_optimal_knapsack_solution():
    prices = np.zeros(11)
    prices[[3, 4, 7]] = 3.0, 4.2, 7.1
    assert price_configurations(prices, 2) == [(4, 3, 3), (7, 3)]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=24))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert 0 < sum(configuration) <= len(counts) and n_sequences > 0
        assigned.update(
            {
                length: count * n_sequences
                for length, count in Counter(configuration).items()
            }
        )
    assert assigned == Counter(dict(enumerate(counts, start=1)))


def test_lp_beats_best_fit_decreasing_on_classic_worst_case():
    # Best-fit decreasing needs 11,000 sequences for this input; the optimum is 9,000.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert plan_sequences(demand).total() == 9000


@pytest.mark.parametrize(
    "counts, fewest",
    [
        ({1100: 3000, 680: 3000}, 3000),
        ({1030: 4000, 510: 4000, 500: 4000}, 4000),
        ({1100: 3000, 680: 9000}, 5000),
    ],
)
def test_packs_skewed_lengths_optimally(counts, fewest):
    demand = np.zeros(2049, np.int64)
    demand[list(counts)] = list(counts.values())
    assert sum(solve_relaxation(demand).values()) == pytest.approx(fewest)
    assert plan_sequences(demand).total() == fewest


def test_packs_typical_lengths_with_negligible_padding():
    lengths = np.random.default_rng(1).lognormal(4.5, 1, 100_000).astype(int) % 512 + 1
    demand = np.bincount(lengths, minlength=513)
    lower_bound = lengths.sum() / 512
    assert sum(solve_relaxation(demand).values()) < 1.001 * lower_bound
    assert plan_sequences(demand).total() < 1.001 * lower_bound


def test_sequences_preserve_token_ids_of_edge_case_rows(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(1, 5000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (5, "same id"),
        *[(99, "repeated row")] * 30,
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text or ""), 0]
        stops = range(len(ids), 0, -64)[::-1]
        expected += [
            (doc_id, n, max(stop - 64, 0), ids[max(stop - 64, 0) : stop])
            for n, stop in enumerate(stops)
        ]

    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in pieces_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) == sum(len(ids) for *_, ids in expected)
    assert len(sizes) <= sum(sizes) / 64 + 2


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []
