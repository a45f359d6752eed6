"""Test fingerprints and the Hamming index against brute force, and contamination detection on synthetic documents."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from storelens.llm.decontamination import MatchRules, flag_contamination, choose_window
from storelens.llm.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints
from storelens.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return create_small_dataframe(spark, list(rows), "item_id long, text string")


@pytest.mark.parametrize("size", [1, 12, MAX_WINDOW])
def test_window_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    starts = np.arange(0, len(features) - size, 7)
    expected = np.packbits(
        [2 * bits[start : start + size].sum(axis=0) > size for start in starts]
    ).view(np.uint64)
    assert np.array_equal(WindowFingerprints(features).at(starts, size), expected)


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(2)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_mask = rng.random((3000, 64)) < rng.random((3000, 1)) / 4
    probes = rng.choice(indexed, 3000) ^ np.packbits(flip_mask).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(
        np.unique(HammingIndex(indexed, radius).within_radius(probes).T, axis=0),
        expected,
    )


def test_window_is_close_to_item_length_and_fits_at_any_alignment():
    for n_shingles in range(1, MAX_WINDOW + 1):
        size, stride = choose_window(n_shingles)
        assert size + stride - 1 <= n_shingles <= 1.5 * size


@pytest.mark.parametrize("block_shingles", [MatchRules.block_shingles, 2000])
def test_finds_exact_matches_at_correct_offsets_without_false_positives(
    spark, block_shingles
):
    items = [(n, generate_text(1000 + n, n)) for n in [*range(5, 90), 256]]
    contaminated_rows = [
        (
            n,
            f"{generate_text(n, n % 13)} «{text.upper()}», {generate_text(500 + n, n % 3 * 20)}",
        )
        for n, text in items
    ]
    docs_df = documents(
        spark,
        contaminated_rows
        + [(2000 + n, generate_text(2000 + n, 300)) for n in range(100)],
    )
    flagged_df = flag_contamination(
        docs_df, benchmark(spark, items), MatchRules(block_shingles=block_shingles)
    )
    result_df = flagged_df.filter("contaminated").select(
        "doc_id", "item_id", "first_word", "similarity"
    )
    assert sort_rows(result_df) == sort_rows((n, n, n % 13, 1.0) for n, _ in items)


def test_finds_near_matches_with_exact_similarity(spark):
    item = " ".join(f"w{i}" for i in range(41))
    docs_df = documents(
        spark,
        [
            (
                n,
                f"{generate_text(n, 50 + n)} {replace_random_words(item, n, 1)} {generate_text(n, 9)}",
            )
            for n in range(100)
        ],
    )
    matches = (
        flag_contamination(docs_df, benchmark(spark, [(1, item)]))
        .filter("contaminated")
        .collect()
    )
    assert len(matches) >= 95
    assert {round(row.similarity, 9) for row in matches} == {
        round(38 / 42, 9),
        round(39 / 41, 9),
    }


@pytest.mark.parametrize("n_words, n_edits", [(41, 5), (37, 4), (19, 1)])
def test_finds_all_matches_at_or_above_min_similarity(spark, n_words, n_edits):
    # The edits are synthetic. Five edits in 41 words give a worst-case similarity of exactly 0.6.
    item = " ".join(f"w{i}" for i in range(n_words))
    rows = [
        (
            n,
            f"{generate_text(n, n % 50)} {replace_random_words(item, n, n_edits)} {generate_text(n, n % 7)}",
        )
        for n in range(300)
    ]
    flagged_df = flag_contamination(
        documents(spark, rows), benchmark(spark, [(1, item)])
    )
    assert flagged_df.filter("contaminated").count() == 300


def test_best_match_agrees_with_brute_force(spark):
    # Synthetic items use a small vocabulary so that shingles repeat. Documents embed edited and truncated copies.
    items = [generate_text(n, 6 + 3 * n, SYLLABLES[:2]) for n in range(10)]
    excerpts = [
        replace_random_words(items[n % 10], n, n % 7)[n % 3 * 8 :] for n in range(120)
    ]
    texts = [
        f"{generate_text(n, n % 4 * 9, SYLLABLES[:2])} {text} {generate_text(n, n % 3)}"
        for n, text in enumerate(excerpts)
    ]
    counts_by_item = [Counter(pairwise(item.split())) for item in items]
    doc_freq = Counter(
        shingle for item_counts in counts_by_item for shingle in item_counts
    )

    def sum_idf_weights(counts, item_counts):
        return sum(
            n * math.log1p(len(items) / (doc_freq[key] if key in item_counts else 1))
            for key, n in counts.items()
        )

    expected = []
    for doc_id, text in enumerate(texts):
        shingles, matches = list(pairwise(text.split())), []
        for item_id, item_counts in enumerate(counts_by_item):
            for start in range(1 - item_counts.total(), len(shingles)):
                window_counts = Counter(
                    shingles[max(start, 0) : start + item_counts.total()]
                )
                if (
                    similarity := round(
                        sum_idf_weights(item_counts & window_counts, item_counts)
                        / sum_idf_weights(item_counts | window_counts, item_counts),
                        12,
                    )
                ) >= 0.6:
                    matches.append((-similarity, item_id, max(start, 0)))
        if matches:
            expected.append(
                (doc_id, len({match[1] for match in matches}), *min(matches)[1:])
            )
    result_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    result_df = result_df.filter("contaminated").select(
        "doc_id", "n_items", "item_id", "first_word"
    )
    assert expected and sort_rows(result_df) == sort_rows(expected)


def test_common_shingles_have_lower_weight(spark):
    items = [(1, "which of these is one"), (2, "which of these is two")]
    docs_df = documents(spark, [(1, "so which of these is six then")])
    [row] = flag_contamination(
        docs_df, benchmark(spark, items), MatchRules(min_similarity=0.1, radius=27)
    ).collect()
    assert (row.n_items, row.item_id) == (2, 1)
    assert row.similarity == pytest.approx(
        3 * math.log(2) / (3 * math.log(2) + 2 * math.log(3))
    )


def test_matches_long_items_with_few_words(spark):
    # The questions and the edit are synthetic.
    chinese = "一列火车每小时行驶八十公里，三个半小时后它离出发的车站有多远？"
    japanese = "りんごが五つあります。二つ食べると残りはいくつですか。"
    items = [
        chinese,
        japanese,
        "รถไฟวิ่งด้วยความเร็วแปดสิบกิโลเมตรต่อชั่วโมง",
        "badefigohu kaleminopu rasetivowu",
        "badefigo" * 5,
    ]
    contaminated_texts = [
        f"请问{chinese.replace('，', ', ')}谢谢",
        japanese.replace("五", "六"),
        *(f"so {item}" for item in items[2:]),
    ]
    short_texts = ["我也不知道", "two words"]
    docs_df = documents(spark, enumerate(contaminated_texts + short_texts))
    flagged_df = flag_contamination(
        docs_df, benchmark(spark, enumerate(items + short_texts))
    )
    result_df = flagged_df.filter("contaminated").selectExpr(
        "doc_id", "item_id", "first_word", "similarity = 1"
    )
    assert sort_rows(result_df) == [
        (0, 0, 2, True),
        (1, 1, 0, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 30)
    long_item = generate_text(2, 1000)
    items = [
        (None, item),
        (None, item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "two words"),
    ]
    contaminated_rows = [
        (None, item),
        (7, item),
        (7, item),
        (8, f"{generate_text(3, 49_140)} {item}"),
        (9, long_item[:2000]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, contaminated_rows + [(7, text) for text in EDGE_CASE_TEXTS])
    )
    flagged_df = flag_contamination(docs_df, benchmark(spark, items))
    expected = [(doc_id, True, 1) for doc_id, _ in contaminated_rows] + [
        (7, False, 0)
    ] * len(EDGE_CASE_TEXTS)
    assert sort_rows(
        flagged_df.select("doc_id", "contaminated", "n_items")
    ) == sort_rows(expected)


def test_empty_tables_flag_nothing(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert (
        not flag_contamination(documents(spark, rows), benchmark(spark, []))
        .first()
        .contaminated
    )
