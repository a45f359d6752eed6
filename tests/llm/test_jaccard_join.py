"""Test the Jaccard join and connected components against a brute-force pairwise comparison."""

import random

import pytest

from storelens.llm import prefixes
from storelens.llm.components import connected_components
from storelens.llm.jaccard_join import drop_near_duplicates, jaccard_join
from storelens.runtime.staging import stage
from storelens.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def brute_force(rows, shingle_words, threshold_pct):
    """Yield the id, shingle count, component id and link count of each row."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    adjacency = [[] for _ in rows]
    for left_idx, left in enumerate(shingle_sets):
        for right_idx, right in enumerate(shingle_sets[:left_idx]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                adjacency[left_idx].append(right_idx)
                adjacency[right_idx].append(left_idx)
    for start, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[start]), min(ids, default=None), len(
            adjacency[start]
        )


def test_edge_case_rows_match_brute_force(spark):
    base = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    words = [f"w{i}" for i in range(23)]
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        *boundary_texts,
        long_text,
        replace_random_words(long_text, 3, 200),
        base,
    ]
    texts += [
        base.replace(" ", "\n\t"),
        base.upper(),
        *(replace_random_words(base, seed, seed % 5) for seed in range(12)),
    ]
    rows = [
        *enumerate(texts),
        (None, base),
        (None, generate_text(4, 30)),
        (70, generate_text(5, 30)),
        (70, generate_text(5, 30)),
        (70, base),
    ]
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, rows)),
        shingle_words=4,
        threshold=0.85,
    )
    assert sort_rows(result_df) == sort_rows(brute_force(rows, 4, 85))


@pytest.mark.parametrize("count_links", [True, False])
def test_large_clusters_and_chains_preserve_links_across_blocks(
    spark, many_partitions, monkeypatch, count_links
):
    monkeypatch.setattr(prefixes, "BLOCK_SHINGLES", 2000)
    base = generate_text(1, 90)
    words = generate_text(2, 400).split()
    rng = random.Random(3)
    cluster = [replace_random_words(base, seed, seed % 4) for seed in range(150)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    boilerplate = [
        f"{base[:200]} {generate_text(seed, seed % 7)}" for seed in range(60)
    ]
    texts = cluster + chain + boilerplate
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = jaccard_join(
        documents(spark, rows), count_links=count_links, block_members=6
    )
    assert sort_rows(result_df) == sort_rows(
        row[: len(result_df.columns)] for row in brute_force(rows, 5, 80)
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    base = generate_text(1, 200)
    other = generate_text(2, 200)
    rows = [
        (5, base),
        (3, replace_random_words(base, 1, 1)),
        (None, base),
        (8, other),
        (8, other),
        (9, None),
        (10, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9, 10]


@pytest.mark.parametrize("edges_per_batch", [5, 1000])
def test_connected_components_of_shuffled_path_and_cycle(spark, edges_per_batch):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), (51, 52), (52, 50), (50, 51), (60, 60)]
    edges_df = create_small_dataframe(
        spark, edges, "node long, other long"
    ).repartition(8)
    roots_df = connected_components(edges_df, stage, edges_per_batch)
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 40), 0) | {51: 50, 52: 50}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_blank_texts_have_no_links(spark):
    assert sort_rows(jaccard_join(documents(spark, [(1, ""), (2, None)]))) == [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_deduplication_tie_break_is_independent_of_input_order(spark, sources):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 30), source) for source in sources],
        "source string",
    )
    assert drop_near_duplicates(docs_df).collect() == [(1, generate_text(1, 30), "a")]
