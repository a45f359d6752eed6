"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Similar sets must share a prefix shingle. Sets with the same prefix and size pass or fail this prefix
filter together, so they are collapsed into one group, and only groups are indexed and paired.

To avoid materialising all pairs in a near-duplicate cluster, each group is assigned to a *home bucket*,
keyed by its most frequent prefix shingle, and buckets are split into blocks of bounded size. A *tile* pairs
two blocks and contains only the groups that share a prefix shingle with the other side. Each tile's task
filters the group pairs, expands them to member pairs, verifies those, and returns one row per member.

Counting all links in a cluster is quadratic in its size, with the work spread evenly over its tiles.
Computing only connected components is cheaper. A first pass compares adjacent blocks, which connects most
of a cluster, and a second pass compares only the members that are not yet known to be connected.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.prefixes import build_set_profiles
from storelens.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    carry,
    to_doc_id,
    deduplicate_by_row_key,
    restore_input_columns,
    row_key,
    text_bytes,
)
from storelens.llm.shingle_sets import ShingleConfig, overlaps
from storelens.runtime.staging import Stager, stage, workspace

BLOCK_MEMBERS = 512

# A member with more shingles than this occupies multiple slots in its block, up to the whole block.
_SHINGLES_PER_SLOT = 512
_NODE_SCHEMA = "struct<row_id: long, text_hash: long>"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links` for each row of `docs`.

    Texts are split on ASCII whitespace with A-Z lower-cased, and shingles are compared by hash.
    Two rows are linked if the Jaccard similarity of their sets is greater than or equal to `threshold`.
    `n_links` counts directly linked rows, and `component_id` is the lowest id in the connected component.

    A text shorter than `shingle_words` forms one shingle, and long texts are not truncated. Null and blank
    texts have no shingles or links. Duplicate rows are preserved and link to each other. Rows that share
    only an id are separate documents. `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows. `block_members` does not affect the result.
    """
    return _cluster_documents(
        docs, shingle_words, threshold, count_links, block_members
    ).select(
        to_doc_id(F.col("row_id")).alias("doc_id"),
        "n_shingles",
        to_doc_id(F.col("root.row_id")).alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each `jaccard_join` component, with all its columns.

    Among rows with the same id and text, the one whose JSON form sorts first is kept, regardless of partitioning.
    """
    clusters = _cluster_documents(
        docs, shingle_words, threshold, count_links=False, block_members=BLOCK_MEMBERS
    )
    roots = (
        clusters.filter(F.col("root") == F.struct(*ROW_KEY))
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    roots = stage(roots, "representatives")
    representatives = carry(docs, *row_key()).join(roots, ROW_KEY, "left_semi")
    has_duplicate_keys = not roots.filter(F.col("n_rows") > 1).isEmpty()
    return restore_input_columns(
        deduplicate_by_row_key(representatives)
        if has_duplicate_keys
        else representatives
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    block_members: int,
) -> DataFrame:
    """Return each row's key, `n_shingles`, observed `n_links`, and the key of its component's `root`."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    config = ShingleConfig(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(*row_key(), text_bytes())
    with workspace(docs.sparkSession, "jaccard-join") as store:
        profiles = build_set_profiles(texts, config, store)
        non_empty_profiles = profiles.filter(F.col("n_shingles") > 0).withColumn(
            "group", F.xxhash64("n_shingles", "prefix")
        )
        # Collapse rows with identical shingle sets into one member, identified by the lowest row key.
        members = non_empty_profiles.groupBy(
            "set_key", "group", "n_shingles", "prefix"
        ).agg(F.count("*").alias("copies"), F.min(F.struct(*ROW_KEY)).alias("node"))
        members = store(members, "members")
        probes = store(
            members.join(_find_candidate_buckets(members, config, store), "group"),
            "travellers",
        )

        def find_links(block_ranges: DataFrame) -> DataFrame:
            return store(
                _verify_candidates(_replicate_to_tiles(block_ranges), texts, config),
                "links",
            )

        block_ranges = _assign_block_ranges(
            probes.withColumn("family", F.lit(None).cast(_NODE_SCHEMA)),
            block_members,
            store,
        )
        links = find_links(
            block_ranges if count_links else _restrict_to_adjacent_blocks(block_ranges)
        )
        roots = connected_components(links, store)
        if (
            not count_links
            and not block_ranges.filter(F.col("last_block") > 1).isEmpty()
        ):
            second_pass_links = find_links(
                _assign_block_ranges(
                    _label_largest_components(probes, roots, store),
                    block_members,
                    store,
                )
            )
            roots = connected_components(
                roots.toDF("node", "other").union(second_pass_links["node", "other"]),
                store,
            )

        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        member_results = (
            members.join(roots, "node", "left")
            .join(degrees, "node", "left")
            .select(
                "set_key",
                F.coalesce("root", "node").alias("root"),
                (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            )
        )
        clusters = profiles.join(
            store(member_results, "outcomes"), "set_key", "left"
        ).select(
            *ROW_KEY,
            "n_shingles",
            F.coalesce("root", F.struct(*ROW_KEY)).alias("root"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return stage(clusters, "jaccard-classes")


def _find_candidate_buckets(
    members: DataFrame, config: ShingleConfig, store: Stager
) -> DataFrame:
    """For each `group` sharing a prefix shingle, return its `home` and the `visited` buckets to probe, home included."""
    groups = (
        members.filter(F.size("prefix") > 0)
        .groupBy("group", "n_shingles", "prefix")
        .count()
    )
    postings = groups.select(
        "group", "n_shingles", "count", F.explode("prefix").alias("shingle")
    )
    # Count members rather than groups, because members of the same group must also be compared.
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.sum("count").alias("n_members"))
        .filter(F.col("n_members") > 1)
    )
    postings = store(
        postings.join(store(shared_shingles, "shared-shingles"), "shingle"), "postings"
    )
    most_frequent_shingle = F.max(F.struct("n_members", "shingle"))["shingle"]
    home_buckets = store(
        postings.groupBy("group").agg(most_frequent_shingle.alias("home")), "homes"
    )

    # A bucket's key is at least as frequent as any shingle that maps to it, so hot shingles map to few buckets.
    bucketed_postings = postings.join(home_buckets, "group")
    size_bounds = bucketed_postings.groupBy(
        "shingle", F.col("home").alias("visited")
    ).agg(F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"))
    size = F.col("n_shingles")
    size_filter = config.reaches_threshold(
        F.col("largest"), size
    ) & config.reaches_threshold(size, F.col("smallest"))
    candidate_buckets = bucketed_postings.join(
        store(size_bounds, "residents"), "shingle"
    ).filter(size_filter)
    return store(
        candidate_buckets.select("group", "home", "visited").distinct(), "visits"
    )


def _assign_block_ranges(
    probes: DataFrame, block_members: int, store: Stager
) -> DataFrame:
    """Assign each probe a `block` in its home bucket and a `first_block` to `last_block` range in the probed bucket.

    Members of a `family` are already connected. They fill a bucket's first blocks and skip mutual comparison.
    """
    in_component = F.col("family").isNotNull()
    slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(block_members)
    )
    bucket_sizes = (
        probes.filter(F.col("home") == F.col("visited"))
        .groupBy("home")
        .agg(
            F.ceil(F.sum(slots * in_component.cast("int")) / block_members).alias(
                "family_blocks"
            ),
            F.ceil(F.sum(slots * (~in_component).cast("int")) / block_members).alias(
                "other_blocks"
            ),
            F.max("family").alias("home_family"),
        )
    )
    bucket_sizes = store(bucket_sizes, "home-sizes")
    set_hash = F.xxhash64("set_key")
    family_blocks = F.col("family_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(in_component, F.pmod(set_hash, family_blocks)).otherwise(
        family_blocks + F.pmod(set_hash, other_blocks)
    )
    assigned_probes = probes.join(bucket_sizes, "home").select(
        *probes.columns, block.alias("block")
    )
    block_ranges = assigned_probes.join(
        bucket_sizes.withColumnRenamed("home", "visited"), "visited"
    ).select(
        *assigned_probes.columns,
        F.when(F.col("family") == F.col("home_family"), family_blocks)
        .otherwise(0)
        .alias("first_block"),
        (family_blocks + other_blocks - 1).alias("last_block"),
    )
    return store(block_ranges, "routes")


def _restrict_to_adjacent_blocks(block_ranges: DataFrame) -> DataFrame:
    """Limit each range to within one of the probe's own block. This is exhaustive for buckets of up to two blocks."""
    first = F.greatest("first_block", F.col("block") - 1)
    last = F.least("last_block", F.col("block") + 1)
    return block_ranges.withColumns({"first_block": first, "last_block": last})


def _label_largest_components(
    probes: DataFrame, roots: DataFrame, store: Stager
) -> DataFrame:
    """Set `family` to the component root for members of the largest known component in each home bucket."""
    probes_with_root = probes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_sizes = (
        probes_with_root.filter(F.col("home") == F.col("visited"))
        .groupBy("home", "root")
        .count()
    )
    largest_components = component_sizes.groupBy("home").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    component_label = F.when(F.col("root") == F.col("largest"), F.col("root")).alias(
        "family"
    )
    return store(
        probes_with_root.join(store(largest_components, "largest"), "home").select(
            *probes.columns, component_label
        ),
        "families",
    )


def _replicate_to_tiles(block_ranges: DataFrame) -> DataFrame:
    """Replicate each probe once per block in its range. Tiles are keyed by their `low` and `high` blocks."""
    block_pairs = block_ranges.filter(F.col("first_block") <= F.col("last_block"))
    block_pairs = block_pairs.withColumn(
        "visited_block", F.explode(F.sequence("first_block", "last_block"))
    )
    home_block = F.array("home", "block")
    probed_block = F.array("visited", "visited_block")
    return block_pairs.select(
        "node.*",
        "copies",
        "prefix",
        F.least(home_block, probed_block).alias("low"),
        F.greatest(home_block, probed_block).alias("high"),
        (home_block <= probed_block).alias("in_low"),
        (home_block >= probed_block).alias("in_high"),
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return each linked member's `node`, `n_links` and lowest connected node (`other`) within each tile."""
    schema = f"{ROW_KEY_SCHEMA}, other_id long, other_hash long, n_links long"
    # Force a sort-merge join: Spark's size estimate ignores member replication, so it might broadcast the tiles.
    tiles_with_text = tiles.hint("merge").join(texts, ROW_KEY).distinct()
    links = tiles_with_text.groupBy("low", "high").applyInArrow(
        lambda tile: _match_within_tile(tile, config), schema
    )
    other_node = F.struct(
        F.col("other_id").alias("row_id"), F.col("other_hash").alias("text_hash")
    )
    return links.select(
        F.struct(*ROW_KEY).alias("node"), other_node.alias("other"), "n_links"
    )


def _match_within_tile(tile: pa.Table, config: ShingleConfig) -> pa.Table:
    tile = tile.sort_by([(name, "ascending") for name in ROW_KEY])
    ids, hashes, copies, in_low, in_high = (
        tile[name].to_numpy() for name in (*ROW_KEY, "copies", "in_low", "in_high")
    )
    shingle_sets = config.of(tile["text"].to_pylist())
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    prefixes = list(tile["prefix"].to_numpy())
    adjacency = _candidates(prefixes, sizes, config) & (
        np.outer(in_low, in_high) | np.outer(in_high, in_low)
    )
    candidate_indices = np.flatnonzero(adjacency.any(axis=1))
    if len(candidate_indices):
        intersection_sizes = overlaps(
            [shingle_sets[member_idx] for member_idx in candidate_indices]
        )
        union_sizes = (
            np.add.outer(sizes[candidate_indices], sizes[candidate_indices])
            - intersection_sizes
        )
        adjacency[
            np.ix_(candidate_indices, candidate_indices)
        ] &= config.reaches_threshold(intersection_sizes, union_sizes)

    matched_indices = np.flatnonzero(adjacency.any(axis=1))
    root_indices = _label_components(adjacency)[matched_indices]
    columns = [
        ids[matched_indices],
        hashes[matched_indices],
        ids[root_indices],
        hashes[root_indices],
        adjacency[matched_indices] @ copies,
    ]
    return pa.table(columns, names=[*ROW_KEY, "other_id", "other_hash", "n_links"])


def _candidates(
    prefixes: list[np.ndarray], sizes: np.ndarray, config: ShingleConfig
) -> np.ndarray:
    """Return a mask of member pairs to verify, expanded from group pairs that pass the prefix and size filters."""
    representative_by_group: dict[tuple[int, bytes], int] = {}
    member_representatives = [
        representative_by_group.setdefault((sizes[i], prefix.tobytes()), i)
        for i, prefix in enumerate(prefixes)
    ]
    representatives, group_indices = np.unique(
        member_representatives, return_inverse=True
    )
    size_mask = config.reaches_threshold(
        sizes[representatives, None], sizes[representatives]
    )
    group_candidates = (
        size_mask
        & size_mask.T
        & (overlaps([prefixes[member_idx] for member_idx in representatives]) > 0)
    )
    candidates = group_candidates[np.ix_(group_indices, group_indices)]
    np.fill_diagonal(candidates, False)
    return candidates


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
