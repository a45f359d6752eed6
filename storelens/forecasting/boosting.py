"""Gradient-boosted regression trees, trained on histograms that Spark aggregates across partitions.

The overhead of one Spark job per tree level exceeds the cost of the aggregation, so trees are trained in batches
(waves) that share jobs. Each tree selects its splits on its own row sample, using the residuals at the start of
its batch. Leaf values are then fitted sequentially to the residuals of all earlier trees, including those in the
same batch. This requires one extra job to count the rows shared between the trees' leaves.

As in MLlib, the first tree has full weight, and later trees fit the gradient, which is twice the residual.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from storelens.forecasting.binned_rows import Block, BlockScan, Levels
from storelens.runtime.session import session_settings
from storelens.runtime.staging import checkpoint

MAX_DEPTH = 10

_BLOCK_ROWS = 200_000
_QUANTILES_PER_TASK = 1024
_SUMS_PER_TASK = 32
_CHECKPOINT_EVERY = 50
_WORKING_BYTES = 30 << 20
# Prevent the cache from combining all of a partition's matrices into one buffer.
_ONE_MATRIX_PER_BATCH = {"spark.sql.inMemoryColumnarStorage.batchSize": "1"}
# PySpark's default storage level compresses cached rows, forcing decompression on each of hundreds of passes.
_READY_TO_SEND = StorageLevel.MEMORY_AND_DISK_DESER

Scanner = Callable[[Block], BlockScan]
IndexedSums = list[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class BoostingParams:
    """Model hyperparameters. `min_leaf_rows` prevents a data entry outlier from being isolated in its own leaf."""

    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_rows: int = 20
    bins: int = 32
    seed: int = 42
    trees_per_wave: int = 10

    def __post_init__(self) -> None:
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_sampling, self.feature_sampling)
        ):
            raise ValueError(
                "the learning rate and the sampling shares must be above 0 and at most 1"
            )
        if min(self.trees, self.trees_per_wave, self.min_leaf_rows, self.bins - 1) < 1:
            raise ValueError(
                "a model needs at least one tree, one tree per wave, one row per leaf and two bins"
            )
        if not 0 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")


class Tree(NamedTuple):
    """A regression tree with per-level splits and gains. Gain is the squared error reduction, 0 for unsplit nodes."""

    levels: Levels
    gains: Levels
    leaf_rows: np.ndarray
    leaf_values: np.ndarray
    weight: float


def compute_bin_edges(train_df: DataFrame, n_bins: int) -> list[np.ndarray]:
    """Compute quantile bin edges for each column after the first. Assumes partitions of roughly equal size."""
    return _edges_from_quantiles(_pack_partitions(train_df), n_bins)


def fit_boosted_trees(
    train_df: DataFrame, edges: Sequence[np.ndarray], boosting: BoostingParams
) -> list[Tree]:
    """Fit trees with the first column as the label. Deterministic for the same rows, order and partitioning."""
    return fit_trees_from_blocks(
        build_binned_blocks(train_df, edges, boosting), edges, boosting
    )


def build_binned_blocks(
    train_df: DataFrame, edges: Sequence[np.ndarray], boosting: BoostingParams
) -> RDD:
    """Convert rows to blocks of bin indices, checkpointed to avoid rescanning `train_df`."""
    return _bin_matrices(_pack_partitions(train_df), edges, boosting)


def build_blocks_and_edges(
    train_df: DataFrame, boosting: BoostingParams
) -> tuple[RDD, list[np.ndarray]]:
    """Return the results of `build_binned_blocks` and `compute_bin_edges` from a single scan of `train_df`."""
    with session_settings(train_df.sparkSession, _ONE_MATRIX_PER_BATCH):
        packed_df = _pack_partitions(train_df).persist()
    try:
        edges = _edges_from_quantiles(packed_df, boosting.bins)
        return _bin_matrices(packed_df, edges, boosting), edges
    finally:
        packed_df.unpersist()


def fit_trees_from_blocks(
    blocks: RDD,
    edges: Sequence[np.ndarray],
    boosting: BoostingParams,
    max_tasks: int = 0,
) -> list[Tree]:
    """Fit trees on the output of `build_binned_blocks`.

    Each pass runs one task per partition, capped at `max_tasks` if set. The cap does not affect the fitted trees.
    """
    n_partitions = blocks.getNumPartitions()
    partitions_per_task = ceil(n_partitions / (max_tasks or n_partitions))
    sizes = [len(feature_edges) + 1 for feature_edges in edges]
    cached_rdds = [
        blocks.coalesce(ceil(n_partitions / partitions_per_task)).persist(
            _READY_TO_SEND
        )
    ]
    rows = _TrainingRows(cached_rdds[0], n_partitions, sizes, boosting.row_sampling)
    trees = []
    try:
        for batch_no, (tree_ids, next_tree_ids) in enumerate(
            pairwise([*_plan_tree_batches(boosting), range(0)]), start=1
        ):
            tree_batch = _grow_trees(rows, tree_ids, boosting)
            trees += tree_batch.values()
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            rows = rows.after(tree_batch, next_tree_ids)
            cached_rdds.append(rows.blocks.persist(_READY_TO_SEND))
            if batch_no % _CHECKPOINT_EVERY == 0:
                rows.blocks.checkpoint()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _pack_partitions(train_df: DataFrame) -> DataFrame:
    """Serialize each partition as one `matrix` per Arrow batch, in order, followed by its feature `quantiles`.

    Spark stores each matrix and passes it to Python as a single value, which is far cheaper than per-cell transfer.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"matrix": pa.binary(), "quantiles": pa.binary()})
        matrices = []
        for matrix in map(_batch_to_matrix, batches):
            matrices.append(matrix)
            yield pa.record_batch([[matrix.tobytes()], [None]], schema=schema)
        if n_rows := sum(matrix.shape[1] for matrix in matrices):
            quantile_indices = (
                np.linspace(0, n_rows - 1, _QUANTILES_PER_TASK).round().astype(int)
            )
            _, *features = zip(*matrices)
            quantiles = np.array(
                [np.sort(np.hstack(chunks))[quantile_indices] for chunks in features]
            )
            yield pa.record_batch([[None], [quantiles.tobytes()]], schema=schema)

    return train_df.mapInArrow(pack_partition, "matrix binary, quantiles binary")


def _edges_from_quantiles(packed_df: DataFrame, n_bins: int) -> list[np.ndarray]:
    summaries = packed_df.select("quantiles").dropna().collect()
    if not summaries:
        raise ValueError("there are no rows to learn from")
    edges = []
    for values in np.hstack(
        [
            np.frombuffer(row.quantiles).reshape(-1, _QUANTILES_PER_TASK)
            for row in summaries
        ]
    ):
        distinct, counts = np.unique(values, return_counts=True)
        bin_end_indices = np.arange(len(distinct) - 1)
        if len(distinct) > n_bins:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, n_bins) * len(values) / n_bins
            )
            bin_end_indices = np.unique(
                np.minimum(quantile_indices, bin_end_indices[-1])
            )
        midpoints = (distinct[bin_end_indices] + distinct[bin_end_indices + 1]) / 2
        edges.append(
            np.where(
                midpoints < distinct[bin_end_indices + 1],
                midpoints,
                distinct[bin_end_indices],
            )
        )
    return edges


def _bin_matrices(
    packed_df: DataFrame, edges: Sequence[np.ndarray], boosting: BoostingParams
) -> RDD:
    bin_dtype = np.min_scalar_type(boosting.bins - 1)

    def bin_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, bins = [], []
        for matrix in (value for batch in batches for value in batch["matrix"]):
            label, *features = np.frombuffer(matrix.as_buffer()).reshape(
                len(edges) + 1, -1
            )
            labels.append(label.copy())
            bins.append(
                np.array(list(map(np.searchsorted, edges, features)), bin_dtype)
            )
        if n_blocks := ceil(sum(map(len, labels)) / _BLOCK_ROWS):
            for block in zip(
                *(
                    np.array_split(np.hstack(chunks), n_blocks, axis=-1)
                    for chunks in (bins, labels)
                )
            ):
                yield pa.record_batch(
                    [[array.tobytes()] for array in block], names=["bins", "labels"]
                )

    def deserialize_blocks(partition_id: int, rows: Iterable[Row]) -> Iterator[Block]:
        for block_id, row in enumerate(rows):
            bins = np.frombuffer(row.bins, bin_dtype).reshape(len(edges), -1)
            yield Block(
                (boosting.seed % 2**32, partition_id, block_id),
                bins,
                np.frombuffer(row.labels),
            )

    binned_df = (
        packed_df.select("matrix")
        .dropna()
        .mapInArrow(bin_partition, "bins binary, labels binary")
    )
    return checkpoint(binned_df).rdd.mapPartitionsWithIndex(deserialize_blocks)


def _plan_tree_batches(boosting: BoostingParams) -> list[range]:
    """Group tree IDs into batches. The first tree is trained alone because it changes the residuals too much."""
    remaining_ids = range(1, boosting.trees)
    return [
        range(1),
        *(
            remaining_ids[n : n + boosting.trees_per_wave]
            for n in range(0, len(remaining_ids), boosting.trees_per_wave)
        ),
    ]


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    columns = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], float
    )
    if not np.isfinite(columns).all():
        raise ValueError("training rows must not hold null, NaN or infinite values")
    return columns


@dataclass(frozen=True)
class _TrainingRows:
    """Distributed passes over training blocks from `n_partitions` source partitions. A task may process several."""

    blocks: RDD
    n_partitions: int
    sizes: Sequence[int]
    row_sampling: float

    def histograms(self, trees: dict[int, Levels], wanted: np.ndarray) -> np.ndarray:
        """Aggregate `BlockScan.histograms` over all rows. Tasks omit padding bins from their results."""
        bin_mask = np.arange(max(self.sizes)) < np.array(self.sizes)[:, None]
        compute_histograms = partial(
            _compute_task_histograms, self._scanner(), trees, wanted, bin_mask
        )
        histograms = np.zeros((*wanted.shape, *bin_mask.shape), complex)
        histograms[..., bin_mask] = _ordered_tree_sum(
            self.blocks.mapPartitions(compute_histograms), self.n_partitions
        )
        return histograms

    def overlaps(self, trees: dict[int, Levels], n_leaves: int) -> np.ndarray:
        """Aggregate `BlockScan.overlaps` over all rows."""
        count_overlaps = partial(_count_leaf_overlaps, self._scanner(), trees, n_leaves)
        return _ordered_tree_sum(
            self.blocks.mapPartitionsWithIndex(count_overlaps),
            self.blocks.getNumPartitions(),
        )

    def after(
        self, tree_batch: dict[int, Tree], next_tree_ids: range
    ) -> "_TrainingRows":
        """Return the rows with residuals updated for `tree_batch` and samples drawn for `next_tree_ids`."""
        scan = self._scanner()
        levels = {tree_id: tree.levels for tree_id, tree in tree_batch.items()}
        leaf_updates = np.array(
            [tree.weight * tree.leaf_values for tree in tree_batch.values()]
        )
        blocks = self.blocks.map(
            lambda block: scan(scan(block).after(levels, leaf_updates)).with_samples(
                next_tree_ids
            )
        )
        return replace(self, blocks=blocks)

    def _scanner(self) -> Scanner:
        return partial(_create_block_scan, self.sizes, self.row_sampling)


def _compute_task_histograms(
    scan: Scanner,
    trees: dict[int, Levels],
    wanted: np.ndarray,
    bin_mask: np.ndarray,
    task_blocks: Iterable[Block],
) -> IndexedSums:
    """Sum residuals per source partition, regardless of which task processes it.

    Counts are exact, so they are all merged into the task's first partition.
    """
    (first_id, first_sums), *other_partitions = [
        (
            partition_id,
            sum(scan(block).histograms(trees, wanted) for block in blocks)[
                ..., bin_mask
            ],
        )
        for partition_id, blocks in groupby(task_blocks, lambda block: block.seed[1])
    ] or [(0, 0)]
    first_sums += 1j * sum(sums.imag for _, sums in other_partitions)
    return [
        (first_id, first_sums),
        *((partition_id, sums.real) for partition_id, sums in other_partitions),
    ]


def _count_leaf_overlaps(
    scan: Scanner,
    trees: dict[int, Levels],
    n_leaves: int,
    task_id: int,
    task_blocks: Iterable[Block],
) -> IndexedSums:
    counts = np.asarray(
        sum(scan(block).overlaps(trees, n_leaves) for block in task_blocks)
    )
    return [(task_id, counts.astype(np.min_scalar_type(counts.max())))]


def _create_block_scan(
    sizes: Sequence[int], row_sampling: float, block: Block
) -> BlockScan:
    _prepare_worker()
    return BlockScan(block, sizes, row_sampling)


@cache
def _prepare_worker() -> None:
    """Reduce garbage collection and allocation overhead for short tasks. Runs once per worker."""
    # Freeze existing objects so the garbage collection after each task skips imported modules.
    gc.collect()
    gc.freeze()
    # After freeing a buffer this large, glibc retains that much memory instead of paging it in for each block.
    np.empty(_WORKING_BYTES, np.uint8)


def _grow_trees(
    rows: _TrainingRows, tree_ids: range, boosting: BoostingParams
) -> dict[int, Tree]:
    """Train one batch of trees. Aggregate only the smaller child and derive its sibling by histogram subtraction."""
    rng = np.random.default_rng([boosting.seed % 2**32, tree_ids.start])
    levels, gains = ({tree_id: [] for tree_id in tree_ids} for _ in range(2))
    node_ids = np.zeros((len(tree_ids), 1), int)
    is_open = np.ones((len(tree_ids), 1), bool)
    histograms = rows.histograms(levels, node_ids)
    node_sums = histograms[:, :, 0].sum(axis=-1)
    for depth in range(1, boosting.depth + 1):
        splits, gain, left, right = _find_best_splits(
            histograms, is_open, rng, boosting
        )
        for i, tree_id in enumerate(tree_ids):
            levels[tree_id].append(splits[i])
            gains[tree_id].append(gain[i])
        node_sums = np.hstack([left, right])
        if depth < boosting.depth:
            is_right_smaller = right.imag < left.imag
            node_ids = np.arange(splits.shape[1]) + is_right_smaller * splits.shape[1]
            smaller_hists = rows.histograms(levels, node_ids)
            left_hists = np.where(
                is_right_smaller[..., None, None],
                histograms - smaller_hists,
                smaller_hists,
            )
            histograms = np.hstack([left_hists, histograms - left_hists])
            is_open = np.tile(gain > 0, 2)

    n_leaves = 2**boosting.depth
    overlaps = iter(rows.overlaps(levels, n_leaves) if len(tree_ids) > 1 else ())
    tree_batch = {}
    for tree_id, leaf_sums in zip(tree_ids, node_sums, strict=True):
        predicted_sums = sum(
            (next(overlaps) * tree.weight * tree.leaf_values).sum(axis=1)
            for tree in tree_batch.values()
        )
        grad_scale, weight = (2, boosting.learning_rate) if tree_id else (1, 1.0)
        leaf_values = (
            grad_scale
            * (leaf_sums.real - predicted_sums)
            / np.maximum(leaf_sums.imag, 1)
        )
        tree_batch[tree_id] = Tree(
            levels[tree_id],
            [grad_scale**2 * gain for gain in gains[tree_id]],
            leaf_sums.imag,
            leaf_values,
            weight,
        )
    return tree_batch


def _find_best_splits(
    histograms: np.ndarray,
    is_open: np.ndarray,
    rng: np.random.Generator,
    boosting: BoostingParams,
) -> list[np.ndarray]:
    """Return the best split among sampled features, its gain, and the left and right sums for each tree and node."""
    *node_shape, n_features, n_bins = histograms.shape
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    n_left = np.maximum(left.imag, 1)
    n_right = np.maximum(right.imag, 1)
    gain = (
        n_left
        * n_right
        / (n_left + n_right)
        * np.square(left.real / n_left - right.real / n_right)
    )
    feature_mask = rng.random((*node_shape, n_features)).argsort() < ceil(
        boosting.feature_sampling * n_features
    )
    gain *= feature_mask[..., None] & (
        np.minimum(left.imag, right.imag) >= boosting.min_leaf_rows
    )
    gain, left, right = (stat.reshape(*node_shape, -1) for stat in (gain, left, right))
    # No row falls above the last bin, so splitting there leaves the node unsplit.
    splits = np.where(
        is_open & (gain.max(axis=-1) > 0), gain.argmax(axis=-1), n_bins - 1
    )
    return [
        splits,
        *(
            np.take_along_axis(stat, splits[..., None], axis=-1)[..., 0]
            for stat in (gain, left, right)
        ),
    ]


def _ordered_tree_sum(sums: RDD, n_keys: int) -> np.ndarray:
    """Sum indexed arrays like `treeReduce`, but in key order, since floating-point error can change the best split."""
    while n_keys > _SUMS_PER_TASK:
        n_keys = ceil(n_keys / _SUMS_PER_TASK)
        sums = sums.groupBy(lambda pair: pair[0] // _SUMS_PER_TASK, n_keys).mapValues(
            _sum_in_order
        )
    return _sum_in_order(sums.collect())


def _sum_in_order(indexed_arrays: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(
        (array for _, array in sorted(indexed_arrays, key=lambda pair: pair[0])),
        np.zeros(1, np.int64),
    )
