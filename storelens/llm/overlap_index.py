"""Exact search for text windows whose weighted shingle overlap with a passage meets a threshold."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from storelens.llm.batches import bounded_slices, expand_ragged_indices, offsets

_HIT_BATCH_SIZE = 1 << 19
# Rounding error in the cumulative sums must not reject a window that is exactly at the threshold.
_TOLERANCE = 1e-6


class OverlapIndex:
    """An inverted index that finds every passage-sized window with at least `min_overlap` of the passage's weight.

    A passage's lowest-weight shingles, totalling up to half of that fraction, are assumed to match every window
    and are not indexed. This avoids the long posting lists of common shingles, and can only add candidates.
    """

    def __init__(
        self,
        shingles: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        min_overlap: float,
    ):
        keys, posting_weights, thresholds = [], [], []
        for passage_shingles, passage_weights in zip(shingles, weights):
            unique_keys, key_indices = np.unique(passage_shingles, return_inverse=True)
            key_weights = (
                np.bincount(key_indices, passage_weights) / passage_weights.sum()
            )
            weight_order = np.argsort(key_weights, kind="stable")
            indexed = weight_order[
                np.cumsum(key_weights[weight_order]) >= min_overlap / 2
            ]
            keys.append(unique_keys[indexed])
            posting_weights.append((key_weights / np.bincount(key_indices))[indexed])
            thresholds.append(
                min_overlap - (1 - key_weights[indexed].sum()) - _TOLERANCE
            )
        unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        key_order = np.argsort(key_indices, kind="stable")
        self._keys = pd.Index(unique_keys)
        self._bounds = offsets(np.bincount(key_indices))
        self._numbers = expand_ragged_indices(
            np.array([len(passage_keys) for passage_keys in keys])
        )[0][key_order]
        self._shares = np.concatenate(posting_weights)[key_order]
        self._needed = np.array(thresholds)
        self._sizes = np.array([len(passage_shingles) for passage_shingles in shingles])
        self._longest = int(self._sizes.max())

    def windows(
        self, shingles: np.ndarray, text_indices: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, passage index) for each candidate window.

        Shingles must be sorted by text index and position. A window may extend past either end of its
        text, and may be yielded more than once.
        """
        key_indices = self._keys.get_indexer(shingles)
        matched = np.flatnonzero(key_indices >= 0)
        key_indices = key_indices[matched]
        text_indices = text_indices[matched]
        positions = positions[matched]
        posting_starts = self._bounds[key_indices]
        posting_counts = self._bounds[key_indices + 1] - posting_starts
        for batch_slice in bounded_slices(posting_counts, _HIT_BATCH_SIZE):
            shingle_indices, posting_offsets = expand_ragged_indices(
                posting_counts[batch_slice.start : batch_slice.stop + self._longest]
            )
            shingle_indices += batch_slice.start
            postings = posting_starts[shingle_indices] + posting_offsets
            sort_order = np.argsort(self._numbers[postings], kind="stable")
            yield from self._heavy_windows(
                postings[sort_order],
                text_indices[shingle_indices[sort_order]],
                positions[shingle_indices[sort_order]],
            )

    def _heavy_windows(
        self, postings: np.ndarray, text_indices: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple]:
        """For each hit, return the windows that have it as their first hit and meet the weight threshold.

        Hits must be sorted by passage, text and position.
        """
        passage_indices = self._numbers[postings]
        window_sizes = self._sizes[passage_indices]
        # Map hits onto one axis, with hits from different passages or texts more than a window apart.
        global_positions = (
            passage_indices * (text_indices.max() + 1) + text_indices
        ) * (positions.max() + self._longest + 1) + positions
        cum_weights = np.concatenate(([0], np.cumsum(self._shares[postings])))
        last_hits = np.maximum(
            np.searchsorted(
                cum_weights, cum_weights[:-1] + self._needed[passage_indices]
            )
            - 1,
            np.arange(len(global_positions)),
        )
        spans = (
            np.append(global_positions, global_positions[-1] + self._longest)[last_hits]
            - global_positions
        )
        hits, shifts = expand_ragged_indices(
            np.clip(
                window_sizes - spans,
                0,
                np.diff(global_positions, prepend=-self._longest),
            )
        )
        return zip(
            text_indices[hits].tolist(),
            (positions[hits] - shifts).tolist(),
            passage_indices[hits].tolist(),
        )
