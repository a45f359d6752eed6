"""SimHash fingerprints of sliding windows, and an exact search for fingerprints within a Hamming radius."""

import numpy as np

from storelens.llm.batches import bounded_slices, expand_ragged_indices, offsets

MAX_WINDOW = 255

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


class WindowFingerprints:
    """Computes the 64-bit SimHash of any window of feature hashes from per-bit prefix sums.

    Eight counters are packed into each 64-bit integer. Overflow between counters cancels out when two
    rows are subtracted, provided the window has at most `MAX_WINDOW` features.
    """

    def __init__(self, features: np.ndarray):
        bits = np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._running = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._running[1:])

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return each window's fingerprint: the bits that are set in more than half of its features."""
        counts = self._running.take(starts + size, axis=0) - self._running.take(
            starts, axis=0
        )
        return np.packbits(counts.view(np.uint8) > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into four blocks. Two fingerprints within `radius` bits of each other differ by
    at most `radius // 4` bits in some block. Each fingerprint is indexed under every block value within
    that distance of its own, so four bucket lookups find all matches.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _N_BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        postings = np.argsort(keys) // (_N_BLOCKS * len(flip_masks))
        self._filed = postings.astype(np.min_scalar_type(len(fingerprints)))
        self._bounds = offsets(
            np.bincount(keys, minlength=_N_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)

    def within_radius(self, probes: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of (probe index, fingerprint index) pairs within the radius. May contain duplicates."""
        keys = _block_keys(probes)
        bucket_starts = self._bounds[keys]
        bucket_sizes = self._bounds[1:][keys] - bucket_starts
        hits = np.flatnonzero(bucket_sizes)
        pairs = [np.zeros((2, 0), np.int64)]
        for batch in bounded_slices(bucket_sizes[hits], _CANDIDATE_BATCH_SIZE):
            lookups, positions = expand_ragged_indices(bucket_sizes[hits[batch]])
            lookups = hits[batch][lookups]
            probe_ids = lookups // _N_BLOCKS
            candidates = self._filed[bucket_starts[lookups] + positions]
            matches = np.flatnonzero(
                np.bitwise_count(probes[probe_ids] ^ self._fingerprints[candidates])
                <= self._radius
            )
            pairs.append(np.stack([probe_ids[matches], candidates[matches]]))
        return np.concatenate(pairs, axis=1)


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS)
        + _BLOCK_VALUES * np.arange(_N_BLOCKS)
    ).ravel()
