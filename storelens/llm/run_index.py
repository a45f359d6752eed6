"""A run-length Burrows-Wheeler index over a small set of texts, with suffix array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). More repetitive texts produce fewer runs in the
transform, and apart from the texts themselves the index only stores per-run data.
"""

from collections.abc import Sequence

import numpy as np

from storelens.llm.batches import offsets, run_bounds
from storelens.llm.words import sliding_uint64_view

# Two ranks and a position are packed into a single 63-bit sort key.
_POSITION_BITS = 21
MAX_INDEX_BYTES = (1 << _POSITION_BITS) - 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    positions = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while True:
        keys = ranks << _POSITION_BITS
        keys[:-prefix_length] |= ranks[prefix_length:]
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        order = keys & ((1 << _POSITION_BITS) - 1)
        keys >>= _POSITION_BITS
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order] = offsets(is_new_rank)
        prefix_length *= 2


class RunLengthIndex:
    """An r-index over multiple texts. Each has a unique terminator, so matches never cross text boundaries.

    Text `i` starts at position `starts[i]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = b"\0".join([*texts, b""])
        if len(data) > MAX_INDEX_BYTES:
            raise ValueError(
                f"one index holds at most {MAX_INDEX_BYTES} bytes, not {len(data)}"
            )
        self._eights = sliding_uint64_view(data)
        self._lengths = np.array([len(text) for text in texts])
        self.starts = offsets(self._lengths + 1)[:-1]
        self._ends = self.starts + self._lengths
        symbols = np.frombuffer(data, np.uint8).astype(
            np.min_scalar_type(len(texts) + 256)
        ) + len(texts)
        symbols[self._ends] = np.arange(len(texts))

        bwt_positions = (suffix_array(symbols) - 1) % len(data)
        bounds = run_bounds(symbols[bwt_positions])
        self._first_rows = bounds[:-1]
        self._last_rows = bounds[1:] - 1
        first_samples = bwt_positions[self._first_rows]
        last_samples = bwt_positions[self._last_rows]

        # LF mapping sends each run to consecutive rows and orders the runs by symbol. Only rows at run
        # boundaries get new neighbours, so their longest common prefix (LCP) is computed from the samples.
        run_order = np.argsort(symbols[first_samples], kind="stable")
        boundary_lcps = np.pad(
            self._common_lengths(
                last_samples[run_order[:-1]], first_samples[run_order[1:]]
            ),
            1,
        )
        self._steps, self._match_above, self._match_below = np.empty(
            (3, len(run_order)), np.int64
        )
        self._steps[run_order] = (
            offsets(np.diff(bounds)[run_order])[:-1] - self._first_rows[run_order]
        )
        self._match_above[run_order], self._match_below[run_order] = (
            boundary_lcps[:-1],
            boundary_lcps[1:],
        )

    @property
    def n_runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        All texts are traversed together, backwards from their terminators. A suffix's longest match is in
        the row directly above or below it. Within a run, both match lengths grow by one per step. At a
        run boundary, the length on that side is read from the samples.
        """
        match_lengths = np.zeros(self._ends[-1] + 1, np.int64)
        rows = np.argsort(-self._lengths)
        ends = self._ends[rows]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        active_counts = np.searchsorted(
            -self._lengths[rows], -np.arange(self._lengths.max())
        )
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            runs = self._last_rows.searchsorted(rows)
            lcp_above = np.where(
                rows == self._first_rows[runs],
                self._match_above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows == self._last_rows[runs],
                self._match_below[runs],
                lcp_below[:n_active] + 1,
            )
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._steps[runs]
        return match_lengths

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        remaining_bytes = np.repeat(self._ends, self._lengths + 1) - np.arange(
            self._ends[-1] + 1
        )
        limits = np.minimum(remaining_bytes[left], remaining_bytes[right])
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        while len(active):
            diff_bits = (
                self._eights[left[active] + lengths[active]]
                ^ self._eights[right[active] + lengths[active]]
            )
            trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lengths[active] += trailing_zeros // 8
            active = active[(diff_bits == 0) & (lengths[active] < limits[active])]
        return np.minimum(lengths, limits)
