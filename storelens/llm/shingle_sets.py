"""Convert texts to sets of word shingles and compute their pairwise overlap."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from storelens.llm.batches import run_bounds
from storelens.llm.words import TokenizedTexts, ngram_hashes

_DENSE_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle width and similarity threshold used to compare texts."""

    width: int
    threshold: Fraction

    def of(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts([text.lower() for text in texts])
        shingle_hashes = ngram_hashes(words.hashes, self.width)
        shingle_sets = []
        for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
            if n_words >= self.width:
                hashes = np.sort(
                    shingle_hashes[start : start + n_words - self.width + 1]
                )
                shingle_sets.append(hashes[run_bounds(hashes)[:-1]])
            else:
                shingle_sets.append(
                    ngram_hashes(words.hashes[start : start + n_words], max(n_words, 1))
                )
        return shingle_sets

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix filter lengths: under any global order, the prefixes of similar sets share a shingle."""
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        return np.minimum(sizes - min_overlaps + 1, sizes)

    def reaches_threshold(self, numerator, denominator):
        """Check numerator / denominator >= threshold using integer arithmetic. Accepts arrays or columns."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )


def overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes for a small number of sets, using chunked incidence matrix products."""
    sizes = [len(values) for values in sets]
    values = np.concatenate(sets)
    order = np.argsort(values)
    frequencies = np.diff(run_bounds(values[order]))
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = max(_DENSE_CELLS // len(sets), 1)
    for start in range(0, len(frequencies), chunk_size):
        chunk = slice(*np.searchsorted(columns, (start, start + chunk_size)))
        incidence = np.zeros(
            (len(sets), min(chunk_size, len(frequencies) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes
