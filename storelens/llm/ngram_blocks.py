"""N-gram counting and loss computation for blocks of tokenized documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from storelens.llm.batches import expand_ragged_indices, offsets
from storelens.llm.words import mix64

ID_BITS = 21
MAX_ORDER = 64 // ID_BITS
# Ids are non-zero, so packed keys of n-grams with different lengths never collide.
UNKNOWN_ID = 1


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: add-one for unigrams, and Dirichlet interpolation for higher-order n-grams.

    P(word | context) = (count + weight * P(word | shorter context)) / (context count + weight).
    All counts from the model's `n_tokens` tokens are multiplied by `scale` first.
    """

    vocabulary_size: int
    backoff_weight: float
    n_tokens: int
    scale: float


class NgramBlock:
    """N-grams up to `order` over a block's concatenated token `ids`. N-grams never cross document boundaries.

    `keys` holds the distinct n-grams, grouped by the model shard that counts them: the keys for shard
    `shards[i]` run from `shard_bounds[i]` to `shard_bounds[i + 1]`.
    """

    def __init__(
        self, ids: np.ndarray, doc_lengths: np.ndarray, order: int, n_shards: int
    ):
        self._sizes, self._order = doc_lengths, order
        self._owners, self._places = expand_ragged_indices(doc_lengths)
        keys, self._kinds = [], []
        for ngrams in self._ngrams(ids.astype(np.uint64)):
            unique_keys, key_indices = np.unique(ngrams, return_inverse=True)
            self._kinds.append((key_indices + sum(map(len, keys))).astype(np.int32))
            keys.append(unique_keys)
        keys = np.concatenate(keys)
        shards = (mix64(keys) % np.uint64(n_shards)).astype(
            np.min_scalar_type(n_shards)
        )
        sort_order = np.argsort(shards, kind="stable")
        self.keys = keys[sort_order]
        self.shards, shard_sizes = np.unique(shards, return_counts=True)
        self.shard_bounds = offsets(shard_sizes)
        inverse_order = np.empty(len(keys), np.int32)
        inverse_order[sort_order] = np.arange(len(keys))
        self._kinds = [inverse_order[key_indices] for key_indices in self._kinds]

    def counts(self, doc_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key in the documents selected by `doc_mask`."""
        occurrences = [
            key_indices[doc_mask[self._owners[self._places >= n]]]
            for n, key_indices in enumerate(self._kinds)
        ]
        return np.bincount(np.concatenate(occurrences), minlength=len(self.keys))

    def losses(
        self, counts: np.ndarray, in_training: np.ndarray, model: Smoothing
    ) -> np.ndarray:
        """Return each document's total loss in bits, given a model's count for each key.

        Documents flagged by `in_training` have their own n-grams subtracted from the counts (leave-one-out).
        """
        token_in_training = in_training[self._owners]
        context_counts = model.n_tokens - (
            self._sizes[self._owners] * token_in_training
        ).astype(float)
        probabilities = np.full(len(self._owners), 1 / model.vocabulary_size)
        for n, key_indices in enumerate(self._kinds):
            ends = np.flatnonzero(self._places >= n)
            ngram_counts = (
                counts[key_indices] - self._own_counts[n] * token_in_training[ends]
            )
            weight = model.backoff_weight if n else model.vocabulary_size
            prefix_counts = context_counts[ends - 1] if n else context_counts
            probabilities[ends] = (
                model.scale * ngram_counts + weight * probabilities[ends]
            ) / (model.scale * prefix_counts + weight)
            context_counts[ends] = ngram_counts
        return np.bincount(self._owners, -np.log2(probabilities), len(self._sizes))

    @cached_property
    def _own_counts(self) -> list[np.ndarray]:
        """The within-document count of the n-gram at each position, for each order."""
        counts_by_order = []
        for n, key_indices in enumerate(self._kinds):
            doc_key_pairs = self._owners[self._places >= n] << 32 | key_indices
            _, pair_indices, counts = np.unique(
                doc_key_pairs, return_inverse=True, return_counts=True
            )
            counts_by_order.append(counts.astype(np.int32)[pair_indices])
        return counts_by_order

    def _ngrams(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-gram keys for each order.

        Small ids are bit-packed into a key, which compresses well. N-grams with a larger id are hashed to 64 bits.
        """
        keys, is_large_id = ids, ids >= 1 << ID_BITS
        needs_hash = is_large_id
        yield keys
        for n in range(1, self._order):
            contexts = np.roll(keys, 1)
            needs_hash = np.roll(needs_hash, 1) | is_large_id
            keys = contexts << np.uint64(ID_BITS) | ids
            keys[needs_hash] = mix64(mix64(contexts[needs_hash]) + ids[needs_hash])
            yield keys[self._places >= n]
