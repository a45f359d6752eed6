"""Vectorised tokenization of text batches, and 64-bit hashing of words and n-grams."""

import re
import string
from collections.abc import Sequence

import numpy as np
import xxhash

from storelens.llm.batches import offsets

WHITESPACE = b" \t\n\x0b\x0c\r"

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_WIDE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_VECTORISED_LENGTH = 32


def normalise(text: bytes) -> bytes:
    """Case-fold the text and replace punctuation with spaces."""
    if not text.isascii():
        text = _WIDE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.lower().translate(_PUNCTUATION_TO_SPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with the words stored in flat arrays.

    Text `i` spans words `bounds[i]` to `bounds[i + 1]`, and `owners` maps each word to its text index.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TO_SPACE)
        self._eights = sliding_uint64_view(self._data)
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most eight) of each word, packed into an integer."""
        return (
            self._eights[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, n_bytes)]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each `width`-word shingle that does not cross a text boundary."""
        hashes = ngram_hashes(self.hashes, width)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        return start_indices, hashes[start_indices]

    def _hash_words(self) -> np.ndarray:
        hashes = mix64(self.heads(8)) + self.lengths.astype(np.uint64)
        for offset in range(8, _MAX_VECTORISED_LENGTH, 8):
            indices = np.flatnonzero(self.lengths > offset)
            masks = _LOW_BYTE_MASKS[np.minimum(self.lengths[indices] - offset, 8)]
            hashes[indices] = mix64(hashes[indices]) ^ (
                self._eights[self._starts[indices] + offset] & masks
            )
        for word_index in np.flatnonzero(self.lengths > _MAX_VECTORISED_LENGTH):
            start = self._starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + self.lengths[word_index]]
            )
        return mix64(hashes)
