"""Benchmark contamination detection by similarity search over item-sized document windows.

Texts are compared as two-word shingles, ignoring case and punctuation, using exact IDF-weighted Jaccard
similarity. A window's similarity is bounded by the fraction of the item's weight that it contains. An
inverted index returns every window, at any offset, that could reach the threshold, and each candidate is
verified. This finds every match at or above `min_similarity`, whether verbatim or edited.
In scripts that are written without spaces, each character is treated as a word.

Setting `radius` switches to an approximate SimHash search. Item lengths are rounded down to a series of
window sizes about 20% apart. Items are fingerprinted at every window offset and documents at a fixed
stride, and only pairs within the Hamming radius are verified. This finds all verbatim matches, but misses
many edited ones.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import (
    expand_ragged_indices,
    batch_by_size,
    offsets,
    run_bounds,
    broadcast_model,
    iter_text_chunks,
    append_columns,
)
from storelens.llm.overlap_index import OverlapIndex
from storelens.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    carry,
    restore_input_columns,
    row_key,
    text_bytes,
)
from storelens.llm.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints
from storelens.llm.words import TokenizedTexts, normalise, ngram_hashes
from storelens.plans.lookups import join_lookup_table
from storelens.runtime.staging import Stager, stage, workspace
from storelens.sources.tables import create_small_dataframe

SHINGLE_WORDS = 2

_CHUNK_BYTES = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 14
_START_BATCH_SIZE = 1 << 9
_MATCHES_SCHEMA = f"{ROW_KEY_SCHEMA}, item_id long, first_word long, similarity double"
# Chinese, Japanese and Yi, where each character is a syllable and carries the information of several letters.
_SYLLABIC = "぀-ㄯㆠ-ㇿ㐀-꓏豈-﫿ｦ-ﾟ\U00020000-\U0003ffff"
_SYLLABLE = re.compile(f"[{_SYLLABIC}]")
_LETTERS_PER_SYLLABLE = 3
# Thai, Lao, Tibetan, Burmese, Khmer, the Tai scripts, Balinese and Javanese are also written without spaces.
_UNSPACED = re.compile(f"[{_SYLLABIC}฀-႟ក-៿ᥐ-᧿ᨠ-᪯ᬀ-᭿ꦀ-꧿]+")
_FULL_WIDTH_PUNCTUATION = re.compile("[・！-／：-＠［-｀｛-･]")


@dataclass(frozen=True)
class MatchRules:
    """Match criteria. The benchmark is searched in blocks of `block_shingles`, with one corpus scan per block."""

    min_similarity: float = 0.6
    radius: int | None = None
    min_item_words: int = 5
    block_shingles: int = 1 << 17
    min_item_letters: int = 30


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add `contaminated`, `n_items` (the number of matched items) and the best `benchmark` match to `docs`.

    The best match is described by `item_id`, `similarity` and its `first_word` offset, which are null for
    uncontaminated rows. Ties are broken by lowest item id, then earliest offset.

    Null and empty texts never match, and long texts are not truncated. Items below both `min_item_words`
    (split on spaces or punctuation) and `min_item_letters` are skipped, because they would match by chance.
    A Chinese or Japanese character counts as three letters. Items longer than 256 words are split into
    equal passages that are matched independently. Ids may be null or non-unique, and duplicate rows are
    preserved. Output columns overwrite input columns of the same name. An empty benchmark flags nothing,
    and empty `docs` produce an empty result.
    """
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("negated"), "item_id", "first_word")
    )
    matches = find_benchmark_matches(docs, benchmark, rules)
    match_summary = stage(
        matches.groupBy(*ROW_KEY).agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        ),
        "contamination",
    )
    return restore_input_columns(
        join_lookup_table(
            carry(docs, *row_key()), match_summary, ROW_KEY, F.col("row_id")
        ),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.zeroifnull("n_items"),
        item_id=F.col("best.item_id"),
        similarity=-F.col("best.negated"),
        first_word=F.col("best.first_word"),
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the `first_word` and `similarity` of the best match for each matching (row key, `item_id`) pair."""
    spark = docs.sparkSession
    texts = docs.select(*row_key(), text_bytes())
    with workspace(spark, "decontamination") as store:
        passages, unseen_weight = _build_weighted_passages(benchmark, rules, store)
        block_matches = [create_small_dataframe(spark, [], _MATCHES_SCHEMA)]
        for block in batch_by_size(
            passages.toLocalIterator(),
            lambda row: len(row.shingles),
            rules.block_shingles,
        ):
            broadcast_index = broadcast_model(
                spark,
                _BenchmarkIndex(
                    [_Passage.of(*row) for row in block], unseen_weight, rules
                ),
            )
            block_matches.append(
                store(_search_benchmark_block(texts, broadcast_index), "matches")
            )
            broadcast_index.destroy()
        best_match = F.min(
            F.struct((-F.col("similarity")).alias("negated"), "first_word")
        ).alias("best")
        matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy(*ROW_KEY, "item_id")
            .agg(best_match)
        )
        similarity = (-F.col("best.negated")).alias("similarity")
        return stage(
            matches.select(*ROW_KEY, "item_id", "best.first_word", similarity),
            "quotations",
        )


def choose_window(n_shingles: int) -> tuple[int, int]:
    """Return the largest (window size, stride) in the series that fits the passage at every offset within a stride."""
    size = 1
    while (next_size := size + max(size // 5, 1)) + _stride(
        next_size
    ) - 1 <= n_shingles:
        size = next_size
    return size, _stride(size)


def _stride(size: int) -> int:
    return max(size // 5, 1)


def _normalise_text(text: bytes) -> str:
    return _FULL_WIDTH_PUNCTUATION.sub(" ", normalise(text).decode())


def _segment_unspaced_scripts(text: bytes) -> bytes:
    """Normalise `text` and insert spaces around each character of scripts written without spaces."""
    if text.isascii():
        return normalise(text)
    return _UNSPACED.sub(
        lambda match: f" {' '.join(match[0])} ", _normalise_text(text)
    ).encode()


def _meets_min_length(item: bytes, rules: MatchRules) -> bool:
    words = _normalise_text(item).encode().split()
    letters = b"".join(words).decode()
    n_letters = len(letters) + (_LETTERS_PER_SYLLABLE - 1) * len(
        _SYLLABLE.findall(letters)
    )
    return len(words) >= max(rules.min_item_words, 1) or n_letters >= max(
        rules.min_item_letters, 1
    )


def _build_weighted_passages(
    benchmark: DataFrame, rules: MatchRules, store: Stager
) -> tuple[DataFrame, float]:
    """Return the benchmark passages with their `shingles` and IDF weights, plus the weight for unseen shingles."""

    def split_into_passages(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_text_chunks(batches):
            words = TokenizedTexts([_segment_unspaced_scripts(text) for text in texts])
            item_indices, passage_shingles = [], []
            for item_idx in np.flatnonzero(
                [_meets_min_length(text, rules) for text in texts]
            ):
                word_hashes = words.hashes[
                    words.bounds[item_idx] : words.bounds[item_idx + 1]
                ]
                shingles = (
                    ngram_hashes(word_hashes, SHINGLE_WORDS)
                    if len(word_hashes) > 1
                    else word_hashes
                )
                passage_shingles += np.array_split(
                    shingles.view(np.int64), -(-len(shingles) // MAX_WINDOW)
                )
                item_indices += [item_idx] * (len(passage_shingles) - len(item_indices))
            if passage_shingles:
                yield append_columns(ids.take(item_indices), shingles=passage_shingles)

    items = benchmark.select(F.col("item_id").cast("long"), text_bytes()).distinct()
    passages = items.mapInArrow(
        split_into_passages, "item_id long, shingles array<long>"
    )
    passages = store(
        passages.withColumn("passage", F.monotonically_increasing_id()), "passages"
    )
    n_passages = passages.count()
    exploded = passages.select(
        "passage", "item_id", F.posexplode("shingles").alias("place", "shingle")
    )
    weights = exploded.groupBy("shingle").agg(
        F.log1p(n_passages / F.count_distinct("passage")).alias("weight")
    )
    ordered_shingles = F.sort_array(
        F.collect_list(F.struct("place", "shingle", "weight"))
    ).alias("parts")
    weighted = (
        exploded.join(weights, "shingle")
        .groupBy("passage", "item_id")
        .agg(ordered_shingles)
    )
    weighted = weighted.select(
        "item_id", F.col("parts.shingle").alias("shingles"), "parts.weight"
    )
    return store(weighted, "weighted-passages"), float(np.log1p(n_passages))


def _search_benchmark_block(texts: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            if matches := list(broadcast_index.value.matches(chunk)):
                text_indices, item_ids, first_words, similarities = map(
                    list, zip(*matches)
                )
                item_ids = pa.array(item_ids, pa.int64())
                yield append_columns(
                    keys.take(text_indices),
                    item_id=item_ids,
                    first_word=first_words,
                    similarity=similarities,
                )

    return texts.mapInArrow(search_partition, _MATCHES_SCHEMA)


@dataclass(frozen=True)
class _Passage:
    item_id: int | None
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, item_id: int | None, shingles: list[int], weights: list[float]
    ) -> "_Passage":
        return cls(
            item_id, np.array(shingles, np.int64).view(np.uint64), np.array(weights)
        )


@dataclass
class _BenchmarkIndex:
    """Index of one benchmark block. Lookup tables are built lazily on executors, so only passages are broadcast."""

    passages: list[_Passage]
    unseen_weight: float
    rules: MatchRules

    def matches(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield (text index, item id, word offset, similarity) for the best match of each passage in each text."""
        words = TokenizedTexts([_segment_unspaced_scripts(text) for text in texts])
        yield from self._single_word_matches(words)
        shingles = ngram_hashes(words.hashes, SHINGLE_WORDS)
        shingle_counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
        if self.rules.radius is None:
            text_indices, positions = expand_ragged_indices(shingle_counts)
            candidates = self._overlaps.windows(
                shingles[words.bounds[text_indices] + positions],
                text_indices,
                positions,
            )
        else:
            candidates = self._candidates(shingles, words.bounds[:-1], shingle_counts)
        starts_by_pair = defaultdict(set)
        for text_idx, start, passage_idx in candidates:
            starts_by_pair[text_idx, passage_idx].add(start)
        for (text_idx, passage_idx), candidate_starts in starts_by_pair.items():
            passage = self.passages[passage_idx]
            start, similarity = self._best_alignment(
                passage,
                shingles[words.bounds[text_idx] :][: shingle_counts[text_idx]],
                candidate_starts,
            )
            if similarity >= self.rules.min_similarity:
                yield text_idx, passage.item_id, max(start, 0), similarity

    def _single_word_matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield a match for every occurrence of a single-word item, whose only shingle is the word itself."""
        for word_idx in np.flatnonzero(
            np.isin(words.hashes, np.fromiter(self._by_only_shingle, np.uint64))
        ).tolist():
            text_idx = int(words.owners[word_idx])
            for item_id in self._by_only_shingle[int(words.hashes[word_idx])]:
                yield text_idx, item_id, word_idx - int(words.bounds[text_idx]), 1.0

    def _best_alignment(
        self, passage: _Passage, text_shingles: np.ndarray, starts: set[int]
    ) -> tuple[int, float]:
        """Return the best (start, similarity) by hill climbing, since candidates can be off by a word or two."""
        scores = {}
        while starts:
            sorted_starts = np.array(sorted(starts))
            for batch in np.split(
                sorted_starts,
                run_bounds((sorted_starts - sorted_starts[0]) // _START_BATCH_SIZE)[
                    1:-1
                ],
            ):
                scores.update(
                    zip(
                        batch.tolist(),
                        self._similarities(passage, text_shingles, batch).tolist(),
                    )
                )
            best_start = max(sorted(scores), key=scores.get)
            starts = (
                {best_start - 1, best_start + 1} - scores.keys()
                if scores[best_start]
                else set()
            )
        return best_start, scores[best_start]

    def _candidates(
        self, shingles: np.ndarray, text_offsets: np.ndarray, shingle_counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (text index, aligned passage start, passage index) for each window within the Hamming radius."""
        for batch_start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch_end = batch_start + _SHINGLE_BATCH_SIZE
            fingerprints = WindowFingerprints(
                shingles[batch_start : batch_end + MAX_WINDOW]
            )
            for (size, stride), (
                index,
                passage_indices,
                window_offsets,
            ) in self._by_window.items():
                first_steps = -(-np.maximum(batch_start - text_offsets, 0) // stride)
                last_steps = (
                    np.minimum(shingle_counts - size, batch_end - 1 - text_offsets)
                    // stride
                )
                text_indices, steps = expand_ragged_indices(
                    np.maximum(last_steps - first_steps + 1, 0)
                )
                starts = (first_steps[text_indices] + steps) * stride
                query_indices, entry_indices = index.within_radius(
                    fingerprints.at(
                        text_offsets[text_indices] + starts - batch_start, size
                    )
                )
                aligned_starts = starts[query_indices] - window_offsets[entry_indices]
                yield from zip(
                    text_indices[query_indices].tolist(),
                    aligned_starts.tolist(),
                    passage_indices[entry_indices].tolist(),
                )

    def _similarities(
        self, passage: _Passage, text_shingles: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute weighted multiset Jaccard at ascending `starts`. Shingles not in the passage get maximum weight."""
        unique_shingles, first_indices, passage_counts = np.unique(
            passage.shingles, return_index=True, return_counts=True
        )
        window_starts, window_ends = (
            np.clip(bounds, 0, len(text_shingles))
            for bounds in (starts, starts + len(passage.shingles))
        )
        prefix_sums = np.zeros(
            (window_ends[-1] - window_starts[0] + 1, len(unique_shingles)), np.int64
        )
        np.cumsum(
            text_shingles[window_starts[0] : window_ends[-1], None] == unique_shingles,
            axis=0,
            out=prefix_sums[1:],
        )
        window_counts = (
            prefix_sums[window_ends - window_starts[0]]
            - prefix_sums[window_starts - window_starts[0]]
        )
        weights = passage.weights[first_indices]
        n_unseen = window_ends - window_starts - window_counts.sum(axis=1)
        intersection, union = (
            (op(window_counts, passage_counts) * weights).sum(axis=1)
            for op in (np.minimum, np.maximum)
        )
        # Round so that floating-point summation order cannot affect ties or scores exactly at the threshold.
        return np.round(intersection / (union + n_unseen * self.unseen_weight), 12)

    @cached_property
    def _by_only_shingle(self) -> dict[int, list[int | None]]:
        item_ids = defaultdict(list)
        for passage in self.passages:
            if len(passage.shingles) == 1:
                item_ids[int(passage.shingles[0])].append(passage.item_id)
        return item_ids

    @cached_property
    def _overlaps(self) -> OverlapIndex:
        shingles, weights = zip(
            *((passage.shingles, passage.weights) for passage in self.passages)
        )
        return OverlapIndex(shingles, weights, self.rules.min_similarity)

    @cached_property
    def _by_window(
        self,
    ) -> dict[tuple[int, int], tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each (window size, stride) to its Hamming index and each fingerprint's passage index and offset."""
        windows = [choose_window(len(passage.shingles)) for passage in self.passages]
        tables = {}
        for size, stride in set(windows):
            passage_indices = np.flatnonzero(
                [window == (size, stride) for window in windows]
            )
            shingles = [
                self.passages[passage_idx].shingles for passage_idx in passage_indices
            ]
            bounds = offsets([len(passage_shingles) for passage_shingles in shingles])
            local_indices, window_offsets = expand_ragged_indices(
                np.diff(bounds) - size + 1
            )
            fingerprints = WindowFingerprints(np.concatenate(shingles)).at(
                bounds[local_indices] + window_offsets, size
            )
            tables[size, stride] = (
                HammingIndex(fingerprints, self.rules.radius),
                passage_indices[local_indices],
                window_offsets,
            )
        return tables
