"""Exact substring deduplication of a corpus, using run-length indexes.

A corpus is too large to index in one task, so the text is first partitioned to colocate identical windows
of `min_bytes`. The partition key is a window's *anchor* (minimizer): its fixed-length substring with the
smallest hash, which identical windows share. Consecutive windows with the same anchor form an *excerpt*.

- An excerpt with a unique anchor contains no repeats. This rules out most of a corpus.
- Identical excerpts, identified by a 128-bit key, are repeats in full and are reduced to one representative.
- Distinct excerpts that share an anchor are highly repetitive. They are loaded into a run-length index,
  whose matching statistics give the exact byte ranges of the repeats.
- A skewed anchor with too much text for one index is repartitioned using longer anchors. The final anchor
  is the whole window, so even very frequent boilerplate is distributed across many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.batches import (
    bounded_slices,
    offsets,
    run_bounds,
    iter_text_chunks,
    append_columns,
)
from storelens.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    carried,
    carry,
    restore_input_columns,
    row_key,
    text_bytes,
)
from storelens.llm.run_index import RunLengthIndex
from storelens.llm.words import sliding_uint64_view, mix64
from storelens.runtime.staging import Stager, stage, workspace

INDEX_BYTES = 1 << 18

_SHORTEST_ANCHOR = 8
_SLICE_BYTES = 1 << 15
_ANCHOR_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 17) - 1)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Matches a truncated UTF-8 character at the start or end of a segment.
_PARTIAL_CHARACTERS = r"^[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
_LOCATION_COLUMNS = [*ROW_KEY, "origin"]
_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    index_bytes: int = INDEX_BYTES,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, adding `n_bytes`, `removed_spans`, `kept_bytes` and `kept_text` to every row.

    A byte is removed if it falls within a substring of `min_bytes` that also occurs at another position, in any
    document. All occurrences are removed, including overlapping ones, so no tie-breaking is needed.
    Spans are maximal, sorted, and given as UTF-8 byte offsets (`start`, `stop`). If a span boundary splits
    a character, `kept_text` omits the rest of that character.

    Shorter repeats are retained. To report them, set `report_bytes` to at most `min_bytes`. This adds a
    `repeated_spans` column covering every repeat of at least that length, whether or not it was removed.

    Null text is treated as empty, and long texts are searched in full. Duplicate rows are all returned and count
    as repeats of each other. IDs may be null or non-unique. Output columns replace input columns of the same name,
    and empty input yields empty output. `index_bytes` limits per-task memory and does not affect the result.
    """
    if not _SHORTEST_ANCHOR <= min_bytes <= _SLICE_BYTES:
        raise ValueError(
            f"min_bytes must lie between {_SHORTEST_ANCHOR} and {_SLICE_BYTES}"
        )
    texts = docs.select(*row_key(), F.lit(0).cast("long").alias("origin"), text_bytes())
    no_spans = F.array().cast(_SPANS_SCHEMA)
    if report_bytes is None:
        spans = _find_repeated_spans(texts, min_bytes, index_bytes)
        report_columns = {}
    else:
        spans = _find_nested_spans(texts, min_bytes, report_bytes, index_bytes)
        report_columns = {"repeated_spans": F.coalesce("reported", no_spans)}
    df = _join_spans(carry(docs, *row_key()), spans, "left").withColumn(
        "text", text_bytes(carried("text"))
    )
    df = df.withColumns(
        {
            "n_bytes": F.length("text").cast("long"),
            "removed_spans": F.coalesce("spans", no_spans),
        }
    )
    segments = _extract_retained_segments(
        F.col("text"), F.col("n_bytes"), F.col("removed_spans")
    )
    trimmed_segments = F.transform(segments, _trim_partial_characters)
    is_unchanged = F.col("spans").isNull()
    return restore_input_columns(
        df,
        "n_bytes",
        "removed_spans",
        kept_bytes=F.when(is_unchanged, F.col("text")).otherwise(
            F.array_join(segments, "").cast("binary")
        ),
        kept_text=F.when(is_unchanged, F.col("text").cast("string")).otherwise(
            F.array_join(trimmed_segments, "")
        ),
        **report_columns,
    )


def _join_spans(df: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    # Avoid a broadcast join: spans grow with the corpus, and their compressed size understates their memory use.
    return df.join(spans.hint("shuffle_hash"), ROW_KEY, how)


def _extract_retained_segments(text: Column, n_bytes: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
    stops = F.array_append(spans["start"], n_bytes)
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(text, start + 1, stop - start).cast("string"),
    )


def _trim_partial_characters(piece: Column) -> Column:
    trimmed = F.regexp_replace(
        F.decode(piece.cast("binary"), "ISO-8859-1"), _PARTIAL_CHARACTERS, ""
    )
    return F.when(F.is_valid_utf8(piece), piece).otherwise(
        F.encode(trimmed, "ISO-8859-1").cast("string")
    )


def _find_nested_spans(
    texts: DataFrame, min_bytes: int, report_bytes: int, index_bytes: int
) -> DataFrame:
    """Return the `reported` spans and the `spans` of longer repeats within them, for each row key with repeats."""
    if not _SHORTEST_ANCHOR <= report_bytes <= min_bytes:
        raise ValueError(
            f"report_bytes must lie between {_SHORTEST_ANCHOR} and {min_bytes}"
        )
    reported = _find_repeated_spans(texts, report_bytes, index_bytes).withColumnRenamed(
        "spans", "reported"
    )
    # Every occurrence of a long repeat lies within a reported span, so the second pass only searches those spans.
    length = F.col("stop") - F.col("start")
    passages = _join_spans(texts, reported, "inner").select(
        *ROW_KEY, "text", F.inline("reported")
    )
    passages = passages.filter(length >= min_bytes).select(
        *ROW_KEY,
        F.col("start").alias("origin"),
        F.substring("text", F.col("start") + 1, length).alias("text"),
    )
    with workspace(texts.sparkSession, "repeats") as stager:
        return _join_spans(
            reported,
            _find_repeated_spans(stager(passages, "passages"), min_bytes, index_bytes),
            "left",
        )


def _find_repeated_spans(
    passages: DataFrame, min_bytes: int, index_bytes: int
) -> DataFrame:
    """Return `spans` for each row key with repeats. A passage is a `text` at offset `origin` in its document."""
    anchor_lengths = sorted(
        {max(min_bytes // 3, _SHORTEST_ANCHOR), min_bytes - min_bytes // 16, min_bytes}
    )
    with workspace(passages.sparkSession, "repeats") as stager:
        texts, span_dfs = _slice_passages(passages, min_bytes), []
        for anchor_bytes in anchor_lengths:
            excerpts = stager(
                _fingerprint_excerpts(texts, min_bytes, anchor_bytes), "excerpts"
            )
            dups, candidates = _split_duplicate_excerpts(excerpts, texts, stager)
            is_skewed = (F.col("anchor_load") > index_bytes) & F.lit(
                anchor_bytes < min_bytes
            )
            span_dfs += [
                dups,
                stager(
                    _find_long_matches(
                        candidates.filter(~is_skewed), min_bytes, index_bytes
                    ),
                    "matched",
                ),
            ]
            texts = candidates.filter(is_skewed).select(*_LOCATION_COLUMNS, "text")
            if texts.isEmpty():
                break
        return stage(_merge_spans(reduce(DataFrame.union, span_dfs)), "repeated-spans")


def _slice_passages(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Split passages into overlapping slices of bounded size, so that each window lies in exactly one slice."""
    slice_offsets = F.sequence(
        F.lit(0).cast("long"), F.length("text") - min_bytes, F.lit(_SLICE_BYTES)
    )
    texts = passages.filter(F.length("text") >= min_bytes).withColumn(
        "skip", F.explode(slice_offsets)
    )
    text_slice = F.substring("text", F.col("skip") + 1, _SLICE_BYTES + min_bytes - 1)
    return texts.select(
        *ROW_KEY,
        (F.col("origin") + F.col("skip")).alias("origin"),
        text_slice.alias("text"),
    )


def _fingerprint_excerpts(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the location, `anchor` and `digest` of every excerpt, without its text."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for locations, chunk in iter_text_chunks(batches, _ANCHOR_CHUNK_BYTES):
            data, bounds = b"".join(chunk), offsets([len(text) for text in chunk])
            hashes, anchor_positions = _choose_anchors(data, min_bytes, anchor_bytes)
            for boundary in bounds[1:-1].tolist():
                anchor_positions[boundary - min_bytes + 1 : boundary] = -1
            runs = run_bounds(anchor_positions)
            is_valid = anchor_positions[runs[:-1]] >= 0
            starts, stops = runs[:-1][is_valid], runs[1:][is_valid] + min_bytes - 1
            text_indices = np.searchsorted(bounds, starts, side="right") - 1
            digests = [
                xxhash.xxh3_64_intdigest(data[a:b])
                for a, b in zip(starts.tolist(), stops.tolist())
            ]
            yield append_columns(
                locations.take(text_indices),
                skip=starts - bounds[text_indices],
                length=stops - starts,
                anchor=hashes[anchor_positions[starts]].view(np.int64),
                digest=np.array(digests, np.uint64).view(np.int64),
            )

    schema = f"{ROW_KEY_SCHEMA}, origin long, skip long, length long, anchor long, digest long"
    return texts.mapInArrow(fingerprint_batches, schema)


def _choose_anchors(
    data: bytes, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every anchor-sized substring and the position of each window's leftmost minimum hash."""
    hashes = mix64(sliding_uint64_view(data)[: len(data) - 7])
    width = 8
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = hashes[:-step] * _MULTIPLIER + hashes[step:]
        width = width + step
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    n_candidates = min_bytes - anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes, (minima & _POSITION_MASK).view(np.int64)


def _split_duplicate_excerpts(
    excerpts: DataFrame, texts: DataFrame, stager: Stager
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate excerpts and the text of the distinct candidates to compare in an index."""
    # Any occurrence can be the representative. Staging the result keeps the choice stable across task retries.
    first_cols = [
        F.first(name).alias(name) for name in (*_LOCATION_COLUMNS, "skip", "length")
    ]
    distinct = stager(
        excerpts.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), *first_cols
        ),
        "distinct",
    )
    start = F.col("origin") + F.col("skip")
    duplicates = excerpts.join(
        distinct.filter(F.col("copies") > 1), ["anchor", "digest"], "left_semi"
    )
    duplicates = duplicates.select(
        *ROW_KEY, start.alias("start"), (start + F.col("length")).alias("stop")
    )

    needs_index = (F.count("*") > 1) & (F.min("copies") == 1)
    anchors = (
        distinct.groupBy("anchor")
        .agg(F.when(needs_index, F.sum("length")).alias("anchor_load"))
        .dropna()
    )
    candidates = distinct.join(stager(anchors, "anchors"), "anchor").join(
        texts, _LOCATION_COLUMNS
    )
    text = F.substring("text", F.col("skip") + 1, F.col("length"))
    candidates = candidates.select(
        "anchor", "anchor_load", *ROW_KEY, start.alias("origin"), text.alias("text")
    )
    return stager(duplicates, "copied"), stager(candidates.distinct(), "contested")


def _find_long_matches(
    excerpts: DataFrame, min_bytes: int, index_bytes: int
) -> DataFrame:
    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _rebatch_by_anchor(batches, index_bytes):
            index = RunLengthIndex(group["text"].to_pylist())
            is_long_match = index.matching_statistics() >= min_bytes
            run_starts, run_stops = (
                np.flatnonzero(np.diff(is_long_match, prepend=False)).reshape(-1, 2).T
            )
            text_indices = np.searchsorted(index.starts, run_starts, side="right") - 1
            shifts = (group["origin"].to_numpy() - index.starts)[text_indices]
            keys = group.select(ROW_KEY).take(text_indices)
            yield append_columns(
                keys, start=run_starts + shifts, stop=run_stops + shifts + min_bytes - 1
            )

    by_anchor = excerpts.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        search_batches, f"{ROW_KEY_SCHEMA}, start long, stop long"
    )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into batches sized for one index, keeping each anchor's rows together."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = run_bounds(rows["anchor"].to_numpy())
        bytes_per_anchor = np.diff(
            offsets(pc.binary_length(rows["text"]).to_numpy())[bounds]
        )
        groups = [
            rows[bounds[part.start] : bounds[part.stop]]
            for part in bounded_slices(bytes_per_anchor, index_bytes)
        ]
        yield from groups[:-1]
        pending = groups[-1:]
    yield from pending


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn(
        "after_gap", F.col("start") > previous_max_stop
    )
    numbered = flagged.withColumn("run", F.count_if("after_gap").over(window))
    merged = numbered.groupBy(*ROW_KEY, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )
