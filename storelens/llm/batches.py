"""Utilities for passing text, arrays and models between Spark and the NumPy code running in its tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")

CHUNK_BYTES = 1 << 19
KEY_COUNTS_SCHEMA = "key long, n long"

_KEY_COUNT_BATCH_SIZE = 1 << 22


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    item_offsets = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    item_offsets, item_offsets[start] + max_size, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Chunk batches by the size of the binary `text` column, yielding (other columns, text values) pairs."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice].drop_columns(["text"]), batch["text"][
                row_slice
            ].to_pylist()


def text_udf(
    chunk_fn: Callable[[list[bytes]], pa.Array], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `chunk_fn` to a binary text column in size-bounded chunks."""

    def apply_in_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                chunk_fn(texts)
                for _, texts in iter_text_chunks([pa.record_batch({"text": column})])
            ]
        )

    return F.arrow_udf(apply_in_chunks, schema)


def append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return a record batch with the given columns appended."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each element in a ragged array with the given row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return row_indices, np.arange(len(row_indices)) - offsets(sizes)[row_indices]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row `i` holds the raw bytes of `values[bounds[i] : bounds[i + 1]]`."""
    byte_offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_binary_column(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decode all rows of a column built by `to_binary_column` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def count_keys(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield map-side partial counts of 64-bit keys as `KEY_COUNTS_SCHEMA`, reducing shuffle volume for hot keys."""
    for batch in batch_by_size(arrays, len, _KEY_COUNT_BATCH_SIZE):
        keys, counts = np.unique(np.concatenate(batch), return_counts=True)
        yield pa.record_batch({"key": keys.view(np.int64), "n": counts})


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its size reaches `target_size`. The last may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition. Each Python worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickledWithClass(model))


class _PickledWithClass:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
