"""Compute the prefix of each shingle set, with shingles ordered by ascending corpus frequency.

Shingles are counted in shards, whose number grows with the corpus. Each block of documents sends its
distinct shingles to their shards as packed arrays, so a common shingle is shuffled once per block. The
shards return a *token* for each shingle that occurs at least twice. Tokens sort by frequency.

Shingles that occur only once come first in every prefix and can never match, so they are omitted.
As a result, most documents have an empty prefix.

Within a shard, shingles are identified by a 32-bit key. The few that collide are counted as one, which
can add join candidates but never drop any.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import (
    to_binary_column,
    from_binary_column,
    expand_ragged_indices,
    batch_by_size,
    offsets,
    run_bounds,
    iter_text_chunks,
)
from storelens.llm.rows import ROW_KEY, ROW_KEY_SCHEMA
from storelens.llm.shingle_sets import ShingleConfig
from storelens.runtime.session import get_shuffle_partitions
from storelens.runtime.staging import Stager, workspace

BLOCK_SHINGLES = 1 << 19

_TYPICAL_WORD_BYTES = 6
# Each document counts as at least this many shingles, so that its index within a block fits in 16 bits.
_LEAST_SHINGLES = 32
_KEY_BITS, _SHARD_BITS = 32, 26
_DOCUMENT = pa.struct(
    {"row_id": pa.int64(), "text_hash": pa.int64(), "set_key": pa.binary()}
)
_PARCELS = (
    "block long, shard long, keys binary, holders binary, owners binary, "
    "documents array<struct<row_id: long, text_hash: long, set_key: binary>>"
)


def build_set_profiles(
    texts: DataFrame, config: ShingleConfig, output_stager: Stager
) -> DataFrame:
    """Return each row's key, `set_key` (a hash of its shingle set), `n_shingles` and `prefix` tokens."""
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(
        n_bytes // (_TYPICAL_WORD_BYTES * BLOCK_SHINGLES), get_shuffle_partitions(spark)
    )
    with workspace(spark, "prefixes") as stager:
        requests = stager(
            _build_shard_requests(texts, config, min(n_shards, 1 << _SHARD_BITS)),
            "parcels",
        )
        requests_by_shard = requests.select(
            "block", "shard", "keys", "holders"
        ).groupBy("shard")
        responses = stager(
            requests_by_shard.applyInArrow(
                _find_shared_keys,
                "block long, shard long, shared binary, tokens binary",
            ),
            "answers",
        )
        blocks = (
            requests.drop("keys").groupBy("block").cogroup(responses.groupBy("block"))
        )
        schema = (
            f"{ROW_KEY_SCHEMA}, set_key binary, n_shingles long, prefix array<long>"
        )
        return output_stager(
            blocks.applyInArrow(
                lambda block_requests, block_responses: _assemble_profiles(
                    block_requests, block_responses, config
                ),
                schema,
            ),
            "profiles",
        )


def _build_shard_requests(
    texts: DataFrame, config: ShingleConfig, n_shards: int
) -> DataFrame:
    """Build one request row per block and shard.

    Each row has the distinct `keys`, the number of documents containing each key (`holders`), and those
    documents' indices in the block (`owners`). A block's first row also lists its `documents`.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for keys, chunk in iter_text_chunks(batches)
            for row in zip(keys.to_pylist(), config.of(chunk))
        )
        for block_index, block in enumerate(
            batch_by_size(
                rows, lambda row: max(len(row[1]), _LEAST_SHINGLES), BLOCK_SHINGLES
            )
        ):
            yield _pack_block(block_index, *zip(*block), n_shards)

    block_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")
    return texts.mapInArrow(pack_partition, _PARCELS).withColumn("block", block_id)


def _pack_block(
    block_index: int,
    keys: Iterable[dict],
    shingle_sets: tuple[np.ndarray, ...],
    n_shards: int,
) -> pa.RecordBatch:
    hashes = np.concatenate(shingle_sets)
    sharded_keys = (hashes >> _KEY_BITS) % n_shards << _KEY_BITS | hashes.astype(
        np.uint32
    )
    sort_order = np.argsort(sharded_keys)
    doc_indices = np.repeat(
        np.arange(len(shingle_sets), dtype="<u2"),
        [len(shingles) for shingles in shingle_sets],
    )[sort_order]
    key_bounds = run_bounds(sharded_keys[sort_order])
    sharded_keys = sharded_keys[sort_order[key_bounds[:-1]]]
    shards = (sharded_keys >> _KEY_BITS).astype(np.int64)
    # A block of blank texts still needs one row to list its documents.
    shard_bounds, shards = (
        (run_bounds(shards), shards)
        if len(shards)
        else (np.array([0, 0]), np.array([0]))
    )
    documents = [
        key | {"set_key": xxhash.xxh3_128_digest(shingles)}
        for key, shingles in zip(keys, shingle_sets)
    ]
    return pa.record_batch(
        {
            "block": np.full(len(shard_bounds) - 1, block_index),
            "shard": shards[shard_bounds[:-1]],
            "keys": to_binary_column(sharded_keys.astype("<u4"), shard_bounds),
            "holders": to_binary_column(
                np.diff(key_bounds).astype("<u4"), shard_bounds
            ),
            "owners": to_binary_column(doc_indices, key_bounds[shard_bounds]),
            "documents": pa.array(
                [documents] + [[]] * (len(shard_bounds) - 2), pa.list_(_DOCUMENT)
            ),
        }
    )


def _find_shared_keys(parcels: pa.Table) -> pa.Table:
    """For each request to one shard, flag the keys that occur more than once (`shared`) and return their `tokens`."""
    keys = from_binary_column(parcels["keys"], "<u4")
    key_indices = np.unique(keys, return_inverse=True)[1]
    frequencies = np.bincount(
        key_indices, from_binary_column(parcels["holders"], "<u4")
    )[key_indices]
    is_shared = frequencies > 1
    frequency_buckets = np.minimum(2 * np.log2(frequencies[is_shared]), 63).astype(
        np.uint64
    )
    tokens = (
        frequency_buckets << _SHARD_BITS | parcels["shard"][0].as_py()
    ) << _KEY_BITS | keys[is_shared]
    bounds = offsets(pc.binary_length(parcels["keys"]).to_numpy() // keys.itemsize)
    responses = parcels.select(["block", "shard"]).append_column(
        "shared", to_binary_column(is_shared, bounds)
    )
    return responses.append_column(
        "tokens", to_binary_column(tokens, offsets(is_shared)[bounds])
    )


def _assemble_profiles(
    parcels: pa.Table, responses: pa.Table, config: ShingleConfig
) -> pa.Table:
    parcels = parcels.sort_by("shard")
    responses = responses.sort_by("shard")
    documents = pa.Table.from_struct_array(pc.list_flatten(parcels["documents"]))
    doc_counts = from_binary_column(parcels["holders"], "<u4")
    doc_indices = from_binary_column(parcels["owners"], "<u2")
    is_shared = from_binary_column(responses["shared"], "?")
    set_sizes = np.bincount(doc_indices, minlength=len(documents))
    doc_indices = doc_indices[np.repeat(is_shared, doc_counts)]
    tokens = from_binary_column(responses["tokens"], "<u8").repeat(
        doc_counts[is_shared]
    )
    n_singletons = set_sizes - np.bincount(doc_indices, minlength=len(documents))
    prefix_lengths = np.maximum(config.prefix_lengths(set_sizes) - n_singletons, 0)

    has_prefix = prefix_lengths[doc_indices] > 0
    doc_indices = doc_indices[has_prefix]
    tokens = tokens[has_prefix]
    sorted_doc_indices, positions = expand_ragged_indices(
        np.bincount(doc_indices, minlength=len(documents))
    )
    prefixes = tokens[np.lexsort((tokens, doc_indices))][
        positions < prefix_lengths[sorted_doc_indices]
    ].view(np.int64)
    profiles = documents.select([*ROW_KEY, "set_key"]).append_column(
        "n_shingles", pa.array(set_sizes)
    )
    return profiles.append_column(
        "prefix", pa.ListArray.from_arrays(offsets(prefix_lengths), prefixes)
    )
