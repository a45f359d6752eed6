"""Pack documents into as few training sequences as possible, splitting only those that are too long.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose size
is the sequence capacity. The plan assigns a slot to the k-th piece of each length. Spark then ranks
the pieces within each length and joins them to their slots.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arithmetic import integer_divide
from storelens.llm.batches import (
    to_binary_column,
    expand_ragged_indices,
    offsets,
    broadcast_model,
    iter_text_chunks,
    append_columns,
)
from storelens.llm.configuration_lp import Configuration, plan_sequences
from storelens.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, to_doc_id, row_key, text_bytes
from storelens.llm.tokenizer import TextEncoder, default_tokenizer_path
from storelens.runtime.session import get_shuffle_partitions
from storelens.runtime.staging import stage
from storelens.sources.tables import create_small_dataframe

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    keep_of_ids: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Return each piece's `doc_id`, `piece`, `start` and `length` in the document, `ids`, `sequence_id` and `offset`.

    Each document is encoded as its token ids followed by `end_id`. Documents longer than `capacity` are
    split into a first piece holding the remainder, followed by full pieces. `ids` holds little-endian 32-bit
    integers; `keep_of_ids` can reduce them (e.g. to a checksum) before they are staged and shuffled.

    A null or empty text is encoded as just the end id. Rows with null ids and duplicate rows are packed
    like any others. Pieces of equal length are assigned to slots based on id and text. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path or default_tokenizer_path())
    salt = F.pmod(F.xxhash64(*ROW_KEY, "piece"), F.lit(get_shuffle_partitions(spark)))
    pieces = _tokenize_and_split(docs, encoder, capacity, end_id).withColumns(
        {"ids": keep_of_ids(F.col("ids")), "salt": salt}
    )
    pieces = stage(pieces, "pieces")
    piece_counts = stage(
        pieces.groupBy("length", "salt").agg(F.count("*").alias("n")), "piece-tallies"
    )
    length_histogram = np.zeros(capacity + 1, np.int64)
    for length, count in piece_counts.groupBy("length").sum("n").collect():
        length_histogram[length] = count
    # Safe to broadcast: the plan has only a few configurations per length, regardless of the number of pieces.
    slots = F.broadcast(
        create_small_dataframe(
            spark, list(_iter_slots(plan_sequences(length_histogram))), _SLOTS_SCHEMA
        )
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_length(pieces, piece_counts)
        .join(slots, "length")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
    )
    return assigned.select(
        to_doc_id(F.col("row_id")).alias("doc_id"),
        "piece",
        "start",
        "length",
        "ids",
        (
            F.col("first_sequence")
            + integer_divide(relative_rank, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by `sequence_id` into concatenated `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    encoder_broadcast = broadcast_model(docs.sparkSession, encoder)

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in iter_text_chunks(batches):
            encoded = [
                np.append(encoder_broadcast.value.encode(text), np.uint32(end_id))
                for text in texts
            ]
            doc_lengths = np.array([len(ids) for ids in encoded])
            doc_indices, piece_indices = expand_ragged_indices(
                -(-doc_lengths // capacity)
            )
            stops = (
                (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            )
            starts = np.maximum(stops - capacity, 0)
            ids = to_binary_column(
                np.concatenate(encoded, dtype="<u4"), offsets(stops - starts)
            )
            yield append_columns(
                keys.take(doc_indices),
                piece=np.int32(piece_indices),
                start=starts,
                length=stops - starts,
                ids=ids,
            )

    schema = f"{ROW_KEY_SCHEMA}, piece int, start long, length long, ids binary"
    return docs.select(*row_key(), text_bytes()).mapInArrow(split_documents, schema)


def _rank_within_length(pieces: DataFrame, piece_counts: DataFrame) -> DataFrame:
    """Add each piece's `rank` within its length by numbering each salt bucket separately and adding its offset."""
    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("n")
    salt_offsets = piece_counts.select("length", "salt", preceding_count.alias("base"))
    rank_within_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*ROW_KEY, "piece")
    )
    return pieces.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("base") + rank_within_salt - 1
    )


def _iter_slots(plan: Counter[Configuration]) -> Iterator[tuple]:
    """Yield the rank range, pieces per sequence, first sequence and first offset for each configuration and length."""
    next_rank, first_sequence = Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * n_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
