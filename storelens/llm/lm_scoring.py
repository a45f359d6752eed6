"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target model is estimated from the in-domain documents, and a background model from the whole corpus.
Both use the same vocabulary, order and smoothing, and background counts are scaled to the size of the
target. A document's score is its mean per-token loss under the target model minus that under the
background model, so lower means more similar to the target.

Both models are unpruned and stay distributed. N-grams are hash-partitioned into shards, whose number
grows with the corpus. Each block of documents sends its distinct n-grams and their counts to the
shards. Each shard sums the counts and returns the totals to the blocks, which are then scored locally.
A frequent n-gram is therefore shuffled once per block, not once per occurrence.

The vocabulary size is also unbounded. The most frequent words are broadcast and get small ids. The rest
are resolved with a join and use their 64-bit hashes as ids.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import (
    KEY_COUNTS_SCHEMA,
    to_binary_column,
    from_binary_column,
    count_keys,
    batch_by_size,
    offsets,
    broadcast_model,
    iter_text_chunks,
    append_columns,
)
from storelens.llm.ngram_blocks import (
    ID_BITS,
    MAX_ORDER,
    UNKNOWN_ID,
    NgramBlock,
    Smoothing,
)
from storelens.llm.rows import text_bytes
from storelens.llm.words import TokenizedTexts
from storelens.runtime.session import get_shuffle_partitions
from storelens.runtime.staging import Stager, stage, workspace

BROADCAST_WORDS = (1 << ID_BITS) - UNKNOWN_ID - 1
BLOCK_TOKENS = 1 << 19

_DOCUMENTS_SCHEMA = "doc_id long, in_target boolean, n_tokens long"
_BLOCKS_SCHEMA = (
    f"documents array<struct<{_DOCUMENTS_SCHEMA}>>, ids binary, other_ids binary"
)
_DOCUMENT_ARROW_TYPE = pa.struct(
    {"doc_id": pa.int64(), "in_target": pa.bool_(), "n_tokens": pa.int64()}
)
# Per-document overhead in tokens, so that blocks of empty documents are also bounded in size.
_ROW_TOKENS = 16


def cross_entropy_difference(
    docs: DataFrame,
    target_col: str = "in_target",
    order: int = 2,
    backoff_weight: float = 200.0,
    broadcast_words: int = BROADCAST_WORDS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_entropy`, `background_entropy` and their difference, `score`, for each row.

    The boolean column `target_col` flags in-domain rows; to use an external corpus, append it as extra
    rows. Texts are split on ASCII whitespace, with A-Z lower-cased. The vocabulary contains every token
    that occurs at least twice in the target; `broadcast_words` only affects performance. All other tokens
    map to one unknown token, which is counted and scored like any other. Entropies are in bits per token
    and use leave-one-out counts, so that no row benefits from its own text being in the training data.

    Null and empty texts have no tokens and null scores, and long texts are not truncated. A null in
    `target_col` is treated as false. Without target text, both models are uniform and every score is 0.
    Ids may be null, and duplicate rows are each counted and returned with equal scores. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= order <= MAX_ORDER or not 0 <= broadcast_words <= BROADCAST_WORDS:
        raise ValueError(
            f"the order must be 1 to {MAX_ORDER}, and the broadcast words 0 to {BROADCAST_WORDS}"
        )
    spark = docs.sparkSession
    in_target = F.coalesce(F.col(target_col), F.lit(False)).alias("in_target")
    texts = docs.select(F.col("doc_id").cast("long"), in_target, text_bytes())
    with workspace(spark, "lm-scoring") as stager:
        frequent_hashes, rare_words, n_words = _build_vocabulary(
            texts.where("in_target"), broadcast_words, stager
        )
        has_rare = n_words > len(frequent_hashes)
        encoded = stager(
            _encode_blocks(texts, frequent_hashes, has_rare, block_tokens), "encoded"
        )
        if has_rare:
            encoded = stager(
                _resolve_rare_words(encoded, rare_words, stager), "resolved"
            )
        doc_length = F.col("n_tokens")
        token_totals = encoded.select(F.inline("documents")).agg(
            F.sum(doc_length), F.sum(F.when(F.col("in_target"), doc_length))
        )
        n_tokens, n_target_tokens = token_totals.fillna(0).first()
        n_shards = max(
            get_shuffle_partitions(spark), order * n_tokens // (2 * block_tokens)
        )
        target_model = Smoothing(
            n_words + 1, backoff_weight, n_target_tokens, scale=1.0
        )
        background_model = replace(
            target_model, n_tokens=n_tokens, scale=n_target_tokens / max(n_tokens, 1)
        )

        ngram_counts = stager(_count_corpus_ngrams(encoded, order, n_shards), "totals")
        losses = _compute_losses(
            encoded, ngram_counts, order, n_shards, target_model, background_model
        )
        entropies = {
            f"{name}_entropy": F.try_divide(f"{name}_loss", doc_length)
            for name in ("target", "background")
        }
        scores = losses.withColumns(entropies).select("doc_id", "n_tokens", *entropies)
        return stage(
            scores.withColumn(
                "score", F.col("target_entropy") - F.col("background_entropy")
            ),
            "lm-scores",
        )


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in texts])


def _build_vocabulary(
    texts: DataFrame, max_frequent: int, stager: Stager
) -> tuple[np.ndarray, DataFrame, int]:
    """Return the frequent words' hashes, a DataFrame with the `key` of each rare word, and the total word count."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(
            _tokenize(chunk).hashes for _, chunk in iter_text_chunks(batches)
        )

    counts = (
        texts.select("text")
        .mapInArrow(count_words, KEY_COUNTS_SCHEMA)
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    counts = stager(counts.where(F.col("n") > 1), "word-counts")
    # Safe to collect: there are fewer than sqrt(2 * token count) distinct frequencies.
    frequencies, n_words = (
        np.array(sorted(counts.groupBy("n").count().collect(), reverse=True))
        .reshape(-1, 2)
        .T
    )
    rare_threshold = frequencies[np.cumsum(n_words) > max_frequent].max(initial=0)
    frequent_words = (
        counts.where(F.col("n") > int(rare_threshold))
        .toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])
    )
    rare_words = counts.where(F.col("n") <= int(rare_threshold)).select("key")
    return (
        frequent_words["key"].to_numpy().view(np.uint64),
        rare_words,
        int(n_words.sum()),
    )


def _encode_blocks(
    texts: DataFrame, frequent_hashes: np.ndarray, has_rare: bool, block_tokens: int
) -> DataFrame:
    """Return one row per `block` of about `block_tokens` tokens, with its `documents` and concatenated token `ids`.

    If the vocabulary also has rare words, `other_ids` holds the hash of each token marked unknown in `ids`.
    """
    vocab_broadcast = broadcast_model(texts.sparkSession, pd.Index(frequent_hashes))

    def encode_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        for rows, chunk in iter_text_chunks(batches):
            words = _tokenize(chunk)
            ids = (
                vocab_broadcast.value.get_indexer(words.hashes) + UNKNOWN_ID + 1
            ).astype("<u4")
            unknown_positions = np.flatnonzero((ids == UNKNOWN_ID) & has_rare)
            split_points = words.bounds[1:-1]
            hashes = np.split(
                words.hashes[unknown_positions],
                np.searchsorted(unknown_positions, split_points),
            )
            yield from zip(
                append_columns(rows, n_tokens=words.counts).to_pylist(),
                np.split(ids, split_points),
                hashes,
            )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_size(
            encode_documents(batches),
            lambda document: len(document[1]) + _ROW_TOKENS,
            block_tokens,
        ):
            documents, *columns = zip(*block)
            packed = {
                name: [np.concatenate(parts).tobytes()]
                for name, parts in zip(("ids", "other_ids"), columns)
            }
            yield pa.record_batch(
                {
                    "documents": pa.array([documents], pa.list_(_DOCUMENT_ARROW_TYPE)),
                    **packed,
                }
            )

    return texts.mapInArrow(encode_partition, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _resolve_rare_words(
    encoded: DataFrame, rare_words: DataFrame, stager: Stager
) -> DataFrame:
    """Replace each hash in `other_ids` that is not in `rare_words` with the unknown id."""

    def emit_lookup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, hashes in zip(batch["block"], batch["other_ids"]):
                keys = pd.unique(np.frombuffer(hashes.as_py(), "<i8"))
                yield pa.record_batch(
                    {"block": np.full(len(keys), block_id.as_py()), "key": keys}
                )

    def resolve_block(row: pa.Table, block_matches: pa.Table) -> pa.Table:
        hashes = from_binary_column(row["other_ids"], "<i8")
        ids = np.where(
            pd.Index(hashes).isin(block_matches["key"].to_numpy()), hashes, UNKNOWN_ID
        )
        return row.drop_columns(["other_ids"]).append_column(
            "other_ids", pa.array([ids.tobytes()])
        )

    lookup_keys = encoded.select("block", "other_ids").mapInArrow(
        emit_lookup_keys, "block long, key long"
    )
    matches = stager(lookup_keys.join(rare_words, "key", "left_semi"), "rare-words")
    return (
        encoded.groupBy("block")
        .cogroup(matches.groupBy("block"))
        .applyInArrow(resolve_block, f"{_BLOCKS_SCHEMA}, block long")
    )


def _decode_block(
    row: pa.Table | pa.RecordBatch, order: int, n_shards: int
) -> tuple[NgramBlock, pa.Table]:
    documents = pa.Table.from_struct_array(row["documents"][0].values)
    ids = from_binary_column(row["ids"], "<u4").astype(np.uint64)
    if len(other_ids := from_binary_column(row["other_ids"], "<u8")):
        ids[ids == UNKNOWN_ID] = other_ids
    return NgramBlock(ids, documents["n_tokens"].to_numpy(), order, n_shards), documents


def _count_corpus_ngrams(encoded: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide `target` and `background` counts of each block's n-grams, per `block` and `shard`."""

    def count_block(row: pa.RecordBatch) -> pa.RecordBatch:
        block, documents = _decode_block(row, order, n_shards)
        in_target = documents["in_target"].to_numpy()
        return pa.record_batch(
            {
                "block": np.full(len(block.shards), row["block"][0].as_py()),
                "shard": block.shards.astype(np.int64),
                "target": to_binary_column(
                    block.counts(in_target).astype("<u4"), block.shard_bounds
                ),
                "background": to_binary_column(
                    block.counts(np.ones_like(in_target)).astype("<u4"),
                    block.shard_bounds,
                ),
                "keys": to_binary_column(block.keys, block.shard_bounds),
            }
        )

    def aggregate_shard(shard_counts: pa.Table) -> pa.Table:
        key_indices = np.unique(
            from_binary_column(shard_counts["keys"], "<u8"), return_inverse=True
        )[1]
        bounds = offsets(pc.binary_length(shard_counts["keys"]).to_numpy() // 8)
        result = shard_counts.select(["block", "shard"])
        for name in ("target", "background"):
            totals = np.bincount(
                key_indices, from_binary_column(shard_counts[name], "<u4")
            ).astype("<f4")
            result = result.append_column(
                name, to_binary_column(totals[key_indices], bounds)
            )
        return result

    counts_schema = "block long, shard long, target binary, background binary"
    partial_counts = encoded.mapInArrow(
        lambda batches: (
            count_block(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        ),
        f"{counts_schema}, keys binary",
    )
    return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, counts_schema)


def _compute_losses(
    encoded: DataFrame,
    ngram_counts: DataFrame,
    order: int,
    n_shards: int,
    target_model: Smoothing,
    background_model: Smoothing,
) -> DataFrame:
    def score_block(row: pa.Table, counts: pa.Table) -> pa.Table:
        block, documents = _decode_block(row, order, n_shards)
        counts = counts.sort_by("shard")
        in_target = documents["in_target"].to_numpy()
        for name, in_training, model in ("target", in_target, target_model), (
            "background",
            np.ones_like(in_target),
            background_model,
        ):
            losses = block.losses(
                from_binary_column(counts[name], "<f4"), in_training, model
            )
            documents = documents.append_column(
                f"{name}_loss", pa.array(losses, pa.float64())
            )
        return documents

    blocks = encoded.groupBy("block").cogroup(ngram_counts.groupBy("block"))
    return blocks.applyInArrow(
        score_block, f"{_DOCUMENTS_SCHEMA}, target_loss double, background_loss double"
    )
