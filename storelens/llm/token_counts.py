"""Count tokens per document in flat token files, which store concatenated token IDs without an index.

Files are split into blocks by byte range, so a large file is read by many tasks in parallel. Each task finds
the separators in its block with one vectorised comparison. A prefix scan over two values per block then
gives the number of documents that ended before each block and the start offset of its first document.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.batches import append_columns
from storelens.runtime.session import get_shuffle_partitions
from storelens.runtime.staging import stage

BLOCK_TOKENS = 1 << 21
BLOCKS_PER_SCAN_GROUP = 4096


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the matching files in a folder, with their `path` and `length` in bytes."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://"), safe=":/@")
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_stretch: int = BLOCKS_PER_SCAN_GROUP,
) -> DataFrame:
    """Return `path`, `doc_no`, `start`, `n_tokens` and `terminated` for each document in `files` (`path`, `length`).

    Documents are numbered from 0 in each file. `start` is the document's token offset, and `n_tokens` excludes
    the separator. Consecutive separators delimit an empty document, and a document may span any number of
    blocks. Tokens after a file's last separator form a document with `terminated` set to false.

    Trailing bytes that do not form a complete token ID are ignored. Empty files and rows with a null path or length
    are skipped, and duplicate paths are read once. Other columns are ignored, and empty input yields empty output.
    """
    blocks = _split_into_blocks(files, np.dtype(dtype).itemsize, block_tokens)
    doc_ends = stage(
        _find_document_ends(blocks, separator, dtype, block_tokens), "separators"
    )
    with_offsets = doc_ends.join(
        _compute_block_offsets(doc_ends, blocks_per_stretch), ["path", "block"]
    )
    prev_ends = F.slice(
        F.array_prepend("ends", F.col("previous_end")), 1, F.size("ends")
    )
    spans = F.zip_with(
        prev_ends,
        "ends",
        lambda prev, end: F.struct((prev + 1).alias("start"), end.alias("end")),
    )
    return with_offsets.select(
        "path", "file_tokens", "docs_before", F.posexplode(spans).alias("place", "span")
    ).select(
        "path",
        (F.col("docs_before") + F.col("place")).alias("doc_no"),
        "span.start",
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (F.col("span.end") < F.col("file_tokens")).alias("terminated"),
    )


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    sizes = files.groupBy("path").agg(
        F.expr(f"max(length) div {token_bytes}").alias("file_tokens")
    )
    sizes = sizes.filter(F.col("path").isNotNull() & (F.col("file_tokens") > 0))
    blocks = sizes.withColumn(
        "block",
        F.explode(
            F.sequence(F.lit(0), F.expr(f"(file_tokens - 1) div {block_tokens}"))
        ),
    )
    # Each small row triggers megabytes of I/O, so fix the partition count to stop Spark coalescing by size.
    return blocks.repartition(
        get_shuffle_partitions(files.sparkSession), "path", "block"
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: str, block_tokens: int
) -> DataFrame:
    """Return the file-relative token offsets where documents end in each block, omitting blocks with none."""
    token_bytes = np.dtype(dtype).itemsize

    def find_ends(path: str, file_tokens: int, block: int) -> np.ndarray:
        start = block * block_tokens
        n_tokens = min(block_tokens, file_tokens - start)
        file_system, fs_path = resolve_filesystem(path)
        with file_system.open_input_file(fs_path) as file:
            token_ids = np.frombuffer(
                file.read_at(n_tokens * token_bytes, start * token_bytes),
                dtype,
                n_tokens,
            )
        ends = start + np.flatnonzero(token_ids == separator)
        is_unterminated = start + n_tokens == file_tokens and token_ids[-1] != separator
        return np.append(ends, file_tokens) if is_unterminated else ends

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                if len(ends := find_ends(**block)):
                    yield append_columns(batch[i : i + 1], ends=[ends])

    return blocks.mapInArrow(
        scan_blocks, "path string, file_tokens long, block long, ends array<long>"
    )


def _compute_block_offsets(doc_ends: DataFrame, blocks_per_stretch: int) -> DataFrame:
    """Compute `docs_before` and `previous_end` per block with a prefix scan within, then across, groups of blocks."""
    blocks = doc_ends.select(
        "path",
        "block",
        F.expr(f"block div {blocks_per_stretch}").alias("stretch"),
        F.size("ends").alias("n_docs"),
        F.element_at("ends", -1).alias("last_end"),
    )
    scan_groups = blocks.groupBy("path", "stretch").agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_end").alias("last_end")
    )
    block_offsets = _exclusive_scan(blocks, ["path", "stretch"], "block")
    group_offsets = _exclusive_scan(scan_groups, ["path"], "stretch")
    return block_offsets.join(group_offsets, ["path", "stretch"]).select(
        "path",
        "block",
        (F.col("docs_before_stretch") + F.col("docs_before_block")).alias(
            "docs_before"
        ),
        F.coalesce("end_before_block", "end_before_stretch", F.lit(-1)).alias(
            "previous_end"
        ),
    )


def _exclusive_scan(
    df: DataFrame, partition_keys: list[str], order_col: str
) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.select(
        *partition_keys,
        order_col,
        F.zeroifnull(F.sum("n_docs").over(preceding_rows)).alias(
            f"docs_before_{order_col}"
        ),
        F.max("last_end").over(preceding_rows).alias(f"end_before_{order_col}"),
    )
