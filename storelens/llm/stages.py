"""Run corpus pipeline stages with resumable checkpoints, and report how much data each stage removed."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_documents
from storelens.runtime import folders
from storelens.sources.tables import create_small_dataframe, table_path

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

INPUT = "input"

_INPUT_TABLES = ("documents", "benchmark")
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_REPORT_SCHEMA = (
    "stage string, n_docs long, n_bytes long, docs_removed long, bytes_removed long"
)


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Run incomplete stages and return the input documents (keyed by `INPUT`) followed by each stage's output.

    Outputs are checkpointed under `folder`, keyed by a digest of the input files and the stage names so far.
    Changing the input or stage order triggers a rerun, but changing a stage's code or settings requires a new
    name or folder. Each attempt writes to its own folder, and nothing is ever overwritten or deleted.
    """
    docs = read_documents(spark, data_dir)
    results = {INPUT: docs}
    lineage = hashlib.sha256(_input_fingerprint(spark, data_dir).encode())
    for name, transform in stages:
        lineage.update(f"/{name}".encode())
        stage_dir = f"{folder}/{name}-{lineage.hexdigest()[:16]}"
        if folders.list_complete_subfolders(spark, stage_dir):
            logger.info("Stage %s is already in %s.", name, stage_dir)
        else:
            transform(spark, docs, data_dir).write.options(**_WRITE_OPTIONS).parquet(
                f"{stage_dir}/{uuid.uuid4().hex}"
            )
        docs = results[name] = spark.read.parquet(
            f"{stage_dir}/{folders.list_complete_subfolders(spark, stage_dir)[0]}"
        )
    return results


def build_stage_report(results: Mapping[str, DataFrame]) -> DataFrame:
    """Report each stage's document count and text bytes, in order, with the reduction from the previous stage."""
    aggregations = F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    sizes = [docs.agg(*aggregations).first() for docs in results.values()]
    rows = [
        (name, n_docs, n_bytes, docs_before - n_docs, bytes_before - n_bytes)
        for name, (n_docs, n_bytes), (docs_before, bytes_before) in zip(
            results, sizes, sizes[:1] + sizes
        )
    ]
    return create_small_dataframe(SparkSession.active(), rows, _REPORT_SCHEMA)


def _input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Hash input file metadata to detect added, removed or replaced files without reading their contents."""
    paths = [
        path
        for name in _INPUT_TABLES
        if folders.exists(spark, path := table_path(data_dir, name))
    ]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )
