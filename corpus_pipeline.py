"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
Edge cases are handled as documented by the operators in `storelens.llm`, and empty input produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--stages-dir STAGES_DIR]
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import flag_contamination
from storelens.llm.host_quality import evaluate_document_quality
from storelens.llm.jaccard_join import drop_near_duplicates
from storelens.llm.packing import assemble_sequences, pack_documents
from storelens.llm.repeats import remove_repeats
from storelens.llm.rows import carry, restore_input_columns
from storelens.llm.stages import resume_stages, build_stage_report
from storelens.llm.tables import read_corpus_table, read_documents
from storelens.runtime.session import build_session
from storelens.runtime.staging import (
    cleanup_scratch,
    new_scratch_path,
    stage,
    workspace,
)

# Minimum repeat length, low enough to catch a passage of fifty short words.
REPEAT_BYTES = 200


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents that are null, empty, too short, repetitive or from low-quality sources."""
    evaluated_df = evaluate_document_quality(
        carry(docs, F.col("doc_id"), F.col("text"), F.col("source"))
    )
    return restore_input_columns(evaluated_df.filter("kept"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping the lowest ID. Blank texts never match."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every occurrence of a long repeated passage, and drop documents that become blank as a result.

    Documents without repeated passages are unchanged, including those with null or empty text.
    """
    deduped_df = remove_repeats(
        carry(docs, F.col("doc_id"), F.col("text"), F.col("n_chars")), REPEAT_BYTES
    )
    is_unchanged = F.size("removed_spans") == 0
    result_df = restore_input_columns(
        deduped_df.filter(is_unchanged | F.col("kept_text").rlike(r"\S")),
        text=F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        n_chars=F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("kept_text")),
    )
    return result_df.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item in `data_dir`. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = flag_contamination(
        carry(docs, F.col("doc_id"), F.col("text")), benchmark_df
    )
    return restore_input_columns(flagged_df.filter(~F.col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each row's token IDs into 2,048-token sequences. A null or empty text yields only the EOS token."""
    return pack_documents(docs, capacity=2048, end_id=0)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return the packed document chunks. Each stage's output is materialized as Parquet."""
    docs = read_documents(spark, data_dir)
    with workspace(spark, "corpus-pipeline") as materialize:
        for name, transform in PIPELINE_STAGES[:-1]:
            docs = materialize(transform(spark, docs, data_dir), name)
        name, transform = PIPELINE_STAGES[-1]
        return stage(transform(spark, docs, data_dir), name)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences for a data directory and report what each stage removed."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--stages-dir",
        help="keep each stage's result here, so that a stopped run can be resumed",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        results = resume_stages(
            spark,
            PIPELINE_STAGES,
            args.data_dir,
            args.stages_dir or new_scratch_path(spark, "stages"),
        )
        _, packed_df = results.popitem()
        assemble_sequences(packed_df).write.parquet(args.output_dir)
        build_stage_report(results).show(truncate=False)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
