"""Queries that run each corpus operator on a whole data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import flag_contamination
from storelens.llm.host_quality import apply_quality_rules, compute_quality_metrics
from storelens.llm.jaccard_join import jaccard_join
from storelens.llm.language_id import fit_language_model, identify_languages
from storelens.llm.lm_scoring import cross_entropy_difference
from storelens.llm.packing import pack_documents
from storelens.llm.repeats import remove_repeats
from storelens.llm.tables import read_corpus_table, read_documents
from storelens.llm.toxicity import fit_toxicity_model, score_toxicity
from storelens.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, url_path
from storelens.plans.lookups import join_lookup_table
from storelens.runtime.staging import stage

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to its path template.

    A page whose last path segment is the id of a reviewed document inherits that document's label.
    """
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(\.\w+|/)?$", 1
    ).try_cast("long")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labelled_pages = join_lookup_table(
        pages, _read_review_labels(spark, data_dir), ["doc_id"], F.col("page_id")
    )
    return filter_urls(labelled_pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote a benchmark item, and report the closest match."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic. Labels for a fifth of the documents are held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_join(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def compute_packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its ids."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, capacity=2048, end_id=0, keep_of_ids=F.crc32
    ).withColumnRenamed("ids", "ids_crc32")


def score_target_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy under the documents reviewed as good, minus that under the whole corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labelled_docs = join_lookup_table(
        docs, _read_review_labels(spark, data_dir), ["doc_id"], F.col("text")
    )
    return cross_entropy_difference(
        labelled_docs.withColumn("in_target", ~F.col("is_bad"))
    )


def summarise_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as repeated 400-byte substrings, with a digest of the remainder.

    A fifty-word passage is usually too short to be removed, so `n_repeated` counts the bytes in repeated
    200-byte substrings, whether or not they are removed.
    """
    n_repeated = F.aggregate(
        "repeated_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(
        read_documents(spark, data_dir), min_bytes=400, report_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_repeated.alias("n_repeated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, and whether it passes the base rules and the source-level check."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    metrics = stage(compute_quality_metrics(docs).drop("text"), "measures")
    return apply_quality_rules(metrics, host="source").drop("source")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reviewed `doc_id`, with `is_bad` set if it was labelled low quality or toxic."""
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    return stage(
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad),
        "reviews",
    )
