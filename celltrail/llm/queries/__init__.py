"""Predefined queries over a text corpus. Each takes a SparkSession and the directory containing these tables.

``documents``
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``labels``
    Reviewed ``quality`` labels (0 or 1) for a subset of documents.
``benchmark``
    Test items (``item_id`` and ``text``) that must be excluded from training data.
``pages``
    Crawled pages with a ``page_id`` and a ``url``.
``conversations``
    A chat log: ``conv_id``, ``turn``, ``role`` and ``text``.

Queries whose leading columns can be expressed in SQL have a matching ``<query>.sql`` in this directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, concat_ws, crc32, lit, sha2, size

from celltrail.llm.chat import format_conversations
from celltrail.llm.columns import words
from celltrail.llm.decontamination import find_contamination
from celltrail.llm.language import identify_languages, train_language_model
from celltrail.llm.mixing import mix_sources
from celltrail.llm.near_duplicates import near_duplicate_classes
from celltrail.llm.quality_model import score_quality, train_quality_model
from celltrail.llm.quality_rules import apply_rules
from celltrail.llm.secret_scan import scan_secrets
from celltrail.llm.substring_dedup import remove_repeated_passages
from celltrail.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from celltrail.operators.frames import literal_frame
from celltrail.queries.school import read_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, matched item count and hash, and contamination flag."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any contained in a longer conversation."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate candidate secrets in the documents and classify them with a random forest."""
    return scan_secrets(
        read_table(spark, data_dir, "documents"), path=col("source")
    ).drop("text_hash")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes per document, with a hash of the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(concat_ws(" ", words(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mix the size of the corpus, rebalanced so that no source dominates."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked and report the matching rule from ``URL_RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, literal_frame(spark, URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a centroid model, holding out a fifth of the corpus from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    results = apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit(["words", "repeated_word_share"])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
