"""A five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
All but the last preserve their input columns. See the operators in ``celltrail.llm`` for how null,
empty and duplicate rows are handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from celltrail.llm.decontamination import decontaminate
from celltrail.llm.mixing import mix_sources
from celltrail.llm.near_duplicates import drop_near_duplicates
from celltrail.llm.quality_rules import filter_by_quality
from celltrail.llm.secret_scan import redact_secrets, scan_secrets
from celltrail.queries.school import read_table
from celltrail.scratch import materialize_to_parquet


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty documents."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near duplicates and repeated rows, keeping one row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop benchmark-contaminated documents and remove benchmark passages from the rest."""
    return _edited(
        docs, lambda df: decontaminate(df, read_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, without dropping any rows."""
    return _edited(
        docs, lambda df: redact_secrets(df, scan_secrets(df, path=col("source")))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample with more uniform source weights, using the remaining token count as the token budget."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _edited(docs: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``transform`` and adjust ``n_chars`` by the change in each document's text length."""
    n_chars = col("n_chars")
    text_length = coalesce(length("text"), lit(0))
    return transform(docs.withColumn("n_chars", n_chars - text_length)).withColumn(
        "n_chars", n_chars + text_length
    )
