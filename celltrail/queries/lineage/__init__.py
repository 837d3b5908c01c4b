"""Transitive lineage queries: rows across key changes, and commit dependencies through shared rows."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.operators.lineage import (
    find_dependent_commits,
    diff_lineages,
    resolve_key_lineages,
)
from celltrail.queries.school import (
    ENROLLMENTS,
    STUDENTS,
    enrollment_feed,
    student_feed,
)


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all IDs that have belonged to the same student."""
    return resolve_key_lineages(student_feed(spark, data_dir), STUDENTS.keys)


def diff_across_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net changes for students whose ID changed, which key-based reports cannot match."""
    return diff_lineages(student_feed(spark, data_dir), STUDENTS)


def rollback_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollment commits that depend, directly or transitively, on a version range to be rolled back."""
    return find_dependent_commits(
        enrollment_feed(spark, data_dir), ENROLLMENTS.keys, 70_000_000, 70_009_999
    )
