"""Data integrity checks and repairs for change feeds and downstream copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from celltrail.feed import COMMIT_TIME
from celltrail.functions.times import to_instant
from celltrail.operators import repair
from celltrail.operators.capture import get_latest_edits
from celltrail.operators.integrity import (
    find_continuity_errors,
    find_orphans,
    reconcile_copy,
)
from celltrail.queries.school import (
    COPY_VERSION,
    ENROLLMENTS,
    STUDENT_VALUES,
    STUDENTS,
    enrollment_feed,
    student_copy,
    student_feed,
    student_intake,
    read_student_log,
)


def copy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs where the student copy differs from its source as of the copy's declared version."""
    copy_df = student_copy(spark, data_dir)
    return reconcile_copy(
        copy_df, student_feed(spark, data_dir), STUDENTS.keys, COPY_VERSION
    )


def feed_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits where a student's changes are inconsistent with the row's previous state."""
    return find_continuity_errors(student_feed(spark, data_dir), STUDENTS.keys)


def orphaned_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollments that reference a deleted or unknown student as of a fixed timestamp."""
    as_of_filter = col(COMMIT_TIME) <= to_instant("2024-10-18 16:00:00")
    return find_orphans(
        enrollment_feed(spark, data_dir).filter(as_of_filter),
        ENROLLMENTS.keys,
        ["student_id"],
        student_feed(spark, data_dir).filter(as_of_filter),
        STUDENTS.keys,
    ).withColumnRenamed("parent_version", "student_version")


def undo_faulty_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cell-level repairs that roll back commits flagged as faulty while preserving later corrections."""
    faulty_commits = read_student_log(spark, data_dir).filter("is_faulty")
    return repair.build_rollback_repairs(
        student_feed(spark, data_dir), STUDENTS.keys, STUDENTS.tracked, faulty_commits
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells where edits to the student copy conflict with concurrent changes in the source."""
    edits = student_intake(spark, data_dir)
    return repair.merge_conflicts(
        student_copy(spark, data_dir),
        get_latest_edits(
            edits,
            STUDENTS.keys,
            STUDENT_VALUES,
            ["edited_at", "row_id"],
            col("is_deleted"),
        ),
        student_feed(spark, data_dir),
        STUDENTS.keys,
        STUDENTS.tracked,
    )
