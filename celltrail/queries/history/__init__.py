"""Time travel and cell-level history queries on the students table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from celltrail.feed import COMMIT_TIME, INSERT, has_change_type
from celltrail.functions.columns import has_non_null_key
from celltrail.operators import history
from celltrail.operators.diff import compute_rollback_changes
from celltrail.operators.states import snapshot, reconstruct_snapshots
from celltrail.plans.archive import write_audit_log, write_row_history
from celltrail.queries.school import (
    ENROLLMENTS,
    STUDENTS,
    enrollment_feed,
    student_feed,
    read_student_log,
    read_student_updates,
)
from celltrail.scratch import new_scratch_path


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current student snapshot from the feed, with each row's last commit version."""
    return snapshot(student_feed(spark, data_dir), STUDENTS.keys, last_commit="version")


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct student snapshots as of three earlier versions."""
    return reconstruct_snapshots(
        student_feed(spark, data_dir),
        STUDENTS.keys,
        [10_000_000, 40_000_000, 70_000_000],
    )


def restore_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal row changes that restore the students table to just before version 50,000,000."""
    return compute_rollback_changes(
        student_feed(spark, data_dir), STUDENTS.keys, 49_999_999
    )


def cell_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit log of every student cell change with its commit, timestamp and author."""
    feed = student_feed(spark, data_dir)
    commit_log = read_student_log(spark, data_dir)
    return write_audit_log(
        feed, STUDENTS, commit_log, new_scratch_path(spark, "audit-log")
    ).cells


def row_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each student's tracked values with the version range in which they were valid (SCD Type 2)."""
    return write_row_history(
        student_feed(spark, data_dir), STUDENTS, new_scratch_path(spark, "row-history")
    )


def cell_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit and author that set the current value of each student cell."""
    feed = student_feed(spark, data_dir)
    commit_log = read_student_log(spark, data_dir)
    return history.cell_blame(feed, STUDENTS.keys, STUDENTS.tracked, commit_log)


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student changes that were later reverted and so do not appear in net reports."""
    return history.reverted_changes(
        read_student_updates(spark, data_dir), STUDENTS.keys, STUDENTS.tracked
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new enrollment to the student's values as of the enrollment time."""
    new_enrollments = (
        enrollment_feed(spark, data_dir)
        .filter(has_change_type(INSERT) & has_non_null_key(ENROLLMENTS.keys))
        .select(*ENROLLMENTS.keys, col(COMMIT_TIME).alias("enrolled_at"))
        .distinct()
    )
    return history.join_as_of(
        new_enrollments,
        on=["student_id"],
        time="enrolled_at",
        feed=student_feed(spark, data_dir),
        keys=STUDENTS.keys,
        columns=STUDENTS.tracked,
        found="student_found",
    )


def daily_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day student count and the number of students added and removed each day."""
    return history.count_daily_keys(student_feed(spark, data_dir), STUDENTS.keys)
