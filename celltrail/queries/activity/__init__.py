"""Statistics on the authors, frequency and magnitude of changes."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.operators import activity
from celltrail.operators.updates import get_unambiguous_updates
from celltrail.queries.school import (
    ENROLLMENTS,
    STUDENT_VALUES,
    STUDENTS,
    enrollment_feed,
    read_student_log,
    read_student_updates,
)


def column_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each student column is changed, populated or set to null per month."""
    return activity.column_change_stats(
        read_student_updates(spark, data_dir), STUDENT_VALUES
    )


def changed_column_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrollment columns that change together and count how many of those updates a report would show."""
    return activity.changed_column_sets(
        _read_enrollment_updates(spark, data_dir), ENROLLMENTS
    )


def value_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between enrollment statuses."""
    transitions = activity.value_transitions(
        _read_enrollment_updates(spark, data_dir), ENROLLMENTS.keys, "status"
    )
    return transitions.withColumnRenamed("keys", "enrollments")


def most_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 students whose tracked cells change most often."""
    return activity.most_changed_rows(
        read_student_updates(spark, data_dir), STUDENTS, top=100
    )


def changes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student changes and affected rows by user and column."""
    return activity.changes_by_user(
        read_student_updates(spark, data_dir),
        STUDENTS,
        read_student_log(spark, data_dir),
    )


def numeric_change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student changes more than three standard deviations from the column's mean change."""
    return activity.numeric_outliers(
        read_student_updates(spark, data_dir), STUDENTS.keys, STUDENTS.tracked
    )


def change_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 changes per column for manual review."""
    return activity.sample_changes(
        read_student_updates(spark, data_dir), STUDENTS, size=200
    )


def _read_enrollment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_unambiguous_updates(enrollment_feed(spark, data_dir), ENROLLMENTS.keys)
