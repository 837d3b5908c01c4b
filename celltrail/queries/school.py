"""The school dataset. Each table is a Parquet file or directory named ``<table>.parquet``.

``student_feed``, ``enrollment_feed``, ``gradebook_feed``
    Change feeds of three versioned tables.
``student_feed_2025``
    The following month of the student feed, with a nightly bulk update.
``commit_log``
    The author of each student and enrollment commit, and whether it was flagged as faulty.
``profiles_old``, ``profiles_new``
    Two snapshots of a table without a change feed.
``student_copy``, ``student_intake``
    A downstream copy of the students table, and pending edits to merge into it.
``feed_inbox``
    Another school's student feed, delivered as JSON lines.
``column_spec``, ``spec_drafts``, ``report_requests``
    The active column spec, and manually entered draft specs and report requests.
``events``
    An event log that records only new values.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from celltrail.operators.commits import filter_commit_log
from celltrail.operators.updates import get_unambiguous_updates
from celltrail.scratch import new_scratch_path
from celltrail.sources.catalog import create_database, create_table, get_feed_table_name
from celltrail.sources.files import child, read_in_small_splits
from celltrail.spec import TableSpec

STUDENTS = TableSpec(
    "students", keys=("id",), tracked=("grade", "year", "age"), ignored=("name",)
)
STUDENT_VALUES = ("name", "grade", "year", "age")
ENROLLMENTS = TableSpec(
    "enrollments",
    keys=("student_id", "course_code"),
    tracked=("status", "fee", "paid", "due_on", "remark"),
    ignored=("synced_at",),
)
PROFILE_KEYS = ("profile_id",)
PROFILE_ACCOUNT = ("email", "credits", "balance", "active")
INBOX_SCHEMA = (
    "id long, name string, grade double, year int, age int, "
    "_change_type string, _commit_version long, _commit_timestamp timestamp_ltz"
)

# Version 0 creates the table and version 1 is the initial load.
FIRST_LOAD = 1
AFTER_FIRST_LOAD = 2
# The source version that student_copy is declared to be in sync with.
COPY_VERSION = 45_000_000


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet data."""
    return child(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table."""
    return spark.read.parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full change feed in partitions small enough to sort in memory, regardless of feed size."""
    return read_in_small_splits(spark, table_path(data_dir, table))


def student_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the student change feed."""
    return read_feed(spark, data_dir, "student_feed")


def enrollment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enrollment change feed."""
    return read_feed(spark, data_dir, "enrollment_feed")


def student_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downstream student copy in partitions small enough to sort in memory."""
    return read_in_small_splits(spark, table_path(data_dir, "student_copy"))


def student_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending edits to the student copy in partitions small enough to sort in memory."""
    return read_in_small_splits(spark, table_path(data_dir, "student_intake"))


def read_logged_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the feeds covered by the column spec and the commit log, keyed by table name."""
    return {
        "students": student_feed(spark, data_dir),
        "enrollments": enrollment_feed(spark, data_dir),
    }


def read_student_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unambiguous updates from the student feed."""
    return get_unambiguous_updates(student_feed(spark, data_dir), STUDENTS.keys)


def read_student_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the commit log for the students table."""
    return filter_commit_log(read_table(spark, data_dir, "commit_log"), "students")


def read_profile_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the old and new profile snapshots."""
    return read_table(spark, data_dir, "profiles_old"), read_table(
        spark, data_dir, "profiles_new"
    )


def create_run_database(spark: SparkSession) -> str:
    """Create an isolated database for one run so that a query cannot drop tables it did not create."""
    database = f"school_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, new_scratch_path(spark, "database"))
    return database


def register_student_feed(spark: SparkSession, data_dir: str) -> str:
    """Register the student feed in a new database and return the students table's qualified name."""
    table = f"{create_run_database(spark)}.students"
    create_table(
        spark, get_feed_table_name(table), location=table_path(data_dir, "student_feed")
    )
    return table
