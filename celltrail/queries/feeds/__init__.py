"""Filter, inspect, ingest and transform change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from celltrail.feed import Commit
from celltrail.operators import commits
from celltrail.operators.feeds import feed_from_log
from celltrail.operators.frames import union_with_label
from celltrail.operators.net import endpoints
from celltrail.operators.trail import rank_audit_trail
from celltrail.plans.archive import write_compacted_feed
from celltrail.plans.ingest import Inbox
from celltrail.queries.school import (
    AFTER_FIRST_LOAD,
    COPY_VERSION,
    INBOX_SCHEMA,
    STUDENTS,
    register_student_feed,
    enrollment_feed,
    read_logged_feeds,
    read_table,
    student_feed,
    table_path,
)
from celltrail.scratch import new_scratch_path
from celltrail.sources.catalog import get_feed_table_name, publish_changes
from celltrail.sources.feeds import read_changes, read_changes_by_path, store_feed
from celltrail.sources.ranges import select_changes


def feed_version_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a version range of the student feed by catalog name and publish it as a view."""
    changes = read_changes(
        spark,
        get_feed_table_name(register_student_feed(spark, data_dir)),
        20_000_000,
        60_000_000,
    )
    return publish_changes(changes, "students")


def feed_from_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the student feed by path, returning all changes after the downstream copy's version."""
    return read_changes_by_path(
        spark, table_path(data_dir, "student_feed"), COPY_VERSION + 1
    )


def feed_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student changes committed between two timestamps given as strings."""
    return select_changes(
        student_feed(spark, data_dir), "2024-05-05 00:00:00", "2024-09-07 00:00:00"
    )


def feed_from_time_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enrollment feed to a directory and read it back by path from a starting timestamp."""
    feed = enrollment_feed(spark, data_dir)
    path = new_scratch_path(spark, "enrollment-feed")
    store_feed(feed, path)
    return read_changes_by_path(spark, path, "2024-05-05 00:00:00", schema=feed.schema)


def feed_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's earliest and latest records after the initial load."""
    return endpoints(
        select_changes(student_feed(spark, data_dir), AFTER_FIRST_LOAD), STUDENTS.keys
    )


def feed_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student audit trail sorted by key, ranked both oldest first and newest first."""
    return rank_audit_trail(student_feed(spark, data_dir), STUDENTS.keys)


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every student and enrollment commit with its timestamp, author and size."""
    return commits.commit_history(
        read_logged_feeds(spark, data_dir), read_table(spark, data_dir, "commit_log")
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest version and the start of its available history."""
    return union_with_label(
        {
            table: commits.feed_extent(feed)
            for table, feed in read_logged_feeds(spark, data_dir).items()
        }
    )


def inbox_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON lines into a typed feed table and return each line's ingestion status."""
    inbox = Inbox(
        spark, new_scratch_path(spark, "inbox"), StructType.fromDDL(INBOX_SCHEMA)
    )
    inbox.load(read_table(spark, data_dir, "feed_inbox"))
    return inbox.lines(label="status")


def feed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the student feed with its older history compacted into a single base snapshot."""
    base_commit = Commit(60_000_000, "2024-09-07 00:00:00")
    return write_compacted_feed(
        student_feed(spark, data_dir),
        STUDENTS.keys,
        base_commit,
        new_scratch_path(spark, "compacted"),
    )


def log_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert events to a change feed with preimages and postimages, treating each as an upsert by user."""
    events = read_table(spark, data_dir, "events")
    return feed_from_log(
        events, ["user_id"], ["event_type", "value"], serial="event_id", time="ts"
    )
