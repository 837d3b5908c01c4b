"""Streaming jobs that replay whole tables in several micro-batches, stopping and restarting after each."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from celltrail.queries.school import ENROLLMENTS, STUDENTS, table_path
from celltrail.scratch import new_scratch_path
from celltrail.streaming.aggregates import (
    start_hourly_counts,
    start_lag_watch,
    start_mirror,
    start_net_report,
)
from celltrail.streaming.histories import (
    start_cell_changes,
    start_edit_sessions,
    start_history,
    start_unpaired_watch,
)
from celltrail.streaming.replay import replay
from celltrail.streaming.sinks import RunningJob

# Commit versions in the school dataset are sparse: this span covers about nine days.
SPAN = 2**21


def stream_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cell-level enrollment changes, even if an update's preimage and postimage arrive separately."""
    return _run_replay(
        spark,
        data_dir,
        partial(start_cell_changes, spec=ENROLLMENTS, span=SPAN),
        "enrollment_feed",
    )


def stream_net_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a net change report for students, updating and retracting rows as commits arrive."""
    return _run_replay(
        spark, data_dir, partial(start_net_report, spec=STUDENTS), "student_feed"
    )


def stream_table_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a mirror of enrollments, with upserts and deletes that late-arriving rows cannot revert."""
    return _run_replay(
        spark, data_dir, partial(start_mirror, keys=ENROLLMENTS.keys), "enrollment_feed"
    )


def stream_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each enrollment's status history, correcting it when commits arrive out of order."""
    start_job = partial(
        start_history, keys=ENROLLMENTS.keys, columns=["status"], span=SPAN
    )
    return _run_replay(spark, data_dir, start_job, "enrollment_feed")


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student and enrollment inserts, updates and deletes per hour of commit time."""

    def start_job(students: DataFrame, enrollments: DataFrame, path: str) -> RunningJob:
        return start_hourly_counts(
            {"students": students, "enrollments": enrollments}, path
        )

    return _run_replay(spark, data_dir, start_job, "student_feed", "enrollment_feed")


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each student's updates, closing a session after more than 24 hours of inactivity."""
    start_job = partial(
        start_edit_sessions, keys=STUDENTS.keys, gap=timedelta(hours=24), span=SPAN
    )
    return _run_replay(spark, data_dir, start_job, "student_feed")


def stream_unpaired_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the student feed for update images whose matching preimage or postimage has not arrived."""
    return _run_replay(
        spark,
        data_dir,
        partial(start_unpaired_watch, keys=STUDENTS.keys, span=SPAN),
        "student_feed",
    )


def stream_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's delivery lag to determine when a daily report can be considered complete."""
    return _run_replay(spark, data_dir, start_lag_watch, "feed_inbox")


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., RunningJob],
    *tables: str
) -> DataFrame:
    """Replay the tables through a streaming job that writes to a new scratch folder, and return its output."""
    paths = [table_path(data_dir, table) for table in tables]
    return replay(
        spark, paths, partial(start_job, path=new_scratch_path(spark, "stream"))
    ).read()
