"""Change reports built from feeds, showing the changed rows and columns with their old and new values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from celltrail.operators import diff
from celltrail.operators.layouts import (
    changed_cells,
    in_reading_order,
    to_long,
    to_wide,
)
from celltrail.operators.net import pair_endpoints
from celltrail.operators.pairing import pair_images
from celltrail.operators.requests import resolve_requests
from celltrail.operators.shuffles import compute_in_bounded_tasks
from celltrail.operators.sizing import count_changed_pairs
from celltrail.operators.states import pair_versions
from celltrail.plans.archive import write_monthly_reports
from celltrail.plans.corrections import DailyReports
from celltrail.plans.incremental import ScheduledNetReport
from celltrail.plans.reports import (
    Snapshots,
    report_all_tables,
    report_table,
    process_requests,
)
from celltrail.queries.school import (
    AFTER_FIRST_LOAD,
    ENROLLMENTS,
    FIRST_LOAD,
    INBOX_SCHEMA,
    STUDENTS,
    register_student_feed,
    enrollment_feed,
    read_logged_feeds,
    read_profile_snapshots,
    read_table,
    student_feed,
)
from celltrail.scratch import new_scratch_path
from celltrail.sources.feeds import Source
from celltrail.sources.ranges import select_changes
from celltrail.spec import TableSpec, load_spec

RECENT_VERSION = 80_000_000


def feed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recent student changes in all three layouts and return the wide layout."""
    return report_table(
        spark,
        register_student_feed(spark, data_dir),
        RECENT_VERSION,
        column_spec=read_table(spark, data_dir, "column_spec"),
        output=new_scratch_path(spark, "feed-report"),
    ).wide


def range_net_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report comparing each student's earliest and latest records in a range; return the changed cells."""
    return report_table(
        spark,
        register_student_feed(spark, data_dir),
        20_000_000,
        60_000_000,
        column_spec=read_table(spark, data_dir, "column_spec"),
        output=new_scratch_path(spark, "net-report"),
        net=True,
    ).changed_only


def reader_options_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enrollment feed as JSON with day-first dates and report on it using custom reader options."""
    feed = enrollment_feed(spark, data_dir)
    path = new_scratch_path(spark, "export")
    options = {
        "dateFormat": "dd.MM.yyyy",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    feed.write.options(**options).json(path)
    return report_table(
        spark,
        "enrollments",
        AFTER_FIRST_LOAD,
        feed=Source(path, "json", options | {"mode": "FAILFAST"}, feed.schema),
        column_spec=read_table(spark, data_dir, "column_spec"),
        output=new_scratch_path(spark, "export-report"),
        net=True,
    ).wide


def all_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on every table in the column spec since its initial load and union the changed cells."""
    inputs = {
        table: select_changes(feed, AFTER_FIRST_LOAD)
        for table, feed in read_logged_feeds(spark, data_dir).items()
    }
    inputs["profiles"] = Snapshots(*read_profile_snapshots(spark, data_dir))
    return report_all_tables(
        read_table(spark, data_dir, "column_spec"),
        inputs,
        new_scratch_path(spark, "all-tables"),
    )


def range_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate report requests and resolve the valid ones to commit version ranges."""
    resolved = resolve_requests(
        read_table(spark, data_dir, "report_requests"),
        read_logged_feeds(spark, data_dir),
    )
    return resolved.select(
        "request_id", "status", "first_version", "last_version", "feed_rows"
    )


def requested_range_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process queued report requests, quarantining the invalid ones."""
    return process_requests(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "column_spec"),
        read_logged_feeds(spark, data_dir),
        new_scratch_path(spark, "requests"),
    ).reports


def resumable_net_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the student feed incrementally, with each run resuming after the last reported version.

    Run 2 simulates a failure between writing its rows and checkpointing its progress, and is retried.
    Run 4 finds no new commits.
    """
    feed = student_feed(spark, data_dir)
    path = new_scratch_path(spark, "scheduled-report")
    report = ScheduledNetReport(spark, path, STUDENTS)
    report.run(1, feed, up_to=30_000_000)
    report.write_rows(2, feed, up_to=60_000_000)

    restarted = ScheduledNetReport(spark, path, STUDENTS)
    restarted.run(2, feed, up_to=60_000_000)
    restarted.run(3, feed)
    restarted.run(4, feed)
    return restarted.read()


def monthly_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly net reports for students. Each month can later be reprocessed independently."""
    return write_monthly_reports(
        student_feed(spark, data_dir),
        STUDENTS,
        new_scratch_path(spark, "monthly-reports"),
    )


def late_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily reports, correct them for late-arriving records, and compare original and corrected cells."""
    report_schema = StructType(
        [
            field
            for field in StructType.fromDDL(INBOX_SCHEMA)
            if field.name not in STUDENTS.ignored
        ]
    )
    reports = DailyReports(
        spark, new_scratch_path(spark, "daily-reports"), STUDENTS, report_schema
    )
    reports.receive(read_table(spark, data_dir, "feed_inbox"))
    reports.issue()
    reports.correct()
    return reports.comparison()


def diff_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent student changes in the long layout, including unchanged cells."""
    wide_df = diff.diff_feed(
        select_changes(student_feed(spark, data_dir), RECENT_VERSION), STUDENTS
    )
    return in_reading_order(to_long(wide_df, STUDENTS), STUDENTS)


def diff_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the enrollment cells that changed between two timestamps."""
    changes = select_changes(
        enrollment_feed(spark, data_dir), "2024-05-05 00:00:00", "2024-09-07 00:00:00"
    )
    return in_reading_order(
        changed_cells(pair_images(changes, ENROLLMENTS.keys, ENROLLMENTS.tracked)),
        ENROLLMENTS,
    )


def diff_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one net change per student since the initial load, in the wide layout."""
    return diff.diff_net(
        select_changes(student_feed(spark, data_dir), AFTER_FIRST_LOAD), STUDENTS
    )


def diff_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide report for enrollments, whose column spec defines a two-column composite key."""
    changes = select_changes(enrollment_feed(spark, data_dir), AFTER_FIRST_LOAD)
    spec = load_spec(
        read_table(spark, data_dir, "column_spec"), "enrollments"
    ).checked_against(changes)
    return diff.diff_feed(changes, spec)


def diff_many_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse cell changes in the very wide gradebook table, tracking every column in its schema."""
    changes = select_changes(
        read_table(spark, data_dir, "gradebook_feed"), AFTER_FIRST_LOAD
    )
    spec = TableSpec.from_schema("gradebook", changes, keys=["student_id"])
    return changed_cells(pair_endpoints(changes, spec.keys, spec.tracked))


def diff_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a null-safe diff of student cells between an early version and the latest."""
    return diff.diff_versions(student_feed(spark, data_dir), STUDENTS, old=10_000_000)


def diff_added_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students added, removed and updated between two versions."""
    return diff.diff_rows(
        student_feed(spark, data_dir), STUDENTS, old=20_000_000, new=70_000_000
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a wide diff of the initial and current student snapshots, both reconstructed from the feed."""
    feed = student_feed(spark, data_dir)
    return compute_in_bounded_tasks(
        to_wide(pair_versions(feed, STUDENTS.keys, FIRST_LOAD, None), STUDENTS), feed
    )


def diff_ignored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student changes that reports omit because the column spec ignores their column."""
    feed = student_feed(spark, data_dir)
    spec = load_spec(
        read_table(spark, data_dir, "column_spec"), "students"
    ).checked_against(feed)
    return diff.diff_ignored(feed, spec)


def report_size_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of changed cells per column that pairing all student images would produce."""
    return count_changed_pairs(
        student_feed(spark, data_dir), STUDENTS.keys, STUDENTS.tracked
    )
