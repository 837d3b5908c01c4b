"""Table maintenance queries: modify tables with change data capture, or refresh them from a change feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from celltrail.feed import CHANGE_TYPE, FEED_COLUMNS, VERSION, Commit, table_columns
from celltrail.operators.frames import union_all
from celltrail.plans.incremental import IncrementalSummary, TableReplica
from celltrail.plans.reports import report_stored_version, report_table
from celltrail.plans.views import JoinedView, ViewDefinition
from celltrail.queries.school import (
    AFTER_FIRST_LOAD,
    COPY_VERSION,
    ENROLLMENTS,
    FIRST_LOAD,
    STUDENTS,
    enrollment_feed,
    create_run_database,
    read_table,
    student_feed,
    student_intake,
)
from celltrail.scratch import new_scratch_path
from celltrail.sources.captured import (
    CapturedTable,
    ExternalTable,
    FolderTable,
    ManagedTable,
)
from celltrail.sources.catalog import save_table
from celltrail.sources.files import child, write_folder

COPY_COMMIT = Commit(COPY_VERSION, "2024-07-06 12:00:00")
NEXT_COMMIT = Commit(COPY_VERSION + 1, "2024-07-21 00:00:00")


def managed_table_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and update a managed table, then build a change report from its stored feed."""
    database = create_run_database(spark)
    output_dir = new_scratch_path(spark, "managed-table")
    column_spec = save_table(
        read_table(spark, data_dir, "column_spec"), f"{database}.column_spec"
    )
    table = ManagedTable(spark, f"{database}.students")
    _set_up_table(table, read_table(spark, data_dir, "student_copy"), output_dir)
    return report_table(
        spark, table.name, AFTER_FIRST_LOAD, column_spec=column_spec, output=output_dir
    ).wide


def external_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and update an external table, then read both versions back by path."""
    output_dir = new_scratch_path(spark, "external-table")
    table = ExternalTable(
        spark, f"{create_run_database(spark)}.students", child(output_dir, "students")
    )
    _set_up_table(table, read_table(spark, data_dir, "student_copy"), output_dir)
    return union_all(
        spark.read.parquet(table.path_of(version)).select(
            lit(version).cast("long").alias("version"), "*"
        )
        for version in (1, 2)
    )


def stored_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up an external table and report the changes since its initial load, using only its path."""
    output_dir = new_scratch_path(spark, "stored-versions")
    path = child(output_dir, "students")
    column_spec = read_table(spark, data_dir, "column_spec")
    table = ExternalTable(spark, f"{create_run_database(spark)}.students", path)
    _set_up_table(table, read_table(spark, data_dir, "student_copy"), output_dir)
    report, old_version, new_version = report_stored_version(
        spark, "students", path, FIRST_LOAD, column_spec=column_spec, output=output_dir
    )
    versions = {
        "old_version": lit(old_version).cast("long"),
        "new_version": lit(new_version).cast("long"),
    }
    return report.changed_only.withColumns(versions)


def capture_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending intake rows to the student table copy and return the captured changes."""
    table = _create_student_copy(spark, data_dir)
    batch_df = read_table(spark, data_dir, "student_intake").filter(
        ~col("is_deleted").eqNullSafe(True)
    )
    return table.insert(batch_df.drop("row_id", "is_deleted", "edited_at"), NEXT_COMMIT)


def capture_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a subset of rows in the student table copy and return their preimages and postimages."""
    return _promote_students(_create_student_copy(spark, data_dir), NEXT_COMMIT)


def capture_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending edits into the student table copy and return the captured changes."""
    edits = student_intake(spark, data_dir)
    table = _create_student_copy(spark, data_dir)
    return table.merge(
        edits, STUDENTS.keys, ["edited_at", "row_id"], col("is_deleted"), NEXT_COMMIT
    )


def copy_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a replica from the student snapshot and apply all subsequent changes."""
    replica = TableReplica(spark, new_scratch_path(spark, "student-copy"))
    replica.seed(read_table(spark, data_dir, "student_copy"), COPY_VERSION)
    replica.catch_up(student_feed(spark, data_dir), STUDENTS.keys)
    return replica.read()


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enrollments and fees by course and status in three incremental refreshes from the feed."""
    feed = enrollment_feed(spark, data_dir)
    summary = IncrementalSummary(
        spark, new_scratch_path(spark, "summary"), ["course_code", "status"], "fee"
    )
    for end_version in (30_000_000, 60_000_000, None):
        summary.refresh(feed, end_version)
    return summary.read()


def joined_view_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a view of enrollments joined to student grade and year three times, and return the changes per refresh."""
    definition = ViewDefinition(
        ENROLLMENTS.keys,
        ["status", "fee"],
        ["student_id"],
        STUDENTS.keys,
        ["grade", "year"],
    )
    enrollments = enrollment_feed(spark, data_dir).select(
        *ENROLLMENTS.keys, *definition.child_columns, *FEED_COLUMNS
    )
    view = JoinedView(spark, new_scratch_path(spark, "joined-view"), definition)
    students = student_feed(spark, data_dir)
    for refresh_no, end_time in enumerate(
        ["2024-05-05 00:00:00", "2024-09-07 00:00:00", None], 1
    ):
        view.refresh(
            Commit(refresh_no, datetime.now(UTC)), enrollments, students, end_time
        )
    changes = view.changes()
    return changes.select(
        col(VERSION).cast("int").alias("refresh_no"),
        *table_columns(changes),
        CHANGE_TYPE,
    )


def _create_student_copy(spark: SparkSession, data_dir: str) -> FolderTable:
    table = FolderTable(spark, new_scratch_path(spark, "student-copy"))
    return table.create(read_table(spark, data_dir, "student_copy"), COPY_COMMIT)


def _promote_students(table: CapturedTable, commit: Commit) -> DataFrame:
    """Increment the grade and year of students whose name starts with an uppercase T."""
    assignments = {"grade": col("grade") + 1, "year": col("year") + 1}
    return table.update(col("name").startswith("T"), assignments, commit)


def _set_up_table(
    table: ManagedTable | ExternalTable, df: DataFrame, output_dir: str
) -> None:
    """Create, load and update a table (versions 0 to 2), then write out its description and history."""
    table.create(df.limit(0), Commit(0, datetime.now(UTC)))
    table.insert(df, Commit(1, datetime.now(UTC)))
    _promote_students(table, Commit(2, datetime.now(UTC)))
    write_folder(table.describe(), child(output_dir, "description"))
    write_folder(table.history(), child(output_dir, "history"))
