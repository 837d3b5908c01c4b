"""Test that larger feeds use more tasks rather than larger splits, since each task sorts all of its input rows."""

import pytest
from pyspark.sql.functions import col, lit, now

from celltrail.queries import all_queries
from celltrail.queries.school import student_feed, table_path
from celltrail.session import temporary_settings
from celltrail.sources import files
from tests.helpers import assert_same_rows, insert, make_feed, update

STATE_QUERIES = [
    "copy_catch_up",
    "copy_reconciliation",
    "diff_added_removed",
    "diff_null_safe",
    "diff_snapshots",
    "feed_compaction",
    "merge_conflicts",
    "restore_to_version",
    "snapshot_as_of",
    "snapshot_latest",
]
# Spark adds a 4 MB open cost per file, so even tiny files fill a split.
FEED_FILES = 24
FILES_PER_TASK = 4
MIN_PARTITIONS_CONF = {"spark.sql.files.minPartitionNum": "1"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("school"))
    # Synthetic student records.
    rows = [(k, f"student {k}", 5.0, 2020, 20) for k in range(48)]
    grade_updates = [
        update(65_000_000, row, (*row[:2], 6.0, *row[3:])) for row in rows[::2]
    ]
    schema = "id long, name string, grade double, year int, age int"
    feed = make_feed(spark, schema, *[insert(1, row) for row in rows], *grade_updates)
    feed.repartitionByRange(FEED_FILES, "id").write.parquet(
        table_path(folder, "student_feed")
    )
    replica = (
        feed.filter("_commit_version = 1 AND id > 0")
        .select("id", "name", "grade", "year", "age")
        .coalesce(1)
    )
    replica.write.parquet(table_path(folder, "student_copy"))
    intake_columns = {
        "row_id": col("id"),
        "grade": lit(7.0),
        "is_deleted": lit(False),
        "edited_at": now(),
    }
    replica.withColumns(intake_columns).write.parquet(
        table_path(folder, "student_intake")
    )
    return folder


def run_and_count_tasks(spark, query_name, data_dir):
    """Run a query and return its rows and the maximum task count across its stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", query_name)
    try:
        with temporary_settings(spark, MIN_PARTITIONS_CONF):
            rows = all_queries()[query_name](spark, data_dir).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(query_name)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return rows, max(
        info.numTasks for info in map(tracker.getStageInfo, stages) if info
    )


@pytest.mark.parametrize("name", STATE_QUERIES)
def test_state_queries_read_feed_in_bounded_splits(spark, data_dir, monkeypatch, name):
    rows, num_tasks = run_and_count_tasks(spark, name, data_dir)
    assert num_tasks >= FEED_FILES / FILES_PER_TASK
    assert len(rows) > 0

    monkeypatch.setattr(files, "MAX_SPLIT_BYTES", 2**40)
    assert_same_rows(rows, all_queries()[name](spark, data_dir))


def test_feed_read_does_not_leak_config_or_temp_views(spark, data_dir):
    def get_session_state():
        return spark.conf.getAll, spark.sql("SHOW VIEWS IN global_temp").collect()

    initial_state = get_session_state()
    assert student_feed(spark, data_dir).count() == 96
    assert get_session_state() == initial_state


@pytest.mark.parametrize(
    "setting",
    [
        {"spark.sql.files.maxPartitionBytes": "1m"},
        {"spark.sql.files.openCostInBytes": "16m"},
    ],
)
def test_feed_read_respects_caller_config(spark, data_dir, setting):
    with temporary_settings(spark, MIN_PARTITIONS_CONF | setting):
        feed = student_feed(spark, data_dir)
        assert feed.rdd.getNumPartitions() == len(feed.inputFiles())
