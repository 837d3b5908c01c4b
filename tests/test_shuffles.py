"""Tests that shuffle parallelism scales with feed size without changing results."""

import uuid

import pytest

from celltrail.feed import Commit
from celltrail.operators.feeds import compact
from celltrail.operators.shuffles import compute_in_bounded_tasks
from celltrail.queries import all_queries
from celltrail.queries.school import student_feed, table_path
from celltrail.sources import files
from tests.helpers import (
    assert_same_rows,
    delete,
    insert,
    make_feed,
    commit_time_of,
    update,
)

STATE_QUERIES = [
    "diff_added_removed",
    "diff_null_safe",
    "diff_snapshots",
    "feed_compaction",
    "restore_to_version",
    "snapshot_as_of",
    "snapshot_latest",
]
MAX_TASK_ROWS = 20


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a single-partition feed with a hot key, a null key, null values and duplicate rows."""
    base_dir = str(tmp_path_factory.mktemp("school"))
    # Synthetic student records.
    rows = [(k, f"student {k}", 5.0, 2020, 20) for k in [*range(60), None]]
    inserts = [insert(1, row) for row in rows[10:]]
    hot_key_updates = [
        update(version, rows[0], (*rows[0][:4], version)) for version in range(2, 32)
    ]
    deletes = [delete(40, row) for row in rows[::7]]
    grade_updates = [
        update(65_000_000, row, (*row[:2], 6.0, None, 20), commit_time_of(50))
        for row in rows[::2]
    ]
    schema = "id long, name string, grade double, year int, age int"
    feed = make_feed(
        spark,
        schema,
        *inserts,
        *hot_key_updates,
        *deletes,
        *grade_updates,
        *grade_updates[:5],
    )
    feed.coalesce(1).write.parquet(table_path(base_dir, "student_feed"))
    return base_dir


def run_and_count_tasks(spark, build_df):
    """Collect the DataFrame from ``build_df`` and return its rows and the maximum task count of any stage."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        rows = build_df().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = [
        stage
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    return rows, max(
        info.numTasks for info in map(tracker.getStageInfo, stages) if info
    )


@pytest.mark.parametrize("name", STATE_QUERIES)
def test_shuffle_partitions_scale_with_feed_size(spark, data_dir, monkeypatch, name):
    query = all_queries()[name]
    expected = query(spark, data_dir).toArrow()
    original_conf = spark.conf.getAll
    assert len(expected) > 0

    monkeypatch.setattr(files, "MAX_TASK_ROWS", MAX_TASK_ROWS)
    rows, num_tasks = run_and_count_tasks(spark, lambda: query(spark, data_dir))
    assert num_tasks >= student_feed(spark, data_dir).count() / MAX_TASK_ROWS
    assert rows.schema == expected.schema
    assert_same_rows(rows, expected)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "version", [0, 65_000_000], ids=["nothing folded", "everything folded"]
)
def test_each_compaction_branch_scales_partitions_independently(
    spark, data_dir, monkeypatch, version
):
    feed = student_feed(spark, data_dir)
    base_commit = Commit(version, commit_time_of(0))
    expected = compact(feed, ["id"], base_commit).toArrow()

    monkeypatch.setattr(files, "MAX_TASK_ROWS", MAX_TASK_ROWS)
    rows, num_tasks = run_and_count_tasks(
        spark, lambda: compact(feed, ["id"], base_commit)
    )
    assert num_tasks >= feed.count() / MAX_TASK_ROWS
    assert_same_rows(rows, expected)


def test_result_stays_lazy_when_session_has_enough_partitions(spark, data_dir):
    feed = student_feed(spark, data_dir)
    result_df = feed.distinct()
    assert compute_in_bounded_tasks(result_df, feed) is result_df
