"""Tests that Parquet row groups too large to sort in one task are split across tasks without changing results."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, now, spark_partition_id

from celltrail.feed import INSERT, POSTIMAGE, Commit, to_feed_rows
from celltrail.queries import all_queries
from celltrail.queries.school import table_path
from celltrail.session import temporary_settings
from celltrail.sources import files
from tests.helpers import assert_same_rows, commit_time_of

SORTING_QUERIES = [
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
SPLIT_BYTES = 2**15
MAX_TASK_ROWS = 4000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a school dataset with a single row group per table and return its directory."""
    folder = str(tmp_path_factory.mktemp("school"))
    # Synthetic student records.
    students = spark.range(2 * MAX_TASK_ROWS).selectExpr(
        "id",
        "concat('student ', id) AS name",
        "5D AS grade",
        "2020 AS year",
        "20 AS age",
    )
    postimages = to_feed_rows(
        students.withColumn("grade", lit(6.0)),
        POSTIMAGE,
        Commit(65_000_000, commit_time_of(2)),
    )
    edit_columns = {
        "row_id": col("id"),
        "grade": lit(7.0),
        "is_deleted": lit(False),
        "edited_at": now(),
    }
    tables = {
        "student_feed": to_feed_rows(
            students, INSERT, Commit(1, commit_time_of(1))
        ).unionByName(postimages),
        "student_copy": students.filter("id > 0"),
        "student_intake": students.withColumns(edit_columns),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(table_path(folder, name))
    return folder


def limit_rows_per_task(monkeypatch):
    monkeypatch.setattr(files, "MAX_SPLIT_BYTES", SPLIT_BYTES)
    monkeypatch.setattr(files, "MAX_TASK_ROWS", MAX_TASK_ROWS)


def most_rows_in_a_task(frame):
    return max(
        row["count"] for row in frame.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_large_row_group_is_split_before_grouping_by_key(
    spark, data_dir, monkeypatch, name
):
    query = all_queries()[name]
    dataframe_cls = type(spark.range(0))
    expected = query(spark, data_dir).toArrow()
    assert len(expected) > 0

    limit_rows_per_task(monkeypatch)
    with mock.patch.object(
        dataframe_cls, "groupBy", autospec=True, side_effect=dataframe_cls.groupBy
    ) as group_by_spy:
        assert_same_rows(query(spark, data_dir), expected)
    group_by_args = [call.args for call in group_by_spy.call_args_list]
    grouped_by_key = [
        df for df, *columns in group_by_args if "`id`" in map(str, columns)
    ]
    assert max(map(most_rows_in_a_task, grouped_by_key)) <= MAX_TASK_ROWS


@pytest.mark.parametrize(("split", "pattern"), [("128m", ""), ("16k", "/*.parquet")])
def test_split_row_group_returns_each_row_exactly_once(
    spark, folder, monkeypatch, split, pattern
):
    # Include duplicate rows, null keys and a column that shadows Spark's hidden file metadata column.
    source_df = spark.range(2 * MAX_TASK_ROWS + 1, numPartitions=1).selectExpr(
        "nullif(id DIV 2 % 7, 0) AS `a.key`", "md5(string(id DIV 2)) AS _metadata"
    )
    source_df.write.parquet(folder)
    limit_rows_per_task(monkeypatch)
    with temporary_settings(spark, {files.SPLIT_SETTING: split}):
        result_df = files.read_in_small_splits(spark, folder + pattern)
        assert result_df.dtypes == source_df.dtypes
        assert_same_rows(result_df, source_df)
        assert most_rows_in_a_task(result_df) <= MAX_TASK_ROWS


def test_reader_tolerates_cluster_config_in_session(spark, data_dir):
    session = spark.newSession()
    # Mimic how getOrCreate applies config to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    assert (
        files.read_in_small_splits(
            session, table_path(data_dir, "student_intake")
        ).count()
        == 2 * MAX_TASK_ROWS
    )
