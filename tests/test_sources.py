"""Tests for change ranges, catalog names, feed directories and versioned output."""

import os
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from celltrail import RangeError, read_changes, read_changes_by_path, select_changes
from celltrail.scratch import new_scratch_path
from celltrail.sources.catalog import (
    create_database,
    split_qualified_name,
    publish_changes,
    save_table,
)
from celltrail.sources.feeds import store_feed
from celltrail.sources.files import write_folder
from celltrail.sources.ranges import ChangeRange
from celltrail.sources.versioned import VersionedFolder
from tests.helpers import assert_same_rows, executed_plan, insert, make_feed


@pytest.fixture(scope="module")
def feed(spark):
    return make_feed(
        spark,
        "k int",
        *[insert(version, (version,)) for version in (1, 2, 3, 800, 1600)]
    )


def keys(df):
    return sorted(row.k for row in df.select("k").collect())


@pytest.mark.parametrize(
    ("start", "end"),
    [
        (None, 3),
        (3, 2),
        (1, "2024-01-01 00:00:00"),
        ("2024-02-01 00:00:00", "2024-01-01 00:00:00"),
        ("last week", None),
        ("2024-02-30 00:00:00", None),
        (1.5, None),
    ],
)
def test_invalid_ranges_are_rejected(start, end):
    with pytest.raises(RangeError):
        ChangeRange(start, end)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (2, 3, [2, 3]),
        (0, None, [1, 2, 3, 800, 1600]),
        (4, 799, []),
        ("2024-01-01 02:00:00", "2024-01-01 03:00:00", [2, 3]),
        (datetime(2024, 1, 1, 3), None, [3, 800, 1600]),
        (
            datetime(2024, 1, 1, 3, tzinfo=timezone(timedelta(hours=1))),
            None,
            [2, 3, 800, 1600],
        ),
    ],
)
def test_bounds_are_inclusive(feed, start, end, expected):
    assert keys(select_changes(feed, start, end)) == expected


def test_qualified_names_are_split_outside_backticks():
    assert split_qualified_name("school.`class.7 ``b```") == ["school", "class.7 `b`"]
    with pytest.raises(ValueError, match="not a table name"):
        split_qualified_name("school.`open")


def test_read_changes_resolves_quoted_and_unquoted_names(spark, feed, tmp_path):
    create_database(spark, "by_name", str(tmp_path / "it's here"))
    save_table(feed, "by_name.things")
    feed.createOrReplaceTempView("`dotted.things`")
    for name in ("by_name.things", "`by_name`.`things`", "`dotted.things`"):
        assert keys(read_changes(spark, name, 2, 3)) == [2, 3]


def test_catalog_and_reader_resolve_relative_path_to_same_location(spark, feed, folder):
    relative_path = os.path.relpath(folder)
    assert keys(save_table(feed, "relative_things", location=relative_path)) == keys(
        feed
    )
    assert keys(spark.read.parquet(relative_path)) == keys(feed)


def test_table_without_feed_columns_is_rejected(spark):
    spark.range(1).createOrReplaceTempView("plain")
    with pytest.raises(ValueError, match="not a change feed"):
        read_changes(spark, "plain", 0)


def test_publish_changes_replaces_existing_view(spark, feed):
    publish_changes(feed, "things")
    publish_changes(select_changes(feed, 800), "things")
    assert keys(spark.sql("SELECT * FROM V_CHANGE_things")) == [800, 1600]


def test_time_range_read_prunes_month_partitions(spark, feed, folder):
    store_feed(feed, folder)
    february_df = read_changes_by_path(
        spark, folder, "2024-02-02 00:00:00", "2024-02-20 00:00:00"
    )
    assert february_df.dtypes == feed.dtypes
    assert keys(february_df) == [800]
    assert (
        ">= 2024-02-01" in executed_plan(february_df).partition("PartitionFilters")[2]
    )


def test_version_partition_column_keeps_bigint_type(spark, feed, folder):
    feed.write.partitionBy("_commit_version").parquet(folder)
    assert ("_commit_version", "bigint") in read_changes_by_path(
        spark, folder, 2
    ).dtypes


def test_write_folder_does_not_overwrite_existing_data(spark, folder):
    stored_df = write_folder(spark.range(3), folder)
    with pytest.raises(AnalysisException, match="already exists"):
        write_folder(spark.range(1), folder)
    assert stored_df.count() == 3


def test_drafts_are_hidden_and_published_versions_remain_readable(spark, folder):
    store = VersionedFolder(spark, folder)
    first_draft = store.draft()
    first_draft.replace("rows", spark.range(0, 1))
    first_draft.publish(note="first")
    store.draft().append("rows", spark.range(5, 6))
    assert_same_rows(store.read("rows"), [(0,)])
    assert len(store.unused_folders()) == 1

    second_draft = store.draft()
    second_draft.append("rows", spark.range(1, 2))
    second_draft.publish()
    assert_same_rows(store.read("rows"), [(0,), (1,)])
    assert_same_rows(store.read("rows", 0), [(0,)])
    assert store.details(0) == {"note": "first"}
    with pytest.raises(LookupError):
        store.read("rows", 7)


def test_duplicate_and_stale_versions_are_rejected(spark, folder):
    store = VersionedFolder(spark, folder)
    first_draft = store.draft(3)
    conflicting_draft = store.draft(3)
    first_draft.publish()
    with pytest.raises(FileExistsError):
        conflicting_draft.publish()
    with pytest.raises(ValueError, match="already at version 3"):
        store.draft(2)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "work")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark_stub, "work")
