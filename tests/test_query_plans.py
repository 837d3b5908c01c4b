"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from celltrail.operators import skew
from celltrail.operators.commits import with_author
from celltrail.queries import all_queries, get_equivalent_sql
from celltrail.session import temporary_settings
from tests.helpers import assert_same_rows, executed_plan, open_tables

QUERIES = all_queries()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, data_root):
    def get_plan(name):
        with temporary_settings(spark, NO_BROADCAST_CONF):
            return executed_plan(QUERIES[name](spark, str(data_root / "sf0.001")))

    return get_plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("feed_version_range", "LessThanOrEqual(_commit_version,60000000)"),
        ("feed_time_range", "GreaterThanOrEqual(_commit_timestamp,"),
        ("diff_long", "GreaterThanOrEqual(_commit_version,80000000)"),
        ("snapshot_as_of", "LessThanOrEqual(_commit_version,70000000)"),
    ],
)
def test_range_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("diff_net", "name"),
        ("diff_composite_key", "synced_at"),
        ("diff_typed_values", "bio"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(name))
    assert schemas
    assert not any(f"{unread}:" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "diff_net",
        "snapshot_latest",
        "snapshot_as_of",
        "diff_null_safe",
        "restore_to_version",
    ],
)
def test_state_queries_use_one_scan_and_one_shuffle_with_partial_aggregation(
    plan_of, name
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_max" in plan


def test_snapshot_diff_scans_and_shuffles_each_side_once(plan_of):
    plan = plan_of("diff_typed_values")
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Union")) == (
        2,
        2,
        0,
    )


@pytest.mark.parametrize(
    "name", ["numeric_change_outliers", "change_review_sample", "value_transitions"]
)
def test_reused_updates_are_scanned_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "cell_blame",
        "feed_chain_breaks",
        "reverted_changes",
        "log_to_feed",
        "point_in_time_lookup",
    ],
)
def test_windows_are_not_partitioned_by_key_alone(plan_of, name):
    windows = [line for line in plan_of(name).splitlines() if "- Window " in line]
    assert windows
    assert all(
        re.search(r"\], \[[^\]]*(_slice|_w\d+)#\d+L?\], \[", window)
        for window in windows
    )


@pytest.mark.parametrize(
    "name",
    [
        "range_request_validation",
        "diff_nested_values",
        "diff_long_text_span",
        "feed_trail",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python", plan_of(name))


def test_feed_trail_scans_and_shuffles_once(plan_of):
    plan = plan_of("feed_trail")
    assert (plan.count("FileScan"), plan.count(" Exchange ")) == (1, 1)


def test_endpoints_over_broadcast_limit_are_salted_without_extra_scan(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(type(spark.range(0)), "sample", None)
    query = QUERIES["feed_endpoints"]
    data_dir = data_root / "sf0.001"
    endpoints_df = query(spark, str(data_dir))
    plan = executed_plan(endpoints_df)
    assert plan.count("FileScan") == 1 and "_salt" in plan
    assert_same_rows(
        endpoints_df,
        open_tables(data_dir).sql(get_equivalent_sql(query)).to_arrow_table(),
    )


def test_author_join_uses_aqe_skew_join_for_skewed_version(spark):
    skewed_df = spark.range(0, 40_000, numPartitions=8).withColumn(
        "since", greatest(col("id") - 39_000, lit(0))
    )
    log = spark.range(1000).select(
        col("id").alias("version"), lit("ana").alias("user_name")
    )
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, NO_BROADCAST_CONF | thresholds):
        assert "skew=true" in executed_plan(with_author(skewed_df, log, "since"))
