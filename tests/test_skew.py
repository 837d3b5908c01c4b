"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from celltrail import TableSpec, diff_snapshots
from celltrail.operators import pairing, skew
from celltrail.operators.frames import literal_frame
from celltrail.operators.sequence import collapse_runs, forward_fill, with_previous
from celltrail.operators.sizing import count_changed_pairs
from celltrail.operators.trail import rank_audit_trail, sort_audit_trail
from celltrail.session import temporary_settings
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    make_feed,
    commit_time_of,
    update,
)

SPEC = TableSpec("t", ["k"], ["a"])
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_hot_key_diff_matches_plain_join(spark, monkeypatch, listed_keys):
    monkeypatch.setattr(pairing, "IMAGES_PER_BAND", 4)
    monkeypatch.setattr(pairing, "MAX_CROWDED_KEYS", listed_keys)
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 7)
    rng = random.Random(0)
    keys = [None, *[1] * 30, *[2] * 10, *range(3, 40)]
    values = [None, 0.0, -0.0, 1.5, 2.5, 3.5]
    old, new = (
        [(rng.choice(keys), rng.choice(values)) for _ in range(100)] for _ in range(2)
    )
    expected = [
        (k, f"{a} -> {b}")
        for k, a in old
        for j, b in new
        if k == j and None not in (k, a, b) and a != b
    ]
    snapshot_dfs = [
        literal_frame(spark, rows, "k int, a double") for rows in (old, new)
    ]
    assert_same_rows(diff_snapshots(*snapshot_dfs, SPEC), expected)


def test_duplicate_rows_on_both_sides_are_compared_once(spark):
    old_df = spark.range(1_000_000).select(lit(1).alias("k"), lit(5).alias("a"))
    new_df = old_df.unionByName(literal_frame(spark, [(1, 6)], "k int, a int"))
    sizes = get_partition_sizes(diff_snapshots(old_df, new_df, SPEC))
    assert sum(sizes) == 1_000_000
    assert max(sizes) <= 300_000


def test_hot_key_pairs_are_distributed_across_partitions(spark):
    df = spark.range(5000).select(lit(1).alias("k"), col("id").alias("a"))
    sizes = get_partition_sizes(diff_snapshots(df, df, SPEC))
    assert sum(sizes) == 5000 * 4999
    assert max(sizes) < 0.5 * sum(sizes)


def test_changed_pairs_are_counted_without_being_materialized(spark):
    change_type = (
        when(col("id") < 1_000_000, "insert")
        .otherwise("update_postimage")
        .alias("_change_type")
    )
    feed = spark.range(2_000_000).select(
        lit(1).alias("k"), (col("id") % 4).alias("a"), change_type
    )
    assert_same_rows(count_changed_pairs(feed, ["k"], ["a"]), [("a", 750_000_000_000)])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(0, 400_000, numPartitions=8).select(
        when(col("id") % 4 == 0, col("id")).alias("k")
    )
    lookup_df = literal_frame(spark, zip([None, *range(0, 1000, 8)]), "k long")
    with temporary_settings(spark, NO_COALESCE_CONF):
        sizes = get_partition_sizes(
            skew.join_lookup_to_table(df, lookup_df, ["k"], how)
        )
    assert sum(sizes) == {"left": 400_000, "anti": 99_875}.get(how, 300_125)
    assert max(sizes) < 0.4 * sum(sizes)


def test_small_lookup_is_broadcast_without_shuffle(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            skew.join_lookup_to_table(spark.range(1000), spark.range(10), ["id"])
        )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_size_estimate_includes_string_length(spark):
    assert (
        skew.size_in_bytes(spark.range(10).select(repeat(lit("x"), 5000).alias("text")))
        > 50_000
    )


def test_aqe_splits_skewed_join_with_aggregate(spark):
    df = spark.range(0, 40_000, numPartitions=8).select(
        greatest(col("id") - 39_000, lit(0)).alias("k"), "id"
    )
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, thresholds):
        assert "skew=true" in executed_plan(
            skew.join_lookup(df, df.groupBy("k").count(), ["k"])
        )


def test_sort_distributes_tied_rows_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=8).select((col("id") < 0).alias("tied"))
    with temporary_settings(spark, NO_COALESCE_CONF):
        partition_ids = (
            skew.sort_rows(df, "tied").select(spark_partition_id()).collect()
        )
    assert max(Counter(partition_ids).values()) < 4000


def test_row_numbers_are_consecutive_within_each_group(spark):
    df = spark.range(60).withColumn("g", nullif(col("id") % 3, lit(0)))
    numbered_df = skew.number_rows(df, ["g"], "id", "n")
    assert_same_rows(
        numbered_df.select("g", "n"),
        [(g, n) for g in (None, 1, 2) for n in range(1, 21)],
    )


@pytest.fixture(scope="module")
def histories():
    """Return ordered ``(position, value)`` events for each key, with long runs of the same value."""
    rng = random.Random(0)
    return {
        key: [
            (pos, rng.choice([None, None, None, None, 1, key]))
            for pos in sorted(rng.sample(range(-60, 60), size))
        ]
        for key, size in enumerate([1, 2, 5, 30, 60, 120])
    }


@pytest.fixture(scope="module")
def history_rows(spark, histories):
    rows = [(key, *event) for key, events in histories.items() for event in events]
    return literal_frame(spark, rows, "k int, at long, v int")


@pytest.mark.parametrize("span", [1, 3, 10, 1000])
def test_with_previous_across_slice_boundaries(histories, history_rows, span):
    expected = [
        (key, *event, events[i - 1][1] if i else None)
        for key, events in histories.items()
        for i, event in enumerate(events)
    ]
    assert_same_rows(
        with_previous(history_rows, ["k"], "at", col("v"), "before", span), expected
    )


@pytest.mark.parametrize("span", [1, 3, 10, 1000])
def test_collapse_runs_across_slice_boundaries(histories, history_rows, span):
    expected = []
    for key, events in histories.items():
        starts = [next(run) for _, run in groupby(events, lambda event: event[1])]
        ends = [pos for pos, _ in starts[1:]] + [None]
        expected += [
            (key, *start, end) for start, end in zip(starts, ends, strict=True)
        ]
    assert_same_rows(
        collapse_runs(history_rows, ["k"], "at", col("v"), "until", span), expected
    )


@pytest.mark.parametrize("span", [1, 3, 10, 1000])
def test_forward_fill_across_slice_boundaries(histories, history_rows, span):
    expected = [
        (
            key,
            pos,
            next(
                (
                    v
                    for source_pos, v in reversed(events)
                    if source_pos <= pos and v is not None
                ),
                None,
            ),
        )
        for key, events in histories.items()
        for pos, _ in events
        if pos % 3
    ]
    assert_same_rows(
        forward_fill(history_rows, ["k"], "at", "v", col("at") % 3 != 0, span), expected
    )


def test_audit_trail_rank_and_order_when_key_spans_range_partitions(spark):
    rng = random.Random(0)
    keys = rng.choices([None, 1, 5, 5, 5, 5, 5, 9], k=150)
    changes = [
        row
        for i, k in enumerate(keys)
        for row in update(i // 2, (k,), (k,), commit_time_of(i // 6))
    ]
    asc_keys = [(k or 0, version) for k, _, version, _ in changes]
    desc_keys = [(k or 0, -commit_time.timestamp()) for k, _, _, commit_time in changes]
    expected = [
        (
            *row,
            1 + sum(other < asc_keys[i] for other in asc_keys),
            1 + sum(other < desc_keys[i] for other in desc_keys),
        )
        for i, row in enumerate(changes)
    ]
    feed = make_feed(spark, "k int", changes)
    with temporary_settings(spark, NO_COALESCE_CONF):
        ranked_df = rank_audit_trail(feed, ["k"])
    assert_same_rows(ranked_df, expected)
    assert [row.oldest_first for row in ranked_df.collect()] == sorted(
        row[-2] for row in expected
    )
    newest_first = sort_audit_trail(feed, ["k"], newest_first=True).collect()
    assert [
        (row.k or 0, -row["_commit_timestamp"].timestamp()) for row in newest_first
    ] == sorted(desc_keys)
