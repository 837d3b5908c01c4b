"""Tests for change report contents, using histories small enough to verify by hand."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from celltrail import (
    Commit,
    SpecError,
    TableSpec,
    changed_only,
    diff_feed,
    diff_net,
    diff_snapshots,
    endpoints,
    in_reading_order,
    select_changes,
    snapshot,
    to_long,
    with_run_time,
)
from celltrail.functions.cells import differs
from celltrail.operators.frames import literal_frame
from celltrail.operators.history import row_history
from celltrail.operators.layouts import changed_cells
from celltrail.operators.pairing import pair_images
from celltrail.operators.pairs import MANY_COLUMNS
from celltrail.operators.snapshots import stack_as_feed
from celltrail.operators.updates import get_unambiguous_updates
from tests.helpers import (
    assert_same_rows,
    delete,
    insert,
    make_feed,
    commit_time_of,
    update,
)

PUPILS_SPEC = TableSpec("pupils", ["id"], ["grade", "year", "age"], ["name"])
PUPILS_WIDE_ROWS = [
    (4, "4.7 -> 5.7", "2020 -> 2021", ""),
    (5, "5.5 -> 6.5", "2021 -> 2022", ""),
]
EDGE_CASES_SPEC = TableSpec("edges", ["k"], ["a", "b"], ["note"])


@pytest.fixture(scope="module")
def pupils(spark):
    return make_feed(
        spark,
        "id int, name string, grade double, year int, age int",
        insert(1, (4, "Ted", 4.7, 2020, 20)),
        insert(1, (5, "Tiffany", 5.5, 2021, 21)),
        insert(1, (6, "Vini", 6.3, 2022, 22)),
        update(2, (4, "Ted", 4.7, 2020, 20), (4, "Ted", 5.7, 2021, 20)),
        update(2, (5, "Tiffany", 5.5, 2021, 21), (5, "Tiffany", 6.5, 2022, 21)),
    )


@pytest.fixture(scope="module")
def edges(spark):
    def row(k, a, b="x", note="n"):
        return k, a, b, note

    def update_a(version, k, old, new, time=None):
        return update(version, row(k, old), row(k, new), time)

    return make_feed(
        spark,
        "k int, a int, b string, note string",
        update_a(1, 1, 10, 20) + update_a(2, 1, 20, 30) + update_a(3, 1, 30, 40),
        update_a(1, 2, 10, 20) + update_a(2, 2, 20, 10),
        insert(1, row(3, 10)),
        insert(1, row(4, 10)) + update_a(2, 4, 10, 20),
        update_a(1, 5, 10, 20) + delete(2, row(5, 20)),
        update_a(1, 6, 10, 20) + delete(2, row(6, 20)) + insert(3, row(6, 30)),
        delete(1, row(7, 10)) + insert(2, row(7, 20)) + update_a(3, 7, 20, 30),
        update_a(1, 8, 10, 20)
        + delete(2, row(8, 20))
        + insert(3, row(8, 30))
        + update_a(4, 8, 30, 40),
        update_a(1, 9, None, 10),
        update(1, row(10, 10), row(10, None, b="y")),
        update(1, row(11, 10), row(11, 10, note="m")),
        delete(1, row(12, 10)) + insert(1, row(12, 20)) + update_a(2, 12, 20, 30),
        update(1, row(13, 10), row(14, 20)),
        update_a(1, None, 10, 20),
        update_a(5, 15, 10, 20) + update_a(6, 15, 20, 30, commit_time_of(5)),
    )


def count_rows_per_key(df):
    return Counter(row.k for row in df.select("k").collect())


def test_feed_net_and_snapshot_diffs_produce_same_report(pupils):
    before = snapshot(pupils, ["id"], 1)
    after = snapshot(pupils, ["id"])
    snapshot_feed = stack_as_feed(
        before, after, Commit(1, commit_time_of(1)), Commit(2, commit_time_of(2))
    )
    assert_same_rows(
        diff_feed(select_changes(pupils, 2), PUPILS_SPEC), PUPILS_WIDE_ROWS
    )
    assert_same_rows(
        diff_feed(endpoints(pupils, ["id"]), PUPILS_SPEC), PUPILS_WIDE_ROWS
    )
    assert_same_rows(diff_net(pupils, PUPILS_SPEC), PUPILS_WIDE_ROWS)
    assert_same_rows(diff_snapshots(before, after, PUPILS_SPEC), PUPILS_WIDE_ROWS)
    assert_same_rows(diff_feed(snapshot_feed, PUPILS_SPEC), PUPILS_WIDE_ROWS)


def test_insert_and_preimage_both_pair_with_postimage(pupils):
    assert_same_rows(diff_feed(pupils, PUPILS_SPEC), PUPILS_WIDE_ROWS * 2)


def test_long_layouts_are_ordered_by_key_and_column_name(pupils):
    long = in_reading_order(
        to_long(diff_net(pupils, PUPILS_SPEC), PUPILS_SPEC), PUPILS_SPEC
    )
    expected = [
        (4, "age", ""),
        (4, "grade", "4.7 -> 5.7"),
        (4, "year", "2020 -> 2021"),
        (5, "age", ""),
        (5, "grade", "5.5 -> 6.5"),
        (5, "year", "2021 -> 2022"),
    ]
    assert long.collect() == expected
    assert changed_only(long).collect() == [row for row in expected if row[2]]


def test_explicit_run_time_is_parsed_as_utc(pupils):
    report = with_run_time(
        diff_net(pupils, PUPILS_SPEC), PUPILS_SPEC, "2024-06-01 12:00:00"
    )
    assert_same_rows(
        report.select("sysdate"), [(datetime(2024, 6, 1, 12, tzinfo=UTC),)] * 2
    )


def test_feed_diff_pairs_images_by_key_regardless_of_version(edges):
    report = diff_feed(edges, EDGE_CASES_SPEC)
    assert count_rows_per_key(report) == {
        1: 7,
        2: 2,
        4: 2,
        5: 1,
        6: 2,
        7: 2,
        8: 6,
        10: 1,
        12: 2,
        15: 3,
    }
    assert (1, "30 -> 20", "") in report.collect()


def test_endpoints_keep_timestamp_ties_and_exclude_deletes_and_null_keys(edges):
    two_row_counts = dict.fromkeys([1, 2, 4, 6, 8, 9, 10, 11, 12], 2)
    assert count_rows_per_key(endpoints(edges, ["k"])) == {
        **two_row_counts,
        3: 1,
        5: 1,
        7: 1,
        13: 1,
        14: 1,
        15: 4,
    }
    assert (
        count_rows_per_key(endpoints(edges, ["k"], order_by="_commit_version"))[15] == 2
    )


def test_net_diff_requires_old_image_first_and_postimage_last(edges):
    changes = {
        1: "10 -> 40",
        4: "10 -> 20",
        8: "10 -> 40",
        12: "20 -> 30",
        15: "10 -> 30",
    }
    assert_same_rows(
        diff_net(edges, EDGE_CASES_SPEC),
        [(10, "", "x -> y"), *[(k, a, "") for k, a in changes.items()]],
    )


def test_null_safe_comparison_reports_changes_to_and_from_null(edges):
    for diff_fn in (diff_feed, diff_net):
        with_nulls = diff_fn(
            edges.filter(col("k").isin(3, 9, 10)), EDGE_CASES_SPEC, shown=differs
        )
        assert_same_rows(
            with_nulls, [(9, "NULL -> 10", ""), (10, "10 -> NULL", "x -> y")]
        )


def test_supports_special_column_names_and_non_leading_key(spark):
    schema = "`a.b` int, `the key` int, `back``tick` int, `select` int, value int"
    feed = make_feed(spark, schema, update(1, (1, 7, 1, 1, 1), (2, 7, 3, 1, 5)))
    tracked = ["A.B", "back`tick", "SELECT", "value"]
    spec = TableSpec(
        "odd", ["The Key"], tracked, order=[tracked[0], "The Key", *tracked[1:]]
    ).checked_against(feed)
    for wide in (diff_feed(endpoints(feed, spec.keys), spec), diff_net(feed, spec)):
        assert wide.columns == ["a.b", "the key", "back`tick", "select", "value"]
        cells = [
            (7, "a.b", "1 -> 2"),
            (7, "back`tick", "1 -> 3"),
            (7, "value", "1 -> 5"),
        ]
        assert_same_rows(changed_only(to_long(wide, spec)), cells)
    assert_same_rows(snapshot(feed, spec.keys), [(2, 7, 3, 1, 5)])
    assert_same_rows(
        row_history(feed, spec.keys, spec.tracked), [(7, 1, None, 2, 3, 1, 5)]
    )


def test_reserved_column_names_are_rejected(spark):
    feed = make_feed(spark, "variable int, sysdate int", update(1, (1, 1), (1, 2)))
    spec = TableSpec("clash", ["variable"], ["sysdate"])
    with pytest.raises(SpecError, match="sysdate"):
        with_run_time(diff_net(feed, spec), spec)
    with pytest.raises(SpecError, match="variable"):
        to_long(diff_net(feed, spec), spec)


def test_snapshot_diff_handles_schema_drift(spark):
    old = literal_frame(spark, [(1, 5, "gone")], "ID int, credits int, locker string")
    new = literal_frame(
        spark, [("here", 2**40, 1)], "campus string, Credits long, id long"
    )
    spec = TableSpec("drift", ["id"], ["credits", "locker", "campus"]).checked_against(
        old, new
    )
    assert_same_rows(diff_snapshots(old, new, spec), [(1, f"5 -> {2**40}", "", "")])


def test_diffs_and_row_history_support_map_columns(spark):
    reordered = update(1, (1, {"a": 1, "b": 2}), (1, {"b": 2, "a": 1}))
    feed = make_feed(
        spark,
        "k int, m map<string,int>",
        reordered,
        update(1, (2, {"a": 1}), (2, {"a": 2})) * 2,
    )
    spec = TableSpec("maps", ["k"], ["m"])
    change = (2, '{"a":1} -> {"a":2}')
    assert_same_rows(diff_feed(feed, spec), [change] * 4)
    assert_same_rows(diff_net(feed, spec), [change])
    assert_same_rows(
        changed_cells(get_unambiguous_updates(feed, ["k"])).select("k", "value"),
        [change],
    )
    assert row_history(feed, ["k"], ["m"]).count() == 2


def test_wide_mixed_type_table_reports_only_changed_cells(spark):
    schema = "k int, " + ", ".join(
        f"`n {i}` int, `t.{i}` string" for i in range(MANY_COLUMNS)
    )
    old = [1, *[0, "a"] * MANY_COLUMNS]
    feed = make_feed(
        spark,
        schema,
        update(1, old, [1, 9, "a", None, *old[4:-1], "z"]),
        update(2, old, old),
    )
    cells = changed_cells(
        pair_images(feed, ["k"], TableSpec.from_schema("wide", feed, ["k"]).tracked)
    )
    assert_same_rows(
        cells, [(1, "n 0", "0 -> 9"), (1, f"t.{MANY_COLUMNS - 1}", "a -> z")] * 2
    )
