"""Tests for reconstructing snapshots from a change feed."""

from celltrail.operators.frames import literal_frame
from celltrail.operators.states import reconstruct_snapshots
from tests.helpers import assert_same_rows, delete, insert, make_feed, update


def test_snapshots_carry_state_forward_until_next_commit_unless_excluded(spark):
    feed = make_feed(
        spark,
        "k int, v string",
        insert(1, (1, "a")) + update(20, (1, "a"), (1, "b")),
        insert(11, (2, "c")) + delete(21, (2, "c")) + insert(40, (2, "d")),
        insert(1, (None, "e")) + insert(41, (3, "f")),
    )
    expected = [(10, 1, "a"), (20, 1, "b"), (40, 1, "b"), (20, 2, "c"), (40, 2, "d")]
    excluded_df = literal_frame(
        spark, [(1, 30), (1, 30), (2, 10), (None, 20)], "k int, as_of_version long"
    )
    assert_same_rows(
        reconstruct_snapshots(feed, ["k"], [40, 10, 20, 30, 30]),
        [*expected, (30, 1, "b")],
    )
    assert_same_rows(
        reconstruct_snapshots(feed, ["k"], [10, 20, 30, 40], without=excluded_df),
        expected,
    )
