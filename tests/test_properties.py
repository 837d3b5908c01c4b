"""Property-based tests of invariants across operators, using random but valid change histories."""

from hypothesis import given, settings
from hypothesis import strategies as st

from celltrail import (
    TableSpec,
    diff_feed,
    diff_net,
    diff_snapshots,
    endpoints,
    select_changes,
    snapshot,
    to_long,
)
from celltrail.feed import Commit, add_commit_metadata
from celltrail.operators.diff import compute_rollback_changes
from celltrail.operators.integrity import find_continuity_errors
from celltrail.operators.snapshots import derive_minimal_feed
from tests.helpers import (
    assert_same_rows,
    delete,
    insert,
    make_feed,
    commit_time_of,
    update,
)

SCHEMA = "k int, a double, b string"
SPEC = TableSpec("t", ["k"], ["a", "b"])
KEYS = range(6)

VALUES = st.tuples(
    st.sampled_from([None, 1.0, 1e7, float("nan")]), st.sampled_from([None, "", "x"])
)
UPDATES = st.lists(
    st.dictionaries(st.sampled_from(KEYS), VALUES, min_size=1), min_size=4, max_size=8
)
CHANGES = st.lists(
    st.dictionaries(st.sampled_from(KEYS), st.none() | VALUES, min_size=1),
    min_size=4,
    max_size=8,
)

property_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def history(spark, commits):
    """Return the change feed and final rows after inserting every key at version 1 and applying ``commits``.

    Each commit maps a key to its new values, or to ``None`` to delete it.
    """
    table = {key: (key, 1.0, "x") for key in KEYS}
    changes = [insert(1, row) for row in table.values()]
    for version, writes in enumerate(commits, start=2):
        for key, values in writes.items():
            old = table.pop(key, None)
            if values is not None:
                table[key] = (key, *values)
                changes.append(
                    update(version, old, table[key])
                    if old
                    else insert(version, table[key])
                )
            elif old:
                changes.append(delete(version, old))
    return make_feed(spark, SCHEMA, *changes).coalesce(1), table.values()


@property_test_settings
@given(commits=CHANGES)
def test_net_diff_equals_feed_diff_of_endpoints(spark, commits):
    feed, _ = history(spark, commits)
    changes = select_changes(feed, 3)
    wide = diff_net(changes, SPEC)
    assert_same_rows(wide, diff_feed(endpoints(changes, SPEC.keys), SPEC))
    assert to_long(wide, SPEC).count() == wide.count() * len(SPEC.tracked)


@property_test_settings
@given(commits=UPDATES)
def test_net_diff_equals_snapshot_diff_for_update_only_history(spark, commits):
    feed, _ = history(spark, commits)
    snapshot_diff = diff_snapshots(
        snapshot(feed, SPEC.keys, 2), snapshot(feed, SPEC.keys, 5), SPEC
    )
    assert_same_rows(diff_net(select_changes(feed, 3, 5), SPEC), snapshot_diff)


@property_test_settings
@given(commits=CHANGES)
def test_rollback_is_minimal_and_preserves_feed_continuity(spark, commits):
    feed, latest_rows = history(spark, commits)
    latest = snapshot(feed, SPEC.keys)
    target = snapshot(feed, SPEC.keys, 3)
    rollback_changes = compute_rollback_changes(feed, SPEC.keys, 3)
    restored = feed.unionByName(
        add_commit_metadata(rollback_changes, Commit(99, commit_time_of(99)))
    )
    assert_same_rows(latest, latest_rows)
    assert_same_rows(
        rollback_changes, derive_minimal_feed(latest, target, SPEC.keys, SPEC.tracked)
    )
    assert_same_rows(snapshot(restored, SPEC.keys), target)
    assert find_continuity_errors(restored, SPEC.keys).isEmpty()
