"""Tests for streaming results after each micro-batch: late-data corrections and exactly-once output on restart."""

import re
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from celltrail import TableSpec
from celltrail.operators.frames import literal_frame
from celltrail.sources import revisions
from celltrail.sources.feeds import store_feed, stream_folder
from celltrail.sources.versioned import Draft, VersionedFolder
from celltrail.streaming import sinks, slices
from celltrail.streaming.aggregates import (
    start_hourly_counts,
    start_lag_watch,
    start_mirror,
    start_net_report,
)
from celltrail.streaming.histories import (
    start_cell_changes,
    start_edit_sessions,
    start_history,
    start_unpaired_watch,
)
from celltrail.streaming.replay import replay
from tests.helpers import (
    assert_same_rows,
    delete,
    executed_plan,
    insert,
    make_feed,
    commit_time_of,
    update,
)

SCHEMA = "k int, a int"
SPEC = TableSpec("things", ["k"], ["a"])


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends feed rows to a landing directory and reads that directory as a stream."""
    landing_dir = str(tmp_path / "landing")

    def append_changes(*changes):
        feed = make_feed(spark, SCHEMA, *changes)
        store_feed(feed.coalesce(1), landing_dir)
        return stream_folder(spark, landing_dir, feed.schema)

    return append_changes


@pytest.fixture
def batch_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that sliced jobs checkpoint or append."""
    plans = []
    materialize = slices.materialize
    append_parts = Draft.append_parts

    def save_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(slices, "materialize", lambda df: materialize(save_plan(df)))
    monkeypatch.setattr(
        Draft,
        "append_parts",
        lambda draft, name, df, by: append_parts(draft, name, save_plan(df), by),
    )
    return plans


def get_plan_columns(plan):
    return set(re.findall(r"(\w+)#\d", plan))


def get_shuffle_keys(plans):
    """Return the partitioning columns of each shuffle in the given plans."""
    return [
        get_plan_columns(shuffle)
        for plan in plans
        for shuffle in re.findall(r"- Exchange (.*)", plan)
    ]


def test_net_change_is_updated_and_retracted(spark, deliver, folder, monkeypatch):
    monkeypatch.setattr(revisions, "BATCHES_PER_COMPACTION", 2)
    batches = [
        (
            update(2, (1, 10), (1, 20)) + update(2, (2, 1), (2, 2)),
            [(1, "10 -> 20", 2, 2)],
        ),
        (update(3, (1, 20), (1, 10)), []),
        (insert(1, (1, 5)), [(1, "5 -> 10", 1, 3)]),
    ]
    for changes, expected in batches:
        job = start_net_report(deliver(changes), SPEC, folder).wait()
        assert_same_rows(job.read(), [*expected, (2, "1 -> 2", 2, 2)])
    assert len(VersionedFolder(spark, folder).paths("rows")) == 2


def test_uses_rocksdb_state_store_and_restores_session_conf(spark, deliver, folder):
    (query,) = start_net_report(deliver(insert(1, (1, 5))), SPEC, folder).wait().queries
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert not sinks.STATE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_late_rows_do_not_overwrite_newer_values_or_restore_deleted_keys(
    deliver, folder
):
    start_mirror(
        deliver(delete(5, (1, 10)), insert(5, (2, 21)), insert(5, (None, 0))),
        ["k"],
        folder,
    ).wait()
    job = start_mirror(
        deliver(insert(1, (1, 10)), insert(1, (2, 20))), ["k"], folder
    ).wait()
    assert_same_rows(job.read(), [(2, 21, 5)])
    assert_same_rows(job.read_quarantine(), insert(5, (None, 0)))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_interrupted_batch_is_counted_exactly_once(
    deliver, folder, monkeypatch, published
):
    original_publish = Draft.publish

    def interrupt_publish(draft):
        if published:
            original_publish(draft)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", interrupt_publish)
        start_hourly_counts({"things": deliver(insert(1, (1, 1)) * 2)}, folder).wait()
    job = start_hourly_counts({"things": deliver(insert(1, (2, 1)))}, folder).wait()
    assert_same_rows(job.read(), [("things", commit_time_of(1), 3, 0, 0)])


def test_image_is_reported_as_unpaired_until_match_arrives(deliver, folder):
    preimage, postimage = update(1, (1, 10), (1, 20))
    for row, expected in [
        (postimage, [(1, 1, "update_preimage", commit_time_of(1))]),
        (preimage, []),
        (postimage, []),
    ]:
        assert_same_rows(
            start_unpaired_watch(deliver([row]), ["k"], folder).wait().read(), expected
        )


def test_images_are_shuffled_once_and_only_version_blocks_are_broadcast(
    deliver, folder, batch_plans
):
    for image in update(1, (1, 10), (1, 20)):
        batch_plans.clear()
        start_unpaired_watch(deliver([image]), ["k"], folder).wait()
    image_shuffle_keys = [
        keys
        for keys in get_shuffle_keys(batch_plans)
        if "k" in keys and "missing_type" not in keys
    ]
    assert image_shuffle_keys == [{"k", "_commit_version", slices.SLICE}]
    broadcasts = re.findall(r"BroadcastExchange.*\n(.*)", "\n".join(batch_plans))
    assert broadcasts and all(
        get_plan_columns(node) <= {"_version_block", "_lookup_0"} for node in broadcasts
    )


@pytest.mark.parametrize("blocks", [1, 2**16], ids=["all in one block", "blocks apart"])
def test_unpaired_watch_ignores_duplicates_null_keys_and_empty_batches(
    deliver, folder, monkeypatch, blocks
):
    monkeypatch.setattr(slices, "MAX_BLOCKS", blocks)
    monkeypatch.setattr(slices, "FOLDERS_PER_SLICE", 3)
    (preimage_1, postimage_1), (preimage_2, _), complete_pair = (
        update(key, (key, 0), (key, 1)) for key in (1, 2, 3)
    )
    unpaired_1, unpaired_2 = (
        (key, key, "update_postimage", commit_time_of(key)) for key in (1, 2)
    )
    null_key_image, _ = update(1, (None, 0), (None, 1))
    _, later_image = update(5000, (1, 1), (1, 2))
    batches = [
        ([null_key_image], []),
        (
            [preimage_1, preimage_1, preimage_2, *complete_pair, null_key_image],
            [unpaired_1, unpaired_2],
        ),
        (insert(2, (4, 0)), [unpaired_1, unpaired_2]),
        ([preimage_1, complete_pair[0], complete_pair[0]], [unpaired_1, unpaired_2]),
        (
            [postimage_1, later_image, later_image],
            [unpaired_2, (1, 5000, "update_preimage", commit_time_of(5000))],
        ),
    ]
    for images, expected in batches:
        assert_same_rows(
            start_unpaired_watch(deliver(images), ["k"], folder).wait().read(), expected
        )


def test_cell_change_is_emitted_once_after_both_images_arrive(deliver, folder):
    preimage, postimage = update(1, (1, 10), (1, 20))
    cell_change = (1, 1, "a", "10 -> 20")
    for images, expected in [
        ([postimage], []),
        ([preimage], [cell_change]),
        ([preimage, postimage], [cell_change]),
    ]:
        assert_same_rows(
            start_cell_changes(deliver(images), SPEC, folder).wait().read(), expected
        )


@pytest.mark.parametrize("span", [3, 1000])
def test_late_commits_split_and_merge_intervals(deliver, folder, span):
    batches = [
        (
            insert(1, (1, 3))
            + insert(2, (1, 7))
            + insert(6, (1, 7))
            + delete(8, (1, 7)),
            [(2, 8, 7)],
        ),
        (insert(4, (1, 5)), [(2, 4, 7), (4, 6, 5), (6, 8, 7)]),
        (insert(4, (1, 7)) + insert(8, (1, 7)), [(2, None, 7)]),
    ]
    for changes, expected in batches:
        history_df = (
            start_history(deliver(changes), ["k"], ["a"], folder, span=span)
            .wait()
            .read()
        )
        assert_same_rows(history_df.drop("k"), [(1, 2, 3), *expected])


@pytest.mark.parametrize("span", [20, 1000])
def test_late_commit_merges_sessions_at_exact_gap_boundary(deliver, folder, span):
    def make_edits(*hours):
        return [row for hour in hours for row in update(hour, (1, 0), (1, 1))]

    for hours, expected in [
        ((0, 1, 49, 74), [(0, 1, 2), (49, 49, 1)]),
        ((1, 25), [(0, 49, 4)]),
    ]:
        job = start_edit_sessions(
            deliver(make_edits(*hours)), ["k"], timedelta(hours=24), folder, span=span
        )
        sessions_df = job.wait().read()
        assert_same_rows(
            sessions_df.select("first_version", "last_version", "commits"),
            [*expected, (74, 74, 1)],
        )


def make_update_rows(key, *versions):
    return [row for version in versions for row in update(version, (key, 0), (key, 1))]


def run_sessionization(stream_df, output_dir, gap=timedelta(hours=24)):
    sessions_df = (
        start_edit_sessions(stream_df, ["k"], gap, output_dir, span=200).wait().read()
    )
    return sessions_df.select("k", "first_version", "last_version", "commits")


def test_sessions_need_no_shuffle_on_write_and_one_on_read(
    spark, deliver, folder, batch_plans
):
    run_sessionization(deliver(make_update_rows(1, 0, 100)), folder)
    read_plan = executed_plan(
        run_sessionization(deliver(make_update_rows(1, 1)), folder)
    )
    assert not any(
        columns & {"_period", "first_time"} for columns in get_shuffle_keys(batch_plans)
    )
    assert not any("REBALANCE" in plan for plan in batch_plans)
    assert (len(get_shuffle_keys([read_plan])), read_plan.count(" Sort ")) == (1, 2)
    stored_df = (
        VersionedFolder(spark, folder)
        .read("result")
        .select("first_version", "last_version", "_sign")
    )
    assert_same_rows(stored_df, [(0, 0, 1), (100, 100, 1), (0, 0, -1), (0, 1, 1)])


def test_sessionization_ignores_duplicates_null_keys_and_empty_batches(
    deliver, folder, monkeypatch
):
    monkeypatch.setattr(slices, "FOLDERS_PER_SLICE", 3)
    unmerged = [(1, 150, 150, 1), (1, 190, 210, 2)]
    unaffected = (2, 5, 6, 2)
    batches = [
        (make_update_rows(None, 1), []),
        (
            make_update_rows(1, 150, 150, 190, 210)
            + make_update_rows(2, 5)
            + update(6, (2, 0), (2, 1), commit_time_of(5)),
            [*unmerged, unaffected],
        ),
        (insert(170, (1, 0)), [*unmerged, unaffected]),
        (
            make_update_rows(1, 150, 210, 210) + make_update_rows(None, 170),
            [*unmerged, unaffected],
        ),
        (make_update_rows(1, 170, 190), [(1, 150, 210, 4), unaffected]),
    ]
    for changes, expected in batches:
        assert_same_rows(run_sessionization(deliver(changes), folder), expected)


def test_duplicate_commits_are_stored_once(spark, deliver, folder):
    assert_same_rows(
        run_sessionization(deliver(make_update_rows(1, 5) * 100), folder),
        [(1, 5, 5, 1)],
    )
    assert VersionedFolder(spark, folder).read("arrived").count() == 1


def test_restart_with_larger_session_gap_counts_each_commit_once(deliver, folder):
    run_sessionization(deliver(make_update_rows(1, 0, 30, 60)), folder)
    assert_same_rows(
        run_sessionization(
            deliver(make_update_rows(1, 90)), folder, timedelta(hours=30)
        ),
        [(1, 0, 90, 4)],
    )


def test_processing_time_trigger_picks_up_new_files(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(slices, "FOLDERS_PER_SLICE", 2)
    landing_dir = str(tmp_path / "landing")
    images = update(1, (1, 10), (1, 20)) + update(2, (1, 20), (1, 30))
    batch_dfs = [make_feed(spark, SCHEMA, [image]) for image in images]
    for batch_df in batch_dfs[:3]:
        store_feed(batch_df, landing_dir)
    stream_df = stream_folder(
        spark, landing_dir, batch_dfs[0].schema, files_per_batch=1
    )
    job = start_cell_changes(
        stream_df, SPEC, folder, trigger={"processingTime": "1 second"}
    )
    try:
        job.queries[0].processAllAvailable()
        assert_same_rows(job.read(), [(1, 1, "a", "10 -> 20")])
        store_feed(batch_dfs[3], landing_dir)
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_same_rows(job.read(), [(1, 1, "a", "10 -> 20"), (1, 2, "a", "20 -> 30")])
    assert VersionedFolder(spark, folder).versions() == [0, 1, 2, 3]


def test_batch_does_not_read_or_rewrite_unaffected_slices(
    spark, deliver, folder, monkeypatch
):
    monkeypatch.setattr(slices, "FOLDERS_PER_SLICE", 2)
    start_job = partial(start_history, keys=["k"], columns=["a"], path=folder)
    store = VersionedFolder(spark, folder)
    start_job(
        deliver(*[insert(version, (1, version)) for version in (0, 10, 20)]), span=10
    ).wait()

    def get_first_slice_paths():
        return [
            path
            for name in ("arrived", "result")
            for path in store.paths(name)
            if path.endswith("=0")
        ]

    # Corrupt the oldest slice's files while the batches run, so any attempt to read them fails.
    first_slice_paths = get_first_slice_paths()
    original_bytes = {
        file: file.read_bytes()
        for path in first_slice_paths
        for file in Path(path).glob("*.parquet")
    }
    for file, content in original_bytes.items():
        file.write_bytes(bytes(len(content)))
    for version in (25, 15):
        job = start_job(deliver(insert(version, (1, version)))).wait()
    for file, content in original_bytes.items():
        file.write_bytes(content)

    assert len(original_bytes) == 2 and get_first_slice_paths() == first_slice_paths
    assert len(store.paths("arrived")) == len(store.paths("result")) == 3
    assert_same_rows(
        job.read().drop("k", "a"), [(0, 10), (10, 15), (15, 20), (20, 25), (25, None)]
    )


@pytest.mark.parametrize(
    "files", [1, 3], ids=["copied into stretches", "streamed in place"]
)
def test_payloads_without_commit_timestamp_are_quarantined(
    spark, tmp_path, folder, files
):
    # Synthetic data: two payloads with a parseable timestamp and one truncated payload.
    payload = '{"_commit_timestamp": "2024-01-01T00:00:00.000Z", "id": "whatever", "meta": {"a": 1, "a": 2}}'
    rows = [
        (commit_time_of(1), payload),
        (commit_time_of(2), payload),
        (commit_time_of(2), payload[:20]),
    ]
    inbox_dir = str(tmp_path / "inbox")
    literal_frame(spark, rows, "received_at timestamp, payload string").coalesce(
        files
    ).write.parquet(inbox_dir)
    job = replay(
        spark, [inbox_dir], lambda stream_df: start_lag_watch(stream_df, folder)
    )
    assert_same_rows(job.read(), [(commit_time_of(0).date(), 2, 1, 7_200_000)])
    assert_same_rows(job.read_quarantine(), rows[2:])
    assert VersionedFolder(spark, folder).versions() == [0, 1, 2]
    assert (inbox_dir in Path(folder, "checkpoint/sources/0/0").read_text()) == (
        files == 3
    )
