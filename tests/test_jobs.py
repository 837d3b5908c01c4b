"""Tests for job outputs, failure recovery and idempotency."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from celltrail import (
    Commit,
    Source,
    SpecError,
    TableSpec,
    report_changes,
    report_table,
    snapshot,
)
from celltrail.operators import skew
from celltrail.operators.frames import literal_frame
from celltrail.plans.archive import (
    write_audit_log,
    write_compacted_feed,
    write_monthly_reports,
)
from celltrail.plans.corrections import DailyReports
from celltrail.plans.incremental import (
    LateRowsWarning,
    IncrementalSummary,
    ScheduledNetReport,
    TableReplica,
)
from celltrail.plans.ingest import Inbox
from celltrail.plans.reports import report_all_tables, process_requests
from celltrail.plans.views import JoinedView, ViewDefinition
from celltrail.sources.versioned import Draft
from celltrail.spec import SPEC_SCHEMA
from tests.helpers import (
    FEED_SCHEMA,
    assert_same_rows,
    delete,
    insert,
    make_feed,
    commit_time_of,
    update,
)

SCHEMA = "k int, a int, b int"
SPEC = TableSpec("things", ["k"], ["b", "a"])
SPEC_ROWS = [("things", "k", 1, True, False), ("things", "a", 2, False, False)]
FEBRUARY_VERSION = 800


@pytest.fixture(scope="module")
def feed(spark):
    return make_feed(
        spark,
        SCHEMA,
        insert(1, (1, 10, 0)) + insert(1, (2, 20, 0)),
        update(2, (2, 20, 0), (2, 21, 0)) + update(2, (1, 10, 0), (1, 11, 0)),
        update(FEBRUARY_VERSION, (1, 11, 0), (1, 12, 0)),
        delete(FEBRUARY_VERSION + 1, (2, 21, 0)),
    )


@pytest.fixture
def stop_once(monkeypatch):
    """Return a callable that makes the next run fail after writing its files but before publishing them."""

    def failing_publish(draft, **kwargs):
        monkeypatch.undo()
        raise InterruptedError

    return lambda: monkeypatch.setattr(Draft, "publish", failing_publish)


def test_report_writes_three_layouts_and_sorts_long_layouts(spark, feed, folder):
    report = report_changes(feed.filter("_commit_version = 2"), SPEC, folder)

    def read_layout(layout):
        files = sorted(Path(folder, layout).glob("*.parquet"))
        return [
            tuple(row.values())
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]

    assert report.wide.columns == ["k", "b", "a", "sysdate"]
    assert len({row[-1] for row in read_layout("wide")}) == 1
    assert read_layout("long") == [
        (1, "a", "10 -> 11"),
        (1, "b", ""),
        (2, "a", "20 -> 21"),
        (2, "b", ""),
    ]
    assert read_layout("changed_only") == [(1, "a", "10 -> 11"), (2, "a", "20 -> 21")]
    assert spark.table("V_CHANGE_things").count() == 4


def test_net_report_reads_time_range_from_custom_source(spark, feed, folder):
    feed.createOrReplaceTempView("journal")
    times = ("2024-01-01 02:00:00", commit_time_of(FEBRUARY_VERSION))
    column_spec = literal_frame(spark, SPEC_ROWS, SPEC_SCHEMA)
    source = Source("journal", options={"unknown": "passed on"})
    report = report_table(
        spark,
        "things",
        *times,
        column_spec=column_spec,
        output=folder,
        net=True,
        feed=source,
    )
    assert_same_rows(report.changed_only, [(1, "a", "10 -> 12"), (2, "a", "20 -> 21")])


def run_net_report(spark, source, folder):
    column_spec = literal_frame(spark, SPEC_ROWS, SPEC_SCHEMA)
    return report_table(
        spark,
        "things",
        2,
        column_spec=column_spec,
        output=folder,
        net=True,
        feed=source,
    )


@pytest.mark.parametrize("text_format", ["json", "csv"])
def test_net_report_parses_text_once_and_releases_cache(
    spark, feed, tmp_path, folder, monkeypatch, text_format
):
    export_dir = tmp_path / "export"
    size_in_bytes = skew.size_in_bytes
    feed.write.format(text_format).save(str(export_dir))

    def corrupt_files_and_get_size(bounds):
        # Zero out the files after the first pass so that parsing them again would fail.
        for file in export_dir.glob("part-*"):
            file.write_bytes(bytes(file.stat().st_size))
        return size_in_bytes(bounds)

    monkeypatch.setattr(skew, "size_in_bytes", corrupt_files_and_get_size)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    report = run_net_report(
        spark,
        Source(str(export_dir), text_format, {"mode": "FAILFAST"}, feed.schema),
        folder,
    )
    assert_same_rows(report.changed_only, [(1, "a", "10 -> 12")])
    assert spark.table("V_CHANGE_things").columns == feed.columns
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ([], []),
        (
            update(2, (None, 1, 0), (None, 2, 0)) + update(2, (1, None, 0), (1, 2, 0)),
            [],
        ),
        (update(2, (1, 1, 0), (1, 2, 0)) * 2, [(1, "a", "1 -> 2")] * 4),
    ],
    ids=["empty", "nulls", "repeats"],
)
def test_net_report_handles_edge_cases_in_text_source(
    spark, tmp_path, folder, changes, expected
):
    feed = make_feed(spark, SCHEMA, changes)
    export_dir = str(tmp_path / "export")
    feed.write.json(export_dir)
    assert_same_rows(
        run_net_report(
            spark, Source(export_dir, "json", schema=feed.schema), folder
        ).changed_only,
        expected,
    )


def test_delete_with_malformed_value_is_applied_in_dropmalformed_mode(
    spark, tmp_path, folder
):
    # Synthetic data: a delete with a non-numeric value.
    changes = (
        update(2, (1, "1", 0), (1, "2", 0))
        + update(2, (2, "1", 0), (2, "2", 0))
        + delete(3, (2, "?", 0))
    )
    export_dir = str(tmp_path / "export")
    make_feed(spark, "k int, a string, b int", changes).write.csv(export_dir)
    source = Source(
        export_dir, "csv", {"mode": "DROPMALFORMED"}, f"{SCHEMA}, {FEED_SCHEMA}"
    )
    assert_same_rows(
        run_net_report(spark, source, folder).changed_only, [(1, "a", "1 -> 2")]
    )


def test_no_table_is_reported_if_any_spec_is_invalid(spark, feed, folder):
    rows = [*SPEC_ROWS, ("zoo", "k", 1, True, False), ("zoo", "gone", 2, False, False)]
    with pytest.raises(SpecError, match="zoo"):
        report_all_tables(
            literal_frame(spark, rows, SPEC_SCHEMA),
            {"things": feed, "zoo": feed},
            folder,
        )
    assert not Path(folder).exists()


def test_reports_are_partitioned_by_request_and_invalid_requests_are_rejected(
    spark, feed, folder
):
    requests = literal_frame(
        spark,
        [
            (1, "Things", 0, 2, None, None),
            (2, "things", None, None, "2024-02-01 00:00:00", None),
            (3, "things", 2**63 - 1, -(2**63), None, None),
            (4, "things", -(2**63), 2**63 - 1, None, None),
        ],
        "request_id long, table_name string, start_version long, end_version long, start_time string, end_time string",
    )
    result = process_requests(
        requests, literal_frame(spark, SPEC_ROWS, SPEC_SCHEMA), {"things": feed}, folder
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/reports/request_id=2"), [("1", "a", "11 -> 12")]
    )
    assert_same_rows(
        result.reports.groupBy("request_id").count(), [(1, 2), (2, 1), (4, 1)]
    )
    assert_same_rows(result.rejected.select("request_id", "reason"), [(3, "reversed")])


def test_scheduled_report_handles_interruptions_reruns_and_no_new_data(
    spark, feed, folder, stop_once
):
    report = ScheduledNetReport(spark, folder, SPEC)
    first_run_rows = [(1, 1, "a", "10 -> 11"), (1, 2, "a", "20 -> 21")]
    report.run(1, feed.filter("_commit_version <= 2"), up_to=5000)
    stop_once()
    with pytest.raises(InterruptedError):
        report.run(2, feed)
    assert_same_rows(report.read(), first_run_rows)
    assert report.reached() == 2

    for run_no in (2, 2, 1, 3):
        ScheduledNetReport(spark, folder, SPEC).run(run_no, feed)
        assert_same_rows(report.read(), [*first_run_rows, (2, 1, "a", "11 -> 12")])
    assert report.reached() == FEBRUARY_VERSION + 1


def test_interrupted_catch_up_leaves_replica_readable(spark, feed, folder, stop_once):
    replica = TableReplica(spark, folder)
    rows = [(1, 11, 0), (2, 21, 0), (None, 5, 5)]
    replica.seed(literal_frame(spark, rows, SCHEMA), 2)
    stop_once()
    with pytest.raises(InterruptedError):
        replica.catch_up(feed, ["k"])
    assert_same_rows(replica.read(), rows)

    for _ in range(2):
        replica.catch_up(feed, ["k"])
        assert_same_rows(replica.read(), [(1, 12, 0), (None, 5, 5)])
        assert replica.folder.versions() == [2, FEBRUARY_VERSION + 1]


def test_summary_refresh_is_idempotent(spark, feed, folder):
    summary = IncrementalSummary(spark, folder, ["b"], "a")
    for up_to, expected in [
        (0, []),
        (2, [(0, 2, 32)]),
        (2, [(0, 2, 32)]),
        (None, [(0, 1, 12)]),
        (2, [(0, 1, 12)]),
    ]:
        summary.refresh(feed.unionByName(feed), up_to)
        assert_same_rows(summary.read(), expected)


def test_late_rows_for_processed_versions_are_reported(spark, feed, tmp_path):
    replica = TableReplica(spark, str(tmp_path / "copy"))
    summary = IncrementalSummary(spark, str(tmp_path / "sum"), ["b"], "a")
    report = ScheduledNetReport(spark, str(tmp_path / "report"), SPEC)
    run_numbers = iter([1, 2])
    replica.seed(literal_frame(spark, [], SCHEMA), 1)
    runners = {
        replica: lambda df: replica.catch_up(df, ["k"]),
        summary: summary.refresh,
        report: lambda df: report.run(next(run_numbers), df),
    }
    with_late_rows = feed.unionByName(
        make_feed(spark, SCHEMA, insert(2, (3, 0, 0)), update(5, (3, 0, 0), (3, 1, 0)))
    )
    for job, run in runners.items():
        run(feed)
        with pytest.warns(LateRowsWarning, match="3 late feed rows, from version 2"):
            run(with_late_rows)
        assert_same_rows(job.late_commits(with_late_rows), [(2, 1), (5, 2)])


def test_daily_report_correction_is_idempotent_and_preserves_issued_reports(
    spark, folder
):
    # Synthetic data: one change that late-arriving lines revert, and one that arrives entirely late.
    def make_lines(arrival_version, first_id, images):
        for line_id, (k, a, change_type, version, time) in enumerate(images, first_id):
            payload = {
                "k": k,
                "a": a,
                "_change_type": change_type,
                "_commit_version": version,
            }
            yield line_id, commit_time_of(arrival_version), json.dumps(
                payload | {"_commit_timestamp": f"{time:%FT%T}.000Z"}
            )

    on_time_lines = list(
        make_lines(23, 0, update(1, (1, 10), (1, 11)) + insert(1, (None, 0)))
    )
    late_lines = list(
        make_lines(24, 10, update(2, (1, 11), (1, 10)) + update(3, (2, 5), (2, 6)))
    )
    schema = StructType.fromDDL(f"k int, a int, {FEED_SCHEMA}")
    reports = DailyReports(spark, folder, TableSpec("things", ["k"], ["a"]), schema)
    for batch in (on_time_lines, on_time_lines + late_lines):
        reports.receive(
            literal_frame(
                spark, batch, "line_id long, received_at timestamp, payload string"
            )
        )
        reports.issue()
    reports.correct()
    versions = reports.folder.versions()
    reports.correct()

    assert reports.folder.versions() == versions
    assert_same_rows(
        reports.comparison().drop("day", "variable"),
        [(1, "10 -> 11", ""), (2, "", "5 -> 6")],
    )
    assert_same_rows(reports.late_lines().select("line_id"), zip(range(10, 14)))
    assert_same_rows(reports.set_aside().select("line_id", "reason"), [(2, "null_key")])


def test_joined_view_refresh_applies_both_feeds_and_is_idempotent(spark, feed, folder):
    parts = make_feed(
        spark,
        "owner int, part int, v int",
        *[insert(7, (owner, 1, 0)) for owner in (1, 2, 3)],
    )
    view = JoinedView(
        spark, folder, ViewDefinition(["owner", "part"], ["v"], ["owner"], ["k"], ["a"])
    )
    for version, up_to in [(1, commit_time_of(8)), (1, None), (2, None)]:
        view.refresh(Commit(version, commit_time_of(version)), parts, feed, up_to)
    inserts = insert(1, (1, 1, 0, 11)) + insert(1, (2, 1, 0, 21))
    assert_same_rows(
        view.changes(),
        inserts + update(2, (1, 1, 0, 11), (1, 1, 0, 12)) + delete(2, (2, 1, 0, 21)),
    )
    assert_same_rows(view.rows(), [(1, 1, 0, 12)])


def test_overwriting_one_month_leaves_other_months_unchanged(feed, folder):
    january_rows = [
        (date(2024, 1, 1), 1, "a", "10 -> 11"),
        (date(2024, 1, 1), 2, "a", "20 -> 21"),
    ]
    all_rows = [*january_rows, (date(2024, 2, 1), 1, "a", "11 -> 12")]
    backfill = write_monthly_reports(feed, SPEC, folder)
    assert_same_rows(backfill, all_rows)

    without_february = write_monthly_reports(
        feed.limit(0), SPEC, folder, [date(2024, 2, 9)]
    )
    assert_same_rows(without_february, january_rows)
    assert set(without_february.inputFiles()) < set(backfill.inputFiles())
    assert_same_rows(
        write_monthly_reports(feed, SPEC, folder, [date(2024, 2, 1)]), all_rows
    )
    assert_same_rows(write_monthly_reports(feed, SPEC, folder), all_rows)


def test_compaction_preserves_later_snapshots(feed, folder):
    for _ in range(2):
        compacted = write_compacted_feed(
            feed, ["k"], Commit(2, commit_time_of(2)), folder
        )
        assert compacted.count() == 5
    for version in (2, FEBRUARY_VERSION, None):
        assert_same_rows(
            snapshot(compacted, ["k"], version), snapshot(feed, ["k"], version)
        )


def test_audit_log_quarantines_unpaired_and_ambiguous_images(spark, folder):
    feed = make_feed(
        spark,
        SCHEMA,
        update(1, (1, 1, 0), (1, None, 0)) * 2,
        update(1, (2, 1, 0), (None, 1, 0)),
        update(1, (3, 1, 0), (3, 2, 0)) + update(1, (3, 1, 0), (3, 3, 0)),
    )
    audit = write_audit_log(
        feed,
        SPEC,
        literal_frame(spark, [(1, "ana")], "version long, user_name string"),
        folder,
    )
    assert_same_rows(audit.cells, [(1, 1, "a", "1", None, commit_time_of(1), "ana")])
    reasons = [(2, "no_partner"), (None, "null_key"), *[(3, "several_images")] * 4]
    assert_same_rows(audit.set_aside.select("k", "reason"), reasons)


def test_inbox_deduplicates_lines_and_records_rejection_reasons(spark, folder):
    # Synthetic data: one valid payload and deliberately malformed variants of it.
    fields = {
        "k": 1,
        "_change_type": "insert",
        "_commit_version": 1,
        "_commit_timestamp": "2024-01-01T01:00:00.000Z",
    }
    valid = json.dumps(fields)
    malformed = {
        valid[:-1]: "not_a_json_object",
        valid + "] trailing": "not_a_json_object",
        valid + "," + valid: "not_a_json_object",
        valid.replace('"', "'"): "not_a_json_object",
        json.dumps(fields | {"extra": float("nan")}): "not_a_json_object",
        json.dumps(valid): "not_a_json_object",
        json.dumps(fields | {"k": "1"}): "bad_value:k",
        json.dumps(fields | {"k": 2**31}): "bad_value:k",
        json.dumps(fields | {"_commit_version": None}): "missing:_commit_version",
        json.dumps(fields | {"_change_type": "upsert"}): "bad_value:_change_type",
        valid.replace("01:00:00", "23:59:60"): "bad_value:_commit_timestamp",
    }
    with_duplicate_keys = valid[:-1] + ', "meta": {"a": 1, "a": 2}, "meta": 3}'
    lines = literal_frame(
        spark,
        enumerate([valid, with_duplicate_keys, *malformed]),
        "line_id long, payload string",
    )
    inbox = Inbox(spark, folder, StructType.fromDDL(f"k int, {FEED_SCHEMA}"))
    for batch in (lines.filter("line_id > 0"), lines, lines):
        inbox.load(batch)

    assert_same_rows(inbox.feed(), insert(1, (1,)))
    assert_same_rows(inbox.quarantine().select("payload", "reason"), malformed.items())
    expected_statuses = enumerate(
        ["duplicate", "accepted", *["rejected"] * len(malformed)]
    )
    assert_same_rows(inbox.lines().select("line_id", "line_status"), expected_statuses)
