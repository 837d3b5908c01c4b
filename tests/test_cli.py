"""Test the CLI end to end, from argument parsing to report output."""

import pytest
from pyspark.sql.functions import lit

from celltrail import Commit
from celltrail.cli import main
from celltrail.operators.frames import literal_frame
from celltrail.queries import all_queries, get_equivalent_sql, reports, snapshots
from celltrail.sources.captured import FolderTable
from tests.helpers import (
    FEED_SCHEMA,
    assert_same_rows,
    delete,
    make_feed,
    open_tables,
    commit_time_of,
    update,
)

STUDENT_SCHEMA = "id long, name string, grade double, year int, age int"


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def report_options(spark, data_dir, folder):
    return ["--spec", f"{data_dir}/column_spec.parquet", "--output", folder]


def get_expected_rows(data_dir, query):
    return open_tables(data_dir).sql(get_equivalent_sql(query)).fetchall()


def test_changes_command_writes_net_report_from_feed_path(
    spark, data_dir, folder, report_options
):
    feed_args = [
        "--feed",
        f"{data_dir}/student_feed.parquet",
        "--start",
        "20000000",
        "--end",
        "60000000",
        "--net",
    ]
    assert main(["changes", "students", *feed_args, *report_options]) == 0
    assert_same_rows(
        spark.read.parquet(f"{folder}/changed_only"),
        get_expected_rows(data_dir, reports.range_net_report),
    )


def test_snapshots_command_writes_change_report(
    spark, data_dir, folder, report_options
):
    paths = [f"{data_dir}/profiles_{side}.parquet" for side in ("old", "new")]
    assert main(["snapshots", "profiles", *paths, *report_options]) == 0
    wide_report = spark.read.parquet(f"{folder}/wide").drop("sysdate")
    assert_same_rows(
        wide_report, get_expected_rows(data_dir, snapshots.snapshot_change_report)
    )


def test_history_command_applies_reader_options(spark, tmp_path, folder):
    feed = make_feed(spark, "k int", update(4, (1,), (1,)) * 2, delete(7, (1,)))
    path = str(tmp_path / "export")
    feed.write.csv(path, sep=";", header=True)
    reader_args = ["--format", "csv", "--schema", f"k int, {FEED_SCHEMA}"]
    reader_args += ["--option", "sep", ";", "--option", "header", "true"]
    assert (
        main(
            ["history", "things", "--feed", path, *reader_args, "--output", folder],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(folder),
        [(4, commit_time_of(4), 0, 0, 2, 2), (7, commit_time_of(7), 0, 1, 0, 0)],
    )


def test_since_command_compares_only_against_existing_versions(
    spark, tmp_path, folder, report_options, capsys
):
    path = str(tmp_path / "students")
    table = FolderTable(spark, path).create(
        literal_frame(spark, [(1, "", 1.0, 1, 1)], STUDENT_SCHEMA),
        Commit(3, commit_time_of(3)),
    )
    table.update(lit(True), {"age": lit(2)}, Commit(5, commit_time_of(5)))
    assert main(["since", "students", path, "4", *report_options], spark) == 1
    assert "table 'students' has no version 4" in capsys.readouterr().err
    assert main(["since", "students", path, "3", *report_options], spark) == 0
    assert_same_rows(
        spark.read.parquet(f"{folder}/changed_only"), [(1, "age", "1 -> 2")]
    )


@pytest.mark.parametrize(
    ("feed", "table"), [("student_feed", "enrollments"), ("student_copy", "students")]
)
def test_all_command_reports_failing_table(
    spark, data_dir, report_options, capsys, feed, table
):
    assert (
        main(
            [
                "all",
                "--feed",
                "students",
                f"{data_dir}/{feed}.parquet",
                "2",
                *report_options,
            ],
            spark,
        )
        == 1
    )
    assert f"table {table!r}" in capsys.readouterr().err


def test_invalid_range_prints_one_line_error_and_exits_nonzero(report_options, capsys):
    assert (
        main(["changes", "students", "--start", "9", "--end", "1", *report_options])
        == 1
    )
    assert (
        capsys.readouterr().err
        == "celltrail: table 'students': the start 9 lies after the end 1\n"
    )


def test_lists_and_runs_queries(spark, data_dir, folder, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        main(["query", "latest_version", "--data", str(data_dir), "--output", folder])
        == 0
    )
    assert spark.read.parquet(folder).count() == 2
