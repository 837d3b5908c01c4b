"""Command-line interface to list a feed's history, write change reports, or run a predefined query."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from celltrail.operators.commits import feed_history
from celltrail.plans.reports import (
    Report,
    Snapshots,
    report_each_table,
    report_snapshots,
    report_stored_version,
    report_table,
)
from celltrail.queries import all_queries
from celltrail.session import start_session
from celltrail.sources.catalog import get_feed_table_name
from celltrail.sources.feeds import Source
from celltrail.sources.files import child, write_folder

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Invalid input prints a one-line error instead of a traceback."""
    options = _parser().parse_args(argv)
    if options.run is None:
        _list_queries()
        return 0
    try:
        options.run(spark or start_session(), options)
    except (ValueError, AnalysisException) as error:
        print(
            f"celltrail: {_format_error(error, getattr(options, 'table', None))}",
            file=sys.stderr,
        )
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "celltrail", description="Column-level change reports for versioned tables."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="print no preview of the results"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument("table", help="the table's name, as in the column spec")
    report_args = argparse.ArgumentParser(add_help=False)
    report_args.add_argument(
        "--spec",
        required=True,
        help="the column spec: a catalog table, or a Parquet path with a /",
    )
    report_args.add_argument(
        "--output", required=True, help="a new folder for the three layouts"
    )
    reader_args = argparse.ArgumentParser(add_help=False)
    reader_args.add_argument(
        "--format", default="parquet", help="the format of feeds that are given by path"
    )
    reader_args.add_argument(
        "--schema",
        help="their columns, like 'id long, name string', if the format needs them",
    )
    _add_repeatable_option(
        reader_args, "--option", ("NAME", "VALUE"), "an option for the reader of feeds"
    )

    history_cmd = subparsers.add_parser(
        "history",
        parents=[table_args, reader_args],
        help="list the versions of a change feed",
    )
    history_cmd.add_argument(
        "--feed",
        help="the feed's catalog name, or its path with a / (default: <table>_changes)",
    )
    history_cmd.add_argument("--output", help="a new folder for the whole list")
    history_cmd.set_defaults(run=_list_history)

    changes_cmd = subparsers.add_parser(
        "changes",
        parents=[table_args, report_args, reader_args],
        help="report on a range of a change feed",
    )
    changes_cmd.add_argument(
        "--feed",
        help="the feed's catalog name, or its path with a / (default: <table>_changes)",
    )
    changes_cmd.add_argument(
        "--start",
        required=True,
        type=_parse_bound,
        help="a version, or a time like '2024-05-05 00:00:00'",
    )
    changes_cmd.add_argument(
        "--end",
        type=_parse_bound,
        help="of the same kind as the start (default: the latest commit)",
    )
    changes_cmd.add_argument(
        "--net",
        action="store_true",
        help="compare only each key's oldest and newest records",
    )
    changes_cmd.set_defaults(run=_report_changes)

    snapshots_cmd = subparsers.add_parser(
        "snapshots",
        parents=[table_args, report_args],
        help="report on two snapshots of a table",
    )
    snapshots_cmd.add_argument("old", help="the earlier snapshot's Parquet path")
    snapshots_cmd.add_argument("new", help="the later snapshot's Parquet path")
    snapshots_cmd.set_defaults(run=_report_snapshots)

    since_cmd = subparsers.add_parser(
        "since",
        parents=[table_args, report_args],
        help="compare a stored table's latest with a version",
    )
    since_cmd.add_argument("path", help="where the table is stored")
    since_cmd.add_argument("version", type=int, help="the earlier version")
    since_cmd.set_defaults(run=_report_stored_version)

    all_cmd = subparsers.add_parser(
        "all",
        parents=[report_args, reader_args],
        help="report the net changes of the spec's tables",
    )
    _add_repeatable_option(
        all_cmd,
        "--feed",
        ("TABLE", "FEED", "START"),
        "a table's feed, and the version or time to start at",
    )
    _add_repeatable_option(
        all_cmd,
        "--snapshots",
        ("TABLE", "OLD", "NEW"),
        "the snapshots of a table that has no feed",
    )
    all_cmd.set_defaults(run=_report_all)

    query_cmd = subparsers.add_parser(
        "query", help="run a ready-made query on the school's tables"
    )
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    query_cmd.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_cmd.add_argument("--output", help="a new folder for the whole result")
    query_cmd.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=None
    )
    return parser


def _add_repeatable_option(
    parser: argparse.ArgumentParser,
    flag: str,
    metavars: tuple[str, ...],
    description: str,
) -> None:
    help_text = f"{description}; may be repeated"
    parser.add_argument(
        flag,
        action="append",
        default=[],
        nargs=len(metavars),
        metavar=metavars,
        help=help_text,
    )


def _list_history(spark: SparkSession, options: argparse.Namespace) -> None:
    feed_df = _feed(
        options.feed or get_feed_table_name(options.table), options
    ).read_feed(spark)
    _output_result(feed_history(feed_df).orderBy("version", ascending=False), options)


def _report_changes(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _feed(options.feed or get_feed_table_name(options.table), options)
    bounds = (options.start, options.end)
    report = report_table(
        spark,
        options.table,
        *bounds,
        net=options.net,
        feed=source,
        **_build_report_kwargs(spark, options),
    )
    _print_report_summary(report, options.output, options)


def _report_snapshots(spark: SparkSession, options: argparse.Namespace) -> None:
    report = report_snapshots(
        spark,
        options.table,
        options.old,
        options.new,
        **_build_report_kwargs(spark, options),
    )
    _print_report_summary(report, options.output, options)


def _report_stored_version(spark: SparkSession, options: argparse.Namespace) -> None:
    report_kwargs = _build_report_kwargs(spark, options)
    comparison = report_stored_version(
        spark, options.table, options.path, options.version, **report_kwargs
    )
    _print_report_summary(comparison.report, options.output, options)


def _report_all(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = {}
    try:
        for table, feed, start in options.feed:
            inputs[table] = _feed(feed, options).read_changes(
                spark, _parse_bound(start)
            )
        for table, *snapshots in options.snapshots:
            inputs[table] = Snapshots(
                *(Source(snapshot).read(spark) for snapshot in snapshots)
            )
    except (ValueError, AnalysisException) as error:
        raise ValueError(_format_error(error, table)) from error
    for table, report in report_each_table(
        inputs=inputs, **_build_report_kwargs(spark, options)
    ).items():
        _print_report_summary(report, child(options.output, table), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(all_queries()[options.name](spark, options.data), options)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _parse_bound(text: str) -> int | str:
    return int(text) if text.isdecimal() else text


def _feed(name_or_path: str, options: argparse.Namespace) -> Source:
    return Source(name_or_path, options.format, dict(options.option), options.schema)


def _build_report_kwargs(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame | str]:
    return {"column_spec": Source(options.spec).read(spark), "output": options.output}


def _format_error(error: Exception, table: str | None) -> str:
    message = str(error).splitlines()[0]
    return (
        message
        if table is None or repr(table) in message
        else f"table {table!r}: {message}"
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df = write_folder(result_df, options.output)
    if not options.quiet:
        result_df.show(PREVIEW_ROWS, PREVIEW_WIDTH)


def _print_report_summary(
    report: Report, output_path: str, options: argparse.Namespace
) -> None:
    if not options.quiet:
        report.wide.show(PREVIEW_ROWS, PREVIEW_WIDTH)
        print(
            f"{report.changed_only.count()} changed cells in {report.wide.count()} rows, written to {output_path}"
        )
