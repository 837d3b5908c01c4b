"""Write change reports for a single table, for every table in the column spec, or on request.

``output`` must be a new folder for each run. Existing reports are never overwritten.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from celltrail.functions.columns import has_non_null_key
from celltrail.operators.diff import diff_feed, diff_snapshots
from celltrail.operators.frames import union_with_label, union_all
from celltrail.operators.layouts import (
    changed_only,
    in_reading_order,
    row_key,
    to_long,
    to_wide,
    with_run_time,
)
from celltrail.operators.net import endpoints, pair_endpoints
from celltrail.operators.requests import report_requests, resolve_requests
from celltrail.parallel import map_in_parallel
from celltrail.scratch import materialize
from celltrail.sources.captured import open_stored_table
from celltrail.sources.catalog import (
    get_feed_table_name,
    split_qualified_name,
    publish_changes,
)
from celltrail.sources.feeds import Source
from celltrail.sources.files import child, write_folder
from celltrail.sources.ranges import Bound
from celltrail.spec import SpecError, TableSpec, load_spec, load_specs

TEXT_FORMATS = ("csv", "json", "xml")


class Report(NamedTuple):
    """A stored report in its three layouts."""

    wide: DataFrame
    long: DataFrame
    changed_only: DataFrame


class Snapshots(NamedTuple):
    """Old and new snapshots of a table that has no change feed."""

    old: DataFrame
    new: DataFrame


class VersionReport(NamedTuple):
    """A report on a stored table, and the two versions that it compares."""

    report: Report
    old_version: int
    new_version: int


class RequestResults(NamedTuple):
    """The stored ``reports`` for valid requests, and the ``rejected`` requests with their ``reason``."""

    reports: DataFrame
    rejected: DataFrame


def write_layouts(wide: DataFrame, spec: TableSpec, output: str) -> Report:
    """Write the ``wide``, ``long`` and ``changed_only`` layouts.

    The diff is computed once; the other layouts are derived from the stored ``wide`` output.
    """
    wide = write_folder(with_run_time(wide, spec), child(output, "wide"))
    long = to_long(wide, spec)
    layouts = {"long": long, "changed_only": changed_only(long)}

    def write_sorted(name: str) -> DataFrame:
        return write_folder(in_reading_order(layouts[name], spec), child(output, name))

    return Report(wide, *map_in_parallel(wide.sparkSession, write_sorted, layouts))


def report_changes(
    changes: DataFrame, spec: TableSpec, output: str, net: bool = False
) -> Report:
    """Publish the selected changes as the table's view, and write a report from that view.

    With ``net``, only each key's oldest and newest records are published and compared.
    """
    spec = spec.checked_against(changes)
    if net:
        changes = materialize(endpoints(changes, spec.keys))
    return write_layouts(
        diff_feed(publish_changes(changes, spec.table), spec), spec, output
    )


def report_table(
    spark: SparkSession,
    table: str,
    start: Bound | None,
    end: Bound | None = None,
    *,
    column_spec: DataFrame,
    output: str,
    net: bool = False,
    feed: Source | None = None,
) -> Report:
    """Run ``report_changes`` on a range of ``feed``, which defaults to the catalog table ``<table>_changes``."""
    feed = feed or Source(get_feed_table_name(table))
    changes = feed.read_changes(spark, start, end)
    spec = load_spec(column_spec, split_qualified_name(table)[-1]).checked_against(
        changes
    )
    if not (net and _can_share_parsing(feed)):
        return report_changes(changes, spec, output, net)
    # Finding each key's oldest and newest records takes two passes. Persist the parsed rows to executor disk in
    # compressed columnar form to avoid parsing the text twice. Lost partitions are recomputed from the source.
    parsed = changes.filter(has_non_null_key(spec.keys)).persist(StorageLevel.DISK_ONLY)
    try:
        return report_changes(parsed, spec, output, net)
    finally:
        parsed.unpersist()


def report_snapshots(
    spark: SparkSession,
    table: str,
    old_path: str,
    new_path: str,
    *,
    column_spec: DataFrame,
    output: str,
    source: str = "parquet",
) -> Report:
    """Write a report comparing two stored snapshots of a table, each read with its own schema."""
    old, new = (spark.read.format(source).load(path) for path in (old_path, new_path))
    spec = load_spec(column_spec, table).checked_against(old, new)
    return write_layouts(diff_snapshots(old, new, spec), spec, output)


def report_stored_version(
    spark: SparkSession,
    table: str,
    path: str,
    version: int,
    *,
    column_spec: DataFrame,
    output: str,
) -> VersionReport:
    """Write a report comparing ``version`` of the table at ``path`` with the latest, without reading a feed."""
    stored_table = open_stored_table(spark, path)
    versions = stored_table.folder.versions()
    if version not in versions:
        raise ValueError(
            f"table {table!r} has no version {version}; they run from {versions[0]} to {versions[-1]}"
        )
    old = stored_table.rows(version)
    new = stored_table.rows(versions[-1])
    spec = load_spec(column_spec, table).checked_against(old, new)
    return VersionReport(
        write_layouts(diff_snapshots(old, new, spec), spec, output),
        version,
        versions[-1],
    )


def report_each_table(
    column_spec: DataFrame, inputs: Mapping[str, DataFrame | Snapshots], output: str
) -> dict[str, Report]:
    """Like ``report_all_tables``, but write all three layouts for each table to ``<output>/<table>``."""
    sources = _resolve_specs(column_spec, inputs)

    def write_report(table: str) -> tuple[str, Report]:
        spec, source = sources[table]
        return table, write_layouts(
            _build_wide_net_report(source, spec), spec, child(output, table)
        )

    return dict(map_in_parallel(column_spec.sparkSession, write_report, sources))


def report_all_tables(
    column_spec: DataFrame, inputs: Mapping[str, DataFrame | Snapshots], output: str
) -> DataFrame:
    """Write ``wide/<table>`` for every table in the spec, and union their changed cells into ``changed_only``.

    ``inputs`` maps each table to two snapshots or its selected changes. For changes, each key's oldest and
    newest records are compared. All specs are validated before anything is written.
    """
    sources = _resolve_specs(column_spec, inputs)

    def write_report(table: str) -> tuple[str, DataFrame]:
        spec, source = sources[table]
        wide = write_folder(
            with_run_time(_build_wide_net_report(source, spec), spec),
            child(output, "wide", table),
        )
        return table, changed_only(to_long(wide, spec)).select(
            row_key(wide, spec.keys), "variable", "value"
        )

    cells_by_table = dict(
        map_in_parallel(column_spec.sparkSession, write_report, sources)
    )
    return write_folder(union_with_label(cells_by_table), child(output, "changed_only"))


def process_requests(
    requests: DataFrame,
    column_spec: DataFrame,
    feeds: Mapping[str, DataFrame],
    output: str,
) -> RequestResults:
    """Write each valid request's report to ``reports/request_id=<id>``, and invalid requests to ``rejected``."""
    specs = {
        table: load_spec(column_spec, table).checked_against(feed)
        for table, feed in feeds.items()
    }
    resolved = write_folder(
        resolve_requests(requests, feeds), child(output, "requests")
    )
    rejected = resolved.filter(col("status") != "ok").select(
        *requests.columns, col("status").alias("reason")
    )

    def build_report(table: str) -> DataFrame:
        return report_requests(resolved, feeds[table], specs[table])

    reports = union_all(map_in_parallel(requests.sparkSession, build_report, feeds))
    return RequestResults(
        write_folder(reports, child(output, "reports"), partition_by=["request_id"]),
        write_folder(rejected, child(output, "rejected")),
    )


def _can_share_parsing(feed: Source) -> bool:
    """Return whether the feed is a text source that yields the same rows regardless of column pruning."""
    options = {name.lower(): str(value).lower() for name, value in feed.options.items()}
    return (
        feed.format.lower() in TEXT_FORMATS and options.get("mode") != "dropmalformed"
    )


def _resolve_specs(
    column_spec: DataFrame, inputs: Mapping[str, DataFrame | Snapshots]
) -> dict[str, tuple[TableSpec, DataFrame | Snapshots]]:
    inputs, validated = {table.lower(): source for table, source in inputs.items()}, {}
    for table, spec in load_specs(column_spec).items():
        if (source := inputs.get(table)) is None:
            raise SpecError(table, "there is no feed or snapshot of that table")
        validated[table] = (
            spec.checked_against(
                *(source if isinstance(source, Snapshots) else [source])
            ),
            source,
        )
    if not validated:
        raise ValueError("the column spec lists no table")
    return validated


def _build_wide_net_report(source: DataFrame | Snapshots, spec: TableSpec) -> DataFrame:
    if isinstance(source, Snapshots):
        return diff_snapshots(source.old, source.new, spec)
    return to_wide(pair_endpoints(source, spec.keys, spec.tracked), spec)
