"""End-to-end review of all tables through the CLI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc

from celltrail import cli
from celltrail.feed import POSTIMAGE
from celltrail.functions.columns import pack_struct
from celltrail.operators.frames import literal_frame, union_with_label
from celltrail.queries.school import read_table, table_path
from celltrail.scratch import new_scratch_path
from celltrail.sources.files import child
from celltrail.spec import TableSpec, load_specs

FEEDS = {"students": "student_feed", "enrollments": "enrollment_feed"}


def command_line_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on all tables, starting each feed at the largest update in its history, and count changes per column."""
    output_dir = new_scratch_path(spark, "review")
    reports_dir = child(output_dir, "reports")
    start_versions = {}
    source_args = [
        "--snapshots",
        "profiles",
        table_path(data_dir, "profiles_old"),
        table_path(data_dir, "profiles_new"),
    ]
    for table, feed_name in FEEDS.items():
        history_path = child(output_dir, "history", table)
        _run_cli(
            spark,
            "history",
            table,
            "--feed",
            table_path(data_dir, feed_name),
            "--output",
            history_path,
        )
        largest_update = (
            spark.read.parquet(history_path).orderBy(desc(POSTIMAGE), "version").first()
        )
        start_versions[table] = largest_update.version if largest_update else None
        source_args += [
            "--feed",
            table,
            table_path(data_dir, feed_name),
            str(start_versions[table] or 0),
        ]
    _run_cli(
        spark,
        "all",
        *source_args,
        "--spec",
        table_path(data_dir, "column_spec"),
        "--output",
        reports_dir,
    )

    specs = load_specs(read_table(spark, data_dir, "column_spec"))
    changes_by_table = {
        table: spark.read.parquet(child(reports_dir, table, "changed_only"))
        for table in specs
    }
    return union_with_label(
        {
            table: _count_changes(
                changes_by_table[table], spec, start_versions.get(table)
            )
            for table, spec in specs.items()
        }
    )


def _run_cli(spark: SparkSession, *args: str) -> None:
    if exit_code := cli.main(["--quiet", *args], spark):
        raise RuntimeError(
            f"the command {' '.join(args)!r} ended with status {exit_code}"
        )


def _count_changes(
    changes: DataFrame, spec: TableSpec, start_version: int | None
) -> DataFrame:
    metrics = {
        "changed_cells": count("*"),
        "changed_keys": count_distinct(pack_struct(spec.keys)),
    }
    counts = changes.groupBy("variable").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    variable_rows = [(name, start_version) for name in spec.tracked]
    variables = literal_frame(
        changes.sparkSession, variable_rows, "variable string, start_version long"
    )
    return variables.join(counts, "variable", "left").fillna(0, list(metrics))
