"""Utilities for authoring column specs: summarize a spec, and validate and evaluate drafts."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from celltrail.feed import table_columns
from celltrail.operators.frames import literal_frame, union_all
from celltrail.operators.sizing import CHANGED_PAIRS, count_changed_updates
from celltrail.operators.skew import join_lookup
from celltrail.parallel import map_in_parallel
from celltrail.spec import TableSpec, read_spec_rows


def spec_role() -> Column:
    """Return a column's role in the spec: ``ignored``, ``key`` or ``tracked``, or null if it has no spec row."""
    return (
        when(col("is_ignore"), "ignored")
        .when(col("is_key"), "key")
        .when(~col("is_key"), "tracked")
    )


def summarize_spec(column_spec: DataFrame) -> DataFrame:
    """Return one row per table, with its key, tracked and ignored columns as ordered, comma-separated lists."""

    def list_columns(role: str) -> Column:
        entries = collect_list(
            when(spec_role() == role, struct("column_pos", "column_name"))
        )
        return array_join(sort_array(entries)["column_name"], ",").alias(
            f"{role}_columns"
        )

    return column_spec.groupBy("table_name").agg(
        *map(list_columns, ("key", "tracked", "ignored"))
    )


def with_spec_role(columns: DataFrame, column_spec: DataFrame) -> DataFrame:
    """Add the ``spec_role`` for each ``table_name`` and ``column_name``, defaulting to ``unlisted``."""
    join_keys = {"_table": lower("table_name"), "_column": lower("column_name")}
    roles = (
        column_spec.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.min(spec_role()).alias("spec_role"))
    )
    return (
        columns.withColumns(join_keys)
        .join(roles, list(join_keys), "left")
        .fillna({"spec_role": "unlisted"})
        .drop(*join_keys)
    )


def validate_drafts(drafts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per draft, table and validation ``problem``, or a single ``ok`` row if there are none.

    ``drafts`` is a spec table with a ``draft_id`` column. Names are compared case-insensitively.
    """
    known_columns = literal_frame(
        drafts.sparkSession,
        [
            (table.lower(), name.lower(), True)
            for table, df in tables.items()
            for name in table_columns(df)
        ],
        "table_name string, column_name string, _known boolean",
    )
    is_key = col("is_key")
    is_ignore = col("is_ignore")
    has_name = isnotnull("column_name")
    problem_conditions = {
        "null_field": count_if(~has_name | is_key.isNull() | is_ignore.isNull()) > 0,
        "unknown_column": count_if(has_name & isnull("_known")) > 0,
        "repeated_column": count("column_name") > count_distinct("column_name"),
        "ignored_key": count_if(is_key & is_ignore) > 0,
        "no_key": count_if(is_key) == 0,
        "no_tracked": count_if(~is_key & ~is_ignore) == 0,
    }
    violations = array_compact(
        array(
            *[
                when(condition, problem)
                for problem, condition in problem_conditions.items()
            ]
        )
    )
    is_known_table = coalesce(
        col("table_name").isin([table.lower() for table in tables]), lit(False)
    )
    problems = (
        when(~is_known_table, lit(["unknown_table"]))
        .when(size(violations) == 0, lit(["ok"]))
        .otherwise(violations)
    )
    return (
        _lowercase_names(drafts)
        .join(known_columns, ["table_name", "column_name"], "left")
        .groupBy("draft_id", "table_name")
        .agg(problems.alias("_problems"))
        .select("draft_id", "table_name", explode("_problems").alias("problem"))
    )


def get_valid_draft_specs(
    drafts: DataFrame, tables: Mapping[str, DataFrame]
) -> list[tuple[int, TableSpec]]:
    """Return ``(draft_id, spec)`` for each draft table spec that passes validation."""
    valid_drafts = validate_drafts(drafts, tables).filter(col("problem") == "ok")
    rows_by_spec = defaultdict(list)
    for row in read_spec_rows(
        join_lookup(
            _lowercase_names(drafts), valid_drafts, ["draft_id", "table_name"], "semi"
        )
    ):
        rows_by_spec[row.draft_id, row.table_name].append(row)
    return [
        (draft_id, TableSpec.from_rows(table, rows))
        for (draft_id, table), rows in sorted(rows_by_spec.items())
    ]


def evaluate_drafts(drafts: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``changed_pairs`` of same-commit update images for each valid draft and tracked column.

    Drafts that use the same key columns for a table share one pass over its feed.
    """
    spark = drafts.sparkSession
    feeds = {table.lower(): feed for table, feed in feeds.items()}
    tracked_by_table_key = defaultdict(list)
    for draft_id, spec in get_valid_draft_specs(drafts, feeds):
        tracked_by_table_key[spec.table, tuple(sorted(spec.keys))] += [
            (draft_id, spec.table, name) for name in spec.tracked
        ]

    schema = "draft_id long, table_name string, variable string"
    if not tracked_by_table_key:
        return literal_frame(spark, [], f"{schema}, {CHANGED_PAIRS} long")

    def evaluate_table_key(table_key: tuple[str, tuple[str, ...]]) -> DataFrame:
        (table, keys), rows = table_key, tracked_by_table_key[table_key]
        counts = count_changed_updates(
            feeds[table], keys, sorted({name for _, _, name in rows})
        )
        pair_count = coalesce(col(CHANGED_PAIRS).cast("long"), lit(0))
        return join_lookup(
            literal_frame(spark, rows, schema), counts, ["variable"]
        ).withColumn(CHANGED_PAIRS, pair_count)

    return union_all(map_in_parallel(spark, evaluate_table_key, tracked_by_table_key))


def _lowercase_names(drafts: DataFrame) -> DataFrame:
    return drafts.withColumns(
        {"table_name": lower("table_name"), "column_name": lower("column_name")}
    )
