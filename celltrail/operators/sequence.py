"""Skew-resistant window operations over each key's ordered history.

A window partitioned by key alone would send all rows of a hot key to a single task. Instead, each
history is split into slices of ``span`` positions. One window runs within each slice, and a second
groups only the slices' boundary rows to propagate values from one slice to the next.

Every function expects at most one row per key and position, so a slice holds at most ``span`` rows
and a key's boundary partition holds at most three rows per slice.
"""

import math
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    floor,
    isnull,
    lag,
    last,
    lead,
    least,
    row_number,
    struct,
    when,
)

from celltrail.functions.columns import quote_identifiers
from celltrail.operators.skew import join_lookup, get_shuffle_partitions

# Limits the partitions of both windows to about a million rows, for tables of up to 10^11 versions.
VERSION_SPAN = 2**18
MIN_SLICES = 1024


def estimate_slice_span(df: DataFrame, position: Column) -> int:
    """Estimate a span giving a few slices per shuffle partition, for positions of unknown density (e.g. timestamps)."""
    min_position, max_position = df.agg(F.min(position), F.max(position)).first()
    if min_position is None:
        return 1
    num_slices = max(MIN_SLICES, 4 * get_shuffle_partitions(df))
    return math.ceil((max_position - min_position + 1) / num_slices)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    output_col: str,
    span: int = VERSION_SPAN,
) -> DataFrame:
    """Add ``output_col`` with ``value`` from the key's previous row, or null for its first row."""
    slice_window, boundary_window = _windows(keys, position_col)
    is_slice_start = lag(position_col).over(slice_window).isNull()
    is_slice_end = lead(position_col).over(slice_window).isNull()
    return (
        _with_slice(df, position_col, span)
        .withColumns(
            {
                output_col: lag(value).over(slice_window),
                "_opens": is_slice_start,
                "_edge": is_slice_start | is_slice_end,
            }
        )
        .withColumn(
            output_col,
            when(col("_opens"), lag(value).over(boundary_window)).otherwise(
                col(output_col)
            ),
        )
        .drop("_slice", "_opens", "_edge")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value: Column,
    end_col: str,
    span: int = VERSION_SPAN,
) -> DataFrame:
    """Keep the first row of each run of equal ``value``, adding the next run's start position as ``end_col``.

    The comparison is null-safe. ``end_col`` is null for a key's last run.
    """
    slice_window, boundary_window = _windows(keys, position_col)

    def equals_previous(window: WindowSpec) -> Column:
        has_previous = lag(position_col).over(window).isNotNull()
        return has_previous & equal_null(value, lag(value).over(window))

    # A slice's first run may continue a run from an earlier slice, so its second run is also a boundary row.
    return (
        _with_slice(df, position_col, span)
        .withColumn("_repeats", equals_previous(slice_window))
        .filter(~col("_repeats"))
        .withColumns(
            {
                "_place": row_number().over(slice_window),
                end_col: lead(position_col).over(slice_window),
            }
        )
        .withColumn("_edge", (col("_place") <= 2) | isnull(end_col))
        .withColumn("_repeats", equals_previous(boundary_window))
        .filter((col("_place") > 1) | ~col("_repeats"))
        .withColumn(
            end_col, coalesce(end_col, lead(position_col).over(boundary_window))
        )
        .drop("_slice", "_repeats", "_place", "_edge")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    is_target: Column,
    span: int,
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` within each key and return the rows matching ``is_target``."""
    slice_window, boundary_window = _windows(keys, position_col)

    def last_non_null(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(value_col, ignorenulls=True).over(running_window)

    # Propagate the value from each slice's last row to the next slice's first target row. A final
    # pass fills the remaining target rows in that slice.
    is_first_target = is_target & (count_if(is_target).over(slice_window) == 1)
    is_slice_end = lead(position_col).over(slice_window).isNull()
    return (
        _with_slice(df, position_col, span)
        .withColumns(
            {
                value_col: last_non_null(slice_window),
                "_edge": is_first_target | is_slice_end,
            }
        )
        .filter(is_target | col("_edge"))
        .withColumn(value_col, last_non_null(boundary_window))
        .filter(is_target)
        .withColumn(value_col, last_non_null(slice_window))
        .drop("_slice", "_edge")
    )


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of ``value``."""
    return RunningAggregate(value, F.sum, operator.add)


def running_min(value: Column) -> RunningAggregate:
    """Define a cumulative minimum of ``value``."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column,
    **columns: RunningAggregate
) -> DataFrame:
    """Add ``columns``, each aggregated over the key's rows up to and including the current row.

    ``slice_id`` must be non-decreasing when sorted by ``order``. Aggregates over preceding slices are
    computed from one summary row per slice, so ``df`` is read twice.
    """
    preceding_slices = (
        Window.partitionBy(*quote_identifiers(keys))
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*quote_identifiers(keys), "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def aggregate_preceding_slices(name: str, agg: RunningAggregate) -> Column:
        return (
            agg.aggregate(agg.aggregate(agg.value)).over(preceding_slices).alias(name)
        )

    def merge_partial_aggregates(name: str, agg: RunningAggregate) -> Column:
        preceding_agg = col("_before")[name]
        slice_agg = agg.aggregate(agg.value).over(running_window)
        return coalesce(agg.merge(preceding_agg, slice_agg), preceding_agg, slice_agg)

    sliced = df.withColumn("_slice", slice_id)
    summaries = sliced.groupBy(*quote_identifiers(keys), "_slice").agg(
        struct(
            *[aggregate_preceding_slices(*entry) for entry in columns.items()]
        ).alias("_before")
    )
    running_cols = {
        name: merge_partial_aggregates(name, agg) for name, agg in columns.items()
    }
    return (
        join_lookup(sliced, summaries, [*keys, "_slice"], "inner")
        .withColumns(running_cols)
        .drop("_slice", "_before")
    )


def _with_slice(df: DataFrame, position_col: str, span: int) -> DataFrame:
    return df.withColumn("_slice", floor(col(position_col) / span))


def _windows(keys: Sequence[str], position_col: str) -> tuple[WindowSpec, WindowSpec]:
    """Return the per-slice window and the window that groups a key's boundary rows across slices."""
    slice_window = Window.partitionBy(*quote_identifiers(keys), "_slice").orderBy(
        position_col
    )
    boundary_window = Window.partitionBy(
        *quote_identifiers(keys), when(~col("_edge"), col("_slice"))
    ).orderBy(position_col)
    return slice_window, boundary_window
