"""Helpers for building small change feeds and comparing results regardless of row order."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from celltrail.feed import DELETE, INSERT, POSTIMAGE, PREIMAGE
from celltrail.operators.frames import literal_frame

FEED_SCHEMA = "_change_type string, _commit_version long, _commit_timestamp timestamp"


def commit_time_of(version: int) -> datetime:
    """Return the commit timestamp, ``version`` hours after the start of 2024 (UTC)."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=version)


def insert(version: int, row: Sequence) -> list[tuple]:
    return [(*row, INSERT, version, commit_time_of(version))]


def delete(version: int, row: Sequence) -> list[tuple]:
    return [(*row, DELETE, version, commit_time_of(version))]


def update(
    version: int,
    old_row: Sequence,
    new_row: Sequence,
    commit_time: datetime | None = None,
) -> list[tuple]:
    commit_time = commit_time or commit_time_of(version)
    return [
        (*old_row, PREIMAGE, version, commit_time),
        (*new_row, POSTIMAGE, version, commit_time),
    ]


def make_feed(spark: SparkSession, schema: str, *changes: Iterable[tuple]) -> DataFrame:
    return literal_frame(
        spark, [row for rows in changes for row in rows], f"{schema}, {FEED_SCHEMA}"
    )


def bag(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, treating NaNs as equal and rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    actual, expected = bag(actual), bag(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:5]}; {len(missing)} missing: {missing[:5]}"
        )


def open_tables(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )
