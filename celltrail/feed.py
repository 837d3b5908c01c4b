"""Change feed schema and helpers.

A feed is any DataFrame with a table's data columns followed by a change type, a commit version and
a commit timestamp. Each row is a row image: an insert, a delete, or an update preimage or postimage.
Each version has one commit timestamp, and timestamps are non-decreasing by version. Nothing else is
assumed: rows may be out of order, duplicated or missing, and keys may be null or non-unique.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from celltrail.functions.times import to_instant

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
COMMIT_TIME = "_commit_timestamp"
FEED_COLUMNS = (CHANGE_TYPE, VERSION, COMMIT_TIME)

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
CHANGE_TYPES = (INSERT, DELETE, PREIMAGE, POSTIMAGE)


@dataclass(frozen=True)
class Commit:
    """A table version and its commit timestamp. Strings and naive datetimes are interpreted as UTC."""

    version: int
    time: str | datetime


def has_change_type(*change_types: str) -> Column:
    """Return true for rows with one of the given change types."""
    return col(CHANGE_TYPE).isin(*change_types)


def is_insert_or_postimage() -> Column:
    """Return true for inserts and update postimages, the row images present after their commit."""
    return has_change_type(INSERT, POSTIMAGE)


def table_columns(feed_df: DataFrame) -> list[str]:
    """Return the data column names, excluding the three feed metadata columns."""
    return [name for name in feed_df.columns if name not in FEED_COLUMNS]


def value_columns(feed_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the non-key data column names."""
    lowercase_keys = {key.lower() for key in keys}
    return [
        name for name in table_columns(feed_df) if name.lower() not in lowercase_keys
    ]


def add_commit_metadata(images_df: DataFrame, commit: Commit) -> DataFrame:
    """Add the commit version and timestamp to row images that already have a change type."""
    return images_df.withColumns(
        {
            VERSION: lit(commit.version).cast("long"),
            COMMIT_TIME: lit(to_instant(commit.time)),
        }
    )


def to_feed_rows(df: DataFrame, change_type: str, commit: Commit) -> DataFrame:
    """Convert table rows to feed rows with the given change type and commit."""
    return add_commit_metadata(df.withColumn(CHANGE_TYPE, lit(change_type)), commit)


def change_counts() -> list[Column]:
    """Return aggregates that count ``inserts``, ``updates`` and ``deletes``. Each update counts once."""
    return [
        count_if(has_change_type(INSERT)).alias("inserts"),
        count_if(has_change_type(POSTIMAGE)).alias("updates"),
        count_if(has_change_type(DELETE)).alias("deletes"),
    ]
