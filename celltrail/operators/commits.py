"""Commit-level summaries of a change feed and its commit log.

A commit log has one row per commit: ``table_name``, ``version``, ``committed_at``, ``operation``,
``user_name``, and ``is_faulty``, which is null until the commit has been reviewed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from celltrail.feed import (
    CHANGE_TYPE,
    CHANGE_TYPES,
    COMMIT_TIME,
    POSTIMAGE,
    VERSION,
    change_counts,
)
from celltrail.functions.times import utc_day
from celltrail.operators.frames import union_with_label


def filter_commit_log(commit_log: DataFrame, table_name: str) -> DataFrame:
    """Filter the commit log to a single table."""
    return commit_log.filter(col("table_name") == table_name)


def with_author(
    df: DataFrame, commit_log: DataFrame, version_col: str = VERSION
) -> DataFrame:
    """Add ``user_name`` by joining a single table's commit log on ``version_col``. Unmatched rows get null."""
    authors = commit_log.select(col("version").alias("_logged"), "user_name")
    return df.join(authors, col(version_col) == col("_logged"), "left").drop("_logged")


def commit_history(feeds: Mapping[str, DataFrame], commit_log: DataFrame) -> DataFrame:
    """Return each commit's time, author and change counts, and whether it is ``found_in`` the feed, log or both.

    A log-only commit either changed no rows or is missing its feed rows. A feed-only commit was never logged.
    """
    changes = union_with_label(
        {
            table: feed.select(CHANGE_TYPE, VERSION, COMMIT_TIME)
            for table, feed in feeds.items()
        }
    )
    commit_stats = changes.groupBy("table_name", col(VERSION).alias("version")).agg(
        F.min(COMMIT_TIME).alias(COMMIT_TIME), *change_counts()
    )
    found_in = (
        when(isnull("committed_at"), "feed")
        .when(isnull(COMMIT_TIME), "log")
        .otherwise("both")
    )
    return commit_stats.join(commit_log, ["table_name", "version"], "full").select(
        "table_name",
        "version",
        found_in.alias("found_in"),
        coalesce("committed_at", COMMIT_TIME).alias("commit_time"),
        "operation",
        "user_name",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("inserts", "updates", "deletes")
        ],
    )


def feed_history(feed: DataFrame) -> DataFrame:
    """Return one row per feed ``version``, with its ``commit_time`` and row counts by change type."""
    counts = [
        count_if(col(CHANGE_TYPE) == change_type).alias(change_type)
        for change_type in CHANGE_TYPES
    ]
    return feed.groupBy(col(VERSION).alias("version")).agg(
        F.min(COMMIT_TIME).alias("commit_time"), *counts
    )


def largest_update_per_day(feed: DataFrame) -> list[int]:
    """Return the version with the most postimages for each UTC day that has updates."""
    update_commits = feed_history(feed).filter(col(POSTIMAGE) > 0)
    daily_largest = update_commits.groupBy(utc_day("commit_time")).agg(
        F.max(struct(POSTIMAGE, "version"))["version"]
    )
    return sorted(version for _, version in daily_largest.collect())


def feed_extent(feed: DataFrame) -> DataFrame:
    """Return one row with the first version, latest version and latest commit time, all null for an empty feed."""
    return feed.agg(
        F.min(VERSION).alias("first_version"),
        F.max(VERSION).alias("latest_version"),
        F.max(COMMIT_TIME).alias("latest_commit_time"),
    )


def latest_version(feed: DataFrame) -> int | None:
    """Return the feed's highest version, or ``None`` if the feed is empty."""
    return feed.agg(F.max(VERSION)).first()[0]
