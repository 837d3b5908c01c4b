"""Sessionize each key's commits. A session ends when inactivity exceeds a given gap.

A session has a ``first_time``, ``last_time``, ``first_version``, ``last_version`` and a ``commits``
count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    row_number,
    unix_micros,
)

from celltrail.feed import COMMIT_TIME, VERSION
from celltrail.functions.columns import quote_identifiers

SESSION_ORDER = ("first_time", "first_version")

_MICROSECOND = timedelta(microseconds=1)


def build_partial_sessions(
    commits: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Aggregate distinct commits into one partial session per key and time bucket of length ``gap``.

    Commits in the same bucket are never more than ``gap`` apart. Even a hot key produces at most one
    row per bucket.
    """
    commit_micros = unix_micros(COMMIT_TIME)
    bucket_start = commit_micros - pmod(commit_micros, lit(gap // _MICROSECOND))
    return (
        commits.groupBy(*quote_identifiers(keys), bucket_start.alias("_period"))
        .agg(
            F.min(COMMIT_TIME).alias("first_time"),
            F.max(COMMIT_TIME).alias("last_time"),
            F.min(VERSION).alias("first_version"),
            F.max(VERSION).alias("last_version"),
            count("*").alias("commits"),
        )
        .drop("_period")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most ``gap`` apart."""
    key_window = Window.partitionBy(*quote_identifiers(keys)).orderBy(*SESSION_ORDER)
    max_previous_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_time") - unix_micros(max_previous_end)
    # Most sessions have one input row, so a window's sort uses less memory than a groupBy's two hash tables.
    session_window = Window.partitionBy(*quote_identifiers(keys), "_session")
    return (
        sessions.withColumn(
            "_opens",
            (row_number().over(key_window) == 1) | (idle_micros > gap // _MICROSECOND),
        )
        .withColumn("_session", count_if("_opens").over(key_window))
        .select(
            *quote_identifiers(keys),
            F.min("first_time").over(session_window).alias("first_time"),
            F.max("last_time").over(session_window).alias("last_time"),
            F.min("first_version").over(session_window).alias("first_version"),
            F.max("last_version").over(session_window).alias("last_version"),
            F.sum("commits").over(session_window).alias("commits"),
            "_opens",
        )
        .filter(col("_opens"))
        .drop("_opens")
    )
