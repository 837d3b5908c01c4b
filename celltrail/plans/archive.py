"""Jobs that build derived tables from a feed's full history. Rerunning a job overwrites its output."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from celltrail.feed import COMMIT_TIME, Commit
from celltrail.functions.columns import any_of
from celltrail.operators.diff import net_cells_by_month
from celltrail.operators.feeds import compact
from celltrail.operators.history import build_audit_log, row_history
from celltrail.operators.pairs import NEW, OLD
from celltrail.operators.shuffles import get_shuffle_settings
from celltrail.operators.states import project_state
from celltrail.operators.updates import (
    match_images,
    filter_unambiguous_pairs,
    find_unmatched_images,
)
from celltrail.parallel import run_in_parallel
from celltrail.scratch import materialize
from celltrail.session import temporary_settings
from celltrail.sources.versioned import VersionedFolder
from celltrail.spec import TableSpec


class AuditLog(NamedTuple):
    """Stored audit log: the ``cells`` changed by updates, and the unmatched update images in ``set_aside``."""

    cells: DataFrame
    set_aside: DataFrame


def write_audit_log(
    feed: DataFrame, spec: TableSpec, commit_log: DataFrame, path: str
) -> AuditLog:
    """Write every cell change with its author, and quarantine images with a null key or no unique match."""
    tracked_states = {side: project_state(side, spec.tracked) for side in (OLD, NEW)}
    pairs = materialize(match_images(feed, spec.keys).withColumns(tracked_states))
    draft = VersionedFolder(feed.sparkSession, path).draft()
    outputs = run_in_parallel(
        feed.sparkSession,
        lambda: draft.replace(
            "cells",
            build_audit_log(
                filter_unambiguous_pairs(pairs), spec.keys, spec.tracked, commit_log
            ),
        ),
        lambda: draft.replace(
            "set_aside", find_unmatched_images(feed, spec.keys, pairs)
        ),
    )
    draft.publish()
    return AuditLog(*outputs)


def write_row_history(feed: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Write each row's tracked values with the version range in which they were valid."""
    return _publish(row_history(feed, spec.keys, spec.tracked), "history", path)


def write_compacted_feed(
    feed: DataFrame, keys: Sequence[str], base: Commit, path: str
) -> DataFrame:
    """Write the feed with its history up to ``base`` compacted into a snapshot. The source is not modified."""
    settings = get_shuffle_settings(feed)
    # Configuring enough shuffle partitions up front allows a direct write without a checkpoint.
    with temporary_settings(feed.sparkSession, settings) if settings else nullcontext():
        return _publish(compact(feed, keys, base), "feed", path)


def write_monthly_reports(
    feed: DataFrame, spec: TableSpec, path: str, months: Collection[date] | None = None
) -> DataFrame:
    """Write net changes for every UTC month, or recompute only ``months``, and return the full stored report."""
    if months is not None:
        months = {month.replace(day=1) for month in months}
        feed = feed.filter(any_of(map(_committed_in, months)))
    folder = VersionedFolder(feed.sparkSession, path)
    draft = folder.draft()
    draft.replace_parts("report", net_cells_by_month(feed, spec), "month", months)
    draft.publish()
    return folder.read("report")


def _committed_in(month: date) -> Column:
    month_start = datetime(month.year, month.month, 1, tzinfo=UTC)
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    return (col(COMMIT_TIME) >= month_start) & (col(COMMIT_TIME) < next_month_start)


def _publish(df: DataFrame, name: str, path: str) -> DataFrame:
    draft = VersionedFolder(df.sparkSession, path).draft()
    stored = draft.replace(name, df)
    draft.publish()
    return stored
