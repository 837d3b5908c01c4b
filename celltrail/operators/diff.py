"""Build change reports from a change feed or from two snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from celltrail.feed import COMMIT_TIME, VERSION
from celltrail.functions.cells import (
    CellFunction,
    arrow,
    changed,
    cleared,
    differs,
    filled,
)
from celltrail.functions.columns import any_of, quote_identifiers
from celltrail.functions.times import utc_month
from celltrail.operators.layouts import changed_cells, to_wide
from celltrail.operators.net import get_net_pairs
from celltrail.operators.pairing import pair_images, pair_snapshots
from celltrail.operators.pairs import (
    NEW,
    OLD,
    get_cells,
    explode_cells,
    to_images,
    row_as_cell,
)
from celltrail.operators.shuffles import compute_in_bounded_tasks
from celltrail.operators.states import pair_versions
from celltrail.operators.updates import get_unambiguous_updates
from celltrail.spec import SpecError, TableSpec


def diff_feed(
    feed: DataFrame, spec: TableSpec, shown: CellFunction = changed
) -> DataFrame:
    """Build a wide report from a feed by pairing every old image of a key with every new image.

    Intended for version ranges in which each key changes about once. Over many commits the pairs fan out
    and may be in reverse chronological order; use ``diff_net`` instead. Changes to or from null are only
    included with ``shown=differs``.
    """
    return to_wide(pair_images(feed, spec.keys, spec.tracked, shown), spec, shown)


def diff_snapshots(
    old: DataFrame, new: DataFrame, spec: TableSpec, shown: CellFunction = changed
) -> DataFrame:
    """Build a wide report comparing two table snapshots. Keys present in only one snapshot are excluded."""
    return to_wide(
        pair_snapshots(old, new, spec.keys, spec.tracked, shown), spec, shown
    )


def diff_net(
    feed: DataFrame, spec: TableSpec, shown: CellFunction = changed
) -> DataFrame:
    """Build a wide report with at most one row per key, comparing its first old image to its last new image."""
    return to_wide(
        _filter_complete_pairs(get_net_pairs(feed, spec.keys, spec.tracked)),
        spec,
        shown,
    )


def net_cells(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the net changes in the changed-only layout."""
    return changed_cells(
        get_net_pairs(feed, spec.keys, spec.tracked).select(
            *quote_identifiers(spec.keys), OLD, NEW
        )
    )


def net_cells_by_month(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute ``net_cells`` separately for each UTC ``month`` in a single pass over the feed."""
    pairs = get_net_pairs(
        feed, spec.keys, spec.tracked, utc_month(COMMIT_TIME).alias("month")
    )
    return changed_cells(pairs.select("month", *quote_identifiers(spec.keys), OLD, NEW))


def diff_versions(
    feed: DataFrame, spec: TableSpec, old: int, new: int | None = None
) -> DataFrame:
    """Return the cells that differ between two versions (null-safe), for keys present in both.

    ``kind`` is ``set`` if the old value is null, ``cleared`` if the new value is null, and ``changed`` otherwise.
    """
    cells = explode_cells(
        _filter_complete_pairs(pair_versions(feed, spec.keys, old, new)),
        spec.tracked,
        differs,
        value=arrow,
        kind=lambda cell: when(filled(cell), "set")
        .when(cleared(cell), "cleared")
        .otherwise("changed"),
    )
    return compute_in_bounded_tasks(cells, feed)


def diff_rows(
    feed: DataFrame, spec: TableSpec, old: int, new: int | None = None
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``updated`` between two versions, with typed old and new values."""
    pairs = pair_versions(feed, spec.keys, old, new)
    row = row_as_cell(pairs)
    cells = get_cells(pairs, spec.tracked)
    kind = (
        when(filled(row), "added")
        .when(cleared(row), "removed")
        .when(any_of(changed(cell) for cell in cells), "updated")
    )
    values = [
        value
        for cell in cells
        for value in (
            cell.old.alias(f"old_{cell.name}"),
            cell.new.alias(f"new_{cell.name}"),
        )
    ]
    report = pairs.filter(kind.isNotNull()).select(
        *quote_identifiers(spec.keys), kind.alias("kind"), *values
    )
    return compute_in_bounded_tasks(report, feed)


def diff_ignored(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ignored-column changes in unambiguous updates, to audit what the spec excludes from reports.

    ``row_reported`` indicates whether the same update also changed a tracked column.
    """
    if not spec.ignored:
        raise SpecError(spec.table, "no ignored column")
    updates = get_unambiguous_updates(feed, spec.keys)
    is_reported = any_of(map(changed, get_cells(updates, spec.tracked))).eqNullSafe(
        True
    )
    cells = explode_cells(
        updates,
        spec.ignored,
        changed,
        value=arrow,
        row_reported=lambda cell: is_reported,
    )
    return cells.drop(COMMIT_TIME).withColumnRenamed(VERSION, "version")


def compute_rollback_changes(
    feed: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Return the minimal set of inserts, updates and deletes that rolls the current table back to ``version``."""
    pairs = pair_versions(feed, keys, None, version)
    return compute_in_bounded_tasks(
        to_images(pairs.filter(differs(row_as_cell(pairs)))), feed
    )


def _filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(isnotnull(OLD) & isnotnull(NEW))
