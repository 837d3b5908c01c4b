"""Compact a change feed, or build one from a write log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from celltrail.feed import (
    COMMIT_TIME,
    FEED_COLUMNS,
    INSERT,
    VERSION,
    Commit,
    to_feed_rows,
)
from celltrail.functions.columns import (
    column,
    struct_field_paths,
    has_non_null_key,
    quote_identifiers,
)
from celltrail.operators.pairs import NEW, OLD, to_images
from celltrail.operators.sequence import estimate_slice_span, with_previous
from celltrail.operators.shuffles import compute_in_bounded_tasks
from celltrail.operators.states import max_row, snapshot


def compact(feed: DataFrame, keys: Sequence[str], base: Commit) -> DataFrame:
    """Replace the history up to ``base`` with a snapshot at that version, recorded as inserts.

    Later rows are retained and deduplicated. Every version from ``base`` onwards can still be reconstructed.
    """
    later_rows = feed.filter(col(VERSION) > base.version)
    return to_feed_rows(snapshot(feed, keys, base.version), INSERT, base).unionByName(
        compute_in_bounded_tasks(later_rows.distinct(), later_rows)
    )


def feed_from_log(
    write_log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    serial: str,
    time: str,
) -> DataFrame:
    """Convert a log of new row values into a change feed with preimages and postimages.

    Ordered by ``serial``, each key's first write is an insert and subsequent writes are updates. A write's
    version is its serial plus one, since version 0 is table creation. Writes with the same key and serial
    are deduplicated by keeping the maximum of ``(time, *columns)``. Rows with null keys are dropped.
    """
    latest_write = max_row(write_log, [time, *columns])
    writes = (
        write_log.filter(has_non_null_key(keys))
        .groupBy(
            *quote_identifiers(keys), (column(serial).cast("long") + 1).alias(VERSION)
        )
        .agg(latest_write.alias("_write"))
        .select(
            *quote_identifiers(keys),
            VERSION,
            column("_write", time).alias(COMMIT_TIME),
            struct(*struct_field_paths("_write", columns)).alias(NEW),
        )
    )
    pairs = with_previous(
        writes,
        keys,
        VERSION,
        col(NEW),
        OLD,
        estimate_slice_span(write_log, column(serial)),
    )
    return to_images(pairs).select(*quote_identifiers([*keys, *columns]), *FEED_COLUMNS)
