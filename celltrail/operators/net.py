"""Compute the net change between each key's first and last commits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    col,
    count,
    explode,
)

from celltrail.feed import (
    CHANGE_TYPE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
    has_change_type,
)
from celltrail.functions.columns import has_non_null_key, quote_identifiers
from celltrail.operators.pairing import pair_images
from celltrail.operators.pairs import NEW, OLD
from celltrail.operators.skew import TABLE_ROWS, join_lookup_to_table
from celltrail.operators.states import latest_row
from celltrail.scratch import materialize


def endpoints(
    feed: DataFrame, keys: Sequence[str], order_by: str = COMMIT_TIME
) -> DataFrame:
    """Return each key's earliest and latest records, preserving the feed's schema.

    These are the preimages and inserts at its first commit time and the postimages and inserts at
    its last. Ties and duplicates are kept. Deletes can determine either bound but are never returned.

    The join to the bounds uses both key and time, so a skewed key's rows are distributed by commit
    instead of being shuffled to a single task.
    """
    keyed_rows = feed.filter(has_non_null_key(keys))
    bounds = (
        keyed_rows.groupBy(*quote_identifiers(keys))
        .agg(
            F.min(order_by).alias("_first"),
            F.max(order_by).alias("_last"),
            count("*").alias(TABLE_ROWS),
        )
        .withColumn(order_by, explode(array_distinct(array("_first", "_last"))))
    )
    is_first_image = has_change_type(PREIMAGE, INSERT) & (
        col(order_by) == col("_first")
    )
    is_last_image = has_change_type(POSTIMAGE, INSERT) & (col(order_by) == col("_last"))
    boundary_rows = join_lookup_to_table(
        keyed_rows.filter(~has_change_type(DELETE)),
        bounds,
        [*keys, order_by],
        "inner",
        counted_by=keys,
    )
    return boundary_rows.filter(is_first_image | is_last_image).drop("_first", "_last")


def pair_endpoints(
    feed: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pair each key's earliest and latest records, keeping changed pairs. Duplicate rows fan out the result."""
    projected_feed = feed.select(
        *quote_identifiers([*keys, *columns]), CHANGE_TYPE, COMMIT_TIME
    )
    return pair_images(
        materialize(endpoints(projected_feed, keys).drop(COMMIT_TIME)), keys, columns
    )


def get_net_pairs(
    feed: DataFrame, keys: Sequence[str], columns: Sequence[str], *group_by: Column
) -> DataFrame:
    """Return one pair per key and ``group_by`` value, with its ``first_version`` and ``last_version``.

    The old image is an insert or preimage from the key's first version, and the new image is a postimage
    from its last. A side is null if that commit has no such image, and ties resolve to the maximum.
    This uses a single aggregation with no join, and also supports streaming DataFrames.
    """
    # Bitwise NOT reverses the version order, so the same aggregate finds both the first and last rows.
    first = latest_row(
        feed, columns, bitwise_not(VERSION), has_change_type(INSERT, PREIMAGE)
    )
    last = latest_row(feed, columns, col(VERSION), has_change_type(POSTIMAGE))
    return (
        feed.filter(has_non_null_key(keys))
        .groupBy(*group_by, *quote_identifiers(keys))
        .agg(
            first["row"].alias(OLD),
            last["row"].alias(NEW),
            bitwise_not(first["rank"]).alias("first_version"),
            last["rank"].alias("last_version"),
        )
    )
