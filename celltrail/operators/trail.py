"""Sort and rank a change feed by key to produce a row-level audit trail."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    lit,
    rank,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from celltrail.feed import COMMIT_TIME, VERSION
from celltrail.functions.columns import pack_struct, quote_identifiers
from celltrail.operators.skew import join_lookup, get_shuffle_partitions, sort_rows
from celltrail.scratch import materialize

SAMPLES_PER_PARTITION = 50

_SEGMENT_COLUMNS = ["_stretch", "_edge_key", "_edge_time"]


def sort_audit_trail(
    feed: DataFrame, keys: Sequence[str], newest_first: bool = False
) -> DataFrame:
    """Sort the feed by key, then by version, or by descending commit time if ``newest_first`` is set."""
    return sort_rows(
        feed, *quote_identifiers(keys), desc(COMMIT_TIME) if newest_first else VERSION
    )


def rank_audit_trail(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the audit trail with each row's global rank in both orders, ``oldest_first`` and ``newest_first``.

    Tied rows share a rank, and null keys sort first. Rows are range-partitioned in a single shuffle. The
    global rank is the rank within a range bucket plus an offset derived from a few counts per bucket.
    The size of the offset table is therefore bounded by the partition count, so it is broadcast.
    """
    key_columns = quote_identifiers(keys)
    num_partitions = get_shuffle_partitions(feed)
    sort_key = struct(
        pack_struct(keys).alias("key"), unix_micros(COMMIT_TIME).alias("time"), VERSION
    )
    bucketed = _with_range_buckets(
        feed, sort_key, _sample_bounds(feed, sort_key, num_partitions), num_partitions
    )
    offsets = broadcast(
        materialize(
            _compute_segment_offsets(bucketed.groupBy(*_SEGMENT_COLUMNS).count())
        )
    )

    window = Window.partitionBy("_partition", "_stretch")
    return (
        join_lookup(bucketed, offsets, _SEGMENT_COLUMNS, "inner")
        .repartitionById(num_partitions, "_partition")
        .withColumn(
            "newest_first",
            col("_newer")
            + rank().over(window.orderBy(*key_columns, desc(COMMIT_TIME))),
        )
        .withColumn(
            "oldest_first",
            col("_older") + rank().over(window.orderBy(*key_columns, VERSION)),
        )
        .sortWithinPartitions("_partition", "_stretch", *key_columns, VERSION)
        .select(*quote_identifiers(feed.columns), "oldest_first", "newest_first")
    )


def _sample_bounds(feed: DataFrame, sort_key: Column, num_partitions: int) -> Column:
    """Sample range bounds that split the feed roughly evenly, returned as a sorted constant array.

    The bounds affect only partitioning, not the resulting ranks.
    """
    sort_keys = feed.select(sort_key.alias("place"))
    fraction = min(1.0, SAMPLES_PER_PARTITION * num_partitions / max(feed.count(), 1))
    sample = sort_keys.sample(fraction, seed=0).agg(
        sort_array(collect_list("place")).alias("sample")
    )
    indices = sequence(lit(1).cast("long"), lit(num_partitions))
    bounds = transform(
        indices,
        lambda i: get("sample", (i * size("sample") / num_partitions).cast("int")),
    )
    (bounds_json,) = sample.select(to_json(array_compact(bounds))).first()
    return sort_array(
        from_json(lit(bounds_json), ArrayType(sort_keys.schema[0].dataType))
    )


def _with_range_buckets(
    feed: DataFrame, sort_key: Column, bounds: Column, num_partitions: int
) -> DataFrame:
    """Add each row's ``_partition`` and bucket ID (``_stretch``), plus its key and time if they may span buckets.

    A bucket holds the rows strictly between two bounds, or the rows equal to one. Rows equal to a bound are
    all tied, so they can be distributed across one partition per occurrence of that bound.
    """
    left_index = col("_below")
    right_index = col("_up_to")
    lower = get(bounds, left_index - 1)
    upper = get(bounds, left_index)

    def get_boundary_prefix(*fields: str) -> Column:
        prefix, *bound_prefixes = (
            struct(*[key[name].alias(name) for name in fields])
            for key in (sort_key, lower, upper)
        )
        return when(
            (prefix == bound_prefixes[0]) | (prefix == bound_prefixes[1]), prefix
        )

    # Two binary searches count the bounds < and <= the sort key. They are unrolled to stay within Spark codegen.
    comparators = {"_below": operator.lt, "_up_to": operator.le}
    df = feed.withColumns(dict.fromkeys(comparators, lit(0)))
    for step in (2**bit for bit in reversed(range(num_partitions.bit_length()))):
        for name, compare in comparators.items():
            bound = get(bounds, col(name) + step - 1)
            df = df.withColumn(
                name, col(name) + when(compare(bound, sort_key), step).otherwise(0)
            )
    partition_id = left_index + spark_partition_id() % greatest(
        right_index - left_index, lit(1)
    )
    boundary_columns = {
        "_edge_key": get_boundary_prefix("key"),
        "_edge_time": get_boundary_prefix("key", "time"),
    }
    return df.withColumns(
        {"_stretch": left_index + right_index, **boundary_columns}
    ).withColumn("_partition", partition_id)


def _compute_segment_offsets(segment_counts: DataFrame) -> DataFrame:
    """Count the rows in other buckets that precede each bucket segment.

    ``_older`` is the offset in oldest-first order and ``_newer`` the offset in newest-first order.
    """

    def count_rows(partition_key: Column, start: int, end: int) -> Column:
        window = (
            Window.partitionBy(partition_key)
            .orderBy("_stretch")
            .rangeBetween(start, end)
        )
        return coalesce(
            when(partition_key.isNotNull(), F.sum("count").over(window)), lit(0)
        )

    preceding = (Window.unboundedPreceding, -1)
    following = (1, Window.unboundedFollowing)
    key = col("_edge_key")
    time = col("_edge_time")
    asc_offset = count_rows(col("_stretch") >= 0, *preceding)
    desc_offset = (
        asc_offset
        - count_rows(key, *preceding)
        + count_rows(key, *following)
        - count_rows(time, *following)
    )
    return segment_counts.select(
        *_SEGMENT_COLUMNS, asc_offset.alias("_older"), desc_offset.alias("_newer")
    )
