"""Compute the exact number of changed cells in a report without generating its row pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from celltrail.feed import (
    CHANGE_TYPE,
    FEED_COLUMNS,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
    has_change_type,
)
from celltrail.functions.cells import changed
from celltrail.functions.columns import has_non_null_key, pack_struct, quote_identifiers
from celltrail.operators.pairs import NEW, explode_cells, mask_other_fields
from celltrail.operators.skew import join_lookup_to_table
from celltrail.operators.updates import (
    PROBLEM,
    SEVERAL_IMAGES,
    match_images,
    filter_unambiguous_pairs,
)
from celltrail.scratch import materialize

CHANGED_PAIRS = "changed_pairs"


def count_changed_pairs(
    feed: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count, per ``variable``, the differing pairs of old and new images with the same key, across all versions.

    Equal pairs are counted per value and subtracted from a key's ``m * n`` pairs of non-null values, so
    the cost stays linear even for a key with millions of images. All-null columns are omitted from the
    result. Counts are decimals because the square of a key's row count can overflow 64 bits.
    """
    images = feed.filter(
        has_non_null_key(keys) & has_change_type(INSERT, PREIMAGE, POSTIMAGE)
    )
    cell_values = explode_cells(
        images.select(
            *quote_identifiers(keys), CHANGE_TYPE, pack_struct(columns).alias(NEW)
        ),
        columns,
        lambda cell: cell.new.isNotNull(),
        _value=lambda cell: mask_other_fields(NEW, cell.name, columns),
    )
    old_count = col("_olds")
    new_count = col("_news")
    return _sum_per_variable(
        cell_values.groupBy(*quote_identifiers(keys), "variable", "_value")
        .agg(
            count_if(~has_change_type(POSTIMAGE)).alias("_olds"),
            count_if(has_change_type(POSTIMAGE)).alias("_news"),
        )
        .groupBy(*quote_identifiers(keys), "variable")
        .agg(
            (
                _multiply_as_decimal(F.sum(old_count), F.sum(new_count))
                - F.sum(_multiply_as_decimal(old_count, new_count))
            ).alias(CHANGED_PAIRS)
        )
    )


def count_changed_updates(
    feed: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count, per ``variable``, the differing preimage/postimage pairs with the same key and commit.

    Each side almost always has one distinct image, so one comparison covers all its duplicates. Only
    ambiguous updates are counted per value. Columns with no differing pairs may be omitted.
    """
    images = feed.filter(has_change_type(PREIMAGE, POSTIMAGE)).select(
        *quote_identifiers([*keys, *columns]), *FEED_COLUMNS
    )
    pair_count = _multiply_as_decimal(
        count_if(has_change_type(PREIMAGE)), count_if(has_change_type(POSTIMAGE))
    )
    matched = match_images(images, keys, **{CHANGED_PAIRS: pair_count}).filter(
        col(CHANGED_PAIRS) > 0
    )
    unambiguous_cells = explode_cells(
        filter_unambiguous_pairs(matched), columns, changed
    ).select("variable", CHANGED_PAIRS)
    ambiguous_keys = matched.filter(col(PROBLEM) == SEVERAL_IMAGES).select(
        *quote_identifiers(keys), VERSION
    )
    # Materialize both results together so they share one shuffle of the feed.
    combined = materialize(
        _sum_per_variable(unambiguous_cells).unionByName(
            ambiguous_keys, allowMissingColumns=True
        )
    )
    is_unambiguous = isnotnull("variable")
    ambiguous_images = join_lookup_to_table(
        images, combined.filter(~is_unambiguous), [*keys, VERSION], "semi"
    )
    unambiguous_counts = combined.filter(is_unambiguous).select(
        "variable", CHANGED_PAIRS
    )
    return _sum_per_variable(
        unambiguous_counts.unionByName(
            count_changed_pairs(ambiguous_images, [*keys, VERSION], columns)
        )
    )


def _multiply_as_decimal(left: Column, right: Column) -> Column:
    return left.cast("decimal(15,0)") * right.cast("decimal(15,0)")


def _sum_per_variable(counts: DataFrame) -> DataFrame:
    return counts.groupBy("variable").agg(F.sum(CHANGED_PAIRS).alias(CHANGED_PAIRS))
