"""Match update preimages and postimages by key and commit version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import every, isnotnull, isnull, lit, max_by, when

from celltrail.feed import (
    COMMIT_TIME,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
    has_change_type,
    value_columns,
)
from celltrail.functions.cells import to_comparable, is_orderable
from celltrail.functions.columns import has_non_null_key, pack_struct, quote_identifiers
from celltrail.operators.pairs import NEW, OLD
from celltrail.operators.skew import join_lookup_to_table

PROBLEM = "_problem"
NULL_KEY = "null_key"
NO_PARTNER = "no_partner"
SEVERAL_IMAGES = "several_images"


def match_images(feed: DataFrame, keys: Sequence[str], **extra: Column) -> DataFrame:
    """Pair update images by key and version, adding a ``PROBLEM`` column and any ``extra`` aggregates.

    The problem is ``no_partner`` if the preimage or postimage is missing, and ``several_images`` if
    either side has conflicting images. Exact duplicates are ignored: a side is unambiguous if its
    minimum and maximum images are equal, which can be checked in a single aggregation.
    """
    columns = value_columns(feed, keys)
    row = pack_struct(columns)
    row_type = feed.select(*quote_identifiers(columns)).schema

    def aggregate_images(change_type: str) -> tuple[Column, Column]:
        sort_key = when(has_change_type(change_type), to_comparable(row, row_type))
        image = F.max(sort_key) if is_orderable(row_type) else max_by(row, sort_key)
        return image, F.min(sort_key) != F.max(sort_key)

    (old, old_ambiguous), (new, new_ambiguous) = aggregate_images(
        PREIMAGE
    ), aggregate_images(POSTIMAGE)
    problem = when(old.isNull() | new.isNull(), NO_PARTNER).when(
        old_ambiguous | new_ambiguous, SEVERAL_IMAGES
    )
    aggregates = {
        COMMIT_TIME: F.max(COMMIT_TIME),
        OLD: old,
        NEW: new,
        PROBLEM: problem,
        **extra,
    }
    # Feeds are roughly ordered by version, so grouping by version first makes the sort cheaper.
    return (
        feed.filter(has_non_null_key(keys) & has_change_type(PREIMAGE, POSTIMAGE))
        .groupBy(VERSION, *quote_identifiers(keys))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(*quote_identifiers(keys), VERSION, *aggregates)
    )


def filter_unambiguous_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs from ``match_images`` whose ``PROBLEM`` is null."""
    return pairs.filter(isnull(PROBLEM)).drop(PROBLEM)


def get_unambiguous_updates(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a pair for each key and version with exactly one distinct preimage and one distinct postimage."""
    return filter_unambiguous_pairs(match_images(feed, keys))


def find_unmatched_images(
    feed: DataFrame, keys: Sequence[str], pairs: DataFrame
) -> DataFrame:
    """Return the update images that cannot be paired unambiguously, each with a ``reason``."""
    images = feed.filter(has_change_type(PREIMAGE, POSTIMAGE))
    invalid_pairs = pairs.filter(isnotnull(PROBLEM)).select(
        *quote_identifiers(keys), VERSION, PROBLEM
    )
    null_key_images = images.filter(~has_non_null_key(keys)).withColumn(
        PROBLEM, lit(NULL_KEY)
    )
    return (
        join_lookup_to_table(images, invalid_pairs, [*keys, VERSION], "inner")
        .unionByName(null_key_images)
        .withColumnRenamed(PROBLEM, "reason")
    )


def check_image_completeness(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``missing_type`` for each updated key and version, null if both image types are present."""
    missing = when(every(has_change_type(POSTIMAGE)), PREIMAGE).when(
        every(has_change_type(PREIMAGE)), POSTIMAGE
    )
    return (
        feed.filter(has_non_null_key(keys) & has_change_type(PREIMAGE, POSTIMAGE))
        .groupBy(*quote_identifiers(keys), VERSION)
        .agg(missing.alias("missing_type"), F.min(COMMIT_TIME).alias("commit_time"))
    )
