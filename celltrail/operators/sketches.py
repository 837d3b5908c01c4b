"""Approximate statistics from mergeable sketches, for sizing a job before running it.

Each task builds fixed-size sketches, and only the sketches are shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from celltrail.feed import (
    CHANGE_TYPE,
    COMMIT_TIME,
    POSTIMAGE,
    PREIMAGE,
    has_change_type,
)
from celltrail.functions.cells import changed_finitely, to_comparable, difference
from celltrail.functions.columns import (
    has_non_null_key,
    pack_struct,
    quote_identifier,
    quote_identifiers,
)
from celltrail.functions.times import utc_day, utc_month
from celltrail.operators.pairing import snapshot_images
from celltrail.operators.pairs import explode_cells

# Sketches hold 2**14 entries, for a relative standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_daily_key_sketches(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the feed's non-null keys per UTC day and change type."""
    return (
        feed.filter(has_non_null_key(keys))
        .groupBy(utc_day(COMMIT_TIME).alias("day"), CHANGE_TYPE)
        .agg(
            hll_sketch_agg(xxhash64(*quote_identifiers(keys)), SKETCH_BITS).alias(
                "sketch"
            )
        )
    )


def estimate_keys_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per change type for each day, each month and overall (``all``)."""
    periods = array(
        col("day").cast("string"), date_format("day", "yyyy-MM"), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", CHANGE_TYPE)
        .agg(_estimate_distinct_keys())
    )


def estimate_keys_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct keys per change type over an inclusive date range."""
    return (
        sketches.filter(col("day").between(start_date, end_date))
        .groupBy(CHANGE_TYPE)
        .agg(_estimate_distinct_keys())
    )


def estimate_change_quantiles(
    updates: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate named quantiles of absolute change per UTC month and numeric column, with an exact ``changes`` count."""
    abs_changes = explode_cells(
        updates, columns, changed_finitely, _size=lambda cell: F.abs(difference(cell))
    )
    estimates = percentile_approx("_size", list(quantiles.values()), QUANTILE_ACCURACY)
    return abs_changes.groupBy(utc_month(COMMIT_TIME).alias("month"), "variable").agg(
        count("*").alias("changes"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)]
    )


def find_hot_keys(feed: DataFrame, key_col: str, share: float) -> DataFrame:
    """Return the keys that account for roughly ``share`` of the rows or more, with counts in ``approx_rows``.

    Includes every key at or above ``share`` and none below ``share / 2``. The error in each count is
    less than ``share / 4`` of the total row count.
    """
    min_share = 0.75 * share
    top_k = call_function(
        "approx_top_k",
        quote_identifier(key_col),
        lit(math.ceil(2 / share)),
        lit(math.ceil(20 / share)),
    )
    return (
        feed.filter(has_non_null_key([key_col]))
        .agg(top_k.alias("_top"), count("*").alias("_rows"))
        .select(inline("_top"), "_rows")
        .filter(col("count") >= col("_rows") * min_share)
        .select(col("item").alias(key_col), col("count").alias("approx_rows"))
    )


def estimate_snapshot_overlap(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate the distinct row counts ``only_old``, ``only_new`` and ``in_both`` using theta sketches."""
    images = snapshot_images(old_df, new_df, columns)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        to_comparable(pack_struct(columns), images.drop(CHANGE_TYPE).schema),
        *map(isnull, quote_identifiers(columns))
    )
    old_sketch, new_sketch = (
        theta_sketch_agg(when(has_change_type(change_type), row_hash), SKETCH_BITS)
        for change_type in (PREIMAGE, POSTIMAGE)
    )
    return images.agg(
        theta_sketch_estimate(theta_difference(old_sketch, new_sketch)).alias(
            "only_old"
        ),
        theta_sketch_estimate(theta_difference(new_sketch, old_sketch)).alias(
            "only_new"
        ),
        theta_sketch_estimate(theta_intersection(old_sketch, new_sketch)).alias(
            "in_both"
        ),
    )


def _estimate_distinct_keys() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ids")
