"""Record linkage for rows that were deleted and reinserted under a new key.

Rows are compared on attributes, such as a normalized name or a date of birth, and match if enough
attributes agree. No candidate pairs are generated. Each row gets a blocking key for every large enough
subset of its attributes, and rows in the same block agree on that entire subset. The cost is therefore
linear in the row count, even when many rows have identical attributes.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    first,
    get,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from celltrail.feed import PREIMAGE, has_change_type
from celltrail.functions.cells import differs
from celltrail.functions.columns import (
    column,
    has_non_null_key,
    pack_struct,
    quote_identifiers,
)
from celltrail.operators.frames import union_all
from celltrail.operators.layouts import report_cell
from celltrail.operators.pairing import snapshot_images
from celltrail.operators.pairs import NEW, OLD, get_cells
from celltrail.operators.skew import join_lookup, join_lookup_to_table, number_rows
from celltrail.operators.states import max_row
from celltrail.scratch import materialize

_ATTRIBUTES = "_traits"


def match_rekeyed_records(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    attributes: Mapping[str, Column],
    min_agreeing: int,
    reported: Sequence[str],
) -> DataFrame:
    """Match keys found only in ``old_df`` to keys found only in ``new_df``, one-to-one, most similar first.

    Each output row has ``old_<key>`` and ``new_<key>``, the ``matched_on`` attributes, their fraction of all
    attributes as ``similarity``, and a cell per ``reported`` column that includes changes to and from null.
    ``is_ambiguous`` flags a match that was tied with other candidates.
    """
    if not 1 <= min_agreeing <= len(attributes):
        raise ValueError(f"min_agreeing must lie between 1 and {len(attributes)}")
    subsets = [
        subset
        for size in range(len(attributes), min_agreeing - 1, -1)
        for subset in combinations(attributes, size)
    ]
    unmatched_df = materialize(
        _get_unmatched_rows(old_df, new_df, keys, attributes, reported)
    )

    # Each pass exhausts at least the highest-ranked remaining subset, and usually all of them.
    matches_by_pass = []
    while True:
        blocking_keys_df = _explode_blocking_keys(
            unmatched_df, list(attributes), subsets
        )
        shared_blocks_df = materialize(_find_shared_blocks(blocking_keys_df))
        if matches_by_pass and shared_blocks_df.isEmpty():
            break
        matches_by_pass.append(
            materialize(
                _pair_within_blocks(unmatched_df, blocking_keys_df, shared_blocks_df)
            )
        )
        matched_keys_df = matches_by_pass[-1].select(
            explode(array("old", "new")).alias("_key")
        )
        unmatched_df = unmatched_df.join(matched_keys_df, "_key", "anti")

    pairs_df = union_all(matches_by_pass)
    return pairs_df.select(
        *[
            column(side, key).alias(f"{side}_{key}")
            for side in ("old", "new")
            for key in keys
        ],
        get(lit([",".join(subset) for subset in subsets]), "_subset").alias(
            "matched_on"
        ),
        get(
            lit([len(subset) / len(attributes) for subset in subsets]), "_subset"
        ).alias("similarity"),
        "is_ambiguous",
        *[report_cell(cell, differs) for cell in get_cells(pairs_df, reported)],
    )


def _get_unmatched_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    attributes: Mapping[str, Column],
    reported: Sequence[str],
) -> DataFrame:
    """Return one ``_row`` per non-null ``_key`` found on only one ``_side``, with each non-null attribute hashed."""
    hashes = array(
        *[
            when(attribute.isNotNull(), xxhash64(attribute))
            for attribute in attributes.values()
        ]
    )
    old_df = old_df.withColumn(_ATTRIBUTES, hashes)
    new_df = new_df.withColumn(_ATTRIBUTES, hashes)
    side = when(has_change_type(PREIMAGE), "old").otherwise("new")
    images_df = (
        snapshot_images(old_df, new_df, [*keys, *reported, _ATTRIBUTES])
        .filter(has_non_null_key(keys))
        .withColumn("_side", side)
    )
    unmatched_keys_df = (
        images_df.groupBy(*quote_identifiers(keys))
        .agg(_has_both_sides().alias("_both"))
        .filter(~col("_both"))
    )
    row = max_row(images_df, [*reported, _ATTRIBUTES])
    return (
        join_lookup_to_table(images_df, unmatched_keys_df, keys, "semi")
        .groupBy("_side", pack_struct(keys).alias("_key"))
        .agg(row.alias("_row"))
    )


def _explode_blocking_keys(
    df: DataFrame, attribute_names: list[str], subsets: list[tuple[str, ...]]
) -> DataFrame:
    """Explode each row into one blocking key (``_subset``, ``_values``) per subset with no null attributes."""
    hashes = {
        name: column("_row", _ATTRIBUTES)[index]
        for index, name in enumerate(attribute_names)
    }
    subset_hashes = array(
        *[array(*[hashes[name] for name in subset]) for subset in subsets]
    )
    blocking_keys_df = df.select(
        "_side", "_key", posexplode(subset_hashes).alias("_subset", "_values")
    )
    return blocking_keys_df.filter(
        F.size(array_compact("_values")) == F.size("_values")
    )


def _find_shared_blocks(blocking_keys_df: DataFrame) -> DataFrame:
    """Return the blocks that contain rows from both sides."""
    return (
        blocking_keys_df.groupBy("_subset", "_values")
        .agg(_has_both_sides().alias("_met"), (count("*") > 2).alias("is_ambiguous"))
        .filter("_met")
    )


def _pair_within_blocks(
    df: DataFrame, blocking_keys_df: DataFrame, shared_blocks_df: DataFrame
) -> DataFrame:
    """Assign each row to its highest-ranked shared block, then pair old and new rows by row number within it."""
    block_cols = ["_subset", "_values", "is_ambiguous"]
    best_blocks_df = (
        join_lookup(blocking_keys_df, shared_blocks_df, ["_subset", "_values"], "inner")
        .groupBy("_side", "_key")
        .agg(F.min(struct(*block_cols)).alias("_best"))
        .select("_side", "_key", "_best.*")
    )
    ranked_df = number_rows(
        materialize(best_blocks_df), ["_subset", "_values", "_side"], "_key", "_turn"
    )

    def first_from_side(side: str, col_name: str) -> Column:
        return first(when(_is_side(side), col(col_name)), ignorenulls=True)

    return (
        ranked_df.join(df, ["_side", "_key"])
        .groupBy(*block_cols, "_turn")
        .agg(
            first_from_side("old", "_key").alias("old"),
            first_from_side("new", "_key").alias("new"),
            first_from_side("old", "_row").alias(OLD),
            first_from_side("new", "_row").alias(NEW),
        )
        .filter(has_non_null_key(["old", "new"]))
    )


def _has_both_sides() -> Column:
    return bool_or(_is_side("old")) & bool_or(_is_side("new"))


def _is_side(side: str) -> Column:
    return col("_side") == side
