"""Integrity checks within and across change feeds, table copies and related tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from celltrail.feed import DELETE, PREIMAGE, VERSION, has_change_type, value_columns
from celltrail.functions.cells import to_comparable
from celltrail.functions.columns import (
    column,
    has_non_null_key,
    pack_struct,
    quote_identifiers,
)
from celltrail.operators.pairs import NEW, OLD, get_cells, concat_changed_column_names
from celltrail.operators.sequence import with_previous
from celltrail.operators.skew import join_lookup
from celltrail.operators.states import (
    ROW,
    get_commit_states,
    get_latest_states,
    get_key_presence,
    up_to,
)


def reconcile_copy(
    copy_df: DataFrame, feed: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Return the keys for which a table copy does not match its source at ``version``.

    ``problem`` is the first that applies: ``missing`` from the copy, ``extra`` or ``repeated`` in it,
    or ``different``, with the mismatches listed in ``differing_columns``. Null keys are excluded.
    """
    source_by_key = (
        get_latest_states(up_to(feed, version), keys)
        .filter(isnotnull(ROW))
        .select(*quote_identifiers(keys), col(ROW).alias(OLD))
    )
    copy_by_key = (
        copy_df.filter(has_non_null_key(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(
            count("*").alias("copy_rows"),
            first(pack_struct(value_columns(feed, keys))).alias(NEW),
        )
    )
    pairs = source_by_key.join(copy_by_key, list(keys), "full")
    differing_columns = concat_changed_column_names(get_cells(pairs))
    problem = (
        when(isnull(NEW), "missing")
        .when(isnull(OLD), "extra")
        .when(col("copy_rows") > 1, "repeated")
        .when(differing_columns != "", "different")
    )
    mismatches = pairs.withColumn("problem", problem).filter(isnotnull("problem"))
    return mismatches.select(
        *quote_identifiers(keys),
        "problem",
        coalesce("copy_rows", lit(0)).alias("copy_rows"),
        when(col("problem") == "different", differing_columns).alias(
            "differing_columns"
        ),
    )


def find_continuity_errors(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find commits in which a key's change records are inconsistent with its previous state.

    ``problem`` is ``no_prior_row`` if a nonexistent key is updated or deleted, ``stale_image`` if a
    preimage or delete differs from the previous state, and ``overwrites_live_row`` if an existing key
    is written without a preimage or delete. These suggest missing feed rows or duplicate keys.
    """
    columns = value_columns(feed, keys)
    row_type = feed.select(*quote_identifiers(columns)).schema
    before_image = when(
        has_change_type(PREIMAGE, DELETE), to_comparable(pack_struct(columns), row_type)
    )
    has_conflict = F.min(before_image) != F.max(before_image)
    states = get_commit_states(
        feed,
        keys,
        F.max(before_image).alias("_claimed"),
        has_conflict.alias("_disputed"),
    )
    transitions = with_previous(states, keys, VERSION, struct(VERSION, ROW), "_prior")

    prior_row = column("_prior", ROW)
    has_before_image = isnotnull("_claimed")
    problem = (
        when(prior_row.isNull(), when(has_before_image, "no_prior_row"))
        .when(~has_before_image, "overwrites_live_row")
        .when(
            col("_disputed") | (col("_claimed") != to_comparable(prior_row, row_type)),
            "stale_image",
        )
    )
    return transitions.select(
        *quote_identifiers(keys),
        col(VERSION).alias("version"),
        problem.alias("problem"),
        column("_prior", VERSION).alias("previous_version"),
    ).filter(isnotnull("problem"))


def find_orphans(
    child_feed: DataFrame,
    child_keys: Sequence[str],
    foreign_keys: Sequence[str],
    parent_feed: DataFrame,
    parent_keys: Sequence[str],
) -> DataFrame:
    """Find current child rows that have no current parent row.

    ``foreign_keys`` is the subset of ``child_keys`` that references the parent. ``cause`` is ``unknown``
    if the key never appeared in the parent feed. Otherwise it is ``gone``, and ``parent_version`` is the
    last commit for that parent key.
    """
    children = (
        get_key_presence(child_feed, child_keys)
        .filter("_present")
        .select(*quote_identifiers(child_keys))
    )
    parents = get_key_presence(parent_feed, parent_keys).withColumnsRenamed(
        dict(zip(parent_keys, foreign_keys, strict=True))
    )
    return (
        join_lookup(children, parents, foreign_keys)
        .filter(~coalesce("_present", lit(False)))
        .select(
            *quote_identifiers(child_keys),
            when(isnull(VERSION), "unknown").otherwise("gone").alias("cause"),
            col(VERSION).alias("parent_version"),
        )
    )


def find_invalid_keys(
    df: DataFrame, keys: Sequence[str], compared_columns: Sequence[str]
) -> DataFrame:
    """Find null or duplicate keys, which would drop or fan out report rows.

    ``row_count`` is the number of rows per key, and ``variants`` the distinct count of ``compared_columns``.
    """
    return (
        df.groupBy(*quote_identifiers([*keys, *compared_columns]))
        .agg(count("*").alias("_copies"))
        .groupBy(*quote_identifiers(keys))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
        .filter((col("row_count") > 1) | ~has_non_null_key(keys))
    )
