"""Compare two snapshots of a table that has no change feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    isnull,
    length,
    lit,
    size,
    struct,
    substr,
    when,
)

from celltrail.feed import (
    CHANGE_TYPE,
    DELETE,
    FEED_COLUMNS,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    Commit,
    has_change_type,
    table_columns,
    to_feed_rows,
)
from celltrail.functions.cells import Cell, CellFunction, arrow, differs
from celltrail.functions.columns import (
    has_non_null_key,
    quote_identifier,
    quote_identifiers,
)
from celltrail.functions.nested import differing_leaves
from celltrail.functions.search import common_prefix_length, common_suffix_length
from celltrail.operators.pairing import pair_snapshots, snapshot_images
from celltrail.operators.pairs import get_cells, explode_cells
from celltrail.operators.skew import join_lookup, repeat_rows


def stack_as_feed(
    old_df: DataFrame, new_df: DataFrame, old_commit: Commit, new_commit: Commit
) -> DataFrame:
    """Union old rows as preimages and new rows as postimages, so feed reports can run on snapshots.

    Columns are matched by name, types are widened, and missing columns are filled with nulls.
    """
    feed = to_feed_rows(old_df, PREIMAGE, old_commit).unionByName(
        to_feed_rows(new_df, POSTIMAGE, new_commit), allowMissingColumns=True
    )
    return feed.select(*quote_identifiers(table_columns(feed)), *FEED_COLUMNS)


def derive_minimal_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row images that transform the old snapshot into the new one, preserving duplicates.

    Identical rows are matched one-to-one and dropped. A non-null key with exactly one unmatched row on
    each side is an update; every other unmatched row is a delete or an insert.
    """
    all_columns = [*keys, *columns]
    net_count = col("_surplus")
    unmatched = (
        snapshot_images(old_df, new_df, all_columns)
        .groupBy(*quote_identifiers(all_columns))
        .agg(F.sum(when(has_change_type(POSTIMAGE), 1).otherwise(-1)).alias("_surplus"))
        .filter(net_count != 0)
    )
    is_one_to_one = (F.sum(net_count) == 0) & (F.sum(F.abs(net_count)) == 2)
    key_flags = unmatched.groupBy(*quote_identifiers(keys)).agg(
        is_one_to_one.alias("_one_for_one")
    )
    change_type = (
        when(
            col("_one_for_one") & has_non_null_key(keys),
            when(net_count < 0, PREIMAGE).otherwise(POSTIMAGE),
        )
        .when(net_count < 0, DELETE)
        .otherwise(INSERT)
    )
    images = join_lookup(unmatched, key_flags, keys).select(
        *quote_identifiers(all_columns),
        change_type.alias(CHANGE_TYPE),
        F.abs(net_count).alias("_copies"),
    )
    return repeat_rows(images, "_copies")


def diff_by_rules(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, CellFunction],
) -> DataFrame:
    """Diff snapshots in the changed-only layout, using a separate change predicate for each column.

    Predicates such as ``changed_beyond`` and ``changed_in_wording`` ignore insignificant differences.
    """

    def is_changed(cell: Cell) -> Column:
        return rules[cell.name](cell)

    return explode_cells(
        pair_snapshots(old_df, new_df, keys, list(rules), is_changed),
        None,
        is_changed,
        value=arrow,
    )


def diff_leaves(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one ``(key, path, old_value, new_value)`` row per differing struct field, array element or map entry."""

    def has_differing_leaf(cell: Cell) -> Column:
        return differs(cell) & (size(differing_leaves(cell)) > 0)

    pairs = pair_snapshots(old_df, new_df, keys, columns, has_differing_leaf)
    return pairs.select(
        *quote_identifiers(keys),
        inline(concat(*map(differing_leaves, get_cells(pairs)))),
    )


def diff_text_spans(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the changed substring of a text column, where ``added`` replaces ``removed`` at ``start_pos``.

    Strips the longest common prefix, then the longest common suffix, both measured in code points.
    """
    pairs = pair_snapshots(old_df, new_df, keys, [text_col])
    (cell,) = get_cells(pairs)
    prefix_length = col("_prefix")
    suffix_length = col("_suffix")

    def extract_changed_span(value: Column) -> Column:
        return substr(
            value, prefix_length + 1, length(value) - prefix_length - suffix_length
        )

    return (
        pairs.withColumn("_prefix", common_prefix_length(cell.old, cell.new))
        .withColumn("_suffix", common_suffix_length(cell.old, cell.new, prefix_length))
        .select(
            *quote_identifiers(keys),
            (prefix_length + 1).alias("start_pos"),
            extract_changed_span(cell.old).alias("removed"),
            extract_changed_span(cell.new).alias("added"),
        )
    )


def compute_column_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Report whether each column was added, dropped, retyped or kept, with its null and non-null counts."""
    status = (
        when(isnull("new_type"), "dropped")
        .when(isnull("old_type"), "added")
        .when(col("old_type") != col("new_type"), "retyped")
        .otherwise("kept")
    )
    return (
        _profile_columns(old_df, "old")
        .join(_profile_columns(new_df, "new"), "column_name", "full")
        .select(
            "column_name",
            status.alias("status"),
            "old_nulls",
            "old_filled",
            "new_nulls",
            "new_filled",
        )
    )


def _profile_columns(snapshot: DataFrame, side: str) -> DataFrame:
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias(f"{side}_type"),
            count(quote_identifier(field.name)).alias(f"{side}_filled"),
        )
        for field in snapshot.schema
    ]
    return (
        snapshot.agg(count("*").alias("_rows"), array(*profiles).alias("_profiles"))
        .select("_rows", inline("_profiles"))
        .withColumn(f"{side}_nulls", col("_rows") - col(f"{side}_filled"))
        .drop("_rows")
    )
