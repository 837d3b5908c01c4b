"""Build cell-level rollback repairs and detect merge conflicts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from celltrail.feed import VERSION, is_insert_or_postimage, value_columns
from celltrail.functions.cells import Cell, differs, new_text, old_text, same
from celltrail.functions.columns import (
    column,
    has_non_null_key,
    pack_struct,
    quote_identifiers,
)
from celltrail.operators.pairs import (
    NEW,
    OLD,
    get_cells,
    explode_cells,
    mask_other_fields,
)
from celltrail.operators.skew import join_lookup, join_lookup_to_table
from celltrail.operators.states import ROW, max_row, get_latest_states, get_key_presence
from celltrail.operators.updates import get_unambiguous_updates
from celltrail.scratch import materialize


def build_rollback_repairs(
    feed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    faulty_commits: DataFrame,
) -> DataFrame:
    """Build the cell repairs that roll back each ``version`` listed in ``faulty_commits``.

    A cell is repaired only if a faulty commit was the last to change it and the row still contains the
    ``bad_value``, so later corrections are never overwritten.
    """

    def get_change_version(cell: Cell) -> Column:
        return column("_altered_in", cell.name)

    def get_typed_value(cell: Cell) -> Column:
        return mask_other_fields(NEW, cell.name, columns)

    live_keys = (
        get_key_presence(feed, keys)
        .filter("_present")
        .select(*quote_identifiers(keys), VERSION)
    )
    last_changes = explode_cells(
        _last_change_per_cell(get_unambiguous_updates(feed, keys), keys, columns).join(
            live_keys, list(keys)
        ),
        columns,
        lambda cell: get_change_version(cell).isNotNull(),
        version=get_change_version,
        bad_value=new_text,
        restored_value=old_text,
        _value=get_typed_value,
    )
    repair_candidates = materialize(
        last_changes.drop("_altered_in").join(
            faulty_commits.select("version"), "version", "semi"
        )
    )

    join_keys = [*keys, VERSION]
    written_rows = feed.filter(is_insert_or_postimage()).select(
        *quote_identifiers(join_keys), pack_struct(columns).alias(NEW)
    )
    current_rows = join_lookup_to_table(
        written_rows,
        repair_candidates.select(*quote_identifiers(join_keys)).distinct(),
        join_keys,
        "semi",
    )
    current_cells = explode_cells(
        current_rows, columns, lambda cell: lit(True), _value=get_typed_value
    ).distinct()
    return join_lookup(
        repair_candidates, current_cells, [*join_keys, "variable", "_value"], "semi"
    ).select(
        *quote_identifiers(keys), "variable", "version", "bad_value", "restored_value"
    )


def merge_conflicts(
    base: DataFrame,
    latest_edits: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Find cells that both an edit and the source have changed since ``base``, to different values.

    ``latest_edits`` is the output of ``get_latest_edits``. If a key has several base rows, the maximum is used.
    """
    max_base_row = max_row(base, value_columns(base, keys))
    base_rows = (
        base.filter(has_non_null_key(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(max_base_row.alias(OLD))
    )
    edited_rows = latest_edits.filter(isnotnull(ROW)).withColumnRenamed(ROW, NEW)
    source_rows = get_latest_states(feed, keys).filter(isnotnull(ROW)).drop(VERSION)

    def to_source_cell(cell: Cell) -> Cell:
        return replace(cell, new=column(ROW, cell.name))

    def has_conflict(cell: Cell) -> Column:
        source_cell = to_source_cell(cell)
        return (
            differs(cell)
            & differs(source_cell)
            & ~same(cell.new, source_cell.new, cell.data_type)
        )

    return explode_cells(
        base_rows.join(edited_rows, list(keys)).join(source_rows, list(keys)),
        columns,
        has_conflict,
        base_value=old_text,
        edit_value=new_text,
        source_value=lambda cell: new_text(to_source_cell(cell)),
    ).drop(ROW)


def _last_change_per_cell(
    updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one pair per key combining each column's latest change, with the versions in ``_altered_in``."""
    change_versions = {
        cell: when(differs(cell), col(VERSION)) for cell in get_cells(updates, columns)
    }
    return updates.groupBy(*quote_identifiers(keys)).agg(
        struct(
            *[
                max_by(cell.old, version).alias(cell.name)
                for cell, version in change_versions.items()
            ]
        ).alias(OLD),
        struct(
            *[
                max_by(cell.new, version).alias(cell.name)
                for cell, version in change_versions.items()
            ]
        ).alias(NEW),
        struct(
            *[
                F.max(version).alias(cell.name)
                for cell, version in change_versions.items()
            ]
        ).alias("_altered_in"),
    )
