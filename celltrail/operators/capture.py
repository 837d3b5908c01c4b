"""DML operations with change data capture: each returns the resulting rows and their change images."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from celltrail.feed import CHANGE_TYPE, DELETE, INSERT, value_columns
from celltrail.functions.cells import differs
from celltrail.functions.columns import (
    column,
    has_non_null_key,
    pack_struct,
    quote_identifiers,
)
from celltrail.operators.pairs import NEW, OLD, to_images, row_as_cell
from celltrail.operators.skew import join_lookup_to_table
from celltrail.operators.states import ROW


class Change(NamedTuple):
    """The result of an operation: the table's new ``rows`` and the CDC ``images`` with their change types."""

    rows: DataFrame
    images: DataFrame


def conform_to_schema(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Reorder the batch's columns to match the table. Raise ``ValueError`` if column names or types differ."""
    expected, actual = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (table, batch)
    )
    mismatches = [
        f"{name} is {actual.get(name, 'missing')} in the batch and {expected.get(name, 'missing')} in the table"
        for name in sorted(expected | actual)
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise ValueError("the batch does not fit the table: " + "; ".join(mismatches))
    return batch.select(*quote_identifiers(table.columns))


def apply_insert(table: DataFrame, batch: DataFrame) -> Change:
    """Append a batch without enforcing key constraints."""
    batch = conform_to_schema(batch, table)
    return Change(table.unionByName(batch), batch.withColumn(CHANGE_TYPE, lit(INSERT)))


def apply_delete(table: DataFrame, condition: Column) -> Change:
    """Delete the rows matching ``condition``. Rows where it evaluates to null are retained."""
    remaining_rows = table.filter(~coalesce(condition, lit(False)))
    return Change(
        remaining_rows, table.filter(condition).withColumn(CHANGE_TYPE, lit(DELETE))
    )


def apply_update(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> Change:
    """Update the rows matching ``condition``. Each emits a preimage and a postimage, even if unchanged.

    All expressions are evaluated against the old values, and results are cast to the target column types.
    """
    set_exprs = {name.lower(): value for name, value in assignments.items()}
    if unknown_columns := sorted(
        set_exprs.keys() - {name.lower() for name in table.columns}
    ):
        raise ValueError(f"cannot assign to unknown columns {unknown_columns}")
    updated_columns = [
        (
            when(condition, set_exprs[field.name.lower()].cast(field.dataType))
            .otherwise(column(field.name))
            .alias(field.name)
            if field.name.lower() in set_exprs
            else column(field.name)
        )
        for field in table.schema
    ]
    pairs = table.filter(condition).select(
        pack_struct(table.columns).alias(OLD), struct(*updated_columns).alias(NEW)
    )
    return Change(table.select(*updated_columns), to_images(pairs))


def get_latest_edits(
    edits: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Return the latest edit for each non-null key. ``ROW`` holds its values, or null if it is a delete.

    Edits are sorted by ``order_by``, nulls first. The ordering should be unique within each key.
    """
    new_row = when(~coalesce(is_delete, lit(False)), pack_struct(columns))
    return (
        edits.filter(has_non_null_key(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(max_by(new_row, pack_struct(order_by)).alias(ROW))
    )


def apply_merge(
    table: DataFrame, latest_edits: DataFrame, keys: Sequence[str]
) -> Change:
    """Merge edits into the table: update or delete the matched rows and insert the new keys.

    ``latest_edits`` is the output of ``get_latest_edits``. Unchanged rows emit no images,
    so merging a batch is idempotent.
    """
    columns = quote_identifiers(table.columns)
    current = table.select(
        *quote_identifiers(keys), pack_struct(value_columns(table, keys)).alias(OLD)
    )
    existing = join_lookup_to_table(
        current, latest_edits.withColumn("_edited", lit(True)), keys
    ).select(
        *quote_identifiers(keys),
        OLD,
        when(col("_edited"), col(ROW)).otherwise(col(OLD)).alias(NEW),
    )
    inserted = (
        latest_edits.filter(isnotnull(ROW))
        .join(table.select(*quote_identifiers(keys)).distinct(), list(keys), "anti")
        .withColumnRenamed(ROW, NEW)
    )
    pairs = existing.unionByName(inserted, allowMissingColumns=True)
    rows = (
        pairs.filter(isnotnull(NEW))
        .select(*quote_identifiers(keys), f"{NEW}.*")
        .select(*columns)
    )
    return Change(
        rows,
        to_images(pairs.filter(differs(row_as_cell(pairs)))).select(
            *columns, CHANGE_TYPE
        ),
    )


def apply_states(table: DataFrame, states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``states`` (see ``get_latest_states``), replacing all rows of each key. A null state deletes the key."""
    unmatched_rows = join_lookup_to_table(
        table, states.select(*quote_identifiers(keys)), keys, "anti"
    )
    return unmatched_rows.unionByName(
        states.filter(isnotnull(ROW)).select(*quote_identifiers(keys), f"{ROW}.*")
    )
