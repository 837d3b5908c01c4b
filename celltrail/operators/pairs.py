"""Operations on pairs of row images, the common input of every report.

A pairs DataFrame has two struct columns, ``OLD`` and ``NEW``, with the same fields. Its other
columns, such as keys and versions, identify the row and are passed through unchanged.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from celltrail.feed import CHANGE_TYPE, DELETE, INSERT, POSTIMAGE, PREIMAGE
from celltrail.functions.cells import Cell, CellFunction, changed, differs
from celltrail.functions.columns import (
    any_of,
    column,
    struct_field_paths,
    literal_array,
    quote_identifiers,
)

OLD = "_old"
NEW = "_new"

# Above this many columns, one expression per column generates too much code for Spark to compile efficiently.
MANY_COLUMNS = 32


def get_cells(pairs: DataFrame, columns: Sequence[str] | None = None) -> list[Cell]:
    """Return a ``Cell`` for each of ``columns``, defaulting to all image fields."""
    image_type = pairs.schema[NEW].dataType
    types_by_name = {field.name.lower(): field.dataType for field in image_type}
    return [
        Cell(name, types_by_name[name.lower()], column(OLD, name), column(NEW, name))
        for name in (image_type.names if columns is None else columns)
    ]


def row_as_cell(pairs: DataFrame) -> Cell:
    """Wrap the old and new images in a single ``Cell`` for whole-row comparison."""
    return Cell("row", pairs.schema[NEW].dataType, column(OLD), column(NEW))


def get_identifier_columns(pairs: DataFrame) -> list[str]:
    """Return the quoted names of all columns other than ``OLD`` and ``NEW``."""
    return quote_identifiers(name for name in pairs.columns if name not in (OLD, NEW))


def any_cell(pairs: DataFrame, predicate: CellFunction) -> Column:
    """Return a condition that is true if any cell of the pair satisfies ``predicate``."""
    if predicate is changed and is_very_wide(pairs):
        return size(build_changes_array(pairs, lambda name, cell: name)) > 0
    return any_of(map(predicate, get_cells(pairs)))


def is_very_wide(pairs: DataFrame) -> bool:
    """Return whether the images have enough columns to favor comparing them with ``build_changes_array``."""
    return len(pairs.schema[NEW].dataType) > MANY_COLUMNS


def build_changes_array(
    pairs: DataFrame, build_element: Callable[[Column, Cell], Column]
) -> Column:
    """Build an array containing ``build_element(column_name, cell)`` for each changed cell of a pair.

    Columns of the same type are packed into arrays and processed with higher-order functions, so the
    generated code grows with the number of types rather than the number of columns.
    """

    def build_changes_for_type(data_type: DataType, columns: list[str]) -> Column:
        def to_cell(entry: Column) -> Cell:
            return Cell("entry", data_type, entry["old"], entry["new"])

        old, new = (
            expr(f"array({', '.join(struct_field_paths(side, columns))})")
            for side in (OLD, NEW)
        )
        entries = arrays_zip(
            literal_array(columns, "string").alias("name"),
            old.alias("old"),
            new.alias("new"),
        )
        changes = F.filter(entries, lambda entry: changed(to_cell(entry)))
        return transform(
            changes, lambda entry: build_element(entry["name"], to_cell(entry))
        )

    columns_by_type = defaultdict(list)
    for field in pairs.schema[NEW].dataType:
        columns_by_type[field.dataType].append(field.name)
    return concat(
        *[
            build_changes_for_type(data_type, columns)
            for data_type, columns in columns_by_type.items()
        ]
    )


def explode_cells(
    pairs: DataFrame,
    columns: Sequence[str] | None,
    predicate: CellFunction,
    **outputs: CellFunction,
) -> DataFrame:
    """Explode each pair into one row per cell that satisfies ``predicate``.

    Each row contains the pair's identifiers, the column name as ``variable``, and the ``outputs``.
    """

    def build_entry(cell: Cell) -> Column:
        output_columns = [
            output_fn(cell).alias(name) for name, output_fn in outputs.items()
        ]
        return when(
            predicate(cell), struct(lit(cell.name).alias("variable"), *output_columns)
        )

    id_columns = get_identifier_columns(pairs)
    entries = array(*[build_entry(cell) for cell in get_cells(pairs, columns)])
    return (
        pairs.select(*id_columns, explode(entries).alias("_cell"))
        .filter(isnotnull("_cell"))
        .select(*id_columns, "_cell.*")
    )


def mask_other_fields(
    image_column: str, target_field: str, field_names: Sequence[str]
) -> Column:
    """Build a struct of an image's ``field_names`` with every field except ``target_field`` set to null.

    This lets values of different types share one column and still be compared in their original type.
    """
    return struct(
        *[
            when(lit(name == target_field), column(image_column, name)).alias(name)
            for name in field_names
        ]
    )


def split_changes(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one pair per changed cell, with the column name in ``variable`` and all other image fields null."""

    def make_mask_fn(image_column: str) -> CellFunction:
        return lambda cell: mask_other_fields(image_column, cell.name, columns)

    return explode_cells(
        pairs, columns, changed, **{OLD: make_mask_fn(OLD), NEW: make_mask_fn(NEW)}
    )


def concat_changed_column_names(cells: Sequence[Cell]) -> Column:
    """Return the comma-separated names of the cells that differ (null-safe), in input order."""
    return concat_ws(",", *[when(differs(cell), cell.name) for cell in cells])


def to_images(pairs: DataFrame) -> DataFrame:
    """Explode pairs into row images with a change type.

    A pair with no old image becomes an insert, and one with no new image becomes a delete. Any other
    pair becomes an update preimage and postimage.
    """
    old_change_type = when(isnull(NEW), DELETE).otherwise(PREIMAGE)
    new_change_type = when(isnull(OLD), INSERT).otherwise(POSTIMAGE)
    images = array(
        struct(col(OLD).alias("_image"), old_change_type.alias(CHANGE_TYPE)),
        struct(col(NEW).alias("_image"), new_change_type.alias(CHANGE_TYPE)),
    )
    id_columns = get_identifier_columns(pairs)
    return (
        pairs.select(*id_columns, inline(images))
        .filter(isnotnull("_image"))
        .select(*id_columns, "_image.*", CHANGE_TYPE)
    )
