"""The three layouts of a change report: wide, long, and changed cells only."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from celltrail.functions.cells import Cell, CellFunction, arrow, changed, format_value
from celltrail.functions.columns import any_of, column, quote_identifiers
from celltrail.functions.times import to_instant
from celltrail.operators.pairs import (
    get_cells,
    build_changes_array,
    get_identifier_columns,
    is_very_wide,
    explode_cells,
)
from celltrail.operators.skew import sort_rows
from celltrail.spec import SpecError, TableSpec

RUN_TIME = "sysdate"


def report_cell(cell: Cell, shown: CellFunction = changed) -> Column:
    """Format a cell as ``old -> new`` if it satisfies ``shown``, otherwise as an empty string."""
    return when(shown(cell), arrow(cell)).otherwise("").alias(cell.name)


def to_wide(
    pairs: DataFrame, spec: TableSpec, shown: CellFunction = changed
) -> DataFrame:
    """Return the key and formatted tracked columns of each pair in which any cell satisfies ``shown``."""
    cells = {cell.name: cell for cell in get_cells(pairs, spec.tracked)}
    output_columns = [
        report_cell(cells[name], shown) if name in cells else column(name)
        for name in spec.reported
    ]
    return pairs.filter(any_of(shown(cell) for cell in cells.values())).select(
        *output_columns
    )


def with_run_time(
    wide_df: DataFrame, spec: TableSpec, run_time: str | datetime | None = None
) -> DataFrame:
    """Add the run timestamp to a wide report, defaulting to the current time."""
    _check_reserved_names(spec, spec.reported, {RUN_TIME})
    run_timestamp = (
        current_timestamp() if run_time is None else lit(to_instant(run_time))
    )
    return wide_df.withColumn(RUN_TIME, run_timestamp)


def to_long(wide_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Unpivot a wide report's tracked columns into ``(key, variable, value)`` rows, including empty cells."""
    _check_reserved_names(spec, spec.keys, {"variable", "value"})
    return wide_df.unpivot(
        quote_identifiers(spec.keys),
        quote_identifiers(spec.tracked),
        "variable",
        "value",
    )


def changed_only(long_df: DataFrame) -> DataFrame:
    """Filter the empty cells out of a long report."""
    return long_df.filter(col("value") != "")


def in_reading_order(long_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Sort a long or changed-only report by key, then by column name."""
    return sort_rows(long_df, *quote_identifiers(spec.keys), "variable")


def changed_cells(pairs: DataFrame) -> DataFrame:
    """Build the changed-only layout directly from pairs, without generating empty cells first."""
    if not is_very_wide(pairs):
        return explode_cells(pairs, None, changed, value=arrow)
    changes = build_changes_array(
        pairs,
        lambda name, cell: struct(name.alias("variable"), arrow(cell).alias("value")),
    )
    return pairs.select(*get_identifier_columns(pairs), inline(changes))


def row_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Concatenate the key values with ``|`` so that reports for different tables can be unioned."""
    parts = [format_value(column(key), df.schema[key].dataType) for key in keys]
    return concat_ws("|", *parts).alias("row_key")


def _check_reserved_names(
    spec: TableSpec, columns: Sequence[str], reserved: set[str]
) -> None:
    if conflicts := [name for name in columns if name.lower() in reserved]:
        raise SpecError(spec.table, f"columns {conflicts} clash with the report's own")
