"""Type-aware comparison and string formatting of a cell's old and new values."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    equal_null,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from celltrail.functions.times import to_utc_timestamp_ntz

ARROW = " -> "


@dataclass(frozen=True, eq=False)
class Cell:
    """The old and new values of one column in a pair of row images."""

    name: str
    data_type: DataType
    old: Column
    new: Column


CellFunction = Callable[[Cell], Column]


def changed(cell: Cell) -> Column:
    """Return true if both values are non-null and differ. Change reports show these changes."""
    return to_comparable(cell.old, cell.data_type) != to_comparable(
        cell.new, cell.data_type
    )


def differs(cell: Cell) -> Column:
    """Return true if the values differ under null-safe comparison."""
    return ~same(cell.old, cell.new, cell.data_type)


def filled(cell: Cell) -> Column:
    """Return true if the value changed from null to non-null."""
    return isnull(cell.old) & isnotnull(cell.new)


def cleared(cell: Cell) -> Column:
    """Return true if the value changed from non-null to null."""
    return isnotnull(cell.old) & isnull(cell.new)


def changed_finitely(cell: Cell) -> Column:
    """Return true if a number changed and neither value is NaN or infinite."""
    return changed(cell) & is_finite(cell.old) & is_finite(cell.new)


def changed_beyond(tolerance: float | Decimal) -> CellFunction:
    """Build a predicate for numeric changes exceeding ``tolerance``. NaN and infinities equal only themselves."""
    return lambda cell: changed(cell) & (F.abs(_subtract(cell)) > lit(tolerance))


def changed_in_wording(cell: Cell) -> Column:
    """Return true if the strings differ after trimming spaces and lowercasing ASCII letters."""
    old, new = (
        translate(trim(text), ascii_uppercase, ascii_lowercase)
        for text in (cell.old, cell.new)
    )
    return old != new


def difference(cell: Cell) -> Column:
    """Return new minus old as a double."""
    return _subtract(cell).cast("double")


def old_text(cell: Cell) -> Column:
    """Format the old value as a string, preserving nulls."""
    return format_value(cell.old, cell.data_type)


def new_text(cell: Cell) -> Column:
    """Format the new value as a string, preserving nulls."""
    return format_value(cell.new, cell.data_type)


def arrow(cell: Cell) -> Column:
    """Format the cell as ``old -> new``, rendering nulls as ``NULL``."""
    null_text = lit("NULL")
    return concat(
        coalesce(old_text(cell), null_text),
        lit(ARROW),
        coalesce(new_text(cell), null_text),
    )


def is_finite(value: Column) -> Column:
    """Return true if the value is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def same(left: Column, right: Column, data_type: DataType) -> Column:
    """Test null-safe equality for values of any type, including maps."""
    return equal_null(to_comparable(left, data_type), to_comparable(right, data_type))


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can natively compare and sort values of this type."""
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Normalize a value so that Spark can compare and sort it.

    Maps at any depth are converted to sorted entry arrays, so entry order never counts as a
    change. Variants are converted to JSON strings with sorted object keys.
    """
    if is_orderable(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(to_comparable(map_entries(value), ArrayType(entry_type)))
    return to_json(value)


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value for reports: timestamps in UTC, binary as hexadecimal, nested values as JSON."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, DoubleType):
        return _format_shortest_double(value)
    if isinstance(data_type, TimestampType):
        return to_utc_timestamp_ntz(value).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, ArrayType | MapType | StructType | VariantType):
        return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})
    return value.cast("string")


def _format_shortest_double(value: Column) -> Column:
    """Format a double using its shortest round-trip representation.

    Before Java 19, casting some very large or very small doubles produces extra digits, such as
    1.9999999999999998E23 for 2.0E23. These are reduced to the shortest string that parses to the same value.
    """
    default_text = value.cast("string")
    digits_15, digits_16, digits_17 = (
        format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16)
    )
    # Java rounds digits that are already inexact, so a trailing 5 may need to round down instead of up.
    rounded_down = regexp_replace(digits_17, "5e", "e")
    candidates = [
        when(text.cast("double") == value, text)
        for text in (digits_15, digits_16, rounded_down)
    ]
    scientific = regexp_replace(
        coalesce(*candidates, digits_17), r"(\.\d+?)0*e\+?(-?)0*(\d+)", "$1E$2$3"
    )
    is_extreme = ~F.abs(value).between(1e-5, 1e15) & default_text.contains("E")
    return when(is_extreme, scientific).otherwise(default_text)


def _subtract(cell: Cell) -> Column:
    """Return new minus old, widening integers to prevent overflow."""
    if isinstance(cell.data_type, LongType):
        return cell.new.cast("decimal(20,0)") - cell.old
    if isinstance(cell.data_type, IntegralType):
        return cell.new.cast("long") - cell.old
    return cell.new - cell.old
