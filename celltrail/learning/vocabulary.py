"""Expressions used to build commit rules: descriptions of cell changes, and conditions on the old row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    get,
    left,
    lit,
    percentile_approx,
    quote,
    regexp_replace,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, NumericType, StringType

from celltrail.functions.cells import (
    Cell,
    changed_finitely,
    difference,
    new_text,
    format_value,
)
from celltrail.functions.columns import let

# Number of quantile bins per numeric column.
NUM_THRESHOLDS = 64
# Deltas and scale factors are treated as equal if they match to this many decimal places.
DECIMALS = 6

CONDITION_TYPE = "struct<text string, feature string, above double, up_to double>"
INFINITY = float("inf")


def assignments(cell: Cell) -> Column:
    """Return candidate assignment strings, such as ``age = age + 1``, that map the old value to the new one."""
    candidates = [
        coalesce(_format_literal(new_text(cell), cell.data_type), lit("NULL"))
    ]
    if _is_number(cell):
        delta = difference(cell)
        is_finite = changed_finitely(cell)
        factor = try_divide(cell.new.cast("double"), cell.old.cast("double"))
        delta_prefix = when(delta < 0, f"{cell.name} - ").otherwise(f"{cell.name} + ")
        candidates.append(
            when(is_finite, concat(delta_prefix, _format_rounded_number(F.abs(delta))))
        )
        candidates.append(
            when(
                is_finite & (factor != 0),
                concat(lit(f"{cell.name} * "), _format_rounded_number(factor)),
            )
        )
        candidates.append(when(is_finite, _explain_rounded_scaling(cell, factor)))
    if isinstance(cell.data_type, StringType):
        for func_name in ("upper", "lower", "trim"):
            candidates.append(
                when(
                    call_function(func_name, cell.old) == cell.new,
                    f"{func_name}({cell.name})",
                )
            )
    return array_compact(
        array(*[concat(lit(f"{cell.name} = "), candidate) for candidate in candidates])
    )


def change_direction(cell: Cell) -> Column:
    """Describe the direction of a change, as a fallback for a cell that shares no assignment with others."""
    rewritten = lit(f"{cell.name} is rewritten")
    if not _is_number(cell):
        return rewritten
    return (
        when(cell.new > cell.old, f"{cell.name} rises")
        .when(cell.new < cell.old, f"{cell.name} falls")
        .otherwise(rewritten)
    )


def quantile_thresholds(cells: Sequence[Cell]) -> Column:
    """Aggregate to a struct that holds ascending quantiles of each numeric column's old values."""
    probabilities = lit([i / NUM_THRESHOLDS for i in range(1, NUM_THRESHOLDS)])
    thresholds = [
        sort_array(
            array_distinct(percentile_approx(cell.old.cast("double"), probabilities))
        ).alias(cell.name)
        for cell in filter(_is_number, cells)
    ]
    return struct(*thresholds)


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Return a string that identifies a value, is cheap to compute and compares bytewise under any collation."""
    return (
        value if isinstance(data_type, NumericType) else format_value(value, data_type)
    ).cast("string")


def old_hash(cell: Cell) -> Column:
    """Hash the old value, such that values a condition treats as equal have the same hash."""
    return xxhash64(
        cell.old if _is_number(cell) else to_canonical_string(cell.old, cell.data_type)
    )


def discretize_old_values(
    df: DataFrame,
    cells: Sequence[Cell],
    thresholds: Column,
    frequent_hashes: Column,
    *passthrough: str,
) -> DataFrame:
    """Reduce the old values to what conditions can distinguish, keeping the ``passthrough`` columns.

    Each value gets a bucket (its bin edge for numbers, its first character for strings), which is null only
    if the value is null. Its string form is also kept if its ``old_hash`` is in ``frequent_hashes``, an array
    with one list of hashes per cell.
    """
    numeric_cells = {
        f"_cuts_below_{position}": cell
        for position, cell in enumerate(cells)
        if _is_number(cell)
    }
    df = df.withColumns(dict.fromkeys(numeric_cells, lit(0)))
    # Binary search, unrolled because Spark has no codegen for lambdas.
    for step in (2**bit for bit in reversed(range((NUM_THRESHOLDS - 1).bit_length()))):
        is_above = {
            name: get(thresholds[cell.name], col(name) + (step - 1)) < cell.old
            for name, cell in numeric_cells.items()
        }
        df = df.withColumns(
            {
                name: col(name) + when(is_above[name], step).otherwise(0)
                for name in numeric_cells
            }
        )

    def get_bucket(position: int, cell: Cell) -> Column:
        if _is_number(cell):
            return coalesce(
                get(thresholds[cell.name], f"_cuts_below_{position}"), lit(INFINITY)
            )
        return (
            left(cell.old, lit(1)).cast("string")
            if isinstance(cell.data_type, StringType)
            else lit(True)
        )

    discretized = []
    for position, cell in enumerate(cells):
        is_frequent = array_contains(frequent_hashes[position], old_hash(cell))
        discretized.append(
            when(cell.old.isNotNull(), get_bucket(position, cell)).alias(
                f"_class_{position}"
            )
        )
        discretized.append(
            when(is_frequent, to_canonical_string(cell.old, cell.data_type)).alias(
                f"_text_{position}"
            )
        )
    return df.select(*passthrough, *discretized)


def facts(cells: Sequence[Cell]) -> Column:
    """Convert the output of ``discretize_old_values`` to an array of nullable ``(feature, test, edge)`` facts.

    A fact holds either a predicate that the value satisfies (``test``) or the upper ``edge`` of its bin: the
    smallest of the ``quantile_thresholds`` at or above the value.
    """
    return array(
        *[
            fact
            for position, cell in enumerate(cells)
            for fact in _extract_cell_facts(cell, position)
        ]
    )


def condition(
    text: Column,
    feature: Column,
    lower: Column | float | None,
    upper: Column | float | None,
) -> Column:
    """Build a ``CONDITION_TYPE``: a range over a feature's bin edges, or the predicate ``text`` if bounds are null."""
    bounds = [lit(bound).cast("double") for bound in (lower, upper)]
    return struct(text, feature, *bounds).cast(CONDITION_TYPE)


def matches_condition(predicate: Column, row_facts: Column) -> Column:
    """Check whether a row's ``facts`` satisfy a ``condition``."""

    def is_match(fact: Column) -> Column:
        in_range = (fact["edge"] > predicate["above"]) & (
            fact["edge"] <= predicate["up_to"]
        )
        return (fact["test"] == predicate["text"]) | (
            (fact["feature"] == predicate["feature"]) & in_range
        )

    return exists(row_facts, is_match)


def format_double(number: Column) -> Column:
    """Format a double as a string, without a trailing ``.0``."""
    return regexp_replace(number.cast("string"), r"\.0$", "")


def _extract_cell_facts(cell: Cell, position: int) -> list[Column]:
    def build_fact(test: Column | None = None, edge: Column | None = None) -> Column:
        return struct(
            lit(cell.name).alias("feature"),
            lit(test).cast("string").alias("test"),
            lit(edge).cast("double").alias("edge"),
        )

    bucket = col(f"_class_{position}")
    text = col(f"_text_{position}")
    formatted = text
    if isinstance(cell.data_type, DoubleType):
        # Inside a lambda, the expensive branches for extreme values are evaluated only when taken.
        formatted = let(
            text.cast("double"), lambda number: format_value(number, cell.data_type)
        )
    equals = concat(lit(f"{cell.name} = "), _format_literal(formatted, cell.data_type))
    is_null = lit(f"{cell.name} IS NULL")
    cell_facts = [
        when(bucket.isNull(), build_fact(test=is_null)).when(
            text.isNotNull(), build_fact(test=equals)
        )
    ]
    if _is_number(cell):
        cell_facts.append(when(bucket.isNotNull(), build_fact(edge=bucket)))
    if isinstance(cell.data_type, StringType):
        starts_with = concat(lit(f"{cell.name} LIKE '"), bucket, lit("%'"))
        cell_facts.append(
            when(bucket.rlike(r"[\p{L}\p{N}]"), build_fact(test=starts_with))
        )
    return cell_facts


def _explain_rounded_scaling(cell: Cell, factor: Column) -> Column:
    """Detect a whole-percent change whose result was rounded to two decimals, making the factor inexact."""
    rounded_factor = F.round(factor, 2)
    is_explained = (
        F.abs(cell.old.cast("double") * rounded_factor - cell.new)
        <= 0.005 + 10**-DECIMALS
    )
    text = concat(
        lit(f"round({cell.name} * "), format_double(rounded_factor), lit(", 2)")
    )
    return when(is_explained & (rounded_factor != rint(rounded_factor)), text)


def _is_number(cell: Cell) -> bool:
    return isinstance(cell.data_type, NumericType)


def _format_rounded_number(number: Column) -> Column:
    return format_double(F.round(number, DECIMALS))


def _format_literal(text: Column, data_type: DataType) -> Column:
    return text if isinstance(data_type, NumericType | BooleanType) else quote(text)
