"""Recursively diff the leaf values of structs, arrays and maps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    concat,
    flatten,
    lit,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from celltrail.functions.cells import Cell, format_value, same


def differing_leaves(cell: Cell) -> Column:
    """Return an array of ``(path, old_value, new_value)`` with one entry per differing leaf.

    Paths look like ``address.town``, ``tags[0]`` and ``quotas[disk]``, and nest to any depth. A leaf
    that is missing or has a null parent is treated as null. Comparison is null-safe.
    """
    return _diff_leaves(lit(cell.name), cell.old, cell.new, cell.data_type)


def _diff_leaves(path: Column, old: Column, new: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return concat(
            *[_diff_struct_field(path, old, new, field) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return _diff_array(path, old, new, data_type)
    if isinstance(data_type, MapType):
        return _diff_map(path, old, new, data_type)
    leaf_diff = struct(
        path.alias("path"),
        format_value(old, data_type).alias("old_value"),
        format_value(new, data_type).alias("new_value"),
    )
    return when(same(old, new, data_type), array()).otherwise(array(leaf_diff))


def _diff_struct_field(
    path: Column, old: Column, new: Column, field: StructField
) -> Column:
    field_path = concat(path, lit(f".{field.name}"))
    return _diff_leaves(field_path, old[field.name], new[field.name], field.dataType)


def _diff_array(path: Column, old: Column, new: Column, data_type: ArrayType) -> Column:
    def diff_element(pair: Column, index: Column) -> Column:
        element_path = _subscript(path, index.cast("string"))
        return _diff_leaves(
            element_path, pair["old"], pair["new"], data_type.elementType
        )

    element_pairs = zip_with(
        _or_empty(old),
        _or_empty(new),
        lambda x, y: struct(x.alias("old"), y.alias("new")),
    )
    return flatten(transform(element_pairs, diff_element))


def _diff_map(path: Column, old: Column, new: Column, data_type: MapType) -> Column:
    def diff_entry(key: Column) -> Column:
        entry_path = _subscript(path, format_value(key, data_type.keyType))
        return _diff_leaves(
            entry_path,
            try_element_at(old, key),
            try_element_at(new, key),
            data_type.valueType,
        )

    keys = array_union(_or_empty(map_keys(old)), _or_empty(map_keys(new)))
    return flatten(transform(keys, diff_entry))


def _subscript(path: Column, index: Column) -> Column:
    return concat(path, lit("["), index, lit("]"))


def _or_empty(values: Column) -> Column:
    return coalesce(values, array())
