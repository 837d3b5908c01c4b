"""Reference columns whose names may contain dots, spaces or backticks, and combine conditions."""

import json
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    from_json,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)


def quote_identifier(*path: str) -> str:
    """Backtick-quote a name or nested field path so that Spark treats each part literally."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in path)


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote each column name."""
    return [quote_identifier(name) for name in names]


def column(*path: str) -> Column:
    """Reference a column or struct field by its literal name."""
    return expr(quote_identifier(*path))


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the named columns into a struct."""
    return struct(*quote_identifiers(names))


def struct_field_paths(struct_col: str, names: Iterable[str]) -> list[str]:
    """Return quoted paths to the named fields of a struct column, for use in ``select``."""
    return [quote_identifier(struct_col, name) for name in names]


def literal_array(values: Iterable[str | float], element_type: str) -> Column:
    """Build a constant array from a single JSON literal, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true if all conditions are true."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    indicators = [when(condition, 1).otherwise(0) for condition in conditions]
    return _tree_reduce(operator.add, indicators or [lit(0)])


def has_non_null_key(keys: Iterable[str]) -> Column:
    """Return true if all key columns are non-null."""
    return all_of(isnotnull(quote_identifier(key)) for key in keys)


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce expressions as a balanced tree, since chaining hundreds of columns overflows the stack."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return combine(
        _tree_reduce(combine, exprs[:middle]), _tree_reduce(combine, exprs[middle:])
    )
