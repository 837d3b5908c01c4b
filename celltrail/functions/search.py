"""Binary search as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    endswith,
    least,
    lit,
    sequence,
    startswith,
    when,
)


def binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the largest ``n`` from 1 to ``limit`` that satisfies ``predicate``, or 0 if none does.

    ``predicate`` must be monotonic: true up to some ``n`` and never after it. The result is built one bit
    at a time, most significant first, so the predicate is evaluated about ``log2(limit)`` times per row.
    """
    highest_bit = F.length(F.bin(limit)) - 1

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.pow(2.0, bit).cast("int")
        return (
            when(candidate > limit, acc)
            .when(predicate(candidate), candidate)
            .otherwise(acc)
        )

    return aggregate(sequence(highest_bit, lit(0)), lit(0), try_set_bit)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two strings in code points."""
    max_length = least(F.length(left), F.length(right))
    return binary_search_max(
        max_length, lambda length: startswith(left, F.left(right, length))
    )


def common_suffix_length(left: Column, right: Column, offset: Column) -> Column:
    """Return the common suffix length in code points, ignoring the first ``offset`` of each string."""
    max_length = least(F.length(left), F.length(right)) - offset
    return binary_search_max(
        max_length, lambda length: endswith(left, F.right(right, length))
    )
