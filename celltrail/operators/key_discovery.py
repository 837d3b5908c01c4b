"""Propose keys for a table: the smallest sets of columns that nearly identify its rows."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import batched, combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping_id

from celltrail.functions.columns import quote_identifiers
from celltrail.operators.frames import literal_frame
from celltrail.scratch import materialize

# Each column set multiplies the rows that one job expands, so sets are counted this many at a time.
COLUMN_SETS_PER_JOB = 16


def discover_keys(
    table: DataFrame, candidates: Sequence[str], share: Fraction = Fraction(99, 100)
) -> DataFrame:
    """The minimal sets of candidates whose distinct values reach ``share`` of those of all candidates.

    Sets are counted exactly, smallest first. A set is not counted if it holds a key already found,
    or if the counts of its parts prove it too coarse. The search ends as soon as no set that is free
    of found keys can qualify.
    """
    rows = materialize(table.select(*quote_identifiers(candidates)).distinct())
    needed = math.ceil(share * rows.count())
    at_most: dict[tuple[str, ...], int] = {}
    found: dict[tuple[str, ...], int] = {}

    for size in range(1, len(candidates) + 1):
        open_sets = [
            names
            for names in combinations(candidates, size)
            if not _contains_any_key(names, found)
        ]
        at_most |= {
            names: _distinct_count_upper_bound(names, at_most, needed)
            for names in open_sets
        }
        to_count = [names for names in open_sets if at_most[names] >= needed]
        # All that is left to try lies within these columns, so their count bounds every later set.
        remaining = tuple(
            name for name in candidates if any(name in names for names in open_sets)
        )
        if not remaining:
            break
        if not to_count:
            continue
        counts = _count_distinct(rows, {*to_count, remaining})
        if counts[remaining] < needed:
            break
        at_most |= counts
        found |= {names: counts[names] for names in to_count if counts[names] >= needed}

    return literal_frame(
        table.sparkSession,
        [(",".join(names), len(names), count) for names, count in found.items()],
        "key_columns string, column_count int, distinct_values long",
    )


def _contains_any_key(
    names: Sequence[str], keys: Mapping[tuple[str, ...], int]
) -> bool:
    return any(set(key) <= set(names) for key in keys)


def _distinct_count_upper_bound(
    names: tuple[str, ...], at_most: Mapping[tuple[str, ...], int], unknown: int
) -> int:
    """A set has no more distinct values than the product of one column's and the others'."""
    if len(names) == 1:
        return unknown
    return min(
        at_most[(name,)] * at_most[tuple(other for other in names if other != name)]
        for name in names
    )


def _count_distinct(
    rows: DataFrame, column_sets: set[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    """The exact number of distinct values of each set of columns, null being a value."""
    counts = dict.fromkeys(column_sets, 0)
    bits = {name: 1 << place for place, name in enumerate(reversed(rows.columns))}
    for batch in batched(sorted(column_sets), COLUMN_SETS_PER_JOB):
        # A grouping id has one bit for each column that its set leaves out.
        by_id = {
            sum(bit for name, bit in bits.items() if name not in names): names
            for names in batch
        }
        groups = rows.groupingSets(
            [quote_identifiers(names) for names in batch],
            *quote_identifiers(rows.columns)
        )
        sizes = groups.agg(grouping_id().alias("_set")).groupBy("_set").count()
        counts |= {by_id[set_id]: count for set_id, count in sizes.collect()}
    return counts
