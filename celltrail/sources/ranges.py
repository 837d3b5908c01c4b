"""A range of a table's history, by version or by commit timestamp."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from celltrail.feed import COMMIT_TIME, VERSION
from celltrail.functions.times import to_instant

Bound = int | str | datetime


class RangeError(ValueError):
    """Raised when the bounds do not describe a valid range of commits."""


@dataclass(frozen=True, init=False)
class ChangeRange:
    """An inclusive range of versions or timestamps. Without an end, it extends to the latest commit.

    Timestamps are datetimes or strings like ``2024-05-05 00:00:00``, in UTC unless they specify a time
    zone. The bounds need not match existing commits, and a range without commits selects no rows.
    """

    start: int | datetime
    end: int | datetime | None

    def __init__(self, start: Bound | None, end: Bound | None = None):
        if start is None:
            raise RangeError("a range needs a start")
        if end is not None and isinstance(start, int) != isinstance(end, int):
            raise RangeError(f"cannot mix a version and a time: {start!r} and {end!r}")
        object.__setattr__(self, "start", _parse_bound(start))
        object.__setattr__(self, "end", None if end is None else _parse_bound(end))
        if self.end is not None and self.start > self.end:
            raise RangeError(f"the start {start!r} lies after the end {end!r}")

    @property
    def by_time(self) -> bool:
        """Whether the bounds are timestamps rather than versions."""
        return isinstance(self.start, datetime)

    def condition(self) -> Column:
        """Return the range filter, using only comparisons with literals to allow predicate pushdown."""
        range_col = col(COMMIT_TIME if self.by_time else VERSION)
        return (
            range_col >= self.start
            if self.end is None
            else range_col.between(self.start, self.end)
        )


def select_changes(
    feed: DataFrame, start: Bound | None, end: Bound | None = None
) -> DataFrame:
    """Filter a change feed to the rows within a ``ChangeRange``."""
    return feed.filter(ChangeRange(start, end).condition())


def _parse_bound(bound: Bound) -> int | datetime:
    if isinstance(bound, bool) or not isinstance(bound, Bound):
        raise RangeError(f"{bound!r} is neither a version nor a time")
    if isinstance(bound, int):
        return bound
    try:
        return to_instant(bound)
    except ValueError as error:
        raise RangeError(f"unreadable time {bound!r}: {error}") from error
