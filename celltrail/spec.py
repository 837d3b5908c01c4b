"""The column spec: which columns identify a table's rows, and which are compared.

The spec is stored as a table with one row per listed column (``SPEC_SCHEMA``). A listed column that
is neither a key nor ignored is tracked. Unlisted columns have no effect on a report.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lower

from celltrail.feed import table_columns, value_columns

SPEC_SCHEMA = "table_name string, column_name string, column_pos int, is_key boolean, is_ignore boolean"

# Specs are collected to the driver to build query plans. A larger table is assumed not to be a spec.
MAX_SPEC_ROWS = 200_000


class SpecError(ValueError):
    """Raised when a table's column spec is invalid."""

    def __init__(self, table: str | None, reason: str):
        super().__init__(f"invalid column spec for table {table!r}: {reason}")


@dataclass(frozen=True)
class TableSpec:
    """One table's keys, tracked columns and ignored columns.

    ``order`` sets the order of keys and tracked columns in a wide report; keys come first if it
    is omitted.
    """

    table: str
    keys: Sequence[str]
    tracked: Sequence[str]
    ignored: Sequence[str] = ()
    order: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.keys:
            raise SpecError(self.table, "no key column")
        if not self.tracked:
            raise SpecError(self.table, "no tracked column")
        name_counts = Counter(name.lower() for name in self.listed)
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise SpecError(self.table, f"repeated columns {duplicates}")

    @property
    def listed(self) -> list[str]:
        """All columns listed in the spec."""
        return [*self.keys, *self.tracked, *self.ignored]

    @property
    def reported(self) -> list[str]:
        """Keys and tracked columns, in report order."""
        return list(self.order or [*self.keys, *self.tracked])

    @classmethod
    def from_schema(
        cls, table: str, df: DataFrame, keys: Sequence[str], ignored: Sequence[str] = ()
    ) -> Self:
        """Build a spec that tracks every column of a table or feed except keys and ignored columns."""
        return cls(
            table, keys, value_columns(df, [*keys, *ignored]), ignored
        ).checked_against(df)

    @classmethod
    def from_rows(cls, table: str, rows: Sequence[Row]) -> Self:
        """Build one table's spec from its rows of the spec table, in any order."""
        if any(None in (row.column_name, row.is_key, row.is_ignore) for row in rows):
            raise SpecError(table, "a column name or flag is null")
        if ignored_keys := [
            row.column_name for row in rows if row.is_key and row.is_ignore
        ]:
            raise SpecError(table, f"ignored key columns {ignored_keys}")
        rows = sorted(rows, key=lambda row: (row.column_pos or 0, row.column_name))
        return cls(
            table,
            keys=[row.column_name for row in rows if row.is_key],
            tracked=[
                row.column_name for row in rows if not row.is_key and not row.is_ignore
            ],
            ignored=[row.column_name for row in rows if row.is_ignore],
            order=[row.column_name for row in rows if not row.is_ignore],
        )

    def checked_against(self, *dfs: DataFrame) -> Self:
        """Validate the spec against the DataFrames and return a copy that uses their column name casing.

        Names are matched case-insensitively. Each column must exist in at least one of the DataFrames.
        """
        resolved_names = {
            name.lower(): name for df in dfs for name in table_columns(df)
        }
        if unknown_cols := [
            name for name in self.listed if name.lower() not in resolved_names
        ]:
            raise SpecError(self.table, f"unknown columns {unknown_cols}")
        column_groups = (self.keys, self.tracked, self.ignored, self.order)
        return type(self)(
            self.table,
            *(
                [resolved_names[name.lower()] for name in names]
                for names in column_groups
            ),
        )


def read_spec_rows(column_spec: DataFrame) -> list[Row]:
    """Collect a spec table to the driver, raising ``ValueError`` if it exceeds ``MAX_SPEC_ROWS``."""
    rows = column_spec.limit(MAX_SPEC_ROWS + 1).collect()
    if len(rows) > MAX_SPEC_ROWS:
        raise ValueError(
            f"the column spec has over {MAX_SPEC_ROWS} rows; load it table by table"
        )
    return rows


def load_specs(column_spec: DataFrame) -> dict[str, TableSpec]:
    """Load all specs, keyed by lowercase table name. Raise ``SpecError`` on the first invalid one."""
    rows_by_table = defaultdict(list)
    for row in read_spec_rows(column_spec):
        if row.table_name is None:
            raise SpecError(None, "the table name is null")
        rows_by_table[row.table_name.lower()].append(row)
    return {
        table: TableSpec.from_rows(table, rows_by_table[table])
        for table in sorted(rows_by_table)
    }


def load_spec(column_spec: DataFrame, table: str) -> TableSpec:
    """Load one table's spec without validating the entries of other tables."""
    rows = read_spec_rows(column_spec.filter(lower("table_name") == table.lower()))
    if not rows:
        raise SpecError(table, "the table is not listed")
    return TableSpec.from_rows(table, rows)
