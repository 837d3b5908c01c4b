"""Helpers for building small synthetic test corpora."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from celltrail.operators.frames import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "?!",
    "é\u00a0😀 \x00 ẞ\u2028İ",
    "1 2 3",
]

# Names that the operators use for their temporary columns.
INTERNAL_COLUMN_NAMES = (
    "key",
    "row",
    "spans",
    "node",
    "label",
    "shard",
    "block",
    "draw",
    "start",
    "value",
    "_lookup_0",
    "a.b",
)


def make_unique_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(6, 9)))
        for _ in range(count)
    ]


def make_prose(rng: random.Random, word_count: int) -> str:
    """Generate text that passes the quality rules."""
    indexed_words = enumerate(make_unique_words(rng, word_count))
    return " ".join(
        word if i % 4 else rng.choice(["the", "of", "and"]) for i, word in indexed_words
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_frame(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with operator columns, using each column's name as its value."""
    return df.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_clashing_columns_survive(rows: list) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
