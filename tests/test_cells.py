"""Test cell value comparison and formatting."""

import os
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, timestamp_micros

from celltrail.functions.cells import (
    Cell,
    arrow,
    changed,
    changed_beyond,
    difference,
    format_value,
)
from celltrail.functions.nested import differing_leaves
from celltrail.functions.times import parse_plain_timestamp, utc_day
from celltrail.operators.frames import literal_frame
from celltrail.operators.snapshots import diff_text_spans
from tests.helpers import assert_same_rows

NAN, INFINITY = float("nan"), float("inf")


def evaluate_cell_function(spark, function, data_type, old, new):
    df = literal_frame(spark, [(old, new)], f"old {data_type}, new {data_type}")
    return df.select(
        function(Cell("c", df.schema["old"].dataType, df.old, df.new))
    ).first()[0]


@pytest.mark.parametrize(
    ("data_type", "old", "new", "text"),
    [
        ("long", -1, 2**62, f"-1 -> {2**62}"),
        ("double", 5.0, 1e7, "5.0 -> 1.0E7"),
        ("double", -0.0, 0.0001, "-0.0 -> 1.0E-4"),
        ("double", NAN, -INFINITY, "NaN -> -Infinity"),
        ("double", 2e23, -1e-7, "2.0E23 -> -1.0E-7"),
        ("decimal(12,2)", Decimal("-35.50"), Decimal(0), "-35.50 -> 0.00"),
        ("string", "", "a -> b", " -> a -> b"),
        ("boolean", True, False, "true -> false"),
        ("date", date(2024, 3, 9), None, "2024-03-09 -> NULL"),
        (
            "timestamp",
            datetime(2024, 11, 3, 4, 0, 0, 120000, UTC),
            None,
            "2024-11-03 04:00:00.12 -> NULL",
        ),
        ("binary", b"\x00\xff", b"", "00FF -> "),
        ("array<int>", [1, None], [], "[1,null] -> []"),
        ("struct<x:int>", {"x": None}, {"x": 1}, '{"x":null} -> {"x":1}'),
    ],
)
def test_formats_values_as_text(spark, data_type, old, new, text):
    assert evaluate_cell_function(spark, arrow, data_type, old, new) == text


@pytest.mark.parametrize(
    ("data_type", "old", "new"),
    [
        ("double", NAN, NAN),
        ("double", -0.0, 0.0),
        ("int", None, 1),
        ("map<string,int>", {"a": 1, "b": 2}, {"b": 2, "a": 1}),
        (
            "array<struct<m:map<int,int>>>",
            [{"m": [(1, 1), (2, 2)]}],
            [{"m": [(2, 2), (1, 1)]}],
        ),
    ],
)
def test_changed_ignores_equivalent_values_and_nulls(spark, data_type, old, new):
    assert not evaluate_cell_function(spark, changed, data_type, old, new)


def test_doubles_use_shortest_round_trip_representation(spark):
    def count_significant_digits(text):
        return len(text.lower().partition("e")[0].replace(".", "").strip("-0"))

    rng = random.Random(0)
    numbers = [rng.uniform(-10, 10) * 10.0 ** rng.randint(-30, 30) for _ in range(3000)]
    df = literal_frame(spark, zip(numbers), "x double")
    for number, text in df.select(
        "x", format_value(df.x, df.schema["x"].dataType)
    ).collect():
        assert float(text) == number
        assert count_significant_digits(text) == count_significant_digits(
            repr(number)
        ), text


@pytest.mark.parametrize(
    ("old", "new", "counts"),
    [
        (1.0, 1.4, False),
        (1.0, 1.6, True),
        (NAN, NAN, False),
        (NAN, 1.0, True),
        (INFINITY, INFINITY, False),
    ],
)
def test_changed_beyond_applies_tolerance(spark, old, new, counts):
    assert (
        evaluate_cell_function(spark, changed_beyond(0.5), "double", old, new) == counts
    )


def test_integer_difference_does_not_overflow(spark):
    assert (
        evaluate_cell_function(spark, difference, "long", -(2**63), 2**63 - 1)
        == 2.0**64
    )
    assert evaluate_cell_function(spark, difference, "long", 2**62, 2**62 + 1) == 1.0


def test_finds_differing_leaves_at_any_depth(spark):
    old = [{"m": [("a", [1, 2])]}]
    new = [{"m": [("a", [1, 3]), ("b", None)]}, {"m": [("c", [4])]}]
    leaves = evaluate_cell_function(
        spark, differing_leaves, "array<struct<m:map<string,array<int>>>>", old, new
    )
    assert leaves == [("c[0].m[a][1]", "2", "3"), ("c[1].m[c][0]", None, "4")]


def test_text_spans_are_minimal_and_reconstruct_new_text(spark):
    rng = random.Random(0)
    old_texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 2, 7, 64, 30_000])))
        for _ in range(150)
    ]
    edit_ranges = [sorted(rng.choices(range(len(text) + 1), k=2)) for text in old_texts]
    new_texts = [
        text[:a] + rng.choice(["", "a", "😁b"]) + text[b:]
        for text, (a, b) in zip(old_texts, edit_ranges, strict=True)
    ]
    old, new = (
        literal_frame(spark, enumerate(texts), "k int, text string")
        for texts in (old_texts, new_texts)
    )
    spans = diff_text_spans(old, new, ["k"], "text").collect()

    assert {span.k for span in spans} == {
        k for k, text in enumerate(old_texts) if text != new_texts[k]
    }
    for k, start, removed, added in spans:
        assert start - 1 == len(os.path.commonprefix([old_texts[k], new_texts[k]]))
        assert (
            old_texts[k][: start - 1] + added + old_texts[k][start - 1 + len(removed) :]
            == new_texts[k]
        )
        assert removed[-1:] != added[-1:]


def test_timestamp_parsing_requires_exact_format_and_valid_values(spark):
    invalid_texts = [
        "2024-02-30 00:00:00",
        "2024-5-5 00:00:00",
        "2024-05-05",
        "2024-05-05 24:00:00",
        "2024-05-05 00:00:00\n",
    ]
    df = literal_frame(
        spark, zip([*invalid_texts, "2024-03-10 02:30:00"]), "text string"
    )
    expected = [(None,)] * len(invalid_texts) + [
        (datetime(2024, 3, 10, 2, 30, tzinfo=UTC),)
    ]
    assert_same_rows(df.select(parse_plain_timestamp(col("text"))), expected)


def test_utc_day_handles_pre_epoch_timestamps(spark):
    df = literal_frame(spark, [(-1,), (0,)], "micros long")
    assert_same_rows(
        df.select(utc_day(timestamp_micros("micros"))),
        [(date(1969, 12, 31),), (date(1970, 1, 1),)],
    )
