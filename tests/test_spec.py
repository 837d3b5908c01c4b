"""Tests for loading and validating the column spec."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from celltrail import SpecError, TableSpec, load_spec, load_specs
from celltrail.operators.frames import literal_frame
from celltrail.operators.key_discovery import discover_keys
from celltrail.operators.spec_tools import evaluate_drafts
from celltrail.spec import SPEC_SCHEMA
from tests.helpers import assert_same_rows, make_feed

KEY = ("t", "k", 1, True, False)
TRACKED = ("t", "a", 2, False, False)


def test_load_specs_ignores_row_order_and_table_name_case(spark):
    rows = [
        ("T", "z", 3, False, False),
        ("t", "k", 2, True, False),
        ("t", "n", 4, False, True),
        ("t", "a", 1, False, False),
    ]
    assert load_specs(literal_frame(spark, rows, SPEC_SCHEMA)) == {
        "t": TableSpec("t", ["k"], ["a", "z"], ["n"], order=["a", "k", "z"])
    }


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([], "not listed"),
        ([TRACKED], "no key"),
        ([KEY, ("t", "a", 2, False, True)], "no tracked"),
        ([("t", "k", 1, True, True), TRACKED], "ignored key"),
        ([KEY, TRACKED, ("t", "A", 3, False, True)], "repeated"),
        ([KEY, ("t", "a", 2, None, False)], "null"),
        ([KEY, TRACKED, ("t", "gone", 3, False, True)], "unknown"),
        ([KEY, ("t", "_commit_version", 2, False, False)], "unknown"),
    ],
)
def test_invalid_spec_error_includes_table_and_reason(spark, rows, problem):
    with pytest.raises(SpecError, match=f"table 't'.*{problem}"):
        load_spec(literal_frame(spark, rows, SPEC_SCHEMA), "t").checked_against(
            make_feed(spark, "k int, a int")
        )


def test_load_spec_ignores_errors_in_other_tables(spark):
    spec_df = literal_frame(
        spark, [KEY, TRACKED, ("broken", "a", 1, False, False)], SPEC_SCHEMA
    )
    assert load_spec(spec_df, "T").tracked == ["a"]
    with pytest.raises(SpecError, match="broken"):
        load_specs(spec_df)


def test_evaluate_drafts_returns_empty_result_without_valid_drafts(spark):
    drafts_df = literal_frame(spark, [(1, *KEY)], f"draft_id long, {SPEC_SCHEMA}")
    result_df = evaluate_drafts(drafts_df, {"t": make_feed(spark, "k int, a int")})
    assert result_df.columns == ["draft_id", "table_name", "variable", "changed_pairs"]
    assert result_df.isEmpty()


@pytest.mark.parametrize("share", [Fraction(1), Fraction(9, 10)])
def test_discover_keys_matches_brute_force_search(spark, share):
    rng, columns = random.Random(0), "abcde"
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (0, 1, 5, 12, 60))
        for _ in range(120)
    ] * 2
    distinct_counts = {
        indices: len({tuple(row[i] for i in indices) for row in rows})
        for size in range(1, 6)
        for indices in combinations(range(5), size)
    }
    superkeys = [
        indices
        for indices, count in distinct_counts.items()
        if count >= share * len(set(rows))
    ]
    expected = [
        (",".join(columns[i] for i in indices), len(indices), distinct_counts[indices])
        for indices in superkeys
        if not any(set(other) < set(indices) for other in superkeys)
    ]
    df = literal_frame(spark, rows, ", ".join(f"{name} int" for name in columns))
    assert_same_rows(discover_keys(df, list(columns), share), expected)
