"""Test that estimates and samples match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from celltrail.operators.activity import sample_changes
from celltrail.operators.frames import literal_frame
from celltrail.operators.sketches import (
    build_daily_key_sketches,
    estimate_keys_between,
    estimate_snapshot_overlap,
)
from celltrail.queries import activity, get_equivalent_sql, estimates, history
from celltrail.queries.school import STUDENTS, student_feed, read_student_updates
from tests.helpers import assert_same_rows, open_tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def exact(data_root):
    """Return a function that runs SQL on the test tables and a ``changes`` view of per-update cell changes."""
    connection = open_tables(data_root / "sf0.01")
    connection.sql("SET TimeZone = 'UTC'")
    connection.sql(get_equivalent_sql(history.cell_audit_log)).filter(
        "old_value <> new_value"
    ).create_view("changes")
    return lambda sql: connection.sql(sql).fetchall()


def test_estimates_distinct_keys_per_period(spark, data_dir, exact):
    period_expr = "unnest([strftime(_commit_timestamp, '%Y-%m-%d'), strftime(_commit_timestamp, '%Y-%m'), 'all'])"
    subquery = (
        f"SELECT {period_expr} AS period, * FROM student_feed WHERE id IS NOT NULL"
    )
    counts = exact(
        f"SELECT period, _change_type, count(DISTINCT id) FROM ({subquery}) GROUP BY ALL"
    )
    expected = {row[:2]: row[2] for row in counts}
    estimated = {
        row[:2]: row[2]
        for row in estimates.approx_changed_keys(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_estimates_distinct_keys_in_date_range_from_sketches(spark, data_dir, exact):
    sketches = build_daily_key_sketches(student_feed(spark, data_dir), ["id"])
    date_filter = "_commit_timestamp::DATE BETWEEN '2024-03-09' AND '2024-08-01'"
    expected = dict(
        exact(
            f"SELECT _change_type, count(DISTINCT id) FROM student_feed WHERE {date_filter} GROUP BY ALL"
        )
    )
    estimated = dict(
        estimate_keys_between(sketches, date(2024, 3, 9), date(2024, 8, 1)).collect()
    )
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_estimates_change_magnitude_quantiles(spark, data_dir, exact):
    magnitudes_expr = "list_sort(list(abs(new_value::DOUBLE - old_value::DOUBLE)))"
    groups = exact(
        f"SELECT date_trunc('month', commit_time)::DATE, variable, {magnitudes_expr} FROM changes GROUP BY ALL"
    )
    estimated = {
        row[:2]: row
        for row in estimates.approx_change_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(groups)
    for month, variable, magnitudes in groups:
        row, tolerance = estimated[month, variable], 0.01 * len(magnitudes) + 1
        assert row.changes == len(magnitudes)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in magnitudes
            assert (
                bisect_left(magnitudes, value) + 1 - tolerance
                <= quantile * len(magnitudes)
                <= bisect_right(magnitudes, value) + tolerance
            )


def test_estimates_hot_keys(spark, data_root):
    connection = open_tables(data_root / "sf0.1")
    counts = dict(
        connection.sql(
            "SELECT id, count(*) FROM student_feed WHERE id IS NOT NULL GROUP BY id"
        ).fetchall()
    )
    total = sum(counts.values())
    estimated = dict(
        estimates.approx_hot_keys(spark, str(data_root / "sf0.1")).collect()
    )
    assert {
        key for key, count in counts.items() if count >= 0.002 * total
    } <= estimated.keys()
    for key, estimate in estimated.items():
        assert abs(estimate - counts[key]) <= 0.001 * total <= counts[key]


def test_estimates_snapshot_difference(spark, data_dir, exact):
    columns = "profile_id, email, credits, balance, active"
    old, new = (
        set(exact(f"SELECT {columns} FROM profiles_{side}")) for side in ("old", "new")
    )
    expected = (len(old - new), len(new - old), len(old & new))
    estimated = tuple(estimates.approx_snapshot_difference(spark, data_dir).first())
    assert estimated == pytest.approx(expected, abs=0.05 * len(old | new))


def test_sketches_distinguish_nulls_in_different_columns(spark):
    old = literal_frame(spark, [(1, None), (2, 2)], "a int, b int")
    new = literal_frame(spark, [(None, 1), (2, 2)], "a long, b long")
    assert_same_rows(estimate_snapshot_overlap(old, new, ["a", "b"]), [(1, 1, 1)])


def test_sample_is_uniform_deterministic_subset_of_changes(spark, data_dir, exact):
    sample = activity.change_review_sample(spark, data_dir).collect()
    for name in STUDENTS.tracked:
        changes = exact(
            f"SELECT id, version, old_value || ' -> ' || new_value FROM changes WHERE variable = '{name}'"
        )
        sampled_changes = {
            (row.id, row.version, row.value) for row in sample if row.variable == name
        }
        assert len(sampled_changes) == 200
        assert sampled_changes <= set(changes)
        assert {row.population for row in sample if row.variable == name} == {
            len(changes)
        }
        for column_index in (0, 1):
            sampled, population = (
                sorted(row[column_index] for row in rows)
                for rows in (sampled_changes, changes)
            )
            cdf_diffs = [
                bisect_left(sampled, x) / len(sampled)
                - bisect_left(population, x) / len(population)
                for x in population
            ]
            assert max(map(abs, cdf_diffs)) <= 0.15
    assert_same_rows(
        sample_changes(
            read_student_updates(spark, data_dir).repartition(7), STUDENTS, 200
        ),
        sample,
    )
