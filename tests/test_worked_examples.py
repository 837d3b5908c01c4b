"""Tests that compare query results on a small synthetic change history with hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from celltrail.queries import all_queries
from tests.helpers import assert_same_rows, delete, insert, commit_time_of, update


def student(student_id, grade, age=20):
    return student_id, "Ada", grade, 2020, age


def make_enrollment(student_id):
    return student_id, "ART-1", *[None] * 6


# Version 30, on the second day, is the faulty commit.
TABLES = {
    "student_feed": [
        *(
            image
            for key in (1, 2, 3, 4)
            for image in insert(1, student(key, float(key)))
        ),
        *update(30, student(1, 1.0), student(1, 10.0)),
        *update(30, student(2, 2.0), student(2, 20.0, age=None)),
        *delete(31, student(3, 3.0)),
        *update(80, student(2, 20.0, age=None), student(2, 2.0, age=None)) * 2,
        *update(81, student(4, 4.0), student(5, 4.0)),
        *update(82, student(5, 4.0), student(5, 4.5)),
    ],
    "commit_log": [
        ("students", version, commit_time_of(version), "UPDATE", user, is_faulty)
        for version, user, is_faulty in [
            (1, "loader", False),
            (30, "script", True),
            (80, "clerk", None),
        ]
    ],
    "enrollment_feed": [
        *insert(0, make_enrollment(4)),
        *insert(29, make_enrollment(2)),
        *insert(30, make_enrollment(1)),
        *insert(31, make_enrollment(3)),
        *insert(32, make_enrollment(9)),
        *delete(33, make_enrollment(4)),
    ],
    "student_copy": [
        student(1, 1.0),
        student(2, 2.0),
        student(2, 2.0),
        student(3, 3.0),
        student(None, 0.0),
    ],
    "student_intake": [
        (1, *student(1, 7.0, age=21), False, commit_time_of(5)),
        (2, *student(1, 8.0), False, commit_time_of(4)),
        (3, *student(2, 9.0, age=22), None, None),
        (4, *student(3, 9.0), False, commit_time_of(1)),
    ],
}

EXPECTED = {
    "undo_faulty_commits": [
        (1, "grade", 30, "10.0", "1.0"),
        (2, "age", 30, None, "20"),
    ],
    "merge_conflicts": [
        (1, "grade", "1.0", "7.0", "10.0"),
        (2, "age", "20", "22", None),
    ],
    "cell_blame": [
        (1, "grade", "10.0", 30, "script"),
        (1, "year", "2020", 1, "loader"),
        (1, "age", "20", 1, "loader"),
        (2, "grade", "2.0", 80, "clerk"),
        (2, "year", "2020", 1, "loader"),
        (2, "age", None, 30, "script"),
        (5, "grade", "4.5", 82, None),
        (5, "year", "2020", 81, None),
        (5, "age", "20", 81, None),
    ],
    "orphaned_references": [(3, "ART-1", "gone", 31), (9, "ART-1", "unknown", None)],
    "point_in_time_lookup": [
        (4, "ART-1", commit_time_of(0), False, None, None, None),
        (2, "ART-1", commit_time_of(29), True, 2.0, 2020, 20),
        (1, "ART-1", commit_time_of(30), True, 10.0, 2020, 20),
        (3, "ART-1", commit_time_of(31), False, None, None, None),
        (9, "ART-1", commit_time_of(32), False, None, None, None),
    ],
    "copy_reconciliation": [
        (1, "different", 1, "grade"),
        (2, "repeated", 2, None),
        (3, "extra", 1, None),
        (5, "missing", 0, None),
    ],
    "daily_table_size": [
        (date(2024, 1, 1), 4, 4, 0),
        (date(2024, 1, 2), 3, 0, 1),
        (date(2024, 1, 3), 3, 0, 0),
        (date(2024, 1, 4), 3, 1, 1),
    ],
    "reverted_changes": [(2, "grade", 30, 80, "2.0 -> 20.0")],
    "diff_across_key_changes": [(4, 5, "4.0 -> 4.5", "", "")],
}


@pytest.fixture(scope="module")
def results(spark, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), schema=schema),
            data_dir / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        query_results = pool.map(
            lambda name: all_queries()[name](spark, str(data_dir)).toArrow(), EXPECTED
        )
        return dict(zip(EXPECTED, query_results, strict=True))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])
