"""Generate a small school dataset full of edge cases: duplicate and null keys, ties, missing and duplicate rows.

All names, addresses and malformed payloads are synthetic test data.
"""

import json
import random
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from celltrail.feed import (
    CHANGE_TYPE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
)

START = datetime(2024, 1, 1, tzinfo=UTC)
STATIC_TABLES = ("column_spec", "spec_drafts", "report_requests")
TABLES = (
    *STATIC_TABLES,
    *(
        "student_feed",
        "enrollment_feed",
        "gradebook_feed",
        "commit_log",
        "student_copy",
        "student_intake",
    ),
    *("feed_inbox", "profiles_old", "profiles_new", "events", "student_feed_2025"),
)

STUDENT_VALUES = {
    "id": [None, *range(1, 40)],
    "name": [None, "", "Tove", "tove", " Tove", "Zoë", "a -> b"],
    "grade": [None, 0.0, 1.5, 4.7, 6.25, 62.5],
    "year": [None, 2020, 2021, 2022],
    "age": [None, 0, 20, 21, -2_000_000_000, 2_000_000_000],
}
ENROLLMENT_VALUES = {
    "student_id": [None, *range(30, 45)],
    "course_code": [None, "ART-1", "art-1", "ART-1 "],
    "status": [None, "", "applied", "Applied", "enrolled"],
    "fee": [
        None,
        Decimal("0.00"),
        Decimal("-0.50"),
        Decimal("480.00"),
        Decimal("99999999.99"),
    ],
    "paid": [None, True, False],
    "due_on": [None, date(2024, 3, 9), date(2024, 3, 10)],
    "remark": [None, "", "a", "a -> b", "b -> c", "c"],
    "synced_at": [None, START, START + timedelta(microseconds=1)],
}
GRADEBOOK_VALUES = {
    "student_id": [None, *range(1, 30)],
    **{f"mark_{n:03}": [None, 0, 7, 10] for n in (1, 2, 75, 150)},
}
PROFILE_VALUES = {
    "profile_id": [None, *range(1, 90)],
    "full_name": [None, "", "Ada Ek", "ADA EK", "Bo Ek"],
    "email": [None, "", "é@a.example", "É@a.example", " é@A.example ", "é@a.example\t"],
    "credits": [None, 0, 120],
    "balance": [None, Decimal("-35.50"), Decimal("-35.49"), Decimal("-35.48")],
    "rating": [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        1e7,
        0.0001,
        2.603,
        2.6030001,
    ],
    "active": [None, True, False],
    "born_on": [None, date(1969, 12, 31), date(2001, 2, 3)],
    "seen_at": [
        None,
        START,
        datetime(2024, 11, 3, 4, 0, 0, 120000, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ],
    "badge": [None, b"", b"\x00\xff", b"\xab"],
    "tags": [None, [], [None], ["a"], ["a", "b"], ["b", None, "a"]],
    "address": [
        None,
        {},
        {"street": "1 Elm", "zip": 7},
        {"street": "1 Elm", "town": "Oby", "zip": 8},
    ],
    "quotas": [
        None,
        [],
        [("a", None)],
        [("a", 1), ("A", 2)],
        [("A", 2), ("a", 1)],
        [("", 0), ("x]y", 3)],
    ],
    "bio": [
        None,
        "",
        "aaa",
        "aaaa",
        "abab",
        "ab",
        "a😀b",
        "a😁b",
        "é",
        "é",
        "x" * 700 + "y" + "x" * 300,
        "x" * 999,
    ],
    "locker": [None, "A-1"],
    "campus": [None, "North"],
}
EVENT_VALUES = {
    "event_id": [*range(60), 2**40, 2**62],
    "ts": [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 1)],
    "user_id": [None, *range(8)],
    "event_type": [None, "view", "click"],
    "value": [None, 1.5, float("nan")],
}


def write_empty_school(template_dir: Path, output_dir: Path) -> None:
    """Write empty tables using the schemas in ``template_dir``. Static tables are copied unchanged."""
    _write({}, template_dir, output_dir)


def write_messy_school(template_dir: Path, output_dir: Path, seed: int) -> None:
    """Write tables of randomly sampled edge-case values using the schemas in ``template_dir``."""
    rng = random.Random(seed)
    students = _feed(rng, STUDENT_VALUES, ["id"])
    enrollments = _feed(rng, ENROLLMENT_VALUES, ["student_id", "course_code"])
    profiles = _rows(rng, PROFILE_VALUES, 100)
    intake_values = {
        **STUDENT_VALUES,
        "is_deleted": [None, False, False, True],
        "edited_at": ENROLLMENT_VALUES["synced_at"],
    }
    tables = {
        "student_feed": students,
        "student_feed_2025": [
            row | {VERSION: 1, COMMIT_TIME: START} for row in students[:90]
        ],
        "enrollment_feed": enrollments,
        "gradebook_feed": _feed(rng, GRADEBOOK_VALUES, ["student_id"]),
        "commit_log": [
            *_generate_commit_log_rows(rng, "students", students),
            *_generate_commit_log_rows(rng, "enrollments", enrollments),
        ],
        "student_copy": _rows(rng, STUDENT_VALUES, 40) * 2
        + _rows(rng, STUDENT_VALUES, 20),
        "student_intake": [
            {**row, "row_id": n} for n, row in enumerate(_rows(rng, intake_values, 90))
        ],
        "feed_inbox": list(_generate_inbox_rows(rng, students)),
        "profiles_old": profiles + profiles[:10],
        "profiles_new": [_altered(rng, row, PROFILE_VALUES) for row in profiles[5:]]
        + profiles[:3] * 3,
        "events": _rows(rng, EVENT_VALUES, 300),
    }
    _write(tables, template_dir, output_dir)


def _write(tables: dict[str, list[dict]], template_dir: Path, output_dir: Path) -> None:
    for name in TABLES:
        template = pq.read_table(template_dir / f"{name}.parquet")
        table = (
            template
            if name in STATIC_TABLES
            else pa.Table.from_pylist(tables.get(name, []), template.schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _rows(rng: random.Random, values: dict[str, list], count: int) -> list[dict]:
    return [
        {name: rng.choice(options) for name, options in values.items()}
        for _ in range(count)
    ]


def _altered(rng: random.Random, row: dict, values: dict[str, list]) -> dict:
    return row | {
        name: rng.choice(options)
        for name, options in values.items()
        if rng.random() < 0.3
    }


def _feed(
    rng: random.Random, values: dict[str, list], keys: Sequence[str]
) -> list[dict]:
    """Generate a change feed with commits at and adjacent to every five-millionth version, some with tied timestamps."""
    boundary_versions = [
        step * 5_000_000 + offset for step in range(1, 18) for offset in (-1, 0, 1)
    ]
    versions = sorted(
        {1, 2, *boundary_versions, *(rng.randrange(88_000_000) for _ in range(80))}
    )
    key_values = {name: values[name] for name in keys}
    non_key_values = {
        name: options for name, options in values.items() if name not in keys
    }
    table, feed = [], []
    for version in versions:
        images = []
        for action in rng.choices(
            [INSERT, DELETE, "update", "move"], [3, 2, 12, 1], k=rng.randint(1, 12)
        ):
            if action == INSERT or not table:
                table += _rows(rng, values, 1)
                images.append((INSERT, table[-1]))
                continue
            old = table.pop(rng.randrange(len(table)))
            if action == DELETE:
                images.append((DELETE, old))
                continue
            table.append(
                old | _rows(rng, key_values, 1)[0]
                if action == "move"
                else _altered(rng, old, non_key_values)
            )
            images += [(PREIMAGE, old), (POSTIMAGE, table[-1])]
        commit_time = START + timedelta(seconds=version // 100 * 36)
        for change_type, row in images:
            delivery_count = rng.choices([0, 1, 2], [1, 17, 2])[0]
            feed += [
                {
                    **row,
                    CHANGE_TYPE: change_type,
                    VERSION: version,
                    COMMIT_TIME: commit_time,
                }
            ] * delivery_count
    rng.shuffle(feed)
    return feed


def _generate_commit_log_rows(
    rng: random.Random, table_name: str, feed: list[dict]
) -> Iterator[dict]:
    for version, commit_time in sorted(
        {(0, START)} | {(row[VERSION], row[COMMIT_TIME]) for row in feed}
    ):
        if rng.random() < 0.9:
            (entry,) = _rows(
                rng,
                {
                    "user_name": [None, "", "ana", "Ana"],
                    "is_faulty": [None, True, False],
                },
                1,
            )
            yield {
                "table_name": table_name,
                "version": version,
                "committed_at": commit_time,
                "operation": "MERGE",
                **entry,
            }


def _generate_inbox_rows(rng: random.Random, feed: list[dict]) -> Iterator[dict]:
    def with_field(name: str, value: object) -> Callable[[dict], str]:
        return lambda fields: json.dumps(fields | {name: value})

    mutators = [
        lambda fields: None,
        lambda fields: json.dumps(fields)[:-5],
        lambda fields: json.dumps([fields]),
        lambda fields: json.dumps(fields) + "{}",
        lambda fields: json.dumps(dict(reversed(fields.items())), indent=2),
        *(with_field("id", value) for value in ("7", 2**63, 7.5, True)),
        *(with_field("grade", value) for value in ("NaN", 5, 1e30, [])),
        *(with_field("age", value) for value in (2**31, 20.0, "")),
        *(
            with_field(COMMIT_TIME, value)
            for value in ("2024-02-30T00:00:00.000Z", "2024-02-03T00:00:00Z", 5, None)
        ),
        with_field("name", 12),
        with_field(CHANGE_TYPE, "INSERT"),
        with_field(VERSION, None),
        with_field("extra", {"id": "x"}),
    ]
    for line_id, row in enumerate(feed):
        fields = row | {
            COMMIT_TIME: row[COMMIT_TIME].strftime("%Y-%m-%dT%H:%M:%S.000Z")
        }
        payload = (
            rng.choice(mutators)(fields) if rng.random() < 0.3 else json.dumps(fields)
        )
        lag = timedelta(
            microseconds=rng.choice([-1, -1500, 3_600_000_999, 3_600_001_000])
        )
        yield {
            "line_id": line_id,
            "received_at": row[COMMIT_TIME] + lag,
            "payload": payload,
        }
