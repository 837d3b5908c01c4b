"""Tests that compare each built-in query with its equivalent SQL on ordinary, messy and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from celltrail.operators.layouts import RUN_TIME
from celltrail.queries import all_queries, get_equivalent_sql
from tests.helpers import assert_same_rows, open_tables
from tests.messy_school import write_empty_school, write_messy_school

QUERIES = all_queries()
MAX_CONCURRENT_QUERIES = 6
STARTED_AT = datetime.now(UTC)
TIMESTAMPED_QUERIES = {
    "feed_change_report",
    "snapshot_change_report",
    "managed_table_cycle",
    "reader_options_report",
}


@pytest.fixture(scope="module", params=["ordinary", "messy", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> Path:
    if request.param == "ordinary":
        return data_root / "sf0.001"
    target = tmp_path_factory.mktemp(request.param)
    if request.param == "messy":
        write_messy_school(data_root / "sf0.001", target, seed=1)
    else:
        write_empty_school(data_root / "sf0.001", target)
    return target


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each uses only one core on tables this small."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), str(data_dir)).toArrow()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(run_query, name) for name in QUERIES if name in selected
        }
        pool.shutdown(cancel_futures=True)


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, ignoring timestamp time zones."""
    return [(field.name, str(field.type).partition("tz=")[0]) for field in table.schema]


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_equivalent_sql(results, data_dir, data_root, name):
    actual = results[name].result()
    assert actual.num_rows or not data_dir.is_relative_to(data_root)
    if name in TIMESTAMPED_QUERIES:
        run_times = set(actual[RUN_TIME].to_pylist())
        assert actual.column_names[-1] == RUN_TIME
        assert len(run_times) <= 1 and all(
            STARTED_AT <= time <= datetime.now(UTC) for time in run_times
        )
        actual = actual.drop_columns(RUN_TIME)
    if sql := get_equivalent_sql(QUERIES[name]):
        expected = open_tables(data_dir).sql(sql).to_arrow_table()
        assert get_column_types(actual) == get_column_types(expected)
        assert_same_rows(actual, expected)
