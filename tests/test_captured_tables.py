"""Test tables with built-in change data capture."""

from contextlib import suppress

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from celltrail import Commit, snapshot
from celltrail.operators.frames import literal_frame
from celltrail.sources import captured
from celltrail.sources.captured import ExternalTable, FolderTable, ManagedTable
from celltrail.sources.catalog import create_database
from tests.helpers import assert_same_rows, insert, commit_time_of, update

SCHEMA = "k int, a int, b int"
ROWS = [(1, 10, 100), (2, 20, 200), (3, None, 300)]


def make_commit(version):
    return Commit(version, commit_time_of(version))


def increment_all_rows(table, version):
    return table.update(lit(True), {"a": col("a") + 1}, make_commit(version))


@pytest.fixture(params=["folder", "external", "managed"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTable(spark, str(tmp_path))
    create_database(spark, request.param, str(tmp_path / "database"))
    name = f"{request.param}.things"
    return (
        ManagedTable(spark, name)
        if request.param == "managed"
        else ExternalTable(spark, name, str(tmp_path / "t"))
    )


def test_change_feed_reconstructs_every_version(spark, table):
    df = literal_frame(spark, ROWS, SCHEMA)
    table.create(df.limit(0), make_commit(0))
    table.insert(df.select("b", "k", "a"), make_commit(1))
    table.update(col("a") > 10, {"A": col("b") + 0.25, "b": col("a")}, make_commit(2))
    table.delete(col("a") == 10, make_commit(5))

    latest_rows = [(2, 200, 20), (3, None, 300)]
    assert table.rows().dtypes == df.dtypes
    assert_same_rows(table.rows(), latest_rows)
    for version, expected in {
        1: ROWS,
        2: [ROWS[0], *latest_rows],
        5: latest_rows,
    }.items():
        assert_same_rows(snapshot(table.changes(), ["k"], version), expected)
    operations = {0: "CREATE TABLE", 1: "WRITE", 2: "UPDATE", 5: "DELETE"}
    assert_same_rows(
        table.history(),
        [
            (version, commit_time_of(version), name)
            for version, name in operations.items()
        ],
    )
    with pytest.raises(ValueError, match="version 5"):
        table.insert(df, make_commit(5))


def test_create_resets_existing_managed_table(spark, folder):
    create_database(spark, "afresh", folder)
    table = ManagedTable(spark, "afresh.things")
    df = literal_frame(spark, ROWS, SCHEMA)
    for _ in range(2):
        table.create(df.limit(0), make_commit(0)).insert(df, make_commit(1))
    assert (table.rows().count(), table.changes().count(), table.history().count()) == (
        3,
        3,
        2,
    )
    assert not spark.catalog.listTables("afresh", "*replaced*")
    description = {row.col_name: row.data_type for row in table.describe().collect()}
    assert description["Type"] == "MANAGED"
    assert "celltrail.captureChanges=true" in description["Table Properties"]


def test_create_backs_up_managed_table_not_owned_by_celltrail(spark, folder):
    create_database(spark, "shared", folder)
    df = literal_frame(spark, ROWS, SCHEMA)
    df.write.saveAsTable("shared.things")
    assert (
        ManagedTable(spark, "shared.things").create(df, make_commit(0)).rows().isEmpty()
    )
    (backup_table,) = spark.catalog.listTables("shared", "things_replaced_*")
    assert_same_rows(spark.table(f"shared.{backup_table.name}"), ROWS)


@pytest.mark.parametrize("steps", range(1, 6))
def test_retry_completes_managed_commit_interrupted_after_any_step(
    spark, folder, monkeypatch, steps
):
    def inject_failure(step):
        def wrapper(*args):
            step(*args)
            completed_steps.append(step)
            if len(completed_steps) == steps:
                raise InterruptedError

        return wrapper

    create_database(spark, f"stopped_{steps}", folder)
    df = literal_frame(spark, ROWS[:1], SCHEMA)
    table = ManagedTable(spark, f"stopped_{steps}.things").create(df, make_commit(0))
    for operation in (
        lambda: table.insert(df, make_commit(1)),
        lambda: increment_all_rows(table, 2),
    ):
        completed_steps = []
        with monkeypatch.context() as patch, suppress(InterruptedError):
            for target, name in (
                (DataFrameWriter, "insertInto"),
                (captured, "drop_table"),
                (captured, "rename_table"),
            ):
                patch.setattr(target, name, inject_failure(getattr(target, name)))
            operation()
        if steps == 1:
            with pytest.raises(ValueError, match="cut short"):
                table.insert(df, make_commit(9))
        operation()
    assert len(completed_steps) == steps
    assert_same_rows(spark.table(table.name), [(1, 11, 100)])
    assert_same_rows(
        table.changes(), insert(1, ROWS[0]) + update(2, ROWS[0], (1, 11, 100))
    )
    assert table.history().count() == 3


def test_retrying_old_commit_keeps_catalog_table_at_latest_version(spark, folder):
    table = ExternalTable(spark, "retried", folder)
    df = literal_frame(spark, ROWS[:1], SCHEMA)
    table.create(df.limit(0), make_commit(0)).insert(df, make_commit(1))
    increment_all_rows(table, 2)
    table.insert(df, make_commit(1))
    assert_same_rows(spark.table("retried"), [(1, 11, 100)])


def test_external_table_can_be_recreated_and_read_by_name_or_path(spark, folder):
    table = ExternalTable(spark, "outside", folder)
    df = literal_frame(spark, ROWS, SCHEMA)
    for _ in range(2):
        table.create(df.limit(0), make_commit(0)).insert(df, make_commit(1))
        table.delete(col("k") > 1, make_commit(2))
        assert_same_rows(spark.table("outside"), ROWS[:1])
        assert_same_rows(spark.read.parquet(table.path_of(1)), ROWS)
        assert table.changes().count() == 5


@pytest.mark.parametrize(
    "schema", ["k int, a int", "k int, a long, b int", f"{SCHEMA}, c int"]
)
def test_insert_rejects_schema_mismatch(spark, folder, schema):
    table = FolderTable(spark, folder).create(
        literal_frame(spark, ROWS, SCHEMA), make_commit(0)
    )
    with pytest.raises(ValueError, match="does not fit"):
        table.insert(literal_frame(spark, [], schema), make_commit(1))


def test_merge_is_idempotent(spark, folder):
    table = FolderTable(spark, folder).create(
        literal_frame(spark, [*ROWS, ROWS[0], (None, 0, 0)], SCHEMA), make_commit(0)
    )
    source = literal_frame(
        spark,
        [
            (1, 11, 100, 2, None),
            (1, 99, 999, 1, True),
            (2, 0, 0, 3, True),
            (3, None, 300, 4, False),
            (4, 40, 400, 5, False),
            (5, 0, 0, 6, True),
            (None, 7, 7, 7, False),
        ],
        f"{SCHEMA}, serial int, remove boolean",
    )
    change_counts = [
        table.merge(
            source, ["k"], ["serial"], col("remove"), make_commit(version)
        ).count()
        for version in (1, 1, 2)
    ]
    assert change_counts == [6, 6, 0]
    assert table.changes().count() == 6
    assert_same_rows(
        table.rows(), [(1, 11, 100), (1, 11, 100), ROWS[2], (4, 40, 400), (None, 0, 0)]
    )
    assert_same_rows(table.quarantine(), [(None, 7, 7, 7, False)])
