"""Parquet tables with built-in change data capture (CDC).

Use these when the storage layer has no native change feed. If it has one, pass that feed to the operators
instead. Updates, deletes and merges rewrite the table, as plain Parquet requires; inserts write only
the new rows.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from celltrail.feed import (
    FEED_COLUMNS,
    INSERT,
    VERSION,
    Commit,
    change_counts,
    add_commit_metadata,
    to_feed_rows,
    value_columns,
)
from celltrail.functions.columns import has_non_null_key, quote_identifiers
from celltrail.functions.times import to_instant
from celltrail.operators.capture import (
    Change,
    apply_delete,
    apply_insert,
    apply_merge,
    apply_update,
    conform_to_schema,
    get_latest_edits,
)
from celltrail.operators.commits import latest_version
from celltrail.operators.frames import literal_frame
from celltrail.scratch import materialize
from celltrail.sources.catalog import (
    create_table,
    describe_table,
    drop_table,
    get_feed_table_name,
    relocate_table,
    rename_table,
    save_table,
    quote_qualified_name,
    table_properties,
)
from celltrail.sources.files import Location, child
from celltrail.sources.versioned import VersionedFolder

CAPTURE_PROPERTIES = {"celltrail.captureChanges": "true"}
REWRITTEN_FOR_PROPERTY = "celltrail.rewrittenForVersion"
HISTORY_SCHEMA = "version long, committed_at timestamp_ltz, operation string"

CREATE = "CREATE TABLE"
WRITE = "WRITE"
UPDATE = "UPDATE"
DELETE = "DELETE"
MERGE = "MERGE"


class CapturedTable(ABC):
    """A stored table with a change feed and commit history. Each operation returns its commit's feed rows."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the current rows."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the full change feed."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Return one row per commit (``HISTORY_SCHEMA``), including commits that changed no rows."""

    @abstractmethod
    def _commit(self, change: Change, commit: Commit, operation: str) -> DataFrame:
        """Commit a change and return its stored feed rows."""

    def insert(self, batch_df: DataFrame, commit: Commit) -> DataFrame:
        """Append a batch that matches the table's schema."""
        return self._commit(apply_insert(self.rows(), batch_df), commit, WRITE)

    def update(
        self, condition: Column, assignments: Mapping[str, Column], commit: Commit
    ) -> DataFrame:
        """Update the rows that match the condition. All expressions must be deterministic."""
        return self._commit(
            apply_update(self.rows(), condition, assignments), commit, UPDATE
        )

    def delete(self, condition: Column, commit: Commit) -> DataFrame:
        """Delete the rows that match a deterministic condition."""
        return self._commit(apply_delete(self.rows(), condition), commit, DELETE)


class FolderTable(CapturedTable):
    """A table backed by a ``VersionedFolder``: commits are atomic, and every version stays readable.

    Operations are idempotent: retrying one with the same commit does not apply it again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = VersionedFolder(spark, path)

    def create(self, df: DataFrame, commit: Commit) -> Self:
        """Create the table from a possibly empty DataFrame, with an empty change feed."""
        draft = self.folder.draft(commit.version)
        draft.replace("rows", df)
        draft.clear("changes", to_feed_rows(df, INSERT, commit).schema)
        draft.publish(**_build_commit_details(commit, CREATE))
        return self

    def rows(self, version: int | None = None) -> DataFrame:
        """Return the rows as of a version, defaulting to the latest."""
        return self.folder.read("rows", version)

    def changes(self) -> DataFrame:
        return self.folder.read("changes")

    def quarantine(self) -> DataFrame:
        """Return the edits that merges quarantined for having a null key."""
        return self.folder.read("quarantine")

    def history(self) -> DataFrame:
        details_by_version = {
            version: self.folder.details(version) for version in self.folder.versions()
        }
        commits = [
            (
                version,
                datetime.fromisoformat(details["committed_at"]),
                details["operation"],
            )
            for version, details in details_by_version.items()
        ]
        return literal_frame(self.folder.spark, commits, HISTORY_SCHEMA)

    def merge(
        self,
        edits: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        is_deleted: Column,
        commit: Commit,
    ) -> DataFrame:
        """Merge full-row edits, deduplicated to the latest per key by ``order_by`` (see ``apply_merge``)."""
        target_df = self.rows()
        conform_to_schema(
            edits.select(*quote_identifiers(target_df.columns)), target_df
        )
        latest_edits = materialize(
            get_latest_edits(
                edits, keys, value_columns(target_df, keys), order_by, is_deleted
            )
        )
        null_key_edits = edits.filter(~has_non_null_key(keys))
        if self.folder.paths("quarantine"):
            null_key_edits = null_key_edits.exceptAll(self.quarantine())
        return self._commit(
            apply_merge(target_df, latest_edits, keys), commit, MERGE, null_key_edits
        )

    def _commit(
        self,
        change: Change,
        commit: Commit,
        operation: str,
        invalid_df: DataFrame | None = None,
    ) -> DataFrame:
        details = _build_commit_details(commit, operation)
        if (
            self.folder.is_published(commit.version)
            and self.folder.details(commit.version) == details
        ):
            return self.changes().filter(col(VERSION) == commit.version)
        draft = self.folder.draft(commit.version)
        images = draft.append("changes", add_commit_metadata(change.images, commit))
        if self._appends(operation):
            draft.append("rows", images.drop(*FEED_COLUMNS))
        else:
            draft.replace("rows", change.rows)
        if invalid_df is not None:
            draft.append("quarantine", invalid_df)
        draft.publish(**details)
        return images

    def _appends(self, operation: str) -> bool:
        return operation == WRITE


class ExternalTable(FolderTable):
    """A ``FolderTable`` with a catalog entry that always points to its latest version.

    Every version is one plain Parquet folder, which any tool can read by path. Recreating the table
    starts a new generation at the same location and leaves the previous generation's files in place.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.name = name
        self._location = Location(spark, location)
        super().__init__(spark, _get_generation_path(self._location))

    def create(self, df: DataFrame, commit: Commit) -> Self:
        """Create the table from a DataFrame, replacing any existing table with the same name."""
        spark = self.folder.spark
        self.folder = VersionedFolder(
            spark, _get_generation_path(self._location, new=True)
        )
        super().create(df, commit)
        create_table(
            spark,
            self.name,
            df.schema,
            self.path_of(commit.version),
            CAPTURE_PROPERTIES,
        )
        return self

    def path_of(self, version: int) -> str:
        """Return the path of the table's snapshot as of a version."""
        (path,) = self.folder.paths("rows", version)
        return path

    def describe(self) -> DataFrame:
        """Return the table's catalog metadata."""
        return describe_table(self.folder.spark, self.name)

    def _commit(
        self,
        change: Change,
        commit: Commit,
        operation: str,
        invalid_df: DataFrame | None = None,
    ) -> DataFrame:
        images = super()._commit(change, commit, operation, invalid_df)
        relocate_table(self.folder.spark, self.name, self.path_of(self.folder.latest()))
        return images

    def _appends(self, operation: str) -> bool:
        return False


class ManagedTable(CapturedTable):
    """A table backed by three managed catalog tables: ``<name>``, ``<name>_changes`` and ``<name>_commits``.

    An update or delete writes a staging table, which is swapped in once the commit is recorded. Spark's
    catalog has no multi-table transactions, so a commit takes several steps. If it is interrupted,
    retrying it runs only the remaining steps, and other commits are rejected until then.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = quote_qualified_name(name)
        self._feed = get_feed_table_name(name)
        self._commits = quote_qualified_name(name, "_commits")
        self._rewrite = quote_qualified_name(name, "_pending_rewrite")

    def create(self, template_df: DataFrame, commit: Commit) -> Self:
        """Create an empty table with the schema of ``template_df``, replacing any existing table and its feed."""
        drop_table(self.spark, self._rewrite)
        create_table(
            self.spark, self.name, template_df.schema, properties=CAPTURE_PROPERTIES
        )
        create_table(
            self.spark, self._feed, to_feed_rows(template_df, INSERT, commit).schema
        )
        history_entry = self._entry(commit, CREATE)
        create_table(self.spark, self._commits, history_entry.schema)
        history_entry.write.insertInto(self._commits)
        return self

    def rows(self) -> DataFrame:
        self._hand_over_name()
        return self.spark.table(self.name)

    def changes(self) -> DataFrame:
        return self.spark.table(self._feed)

    def history(self) -> DataFrame:
        return self.spark.table(self._commits).orderBy("version")

    def describe(self) -> DataFrame:
        """Return the table's catalog metadata."""
        return describe_table(self.spark, self.name)

    def _commit(self, change: Change, commit: Commit, operation: str) -> DataFrame:
        history_entry = self._entry(commit, operation)
        current_version = self._reached()
        if commit.version > current_version:
            self._apply(change, commit, operation, current_version)
            history_entry.write.insertInto(self._commits)
            self._hand_over_name()
        elif self.history().intersect(history_entry).isEmpty():
            raise ValueError(
                f"{self.name} has already reached version {current_version}"
            )
        return self._images(commit)

    def _apply(
        self, change: Change, commit: Commit, operation: str, reached: int
    ) -> None:
        """Write the commit's feed rows and table rows, unless a previous attempt already wrote them."""
        pending_version = latest_version(self.changes().filter(col(VERSION) > reached))
        if pending_version is None:
            add_commit_metadata(change.images, commit).write.insertInto(self._feed)
        elif pending_version != commit.version:
            raise ValueError(
                f"version {pending_version} of {self.name} was cut short; repeat that commit first"
            )
        if operation != WRITE:
            save_table(
                change.rows,
                self._rewrite,
                properties=CAPTURE_PROPERTIES
                | {REWRITTEN_FOR_PROPERTY: str(commit.version)},
            )
        elif pending_version is None or self._lacks_inserted_rows():
            self._images(commit).drop(*FEED_COLUMNS).write.insertInto(self.name)

    def _hand_over_name(self) -> None:
        """Swap in the staging table if it exists and its commit has been recorded."""
        if not self.spark.catalog.tableExists(self._rewrite):
            return
        if table_properties(self.spark, self._rewrite).get(
            REWRITTEN_FOR_PROPERTY
        ) == str(self._reached()):
            drop_table(self.spark, self.name)
            rename_table(self.spark, self._rewrite, self.name)

    def _lacks_inserted_rows(self) -> bool:
        counts = self.changes().agg(*change_counts()).first()
        return self.rows().count() < counts.inserts - counts.deletes

    def _reached(self) -> int:
        return self.history().agg(F.max("version")).first()[0]

    def _images(self, commit: Commit) -> DataFrame:
        return self.changes().filter(col(VERSION) == commit.version)

    def _entry(self, commit: Commit, operation: str) -> DataFrame:
        return literal_frame(
            self.spark,
            [(commit.version, to_instant(commit.time), operation)],
            HISTORY_SCHEMA,
        )


def open_stored_table(spark: SparkSession, path: str) -> FolderTable:
    """Open the ``FolderTable`` or ``ExternalTable`` at a path, to read its versions without a catalog."""
    for candidate_path in (path, _get_generation_path(Location(spark, path))):
        if (table := FolderTable(spark, candidate_path)).folder.versions():
            return table
    raise ValueError(f"{path} holds no stored table")


def _get_generation_path(location: Location, new: bool = False) -> str:
    """Return the path of an external table's latest generation, or of the next one if ``new`` is true."""
    matches = filter(
        None, (re.fullmatch(r"generation-(\d+)", name) for name in location.names())
    )
    latest_generation = max((int(match[1]) for match in matches), default=0)
    return child(
        location.path,
        f"generation-{latest_generation + 1 if new else latest_generation}",
    )


def _build_commit_details(commit: Commit, operation: str) -> dict[str, str]:
    return {"operation": operation, "committed_at": to_instant(commit.time).isoformat()}
