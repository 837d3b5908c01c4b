"""Jobs that process a feed incrementally, one version range at a time.

Each job stores its output and high-water mark (the last processed version) in one ``VersionedFolder``
and publishes both atomically. A run reads only the commits after that version, so interrupted runs
can be restarted and reruns are idempotent.

Late-arriving rows for a processed version are not applied, but every subsequent run warns about them and
``late_commits`` lists them. Use ``up_to`` to lag behind late arrivals, or use ``celltrail.streaming``.
"""

import warnings
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from celltrail.feed import VERSION, is_insert_or_postimage
from celltrail.functions.columns import column, quote_identifier, quote_identifiers
from celltrail.operators import states
from celltrail.operators.capture import apply_states
from celltrail.operators.diff import net_cells
from celltrail.scratch import materialize
from celltrail.sources.versioned import Draft, VersionedFolder
from celltrail.spec import TableSpec


class LateRowsWarning(UserWarning):
    """The feed contains new rows for versions that a job has already processed."""


class _PendingChanges(NamedTuple):
    """Unprocessed changes, their row counts per version, and the progress to record once they are applied."""

    changes: DataFrame
    sizes: DataFrame
    reached: int | None
    rows_taken: int

    def publish(self, draft: Draft) -> None:
        """Publish the draft and mark these changes as processed."""
        draft.append("taken", self.sizes)
        draft.publish(reached=self.reached, rows_taken=self.rows_taken)


class _IncrementalJob:
    """Base class that manages an incremental job's output folder and high-water mark."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = VersionedFolder(spark, path)

    def reached(self) -> int | None:
        """Return the last feed version included in the stored result."""
        return self.folder.details().get("reached")

    def late_commits(self, feed: DataFrame) -> DataFrame:
        """Return each ``version`` up to the high-water mark that has unprocessed rows, counted in ``late_rows``."""
        history = self._followed(feed).filter(col(VERSION) <= lit(self.reached()))
        counts = history.select(VERSION, lit(1).alias("count"))
        if self.folder.paths("taken"):
            counts = counts.union(
                self.folder.read("taken").select(VERSION, -col("count"))
            )
        late_counts = counts.groupBy(col(VERSION).alias("version")).agg(
            F.sum("count").alias("late_rows")
        )
        return late_counts.filter(col("late_rows") > 0)

    def _followed(self, feed: DataFrame) -> DataFrame:
        return feed

    def _pending(self, feed: DataFrame, up_to: int | None) -> _PendingChanges:
        """Return unprocessed changes, pinning the end version so concurrent commits wait for the next run."""
        progress = self.folder.details()
        high_water_mark = progress.get("reached")
        unprocessed = (
            feed
            if high_water_mark is None
            else feed.filter(col(VERSION) > high_water_mark)
        )
        unprocessed_counts = materialize(unprocessed.groupBy(VERSION).count())
        # Counting the full feed reads only file footers, so its history is scanned only when there are late rows.
        history_count = (
            feed.count() - _get_last_version_and_row_count(unprocessed_counts)[1]
        )
        processed_count = progress.get("rows_taken", history_count)
        if history_count != processed_count:
            self._warn_of_late_rows(feed)

        batch_counts = states.up_to(unprocessed_counts, up_to)
        end_version, row_count = _get_last_version_and_row_count(batch_counts)
        if end_version is None:
            return _PendingChanges(
                unprocessed.limit(0), batch_counts, high_water_mark, processed_count
            )
        return _PendingChanges(
            states.up_to(unprocessed, end_version),
            batch_counts,
            end_version,
            processed_count + row_count,
        )

    def _warn_of_late_rows(self, feed: DataFrame) -> None:
        late_count, first_version = (
            self.late_commits(feed).agg(F.sum("late_rows"), F.min("version")).first()
        )
        if late_count:
            message = f"{self.folder.path} lacks {late_count} late feed rows, from version {first_version} on; see late_commits"
            warnings.warn(message, LateRowsWarning, stacklevel=4)


def _get_last_version_and_row_count(
    version_counts: DataFrame,
) -> tuple[int | None, int]:
    """Return the latest version and the total row count from per-version counts."""
    last_version, row_count = version_counts.agg(F.max(VERSION), F.sum("count")).first()
    return last_version, row_count or 0


class StagedRun(NamedTuple):
    """A run whose rows are written but not yet published to the report."""

    draft: Draft
    pending: _PendingChanges

    def store_progress(self) -> None:
        """Atomically publish the staged rows and advance the high-water mark."""
        self.pending.publish(self.draft)


class ScheduledNetReport(_IncrementalJob):
    """A report table to which each scheduled run appends its net changes."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        super().__init__(spark, path)
        self.spec = spec

    def run(self, run_no: int, feed: DataFrame, up_to: int | None = None) -> None:
        """Report on the commits since the last run. Do nothing if ``run_no`` has already completed."""
        if not self.folder.is_published(run_no):
            self.write_rows(run_no, feed, up_to).store_progress()

    def write_rows(
        self, run_no: int, feed: DataFrame, up_to: int | None = None
    ) -> StagedRun:
        """Stage a run's rows without changing the published report."""
        pending = self._pending(feed, up_to)
        draft = self.folder.draft(run_no)
        if pending.reached != self.reached() or not draft.has("report"):
            cells = net_cells(pending.changes, self.spec.checked_against(feed))
            draft.append("report", cells.select(lit(run_no).alias("run_no"), "*"))
        return StagedRun(draft, pending)

    def read(self) -> DataFrame:
        """Return the changed cells from all completed runs, each with its ``run_no``."""
        return self.folder.read("report")


class TableReplica(_IncrementalJob):
    """A downstream replica kept in sync from the source table's change feed."""

    def seed(self, snapshot: DataFrame, version: int) -> None:
        """Initialize the replica from a snapshot assumed to be current as of ``version``."""
        draft = self.folder.draft(version)
        draft.replace("rows", snapshot)
        draft.publish(reached=version)

    def catch_up(
        self, feed: DataFrame, keys: Sequence[str], up_to: int | None = None
    ) -> None:
        """Upsert or delete the keys changed since the last sync, leaving all other rows unchanged."""
        pending = self._pending(feed, up_to)
        if pending.reached == self.reached():
            return
        draft = self.folder.draft(pending.reached)
        draft.replace(
            "rows",
            apply_states(
                self.read(),
                materialize(states.get_latest_states(pending.changes, keys)),
                keys,
            ),
        )
        pending.publish(draft)

    def read(self) -> DataFrame:
        """Return the replica's rows."""
        return self.folder.read("rows")

    def _followed(self, feed: DataFrame) -> DataFrame:
        return feed.filter(col(VERSION) > self.folder.versions()[0])


class IncrementalSummary(_IncrementalJob):
    """A table's ``row_count`` and ``<amount>_total`` per group, maintained using only its change feed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_by: Sequence[str],
        amount_column: str,
    ):
        super().__init__(spark, path)
        self.groups = quote_identifiers(group_by)
        self.amount = amount_column
        self.total = f"{amount_column}_total"

    def refresh(self, feed: DataFrame, up_to: int | None = None) -> None:
        """Apply new commits by adding inserts and postimages and subtracting deletes and preimages.

        Feed rows are deduplicated first. Groups whose row count and total are both zero are dropped.
        """
        pending = self._pending(feed, up_to)
        draft = self.folder.draft()
        summary = self._net_effect(pending.changes)
        if draft.has("summary"):
            if pending.reached == self.reached():
                return
            summary = self._add(draft.read("summary"), summary)
        draft.replace(
            "summary",
            summary.filter((col("row_count") != 0) | (column(self.total) != 0)),
        )
        pending.publish(draft)

    def read(self) -> DataFrame:
        """Return the stored summary."""
        return self.folder.read("summary")

    def _net_effect(self, changes: DataFrame) -> DataFrame:
        amount = coalesce(
            column(self.amount), lit(0).cast(changes.schema[self.amount].dataType)
        )
        return (
            changes.distinct()
            .groupBy(*self.groups)
            .agg(
                F.sum(when(is_insert_or_postimage(), 1).otherwise(-1)).alias(
                    "row_count"
                ),
                F.sum(when(is_insert_or_postimage(), amount).otherwise(-amount)).alias(
                    self.total
                ),
            )
        )

    def _add(self, summary: DataFrame, delta: DataFrame) -> DataFrame:
        total = F.sum(quote_identifier(self.total)).cast(
            summary.schema[self.total].dataType
        )
        return (
            summary.unionByName(delta)
            .groupBy(*self.groups)
            .agg(F.sum("row_count").alias("row_count"), total.alias(self.total))
        )
