"""Materialized join view that is refreshed incrementally from two change feeds and emits its own change feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from celltrail.feed import (
    COMMIT_TIME,
    FEED_COLUMNS,
    VERSION,
    Commit,
    is_insert_or_postimage,
    add_commit_metadata,
)
from celltrail.functions.cells import differs
from celltrail.functions.columns import column, pack_struct, quote_identifiers
from celltrail.functions.times import to_instant
from celltrail.operators.commits import latest_version
from celltrail.operators.frames import union_all
from celltrail.operators.pairs import NEW, OLD, to_images, row_as_cell
from celltrail.operators.skew import join_lookup
from celltrail.operators.states import ROW, get_latest_states
from celltrail.parallel import run_in_parallel
from celltrail.scratch import materialize
from celltrail.sources.revisions import KeyedResult
from celltrail.sources.versioned import Draft, VersionedFolder


@dataclass(frozen=True)
class ViewDefinition:
    """Inner join of a child table to its parent on ``foreign_key``, which must be a subset of the child's key."""

    child_keys: Sequence[str]
    child_columns: Sequence[str]
    foreign_key: Sequence[str]
    parent_keys: Sequence[str]
    parent_columns: Sequence[str]

    def __post_init__(self) -> None:
        if len(self.foreign_key) != len(self.parent_keys) or not set(
            self.foreign_key
        ) <= set(self.child_keys):
            raise ValueError(
                "the foreign key must be key columns of the child, one for each of the parent"
            )


class JoinedView:
    """Materialized view whose refresh reads only new commits and recomputes only rows with affected parent keys."""

    def __init__(self, spark: SparkSession, path: str, definition: ViewDefinition):
        self.folder = VersionedFolder(spark, path)
        self.definition = definition
        self._children = KeyedResult("children", definition.child_keys)
        self._parents = KeyedResult("parents", definition.foreign_key)
        self._view = KeyedResult("view", definition.child_keys)

    def refresh(
        self,
        commit: Commit,
        child_feed: DataFrame,
        parent_feed: DataFrame,
        up_to: str | datetime | None = None,
    ) -> None:
        """Apply both feeds through commit time ``up_to`` and publish as ``commit``. No-op if already published."""
        if self.folder.is_published(commit.version):
            return
        keys = list(self.definition.child_keys)
        foreign_key = self.definition.foreign_key
        parent_feed = parent_feed.withColumnsRenamed(
            dict(zip(self.definition.parent_keys, foreign_key, strict=True))
        )
        draft = self.folder.draft(commit.version)
        latest_states = run_in_parallel(
            self.folder.spark,
            lambda: self._take(
                draft, self._children, child_feed, self.definition.child_columns, up_to
            ),
            lambda: self._take(
                draft, self._parents, parent_feed, self.definition.parent_columns, up_to
            ),
        )
        affected_keys = materialize(
            union_all(
                states.select(*quote_identifiers(foreign_key))
                for states in latest_states
            ).distinct()
        )

        join_inputs = (
            table.read(draft, only=affected_keys)
            for table in (self._children, self._parents)
        )
        new_rows = join_lookup(*join_inputs, foreign_key, "inner")
        old_rows = (
            self._view.read(draft, only=affected_keys)
            if draft.has(self._view.name)
            else new_rows.limit(0)
        )
        values = pack_struct(
            [*self.definition.child_columns, *self.definition.parent_columns]
        )
        before = old_rows.select(*quote_identifiers(keys), values.alias(OLD))
        after = new_rows.select(*quote_identifiers(keys), values.alias(NEW))
        pairs = before.join(after, keys, "full")
        changes = draft.append(
            "changes",
            add_commit_metadata(
                to_images(pairs.filter(differs(row_as_cell(pairs)))), commit
            ),
        )
        self._view.swap(
            draft,
            *(
                changes.filter(predicate).drop(*FEED_COLUMNS)
                for predicate in (~is_insert_or_postimage(), is_insert_or_postimage())
            ),
        )

        last_versions = zip(
            (self._children.name, self._parents.name),
            map(latest_version, latest_states),
            strict=True,
        )
        draft.publish(
            **self.folder.details()
            | {name: version for name, version in last_versions if version is not None}
        )

    def rows(self) -> DataFrame:
        """Return the view's rows as of the last refresh."""
        return self._view.read(self.folder)

    def changes(self) -> DataFrame:
        """Return the view's change feed, which has one version per refresh."""
        return self.folder.read("changes")

    def _take(
        self,
        draft: Draft,
        table: KeyedResult,
        feed: DataFrame,
        columns: Sequence[str],
        up_to: str | datetime | None,
    ) -> DataFrame:
        """Merge new commits into one stored side of the join and return the latest state of each affected key."""
        if (last_version := self.folder.details().get(table.name)) is not None:
            feed = feed.filter(col(VERSION) > last_version)
        if up_to is not None:
            feed = feed.filter(col(COMMIT_TIME) <= to_instant(up_to))
        states = materialize(get_latest_states(feed, table.keys))
        projection = [
            *quote_identifiers(table.keys),
            *[column(ROW, name).alias(name) for name in columns],
        ]
        table.swap(
            draft,
            states.filter(isnull(ROW)).select(*projection),
            states.filter(isnotnull(ROW)).select(*projection),
        )
        return states
