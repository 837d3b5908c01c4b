"""A merge-on-read result in a ``VersionedFolder`` that scheduled and streaming jobs update incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from celltrail.functions.columns import quote_identifiers
from celltrail.operators.skew import join_lookup
from celltrail.sources.versioned import Draft, VersionedFolder

BATCHES_PER_COMPACTION = 16


@dataclass(frozen=True)
class KeyedResult:
    """A stored result that supports upserts and deletes by key.

    A batch writes only the rows it changes, so its cost scales with batch size rather than table size.
    Reads return the latest revision of each key. Revisions are compacted every ``BATCHES_PER_COMPACTION``
    batches, which also bounds the number of revisions per key.
    """

    name: str
    keys: Sequence[str]

    def revise(
        self, draft: Draft, df: DataFrame, live_condition: Column | None = None
    ) -> None:
        """Upsert ``df``. If ``live_condition`` is given, rows where it is false or null become tombstones."""
        is_live = (
            lit(True) if live_condition is None else live_condition.eqNullSafe(True)
        )
        metadata_cols = {"_batch": lit(draft.version).cast("long"), "_live": is_live}
        draft.append(self.name, df.withColumns(metadata_cols))
        if (draft.version + 1) % BATCHES_PER_COMPACTION == 0:
            draft.replace(self.name, self._newest(draft.read(self.name)))

    def swap(self, draft: Draft, deletes_df: DataFrame, upserts_df: DataFrame) -> None:
        """Apply deletes and upserts together. The upsert takes precedence for a key that is in both."""
        revisions = deletes_df.withColumn("_live", lit(False)).unionByName(
            upserts_df.withColumn("_live", lit(True))
        )
        self.revise(draft, revisions, col("_live"))

    def read(
        self, source: VersionedFolder | Draft, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``only``, whose columns must all be keys."""
        revisions = source.read(self.name)
        if only is not None:
            revisions = join_lookup(revisions, only, only.columns, "semi")
        return self._newest(revisions).drop("_batch", "_live")

    def _newest(self, revisions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*quote_identifiers(self.keys)).orderBy(
            desc("_batch"), desc("_live")
        )
        ranked_df = revisions.withColumn("_place", row_number().over(newest_first))
        return ranked_df.filter((col("_place") == 1) & col("_live")).drop("_place")
