"""Daily net change reports for a JSON Lines feed, with corrections for late-arriving data.

Each daily report is built from the lines received before the next UTC day began, and is immutable once issued.
Corrections are stored separately and recompute only the days and keys affected by late lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from celltrail.feed import COMMIT_TIME
from celltrail.functions.columns import has_non_null_key, quote_identifiers
from celltrail.functions.times import utc_day
from celltrail.operators.layouts import changed_cells
from celltrail.operators.net import get_net_pairs
from celltrail.operators.pairs import NEW, OLD
from celltrail.operators.skew import join_lookup_to_table
from celltrail.scratch import materialize
from celltrail.sources.inbox import REASON, parse_lines
from celltrail.sources.revisions import KeyedResult
from celltrail.sources.versioned import VersionedFolder
from celltrail.spec import TableSpec


class DailyReports:
    """Build daily reports from lines with a unique ``line_id``, a ``received_at`` and a ``payload``.

    Every step is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, feed_schema: StructType
    ):
        self.folder = VersionedFolder(spark, path)
        self.spec = spec
        self.schema = feed_schema
        self._row = ["day", *spec.keys]
        self._current = KeyedResult("current", [*self._row, "variable"])

    def receive(self, lines: DataFrame) -> None:
        """Ingest new lines, quarantining those that are invalid or have a null key."""
        draft = self.folder.draft()
        if draft.has("lines"):
            seen_ids = (
                draft.read("lines")
                .select("line_id")
                .union(draft.read("set_aside").select("line_id"))
            )
            lines = lines.join(seen_ids, "line_id", "anti")
        reason = coalesce(REASON, when(~has_non_null_key(self.spec.keys), "null_key"))
        parsed = parse_lines(lines, self.schema).withColumn(REASON, reason)
        valid_lines = parsed.filter(isnull(REASON)).drop("payload", REASON)
        draft.append("lines", valid_lines.withColumn("day", utc_day(COMMIT_TIME)))
        draft.append(
            "set_aside",
            parsed.filter(isnotnull(REASON)).select(
                *quote_identifiers(lines.columns), REASON
            ),
        )
        draft.publish(**self.folder.details())

    def issue(self, before: date | None = None) -> None:
        """Issue reports for the days after the last issued day, up to but excluding ``before``."""
        progress = self.folder.details()
        draft = self.folder.draft()
        pending_lines = draft.read("lines").filter(
            ~self._is_issued() & (col("day") < (before or date.max))
        )
        last_day = pending_lines.agg(F.max("day")).first()[0]
        if last_day is None and draft.has("issued"):
            return
        self._current.revise(
            draft,
            draft.append("issued", self._cells(pending_lines.filter(~_is_late()))),
        )
        draft.append("counted", pending_lines.filter(~_is_late()).select("line_id"))
        draft.publish(
            **progress | ({"last_day": last_day.isoformat()} if last_day else {})
        )

    def correct(self) -> None:
        """Apply late-arriving lines to the current reports for issued days, and record the lines applied."""
        draft = self.folder.draft()
        lines = draft.read("lines").filter(self._is_issued())
        late_lines = materialize(lines.join(draft.read("counted"), "line_id", "anti"))
        if late_lines.isEmpty() and draft.has("late"):
            return
        affected_keys = late_lines.select(*quote_identifiers(self._row)).distinct()
        recomputed_cells = self._cells(
            join_lookup_to_table(lines, affected_keys, self._row, "semi")
        )
        self._current.swap(
            draft, self._current.read(draft, only=affected_keys), recomputed_cells
        )
        draft.append("counted", draft.append("late", late_lines).select("line_id"))
        draft.publish(**self.folder.details())

    def issued(self) -> DataFrame:
        """Return the changed cells for each ``day``, as originally issued."""
        return self.folder.read("issued")

    def corrected(self) -> DataFrame:
        """Return the changed cells for each ``day``, including all corrections so far."""
        return self._current.read(self.folder)

    def late_lines(self) -> DataFrame:
        """Return the parsed late-arriving lines applied by corrections."""
        return self.folder.read("late")

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines, each with a ``reason``."""
        return self.folder.read("set_aside")

    def comparison(self) -> DataFrame:
        """Return each cell's ``issued_value`` and ``corrected_value``, with an empty string for a missing side."""
        reports = {"issued_value": self.issued(), "corrected_value": self.corrected()}
        issued, corrected = (
            cells.withColumnRenamed("value", name) for name, cells in reports.items()
        )
        return issued.join(corrected, list(self._current.keys), "full").fillna(
            "", list(reports)
        )

    def _is_issued(self) -> Column:
        last_day = self.folder.details().get("last_day")
        return col("day") <= date.fromisoformat(last_day) if last_day else lit(False)

    def _cells(self, lines: DataFrame) -> DataFrame:
        pairs = get_net_pairs(lines, self.spec.keys, self.spec.tracked, col("day"))
        return changed_cells(pairs.select(*quote_identifiers(self._row), OLD, NEW))


def _is_late() -> Column:
    return utc_day("received_at") > col("day")
