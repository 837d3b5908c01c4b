"""Ingest a change feed delivered as numbered JSON lines into a typed feed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from celltrail.functions.columns import quote_identifiers
from celltrail.operators.skew import join_lookup
from celltrail.parallel import run_in_parallel
from celltrail.sources.inbox import REASON, parse_lines
from celltrail.sources.versioned import VersionedFolder

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
REJECTED = "rejected"


class Inbox:
    """Classify lines with a unique ``line_id`` and a ``payload`` as accepted, duplicate or rejected."""

    def __init__(self, spark: SparkSession, path: str, feed_schema: StructType):
        self.folder = VersionedFolder(spark, path)
        self.schema = feed_schema

    def load(self, lines: DataFrame) -> None:
        """Ingest new lines. Reloading the same lines is idempotent.

        Valid lines are deduplicated by their parsed values. The line with the lowest ``line_id`` is
        accepted, unless an earlier load has already accepted those values.
        """
        draft = self.folder.draft()
        is_first_load = not draft.has(ACCEPTED)
        if not is_first_load:
            lines = lines.join(self.lines().select("line_id"), "line_id", "anti")
        is_invalid = isnotnull(REASON)
        parsed = parse_lines(lines, self.schema)

        valid_lines = parsed.filter(~is_invalid).select(
            "line_id", *quote_identifiers(self.schema.names)
        )
        deduplicated = valid_lines.groupBy(*quote_identifiers(self.schema.names)).agg(
            F.min("line_id").alias("line_id")
        )
        if not is_first_load:
            deduplicated = join_lookup(
                deduplicated, self.feed(), self.schema.names, "anti"
            )
        accepted = draft.append(ACCEPTED, deduplicated)
        run_in_parallel(
            self.folder.spark,
            lambda: draft.append(
                DUPLICATE, valid_lines.join(accepted, "line_id", "anti")
            ),
            lambda: draft.append(
                REJECTED,
                parsed.filter(is_invalid).select(
                    *quote_identifiers(lines.columns), REASON
                ),
            ),
        )
        draft.publish()

    def feed(self) -> DataFrame:
        """Return the accepted rows as a change feed."""
        return self.folder.read(ACCEPTED).drop("line_id")

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines, each with a ``reason``."""
        return self.folder.read(REJECTED)

    def lines(self, label: str = "line_status") -> DataFrame:
        """Return every loaded line with its status in column ``label`` and its parsed values (null if rejected)."""
        accepted, duplicate, rejected = (
            self.folder.read(status).withColumn(label, lit(status))
            for status in (ACCEPTED, DUPLICATE, REJECTED)
        )
        return (
            accepted.unionByName(duplicate)
            .unionByName(rejected.select("line_id", label), allowMissingColumns=True)
            .select("line_id", label, *quote_identifiers(self.schema.names))
        )
