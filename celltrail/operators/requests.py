"""Process a table of report requests in a fixed number of passes, regardless of the request count.

A request has a ``request_id``, a ``table_name``, and either ``start_version`` and ``end_version``
or ``start_time`` and ``end_time`` as strings. A null end bound means the latest commit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sequence,
    unix_micros,
    when,
)

from celltrail.feed import COMMIT_TIME, VERSION
from celltrail.functions.times import parse_plain_timestamp
from celltrail.operators.frames import union_with_label
from celltrail.operators.layouts import changed_cells, row_key
from celltrail.operators.net import pair_endpoints
from celltrail.spec import TableSpec

BINS = 1024


@dataclass(frozen=True)
class _RangeBins:
    """A version or time range split into ``BINS`` bins, used to turn a range join into an equi-join."""

    low: int
    high: int

    def bin_of(self, position: Column) -> Column:
        """Return the bin index of a position, clamped to the range. Null maps to the last bin."""
        clamped = greatest(least(position, lit(self.high)), lit(self.low))
        return floor(
            (clamped.cast("double") - self.low) / ((self.high - self.low + 1) / BINS)
        )


def check_requests(requests: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Lowercase the table names and add a ``status`` column: ``ok`` or the first validation error."""
    start_time, end_time = (
        parse_plain_timestamp(col(name)) for name in ("start_time", "end_time")
    )
    has_versions = isnotnull("start_version") | isnotnull("end_version")
    has_times = isnotnull("start_time") | isnotnull("end_time")
    has_invalid_time = (isnotnull("start_time") & start_time.isNull()) | (
        isnotnull("end_time") & end_time.isNull()
    )
    is_known_table = coalesce(
        lower("table_name").isin([table.lower() for table in tables]), lit(False)
    )
    status = (
        when(~is_known_table, "unknown_table")
        .when(has_versions & has_times, "mixed")
        .when(isnull("start_version") & isnull("start_time"), "no_start")
        .when(has_invalid_time, "bad_time")
        .when(
            (col("start_version") > col("end_version")) | (start_time > end_time),
            "reversed",
        )
        .otherwise("ok")
    )
    return requests.withColumns({"table_name": lower("table_name"), "status": status})


def resolve_requests(requests: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the requests and resolve each valid one to a range of commits.

    Adds ``first_version`` and ``last_version`` (null if no commits match) and the row count ``feed_rows``.
    """
    validated = check_requests(requests, list(feeds))
    is_valid = col("status") == "ok"
    all_feeds = union_with_label(
        {
            table.lower(): feed.select(VERSION, COMMIT_TIME)
            for table, feed in feeds.items()
        }
    )
    matched_commits = _join_commits_in_range(validated.filter(is_valid), all_feeds)
    request_stats = matched_commits.groupBy("request_id").agg(
        F.min(VERSION).alias("first_version"),
        F.max(VERSION).alias("last_version"),
        F.sum("_rows").alias("feed_rows"),
    )
    feed_rows = when(is_valid, coalesce("feed_rows", lit(0)))
    return validated.join(request_stats, "request_id", "left").withColumn(
        "feed_rows", feed_rows
    )


def report_requests(
    resolved_requests: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the cells that differ between the earliest and latest records, per resolved request on one table.

    Requests with the same commit range share one computation.
    """
    bound_cols = ["first_version", "last_version"]
    first_version, last_version = map(col, bound_cols)
    requests = resolved_requests.filter(
        (col("table_name") == spec.table.lower()) & first_version.isNotNull()
    )
    version_bins = _RangeBins(
        *requests.agg(F.min(first_version), F.max(last_version)).fillna(0).first()
    )
    overlapping_bins = explode(
        sequence(version_bins.bin_of(first_version), version_bins.bin_of(last_version))
    )
    ranges = (
        requests.select(*bound_cols).distinct().withColumn("_bin", overlapping_bins)
    )
    rows_in_range = (
        feed.filter(col(VERSION).between(version_bins.low, version_bins.high))
        .withColumn("_bin", version_bins.bin_of(col(VERSION)))
        .join(ranges, "_bin")
        .filter(col(VERSION).between(first_version, last_version))
    )
    cells = changed_cells(
        pair_endpoints(rows_in_range, [*spec.keys, *bound_cols], spec.tracked)
    )
    return cells.join(requests.select("request_id", *bound_cols), bound_cols).select(
        "request_id", row_key(cells, spec.keys), "variable", "value"
    )


def _join_commits_in_range(requests: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per valid request and commit in its range, with the commit's row count in ``_rows``."""
    version = col(VERSION)
    commit_micros = unix_micros(COMMIT_TIME)
    min_max = (
        feeds.agg(
            F.min(version), F.max(version), F.min(commit_micros), F.max(commit_micros)
        )
        .fillna(0)
        .first()
    )
    version_bins = _RangeBins(*min_max[:2])
    time_bins = _RangeBins(*min_max[2:])
    by_time = col("_by_time")

    def get_bin(col_name: str) -> Column:
        return when(by_time, time_bins.bin_of(col(col_name))).otherwise(
            version_bins.bin_of(col(col_name))
        )

    def get_bound(side: str) -> Column:
        return coalesce(
            f"{side}_version", unix_micros(parse_plain_timestamp(col(f"{side}_time")))
        )

    commits = (
        feeds.groupBy("table_name", VERSION, COMMIT_TIME)
        .agg(count("*").alias("_rows"))
        .withColumn("_by_time", explode(lit([False, True])))
        .withColumn("_at", when(by_time, commit_micros).otherwise(version))
        .withColumn("_bin", get_bin("_at"))
    )
    ranges = requests.withColumns(
        {
            "_by_time": isnull("start_version"),
            "_start": get_bound("start"),
            "_end": get_bound("end"),
        }
    ).withColumn("_bin", explode(sequence(get_bin("_start"), get_bin("_end"))))
    in_range = col("_at").between(col("_start"), coalesce("_end", "_at"))
    return (
        commits.join(ranges, ["table_name", "_by_time", "_bin"])
        .filter(in_range)
        .select("request_id", VERSION, "_rows")
    )
