"""Read a range of changes by catalog name or by path, and write change feeds as partitioned Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from celltrail.feed import COMMIT_TIME, FEED_COLUMNS, VERSION
from celltrail.functions.times import utc_month
from celltrail.sources.ranges import Bound, ChangeRange

COMMIT_MONTH = "_commit_month"


@dataclass(frozen=True)
class Source:
    """A data source and its reader settings. ``name_or_path`` is a path if it contains ``/``, else a catalog name.

    ``options`` are passed to Spark's reader unchanged, for example to read a table format's native change
    feed. ``format`` and ``schema`` apply only to paths; text formats require a schema.
    """

    name_or_path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows from the source."""
        reader = spark.read.options(**self.options)
        if "/" in self.name_or_path:
            return reader.load(self.name_or_path, self.format, self.schema)
        return reader.table(self.name_or_path)

    def read_feed(self, spark: SparkSession) -> DataFrame:
        """Read all rows, validating that the source has the change feed columns."""
        return _normalize_feed(self.read(spark), self.name_or_path)

    def read_changes(
        self, spark: SparkSession, start: Bound | None, end: Bound | None = None
    ) -> DataFrame:
        """Read a range of changes from the feed."""
        change_range = ChangeRange(start, end)
        return _select_changes(self.read(spark), change_range, self.name_or_path)


def read_changes(
    spark: SparkSession, name: str, start: Bound | None, end: Bound | None = None
) -> DataFrame:
    """Read a range of changes from a feed table or view, whose name may be qualified and backtick-quoted."""
    change_range = ChangeRange(start, end)
    return _select_changes(spark.table(name), change_range, name)


def read_changes_by_path(
    spark: SparkSession,
    path: str,
    start: Bound | None,
    end: Bound | None = None,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a range of changes from the feed at a path. ``schema`` is required for text formats and empty folders."""
    change_range = ChangeRange(start, end)
    return _select_changes(
        spark.read.load(path, file_format, schema), change_range, path
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders. By default, each micro-batch reads all new files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def store_feed(feed: DataFrame, path: str) -> None:
    """Append feed rows to a folder, laid out for partition pruning and data skipping on range reads.

    Rows are partitioned by commit month and sorted by version within each file. Feeds
    arrive roughly in that order, so a shuffle is not worth the cost.
    """
    (
        feed.withColumn(COMMIT_MONTH, utc_month(COMMIT_TIME))
        .sortWithinPartitions(COMMIT_MONTH, VERSION)
        .write.mode("append")
        .partitionBy(COMMIT_MONTH)
        .parquet(path)
    )


def _select_changes(
    df: DataFrame, change_range: ChangeRange, source_name: str
) -> DataFrame:
    if change_range.by_time and COMMIT_MONTH in df.columns:
        df = df.filter(col(COMMIT_MONTH) >= change_range.start.date().replace(day=1))
        if change_range.end is not None:
            df = df.filter(col(COMMIT_MONTH) <= change_range.end.date())
    return _normalize_feed(df, source_name).filter(change_range.condition())


def _normalize_feed(df: DataFrame, source_name: str) -> DataFrame:
    if missing_columns := [name for name in FEED_COLUMNS if name not in df.columns]:
        raise ValueError(
            f"{source_name} is not a change feed: it lacks {missing_columns}"
        )
    # A version that was used as a partition column is read back as a 32-bit integer.
    return df.drop(COMMIT_MONTH).withColumn(VERSION, col(VERSION).cast("long"))
