"""Replay stored tables through a streaming job in several deliveries, for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, percentile_approx

from celltrail.functions.columns import count_true
from celltrail.parallel import map_in_parallel
from celltrail.scratch import new_scratch_path
from celltrail.sources.feeds import stream_folder
from celltrail.sources.files import Location
from celltrail.streaming.sinks import RunningJob

DELIVERIES = 3
MAX_FILES_PER_BATCH = 1000


def replay(
    spark: SparkSession,
    paths: Sequence[str],
    start_job: Callable[..., RunningJob],
    num_deliveries: int = DELIVERIES,
) -> RunningJob:
    """Run a streaming job over all rows of the given Parquet tables and return the finished job.

    ``start_job`` receives one stream per table and must start a job that terminates once it has caught up.
    The job is restarted from its checkpoint for each delivery, like a scheduled job.

    Tables are streamed in place, a few files per batch. A stream cannot split a file, so a table with
    fewer files than deliveries is first copied into one chunk per delivery, in its stored order.
    """
    if num_deliveries < 2:
        raise ValueError("a replay has at least two deliveries")

    def create_source(path: str) -> _InPlaceSource | _LandingFolderSource:
        table = spark.read.parquet(path)
        files_per_batch = min(
            len(table.inputFiles()) // num_deliveries, MAX_FILES_PER_BATCH
        )
        return (
            _InPlaceSource(table, path, files_per_batch)
            if files_per_batch
            else _LandingFolderSource(table, num_deliveries)
        )

    sources = map_in_parallel(spark, create_source, paths)
    for delivery_index in range(num_deliveries):
        job = start_job(*[source.deliver(delivery_index) for source in sources]).wait()
    return job


class _InPlaceSource:
    """A source that streams a multi-file table in place, with all files available from the first delivery."""

    def __init__(self, table: DataFrame, path: str, files_per_batch: int):
        reader = table.sparkSession.readStream.schema(table.schema)
        self._stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            path
        )

    def deliver(self, delivery_index: int) -> DataFrame:
        """Return the table as a streaming DataFrame."""
        return self._stream


class _LandingFolderSource:
    """A source that splits a table into roughly equal chunks and lands one per delivery in a scratch folder."""

    def __init__(self, table: DataFrame, num_deliveries: int):
        root = Location(
            table.sparkSession, new_scratch_path(table.sparkSession, "replay")
        )
        self._table = table
        self._waiting = root.child("waiting")
        self._landed = root.child("landed")
        self._landed.make_folder()

        indexed_df = table.withColumn("_place", monotonically_increasing_id())
        quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
        (boundaries,) = indexed_df.agg(
            percentile_approx("_place", quantiles, 10 * num_deliveries)
        ).first()
        delivery_index = count_true(
            col("_place") > boundary for boundary in boundaries or []
        )
        chunked_df = indexed_df.withColumn("_delivery", delivery_index).drop("_place")
        chunked_df.write.partitionBy("_delivery").parquet(self._waiting.path)

    def deliver(self, delivery_index: int) -> DataFrame:
        """Move one chunk into the landing folder and return a stream over that folder.

        An empty chunk is written as an empty file so that it still triggers a batch.
        """
        chunk_dir = self._waiting.child(f"_delivery={delivery_index}")
        target = self._landed.child(str(delivery_index))
        if chunk_dir.exists():
            chunk_dir.move_to(target)
        else:
            self._table.limit(0).write.parquet(target.path)
        return stream_folder(
            self._table.sparkSession, self._landed.path, self._table.schema
        )
