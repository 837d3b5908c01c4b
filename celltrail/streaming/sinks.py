"""Streaming sinks that commit each micro-batch exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltrail.session import temporary_settings
from celltrail.sources.files import child
from celltrail.sources.revisions import KeyedResult
from celltrail.sources.versioned import Draft, VersionedFolder

# Keyword arguments for ``DataStreamWriter.trigger``. ``AVAILABLE_NOW`` processes all available data, then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

POLL_SECONDS = 5

# State grows with the number of keys, so it is kept off-heap in RocksDB unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started job, with its streaming queries and readers for its output so far."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    read_quarantine: Callable[[], DataFrame] | None = None

    def wait(self) -> Self:
        """Block until the job terminates. If one of its queries fails, stop the others and raise the error."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the job. An interrupted batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def start_batch_sink(
    stream_df: DataFrame,
    path: str,
    write_batch: Callable[[DataFrame, Draft], None],
    output_mode: str,
    trigger: Trigger,
    **details: Any
) -> StreamingQuery:
    """Write each batch to a draft with ``write_batch``, then publish it with ``details`` under its batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = VersionedFolder(batch_df.sparkSession, path)
        if folder.is_published(batch_id):
            # Already committed before a restart, but Spark must still evaluate the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = folder.draft_after(batch_id - 1) if batch_id else folder.draft(0)
        write_batch(batch_df, draft)
        draft.publish(**details)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with temporary_settings(stream_df.sparkSession, STATE_SETTINGS, override=False):
        return writer.option("checkpointLocation", child(path, "checkpoint")).start()


def start_upsert_sink(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    path: str,
    trigger: Trigger,
    live_condition: Column | None = None,
) -> RunningJob:
    """Upsert a streaming aggregate by key. If ``live_condition`` is given, delete rows that do not satisfy it."""
    result = KeyedResult("rows", keys)
    query = start_batch_sink(
        aggregated_df,
        path,
        lambda batch_df, draft: result.revise(draft, batch_df, live_condition),
        "update",
        trigger,
    )
    return RunningJob(
        [query], lambda: result.read(VersionedFolder(aggregated_df.sparkSession, path))
    )


def with_quarantine(
    job: RunningJob, rejected_df: DataFrame, path: str, trigger: Trigger
) -> RunningJob:
    """Add a query that appends a stream of rejected rows to the job's ``quarantine`` folder."""
    spark = rejected_df.sparkSession
    quarantine_path = child(path, "quarantine")
    writer = rejected_df.writeStream.format("parquet").trigger(**trigger)
    query = writer.option(
        "checkpointLocation", child(path, "quarantine_checkpoint")
    ).start(quarantine_path)
    return RunningJob(
        [*job.queries, query],
        job.read,
        lambda: spark.read.schema(rejected_df.schema).parquet(quarantine_path),
    )
