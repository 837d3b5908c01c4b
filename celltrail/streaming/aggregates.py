"""Streaming aggregations per key, hour or day.

Each key has fixed-size state, and every task performs partial aggregation first,
so a hot key needs no more state or shuffle than any other key.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, unix_millis, when, window

from celltrail.feed import CHANGE_TYPE, COMMIT_TIME, VERSION, change_counts
from celltrail.functions.columns import (
    any_of,
    column,
    has_non_null_key,
    quote_identifiers,
)
from celltrail.functions.times import utc_day
from celltrail.operators.frames import union_with_label
from celltrail.operators.layouts import report_cell
from celltrail.operators.net import get_net_pairs
from celltrail.operators.pairs import get_cells
from celltrail.operators.states import ROW, get_latest_states
from celltrail.sources.files import Location
from celltrail.sources.inbox import with_commit_time
from celltrail.sources.revisions import KeyedResult
from celltrail.sources.versioned import Draft, VersionedFolder
from celltrail.spec import TableSpec
from celltrail.streaming.sinks import (
    AVAILABLE_NOW,
    RunningJob,
    Trigger,
    start_batch_sink,
    start_upsert_sink,
    with_quarantine,
)

LATENESS_THRESHOLD = timedelta(hours=1)


def start_net_report(
    changes: DataFrame, spec: TableSpec, path: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Maintain the wide net change report, with each key's first and last version.

    A row is removed when its changes are reverted or its key is deleted.
    """
    pairs = get_net_pairs(changes, spec.keys, spec.tracked)
    report = pairs.select(
        *quote_identifiers(spec.keys),
        *map(report_cell, get_cells(pairs)),
        "first_version",
        "last_version",
    )
    return start_upsert_sink(
        report,
        spec.keys,
        path,
        trigger,
        any_of(column(name) != "" for name in spec.tracked),
    )


def start_mirror(
    changes: DataFrame, keys: Sequence[str], path: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Maintain a replica of the table with each row's ``version``, and quarantine rows with a null key.

    State is retained even for deleted keys, so a late row cannot overwrite a newer row or undo a later delete.
    """
    version = when(isnotnull(ROW), col(VERSION)).alias("version")
    latest_df = get_latest_states(changes, keys).select(
        *quote_identifiers(keys), f"{ROW}.*", version
    )
    job = start_upsert_sink(latest_df, keys, path, trigger, isnotnull("version"))
    return with_quarantine(job, changes.filter(~has_non_null_key(keys)), path, trigger)


def start_hourly_counts(
    feeds: Mapping[str, DataFrame], path: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Maintain insert, update and delete counts per table and UTC commit hour, without deduplication."""
    changes_df = union_with_label(
        {
            table: changes.select(CHANGE_TYPE, COMMIT_TIME)
            for table, changes in feeds.items()
        }
    )
    counts = (
        changes_df.groupBy("table_name", window(COMMIT_TIME, "1 hour"))
        .agg(*change_counts())
        .select(
            "table_name",
            col("window.start").alias("hour_start"),
            "inserts",
            "updates",
            "deletes",
        )
    )
    return start_upsert_sink(counts, ["table_name", "hour_start"], path, trigger)


def start_lag_watch(
    lines: DataFrame,
    path: str,
    late_after: timedelta = LATENESS_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the JSON line count, late line count and maximum ingestion lag per UTC commit day.

    Lag is measured from the commit time in a line's ``payload`` to its ``received_at``. Lines without a
    parseable commit time are quarantined. To share one parsing step between metrics and quarantine, each
    batch is merged into the stored metrics for its days, and no other state is kept.
    """
    spark = lines.sparkSession
    daily_metrics = KeyedResult("rows", ["commit_day"])
    quarantine = Location(spark, path).child("quarantine")
    lag_ms = unix_millis("received_at") - unix_millis(COMMIT_TIME)
    is_late = lag_ms > late_after // timedelta(milliseconds=1)
    metric_cols = {
        "lines": lit(1).cast("long"),
        "late_lines": is_late.cast("long"),
        "max_lag_ms": lag_ms,
    }
    agg_exprs = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.sum, F.sum, F.max), metric_cols, strict=True)
    ]

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        parsed_df = with_commit_time(batch_df)
        batch_quarantine = quarantine.child(str(draft.version))
        if not batch_quarantine.child("_SUCCESS").exists():
            parsed_df.filter(isnull(COMMIT_TIME)).drop(COMMIT_TIME).write.mode(
                "append"
            ).parquet(batch_quarantine.path)
        valid_df = parsed_df.filter(isnotnull(COMMIT_TIME)).withColumns(
            {"commit_day": utc_day(COMMIT_TIME), **metric_cols}
        )
        metrics_df = valid_df.select("commit_day", *metric_cols)
        if draft.has(daily_metrics.name):
            metrics_df = metrics_df.unionByName(
                daily_metrics.read(
                    draft, only=metrics_df.select("commit_day").distinct()
                )
            )
        daily_metrics.revise(draft, metrics_df.groupBy("commit_day").agg(*agg_exprs))

    return RunningJob(
        [start_batch_sink(lines, path, write_batch, "append", trigger)],
        lambda: daily_metrics.read(VersionedFolder(spark, path)),
        lambda: spark.read.schema(lines.schema).parquet(
            quarantine.path, recursiveFileLookup=True
        ),
    )
