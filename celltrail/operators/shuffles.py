"""Scale the shuffle partition count with the feed size to keep task sizes bounded.

An aggregation over whole rows sorts or hashes each task's entire input. Spark reads the number of tasks from
the session config at execution time. ``repartition`` could set it explicitly, but would shuffle the rows before
map-side partial aggregation, sending a hot key's entire history to one task.
"""

import math

from pyspark.sql import DataFrame

from celltrail.operators.skew import get_shuffle_partitions
from celltrail.scratch import materialize
from celltrail.session import temporary_settings
from celltrail.sources import files


def get_shuffle_settings(df: DataFrame) -> dict[str, str]:
    """Return Spark settings for one shuffle partition per ``MAX_TASK_ROWS`` rows. Counts ``df`` eagerly.

    The result is empty if the session already has enough partitions, or for a stream, whose checkpoint fixes the count.
    """
    if df.isStreaming:
        return {}
    num_partitions = math.ceil(df.count() / files.MAX_TASK_ROWS)
    if num_partitions <= get_shuffle_partitions(df):
        return {}
    # AQE would coalesce the partitions again by compressed size, which is a poor estimate of sort cost.
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def compute_in_bounded_tasks(result_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Materialize the aggregation ``result_df`` if ``input_df`` needs more shuffle partitions; otherwise leave it lazy."""
    settings = get_shuffle_settings(input_df)
    if not settings:
        return result_df
    with temporary_settings(result_df.sparkSession, settings):
        return materialize(result_df)
