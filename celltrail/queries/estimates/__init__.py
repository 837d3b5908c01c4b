"""Low-cost estimates for sizing a report before running it."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.operators import sketches
from celltrail.queries.school import (
    PROFILE_ACCOUNT,
    PROFILE_KEYS,
    STUDENTS,
    read_profile_snapshots,
    student_feed,
    read_student_updates,
)
from celltrail.scratch import new_scratch_path
from celltrail.sources.files import write_folder


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily key sketches and use them to estimate distinct changed students per day, per month and overall."""
    daily_sketches = sketches.build_daily_key_sketches(
        student_feed(spark, data_dir), STUDENTS.keys
    )
    return sketches.estimate_keys_per_period(
        write_folder(daily_sketches, new_scratch_path(spark, "key-sketches"))
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 size of numeric student changes per month and column."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_change_quantiles(
        read_student_updates(spark, data_dir), STUDENTS.tracked, quantiles
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the student feed, where pairing all images would cause a row explosion in a report."""
    return sketches.find_hot_keys(student_feed(spark, data_dir), "id", share=0.002)


def approx_snapshot_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much the two profile snapshots differ in their account columns."""
    return sketches.estimate_snapshot_overlap(
        *read_profile_snapshots(spark, data_dir), [*PROFILE_KEYS, *PROFILE_ACCOUNT]
    )
