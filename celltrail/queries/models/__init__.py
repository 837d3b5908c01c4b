"""Machine learning on change data: commit scoring, clustering, rule extraction, record linkage and forecasting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, lower, nullif, trim, when

from celltrail.learning.clusters import cluster_commits
from celltrail.learning.faults import score_newer_commits
from celltrail.learning.forecast import forecast_volume
from celltrail.learning.matching import match_rekeyed_records
from celltrail.learning.rules import explain_bulk_commits, explain_selections
from celltrail.operators.commits import largest_update_per_day
from celltrail.queries.school import (
    PROFILE_ACCOUNT,
    PROFILE_KEYS,
    STUDENT_VALUES,
    STUDENTS,
    read_profile_snapshots,
    read_feed,
    student_feed,
    read_student_log,
    read_student_updates,
)
from celltrail.scratch import new_scratch_path


def faulty_commit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault classifier on older labelled student commits and score the newer ones."""
    feed = student_feed(spark, data_dir)
    commit_log = read_student_log(spark, data_dir)
    return score_newer_commits(
        feed, STUDENTS, commit_log, 60_000_000, new_scratch_path(spark, "fault-model")
    )


def commit_kind_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group student commits into five clusters by the columns they change."""
    return cluster_commits(
        read_student_updates(spark, data_dir), STUDENT_VALUES, clusters=5
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the student feed's daily volume for the next two weeks."""
    return forecast_volume(student_feed(spark, data_dir), horizon=14)


def reentered_row_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deleted profiles to new ones on at least three of five fields and report the changes."""
    match_fields = {
        "full_name": _normalize_text("full_name"),
        "email": _normalize_text("email"),
        "born_on": col("born_on"),
        "badge": when(length("badge") > 0, col("badge")),
        "street": _normalize_text("address.street"),
    }
    report_columns = ["full_name", *PROFILE_ACCOUNT, "born_on"]
    return match_rekeyed_records(
        *read_profile_snapshots(spark, data_dir),
        PROFILE_KEYS,
        match_fields,
        min_agreeing=3,
        reported=report_columns,
    )


def bulk_change_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bulk commit in the student feed as a small set of rules."""
    return explain_bulk_commits(student_feed(spark, data_dir), STUDENTS.keys)


def nightly_update_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the row filter and transformation of each nightly bulk update from the student feed alone."""
    january_feed = read_feed(spark, data_dir, "student_feed_2025")
    feed = student_feed(spark, data_dir).unionByName(january_feed)
    return explain_selections(feed, STUDENTS.keys, largest_update_per_day(january_feed))


def _normalize_text(column_name: str) -> Column:
    """Trim and lowercase a string column. Blank values become null because they cannot identify a person."""
    return nullif(lower(trim(column_name)), lit(""))
