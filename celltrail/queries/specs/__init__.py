"""Inspect the column spec, validate draft specs and discover candidate keys."""

from pyspark.sql import DataFrame, SparkSession

from celltrail.operators.frames import union_with_label
from celltrail.operators.integrity import find_invalid_keys
from celltrail.operators.key_discovery import discover_keys
from celltrail.operators.spec_tools import (
    validate_drafts,
    summarize_spec,
    evaluate_drafts,
    with_spec_role,
)
from celltrail.queries.school import (
    PROFILE_ACCOUNT,
    STUDENTS,
    read_logged_feeds,
    create_run_database,
    read_table,
    table_path,
)
from celltrail.sources.catalog import create_table, describe_columns


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog metadata for each table's columns, with their roles in the column spec."""
    database = create_run_database(spark)
    table_sources = {
        "students": "student_feed",
        "enrollments": "enrollment_feed",
        "profiles": "profiles_new",
    }
    for table, source in table_sources.items():
        create_table(
            spark, f"{database}.{table}", location=table_path(data_dir, source)
        )
    columns = union_with_label(
        {
            table: describe_columns(spark, f"{database}.{table}")
            for table in table_sources
        }
    )
    columns_with_roles = with_spec_role(
        columns, read_table(spark, data_dir, "column_spec")
    )
    return columns_with_roles.select(
        "table_name", "column_name", "position", "data_type", "spec_role", "provider"
    )


def spec_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table in the column spec with its ordered key, tracked and ignored columns."""
    return summarize_spec(read_table(spark, data_dir, "column_spec"))


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually entered draft specs against the table schemas and return all errors."""
    return validate_drafts(
        read_table(spark, data_dir, "spec_drafts"), read_logged_feeds(spark, data_dir)
    )


def diff_from_spec_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes per column that each valid draft spec would report on the actual feeds."""
    return evaluate_drafts(
        read_table(spark, data_dir, "spec_drafts"), read_logged_feeds(spark, data_dir)
    )


def spec_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in each snapshot, which would drop or fan out report rows."""

    def check_keys(
        source: str, key: str, compare_columns: tuple[str, ...]
    ) -> DataFrame:
        return find_invalid_keys(
            read_table(spark, data_dir, source), [key], compare_columns
        ).withColumnRenamed(key, "key_value")

    checks = {
        "student_copy": ("id", STUDENTS.tracked),
        "profiles_old": ("profile_id", PROFILE_ACCOUNT),
        "profiles_new": ("profile_id", PROFILE_ACCOUNT),
    }
    return union_with_label(
        {source: check_keys(source, *columns) for source, columns in checks.items()},
        "source",
    )


def spec_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal column sets that are approximate unique keys for profiles."""
    candidate_columns = [
        "profile_id",
        "full_name",
        "email",
        "credits",
        "balance",
        "active",
        "born_on",
        "campus",
    ]
    return discover_keys(read_table(spark, data_dir, "profiles_new"), candidate_columns)
