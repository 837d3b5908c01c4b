"""Compare the two snapshots of the profiles table, which has no change feed."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from celltrail.feed import FEED_COLUMNS, Commit
from celltrail.functions.cells import changed_beyond, changed_in_wording
from celltrail.operators.layouts import changed_cells
from celltrail.operators.pairing import pair_snapshots
from celltrail.operators.snapshots import (
    compute_column_drift,
    diff_by_rules,
    diff_leaves,
    diff_text_spans,
    derive_minimal_feed,
    stack_as_feed,
)
from celltrail.plans.reports import report_snapshots
from celltrail.queries.school import (
    PROFILE_ACCOUNT,
    PROFILE_KEYS,
    read_profile_snapshots,
    read_table,
    table_path,
)
from celltrail.scratch import new_scratch_path
from celltrail.sources.catalog import publish_changes


def snapshot_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot diff in all three layouts and return the wide layout."""
    return report_snapshots(
        spark,
        "profiles",
        table_path(data_dir, "profiles_old"),
        table_path(data_dir, "profiles_new"),
        column_spec=read_table(spark, data_dir, "column_spec"),
        output=new_scratch_path(spark, "snapshot-report"),
    ).wide


def snapshots_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the snapshots as preimages and postimages and publish them as a view for feed reports."""
    # Snapshots have no commit timestamps, so these placeholders only establish ordering.
    old_commit = Commit(1, "1970-01-01 00:00:01")
    new_commit = Commit(2, "1970-01-01 00:16:39")
    view = publish_changes(
        stack_as_feed(*read_profile_snapshots(spark, data_dir), old_commit, new_commit),
        "profiles",
    )
    return view.select(
        *PROFILE_KEYS, *PROFILE_ACCOUNT, "locker", "campus", *FEED_COLUMNS
    )


def snapshot_minimal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, deletes and updates for the account columns, omitting unchanged rows."""
    return derive_minimal_feed(
        *read_profile_snapshots(spark, data_dir), PROFILE_KEYS, PROFILE_ACCOUNT
    )


def snapshot_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift and shifts in missing values, which cell-level reports do not show."""
    return compute_column_drift(*read_profile_snapshots(spark, data_dir))


def diff_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed cells for columns of every scalar type, comparing values before casting to string."""
    columns = [*PROFILE_ACCOUNT, "rating", "born_on", "seen_at", "badge"]
    return changed_cells(
        pair_snapshots(*read_profile_snapshots(spark, data_dir), PROFILE_KEYS, columns)
    )


def diff_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes within the nested address, tags and quotas columns."""
    return diff_leaves(
        *read_profile_snapshots(spark, data_dir),
        PROFILE_KEYS,
        ["address", "tags", "quotas"]
    )


def diff_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed cells, ignoring case, leading and trailing spaces, and numeric differences within tolerance."""
    rules = {
        "email": changed_in_wording,
        "balance": changed_beyond(Decimal("0.01")),
        "rating": changed_beyond(0.000001),
    }
    return diff_by_rules(*read_profile_snapshots(spark, data_dir), PROFILE_KEYS, rules)


def diff_long_text_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the changed span of each biography instead of the full old and new text."""
    return diff_text_spans(
        *read_profile_snapshots(spark, data_dir), PROFILE_KEYS, "bio"
    )
