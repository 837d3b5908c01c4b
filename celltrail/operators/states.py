"""Reconstruct table state from a change feed.

A key's state at a version is the insert or postimage from its latest commit at or before that version.
Ties are broken by taking the maximum row, comparing columns in table order with nulls first. If the
commit contains only deletes or preimages for the key, the key is absent. Null keys are ignored. The
feed must go back to the initial load, or begin with a snapshot tagged as inserts.

Each state is computed with a single ``max``, which allows partial aggregation before the shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from celltrail.feed import VERSION, is_insert_or_postimage, table_columns, value_columns
from celltrail.functions.cells import to_comparable, is_orderable
from celltrail.functions.columns import (
    struct_field_paths,
    has_non_null_key,
    literal_array,
    pack_struct,
    quote_identifiers,
)
from celltrail.operators.pairs import NEW, OLD
from celltrail.operators.shuffles import compute_in_bounded_tasks

ROW = "_row"


def max_row(
    df: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to the maximum row matching ``condition``, as a struct of ``columns``, or null if none match."""
    return _max_struct(
        df, columns, lambda row: row if condition is None else when(condition, row)
    )


def latest_row(
    df: DataFrame, columns: Sequence[str], rank: Column, condition: Column
) -> Column:
    """Aggregate to a struct holding the highest ``rank`` and that rank's ``max_row`` as ``row``."""
    return _max_struct(
        df,
        columns,
        lambda row: struct(rank.alias("rank"), when(condition, row).alias("row")),
    )


def project_state(state_column: str, columns: Sequence[str]) -> Column:
    """Select ``columns`` from a state struct. A null state stays null."""
    return when(
        isnotnull(state_column), struct(*struct_field_paths(state_column, columns))
    )


def up_to(feed: DataFrame, version: int | None) -> DataFrame:
    """Filter the feed to commits at or before ``version``. ``None`` returns the full feed."""
    return feed if version is None else feed.filter(col(VERSION) <= version)


def get_latest_states(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest version and its state as ``ROW``, which is null if the key is absent.

    Also supports streaming DataFrames.
    """
    latest = latest_row(
        feed, value_columns(feed, keys), col(VERSION), is_insert_or_postimage()
    )
    states = (
        feed.filter(has_non_null_key(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(latest["rank"].alias(VERSION), latest["row"].alias(ROW))
    )
    return compute_in_bounded_tasks(states, feed)


def get_commit_states(
    feed: DataFrame, keys: Sequence[str], *extra: Column
) -> DataFrame:
    """Return the post-commit state as ``ROW`` for each key and version, plus any ``extra`` aggregates."""
    state = max_row(feed, value_columns(feed, keys), is_insert_or_postimage())
    # Feeds are roughly ordered by version, so grouping by version first makes the sort cheaper.
    return (
        feed.filter(has_non_null_key(keys))
        .groupBy(VERSION, *quote_identifiers(keys))
        .agg(state.alias(ROW), *extra)
    )


def get_key_presence(
    feed: DataFrame, keys: Sequence[str], *group_by: Column
) -> DataFrame:
    """Return the latest version per key and ``group_by`` value, and whether the key is ``_present`` at it."""
    last_version = F.max(VERSION)
    last_upsert_version = F.max(when(is_insert_or_postimage(), col(VERSION)))
    return (
        feed.filter(has_non_null_key(keys))
        .groupBy(*quote_identifiers(keys), *group_by)
        .agg(
            last_version.alias(VERSION),
            equal_null(last_version, last_upsert_version).alias("_present"),
        )
    )


def snapshot(
    feed: DataFrame,
    keys: Sequence[str],
    version: int | None = None,
    last_commit: str | None = None,
) -> DataFrame:
    """Reconstruct the table as of ``version``, which defaults to the latest.

    If set, ``last_commit`` names an extra column holding each row's last commit version.
    """
    extra_columns = [col(VERSION).alias(last_commit)] if last_commit else []
    return (
        get_latest_states(up_to(feed, version), keys)
        .filter(isnotnull(ROW))
        .select(*quote_identifiers(keys), f"{ROW}.*", VERSION)
        .select(*quote_identifiers(table_columns(feed)), *extra_columns)
    )


def reconstruct_snapshots(
    feed: DataFrame,
    keys: Sequence[str],
    versions: Sequence[int],
    without: DataFrame | None = None,
) -> DataFrame:
    """Reconstruct the table at each of ``versions`` in a single pass, labelled by ``as_of_version``.

    ``without`` lists rows to exclude, by key and ``as_of_version``. Each state is sorted and shuffled
    once, then exploded across the versions for which it is valid.
    """
    versions = sorted(set(versions))
    interval_states = [
        _latest_row_between(feed, keys, *interval)
        for interval in pairwise([None, *versions])
    ]
    feed = up_to(feed, max(versions))
    histories = (
        feed.filter(has_non_null_key(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(array_compact(array(*interval_states)).alias("_steps"))
    )
    as_of = col("as_of_version")
    is_included = (as_of >= col("_step.rank")) & (
        isnull("_until") | (as_of < col("_until"))
    )
    if without is not None:
        exclusions = without.groupBy(*quote_identifiers(keys)).agg(
            collect_set(as_of).alias("_left_out")
        )
        histories = histories.join(exclusions, list(keys), "left")
        is_included &= ~array_contains("_left_out", as_of).eqNullSafe(True)
    return (
        compute_in_bounded_tasks(histories, feed)
        .select("*", posexplode("_steps").alias("_position", "_step"))
        .filter(isnotnull("_step.row"))
        .withColumn("_until", get("_steps", col("_position") + 1)["rank"])
        .withColumn("as_of_version", explode(literal_array(map(int, versions), "long")))
        .filter(is_included)
        .select(as_of, *quote_identifiers(keys), "_step.row.*")
    )


def pair_versions(
    feed: DataFrame,
    keys: Sequence[str],
    old_version: int | None,
    new_version: int | None,
) -> DataFrame:
    """Pair each key's states at two versions, with null where it is absent. ``None`` means the latest version.

    The result is lazy. Apply ``compute_in_bounded_tasks`` to the downstream report, so that filtered-out
    pairs are never materialized.
    """
    max_version = (
        None if None in (old_version, new_version) else max(old_version, new_version)
    )
    return (
        up_to(feed, max_version)
        .filter(has_non_null_key(keys))
        .groupBy(*quote_identifiers(keys))
        .agg(
            _state_at(feed, keys, old_version).alias(OLD),
            _state_at(feed, keys, new_version).alias(NEW),
        )
    )


def _max_struct(
    df: DataFrame, columns: Sequence[str], wrap: Callable[[Column], Column]
) -> Column:
    row = pack_struct(columns)
    row_type = df.select(*quote_identifiers(columns)).schema
    return (
        F.max(wrap(row))
        if is_orderable(row_type)
        else max_by(wrap(row), wrap(to_comparable(row, row_type)))
    )


def _latest_row_between(
    feed: DataFrame, keys: Sequence[str], start: int | None, end: int
) -> Column:
    """Aggregate to the ``latest_row`` in the version range ``(start, end]``, or null if it has no commits."""
    version = col(VERSION)
    in_range = version <= end if start is None else (version > start) & (version <= end)

    def build_ranked_state(row: Column) -> Column:
        return when(
            in_range,
            struct(
                version.alias("rank"), when(is_insert_or_postimage(), row).alias("row")
            ),
        )

    return _max_struct(feed, value_columns(feed, keys), build_ranked_state)


def _state_at(feed: DataFrame, keys: Sequence[str], version: int | None) -> Column:
    in_range = lit(True) if version is None else col(VERSION) <= version
    rank = when(in_range, col(VERSION))
    return latest_row(
        feed, value_columns(feed, keys), rank, in_range & is_insert_or_postimage()
    )["row"]
