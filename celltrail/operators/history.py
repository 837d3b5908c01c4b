"""Row-level and cell-level change history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from celltrail.feed import COMMIT_TIME, VERSION, is_insert_or_postimage, value_columns
from celltrail.functions.cells import to_comparable, differs, new_text, old_text, same
from celltrail.functions.columns import (
    column,
    struct_field_paths,
    has_non_null_key,
    quote_identifiers,
)
from celltrail.functions.times import utc_day
from celltrail.operators.commits import with_author
from celltrail.operators.layouts import changed_cells
from celltrail.operators.pairs import NEW, OLD, get_cells, explode_cells, split_changes
from celltrail.operators.sequence import (
    estimate_slice_span,
    collapse_runs,
    forward_fill,
    with_previous,
)
from celltrail.operators.skew import join_lookup
from celltrail.operators.states import (
    ROW,
    get_commit_states,
    latest_row,
    project_state,
    get_key_presence,
)


def build_audit_log(
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    commit_log: DataFrame,
) -> DataFrame:
    """Return one row per changed cell in the ``get_unambiguous_updates`` output, with commit time and author."""
    cells = explode_cells(
        updates, columns, differs, old_value=old_text, new_value=new_text
    )
    return with_author(cells, commit_log).select(
        *quote_identifiers(keys),
        col(VERSION).alias("version"),
        "variable",
        "old_value",
        "new_value",
        col(COMMIT_TIME).alias("commit_time"),
        "user_name",
    )


def row_history(
    feed: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the SCD Type 2 history of ``columns`` for each key, with validity given as version ranges."""
    return build_state_intervals(
        get_commit_states(feed, keys).withColumn(ROW, project_state(ROW, columns)), keys
    )


def get_state_changes(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``get_commit_states`` rows that differ from the key's previous state.

    ``to_version`` is the version of the key's next change.
    """
    return collapse_runs(
        states,
        keys,
        VERSION,
        to_comparable(col(ROW), states.schema[ROW].dataType),
        "to_version",
    )


def build_state_intervals(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse ``get_commit_states`` rows into intervals in which a key exists with unchanged values.

    ``to_version`` is exclusive, and null for an open interval. Removing the key closes its interval.
    """
    return (
        get_state_changes(states, keys)
        .filter(isnotnull(ROW))
        .select(
            *quote_identifiers(keys),
            col(VERSION).alias("from_version"),
            "to_version",
            f"{ROW}.*",
        )
    )


def cell_blame(
    feed: DataFrame, keys: Sequence[str], columns: Sequence[str], commit_log: DataFrame
) -> DataFrame:
    """Return each cell's current value, with the version and author of the commit that last changed it."""
    states = get_commit_states(feed, keys).select(
        *quote_identifiers(keys), VERSION, project_state(ROW, columns).alias(NEW)
    )
    transitions = with_previous(states, keys, VERSION, col(NEW), OLD)
    last_change_versions = [
        F.max(when(isnull(OLD) | differs(cell), col(VERSION))).alias(cell.name)
        for cell in get_cells(transitions)
    ]
    current_rows = (
        transitions.groupBy(*quote_identifiers(keys))
        .agg(
            max_by(NEW, VERSION).alias(NEW),
            struct(*last_change_versions).alias("_since"),
        )
        .filter(isnotnull(NEW))
    )
    cells = explode_cells(
        current_rows,
        None,
        lambda cell: lit(True),
        value=new_text,
        since_version=lambda cell: column("_since", cell.name),
    )
    return with_author(cells.drop("_since"), commit_log, "since_version")


def reverted_changes(
    updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find A-to-B changes in the ``get_unambiguous_updates`` output where the cell's next change is B to A."""
    changes = split_changes(updates.drop(COMMIT_TIME), columns)
    transitions = with_previous(
        changes, [*keys, "variable"], VERSION, struct(VERSION, OLD, NEW), "_prior"
    )
    image_type = changes.schema[NEW].dataType
    is_revert = same(col(OLD), column("_prior", NEW), image_type) & same(
        col(NEW), column("_prior", OLD), image_type
    )
    reverted = transitions.filter(is_revert).select(
        *quote_identifiers(keys), col(VERSION).alias("reverted_version"), "_prior.*"
    )
    return changed_cells(reverted).select(
        *quote_identifiers(keys),
        "variable",
        col(VERSION).alias("version"),
        "reverted_version",
        "value",
    )


def join_as_of(
    df: DataFrame,
    on: Sequence[str],
    time: str,
    feed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    found: str,
) -> DataFrame:
    """Join each row to another table's ``columns`` as of the timestamp in its ``time`` column.

    The join keys ``on`` correspond to the feed's ``keys``. The ``found`` column indicates whether the
    key existed at that time. Lookups and commits are unioned into one timeline per key, so the cost
    scales with their sum rather than their product.
    """
    aliased_keys = [column(key).alias(name) for key, name in zip(keys, on, strict=True)]
    latest = latest_row(
        feed, value_columns(feed, keys), col(VERSION), is_insert_or_postimage()
    )
    lookups = df.select(
        *[column(name).alias(key) for key, name in zip(keys, on, strict=True)],
        column(time).alias(COMMIT_TIME),
        lit(True).alias("_asked"),
    )
    timeline = (
        feed.unionByName(lookups, allowMissingColumns=True)
        .filter(has_non_null_key([*keys, COMMIT_TIME]))
        .groupBy(*quote_identifiers(keys), unix_micros(COMMIT_TIME).alias("_at"))
        .agg(
            latest["rank"].alias(VERSION),
            latest["row"].alias(ROW),
            (count("_asked") > 0).alias("_asked"),
        )
        .select(
            *aliased_keys,
            "_at",
            "_asked",
            when(
                isnotnull(VERSION), struct(project_state(ROW, columns).alias("row"))
            ).alias("_state"),
        )
    )
    slice_span = estimate_slice_span(feed, unix_micros(COMMIT_TIME))
    as_of_states = forward_fill(
        timeline, on, "_at", "_state", col("_asked"), slice_span
    ).select(
        *quote_identifiers(on),
        timestamp_micros("_at").alias(time),
        col("_state.row").alias(ROW),
    )
    return join_lookup(df, as_of_states, [*on, time]).select(
        *quote_identifiers(df.columns),
        isnotnull(ROW).alias(found),
        *struct_field_paths(ROW, columns),
    )


def build_date_spine(days: DataFrame) -> DataFrame:
    """Return one row per date from the minimum to the maximum ``day``, inclusive."""
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return bounds.select(explode(sequence("first", "last")).alias("day"))


def count_daily_keys(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the live keys at the end of each UTC day, and the keys ``added`` and ``removed`` that day.

    Rows are first aggregated to one per key and day, so window size is bounded by the number of days.
    """
    day = utc_day(COMMIT_TIME).alias("day")
    is_live = col("_present")
    was_live = col("_was_present")
    daily_changes = (
        get_key_presence(feed, keys, day)
        .withColumn(
            "_was_present",
            lag(is_live, 1, False).over(
                Window.partitionBy(*quote_identifiers(keys)).orderBy("day")
            ),
        )
        .groupBy("day")
        .agg(
            count_if(is_live & ~was_live).alias("added"),
            count_if(was_live & ~is_live).alias("removed"),
        )
    )
    live_count = F.sum(col("added") - col("removed")).over(Window.orderBy("day"))
    return (
        build_date_spine(feed.select(day))
        .join(daily_changes, "day", "left")
        .fillna(0)
        .select("day", live_count.alias("live_ids"), "added", "removed")
    )
