"""Streaming jobs whose results depend on individual earlier commits.

Their state grows with the feed, so it is stored in tables rather than in Spark's state store.
``slices`` limits each batch to reading and rewriting the version ranges that contain its rows. Choose
``span``, the number of versions per slice, so that a slice covers a few dozen batches.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from celltrail.feed import (
    CHANGE_TYPE,
    COMMIT_TIME,
    FEED_COLUMNS,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
    has_change_type,
)
from celltrail.functions.columns import has_non_null_key, quote_identifiers
from celltrail.operators.history import get_state_changes, build_state_intervals
from celltrail.operators.layouts import changed_cells
from celltrail.operators.pairing import pair_images
from celltrail.operators.sessions import (
    SESSION_ORDER,
    merge_sessions,
    build_partial_sessions,
)
from celltrail.operators.states import get_commit_states
from celltrail.operators.updates import check_image_completeness
from celltrail.spec import TableSpec
from celltrail.streaming.sinks import AVAILABLE_NOW, RunningJob, Trigger
from celltrail.streaming.slices import SIGN, SLICE, start_sliced_sink

DEFAULT_SPAN = 1024


def start_cell_changes(
    changes: DataFrame,
    spec: TableSpec,
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
    span: int = DEFAULT_SPAN,
) -> RunningJob:
    """Append each changed cell of an update once, as soon as its preimage and postimage have both arrived."""
    update_keys = [*spec.keys, VERSION]

    def get_changed_cells(images: DataFrame) -> DataFrame:
        return changed_cells(
            pair_images(images, [*update_keys, SLICE], spec.tracked)
        ).distinct()

    images = _filter_update_images(changes, spec.keys).select(
        *quote_identifiers([*update_keys, *spec.tracked]), CHANGE_TYPE
    )
    return start_sliced_sink(
        images,
        update_keys,
        get_changed_cells,
        _rename_version_column,
        path,
        span,
        trigger,
    )


def start_unpaired_watch(
    changes: DataFrame,
    keys: Sequence[str],
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
    span: int = DEFAULT_SPAN,
) -> RunningJob:
    """Maintain the list of unpaired update images, with the missing image's type in ``missing_type``.

    Complete updates are also retained, so that a duplicate image is not reported as unpaired again.
    """

    def find_unpaired_images(images: DataFrame) -> DataFrame:
        return check_image_completeness(images, [*keys, SLICE]).dropna(
            subset="missing_type"
        )

    images = _filter_update_images(changes, keys).select(
        *quote_identifiers(keys), *FEED_COLUMNS
    )
    update_keys = [*keys, VERSION]
    return start_sliced_sink(
        images,
        update_keys,
        find_unpaired_images,
        _rename_version_column,
        path,
        span,
        trigger,
        absorbs_repeats=True,
    )


def start_history(
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
    span: int = DEFAULT_SPAN,
) -> RunningJob:
    """Maintain an SCD Type 2 history of ``columns`` for each key, with validity intervals by version.

    An out-of-order commit can split, shorten or merge intervals. Only an interval's start is stored, and
    it ends where the key's next stored state begins, so closing it never rewrites an older slice.
    """

    def get_interval_starts(images: DataFrame) -> DataFrame:
        return get_state_changes(
            get_commit_states(images, [*keys, SLICE]), [*keys, SLICE]
        ).drop("to_version")

    images = changes.filter(has_non_null_key(keys)).select(
        *quote_identifiers([*keys, *columns]), CHANGE_TYPE, VERSION
    )
    return start_sliced_sink(
        images,
        keys,
        get_interval_starts,
        lambda stored_df: build_state_intervals(stored_df, keys),
        path,
        span,
        trigger,
    )


def start_edit_sessions(
    changes: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
    span: int = DEFAULT_SPAN,
) -> RunningJob:
    """Sessionize each key's updates, splitting on inactivity longer than ``gap``. Open sessions are included.

    A late commit can extend a session or merge two. A session that spans slices is stored as a partial session in each.
    """
    group_keys = [SLICE, *keys, SIGN]

    def sessionize(commits: DataFrame) -> DataFrame:
        return merge_sessions(
            build_partial_sessions(commits, group_keys, gap), group_keys, gap
        )

    def merge_across_slices(stored_df: DataFrame) -> DataFrame:
        # After a restart with a larger gap, one retraction can cover several stored partial sessions.
        signed_commit_count = when(col(SIGN) > 0, col("commits")).otherwise(
            -col("commits")
        )
        return merge_sessions(
            stored_df.withColumn("commits", signed_commit_count), keys, gap
        )

    commits = changes.filter(
        has_non_null_key(keys) & has_change_type(POSTIMAGE)
    ).select(*quote_identifiers(keys), VERSION, COMMIT_TIME)
    return start_sliced_sink(
        commits,
        keys,
        sessionize,
        merge_across_slices,
        path,
        span,
        trigger,
        order=SESSION_ORDER,
    )


def _filter_update_images(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.filter(has_non_null_key(keys) & has_change_type(PREIMAGE, POSTIMAGE))


def _rename_version_column(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed(VERSION, "version")
