"""Incrementally maintain a result over a full history, processing only the slices that a batch affects.

Input rows and results are both partitioned into slices of ``span`` versions. A batch reads only the
slices that its rows belong to, however late they arrive, and recomputes the result for just the affected
groups. The delta against the stored result is appended as additions and retractions. A slice that has
accumulated many folders is compacted independently; the full history is never rewritten.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    rank,
    row_number,
    when,
)

from celltrail.feed import VERSION
from celltrail.functions.columns import quote_identifiers
from celltrail.operators.skew import join_lookup, get_shuffle_partitions
from celltrail.parallel import run_in_parallel
from celltrail.scratch import materialize
from celltrail.sources.versioned import Draft, VersionedFolder
from celltrail.streaming.sinks import RunningJob, Trigger, start_batch_sink

SLICE = "_version_slice"
FOLDERS_PER_SLICE = 16
# The slices that a batch reads are split into roughly this many version blocks in total. This keeps the
# block list small enough to broadcast, regardless of batch or history size.
MAX_BLOCKS = 2**16
# Stored duplicates of a row go to one task when joined with a later batch. Deduplicate above this count to limit skew.
MAX_COPIES = 16
# Small batches use fewer tasks than the session's shuffle partitions to avoid writing small files.
MIN_FILE_ROWS = 10_000

# 1 for a stored row that adds to the result, and -1 for a retraction.
SIGN = "_sign"
_BLOCK = "_version_block"
_SEEN_EARLIER = "_came_earlier"
_COPIES = "_copies_in_batch"

Step = Callable[[DataFrame], DataFrame]


def start_sliced_sink(
    stream_df: DataFrame,
    group: Sequence[str],
    transform: Step,
    finalize: Step,
    path: str,
    span: int,
    trigger: Trigger,
    *,
    absorbs_repeats: bool = False,
    order: Sequence[str] = (),
) -> RunningJob:
    """Maintain the result of ``transform`` over all distinct rows of a stream, applying ``finalize`` on read.

    ``transform`` must process each ``group`` and ``SLICE`` independently, preserve those columns, and return
    no duplicates. A restarted job reuses the ``span`` from its first run.

    Set ``absorbs_repeats`` if ``transform`` is a single duplicate-insensitive aggregation and ``group``
    includes the version. Rows are then stored and passed to it without deduplication, so that each task
    performs partial aggregation before their only shuffle.

    Set ``order`` if ``transform`` and ``finalize`` sort each group by those columns. Additions and retractions
    then cancel within the shuffle that those steps already require. Both receive the ``SIGN`` column, which
    ``transform`` must treat as an additional grouping key.
    """
    folder = VersionedFolder(stream_df.sparkSession, path)
    group_keys = [*group, SLICE]
    span = folder.details().get("span", span)

    def diff_against_stored(incoming_df: DataFrame, draft: Draft) -> DataFrame:
        if not (slices := _find_stored_slices(incoming_df, draft)):
            return transform(incoming_df).withColumn(SIGN, lit(1))
        stored_dfs = [draft.read_parts(name, slices) for name in ("arrived", "result")]
        if absorbs_repeats:
            # Unaffected groups that share a block with the batch recompute to the same rows and cancel out.
            old_input_df, old_result_df = (
                _filter_to_affected_blocks(df, incoming_df, slices, span)
                for df in stored_dfs
            )
            combined_df = old_input_df.unionByName(incoming_df)
        else:
            affected_groups = incoming_df.select(
                *quote_identifiers(group_keys)
            ).distinct()
            old_input_df, old_result_df = (
                join_lookup(df, affected_groups, group_keys, "semi")
                for df in stored_dfs
            )
            combined_df = materialize(old_input_df.unionByName(incoming_df).distinct())
        new_result_df = transform(combined_df).withColumn(SIGN, lit(1))
        return _consolidate_signed_rows(
            new_result_df.unionByName(old_result_df.withColumn(SIGN, -col(SIGN)))
        )

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        # Feeds arrive roughly in version order, so unshuffled rows are already clustered by slice.
        if order:
            incoming_df, delta_df = _compute_batch_delta(
                materialize(batch_df), draft, [SLICE, *group], transform, order
            )
        elif absorbs_repeats:
            incoming_df = materialize(batch_df)
            delta_df = _repartition_by_slice(diff_against_stored(incoming_df, draft))
        else:
            deduplicated_df = materialize(batch_df.distinct())
            incoming_df, delta_df = _repartition_by_slice(
                deduplicated_df
            ), _repartition_by_slice(diff_against_stored(deduplicated_df, draft))
        run_in_parallel(
            batch_df.sparkSession,
            lambda: _add(draft, "arrived", incoming_df, DataFrame.distinct),
            lambda: _add(draft, "result", delta_df, _consolidate_signed_rows),
        )

    def read_result() -> DataFrame:
        result_df = _consolidate_signed_rows(folder.read("result"), group, order).drop(
            SLICE
        )
        return finalize(result_df if order else result_df.drop(SIGN))

    sliced_df = stream_df.withColumn(SLICE, floor(col(VERSION) / span))
    return RunningJob(
        [start_batch_sink(sliced_df, path, write_batch, "append", trigger, span=span)],
        read_result,
    )


def _compute_batch_delta(
    incoming_df: DataFrame,
    draft: Draft,
    group_keys: Sequence[str],
    transform: Step,
    order: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the batch rows to store and the signed change in ``transform``'s output for the affected groups.

    All steps share one range-partitioning shuffle, which leaves the result clustered by slice. Rows are
    deduplicated first, so even a hot key sends a task no more rows than a slice has versions.
    """
    combined_df = materialize(_merge_with_stored_rows(incoming_df, draft, group_keys))
    row_count, exceeds_max_copies = combined_df.agg(
        count("*"), bool_or(col(_COPIES) > MAX_COPIES)
    ).first()
    if exceeds_max_copies:
        incoming_df = _repartition_by_slice(
            combined_df.filter(~col(_SEEN_EARLIER)).drop(_SEEN_EARLIER, _COPIES)
        )
    num_partitions = min(
        get_shuffle_partitions(combined_df), row_count // MIN_FILE_ROWS + 1
    )
    partitioned_df = combined_df.drop(_COPIES).repartitionByRange(
        num_partitions, *quote_identifiers(group_keys)
    )
    signs = when(col(_SEEN_EARLIER), lit([1, -1])).otherwise(lit([1]))
    return incoming_df, _consolidate_signed_rows(
        transform(partitioned_df.withColumn(SIGN, explode(signs)).drop(_SEEN_EARLIER)),
        group_keys,
        order,
    )


def _merge_with_stored_rows(
    incoming_df: DataFrame, draft: Draft, group_keys: Sequence[str]
) -> DataFrame:
    """Return each distinct row of the affected groups, with an already-stored flag and its count in the batch."""
    combined_df = incoming_df.withColumn(_SEEN_EARLIER, lit(False))
    if slices := _find_stored_slices(incoming_df, draft):
        affected_groups = (
            incoming_df.filter(col(SLICE).isin(slices))
            .select(*quote_identifiers(group_keys))
            .distinct()
        )
        old_input_df = join_lookup(
            draft.read_parts("arrived", slices), affected_groups, group_keys, "semi"
        )
        combined_df = combined_df.unionByName(
            old_input_df.withColumn(_SEEN_EARLIER, lit(True))
        )
    grouped = combined_df.groupBy(*quote_identifiers(incoming_df.columns))
    return grouped.agg(
        bool_or(_SEEN_EARLIER).alias(_SEEN_EARLIER),
        count_if(~col(_SEEN_EARLIER)).alias(_COPIES),
    )


def _find_stored_slices(incoming_df: DataFrame, draft: Draft) -> list[int]:
    """Return the batch's slices that already contain rows from earlier batches."""
    if not draft.has("arrived"):
        return []
    stored_slices = draft.folders_per_part("arrived")
    return [
        slice_id
        for (slice_id,) in incoming_df.select(SLICE).distinct().collect()
        if str(slice_id) in stored_slices
    ]


def _filter_to_affected_blocks(
    stored_df: DataFrame, incoming_df: DataFrame, slices: list[int], span: int
) -> DataFrame:
    """Filter the stored rows of ``slices`` to those that share a version block with an incoming row."""
    block_id = floor(col(VERSION) / math.ceil(len(slices) * span / MAX_BLOCKS))
    affected_blocks = (
        incoming_df.filter(col(SLICE).isin(slices))
        .select(block_id.alias(_BLOCK))
        .distinct()
    )
    return join_lookup(
        stored_df.withColumn(_BLOCK, block_id),
        broadcast(affected_blocks),
        [_BLOCK],
        "semi",
    ).drop(_BLOCK)


def _add(draft: Draft, name: str, df: DataFrame, compact: Step) -> None:
    draft.append_parts(name, df, SLICE)
    if slices_to_compact := [
        slice_id
        for slice_id, folder_count in draft.folders_per_part(name).items()
        if folder_count >= FOLDERS_PER_SLICE
    ]:
        draft.replace_parts(
            name,
            _repartition_by_slice(compact(draft.read_parts(name, slices_to_compact))),
            SLICE,
            slices_to_compact,
        )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Rebalance rows by slice to reduce the number of output files."""
    return df.hint("rebalance", SLICE)


def _consolidate_signed_rows(
    signed: DataFrame, group: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Sum the signs of identical rows and drop those whose additions and retractions cancel out.

    With ``order``, this uses a window partitioned by ``group``, which shares a shuffle with matching windows.
    """
    data_cols = [name for name in signed.columns if name != SIGN]
    if order:
        tiebreaker_cols = [name for name in data_cols if name not in (*group, *order)]
        window = Window.partitionBy(*quote_identifiers(group)).orderBy(
            *quote_identifiers([*order, *tiebreaker_cols])
        )
        is_first_occurrence = row_number().over(window) == rank().over(window)
        sign_sum = F.sum(SIGN).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        consolidated_df = signed.withColumn(
            SIGN, when(is_first_occurrence, sign_sum).cast("int")
        )
    else:
        consolidated_df = signed.groupBy(*quote_identifiers(data_cols)).agg(
            F.sum(SIGN).cast("int").alias(SIGN)
        )
    return consolidated_df.filter(col(SIGN) != 0)
