"""Find duplicate passages in a corpus by fingerprinting every sliding window of words."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from celltrail.llm.parcels import (
    SHARD_BATCH_SCHEMA,
    ShufflePlan,
    partition_records,
    hash_to_shard,
    deserialize_batches,
)
from celltrail.llm.texts import hash_windows, hash_words_of_texts, utf8_texts

# Longer passages are split into chunks, with the same boundaries for every document that repeats them.
MAX_PASSAGE_WINDOWS = 1024

_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("doc_id", "<i8"), ("start", "<i4")]
)
# The window at ``start`` in ``doc_id`` also occurs at ``start + shift`` in the earlier document ``origin``.
_REPEAT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("origin", "<i8"), ("shift", "<i4"), ("start", "<i4")]
)
# Fibonacci hashing: multiplying by 2^64 divided by the golden ratio spreads consecutive ids evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_duplicate_passages(
    docs: DataFrame, window: int, plan: ShufflePlan, block_bytes: int
) -> DataFrame:
    """Find the word spans (``start``, ``length``) of a lower-id document ``origin`` that ``doc_id`` duplicates.

    Together the passages cover every window that also occurs in an earlier document. If several earlier
    documents match, any may be reported as ``origin``, which allows hot keys to be spread across shards.
    """

    def shard_by_window(occurrences: np.ndarray) -> np.ndarray:
        return hash_to_shard(occurrences["fingerprint"], plan.shards)

    def shard_by_doc(records: np.ndarray) -> np.ndarray:
        return hash_to_shard(_hash_doc_ids(records["doc_id"]), plan.shards)

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_occurrence_blocks(batches, window, block_bytes):
            if len(salted := _salt_later_documents(block)):
                yield from partition_records(
                    salted,
                    plan.next_shards(
                        shard_by_doc(salted[:1])[0], 0, shard_by_window(salted)
                    ),
                ).to_batches()

    def find_repeats(shard: pa.Table) -> pa.Table:
        repeats = _repeats(deserialize_batches(shard["parcel"], _OCCURRENCE_DTYPE))
        return partition_records(
            repeats,
            plan.next_shards(shard["shard"][0].as_py(), 0, shard_by_doc(repeats)),
        )

    def merge_repeats(shard: pa.Table) -> pa.Table:
        return _merge_consecutive_repeats(
            deserialize_batches(shard["parcel"], _REPEAT_DTYPE), window
        )

    docs_with_id = docs.filter(isnotnull("doc_id")).select("doc_id", "text")
    # Sorting also keeps the blocks deterministic across task retries.
    occurrences = docs_with_id.sortWithinPartitions("doc_id", "text").mapInArrow(
        fingerprint_windows, SHARD_BATCH_SCHEMA
    )
    by_window = plan.relay(
        occurrences,
        _OCCURRENCE_DTYPE,
        shard_by_window,
        partial(_salt_later_documents, keep_range=True),
    )
    repeats = by_window.groupBy("shard").applyInArrow(find_repeats, SHARD_BATCH_SCHEMA)
    by_document = plan.relay(repeats, _REPEAT_DTYPE, shard_by_doc).groupBy("shard")
    return by_document.applyInArrow(
        merge_repeats, "doc_id long, origin long, start int, length int"
    )


def _iter_occurrence_blocks(
    batches: Iterable[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[np.ndarray]:
    def build_block() -> np.ndarray:
        fingerprints = [
            hash_windows(word_hashes, window)
            for word_hashes in hash_words_of_texts(texts)
        ]
        counts = list(map(len, fingerprints))
        starts = np.concatenate([np.arange(count, dtype=np.int32) for count in counts])
        return np.rec.fromarrays(
            [np.concatenate(fingerprints), np.repeat(doc_ids, counts), starts],
            dtype=_OCCURRENCE_DTYPE,
        )

    doc_ids, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True
        ):
            doc_ids.append(doc_id)
            texts.append(text)
            buffered_bytes += len(text)
            if buffered_bytes >= block_bytes:
                yield build_block()
                doc_ids, texts, buffered_bytes = [], [], 0
    if doc_ids:
        yield build_block()


def _salt_later_documents(block: np.ndarray, keep_range: bool = False) -> np.ndarray:
    """Reduce skew by salting each window's fingerprint in all but the block's earliest document containing it.

    Occurrences in later documents get a per-block salt, as does an extra copy of the first occurrence.
    Set ``keep_range`` for records in mid-shuffle, since the leading digits of their shard id are already fixed.
    """
    first_indices = _first_occurrence_indices(block)
    is_later = block["doc_id"][first_indices] < block["doc_id"]
    is_salted = is_later.copy()
    is_salted[first_indices[is_later]] = True
    salted = block.compress(is_salted)
    salted["fingerprint"] += _hash_doc_ids(block["doc_id"][:1])
    if keep_range:
        min_hash = block["fingerprint"].min()
        salted["fingerprint"] = min_hash + salted["fingerprint"] % (
            block["fingerprint"].max() - min_hash + 1
        )
    return np.concatenate([block.compress(~is_later), salted])


def _first_occurrence_indices(occurrences: np.ndarray) -> np.ndarray:
    """Map each occurrence to the index of its window's first occurrence, ordered by ``doc_id`` and ``start``."""
    _, window_ids, counts = np.unique(
        occurrences["fingerprint"], return_inverse=True, return_counts=True
    )
    dup_indices = np.flatnonzero(counts[window_ids] > 1)
    order = np.lexsort(
        [
            occurrences["start"][dup_indices],
            occurrences["doc_id"][dup_indices],
            window_ids[dup_indices],
        ]
    )
    dup_indices = dup_indices[order]
    group_sizes = counts[counts > 1]
    first_indices = np.arange(len(occurrences))
    first_indices[dup_indices] = np.repeat(
        dup_indices[np.cumsum(group_sizes) - group_sizes], group_sizes
    )
    return first_indices


def _repeats(occurrences: np.ndarray) -> np.ndarray:
    first_indices = _first_occurrence_indices(occurrences)
    repeat_indices = np.flatnonzero(
        occurrences["doc_id"][first_indices] < occurrences["doc_id"]
    )
    repeat = occurrences.take(repeat_indices)
    origin = occurrences.take(first_indices[repeat_indices])
    fields = [
        repeat["doc_id"],
        origin["doc_id"],
        origin["start"] - repeat["start"],
        repeat["start"],
    ]
    return np.rec.fromarrays(fields, dtype=_REPEAT_DTYPE)


def _merge_consecutive_repeats(repeats: np.ndarray, window: int) -> pa.Table:
    """Merge repeated windows into passages where they are consecutive in both the document and its origin."""
    repeats = repeats.take(
        np.lexsort([repeats[field] for field in reversed(_REPEAT_DTYPE.names)])
    )
    origin_starts = repeats["start"] + repeats["shift"]
    is_boundary = (np.diff(origin_starts) > 1) | (
        np.diff(origin_starts // MAX_PASSAGE_WINDOWS) != 0
    )
    for field in ("doc_id", "origin", "shift"):
        is_boundary |= repeats[field][1:] != repeats[field][:-1]
    first = np.flatnonzero(np.append(True, is_boundary))
    last = np.flatnonzero(np.append(is_boundary, True))
    return pa.table(
        {
            "doc_id": repeats["doc_id"][first],
            "origin": repeats["origin"][first],
            "start": origin_starts[first],
            "length": origin_starts[last] - origin_starts[first] + window,
        }
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return doc_ids.astype(np.uint64) * _HASH_MULTIPLIER
