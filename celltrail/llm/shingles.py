"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Documents are hash-partitioned into blocks. Each block pre-aggregates its counts and requests the global
total from each shingle's shard, so even a shingle in every document sends its shard only one record per
block. Responses preserve request order, so they do not need to include the shingles.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from celltrail.llm.parcels import (
    SHARD_BATCH_SCHEMA,
    ShufflePlan,
    partition_records,
    pack_parcel,
    hash_to_shard,
    deserialize_batches,
)
from celltrail.llm.texts import hash_windows, hash_words_of_texts, utf8_texts

_REQUEST_DTYPE = np.dtype([("shingle", "<u8"), ("documents", "<u8")])
_RESPONSE_DTYPE = np.dtype("<u8")
_BLOCK_BATCH_SCHEMA = f"{SHARD_BATCH_SCHEMA}, asker long"


class ShingleVector(NamedTuple):
    """A document's distinct shingles in ascending order, with their TF-IDF weights and document frequencies."""

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    frequencies: np.ndarray


def inverse_frequency(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Compute the bounded IDF ``1 + log_N(N / df)``, from 1 (shingle in every document) to 2 (in only one).

    An unbounded IDF would give almost no weight to the text shared by a large cluster of near-duplicates,
    causing the cluster to split purely because of its size.
    """
    return 2 - np.log(doc_freqs) / np.log(max(n_docs, 2))


def map_shingle_vectors(
    docs: DataFrame,
    n_docs: int,
    plan: ShufflePlan,
    size: int,
    function: Callable[[Iterator[ShingleVector]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each block's vectors and return the resulting rows. ``docs`` must have ``n_docs`` rows.

    A shingle is ``size`` consecutive lowercased words, or all the words of a shorter text.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def request_frequencies(block: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(
            [shingles for shingles, _ in _shingle_counts(block, size)]
        )
        return _build_requests(
            *np.unique(all_shingles, return_counts=True),
            block["block"][0].as_py(),
            plan,
            hop=0,
        )

    def map_block_vectors(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = function(
            _build_vectors(block, size, _unpack_responses(responses), n_docs)
        )
        return pa.Table.from_struct_array(pa.array(list(rows), row_type))

    # Both steps reuse this shuffle, so the texts are only shuffled once.
    block = pmod(xxhash64("doc_id"), lit(plan.shards))
    partitioned = docs.select("doc_id", "text", block.alias("block")).repartition(
        "block"
    )
    responses = _resolve_frequency_requests(
        partitioned.groupBy("block").applyInArrow(
            request_frequencies, _BLOCK_BATCH_SCHEMA
        ),
        plan,
        hop=1,
    )
    return (
        partitioned.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(map_block_vectors, schema)
    )


def _shingle_counts(
    block: pa.Table, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lowercased = (
        text.decode(errors="replace").lower().encode()
        for text in utf8_texts(block["text"])
    )
    for word_hashes in hash_words_of_texts(lowercased):
        yield np.unique(
            hash_windows(word_hashes, min(size, len(word_hashes))), return_counts=True
        )


def _resolve_frequency_requests(
    requests: DataFrame, plan: ShufflePlan, hop: int
) -> DataFrame:
    """Resolve document frequency requests after ``hop`` hops. Intermediate shards merge and forward them."""

    def respond(shard: pa.Table) -> pa.Table:
        _, counts, indices = _merge_requests(shard)
        return _build_responses(shard, counts[indices])

    def forward_requests(shard: pa.Table) -> pa.Table:
        shingles, counts, _ = _merge_requests(shard)
        return _build_requests(shingles, counts, shard["shard"][0].as_py(), plan, hop)

    def relay_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
        *_, indices = _merge_requests(shard)
        return _build_responses(shard, _unpack_responses(responses)[indices])

    shards = requests.repartition("shard").groupBy("shard")
    if hop == plan.hops:
        return shards.applyInArrow(respond, _BLOCK_BATCH_SCHEMA)
    next_hop_responses = _resolve_frequency_requests(
        shards.applyInArrow(forward_requests, _BLOCK_BATCH_SCHEMA), plan, hop + 1
    )
    return shards.cogroup(next_hop_responses.groupBy("asker")).applyInArrow(
        relay_responses, _BLOCK_BATCH_SCHEMA
    )


def _build_requests(
    shingles: np.ndarray,
    counts: np.ndarray,
    requester: int,
    plan: ShufflePlan,
    hop: int,
) -> pa.Table:
    shards = plan.next_shards(requester, hop, hash_to_shard(shingles, plan.shards))
    batches = partition_records(
        np.rec.fromarrays([shingles, counts], dtype=_REQUEST_DTYPE), shards
    )
    return batches.append_column("asker", pa.repeat(requester, len(batches)))


def _merge_requests(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct shingles, their summed document counts, and each request's index into them."""
    requests = deserialize_batches(shard["parcel"], _REQUEST_DTYPE)
    shingles, indices = np.unique(requests["shingle"], return_inverse=True)
    return (
        shingles,
        np.bincount(indices, requests["documents"]).astype(_RESPONSE_DTYPE),
        indices,
    )


def _build_responses(shard: pa.Table, responses: np.ndarray) -> pa.Table:
    """Return the shard's batches with each request replaced by its response."""
    end_offsets = np.cumsum(
        pc.binary_length(shard["parcel"]).to_numpy() // _REQUEST_DTYPE.itemsize
    )
    batches = pa.array(
        map(pack_parcel, np.split(responses, end_offsets[:-1])), pa.binary()
    )
    return pa.table(
        {"shard": shard["shard"], "parcel": batches, "asker": shard["asker"]}
    )


def _unpack_responses(responses: pa.Table) -> np.ndarray:
    return deserialize_batches(responses.sort_by("shard")["parcel"], _RESPONSE_DTYPE)


def _build_vectors(
    block: pa.Table, size: int, block_doc_freqs: np.ndarray, n_docs: int
) -> Iterator[ShingleVector]:
    """Yield a TF-IDF vector per document. ``block_doc_freqs`` must align with the block's sorted distinct shingles."""
    shingle_counts = list(_shingle_counts(block, size))
    _, indices = np.unique(
        np.concatenate([shingles for shingles, _ in shingle_counts]),
        return_inverse=True,
    )
    start = 0
    for doc_id, (shingles, counts) in zip(
        block["doc_id"].to_pylist(), shingle_counts, strict=True
    ):
        doc_freqs = block_doc_freqs[indices[start : start + len(shingles)]]
        start += len(shingles)
        yield ShingleVector(
            doc_id, shingles, counts * inverse_frequency(doc_freqs, n_docs), doc_freqs
        )
