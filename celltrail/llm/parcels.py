"""Shuffle large numbers of small records in binary batches.

A corpus has about as many fingerprints as words. One row per fingerprint would be many times the size of
the corpus, so each task serializes its records for a shard into one binary batch (the ``parcel`` column).
Spark shuffles the batches, and tasks in the next stage deserialize one shard at a time.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltrail.operators.skew import get_shuffle_partitions
from celltrail.scratch import materialize_to_parquet
from celltrail.session import temporary_settings

SHARD_BATCH_SCHEMA = "shard int, parcel binary"
# At this fan-out, a shard of a few hundred thousand records still yields about 20 records per batch.
MAX_FAN_OUT = 2**14


@dataclass(frozen=True)
class ShufflePlan:
    """A plan for routing records between any two shards in ``hops`` shuffles, each with ``fan_out`` targets per shard.

    Partitioning directly into millions of shards would leave one record per batch. Instead, as in an external
    radix sort, each hop resolves one digit of the destination. One hop handles tens of gigabytes of text,
    and two handle hundreds of terabytes.
    """

    fan_out: int
    hops: int

    @property
    def shards(self) -> int:
        """The total number of shards."""
        return self.fan_out**self.hops

    def next_shards(
        self, current_shard: int, hop: int, destinations: np.ndarray
    ) -> np.ndarray:
        """Return the next shard for each record that is in ``current_shard`` after ``hop`` hops."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        return destinations // stride * stride + current_shard % stride

    def relay(
        self,
        batches: DataFrame,
        record_dtype: np.dtype,
        partitioner: Callable[[np.ndarray], np.ndarray],
        combiner: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Run the remaining hops on batches partitioned for the first, applying ``combiner`` per intermediate shard."""

        def make_hop_udf(hop: int) -> Callable[[pa.Table], pa.Table]:
            def repartition_shard(shard: pa.Table) -> pa.Table:
                records = combiner(deserialize_batches(shard["parcel"], record_dtype))
                return partition_records(
                    records,
                    self.next_shards(
                        shard["shard"][0].as_py(), hop, partitioner(records)
                    ),
                )

            return repartition_shard

        for hop in range(1, self.hops):
            batches = batches.groupBy("shard").applyInArrow(
                make_hop_udf(hop), SHARD_BATCH_SCHEMA
            )
        return batches


def plan_shuffle(
    df: DataFrame, text_bytes: int | None, shard_bytes: int
) -> ShufflePlan:
    """Plan a shuffle with about ``shard_bytes`` of text per shard and at least as many shards as shuffle partitions."""
    num_shards = max(
        get_shuffle_partitions(df), math.ceil((text_bytes or 0) / shard_bytes)
    )
    num_hops = max(1, math.ceil(math.log(num_shards, MAX_FAN_OUT)))
    return ShufflePlan(math.ceil(num_shards ** (1 / num_hops)), num_hops)


def pack_parcel(records: np.ndarray) -> bytes:
    """Serialize records in byte-plane order, so high bytes form runs that compress well in the shuffle."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def deserialize_batches(
    batches: Iterable[pa.Scalar], record_dtype: np.dtype
) -> np.ndarray:
    """Deserialize batches into a single array of records, preserving order."""
    record_size = record_dtype.itemsize
    byte_matrices = [
        np.frombuffer(batch.as_buffer(), np.uint8).reshape(record_size, -1).T
        for batch in batches
    ]
    records = np.empty(sum(map(len, byte_matrices)), record_dtype)
    if byte_matrices:
        np.concatenate(
            byte_matrices, out=records.view(np.uint8).reshape(-1, record_size)
        )
    return records


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so shard order follows hash order."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.int32)


def partition_records(records: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    """Serialize records into one batch per non-empty shard, preserving order within each batch."""
    # Downcast because NumPy uses radix sort for narrow integers.
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shards, counts = np.unique(shard_ids, return_counts=True)
    batches = map(pack_parcel, np.split(records.take(order), np.cumsum(counts))[:-1])
    return pa.table(
        {
            "shard": pa.array(shards, pa.int32()),
            "parcel": pa.array(batches, pa.binary()),
        }
    )


def materialize_and_free_shuffle(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to Parquet and delete its shuffle files immediately. Later jobs recover from the table."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_to_parquet(df, name)
