"""Tests for record batch serialization and balanced multi-hop shuffles with bounded fan-out."""

import numpy as np
import pytest

from celltrail.llm.parcels import (
    MAX_FAN_OUT,
    ShufflePlan,
    partition_records,
    plan_shuffle,
    deserialize_batches,
)

RECORD = np.dtype([("hash", "<u8"), ("shard", "<i4")])


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_partitioned_records_round_trip_in_stable_shard_order(count):
    rng = np.random.default_rng(0)
    records = np.rec.fromarrays(
        [rng.integers(2**63, size=count), rng.integers(300, size=count)], dtype=RECORD
    )
    deserialized = deserialize_batches(
        partition_records(records, records["shard"])["parcel"], RECORD
    )
    assert deserialized.tolist() == sorted(
        records.tolist(), key=lambda record: record[1]
    )


def test_shuffle_reaches_destinations_with_bounded_fan_out_and_no_skew():
    plan = ShufflePlan(fan_out=4, hops=3)
    current_shards, destinations = np.indices([plan.shards] * 2).reshape(2, -1)
    for hop in range(plan.hops):
        next_shards = plan.next_shards(current_shards, hop, destinations)
        assert (
            len(set(zip(current_shards, next_shards, strict=True)))
            == plan.shards * plan.fan_out
        )
        assert set(np.bincount(next_shards)) == {plan.shards}
        current_shards = next_shards
    assert (current_shards == destinations).all()


def test_plans_two_hops_for_100_tb(spark):
    plan = plan_shuffle(spark.range(0), 10**14, shard_bytes=2 * 2**20)
    assert plan.hops == 2 and plan.fan_out <= MAX_FAN_OUT
    assert plan.shards * 2 * 2**20 == pytest.approx(10**14, rel=0.01)
