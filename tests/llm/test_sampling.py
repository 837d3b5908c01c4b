"""Tests that hash sampling selects the rows with the smallest hashes, regardless of partitioning."""

import pytest
from pyspark.sql.functions import xxhash64

from celltrail.llm.sampling import sample_by_hash
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("size", [0, 30, 100_000])
def test_hash_threshold_does_not_change_sample(spark, size):
    hash_col = xxhash64("id")
    sample_df = sample_by_hash(spark.range(0, size, numPartitions=3), hash_col, 50)
    assert_same_rows(sample_df, spark.range(size).orderBy(hash_col).take(50))
