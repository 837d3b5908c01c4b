"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest ``row_hash``, a 64-bit hash that must be unique per row.

    Rows are counted and prefiltered so that the single task running the final top-k receives about
    ``2 * limit`` rows in total, rather than ``limit`` from every partition.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )
