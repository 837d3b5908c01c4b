"""Skew-resistant joins, sorts and row expansion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    equal_null,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from celltrail.functions.columns import all_of, column, quote_identifiers
from celltrail.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# A key with at least this many rows is hot. Hot keys are detected from a small sample of the rows.
HOT_KEY_ROWS = 100_000
HOT_KEY_DETECTION_SHARE = 0.002
MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 4

TABLE_ROWS = "_table_rows"

COPIES_PER_CHUNK = 100_000

_FIXED_WIDTH_TYPES = (
    NumericType | BooleanType | DateType | TimestampType | TimestampNTZType
)


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup with one row per key.

    The join is null-safe. For semi and anti joins, the lookup may contain duplicate keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
    which is not the case when the lookup was just grouped by the same keys. Null-safe equality shuffles
    on derived expressions, so this join can always be split.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        equal_null(column(key), column(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_lookup_to_table(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``join_lookup`` to rows read directly from a large table. Join key types must match on both sides.

    The lookup is materialized and measured eagerly. A small lookup is broadcast to avoid shuffling the
    table. Otherwise, the table's hot keys are salted. Detecting them requires a scan, unless the lookup
    has a ``TABLE_ROWS`` column with the table's row counts grouped by ``counted_by``, a subset of the keys.
    """
    lookup = materialize(lookup)
    if size_in_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return join_lookup(df, broadcast(lookup.drop(TABLE_ROWS)), keys, how)
    key_hash = xxhash64(*quote_identifiers(counted_by or keys))
    if counted_by:
        key_counts = lookup.select(key_hash.alias("key"), TABLE_ROWS)
    else:
        sample = df.select(key_hash.alias("key")).sample(
            HOT_KEY_DETECTION_SHARE, seed=0
        )
        key_counts = sample.groupBy("key").agg(
            (count("*") / HOT_KEY_DETECTION_SHARE).alias(TABLE_ROWS)
        )
    hot_keys = (
        key_counts.filter(col(TABLE_ROWS) >= HOT_KEY_ROWS)
        .orderBy(desc(TABLE_ROWS))
        .take(MAX_HOT_KEYS)
    )
    lookup = lookup.drop(TABLE_ROWS).hint("merge")
    if not hot_keys:
        return join_lookup(df, lookup, keys, how)
    return _join_salted(
        df, lookup, keys, how, key_hash.isin([row.key for row in hot_keys])
    )


def size_in_bytes(frame: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size by scanning all of its rows."""
    variable_width_cols = [
        field.name
        for field in frame.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    size_exprs = [
        F.sum(octet_length(column(name).cast("string"))) for name in variable_width_cols
    ]
    row_count, *column_sizes = frame.agg(count("*"), *size_exprs).first()
    return row_count * 8 * (len(frame.columns) + 1) + sum(filter(None, column_sizes))


def sort_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, breaking ties by input partition so rows with equal sort keys can span partitions."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be at least 1.

    Large counts are split into chunks that are repartitioned across all tasks before being exploded.
    """
    remaining_copies = explode(sequence(col(count_col), lit(1), lit(-COPIES_PER_CHUNK)))
    chunk_size = least(col("_left"), lit(COPIES_PER_CHUNK))
    return (
        df.withColumn("_left", remaining_copies)
        .repartition(get_shuffle_partitions(df))
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_col, "_left", "_copy")
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], id_col: str, name: str
) -> DataFrame:
    """Number each group's rows from 1, in an arbitrary but deterministic order based on the unique ``id_col``.

    Rows are numbered within salted buckets of each group, and only the bucket counts go to a single task.
    """
    bucket_keys = [*group_cols, "_bucket"]
    salted = df.withColumn(
        "_bucket", pmod(xxhash64(id_col), lit(get_shuffle_partitions(df)))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*quote_identifiers(group_cols)).orderBy("_bucket")
    ) - col("count")
    offsets = (
        salted.groupBy(*quote_identifiers(bucket_keys))
        .count()
        .select(*quote_identifiers(bucket_keys), bucket_offset.alias("_earlier"))
    )
    numbered = salted.withColumn(
        name,
        F.row_number().over(
            Window.partitionBy(*quote_identifiers(bucket_keys)).orderBy(id_col)
        ),
    )
    row_number = col(name) + col("_earlier")
    return (
        join_lookup(numbered, offsets, bucket_keys)
        .withColumn(name, row_number)
        .drop("_bucket", "_earlier")
    )


def _join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Join with hot keys salted by input partition, replicating their lookup rows for every salt.

    AQE alone is not enough here: it detects skew by shuffle bytes, and a key made up of duplicate rows
    compresses to almost nothing. Hot key detection affects only partitioning, never the result. The
    salt comes from the input partition ID, so it is deterministic across task retries.
    """
    num_salts = when(
        is_hot, SALTS_PER_PARTITION * get_shuffle_partitions(df)
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_lookup(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")
