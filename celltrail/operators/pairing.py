"""Join old and new row images by key, keeping the pairs that changed.

Key uniqueness is not enforced, so a key with ``m`` old and ``n`` new images yields up to ``m * n`` report
rows. Nearly all keys have one or two of each and use a regular join. Skewed keys are detected first and
handled separately: their images are deduplicated for comparison and salted to spread the join across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    to_json,
    xxhash64,
)

from celltrail.feed import CHANGE_TYPE, INSERT, POSTIMAGE, PREIMAGE, has_change_type
from celltrail.functions.cells import CellFunction, changed, to_comparable
from celltrail.functions.columns import (
    column,
    has_non_null_key,
    pack_struct,
    quote_identifiers,
)
from celltrail.operators.frames import literal_frame, union_all
from celltrail.operators.pairs import NEW, OLD, any_cell
from celltrail.operators.skew import repeat_rows, get_shuffle_partitions

# A key with more images than this on either side is skewed, and that side is split into bands (salt buckets).
IMAGES_PER_BAND = 1024
MAX_BANDS = 4096
# Caps the size of the broadcast. Any further skewed keys use the regular join, with the same result.
MAX_CROWDED_KEYS = 200_000


def pair_images(
    feed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    predicate: CellFunction = changed,
) -> DataFrame:
    """Pair each non-null key's inserts and preimages with its postimages, regardless of version.

    A pair is kept if any of its cells satisfies ``predicate``. This eagerly runs one Spark job over the
    key columns to detect skewed keys.
    """
    keys = list(keys)
    images = feed.filter(
        has_non_null_key(keys) & has_change_type(INSERT, PREIMAGE, POSTIMAGE)
    )
    is_new = has_change_type(POSTIMAGE)
    image = pack_struct(columns)
    old = images.filter(~is_new).select(*quote_identifiers(keys), image.alias(OLD))
    new = images.filter(is_new).select(*quote_identifiers(keys), image.alias(NEW))
    pair_filter = any_cell(new, predicate)

    skewed_keys = _find_skewed_keys(images, keys)
    if skewed_keys is None:
        return old.join(new, keys).filter(pair_filter)

    hash_matches = xxhash64(*quote_identifiers(keys)) == col("_key_hash")
    regular_pairs = (
        old.join(skewed_keys, hash_matches, "anti")
        .join(new.join(skewed_keys, hash_matches, "anti"), keys)
        .filter(pair_filter)
    )
    skewed_pairs = _pair_in_tiles(
        old.join(skewed_keys, hash_matches), new.join(skewed_keys, hash_matches), keys
    ).filter(pair_filter)
    count_columns = [f"{OLD}_copies", f"{NEW}_copies"]
    is_unique = greatest(*count_columns) == 1
    duplicate_pairs = skewed_pairs.filter(~is_unique).withColumn(
        "_copies", col(count_columns[0]) * col(count_columns[1])
    )
    return union_all(
        [
            regular_pairs,
            skewed_pairs.filter(is_unique).drop(*count_columns),
            repeat_rows(duplicate_pairs.drop(*count_columns), "_copies"),
        ]
    )


def pair_snapshots(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    predicate: CellFunction = changed,
) -> DataFrame:
    """Apply ``pair_images`` to the rows of two snapshots, allowing for schema drift."""
    return pair_images(
        snapshot_images(old, new, [*keys, *columns]), keys, columns, predicate
    )


def snapshot_images(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` of two snapshots as preimages and postimages.

    Types are widened, and a column missing from one snapshot is filled with nulls.
    """
    requested_columns = {name.lower() for name in columns}

    def select_images(snapshot: DataFrame, change_type: str) -> DataFrame:
        available_columns = quote_identifiers(
            name for name in snapshot.columns if name.lower() in requested_columns
        )
        return snapshot.select(*available_columns, lit(change_type).alias(CHANGE_TYPE))

    images = select_images(old, PREIMAGE).unionByName(
        select_images(new, POSTIMAGE), allowMissingColumns=True
    )
    return images.select(*quote_identifiers(columns), CHANGE_TYPE)


def _find_skewed_keys(images: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hashes of the most skewed keys with each side's band count, or None if there is no skew."""

    def count_bands(side_filter: Column) -> Column:
        required_bands = ceil(count_if(side_filter) / IMAGES_PER_BAND)
        return greatest(least(required_bands, lit(MAX_BANDS)), lit(1))

    tile_count = col(f"{OLD}_bands") * col(f"{NEW}_bands")
    skewed_keys = (
        images.groupBy(xxhash64(*quote_identifiers(keys)))
        .agg(
            count_bands(~has_change_type(POSTIMAGE)).alias(f"{OLD}_bands"),
            count_bands(has_change_type(POSTIMAGE)).alias(f"{NEW}_bands"),
        )
        .filter(tile_count > 1)
        .orderBy(tile_count.desc())
        .take(MAX_CROWDED_KEYS)
    )
    if not skewed_keys:
        return None
    schema = f"_key_hash long, {OLD}_bands long, {NEW}_bands long"
    return broadcast(literal_frame(images.sparkSession, skewed_keys, schema))


def _pair_in_tiles(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Pair deduplicated images using a salted join, keeping each image's occurrence count.

    Each combination of an old band and a new band forms a tile, which is part of the join key. Tiles are
    small but expensive to process, so the partition count is fixed to stop Spark from coalescing them.
    """
    join_keys = [*keys, f"{OLD}_band", f"{NEW}_band"]

    def deduplicate_and_salt(
        images: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        value = to_comparable(column(side), images.schema[side].dataType)
        # Grouping treats -0.0 and 0.0 as equal, but they are formatted differently; the JSON keeps them distinct.
        dedup_columns = [value.alias("_value"), to_json(side).alias("_text")]
        return (
            images.groupBy(
                *quote_identifiers(keys), f"{OLD}_bands", f"{NEW}_bands", *dedup_columns
            )
            .agg(first(side).alias(side), count("*").alias(f"{side}_copies"))
            .select(
                *quote_identifiers(keys),
                side,
                f"{side}_copies",
                (pmod(xxhash64("_value"), col(f"{side}_bands")) + 1).alias(
                    f"{side}_band"
                ),
                explode(sequence(lit(1), f"{other_side}_bands")).alias(
                    f"{other_side}_band"
                ),
            )
            .repartition(get_shuffle_partitions(images), *quote_identifiers(join_keys))
        )

    return (
        deduplicate_and_salt(old, OLD, NEW)
        .join(deduplicate_and_salt(new, NEW, OLD), join_keys)
        .select(*quote_identifiers(keys), OLD, NEW, f"{OLD}_copies", f"{NEW}_copies")
    )
