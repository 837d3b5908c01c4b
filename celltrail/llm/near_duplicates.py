"""Near-deduplication using weighted MinHash LSH over TF-IDF shingles, with exact verification.

1. Exclude exact duplicates, so later steps process each text once.
2. Compute shingle weights over all distinct texts (``shingles``). If the fraction of a text's weight in
   shared shingles is below the threshold, it cannot have a near-duplicate and needs no sketch.
3. Compute signatures for the remaining texts (``weighted_minhash``) and hash each band to an LSH bucket.
4. Compare each bucket's most central text with the others. Pairs whose weighted Jaccard similarity meets
   the threshold become edges, and each connected component is a duplicate class.
5. This resolves nearly all buckets. Run an exact search on the texts in the rest to find all remaining edges.

Buckets are never truncated or collected into one task, and texts already in the same class are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from celltrail.llm.columns import pack_keyed_rows, text_digest
from celltrail.llm.parcels import (
    ShufflePlan,
    pack_parcel,
    plan_shuffle,
    materialize_and_free_shuffle,
    deserialize_batches,
)
from celltrail.llm.shingles import ShingleVector, map_shingle_vectors
from celltrail.llm.texts import validate_window_size, hash_words
from celltrail.llm.weighted_minhash import WeightedMinHashSampler, intersection_weight
from celltrail.operators.graph import connected_components
from celltrail.operators.skew import join_lookup, join_lookup_to_table
from celltrail.scratch import materialize_to_parquet

# Computing a block's weights takes about 20x its text size in memory, which a reused worker retains.
BLOCK_TEXT_BYTES = 2 * 2**20
# The pivot count grows by this factor with each pass over the unresolved buckets.
PIVOT_GROWTH = 32

_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f8")])
# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The defaults miss 6 in 100,000 pairs at the threshold and almost none at 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    samples_per_band: int = 6
    seed: int = 0
    block_bytes: int = BLOCK_TEXT_BYTES

    def __post_init__(self) -> None:
        validate_window_size(self.shingle_words)
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must lie above 0 and not above 1, not at {self.threshold}"
            )


DEFAULT_SETTINGS = MinHashSettings()


def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each document's ``class_id`` (minimum id in its class), ``class_size`` and ``kept`` (true for that id).

    Null text is treated as empty, and texts without words match only exact duplicates. Rows with the same id
    and text count as one document. A row with a null id takes the class of its exact duplicates, or else null.
    Different texts that share an id may be merged into one class. Other columns are ignored.
    """
    classes = _assign_duplicate_classes(docs, settings)
    sizes = classes.groupBy("class_id").agg(count("*").alias("class_size"))
    return join_lookup(classes, sizes, ["class_id"]).select(
        "key.doc_id", "class_id", "class_size", _is_representative().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``near_duplicate_classes`` marks ``kept``."""
    representatives = _assign_duplicate_classes(docs, settings).filter(
        _is_representative()
    )
    return (
        pack_keyed_rows(docs, _key())
        .join(representatives, "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        text_digest(col("text")).alias("digest"),
    )


def _is_representative() -> Column:
    return equal_null("key.doc_id", "class_id")


def _assign_duplicate_classes(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Assign a ``class_id`` to each document ``key``. A text's ``node`` is the minimum id of its exact duplicates."""
    keys = docs.groupBy(_key().alias("key")).agg(
        F.max(octet_length("text")).alias("bytes")
    )
    keys = materialize_to_parquet(
        keys.withColumn("digest", col("key.digest")), "digests"
    )
    nodes = keys.groupBy("digest").agg(F.min("key.doc_id").alias("node"))
    keys = materialize_to_parquet(
        join_lookup(keys, nodes, ["digest"]).drop("digest"), "copies"
    )

    is_canonical = coalesce(col("key.doc_id") == col("node"), lit(False))
    num_docs, text_bytes = (
        keys.filter(is_canonical).agg(count("*"), F.sum("bytes")).first()
    )
    duplicate_keys = keys.filter(~is_canonical).select("key")
    distinct_docs = join_lookup_to_table(
        docs.select(_key().alias("key"), "text"), duplicate_keys, ["key"], "anti"
    )
    shuffle_plan = plan_shuffle(docs, text_bytes, settings.block_bytes)
    sketches = materialize_and_free_shuffle(
        _build_sketches(
            distinct_docs.select("key.doc_id", "text"), num_docs, shuffle_plan, settings
        ),
        "sketches",
    )

    labels = _link_buckets(sketches, settings.threshold)
    return join_lookup(keys, labels, ["node"]).select(
        "key", coalesce("label", "node").alias("class_id")
    )


def _build_sketches(
    docs: DataFrame, num_docs: int, shuffle_plan: ShufflePlan, settings: MinHashSettings
) -> DataFrame:
    """Build a sketch for each text that could have a near-duplicate.

    ``entries`` holds the weighted shingles that also occur in other texts. ``bands`` and ``rarest`` list the
    LSH and prefix-filter buckets, each with an upper bound on the weight ``shared`` with a candidate in that
    bucket and the remaining weight as ``own``.
    """
    sampler = WeightedMinHashSampler(
        settings.bands * settings.samples_per_band, settings.seed
    )

    def sketch_vectors(vectors: Iterator[ShingleVector]) -> Iterator[tuple]:
        for vector in vectors:
            is_shared, total_weight = vector.frequencies > 1, vector.weights.sum()
            shared_weight, min_overlap = (
                vector.weights[is_shared].sum(),
                (settings.threshold - _EPSILON) * total_weight,
            )
            if shared_weight and shared_weight >= min_overlap:
                entries = np.rec.fromarrays(
                    [vector.shingles[is_shared], vector.weights[is_shared]],
                    dtype=_ENTRY_DTYPE,
                )
                bands = [
                    (bucket, shared_weight, total_weight - shared_weight)
                    for bucket in _bands(vector, sampler, settings.bands)
                ]
                prefix = [
                    (shingle, weight, total_weight - weight)
                    for shingle, weight in _prefix_filter_shingles(vector, min_overlap)
                ]
                yield vector.doc_id, pack_parcel(entries), bands, prefix

    buckets_type = "array<struct<bucket: long, shared: double, own: double>>"
    schema = f"node long, entries binary, bands {buckets_type}, rarest {buckets_type}"
    return map_shingle_vectors(
        docs, num_docs, shuffle_plan, settings.shingle_words, sketch_vectors, schema
    )


def _bands(
    vector: ShingleVector, sampler: WeightedMinHashSampler, num_bands: int
) -> list[int]:
    """Hash each LSH band, skipping bands that cannot match because they contain a shingle unique to this text."""
    indices, levels = (
        part.reshape(num_bands, -1)
        for part in sampler.sample(vector.shingles, vector.weights)
    )
    samples = np.column_stack(
        [np.arange(num_bands), vector.shingles[indices].view(np.int64), levels]
    )
    can_match = (vector.frequencies[indices] > 1).all(axis=1)
    return (
        hash_words([band.tobytes() for band in samples[can_match]])
        .view(np.int64)
        .tolist()
    )


def _prefix_filter_shingles(
    vector: ShingleVector, min_overlap: float
) -> Iterator[tuple[int, float]]:
    """Return each shingle that could be the rarest one shared with a match, with its inclusive suffix weight."""
    order = np.argsort(vector.frequencies, kind="stable")
    suffix_weights = np.cumsum(vector.weights[order][::-1])[::-1]
    in_prefix = (vector.frequencies[order] > 1) & (suffix_weights >= min_overlap)
    return zip(
        vector.shingles[order[in_prefix]].view(np.int64).tolist(),
        suffix_weights[in_prefix].tolist(),
        strict=True,
    )


def _link_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Assign each sketched ``node`` a ``label``: the minimum node in its connected component of verified edges.

    Each pass picks some members of a bucket as pivots, compares them with its members from other classes,
    and then removes them. A bucket is resolved once it contains a single class.

    Most texts unresolved after the first pass narrowly fail to match a large class but share bands with many
    of its members. They are rebucketed by their rarest shingles, following the prefix and positional filters
    of Xiao et al. (2008), which separate them from that class without losing any edges.
    """

    def merge_classes(labels: DataFrame, members: DataFrame) -> DataFrame:
        components = connected_components(
            _verified_links(members, sketches, threshold)
        ).toDF("label", "merged")
        relabelled = join_lookup(labels, components, ["label"]).select(
            "node", coalesce("merged", "label").alias("label")
        )
        return materialize_to_parquet(relabelled, "classes")

    def drop_pivots_and_relabel(labels: DataFrame, members: DataFrame) -> DataFrame:
        return join_lookup(
            members.filter(~col("is_pivot")).drop("label", "is_pivot"),
            labels,
            ["node"],
            "inner",
        )

    members = materialize_to_parquet(
        _with_central_pivots(sketches.select("node", inline("bands"))), "buckets"
    )
    labels = merge_classes(
        sketches.select("node", col("node").alias("label")).distinct(), members
    )

    remaining = drop_pivots_and_relabel(labels, members)
    unresolved_buckets = (
        remaining.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved_nodes = materialize_to_parquet(
        join_lookup(remaining, unresolved_buckets, ["bucket"], "semi")
        .select("node", "label")
        .distinct(),
        "unsettled",
    )
    remaining = unresolved_nodes.join(sketches, "node").select(
        "node", "label", inline("rarest")
    )
    num_pivots = PIVOT_GROWTH
    while not (
        members := materialize_to_parquet(
            _with_outside_pivots(remaining, num_pivots, threshold), "buckets"
        )
    ).isEmpty():
        labels = merge_classes(labels, members)
        remaining = drop_pivots_and_relabel(labels, members)
        num_pivots = num_pivots * PIVOT_GROWTH
    return labels


def _with_central_pivots(members: DataFrame) -> DataFrame:
    central_node = F.min(struct("own", "node"))["node"]
    buckets = (
        members.groupBy("bucket")
        .agg(central_node.alias("centre"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return join_lookup(members, buckets, ["bucket"], "inner").select(
        *members.columns,
        col("node").alias("label"),
        (col("node") == col("centre")).alias("is_pivot"),
    )


def _with_outside_pivots(
    members: DataFrame, num_pivots: int, threshold: float
) -> DataFrame:
    """Return each unresolved bucket's members, flagging about ``num_pivots`` outside its largest class as pivots.

    A member is pruned if the minimum ``own`` and total weights in its bucket rule out any match there.
    """
    shared, own = col("shared"), col("own")
    class_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("size"),
        F.min(own).alias("own"),
        F.min(shared + own).alias("total"),
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        F.max(struct("size", "label"))["label"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        F.min(own).alias("least_own"),
        F.min("total").alias("least_total"),
    )
    is_sampled = pmod(xxhash64("node", lit(num_pivots)), col("outsiders")) < num_pivots
    return (
        join_lookup(
            members, bucket_stats.filter(col("outsiders") > 0), ["bucket"], "inner"
        )
        .filter(
            _meets_jaccard_threshold(
                shared,
                shared + own + greatest("least_own", col("least_total") - shared),
                threshold,
            )
        )
        .select(
            *members.columns,
            ((col("label") != col("largest")) & is_sampled).alias("is_pivot"),
        )
    )


def _verified_links(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return edges ``(a, b)`` between classes where a pivot and a member of its bucket meet the Jaccard threshold."""
    member = struct(struct("node", "label").alias("text"), "shared", "own")
    pivots = members.filter("is_pivot").select("bucket", member.alias("pivot"))
    combined_weight = (
        col("pivot.shared") + col("pivot.own") + col("mate.shared") + col("mate.own")
    )
    max_overlap = least("pivot.shared", "mate.shared")
    candidates = (
        members.select("bucket", member.alias("mate"))
        .join(pivots, "bucket")
        .filter(col("pivot.text.label") != col("mate.text.label"))
        .filter(
            _meets_jaccard_threshold(
                max_overlap, combined_weight - max_overlap, threshold
            )
        )
        .groupBy(
            least("pivot.text", "mate.text").alias("a"),
            greatest("pivot.text", "mate.text").alias("b"),
        )
        .agg(F.max(combined_weight).alias("both_weights"))
    )
    for side in ("a", "b"):
        entries = sketches.select("node", col("entries").alias(f"{side}_entries"))
        candidates = join_lookup(
            candidates.withColumn("node", col(side)["node"]), entries, ["node"], "inner"
        )
    overlap = arrow_udf(_intersection_weights, "double")("a_entries", "b_entries")
    matches = candidates.filter(
        _meets_jaccard_threshold(overlap, col("both_weights") - overlap, threshold)
    )
    return materialize_to_parquet(
        matches.select("a.label", "b.label").toDF("a", "b"), "links"
    )


def _meets_jaccard_threshold(
    intersection: Column, union: Column, threshold: float
) -> Column:
    return intersection >= (threshold - _EPSILON) * union


def _intersection_weights(left: pa.Array, right: pa.Array) -> pa.Array:
    def compute_overlap(*batches: pa.Scalar) -> float:
        a, b = (deserialize_batches([batch], _ENTRY_DTYPE) for batch in batches)
        return intersection_weight(a["shingle"], a["weight"], b["shingle"], b["weight"])

    return pa.array(list(map(compute_overlap, left, right)), pa.float64())
