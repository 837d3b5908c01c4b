"""Trace row lineage across key changes, and dependencies between commits that modify the same rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by, struct, when

from celltrail.feed import (
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
    has_change_type,
    value_columns,
)
from celltrail.functions.cells import to_comparable
from celltrail.functions.columns import (
    column,
    has_non_null_key,
    pack_struct,
    quote_identifiers,
)
from celltrail.operators.graph import connected_components, compute_shortest_hops
from celltrail.operators.layouts import report_cell
from celltrail.operators.pairs import NEW, OLD, get_cells
from celltrail.operators.skew import join_lookup, join_lookup_to_table
from celltrail.operators.updates import check_image_completeness
from celltrail.scratch import materialize
from celltrail.spec import TableSpec


def build_key_edges(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build edges ``(a, b)`` connecting the old and new keys of rows whose key changed.

    A key change appears as a commit with only a preimage for one key and only a postimage for another,
    equal in all non-key columns. When several keys share such an image, each is linked to the minimum
    key, which gives the same connected components as linking every pair.
    """
    columns = value_columns(feed, keys)
    image = to_comparable(
        pack_struct(columns), feed.select(*quote_identifiers(columns)).schema
    )
    incomplete_updates = check_image_completeness(feed, keys).filter(
        isnotnull("missing_type")
    )
    images = feed.filter(has_change_type(PREIMAGE, POSTIMAGE)).select(
        *quote_identifiers(keys), VERSION, image.alias("_image")
    )
    unpaired_images = materialize(
        join_lookup_to_table(images, incomplete_updates, [*keys, VERSION], "inner")
        .select(pack_struct(keys).alias("a"), VERSION, "_image", "missing_type")
        .distinct()
    )
    min_keys = (
        unpaired_images.groupBy(VERSION, "_image")
        .agg(
            F.min("a").alias("b"),
            (F.min("missing_type") != F.max("missing_type")).alias("_both_sides"),
        )
        .filter("_both_sides")
    )
    edges = join_lookup(unpaired_images, min_keys, [VERSION, "_image"], "inner").select(
        "a", "b"
    )
    return edges.filter(col("a") != col("b")).distinct()


def resolve_key_lineages(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every key involved in a key change, with its lineage's minimum key and key count.

    The minimum key's columns are named ``lineage_<key>``.
    """
    members = connected_components(build_key_edges(feed, keys))
    lineage_sizes = members.groupBy("label").agg(count("*").alias("lineage_size"))
    min_key_columns = [column("label", key).alias(f"lineage_{key}") for key in keys]
    return join_lookup(members, lineage_sizes, ["label"]).select(
        "node.*", *min_key_columns, "lineage_size"
    )


def diff_lineages(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each lineage's net change: ``first_<key>``, ``last_<key>`` and one cell per tracked column.

    Rows within a lineage are ordered by version, key and tracked values. The first insert or preimage
    is compared with the last postimage.
    """
    members = connected_components(build_key_edges(feed, spec.keys)).select(
        "node.*", col("label").alias("_lineage")
    )
    lineage_rows = join_lookup_to_table(feed, members, spec.keys, "inner").withColumn(
        "_step",
        struct(
            VERSION,
            pack_struct(spec.keys).alias("key"),
            pack_struct(spec.tracked).alias("row"),
        ),
    )
    sort_key = to_comparable(col("_step"), lineage_rows.schema["_step"].dataType)
    first = min_by("_step", when(has_change_type(INSERT, PREIMAGE), sort_key))
    last = max_by("_step", when(has_change_type(POSTIMAGE), sort_key))
    pairs = lineage_rows.groupBy("_lineage").agg(
        first["key"].alias("first"),
        last["key"].alias("last"),
        first["row"].alias(OLD),
        last["row"].alias(NEW),
    )
    endpoint_keys = [
        column(endpoint, key).alias(f"{endpoint}_{key}")
        for endpoint in ("first", "last")
        for key in spec.keys
    ]
    return pairs.select(*endpoint_keys, *map(report_cell, get_cells(pairs)))


def find_dependent_commits(
    feed: DataFrame, keys: Sequence[str], start_version: int, end_version: int
) -> DataFrame:
    """Return the commits from ``start_version`` to ``end_version`` inclusive, and their transitive dependents.

    A commit depends on the previous commit that modified the same key. ``hops`` is the length of the
    shortest dependency path. Earlier history cannot affect the result, so it is never read.
    """
    changes = feed.filter((col(VERSION) >= start_version) & has_non_null_key(keys))
    chains = changes.select(
        pack_struct(keys).alias("chain"), col(VERSION).alias("node")
    ).distinct()
    start_nodes = (
        feed.filter(col(VERSION).between(start_version, end_version))
        .select(col(VERSION).alias("node"))
        .distinct()
    )
    return compute_shortest_hops(chains, start_nodes).withColumnRenamed(
        "node", "version"
    )
