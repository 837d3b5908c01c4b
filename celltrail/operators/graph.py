"""Connected components and shortest paths, computed by iterating joins and aggregations until convergence.

Rows are aggregated before each shuffle, so no task holds a node's full adjacency list or an entire chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from celltrail.operators.sequence import (
    VERSION_SPAN,
    running_min,
    running_sum,
    with_running_aggregates,
)
from celltrail.operators.skew import join_lookup
from celltrail.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its connected component as ``label``.

    Edges ``(a, b)`` are undirected, and self-loops are dropped. Large-star and small-star steps alternate
    until each component is a star centred on its minimum node (Kiveris et al., "Connected Components in
    MapReduce and Beyond"). Each iteration roughly halves the length of a path.
    """
    a, b = col("a"), col("b")
    # Invariant from here on: every edge is oriented so that ``a > b``.
    edges = edges.filter(a != b).select(
        greatest(a, b).alias("a"), least(a, b).alias("b")
    )
    while True:
        edges = materialize_to_parquet(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.union(edges.select(b, b).distinct()).toDF("node", "label")
        edges = _small_star(_large_star(edges))


def compute_shortest_hops(
    chains: DataFrame, sources: DataFrame, span: int = VERSION_SPAN
) -> DataFrame:
    """Return the minimum number of ``hops`` to each ``node`` reachable from ``sources``.

    ``chains`` has one row per ``chain`` and integer ``node``, and a hop moves to the next larger node in a
    chain. Each iteration propagates distances to the end of every chain that contains a frontier node,
    using a running minimum over slices of ``span`` nodes. The number of iterations therefore depends on
    how often a path switches chains, not on its hop count.
    """
    window_args = (["chain"], ["node"], floor(col("node") / span))
    chain_nodes = materialize_to_parquet(
        with_running_aggregates(chains, *window_args, place=running_sum(lit(1))),
        "chains",
    )
    distances = sources.select(
        "node", lit(0).alias("hops"), lit(True).alias("improved")
    )
    while True:
        distances = materialize_to_parquet(distances, "hops")
        frontier = distances.filter("improved").drop("improved")
        if frontier.isEmpty():
            return distances.drop("improved")
        active_chains = (
            join_lookup(chain_nodes, frontier, ["node"], "semi")
            .select("chain")
            .distinct()
        )
        active_nodes = join_lookup(
            join_lookup(chain_nodes, active_chains, ["chain"], "semi"),
            frontier,
            ["node"],
        )
        candidates = (
            with_running_aggregates(
                active_nodes, *window_args, lead=running_min(col("hops") - col("place"))
            )
            .filter(isnotnull("lead"))
            .select("node", (col("lead") + col("place")).cast("int"), lit(True))
        )
        # False sorts first, so a candidate that ties the previous distance is not marked as improved.
        previous_distances = distances.withColumn("improved", lit(False))
        min_distance = F.min(struct("hops", "improved")).alias("best")
        distances = (
            previous_distances.union(candidates)
            .groupBy("node")
            .agg(min_distance)
            .select("node", "best.*")
        )


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it has a smaller one."""
    return join_lookup(edges, _get_min_neighbours(edges, "b"), ["b"]).select(
        "a", coalesce("least", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    larger_endpoint = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    return (
        join_lookup(edges, _get_min_neighbours(edges, "a"), ["a"], "inner")
        .select(larger_endpoint, "least")
        .toDF("a", "b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("end", "node"))
    is_unconverged = (F.min("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
