"""Test graph algorithms against reference results computed in pure Python."""

import random
from itertools import pairwise

from pyspark.sql.functions import col, struct

from celltrail.operators.frames import literal_frame
from celltrail.operators.graph import connected_components, compute_shortest_hops
from celltrail.operators.lineage import resolve_key_lineages, build_key_edges
from tests.helpers import assert_same_rows, make_feed, update


def test_connected_components_on_long_chain_star_ring_and_pairs(spark):
    chain = list(pairwise(random.Random(0).sample(range(10_001), 10_001)))
    star = [(20_050, n) for n in range(20_000, 20_100)]
    ring = [(30_000 + n, 30_000 + (n + 1) % 300) for n in range(300)]
    pairs = [(n + 1, n) for n in range(40_000, 40_040, 2)]
    edges = literal_frame(spark, chain + star + ring + pairs + pairs, "a long, b long")

    components = [range(10_001), range(20_000, 20_100), range(30_000, 30_300), *pairs]
    expected = [
        (node, min_node)
        for nodes in components
        for min_node in [min(nodes)]
        for node in nodes
    ]
    assert_same_rows(connected_components(edges), expected)


def test_connected_components_supports_struct_nodes(spark):
    edges = literal_frame(spark, [(3, 1), (3, 2), (5, 5)], "a long, b long")
    struct_edges = edges.select(
        *[struct(col(endpoint).alias("id")).alias(endpoint) for endpoint in "ab"]
    )
    assert_same_rows(
        connected_components(struct_edges).select("node.id", "label.id"),
        [(1, 1), (2, 1), (3, 1)],
    )


def test_shortest_hops_on_long_chain_with_shortcuts(spark):
    shortcuts = [[100, 190], [150, 700, 9000], [9500, 9600, 20_000]]
    fan_in_edges = [[n, 450] for n in range(300, 450)]
    chains = [list(range(10_001)), *shortcuts, *fan_in_edges, [30_000, 30_001]]
    expected_hops = {5: 0, 40: 0, 99_999: 0}
    for source, target in sorted(edge for chain in chains for edge in pairwise(chain)):
        if source in expected_hops:
            expected_hops[target] = min(
                expected_hops.get(target, 10**6), expected_hops[source] + 1
            )

    rows = [(chain_id, node) for chain_id, chain in enumerate(chains) for node in chain]
    chain_nodes = literal_frame(spark, rows, "chain int, node long")
    start_nodes = literal_frame(spark, [(5,), (40,), (99_999,)], "node long")
    assert_same_rows(
        compute_shortest_hops(chain_nodes, start_nodes, span=64), expected_hops.items()
    )


def test_keys_with_identical_row_values_avoid_quadratic_edge_count(spark):
    feed = make_feed(
        spark,
        "k int, v int",
        *[update(1, (k, None), (k + 500, None)) for k in range(500)],
    )
    assert build_key_edges(feed, ["k"]).count() == 999


def test_resolves_lineages_for_composite_keys(spark):
    key_changes = update(1, (2, "b", 7), (2, "a", 7)) + update(
        2, (2, "a", 7), (1, "z", 7)
    )
    feed = make_feed(
        spark,
        "n int, s string, v int",
        key_changes,
        update(2, (5, "a", 1), (6, "a", 2)),
    )
    assert_same_rows(
        resolve_key_lineages(feed, ["n", "s"]),
        [(*key, 1, "z", 3) for key in [(2, "b"), (2, "a"), (1, "z")]],
    )
