"""Test graph algorithms against brute force and tracking areas against known communities."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from cellmeter.operators.areas import partition_graph
from cellmeter.operators.graph import connected_components, pagerank
from cellmeter.plans import mobility
from tests.support import assert_same_rows, create_df, query_duckdb, collect_sorted_rows

EDGES_SCHEMA = "source string, target string, weight bigint"


def group_nodes_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def brute_force_components(edges):
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(nodes) for nodes in components.values() if len(nodes) > 1}


def brute_force_pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores.items()


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(1000)]
    edges += [("", f"spoke{n}") for n in range(600)]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(200)]
    edges += [("loop", "loop"), ("A", "a"), ("a", "A"), ("a", "A")]
    null_endpoint_edges = [("A", None), (None, "chain0")]
    components_df = connected_components(
        create_df(spark, edges + null_endpoint_edges, "one string, other string")
    )
    assert group_nodes_by_label(
        collect_sorted_rows(components_df)
    ) == brute_force_components(edges)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_pagerank_with_hub_dangling_and_unreachable_nodes(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = random.Random(5)
    edges = [
        (f"n{rng.randrange(30)}", f"n{rng.randrange(50)}", n % 9 + 1)
        for n in range(100)
    ]
    edges += [("", f"n{n}", 2) for n in range(60)]
    scores_df = pagerank(create_df(spark, edges, EDGES_SCHEMA), iterations=7)
    assert_same_rows(scores_df, brute_force_pagerank(edges, 7))


def test_partition_graph_recovers_known_communities(spark):
    communities = [[f"{community}{n}" for n in range(12)] for community in "wxyz"]
    internal_edges = [
        (*pair, 20)
        for community in communities
        for pair in itertools.pairwise(community)
    ]
    cut_edges = [
        (left[3], right[8], 1) for left, right in itertools.combinations(communities, 2)
    ]
    nodes_df = create_df(
        spark,
        [(node, 10) for community in communities for node in community],
        "node string, n bigint",
    )
    partitions_df = partition_graph(
        nodes_df, create_df(spark, internal_edges + cut_edges, EDGES_SCHEMA), 4, 0.05
    )
    assert group_nodes_by_label(collect_sorted_rows(partitions_df.drop("load"))) == set(
        map(frozenset, communities)
    )


def test_partition_graph_balances_isolated_nodes_with_skewed_load(spark):
    loads = [("giant", 500), *((f"n{n}", 1) for n in range(90))]
    nodes_df = create_df(spark, loads, "node string, n bigint")
    partitions_df = partition_graph(
        nodes_df, create_df(spark, [], EDGES_SCHEMA), 4, 0.05
    )
    assert collect_sorted_rows(partitions_df.groupBy("part").sum("load")) == [
        (0, 500),
        (1, 30),
        (2, 30),
        (3, 30),
    ]


def compute_and_verify_area_metrics(spark, data_dir, num_areas):
    """Verify counts against DuckDB, then return per-area loads and the cross-area handover ratio."""
    rows = collect_sorted_rows(
        mobility.antenna_tracking_areas(spark, data_dir, num_areas)
    )
    area_by_antenna = {antenna: area for antenna, area, *_ in rows}
    outgoing_handovers = Counter()
    cross_area_handovers = Counter()
    loads = Counter()
    for source, target, handover_count, _ in collect_sorted_rows(
        query_duckdb(data_dir, mobility.ANTENNA_HANDOVERS_SQL)
    ):
        outgoing_handovers[source] += handover_count
        cross_area_handovers[source] += handover_count * (
            area_by_antenna[source] != area_by_antenna[target]
        )
    event_counts_sql = "SELECT antenna_id, count(*) FROM traffic_archive WHERE antenna_id NOTNULL GROUP BY 1"
    expected = []
    for antenna, event_count in collect_sorted_rows(
        query_duckdb(data_dir, event_counts_sql)
    ):
        expected.append(
            (
                antenna,
                area_by_antenna[antenna],
                event_count,
                outgoing_handovers[antenna],
                cross_area_handovers[antenna],
            )
        )
        loads[area_by_antenna[antenna]] += event_count
    assert rows == expected
    assert set(loads) == set(range(num_areas))
    return loads, cross_area_handovers.total() / outgoing_handovers.total()


def test_tracking_areas_are_balanced_with_few_cross_area_handovers(spark, large_dir):
    loads, cross_area_ratio = compute_and_verify_area_metrics(spark, large_dir, 8)
    assert max(loads.values()) < 1.1 * loads.total() / 8
    assert cross_area_ratio < 0.1


@pytest.mark.usefixtures("no_broadcast")
def test_tracking_areas_cover_edge_case_antennas(spark, awkward_dir):
    compute_and_verify_area_metrics(spark, awkward_dir, 3)
