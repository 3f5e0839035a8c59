"""Iterative graph algorithms implemented as joins and aggregations.

Intermediate results are materialized in shared scratch space. This truncates the lineage, so plans
stay short and a lost executor only recomputes work since the last materialization.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.skew import skew_aware_join, find_hot_key_hashes, salted_join
from cellmeter.workspace import materialize

_MATERIALIZE_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node of a two-column undirected edge list.

    A component is identified by one of its nodes. Each iteration contracts every node into the node
    with the lowest random rank within two hops. That removes a constant fraction of the nodes on
    any graph, so even a long chain converges in a logarithmic number of iterations, each on a
    smaller graph. Nodes that have only self-loops are omitted.
    """
    edges = edges.toDF("source", "target")
    mappings = []
    for iteration in itertools.count():
        edges = materialize(canonicalize_edges(edges).distinct(), "links")
        if edges.isEmpty():
            break
        mappings.append(
            materialize(_find_min_rank_neighbours(edges, seed=iteration), "merges")
        )
        edges = relabel_edges(edges, mappings[-1])

    # Composing the mappings in reverse order keeps all but the final joins small.
    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = skew_aware_join(
            mapping, components.toDF("label", "component"), "label", "left"
        )
        component = F.coalesce("component", "label").alias("component")
        components = materialize(joined.select("node", component), "components")
    return components


def label_components(
    nodes: DataFrame, key: str, edges: DataFrame, *aggs: Column
) -> DataFrame:
    """Return each of the distinct `nodes` with `aggs` computed over its connected component."""
    components = connected_components(edges).withColumnRenamed("node", key)
    members = materialize(
        nodes.join(components, key, "left").withColumn(
            "component", F.coalesce("component", key)
        ),
        "members",
    )
    summaries = members.groupBy("component").agg(*aggs)
    return skew_aware_join(
        members.select(key, "component"), summaries, "component"
    ).drop("component")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's `source` and `target` using the (node, label) mapping in `labels`."""
    relabelled = edges
    for endpoint in ("source", "target"):
        endpoint_labels = labels.select(F.col("node").alias(endpoint), "label")
        joined = skew_aware_join(relabelled, endpoint_labels, endpoint, typical=edges)
        relabelled = joined.withColumn(endpoint, F.col("label")).select(*edges.columns)
    return relabelled


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that `source` is the smaller endpoint."""
    endpoints = ("source", "target")
    non_loops = edges.filter(F.col("source") != F.col("target"))
    return non_loops.withColumns(
        {"source": F.least(*endpoints), "target": F.greatest(*endpoints)}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    forward = F.struct("source", "target")
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_cols = edges.drop("source", "target").columns
    return edges.select(F.inline(F.array(forward, reverse)), *other_cols)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over (source, target, weight) edges, returning (node, score).

    Scores are initialized uniformly and always sum to 1: a dangling node (one without outgoing
    edges) distributes its score evenly across all nodes.
    """
    transitions = materialize(_compute_transition_weights(edges), "flows")
    (hot_key_hashes,) = find_hot_key_hashes(transitions, F.xxhash64("source"))
    scores = transitions.filter(F.col("base") > 0).select("source", "base")
    contribution = damping * F.col("score") * F.col("share") + (1 - damping) * F.col(
        "base"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            salted_join(
                transitions, scores.toDF("source", "score"), "source", hot_key_hashes
            )
            .groupBy("target")
            .agg(F.sum(contribution).alias("score"))
        )
        if iteration % _MATERIALIZE_INTERVAL == 0:
            scores = materialize(scores, "scores")
    return scores.toDF("key", "score").select("key.node", "score").dropna(subset="node")


def _compute_transition_weights(edges: DataFrame) -> DataFrame:
    """Compute the PageRank transition probability (`share`) from each `source` to each `target`.

    Dangling nodes are handled by one virtual node, which gets a copy of their incoming
    contributions and redistributes them to all nodes. An iteration is therefore a single join with
    no global aggregation. Nodes are wrapped in structs so that the virtual node, whose id is null,
    is a valid join key. Each node has a zero-weight self-loop carrying its initial score (`base`).
    """
    edges = materialize(edges.toDF("source", "target", "weight"), "edges")
    endpoints = edges.select("source", "weight").unionByName(
        edges.select(F.col("target").alias("source")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing")), "nodes"
    )
    uniform_prob = F.lit(1 / max(nodes.count(), 1))
    source = F.col("source")
    target = F.col("target")
    virtual_node = F.lit(None)
    zero = F.lit(0.0)

    edge_prob = F.col("weight") / F.col("outgoing")
    normalized = skew_aware_join(edges, nodes, "source").select(
        source, target, edge_prob, zero
    )
    from_virtual = nodes.select(virtual_node, source, uniform_prob, zero)
    loops = nodes.select(source, source, zero, uniform_prob)
    transitions = (
        normalized.union(from_virtual)
        .union(loops)
        .toDF("source", "target", "share", "base")
    )

    dangling_nodes = nodes.filter(F.col("outgoing").isNull()).select(
        source.alias("target")
    )
    to_dangling = skew_aware_join(transitions, dangling_nodes, "target", typical=edges)
    # A dangling node's self-loop is copied as a self-loop on the virtual node.
    remapped_source = F.when(source == target, virtual_node).otherwise(source)
    to_virtual = to_dangling.select(remapped_source, virtual_node, "share", "base")

    keys = [
        F.struct(F.col(name).alias("node")).alias(name) for name in ("source", "target")
    ]
    sums = [F.sum(name).alias(name) for name in ("share", "base")]
    return transitions.union(to_virtual).groupBy(*keys).agg(*sums)


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest random rank within two hops (`label`)."""

    def with_rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    symmetric_edges = symmetrize_edges(edges)
    min_rank_node = F.min(F.least(with_rank("source"), with_rank("target"))).alias(
        "lowest"
    )
    return (
        skew_aware_join(
            symmetric_edges,
            symmetric_edges.groupBy("target").agg(min_rank_node),
            "target",
        )
        .groupBy(F.col("source").alias("node"))
        .agg(F.min("lowest")["node"].alias("label"))
    )
