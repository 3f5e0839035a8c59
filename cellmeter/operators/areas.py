"""Partitioning of antennas into load-balanced tracking areas with few cross-area handovers.

Antenna clusters are merged along their heaviest edges for as long as they fit in one area. The
highest-load clusters each seed an area. The remaining antennas are sorted so that merged antennas
are adjacent, then split into contiguous ranges that fill each area's remaining capacity.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.graph import (
    symmetrize_edges,
    relabel_edges,
    canonicalize_edges,
)
from cellmeter.operators.mobility import find_handovers
from cellmeter.operators.ordered import with_running_total
from cellmeter.operators.skew import skew_aware_join
from cellmeter.workspace import materialize


def assign_tracking_areas(
    events: DataFrame, num_areas: int = 8, tolerance: float = 0.05
) -> DataFrame:
    """Return each antenna's `area`, load (`events`), `handovers` and cross-area handover count.

    No area's load exceeds an even share by more than `tolerance`, except by a single antenna.
    """
    loads = events.dropna(subset="antenna_id").groupBy("antenna_id").count()
    handovers = materialize(
        find_handovers(events).groupBy("from_antenna", "to_antenna").count(), "moves"
    )
    assignments = materialize(
        partition_graph(loads, handovers, num_areas, tolerance), "areas"
    )

    labels = assignments.select("node", F.col("part").alias("label"))
    handovers = handovers.toDF("source", "target", "count").withColumn(
        "node", F.col("source")
    )
    cross_area_count = F.when(F.col("source") != F.col("target"), F.col("count"))
    outgoing_totals = (
        relabel_edges(handovers, labels)
        .groupBy("node")
        .agg(
            F.sum("count").alias("handovers"),
            F.sum(cross_area_count).alias("border_handovers"),
        )
    )
    return (
        assignments.join(outgoing_totals, "node", "left")
        .fillna(0)
        .toDF("antenna_id", "area", "events", "handovers", "border_handovers")
    )


def partition_graph(
    loads: DataFrame, edges: DataFrame, num_parts: int, tolerance: float
) -> DataFrame:
    """Partition a graph into `num_parts` balanced parts, keeping the edge-cut weight low.

    Takes (node, load) and (source, target, weight) rows. Returns (node, part, load), with parts
    numbered from 0.
    """
    nodes = materialize(loads.toDF("node", "load"), "nodes")
    num_nodes, total_load = nodes.agg(
        F.count("*"), F.coalesce(F.sum("load"), F.lit(0))
    ).first()
    target_load = _compute_target_load(nodes, total_load, num_parts)
    capacity = target_load * (1 + tolerance)

    clusters = nodes.groupBy(F.xxhash64("node").alias("node")).agg(
        F.sum("load").alias("load")
    )
    edges = edges.toDF("source", "target", "weight").withColumns(
        {endpoint: F.xxhash64(endpoint) for endpoint in ("source", "target")}
    )
    # A node's `lineage` lists the clusters it has belonged to, most recent first.
    members = nodes.withColumn("lineage", F.array(F.xxhash64("node")))
    for _ in range(num_nodes.bit_length()):
        edges = materialize(_find_mergeable_pairs(edges, clusters, capacity), "borders")
        if edges.isEmpty():
            break
        merges = _select_cluster_merges(edges, clusters, capacity)
        edges = relabel_edges(edges, merges)
        clusters = merges.groupBy(F.col("label").alias("node")).agg(
            F.sum("load").alias("load")
        )
        members = materialize(_extend_lineages(members, merges), "members")

    seed_clusters = clusters.orderBy(F.desc("load"), "node").limit(num_parts).collect()
    return _assign_nodes_to_parts(members, dict(seed_clusters), total_load, target_load)


def _compute_target_load(nodes: DataFrame, total_load: int, num_parts: int) -> float:
    """Return the mean load per part after giving each oversized node a part of its own."""
    for node in nodes.orderBy(F.desc("load")).take(num_parts - 1):
        if node.load > total_load / num_parts:
            total_load = total_load - node.load
            num_parts = num_parts - 1
    return total_load / num_parts


def _find_mergeable_pairs(
    edges: DataFrame, clusters: DataFrame, capacity: float
) -> DataFrame:
    """Sum edge weights for each pair of adjacent clusters whose combined load fits in one part."""
    pairs = (
        canonicalize_edges(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    for endpoint in ("source", "target"):
        pairs = skew_aware_join(
            pairs, clusters.toDF(endpoint, f"{endpoint}_load"), endpoint
        )
    within_capacity = F.col("source_load") + F.col("target_load") <= capacity
    return pairs.filter(within_capacity).select("source", "target", "weight")


def _select_cluster_merges(
    edges: DataFrame, clusters: DataFrame, capacity: float
) -> DataFrame:
    """Return each cluster with the `label` of the cluster it merges into.

    Clusters are grouped by the heaviest edge of their most strongly connected neighbour. If a
    group exceeds `capacity`, only the two endpoints of that edge are merged.
    """
    edge_id = F.xxhash64(F.least("source", "target"), F.greatest("source", "target"))
    heaviest_edges = (
        symmetrize_edges(edges)
        .groupBy(F.col("source").alias("node"))
        .agg(F.max(F.struct("weight", edge_id.alias("link"), "target")).alias("best"))
        .select("node", "best.link", "best.target")
    )
    merge_groups = heaviest_edges.select(
        F.col("node").alias("target"), F.col("link").alias("gathering")
    )
    candidates = materialize(
        clusters.join(
            skew_aware_join(heaviest_edges, merge_groups, "target"), "node", "left"
        ),
        "gatherings",
    )
    group_loads = candidates.dropna(subset="gathering").groupBy("gathering").sum("load")
    # Safe to collect: each of these groups exceeds a part's capacity, so there are fewer than parts.
    oversized_groups = [
        row.gathering
        for row in group_loads.filter(F.col("sum(load)") > capacity).collect()
    ]
    group_id = F.col("gathering")
    merged_label = F.when(
        ~group_id.isin(oversized_groups) | (F.col("link") == group_id), group_id
    )
    return candidates.select(
        "node", "load", F.coalesce(merged_label, "node").alias("label")
    )


def _extend_lineages(members: DataFrame, merges: DataFrame) -> DataFrame:
    children = members.withColumn("child", F.col("lineage")[0])
    parents = merges.select(F.col("node").alias("child"), "label")
    lineage = F.concat(F.array("label"), "lineage").alias("lineage")
    return skew_aware_join(children, parents, "child").select("node", "load", lineage)


def _assign_nodes_to_parts(
    members: DataFrame, seed_loads: dict[int, int], total_load: int, target_load: float
) -> DataFrame:
    """Assign each seed cluster a part and distribute the other nodes by remaining capacity."""
    remaining_capacity = [max(target_load - load, 0) for load in seed_loads.values()]
    scale = (total_load - sum(seed_loads.values())) / (sum(remaining_capacity) or 1)
    bounds = F.lit(
        [
            scale * cumulative
            for cumulative in itertools.accumulate(remaining_capacity[:-1])
        ]
    )
    seed_position = F.array_position(
        F.lit(list(seed_loads)).cast("array<bigint>"), F.col("lineage")[0]
    )

    sliced_nodes = materialize(
        members.withColumn("founded", seed_position)
        .withColumn(
            "loose_load", F.when(F.col("founded") == 0, F.col("load")).otherwise(0)
        )
        .repartitionByRange("lineage", "node")
        .withColumn("slice", F.spark_partition_id()),
        "line",
    )
    running_totals = with_running_total(
        sliced_nodes, [], ["lineage", "node"], "loose_load"
    )
    midpoint = F.col("running_total") - F.col("load") / 2
    range_index = F.size(
        F.filter(bounds.cast("array<double>"), lambda bound: bound <= midpoint)
    )
    part = F.when(F.col("founded") > 0, F.col("founded") - 1).otherwise(range_index)
    return running_totals.select("node", part.cast("int").alias("part"), "load")
