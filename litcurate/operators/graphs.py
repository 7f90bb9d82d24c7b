"""Graph algorithms using iterative joins. Each runs to convergence and materializes every step.

Edges are two-column DataFrames whose columns are read by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.operators.joins import lookup_join
from litcurate.scratch import materialize, measure

_HOPS_BETWEEN_MERGES = 12


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return `(source, target, distance)` for each node and every other node reachable from it.

    Each iteration joins all known paths with the longest known ones, doubling the maximum
    distance covered. Cyclic graphs are supported.
    """
    not_self_loop = F.col("source") != F.col("target")
    direct_edges = edges.toDF("source", "target").filter(not_self_loop).distinct()
    max_distance = F.zeroifnull(F.max("distance"))
    paths, stats = measure(
        direct_edges.withColumn("distance", F.lit(1)), longest=max_distance
    )
    search_depth = 1
    while stats["longest"] == search_depth:
        longest_paths = paths.filter(F.col("distance") == search_depth).select(
            F.col("source").alias("target"), F.col("target").alias("beyond")
        )
        extended_paths = lookup_join(paths, longest_paths, ["target"]).select(
            "source", "beyond", F.col("distance") + search_depth
        )
        shortest_paths = (
            paths.union(extended_paths)
            .filter(not_self_loop)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        paths, stats = measure(shortest_paths, longest=max_distance)
        search_depth *= 2
    return paths


def breadth_first_search(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(node, hops, via)` for every node reachable from the seeds, excluding the seeds.

    `via` is the node's smallest predecessor in the previous BFS level.
    """
    frontier = materialize(seeds.toDF("node"))
    edges = materialize(
        lookup_join(edges.toDF("via", "node"), frontier, ["node"], "left_anti")
    )
    visited, hops = None, 0
    while True:
        hops += 1
        out_edges = lookup_join(
            edges, frontier.select(F.col("node").alias("via")), ["via"], "semi"
        )
        next_frontier = out_edges.groupBy("node").agg(
            F.lit(hops).alias("hops"), F.min("via").alias("via")
        )
        if visited is not None:
            next_frontier = next_frontier.join(visited, "node", "left_anti")
        frontier, stats = measure(next_frontier, nodes=F.count("*"))
        visited = frontier if visited is None else visited.unionByName(frontier)
        if not stats["nodes"]:
            return visited
        if hops % _HOPS_BETWEEN_MERGES == 0:
            visited = materialize(visited)
            edges = materialize(
                lookup_join(edges, visited.select("node"), ["node"], "left_anti")
            )


def _reattach_to_min_neighbour(neighbours: DataFrame, moving: DataFrame) -> DataFrame:
    """Link the `neighbour` of each `moving` edge to the minimum of `node` and its neighbours."""
    minima = neighbours.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("smallest")
    )
    relinked = lookup_join(moving, minima, ["node"]).select("neighbour", "smallest")
    return (
        relinked.toDF("node", "neighbour")
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)`, labelling each component by its smallest node, which has no row.

    Large-star and small-star steps (Kiveris et al., SoCC 2014) turn each component into a star.
    The number of iterations is logarithmic in the component's diameter.
    """
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    oriented = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")
    )
    links = materialize(oriented.distinct())
    while not _is_star_forest(links):
        reversed_links = links.select("neighbour", "node").toDF("node", "neighbour")
        links = materialize(
            _reattach_to_min_neighbour(
                links.union(reversed_links), moving=reversed_links
            )
        )
        self_loops = links.select("node", "node")
        links = materialize(
            _reattach_to_min_neighbour(links, moving=links.union(self_loops))
        )
    return links.toDF("node", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = links.select("node", F.lit(True).alias("hangs")).union(
        links.select("neighbour", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("hangs") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
