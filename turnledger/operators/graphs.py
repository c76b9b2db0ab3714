"""Graph algorithms built on iterative joins. Each iteration is checkpointed to limit plan size and recovery time."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from turnledger.operators.joins import broadcast_if_small, join_group_totals
from turnledger.sources.workspace import checkpoint_dataframe


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search from every ``origin`` along the edges (``source``, ``target``).

    Returns ``origin``, ``node``, ``hops`` and ``via``, the smallest predecessor on a shortest path.
    """
    adjacency = broadcast_if_small(
        checkpoint_dataframe(edges.selectExpr("source AS node", "target"))
    )
    initial_paths = origins.selectExpr(
        "origin", "origin AS node", "0L AS hops", "CAST(NULL AS STRING) AS via"
    )
    visited = checkpoint_dataframe(initial_paths)
    for hops in count():
        frontier = visited.filter(col("hops") == hops)
        if frontier.isEmpty():
            break
        expanded = frontier.join(adjacency, "node").selectExpr(
            "origin", "target", "hops + 1", "node"
        )
        shortest = (
            visited.union(expanded)
            .groupBy("origin", "node")
            .agg(expr("min(struct(hops, via)) AS path"))
        )
        visited = checkpoint_dataframe(shortest.select("origin", "node", "path.*"))
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``). Roots themselves are omitted.

    ``edges`` has the columns ``source`` and ``target`` and is treated as undirected. Uses the
    alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): long chains shrink geometrically, and adjacency lists are never collected.
    """
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS root"
    )
    links = checkpoint_dataframe(oriented_edges.filter("node > root").distinct())
    while not _is_star_forest(links):
        links = checkpoint_dataframe(_small_star(_large_star(links)))
    return links


def _get_min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link from its smaller endpoint to that endpoint's minimum neighbour, if smaller still."""
    min_neighbours = _get_min_neighbour(links).withColumnRenamed("node", "root")
    return (
        join_group_totals(links, min_neighbours, ["root"], "left")
        .selectExpr("node", "nvl(least, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to the node's minimum neighbour."""
    with_min_neighbour = join_group_totals(links, _get_min_neighbour(links), ["node"])
    return with_min_neighbour.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node that links to a smaller node has no other link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (end, points_down)"
    )
    node_status = endpoints.groupBy("end").agg(
        expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
