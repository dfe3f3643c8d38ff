"""Graph algorithms implemented as iterative joins. They run to convergence, with no depth limit."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from cropledger.execution import join_group_aggregate
from cropledger.sources.scratch import cut_lineage

# Broadcast frontiers up to this size to avoid shuffling the edges in every iteration.
_MAX_BROADCAST_FRONTIER_ROWS = 200_000
_EDGES_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``edges`` must hold distinct pairs with ``high`` greater than ``low``. The smallest node of each
    component is omitted from the result. Uses the alternating large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond", which halves long paths in each
    iteration.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(edges.count() // _EDGES_PER_FILE, parallelism)
    while not _is_star_forest(edges):
        edges = cut_lineage(_small_star(_large_star(edges)).coalesce(num_partitions))
    return edges.selectExpr("high AS node", "low AS component")


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_group_aggregate(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_group_aggregate(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_smaller)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("max(has_smaller) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def find_earliest_arrivals(
    edges: DataFrame, source: str, keys: Sequence[str]
) -> DataFrame:
    """Find the nodes reachable from ``source`` along paths whose days are non-decreasing.

    ``edges`` has ``origin``, ``destination`` and ``day``; each ``keys`` group is searched separately.
    Returns each reachable ``node`` with its earliest arrival day (``first_reached``) and minimum hop
    count (``min_steps``), which may come from different paths. Each iteration expands only the nodes
    that the previous one discovered or reached on an earlier day than before.
    """
    candidate_edges = edges.filter(col("destination") != source)
    edges = cut_lineage(
        candidate_edges.select(*keys, "origin", "destination", "day").distinct()
    )
    frontier_edges = edges.filter(col("origin") == source)
    reached = None
    for depth in count(1):
        arrivals = frontier_edges.selectExpr(
            *keys,
            "destination AS node",
            "day AS first_reached",
            f"{depth} AS min_steps",
        )
        if reached is not None:
            arrivals = arrivals.unionByName(reached.drop("improved"))
        previous_arrival_sql = f"min(first_reached) FILTER (WHERE min_steps < {depth})"
        reached = cut_lineage(
            arrivals.groupBy(*keys, "node").agg(
                F.min("first_reached").alias("first_reached"),
                F.min("min_steps").alias("min_steps"),
                expr(
                    f"min(first_reached) IS DISTINCT FROM {previous_arrival_sql} AS improved"
                ),
            )
        )
        frontier = reached.filter("improved").selectExpr(
            *keys, "node AS origin", "first_reached"
        )
        frontier_size = frontier.count()
        if not frontier_size:
            return reached.drop("improved")
        if frontier_size <= _MAX_BROADCAST_FRONTIER_ROWS:
            frontier = broadcast(frontier)
        frontier_edges = join_group_aggregate(
            edges, frontier, [*keys, "origin"]
        ).filter("day >= first_reached")
