"""Root resolution and connected components, in a number of iterations logarithmic in graph size.

Each iteration is staged in shared storage, so losing an executor costs at most that iteration.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.operators.skew import salted_join
from coverbook.sources.scratch import staged

# Each iteration doubles the distance covered, so only a cycle can exceed this limit.
_MAX_DOUBLINGS = 64


def resolve_roots(
    nodes: DataFrame, summed: Sequence[str], inherited: Sequence[str]
) -> DataFrame:
    """Follow each ``node``'s ``link`` to its root (the node with no link) by pointer doubling.

    The ``summed`` columns are totalled along the path, including both endpoints, and the
    ``inherited`` columns take the root's value. Every link must reference an existing node.
    """
    link = F.col("link")
    resolved: list[DataFrame] = []
    for _ in range(_MAX_DOUBLINGS):
        nodes = staged(nodes)
        all_nodes = reduce(DataFrame.unionByName, resolved, nodes)
        unresolved = nodes.filter(link.isNotNull())
        if unresolved.isEmpty():
            return all_nodes.drop("link")
        resolved.append(nodes.filter(link.isNull()))

        target = F.col("ahead")
        targets = all_nodes.select(
            F.col("node").alias("link"),
            F.struct("link", *summed, *inherited).alias("ahead"),
        )
        updates = {name: F.col(name) + target[name] for name in summed}
        updates |= {name: target[name] for name in ("link", *inherited)}
        nodes = (
            salted_join(unresolved, targets, "link").withColumns(updates).drop("ahead")
        )
    raise ValueError("The links form a cycle.")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots are omitted.

    Edges run from a ``node`` to a ``lower`` one. Uses the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    increases the number of edges.
    """
    edges = staged(edges.select("node", "lower").distinct())
    while not _is_star_forest(edges):
        edges = staged(_small_star(staged(_large_star(edges))))
    return edges.withColumnRenamed("lower", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = salted_join(edges, min_neighbours, "lower", "left")
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = salted_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(node.alias("node"), F.col("lowest").alias("lower")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["node", "lower"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "node").alias("has_lower"),
    )
    return degrees.filter(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()
