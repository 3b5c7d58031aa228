"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.sources.storage import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest node in its component.

    ``input_edges`` has two non-null numeric columns. In each iteration, every node takes its smallest neighbour as
    its parent and jumps to its grandparent, while all other edges move to the parents of their endpoints. Path lengths
    halve per iteration until the graph is a star forest. Each iteration is materialized, so executor loss does not
    recompute earlier ones, and both sides of each join are plain tables, so Spark can split partitions skewed by
    high-degree nodes.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = materialize(
        pairs.selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    while not _is_star_forest(edges):
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        rewired_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS one",
                "coalesce(above, root) AS other",
            )
            .filter("one != other")
        )
        edges = materialize(
            rewired_edges.selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS root"
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (end, points)")
    return (
        endpoints.groupBy("end")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
