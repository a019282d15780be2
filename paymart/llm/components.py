"""Join-based connected components, with every iteration materialized to the shared scratch directory.

All joins read materialized tables and avoid aggregating on the join key, so that adaptive query execution can split
the skewed partition of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.frames import union_all
from paymart.sources.scratch import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its root, given one (`node`, `parent`) row per non-root node.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n nodes takes about log2(n) of them.
    """
    parents = materialize(parents.select("node", "parent"))
    while True:
        joined = parents.join(parents.toDF("parent", "above"), "parent", "left")
        step = materialize(
            joined.selectExpr(
                "node",
                "coalesce(above, parent) AS parent",
                "above IS NOT NULL AS moved",
            )
        )
        parents = step.drop("moved")
        if step.where("moved").isEmpty():
            return parents


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with the minimum node of its component as `parent`.

    The minimum nodes themselves are omitted. Each iteration hooks every node to the minimum of its smaller neighbors
    and contracts the resulting trees; two iterations at least halve the number of nodes that still have an edge.
    """
    edges = _canonicalize_edges(edge_list.toDF("node", "parent"))
    forests = []
    while not forests or not edges.isEmpty():
        forests.append(
            find_roots(edges.groupBy("node").agg(F.min("parent").alias("parent")))
        )
        for endpoint in ("node", "parent"):
            edges = edges.join(forests[-1].toDF(endpoint, "root"), endpoint, "left")
            edges = edges.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges = _canonicalize_edges(edges)
    return forests[0] if len(forests) == 1 else find_roots(union_all(forests))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    return materialize(edges.where("node <> parent").select(*endpoints).distinct())
