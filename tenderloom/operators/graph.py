"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tenderloom.operators.joins import join_dimension
from tenderloom.session import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given undirected edges between `left` and `right`.

    The root is the smallest node in the component and has no row of its own.
    """
    edges = materialize(
        input_edges.filter("left <> right")
        .selectExpr("greatest(left, right) AS node", "least(left, right) AS parent")
        .distinct()
    )
    while True:
        next_edges = (
            _small_star(_large_star(edges))
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = materialize_with_metrics(next_edges, moves=count_if("moved"))
        if not metrics["moves"]:
            return edges.selectExpr("node", "parent AS root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_dimension(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and reattach its other parents to that minimum."""
    return join_dimension(edges, _get_min_parents(edges), ["node"]).selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "moved OR parent <> lowest AS moved",
    )
