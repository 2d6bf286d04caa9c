"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import with_group_aggregates
from orderloom.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, label each node with the minimum node of its component as ``root``.

    Nodes may be of any orderable type. Root nodes get no output row of their own.
    """
    edges = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(edges.distinct(), "edges")
    n_edges = edges.count()
    has_changes = n_edges > 0
    while has_changes:
        edges = materialize(_small_star(_large_star(edges, n_edges), n_edges), "edges")
        has_changes = not edges.where("moved").isEmpty()
    return edges.selectExpr("node", "other AS root")


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return (
        _with_min_neighbour(bidirectional_edges, n_edges)
        .where("other > node")
        .selectExpr(
            "other AS node", "least(node, nearest) AS other", "nearest < node AS moved"
        )
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges, n_edges)
        .selectExpr(
            "if(other = nearest, node, other) AS node",
            "nearest AS other",
            "moved OR other != nearest AS moved",
        )
        .groupBy("node", "other")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _with_min_neighbour(edges: DataFrame, n_edges: int) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], ["other"], {"nearest": (F.min, "other")}, largest_group=n_edges
    )
