"""Connected components of an undirected graph of any size and diameter.

Applies the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), until every component is a star rooted at its smallest node. The steps never
increase the edge count and converge in a logarithmic number of iterations. Each step is an
aggregation and a salted join that distributes a high-degree node's edges across all tasks.

Edges are stored as (`child`, `parent`) with the smaller node as the parent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from tripstrata.operators.groups import with_group_aggregates
from tripstrata.runtime.workspace import checkpoint


def with_connected_component(
    nodes: DataFrame, node_col: str, edge_list: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: the smallest node reachable through the two-column `edge_list`."""
    src_col, dst_col = edge_list.columns
    edges = edge_list.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return nodes.join(edges.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, neighbour)"
    )
    aggregates = {"smallest": (F.min, least("node", "neighbour"))}
    return (
        with_group_aggregates(adjacency, ["node"], aggregates, spread_by=["neighbour"])
        .filter("neighbour > node")
        .selectExpr("neighbour AS child", "smallest AS parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    aggregates = {"smallest": (F.min, col("parent"))}
    return with_group_aggregates(
        edges, ["child"], aggregates, spread_by=["parent"]
    ).selectExpr("if(parent = smallest, child, parent) AS child", "smallest AS parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
