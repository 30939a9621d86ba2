"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with its `component`, identified by its smallest node.

    The smallest node itself is omitted from the result. The edge count never grows, long chains shrink geometrically,
    and the neighbours of a high-degree node are aggregated without being collected into one row.
    """
    with Scratch(input_edges.sparkSession, "components") as scratch:
        edges = scratch.keep(
            input_edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .distinct()
        )
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return materialize(edges.toDF("node", "component"), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return join_skewed(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        join_skewed(edges, min_neighbours, "high")
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
