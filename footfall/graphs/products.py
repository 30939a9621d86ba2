"""Product click graph analysis and frequent itemset mining on orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, product

from footfall.functions.actions import parse_id_list
from footfall.operators.communities import communities
from footfall.operators.joins import join_skewed
from footfall.operators.patterns import SupportThreshold, frequent_sets
from footfall.operators.propagation import fixed_point
from footfall.plans import sessions, trails
from footfall.sources.scratch import materialize


def click_graph(actions: DataFrame) -> DataFrame:
    """Build (`source`, `target`, `weight`) edges that count consecutive clicks on different products in a session.

    Every clicked product is the source of at least one edge, which may be a self-loop with weight 0.
    """
    transitions = trails.moves(
        trails.with_adjacent_steps(
            trails.build_steps(sessions.session_actions(actions), "click_product_id")
        )
    )
    by_edge = transitions.groupBy(
        "source", coalesce("target", "source").alias("target")
    )
    return materialize(
        by_edge.agg(expr("sum(if(source <> target, weight, 0)) AS weight")),
        "click-graph",
    )


def symmetrize_edges(graph: DataFrame) -> DataFrame:
    """Return the click graph with every edge in both directions."""
    return graph.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )


def rank(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each product's PageRank: its stationary probability in a random walk on the click graph.

    The walk follows an edge with probability `damping`. Otherwise, or at a dangling node, it teleports to any product.
    Both teleports are uniform, so scores are proportional to the expected visits of one walk started per product.
    """
    graph = click_graph(actions)
    products = materialize(
        graph.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
        )
        .groupBy("node")
        .agg(
            F.sum("outgoing").alias("out_weight"), F.sum("incoming").alias("in_weight")
        ),
        "products",
    )
    edges = join_skewed(
        graph.filter("weight > 0"),
        products.withColumnRenamed("node", "source"),
        "source",
    )
    edges = edges.select(
        "source",
        "target",
        (damping * col("weight") / col("out_weight")).alias("factor"),
    )
    visits = fixed_point(edges, products.selectExpr("node", "1D AS value"))
    score = col("value") / visits.agg(F.sum("value")).scalar()
    return products.join(visits, "node").select(
        col("node").alias("product_id"), "in_weight", score.alias("score")
    )


def detect_product_communities(actions: DataFrame) -> DataFrame:
    """Detect communities in the click graph, labeling each with its lowest product id. Categories are not used."""
    edges = symmetrize_edges(click_graph(actions))
    memberships = communities(edges.filter("weight > 0"))
    community_ids = memberships.groupBy("community").agg(
        F.min("node").alias("community_id")
    )
    return (
        edges.groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("degree"))
        .join(join_skewed(memberships, community_ids, "community"), "node", "left")
        .selectExpr(
            "node AS product_id",
            "degree",
            "coalesce(community_id, node) AS community_id",
        )
    )


def mine_frequent_product_sets(
    actions: DataFrame,
    support: SupportThreshold = SupportThreshold(least=5, one_in=2000),
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of two to `max_size` products ordered together, and compute their lift."""
    baskets = actions.filter("order_product_ids IS NOT NULL").select(
        parse_id_list("order_product_ids").alias("items")
    )
    itemsets = frequent_sets(baskets, support, max_size)
    item_support = itemsets.filter("size(pattern) = 1").selectExpr(
        "pattern[0] AS member", "share AS own_share"
    )
    return (
        itemsets.filter("size(pattern) > 1")
        .withColumn("member", explode("pattern"))
        .join(item_support, "member")
        .groupBy("pattern", "support", "share")
        .agg(product("own_share").alias("by_chance"))
        .selectExpr(
            "array_join(CAST(pattern AS array<string>), ',') AS product_ids",
            "size(pattern) AS size",
            "support AS baskets",
            "share / by_chance AS lift",
        )
    )
