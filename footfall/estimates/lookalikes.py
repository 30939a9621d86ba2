"""Approximate similarity search for users and sessions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.minhash import similar_sets
from footfall.operators.neighbours import nearest
from footfall.plans import sessions


def find_similar_users(actions: DataFrame, count: int = 5) -> DataFrame:
    """Find each user's `count` approximate nearest neighbours by click distribution across categories."""
    clicks = actions.selectExpr(
        "user_id AS id", "click_category_id AS dimension"
    ).dropna()
    click_vectors = clicks.groupBy("id", "dimension").agg(F.count("*").alias("value"))
    return nearest(click_vectors, count).selectExpr(
        "id AS user_id", "rank", "neighbour AS neighbour_id", "similarity"
    )


def find_replayed_sessions(
    actions: DataFrame, min_products: int = 10, min_jaccard: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find session pairs with near-duplicate sets of clicked products, a sign of scripted rather than human traffic."""
    clicks = sessions.session_actions(actions.filter("click_product_id IS NOT NULL"))
    pairs = similar_sets(
        clicks.selectExpr("session_id AS owner", "click_product_id AS item"),
        min_jaccard,
        min_products,
    )
    return pairs.selectExpr(
        "a AS session_a", "b AS session_b", "shared AS shared_products", "jaccard"
    )
