"""Product recommendations and embeddings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    mode,
    sequence,
    when,
)

from footfall.functions import clock
from footfall.graphs.products import symmetrize_edges, click_graph
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_per_group
from footfall.operators.windows import SlicedWindow
from footfall.plans import sessions
from footfall.sources.scratch import Scratch

_GLOBAL_CATEGORY = "all"
_BUCKETS_PER_DOUBLING = 16

# Self-loop weight in each embedding propagation step. One click transition between two products has weight 1.
_USER_PREFERENCE_WEIGHT = 0.7


def recommend(
    actions: DataFrame, cut_off: str | date, count: int = 10, prior_clicks: int = 30
) -> DataFrame:
    """Recommend the top `count` products each user has not yet clicked, using clicks before the cut-off.

    The model assumes users pick a category by preference, then a product by its popularity in that category.
    Preferences are smoothed towards the global distribution with a pseudo-count of `prior_clicks`. `score` is the
    probability that a click goes to the product.

    Products rank the same for all users within a category. For each of a user's categories and the global ranking, the
    top `count` + n products (n being the number already clicked there) are enough candidates for an exact result.
    """
    scratch = Scratch(actions.sparkSession, "recommendations")
    history, metrics = scratch.keep_measured(
        _get_click_history(actions, cut_off), pairs=F.count("*")
    )
    rankings = scratch.keep(_rank_products_by_category(history))
    preferences = scratch.keep(_compute_category_preferences(history, rankings))

    max_rank = least(col("liked") + count, "places")
    ranks = repartition_for_fanout(preferences).withColumn(
        "place", explode(sequence(lit(1), max_rank))
    )
    # A candidate can come from both its category and the global ranking. User affinity applies only to the former.
    affinity = when(col("shelf") == _GLOBAL_CATEGORY, 0).otherwise(
        col("liked") / col("shelf_fans")
    )
    weight = col("fans") * (affinity + prior_clicks / (metrics["pairs"] or 1))
    scored = join_skewed(ranks, rankings, ["shelf", "place"]).select(
        "user_id", "product_id", weight.alias("weight")
    )
    candidates = (
        scored.groupBy("user_id", "product_id")
        .agg(F.max("weight").alias("weight"))
        .join(history, ["user_id", "product_id"], "left_anti")
    )
    return (
        top_per_group(candidates, ["user_id"], [desc("weight"), "product_id"], count)
        .join(preferences.filter(col("shelf") == _GLOBAL_CATEGORY), "user_id")
        .select(
            "user_id",
            "rank",
            "product_id",
            (col("weight") / (col("liked") + prior_clicks)).alias("score"),
        )
    )


def _get_click_history(actions: DataFrame, cut_off: str | date) -> DataFrame:
    return (
        sessions.user_actions(actions.filter("click_product_id IS NOT NULL"))
        .filter(col("at") < clock.parse_epoch_seconds(cut_off))
        .groupBy("user_id", col("click_product_id").alias("product_id"))
        .agg(F.min("click_category_id").alias("category"))
    )


def _rank_products_by_category(history: DataFrame) -> DataFrame:
    """Rank each product (`place`) by distinct users (`fans`), both in its most frequent category and globally."""
    category = coalesce(
        mode("category", deterministic=True).cast("string"), lit("none")
    )
    popularity = (
        history.groupBy("product_id")
        .agg(
            F.count("*").alias("fans"),
            array(category, lit(_GLOBAL_CATEGORY)).alias("shelves"),
        )
        .selectExpr(
            "product_id",
            "fans",
            "explode(shelves) AS shelf",
            "-fans AS behind",
            "1 AS one",
        )
    )
    by_popularity = SlicedWindow(
        ["shelf"],
        ["behind", "product_id"],
        -floor(_BUCKETS_PER_DOUBLING * log2("fans")),
    )
    return by_popularity.with_running_sum(popularity, "one", "place").drop(
        "behind", "one"
    )


def _compute_category_preferences(history: DataFrame, rankings: DataFrame) -> DataFrame:
    """Count the products each user clicked per category (`liked`) and join the category totals."""
    totals = rankings.groupBy("shelf").agg(
        F.sum("fans").alias("shelf_fans"), F.count("*").alias("places")
    )
    counts = (
        join_skewed(history, rankings, "product_id")
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("liked"))
    )
    return join_skewed(counts, totals, "shelf")


def embeddings(
    actions: DataFrame, dimensions: int = 32, steps: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a unit-length embedding per clicked product, so products clicked close together get similar vectors.

    Vectors are initialised randomly, then repeatedly propagated over the click graph and normalised (based on Chen
    et al., FastRP, 2019). Each step is a join and an aggregation, so the model never has to fit on one machine.
    """
    if not 1 <= dimensions <= 64:
        raise ValueError("dimensions must be from 1 to 64")
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    graph = symmetrize_edges(click_graph(actions))
    products = graph.groupBy("source").agg(F.sum("weight").alias("degree"))
    self_loops = products.selectExpr(
        "source", "source AS target", f"{_USER_PREFERENCE_WEIGHT}D AS weight"
    )
    edges = graph.filter("weight > 0").unionByName(self_loops)

    random_init = [
        f"getbit(xxhash64({seed}, source), {bit}) - 0.5D AS {dim}"
        for bit, dim in enumerate(dim_cols)
    ]
    sums = [expr(f"sum(weight * {dim}) AS {dim}") for dim in dim_cols]
    norm = expr(
        f"greatest(sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)}), 1e-12)"
    )
    vectors = products.selectExpr("source AS target", *random_init)
    for _ in range(steps):
        summed = (
            join_skewed(edges, vectors, "target")
            .groupBy("source")
            .agg(*sums)
            .withColumn("length", norm)
        )
        vectors = summed.selectExpr(
            "source AS target", *(f"{dim} / length AS {dim}" for dim in dim_cols)
        )
    return products.join(vectors, col("source") == col("target")).select(
        col("source").alias("product_id"),
        "degree",
        array(*dim_cols).cast("array<float>").alias("embedding"),
    )
