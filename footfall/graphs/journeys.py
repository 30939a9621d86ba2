"""Session paths through pages and categories, and each step's contribution to the probability of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_distinct,
    desc,
    expr,
    size,
    try_divide,
)

from footfall.operators.joins import join_skewed
from footfall.operators.markov import STATES_PER_BLOCK, solve_chain
from footfall.operators.patterns import SupportThreshold, frequent_sequences
from footfall.operators.propagation import distances
from footfall.plans import sessions, trails
from footfall.sources.scratch import materialize


def compute_page_depths(actions: DataFrame) -> DataFrame:
    """Compute each page's distance from the most common entry page and its lowest-id shortest-path predecessor."""
    page_paths = trails.with_adjacent_steps(
        trails.build_steps(sessions.session_actions(actions), "page_id")
    )
    transitions = (
        trails.moves(page_paths, with_entries=True)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    transitions = materialize(transitions.filter("target IS NOT NULL"), "page-moves")
    root = (
        transitions.filter("source IS NULL")
        .orderBy(desc("weight"), "target")
        .limit(1)
        .selectExpr("target AS node")
    )
    depths = distances(transitions.filter("source <> target"), root)

    with_source_depth = join_skewed(
        transitions, depths.toDF("source", "source_depth"), "source", "left"
    )
    return (
        join_skewed(with_source_depth, depths.toDF("target", "depth"), "target", "left")
        .groupBy(col("target").alias("page_id"), "depth")
        .agg(expr("min(source) FILTER (WHERE source_depth = depth - 1) AS via_page"))
    )


def _build_paths_to_order(actions: DataFrame, item_col: str) -> DataFrame:
    return trails.with_adjacent_steps(
        trails.build_steps_before_order(sessions.session_actions(actions), item_col)
    )


def _solve_markov_chain(steps: DataFrame, states_per_block: int) -> DataFrame:
    transitions = trails.moves(steps, "ordered", with_entries=True)
    return solve_chain(
        transitions.withColumnRenamed("ordered", "converts"), states_per_block
    )


def compute_page_order_probabilities(
    actions: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Compute the probability that a path from each page ends in an order rather than an exit."""
    chain = _solve_markov_chain(
        _build_paths_to_order(actions, "page_id"), states_per_block
    )
    return chain.selectExpr("state AS page_id", "visits", "chance AS order_probability")


def attribute_orders_to_categories(
    actions: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Attribute orders to categories by removal effect: the share of orders lost if paths ended at the category."""
    steps = _build_paths_to_order(actions, "click_category_id")
    removal_effects = _solve_markov_chain(steps, states_per_block).select(
        "state", "effect"
    )
    return (
        steps.groupBy(col("item").alias("state"))
        .agg(count_distinct("session_id").alias("sessions"))
        .join(removal_effects, "state")
        .withColumn(
            "credit",
            try_divide("effect", removal_effects.agg(F.sum("effect")).scalar()),
        )
        .toDF("category_id", "sessions", "removal_effect", "credit")
    )


def mine_category_sequences(
    actions: DataFrame,
    support: SupportThreshold = SupportThreshold(least=5, one_in=500),
    max_length: int = 4,
) -> DataFrame:
    """Mine frequent sequences of two to `max_length` distinct categories clicked within a session, allowing gaps."""
    clicks = sessions.session_actions(actions.filter("click_category_id IS NOT NULL"))
    sequences = frequent_sequences(
        clicks.selectExpr("session_id AS group", "click_category_id AS item", "at"),
        support,
        max_length,
    )
    return sequences.select(
        array_join(col("pattern").cast("array<string>"), ">").alias("pattern"),
        size("pattern").alias("length"),
        col("support").alias("sessions"),
        col("share").alias("support"),
    )
