"""Community detection on a weighted graph using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from footfall.functions.numbers import unit_hash
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch, materialize
from footfall.spark import CODEGEN_REUSE_SETTINGS, temporary_settings

# If all nodes moved at once, neighbours would swap communities indefinitely. Only a sample may move per iteration,
# with a lower rate for moves to smaller communities.
_SHARE_MOVING_UP, _SHARE_MOVING_DOWN = 0.85, 0.25


def communities(edges: DataFrame, tolerance: float = 0.005, seed: int = 0) -> DataFrame:
    """Assign each `node` to a `community` to maximise modularity. Deterministic for a given graph and seed.

    `edges` has `source`, `target` and an integer `weight`, and must list every edge in both directions. Nodes move to
    the neighbouring community with the highest gain; each community then becomes one node of the next level. Both the
    iterations within a level and the levels stop once the modularity gain is at most `tolerance`.
    """
    with Scratch(edges.sparkSession, "communities") as scratch, temporary_settings(
        edges.sparkSession, CODEGEN_REUSE_SETTINGS
    ):
        edges, metrics = scratch.keep_measured(edges, total=F.sum("weight"))
        total_weight = float(metrics["total"] or 1)
        seeds = itertools.count(seed)
        nodes, gain = _optimize_modularity(
            edges, total_weight, tolerance, seeds, scratch
        )
        membership = nodes
        while gain > tolerance:
            edges = scratch.keep(_aggregate_community_edges(edges, nodes))
            nodes, gain = _optimize_modularity(
                edges, total_weight, tolerance, seeds, scratch
            )
            merged = nodes.toDF("community", "merged")
            membership = join_skewed(membership, merged, "community").selectExpr(
                "node", "merged AS community"
            )
        return materialize(membership, "communities")


def _optimize_modularity(
    edges: DataFrame,
    total_weight: float,
    tolerance: float,
    seeds: Iterator[int],
    scratch: Scratch,
) -> tuple[DataFrame, float]:
    """Run one Louvain level from singleton communities and return the best assignment and its modularity gain."""
    nodes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = scratch.keep(nodes.withColumn("community", col("node")))
    history = []
    while len(history) < 2 or history[-1][0] - history[-2][0] > tolerance:
        reassigned, metrics = scratch.keep_measured(
            _reassign_nodes(edges, nodes, total_weight, next(seeds)),
            standing=F.sum("standing"),
        )
        history.append((round((metrics["standing"] or 0.0) / total_weight, 9), nodes))
        nodes = reassigned.drop("standing")
    modularity, best_assignment = max(history, key=lambda entry: entry[0])
    return best_assignment.select("node", "community"), modularity - history[0][0]


def _reassign_nodes(
    edges: DataFrame, nodes: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Reassign nodes once. `standing` is a node's modularity contribution before the move, times `total_weight`."""
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    assigned = join_skewed(nodes, volumes, "community").selectExpr(
        "node", "degree", "struct(volume, community) AS home"
    )
    candidates = (
        join_skewed(edges, assigned.selectExpr("node AS target", "home"), "target")
        .selectExpr(
            "source AS node", "home AS option", "weight", "source = target AS is_loop"
        )
        .unionByName(
            assigned.selectExpr(
                "node", "home AS option", "0L AS weight", "true AS is_loop"
            )
        )
        .groupBy("node", "option")
        .agg(
            F.sum("weight").alias("weight"), expr("sum(if(is_loop, 0, weight)) AS pull")
        )
    )
    is_current = col("option") == col("home")
    volume = col("option.volume")
    degree = col("degree")
    gain = col("pull") - degree * (
        (volume - when(is_current, degree).otherwise(0)) / total_weight
    )
    move_probability = when(col("option") > col("home"), _SHARE_MOVING_UP).otherwise(
        _SHARE_MOVING_DOWN
    )
    return (
        join_skewed(candidates, assigned, "node")
        .filter(is_current | (unit_hash(seed, "node") < move_probability))
        .groupBy("node", "degree")
        .agg(
            max_by("option.community", struct(gain, is_current, "option")).alias(
                "community"
            ),
            F.max(
                when(is_current, col("weight") - degree * (volume / total_weight))
            ).alias("standing"),
        )
    )


def _aggregate_community_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = join_skewed(
            edges, nodes.selectExpr(f"node AS {endpoint}", "community"), endpoint
        )
        edges = edges.withColumn(endpoint, col("community")).drop("community")
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
