"""Iterative propagation of values along the links of a graph until convergence.

The links are partitioned once and cached; each iteration shuffles only one value per node. Several iterations run as
one query plan and are then checkpointed to scratch storage, so a lost executor costs at most those iterations.
Links are distinct pairs, so a node's degree never exceeds the number of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from footfall.sources.scratch import Scratch, materialize, measure
from footfall.spark import CODEGEN_REUSE_SETTINGS, temporary_settings

_STEPS_PER_PLAN = 10
# The cached links determine every join and partitioning, so replanning after each iteration would only add overhead.
_AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


@contextmanager
def _cached_links(links: DataFrame) -> Iterator[DataFrame]:
    cached = links.repartition("source").persist()
    try:
        cached.count()
        with temporary_settings(links.sparkSession, CODEGEN_REUSE_SETTINGS):
            yield cached
    finally:
        cached.unpersist()


def _run_propagation_steps(
    scratch: Scratch, links: DataFrame, values: DataFrame, *aggregates: Column
) -> DataFrame:
    """Run one batch of iterations. Each joins every `node`'s row to its outgoing links and aggregates by target."""
    values = values.withColumnRenamed("node", "source")
    target_key = expr("target AS source")
    for _ in range(_STEPS_PER_PLAN):
        values = (
            links.join(values.hint("shuffle_hash"), "source")
            .groupBy(target_key)
            .agg(*aggregates)
        )
    with temporary_settings(links.sparkSession, _AQE_DISABLED):
        return scratch.keep(values.withColumnRenamed("source", "node"))


def fixed_point(
    links: DataFrame, base: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Solve `value(target) = base(target) + sum(factor * value(source))` over the `links`.

    `base` has `node` and `value` columns. Factors and base values must be non-negative, and the sums must converge.
    Nodes unreachable from `base` are omitted. Iteration stops once the maximum relative change over a whole batch of
    iterations is at most `tolerance`.
    """
    # Self-loops carry each node's base value, which saves a join in every iteration.
    self_loops = base.selectExpr(
        "node AS source", "node AS target", "0D AS factor", "1D AS own"
    ).distinct()
    all_links = links.withColumn("own", lit(0.0)).unionByName(self_loops)
    aggregates = (
        expr("sum(factor * value + own * base) AS value"),
        expr("sum(own * base) AS base"),
    )

    with Scratch(links.sparkSession, "fixed-point") as scratch, _cached_links(
        all_links
    ) as cached:
        outflow = scratch.keep(
            cached.groupBy(col("source").alias("node")).agg(
                F.sum("factor").alias("passed_on")
            )
        )
        values = base.withColumn("base", col("value"))
        while True:
            previous_values = values.select("node", col("value").alias("before"))
            values = _run_propagation_steps(scratch, cached, values, *aggregates)
            comparison_df = values.join(previous_values, "node", "left").join(
                outflow, "node", "left"
            )
            max_change, scale_factor = _measure_convergence(comparison_df.fillna(0.0))
            if max_change <= tolerance:
                return materialize(values.drop("base"), "fixed-point")
            values = values.withColumn("value", col("value") * scale_factor)


def _measure_convergence(comparison_df: DataFrame) -> tuple[float, float]:
    """Return the maximum relative change in any value and a scale factor that accelerates convergence.

    If every node's outgoing factors sum to less than 1, the mass lost at the fixed point equals the sum of the base
    values. Rescaling to satisfy this removes the slowest-decaying error component and roughly halves the iterations.
    """
    metrics = measure(
        comparison_df,
        change=expr("coalesce(max(try_divide(abs(value - before), value)), 0)"),
        shortfall=expr(
            "coalesce(if(max(passed_on) < 1, try_divide(sum(base), sum(value * (1 - passed_on))), 1), 1)"
        ),
    )
    return metrics["change"], metrics["shortfall"]


def distances(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each reachable `node` with its `depth`, the shortest path length from any `node` in `roots`."""
    hops = links.selectExpr(
        "stack(2, source, target, 1, target, target, 0) AS (source, target, length)"
    )
    hops = hops.unionByName(
        roots.selectExpr("node AS source", "node AS target", "0 AS length")
    ).distinct()
    with Scratch(links.sparkSession, "distances") as scratch, _cached_links(
        hops
    ) as cached:
        depths, iterations, max_depth = roots.withColumn("depth", lit(0)), 0, 0
        while max_depth == iterations:
            depths = _run_propagation_steps(
                scratch, cached, depths, expr("min(depth + length) AS depth")
            )
            iterations, max_depth = (
                iterations + _STEPS_PER_PLAN,
                measure(depths, deepest=F.max("depth"))["deepest"],
            )
        return materialize(depths, "distances")
