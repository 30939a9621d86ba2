"""Approximate distinct user and session counts from mergeable sketches.

Only a few kilobytes per group are shuffled, never the raw IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from footfall.operators.fanout import repartition_for_fanout
from footfall.plans.tasks import validate_tasks
from footfall.sources.scratch import materialize
from footfall.sources.stored import UpsertTable, keep_latest_by

# Log2 of the sketch sizes. Standard errors are about 0.8% for HLL and 1.1% for theta.
_HLL_BITS = 14
_THETA_BITS = 13

_COUNTED_IDS = {"users": "user_id", "sessions": "session_id"}


def _build_hll_aggregates() -> list[Column]:
    # Hash IDs first because the sketch ignores empty strings.
    return [
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_BITS
        ).alias(name)
        for name, column in _COUNTED_IDS.items()
    ]


def estimate_category_reach(actions: DataFrame) -> DataFrame:
    """Return the exact click count and approximate distinct user and session counts per category."""
    return (
        actions.filter("click_category_id IS NOT NULL")
        .groupBy(col("click_category_id").alias("category_id"))
        .agg(count("*").alias("clicks"), *_build_hll_aggregates())
        .withColumns({name: hll_sketch_estimate(name) for name in _COUNTED_IDS})
    )


class DailySummaries:
    """Stored daily counts and HLL sketches for estimating reach over any date range without scanning the log."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark,
            path,
            "date string, actions bigint, users binary, sessions binary",
            keep_latest_by("date"),
        )

    def update(self, actions: DataFrame) -> None:
        """Upsert a summary for each date in `actions`, replacing any existing summary for that date."""
        self._table.merge(
            actions.filter("date IS NOT NULL")
            .groupBy("date")
            .agg(count("*").alias("actions"), *_build_hll_aggregates())
        )

    def for_tasks(self, tasks: DataFrame) -> DataFrame:
        """Return exact action counts and approximate distinct users and sessions for each valid task's date range."""
        date_ranges = (
            validate_tasks(tasks)
            .filter("fault IS NULL")
            .select("task_id", "start_date", "end_date")
        )
        matching_task_ids_sql = "filter(ranges, r -> date >= r.start_date AND (r.end_date IS NULL OR date <= r.end_date)).task_id"
        task_reach = (
            self._table.read()
            .withColumn("ranges", date_ranges.agg(collect_list(struct("*"))).scalar())
            .withColumn("task_id", explode(expr(matching_task_ids_sql)))
            .groupBy("task_id")
            .agg(
                F.sum("actions").alias("actions"),
                *(
                    hll_sketch_estimate(hll_union_agg(name)).alias(name)
                    for name in _COUNTED_IDS
                ),
            )
        )
        return (
            date_ranges.select("task_id").join(task_reach, "task_id", "left").fillna(0)
        )


def estimate_audience_overlap(actions: DataFrame) -> DataFrame:
    """For each category pair, estimate how many users clicked either category and how many clicked both.

    The log is aggregated to one theta sketch per category, so each output row needs only a cheap sketch intersection.
    """
    audience_sketches = (
        actions.select(col("click_category_id").alias("category"), "user_id")
        .dropna()
        .groupBy("category")
        .agg(theta_sketch_agg("user_id", _THETA_BITS).alias("audience"))
    )
    audience_sketches = materialize(
        audience_sketches.withColumn("size", theta_sketch_estimate("audience")),
        "audiences",
    )
    categories = audience_sketches.agg(collect_list("category")).scalar()
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), "size_a", "size_b"
    )
    return (
        repartition_for_fanout(audience_sketches.toDF("category_a", "a", "size_a"))
        .withColumn("category_b", explode(categories))
        .filter("category_a < category_b")
        .join(audience_sketches.toDF("category_b", "b", "size_b"), "category_b")
        .withColumn("users_both", intersection_size)
        .selectExpr(
            "category_a",
            "category_b",
            "size_a + size_b - users_both AS users_either",
            "users_both",
        )
    )
