"""Approximate percentiles, heavy hitters and bucket shares from fixed-size sketches and from samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from footfall.functions import buckets
from footfall.functions.actions import is_search
from footfall.functions.numbers import unit_hash
from footfall.plans import sessions

# A percentile's rank error is at most the group size divided by this value.
_RANK_ACCURACY = 2000


def estimate_quantiles_by_city(
    actions: DataFrame, users: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session duration and action count per city. Each estimate is an observed value."""
    sessions_with_city = sessions.with_profiles(
        sessions.build_sessions(actions), users.filter("city IS NOT NULL")
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        sessions_with_city.select("city", buckets.unpivot_measures())
        .groupBy("city", "measure")
        .agg(
            count("*").alias("sessions"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("city", "measure", "percentile", "sessions", "estimate")
    )


def estimate_frequent_keywords(
    actions: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find keywords with at least `1 / inverse_support` of all searches, using a fixed-size frequent-items sketch.

    With 10 counters per possible result, the count error is at most 35% of the threshold. Counts are never
    underestimated, so a cutoff at 90% of the threshold keeps every keyword that reaches the threshold and none that
    is below half of it.
    """
    top_keywords = expr(
        f"approx_top_k(search_keyword, {2 * inverse_support}, {10 * inverse_support}) AS top"
    )
    return (
        actions.filter(is_search())
        .agg(top_keywords, count("*").alias("total_searches"))
        .selectExpr("inline(top) AS (keyword, searches)", "total_searches")
        .filter(col("searches") * inverse_support >= 0.9 * col("total_searches"))
    )


def build_sampled_report(
    actions: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Compute bucket shares from a randomly sampled `fraction` of sessions.

    Sessions are sampled by a hash of their ID at scan time, so excluded sessions are neither parsed nor shuffled.
    """
    sampled_sessions = sessions.build_sessions(
        actions.filter(unit_hash(seed, "session_id") < fraction)
    )
    return (
        sampled_sessions.agg(*buckets.bucket_counters())
        .select(buckets.unpivot_counters(), "session_count")
        .selectExpr(
            "measure",
            "bucket",
            "session_count AS sampled_sessions",
            "try_divide(sessions, session_count) AS share",
        )
    )
