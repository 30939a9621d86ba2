"""Segment discovery: find task filter combinations whose sessions have unusually high order rates."""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from footfall.functions import buckets
from footfall.functions.actions import is_order, keyword
from footfall.operators.joins import join_skewed, join_tiled
from footfall.operators.keys import surrogate_key
from footfall.operators.ranking import top_overall
from footfall.operators.sieve import apply_bloom_filter
from footfall.plans import sessions
from footfall.sources.scratch import Scratch, materialize
from footfall.spark import bounded_task_size

PROFILE_COLUMNS = ("age_band", "professional", "city", "sex")
BEHAVIOUR_COLUMNS = ("keyword", "category_id")
MAX_FILTERS = 3


def find_buying_segments(
    actions: DataFrame, users: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top `count` segments by `excess`: sessions with an order minus those expected at the site-wide rate.

    A segment has equality filters on one to three of the columns in `PROFILE_COLUMNS` and `BEHAVIOUR_COLUMNS`. Only
    sessions of known users are included.

    Keyword cardinality is too high for an exhaustive search, so segments without a keyword are ranked first. A
    segment's excess is bounded above by that of its converting sessions alone, so keywords with too few converting
    sessions to enter that ranking are pruned.
    """
    with Scratch(actions.sparkSession, "segments") as scratch, bounded_task_size(
        actions.sparkSession
    ):
        session_actions = sessions.session_actions(actions)
        session_summaries = scratch.keep(
            session_actions.groupBy("session_id").agg(
                F.min("user_id").alias("user_id"), bool_or(is_order()).alias("ordered")
            )
        )
        session_key = surrogate_key(session_summaries, "session_id")
        facts = session_actions.withColumns(
            {
                "session_id": session_key,
                "keyword": keyword(),
                "category_id": session_actions.click_category_id,
            }
        )
        known_user_sessions, site_totals = scratch.keep_measured(
            join_skewed(
                session_summaries.withColumn("session_id", session_key),
                users.select("user_id").distinct(),
                "user_id",
            ),
            sessions=F.count("*"),
            orders=count_if("ordered"),
        )
        # Scaling the excess by the total session count makes it an integer, so comparisons are exact.
        total_sessions, total_order_sessions = (
            lit(Decimal(site_totals[name])) for name in ("sessions", "orders")
        )
        scaled_excess = (
            col("order_sessions") * total_sessions
            - col("sessions") * total_order_sessions
        )
        sort_order = [scaled_excess.desc(), *PROFILE_COLUMNS, *BEHAVIOUR_COLUMNS]

        profile_filters = scratch.keep(_build_profile_filters(users))
        session_keywords, session_categories = (
            scratch.keep(facts.select("session_id", name).dropna().distinct())
            for name in BEHAVIOUR_COLUMNS
        )
        non_keyword_segments = _aggregate_segments(
            _expand_by_category(
                known_user_sessions.withColumn("keyword", lit(None).cast("string")),
                session_categories,
            ),
            profile_filters,
        )
        non_keyword_segments, cutoff_metrics = scratch.keep_measured(
            non_keyword_segments.filter(scaled_excess > 0)
            .orderBy(*sort_order)
            .limit(count),
            bar=when(F.count("*") == count, F.min(scaled_excess)),
        )

        searches = join_skewed(session_keywords, known_user_sessions, "session_id")
        keyword_conversions = searches.filter("ordered").groupBy("keyword").count()
        candidate_keywords = keyword_conversions.filter(
            col("count") * (total_sessions - total_order_sessions)
            >= (cutoff_metrics["bar"] or 0)
        ).select("keyword")
        searches = scratch.keep(join_skewed(searches, candidate_keywords, "keyword"))
        session_categories = apply_bloom_filter(
            session_categories, searches, "session_id"
        )
        candidate_segments = non_keyword_segments.unionByName(
            _aggregate_segments(
                _expand_by_category(searches, session_categories), profile_filters
            )
        )
        top_segments = top_overall(
            candidate_segments.filter(scaled_excess > 0), sort_order, count
        )
        excess = (scaled_excess.cast("double") / site_totals["sessions"]).alias(
            "excess"
        )
        return materialize(
            top_segments.select(
                "rank",
                *PROFILE_COLUMNS,
                *BEHAVIOUR_COLUMNS,
                "sessions",
                "order_sessions",
                excess,
            ),
            "segments",
        )


def _count_active_filters(columns: tuple[str, ...]) -> Column:
    return sum(isnotnull(name).cast("int") for name in columns)


def _build_profile_filters(users: DataFrame) -> DataFrame:
    """Return the distinct filter combinations matching any of each user's profile rows. Null means no filter."""
    column_subsets = (
        subset
        for size in range(MAX_FILTERS + 1)
        for subset in itertools.combinations(PROFILE_COLUMNS, size)
    )
    filter_structs = (
        struct(
            *(
                when(lit(name in subset), col(name)).alias(name)
                for name in PROFILE_COLUMNS
            )
        )
        for subset in column_subsets
    )
    return (
        users.withColumn("age_band", buckets.age_band())
        .select("user_id", inline(array(*filter_structs)))
        .distinct()
    )


def _expand_by_category(matches: DataFrame, session_categories: DataFrame) -> DataFrame:
    return matches.unionByName(
        join_tiled(matches, session_categories, "session_id"), allowMissingColumns=True
    )


def _aggregate_segments(matches: DataFrame, profile_filters: DataFrame) -> DataFrame:
    """Count total and converting sessions per segment.

    Sessions are pre-aggregated by user, so a high-volume account joins to its profile only once per behaviour.
    """
    per_user_counts = matches.groupBy("user_id", *BEHAVIOUR_COLUMNS).agg(
        F.count("*").alias("sessions"), count_if("ordered").alias("order_sessions")
    )
    return (
        join_skewed(per_user_counts, profile_filters, "user_id")
        .filter(
            _count_active_filters((*PROFILE_COLUMNS, *BEHAVIOUR_COLUMNS)).between(
                1, MAX_FILTERS
            )
        )
        .groupBy(*PROFILE_COLUMNS, *BEHAVIOUR_COLUMNS)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("order_sessions").alias("order_sessions"),
        )
    )
