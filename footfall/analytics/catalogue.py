"""Category and product analytics: popularity, conversion, segment preferences and affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from footfall.functions import buckets
from footfall.functions.actions import parse_id_list
from footfall.operators.cooccurrence import count_pairs
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_overall, top_per_group
from footfall.plans import filters, sessions
from footfall.plans.tasks import Task

_CATEGORY_COUNTS = ("click_count", "order_count", "pay_count")


def _count_category_actions(events: DataFrame) -> DataFrame:
    """Count clicks, orders and payments per session and category."""
    ids_by_action_type = array(
        array("click_category_id"),
        parse_id_list("order_category_ids"),
        parse_id_list("pay_category_ids"),
    )
    return (
        events.select(
            "session_id", posexplode(ids_by_action_type).alias("kind", "categories")
        )
        .withColumn("category_id", explode("categories"))
        .filter("category_id IS NOT NULL")
        .groupBy("session_id", "category_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(_CATEGORY_COUNTS)
            )
        )
    )


def get_top_categories(
    actions: DataFrame, users: DataFrame, task: Task, count: int = 10
) -> DataFrame:
    """Return the most clicked categories in a task's sessions, breaking ties by orders and then payments."""
    events = sessions.session_actions(filters.filter_by_date_range(actions, task))
    category_counts = (
        join_skewed(
            _count_category_actions(events),
            filters.select_task_sessions(events, users, task),
            "session_id",
            "left_semi",
        )
        .groupBy("category_id")
        .agg(*(F.sum(name).alias(name) for name in _CATEGORY_COUNTS))
    )
    return top_overall(
        category_counts, [*map(desc, _CATEGORY_COUNTS), "category_id"], count
    ).select("rank", *category_counts.columns)


def conversion(actions: DataFrame) -> DataFrame:
    """Count, per category, the sessions with a click, those that also ordered, and those that also paid."""
    return (
        _count_category_actions(sessions.session_actions(actions))
        .filter("click_count > 0")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("browsed"),
            expr("count_if(order_count > 0) AS ordered"),
            expr("count_if(order_count > 0 AND pay_count > 0) AS paid"),
        )
        .selectExpr(
            "*",
            "ordered / browsed AS order_rate",
            "try_divide(paid, ordered) AS pay_rate",
        )
    )


def get_top_sessions_per_category(actions: DataFrame, count: int = 10) -> DataFrame:
    """Return the sessions with the most clicks in each category."""
    session_window = Window.partitionBy("session_id")
    clicks = (
        sessions.session_actions(actions)
        .groupBy("session_id", col("click_category_id").alias("category_id"))
        .agg(F.count("*").alias("click_count"), F.min("user_id").alias("user_id"))
        .withColumns(
            {
                "user_id": F.min("user_id").over(session_window),
                "step_length": F.sum("click_count").over(session_window),
            }
        )
        .filter("category_id IS NOT NULL")
    )
    return top_per_group(
        clicks, ["category_id"], [desc("click_count"), "session_id"], count
    ).select(
        "category_id", "rank", "session_id", "user_id", "click_count", "step_length"
    )


def get_top_products_by_city(
    actions: DataFrame, users: DataFrame, count: int = 3
) -> DataFrame:
    """Return the most clicked products in each city. A click counts once for each of its user's profile rows."""
    clicks = (
        actions.groupBy("user_id", col("click_product_id").alias("product_id"))
        .count()
        .dropna()
    )
    user_cities = sessions.distinct_profiles(users, "city").dropna()
    city_product_clicks = (
        join_skewed(clicks, user_cities, "user_id")
        .groupBy("city", "product_id")
        .agg(
            F.sum(col("count") * col("listings")).alias("clicks"),
            F.count("*").alias("users"),
        )
    )
    city_totals = city_product_clicks.groupBy("city").agg(
        F.sum("clicks").alias("city_clicks")
    )
    return (
        top_per_group(
            city_product_clicks, ["city"], [desc("clicks"), "product_id"], count
        )
        .join(city_totals, "city")
        .selectExpr(
            "city",
            "rank",
            "product_id",
            "clicks",
            "users",
            "clicks / city_clicks AS city_share",
        )
    )


def compute_preference_by_segment(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Count the users in each sex and age band segment who clicked each category, with the lift over all segments.

    A null category means "any category" and a null segment "any segment", so one aggregation produces all totals.
    """
    user_categories = (
        actions.select("user_id", "click_category_id")
        .dropna()
        .select(
            "user_id",
            explode(array("click_category_id", lit(None))).alias("category_id"),
        )
        .distinct()
    )
    user_segments = (
        users.withColumn("age_band", buckets.age_band())
        .filter("sex IN ('male', 'female') AND age_band IS NOT NULL")
        .select(
            "user_id",
            explode(array(struct("sex", "age_band"), lit(None))).alias("segment"),
        )
        .distinct()
    )
    overall_share = F.max(when(col("segment").isNull(), col("share"))).over(
        Window.partitionBy("category_id")
    )
    return (
        join_skewed(user_categories, user_segments, "user_id")
        .groupBy("segment", "category_id")
        .agg(F.count("*").alias("users"))
        .withColumn("segment_users", F.max("users").over(Window.partitionBy("segment")))
        .withColumn("share", col("users") / col("segment_users"))
        .withColumn("lift", col("share") / overall_share)
        .filter("segment IS NOT NULL AND category_id IS NOT NULL")
        .select(
            "segment.sex",
            "segment.age_band",
            "category_id",
            "users",
            "segment_users",
            "lift",
        )
    )


def compute_category_affinity(actions: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Compute lift and Jaccard similarity for category pairs clicked together in at least `min_sessions` sessions."""
    session_categories = (
        sessions.session_actions(actions.filter("click_category_id IS NOT NULL"))
        .groupBy("session_id")
        .agg(collect_set("click_category_id").alias("items"), lit(1).alias("weight"))
    )
    # The null category holds the number of sessions that clicked any category.
    session_counts = (
        session_categories.select(
            explode(array_append("items", lit(None).cast("long"))).alias("item")
        )
        .groupBy("item")
        .count()
    )
    total_sessions = session_counts.filter("item IS NULL").select("count").scalar()
    return (
        count_pairs(session_categories)
        .filter(col("weight") >= min_sessions)
        .join(session_counts.toDF("a", "sessions_a"), "a")
        .join(session_counts.toDF("b", "sessions_b"), "b")
        .withColumn("all_sessions", total_sessions)
        .selectExpr(
            "a AS category_a",
            "b AS category_b",
            "weight AS sessions_both",
            "sessions_a",
            "sessions_b",
            "double(weight) * all_sessions / (double(sessions_a) * sessions_b) AS lift",
            "weight / (sessions_a + sessions_b - weight) AS jaccard",
        )
    )
