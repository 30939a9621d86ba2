"""Audience analytics: user demographics, activity and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    grouping_id,
    lag,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from footfall.functions import buckets, clock
from footfall.functions.actions import (
    KIND_COUNTS,
    parse_id_list,
    is_order,
    is_payment,
    kind_counts,
)
from footfall.operators.joins import asof_join, join_skewed
from footfall.operators.windows import SlicedWindow
from footfall.plans import sessions
from footfall.plans.sessions import USER_ATTRIBUTES

_CUBE_ATTRIBUTES = ("age_band", "professional", "city", "sex")
_ACTIVITY_WINDOWS = (1, 7, 28)
_INACTIVITY_DAYS = 7
_SCORE_SOURCE_COLUMNS = {
    "recency_score": "last_paid_at",
    "frequency_score": "pay_days",
    "breadth_score": "products",
}
_VALUES_PER_SLICE = 100_000


def build_session_stats_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of session metrics over age band, profession, city and sex; `rolled_up` is the grouping ID bitmask.

    Counts of single-profile users are additive, so they are pre-aggregated before expanding into 16 grouping sets. Only
    the few users with multiple distinct profiles keep their id through the cube, to avoid double counting in a cell.
    """
    metric_cols = ("sessions", "order_sessions", "visit_length", "step_length")
    user_totals = (
        sessions.build_sessions(
            actions, F.max(is_order().cast("int")).alias("order_sessions")
        )
        # Bad timestamps can make sessions span decades, enough to overflow an integer sum of seconds on a large log.
        .withColumns(
            {"sessions": lit(1), "visit_length": col("visit_length").cast("double")}
        )
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    profiles = sessions.distinct_profiles(
        users.withColumn("age_band", buckets.age_band()), *_CUBE_ATTRIBUTES
    )
    multi_profile_users = (
        profiles.groupBy("user_id")
        .count()
        .filter("count > 1")
        .select("user_id", col("user_id").alias("shared_id"))
    )
    pre_aggregated = (
        join_skewed(
            profiles,
            user_totals.join(multi_profile_users, "user_id", "left"),
            "user_id",
        )
        .groupBy(*_CUBE_ATTRIBUTES, "shared_id")
        .agg(
            count_if(col("shared_id").isNull()).alias("sole_users"),
            *(F.sum(col(name) * col("listings")).alias(name) for name in metric_cols),
        )
    )
    return (
        pre_aggregated.cube(*_CUBE_ATTRIBUTES)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            (F.sum("sole_users") + count_distinct("shared_id")).alias("users"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .selectExpr(
            "rolled_up",
            *_CUBE_ATTRIBUTES,
            "sessions",
            "users",
            "order_sessions",
            "visit_length / sessions AS mean_visit_length",
            "step_length / sessions AS mean_step_length",
        )
    )


def join_profiles_at_session_start(
    actions: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each session to its user's profile as of the session start.

    Uses the latest update at or before the start, falling back to every matching row in `users`. Sessions whose user
    was deleted at that time are dropped.
    """
    session_starts = (
        sessions.build_sessions(actions)
        .filter("user_id IS NOT NULL")
        .selectExpr("session_id", "user_id", "start_at AS at")
    )
    changes = updates.select(
        "user_id",
        ceil(clock.to_exact_seconds("changed_at")).cast("long").alias("at"),
        "changed_at",
        "update_id",
        "change_type",
        *USER_ATTRIBUTES,
    ).distinct()
    effective_updates = asof_join(
        session_starts.select("user_id", "at").distinct(), changes, ["user_id"]
    ).filter("match IS NOT NULL")
    enriched_sessions = join_skewed(
        session_starts, effective_updates, ["user_id", "at"], "left"
    )

    # Add `updated` to the join key so that a user's initial rows cannot duplicate sessions that matched an update.
    initial_profiles = users.select(
        "user_id",
        lit(False).alias("updated"),
        struct(*USER_ATTRIBUTES).alias("initial"),
    )
    return (
        join_skewed(
            enriched_sessions.withColumn("updated", col("match").isNotNull()),
            initial_profiles,
            ["user_id", "updated"],
            "left",
        )
        .filter("match.change_type <> 'delete' OR initial IS NOT NULL")
        .select(
            "session_id",
            "user_id",
            clock.format_time("at").alias("start_time"),
            "match.update_id",
            *(
                coalesce(f"match.{name}", f"initial.{name}").alias(name)
                for name in USER_ATTRIBUTES
            ),
        )
    )


def build_activity_profiles(actions: DataFrame) -> DataFrame:
    """Return each user's action counts by type, first and last event time, active days, longest streak and top category.

    Grouping sets aggregate by day, session and category in one scan. The session and category groups are then collapsed
    into one row per user, so the size of a window partition is bounded by the user's active days.
    """
    events = sessions.user_actions(actions).select(
        "*", clock.day_of("at").alias("day"), col("click_category_id").alias("category")
    )
    dimensions = ("day", "session_id", "category")
    grouped = events.groupingSets(
        [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
    ).agg(*kind_counts(), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    category_sort_key = when(
        col("category").isNotNull(), struct("clicks", bitwise_not("category"))
    )
    daily_activity = grouped.groupBy("user_id", "day").agg(
        *(
            F.sum(when(col("day").isNotNull(), col(name))).alias(name)
            for name in KIND_COUNTS
        ),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        count("session_id").alias("sessions"),
        max_by("category", category_sort_key).alias("top_category"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_streak_start = ~lag("day").over(user_window).eqNullSafe(col("day") - 1)
    return (
        daily_activity.withColumn("streak_start", when(is_streak_start, col("day")))
        .withColumn("streak", col("day") - F.max("streak_start").over(user_window) + 1)
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("sessions", *KIND_COUNTS)),
            clock.format_time(F.min("first_at")).alias("first_time"),
            clock.format_time(F.max("last_at")).alias("last_time"),
            count("day").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            F.max("top_category").alias("top_category"),
        )
    )


def _collect_active_periods(actions: DataFrame, period: Column) -> DataFrame:
    """Collect each user's active `periods` into a sorted array, bounded in size by the number of calendar periods."""
    return (
        sessions.user_actions(actions)
        .groupBy("user_id")
        .agg(sort_array(collect_set(period)).alias("periods"))
    )


def retention(actions: DataFrame) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of new users."""
    active_weeks = _collect_active_periods(
        actions, clock.week_start_day("at")
    ).selectExpr("periods[0] AS cohort", "explode(periods) AS week")
    return (
        active_weeks.groupBy(
            clock.format_day("cohort").alias("cohort_week"),
            expr("CAST((week - cohort) DIV 7 AS int) AS week_offset"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def count_rolling_active_users(actions: DataFrame) -> DataFrame:
    """Count exact 1-, 7- and 28-day active users, plus new users and those reactivated after a week of inactivity.

    Each active day covers its user only until their next active day. This counts every user once without a distinct
    count per window, and allows users to be aggregated before the day ranges are exploded.
    """
    max_window_days = max(_ACTIVITY_WINDOWS)
    active_days = _collect_active_periods(actions, clock.day_of("at")).selectExpr(
        f"""inline(transform(periods, (day, index) -> struct(
            day AS active_day,
            least(get(periods, index + 1) - day, {max_window_days}) AS days_covered,
            index = 0 AS is_new,
            day - get(periods, index - 1) > {_INACTIVITY_DAYS} AS is_revived)))"""
    )
    covered_days = (
        active_days.groupBy(*active_days.columns)
        .agg(count("*").alias("users"))
        .withColumn("days_since", explode(sequence(lit(0), col("days_covered") - 1)))
    )
    metric_conditions = {
        **{f"users_{days}d": f"days_since < {days}" for days in _ACTIVITY_WINDOWS},
        "new_users": "days_since = 0 AND is_new",
        "revived_users": "days_since = 0 AND is_revived",
    }
    return (
        covered_days.groupBy(
            clock.format_day(col("active_day") + col("days_since")).alias("day")
        )
        .agg(
            *(
                expr(f"sum(if({condition}, users, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .filter("users_1d > 0")
    )


def compute_user_value_scores(actions: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each paying user from 1 to `num_quantiles` on recency, frequency and breadth. Ties get the same score.

    Scoring only needs the lower bound of each quantile, which avoids a skewed join on the heavily tied values.
    """
    payers = (
        sessions.user_actions(actions.filter(is_payment()))
        .select(
            "user_id",
            "at",
            explode_outer(parse_id_list("pay_product_ids")).alias("product_id"),
        )
        .groupBy("user_id")
        .agg(
            F.max("at").alias("last_paid_at"),
            count_distinct(clock.day_of("at")).alias("pay_days"),
            count_distinct("product_id").alias("products"),
        )
    )
    value_counts = (
        payers.unpivot([], list(_SCORE_SOURCE_COLUMNS.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    measure_window = SlicedWindow(
        ["measure"], ["value"], floor(col("value") / _VALUES_PER_SLICE)
    )
    thresholds = (
        measure_window.with_running_sum(value_counts, "count", "so_far", total="payers")
        .groupBy(
            "measure",
            expr(
                f"CAST(1 + {num_quantiles} * (so_far - count) DIV payers AS int) AS grade"
            ),
        )
        .agg(F.min("value").alias("lowest"))
        .agg(collect_list(struct("measure", "grade", "lowest")))
    )
    score_exprs = (
        expr(
            f"array_max(filter(thresholds, t -> t.measure = '{source_col}' AND t.lowest <= {source_col}).grade) AS {score_col}"
        )
        for score_col, source_col in _SCORE_SOURCE_COLUMNS.items()
    )
    return payers.withColumn("thresholds", thresholds.scalar()).select(
        "user_id",
        clock.format_time("last_paid_at").alias("last_pay_time"),
        "pay_days",
        "products",
        *score_exprs,
    )
