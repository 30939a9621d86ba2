"""Detection of data quality issues and bot traffic that distort session reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from footfall import schemas
from footfall.functions import clock
from footfall.functions.actions import is_click, is_order, is_payment, is_search
from footfall.operators.fanout import count_copies
from footfall.operators.joins import join_skewed
from footfall.operators.sieve import apply_bloom_filter
from footfall.operators.windows import SlicedWindow
from footfall.plans import filters, report, sessions
from footfall.plans.tasks import Task
from footfall.sources.scratch import materialize
from footfall.spark import bounded_task_size

AUDIT_COLUMNS = (
    "actions",
    "repeats",
    "no_session",
    "no_user",
    "unknown_user",
    "bad_time",
    "other_day",
    "no_kind",
    "several_kinds",
    "shared_session",
)


def audit(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Count total rows and rows failing each data quality check, per date. A row can fail several checks."""
    with bounded_task_size(actions.sparkSession, actions.count()):
        return materialize(_count_issues_by_date(actions, users), "audit")


def _count_duplicates(actions: DataFrame) -> DataFrame:
    """Return duplicate row counts (`repeats`) with their date. Only rows with a non-unique hash need a full comparison."""
    hashed = actions.select(
        *schemas.ACTIONS.names, xxhash64(*schemas.ACTIONS.names).alias("digest")
    )
    duplicate_hashes = hashed.groupBy("digest").count().filter("count > 1")
    return count_copies(
        apply_bloom_filter(hashed, duplicate_hashes, "digest")
    ).selectExpr("date", "copies - 1 AS repeats")


def _count_issues_by_date(actions: DataFrame, users: DataFrame) -> DataFrame:
    num_action_types = sum(
        flag.cast("int") for flag in (is_search(), is_click(), is_order(), is_payment())
    )
    issue_conditions = {
        "no_session": col("session_id").isNull(),
        "no_user": col("user_id").isNull(),
        "bad_time": col("at").isNull(),
        "other_day": clock.format_day(clock.day_of("at")) != col("date"),
        "no_kind": num_action_types == 0,
        "several_kinds": num_action_types > 1,
    }
    count_exprs = (
        count_if(condition).alias(name) for name, condition in issue_conditions.items()
    )
    row_issue_counts = (
        sessions.with_event_time(actions)
        .groupBy("date")
        .agg(count("*").alias("actions"), *count_exprs)
    )

    counts_by_user = (
        actions.filter("user_id IS NOT NULL")
        .groupBy("date", "user_id")
        .agg(count("*").alias("unknown_user"))
    )
    # Avoid an anti join: Spark would push it below the aggregation and sort all of a user's actions in one task.
    known_users = users.select("user_id", lit(True).alias("is_known")).distinct()
    unknown_user_counts = join_skewed(
        counts_by_user, known_users, "user_id", "left"
    ).filter("is_known IS NULL")

    counts_by_session = (
        actions.filter("session_id IS NOT NULL")
        .groupBy("date", "session_id")
        .agg(
            count("*").alias("shared_session"),
            F.min("user_id").alias("lowest"),
            F.max("user_id").alias("highest"),
        )
    )
    session_window = Window.partitionBy("session_id")
    is_shared = F.min("lowest").over(session_window) < F.max("highest").over(
        session_window
    )
    shared_session_counts = counts_by_session.withColumn("is_shared", is_shared).filter(
        "is_shared"
    )

    return (
        row_issue_counts.unionByName(
            _count_duplicates(actions), allowMissingColumns=True
        )
        .unionByName(unknown_user_counts, allowMissingColumns=True)
        .unionByName(shared_session_counts, allowMissingColumns=True)
        .groupBy("date")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in AUDIT_COLUMNS))
    )


def compute_arrival_delays(actions: DataFrame) -> DataFrame:
    """Count actions by arrival delay in days, with the cumulative share that has arrived by each delay.

    Use this to size a nightly run's lookback window for late data. Negative delays come from clocks that run ahead.
    """
    arrival_day = unix_date(clock.parse_date("date"))
    delays = (
        sessions.timed_actions(actions)
        .groupBy("date", clock.day_of("at").alias("day"))
        .count()
        .groupBy((arrival_day - col("day")).alias("days_late"))
        .agg(F.sum("count").alias("actions"))
        .dropna()
    )
    delay_window = SlicedWindow([], ["days_late"], floor(col("days_late") / 365))
    cumulative_counts = delay_window.with_running_sum(
        delays, "actions", "so_far", total="total"
    )
    return cumulative_counts.selectExpr(
        "days_late", "actions", "so_far / total AS arrived_share"
    )


def detect_bursts(
    actions: DataFrame, seconds: int = 60, least_actions: int = 30
) -> DataFrame:
    """Find sessions with `least_actions` or more actions in a sliding window of `seconds`, which indicates a bot.

    `peak_actions` is the highest count in any window, and `peak_at` is the start of the first window with that count.
    """
    counts_per_second = (
        sessions.session_actions(actions)
        .groupBy("session_id", "at")
        .agg(count("*").alias("actions"))
    )
    # Partition each session by hour, replicating rows into any earlier hours whose sliding windows can include them.
    hour_buckets = sequence(
        clock.period(col("at") - (seconds - 1), clock.HOUR),
        clock.period("at", clock.HOUR),
    )
    sliding_window = (
        Window.partitionBy("session_id", "hour")
        .orderBy("at")
        .rangeBetween(0, seconds - 1)
    )
    return (
        counts_per_second.withColumn("hour", explode(hour_buckets))
        .withColumn("burst", F.sum("actions").over(sliding_window))
        .filter(
            (col("hour") == clock.period("at", clock.HOUR))
            & (col("burst") >= least_actions)
        )
        .groupBy("session_id")
        .agg(
            F.max("burst").alias("peak_actions"),
            max_by("at", struct("burst", -col("at"))).alias("peak_at"),
        )
    )


def detect_crawlers(
    actions: DataFrame, seconds: int = 60, least_actions: int = 30
) -> DataFrame:
    """Return the sessions flagged by `detect_bursts`, with their user and activity totals."""
    product_stats = sessions.rollup(
        sessions.session_actions(actions),
        count_if(is_order()).alias("orders"),
        by=["click_product_id"],
    )
    totals = sessions.combine(
        join_skewed(
            product_stats, detect_bursts(actions, seconds, least_actions), "session_id"
        ),
        count("click_product_id").alias("products"),
        F.sum("orders").alias("orders"),
        by=["peak_actions", "peak_at"],
    )
    peak_time = clock.format_time("peak_at").alias("peak_time")
    return totals.select(
        "session_id",
        "user_id",
        "peak_actions",
        peak_time,
        "step_length",
        "products",
        "orders",
    )


def build_report_without_crawlers(
    actions: DataFrame, users: DataFrame, task: Task
) -> DataFrame:
    """Build a task's report row, excluding sessions flagged by `detect_bursts` within its date range."""
    return report.for_task(
        actions,
        users,
        task,
        leave_out=detect_bursts(filters.filter_by_date_range(actions, task)),
    )
