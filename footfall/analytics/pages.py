"""Page navigation analytics: transitions, engagement, paths and flow conversion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from footfall.functions import clock
from footfall.operators.fanout import expand_copies
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_overall, top_per_group
from footfall.operators.sieve import apply_bloom_filter, with_may_match
from footfall.plans import sessions, task_sets, trails
from footfall.plans.tasks import Task
from footfall.sources.literals import literal_table
from footfall.sources.scratch import Scratch, materialize

VIEWS_PER_PARTITION = 250_000
# A session with at most this many page views is a small fraction of a partition and is not worth splitting.
LONG_SESSION = 10_000


def build_page_paths(actions: DataFrame) -> DataFrame:
    return trails.with_adjacent_steps(
        trails.build_steps(sessions.session_actions(actions), "page_id")
    )


def transitions(actions: DataFrame) -> DataFrame:
    """Count transitions and distinct sessions for each pair of consecutive pages. A reload is a self-transition."""
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_page"))
    return (
        trails.moves(build_page_paths(actions), "session_id")
        .filter("target IS NOT NULL")
        .groupBy(col("source").alias("from_page"), col("target").alias("to_page"))
        .agg(
            F.sum("weight").alias("transitions"),
            count_distinct("session_id").alias("sessions"),
        )
        .withColumn("probability", col("transitions") / total_outgoing)
    )


def compute_page_engagement(
    actions: DataFrame, longest_dwell: int = 30 * clock.MINUTE
) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page, ignoring dwell times over `longest_dwell`."""
    gap = col("next.at") - col("at")
    return (
        build_page_paths(actions)
        .withColumn("dwell", when(gap <= longest_dwell, gap))
        .groupBy(col("item").alias("page_id"))
        .agg(
            F.sum("copies").alias("views"),
            count_distinct("session_id").alias("sessions"),
            expr("count_if(previous IS NULL) AS entries"),
            expr("count_if(next IS NULL) AS exits"),
            expr(
                "count_if(previous IS NULL AND next IS NULL AND copies = 1) AS bounces"
            ),
            # Duplicate views in a step share a timestamp, so all but the last have zero dwell time.
            expr(
                "try_divide(coalesce(sum(dwell), 0), count(dwell) + sum(copies - 1)) AS mean_dwell_seconds"
            ),
        )
    )


def get_top_paths_to_order(
    actions: DataFrame, path_length: int = 3, count: int = 50
) -> DataFrame:
    """Return the most common paths of the last `path_length` pages before a session's first order, ignoring reloads."""
    events = sessions.session_actions(actions)
    orders = materialize(trails.first_orders(events), "first-orders")
    steps_before_order = trails.with_adjacent_steps(
        join_skewed(trails.build_steps(events, "page_id"), orders, "session_id").filter(
            "at < ordered_at"
        )
    )
    steps_without_reloads = steps_before_order.filter("NOT item <=> next.item")
    paths = (
        top_per_group(
            steps_without_reloads,
            ["session_id"],
            [desc("at"), desc("item")],
            path_length,
        )
        .groupBy("session_id")
        .agg(
            sort_array(collect_list(struct("at", "item")))["item"]
            .cast("array<string>")
            .alias("pages")
        )
    )
    path_counts = (
        orders.join(paths, "session_id", "left")
        .groupBy(concat_ws(">", "pages").alias("path"))
        .agg(F.count("*").alias("sessions"))
    )
    share = col("sessions") / orders.agg(F.count("ordered_at")).scalar()
    return top_overall(path_counts, [desc("sessions"), "path"], count).select(
        "rank", "path", "sessions", share.alias("share")
    )


def compute_flow_conversion(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Compute the conversion of each task's sessions at every position in its page flow.

    `path_count` counts consecutive page view sequences that match the flow from its start to this position, and
    `hop_count` those that match this position and the previous one. Each view of a flow page is mapped to the offset
    where its match would have to start, and grouping by that offset gives the matched positions. A session is sorted
    once for all tasks that select the same part of it, and only its views of flow pages are then replicated per task.
    """
    flow_tasks = [task for task in tasks if task.page_flow]
    positions = literal_table(
        actions.sparkSession,
        [
            (task.task_id, position, page)
            for task in flow_tasks
            for position, page in enumerate(task.page_flow, start=1)
        ],
        "task_id bigint, position int, item bigint",
    )
    steps = select_task_page_views(actions, users, flow_tasks)
    # Include `is_long` in the partition keys so that filters on it are pushed below the window.
    step_window = replace(trails.step_window(), keys=["session_id", "part", "is_long"])
    numbered_steps = step_window.with_running_sum(
        steps, "copies", "last_step", is_large=col("is_long")
    )
    # Safe to broadcast: the positions come from job arguments and do not grow with the log.
    flow_views = numbered_steps.join(broadcast(positions), "item").filter(
        "array_contains(tasks, task_id)"
    )
    # Aggregate short sessions separately to reuse the window's partitioning and avoid a shuffle.
    matches = (
        _group_matches_by_start(
            flow_views.filter("NOT is_long").withColumn("copy_no", lit(1))
        )
        .unionByName(
            _group_matches_by_start(expand_copies(flow_views.filter("is_long")))
        )
        .select("task_id", "matched", posexplode("matched").alias("index", "position"))
        .groupBy("task_id", "position")
        .agg(
            expr("count_if(position = index + 1) AS path_count"),
            expr("count_if(get(matched, index - 1) = position - 1) AS hop_count"),
        )
    )
    previous_path_count = lag("path_count").over(
        Window.partitionBy("task_id").orderBy("position")
    )
    return (
        positions.join(matches, ["task_id", "position"], "left")
        .fillna(0)
        .select(
            "task_id",
            "position",
            col("item").alias("page_id"),
            "path_count",
            when(col("position") > 1, col("hop_count")).alias("hop_count"),
            try_divide("path_count", previous_path_count).alias("conversion"),
        )
    )


def _group_matches_by_start(flow_views: DataFrame) -> DataFrame:
    """Collect the `matched` positions of a task's flow for each candidate start offset."""
    start_offset = expr("last_step - copies + copy_no - position AS beginning")
    return flow_views.groupBy("task_id", "session_id", "part", start_offset).agg(
        sort_array(collect_list("position")).alias("matched")
    )


def select_task_page_views(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return the page view steps in each date-bounded `part` of a session, with the `tasks` that select that part.

    Sessions flagged `is_long` have their duplicate views aggregated map-side and stay distributed across partitions.
    The rest are repartitioned by `session_id`, so later operations on that key need no shuffle, and keep one step per
    view.
    """
    session_parts = (
        task_sets.candidates(actions, users, tasks)
        .filter("selected")
        .groupBy("session_id", "first_date", "last_date")
        .agg(collect_set("task_id").alias("tasks"))
        .withColumn("part", monotonically_increasing_id())
    )
    session_parts = materialize(session_parts, "flow-sessions")

    # Count views by session hash, which is smaller than the id. At worst, a collision flags a short session as long.
    hash_column = {"session_hash": F.hash("session_id")}
    views = (
        task_sets.in_any_range(actions, tasks)
        .filter("page_id IS NOT NULL")
        .withColumns(hash_column)
    )
    session_sizes, metrics = Scratch(
        actions.sparkSession, "session-sizes"
    ).keep_measured(views.groupBy("session_hash").count(), views=F.sum("count"))
    long_sessions = materialize(
        session_sizes.filter(col("count") > LONG_SESSION), "long-sessions"
    )
    events = sessions.session_actions(
        with_may_match(views, long_sessions, "session_hash")
    )
    in_date_range = expr("date BETWEEN first_date AND last_date")

    long_session_parts = apply_bloom_filter(
        session_parts.withColumns(hash_column), long_sessions, "session_hash"
    )
    long_session_steps = (
        join_skewed(
            trails.build_steps(events.filter("may_match"), "page_id", by=["date"]),
            long_session_parts,
            "session_id",
        )
        .filter(in_date_range)
        .groupBy("session_id", "part", "tasks", "at", "item")
        .agg(F.sum("copies").alias("copies"), lit(True).alias("is_long"))
    )
    min_partitions = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short_session_steps = (
        events.filter("NOT may_match")
        .repartition(
            max(min_partitions, (metrics["views"] or 0) // VIEWS_PER_PARTITION),
            "session_id",
        )
        .join(session_parts, "session_id")
        .filter(in_date_range)
        .selectExpr(
            "session_id",
            "part",
            "tasks",
            "at",
            "page_id AS item",
            "1L AS copies",
            "false AS is_long",
        )
    )
    return short_session_steps.unionByName(long_session_steps)
