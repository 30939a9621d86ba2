"""Purchase analytics: conversion funnel, payment matching, search attribution and repeat purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    median,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from footfall.functions import clock
from footfall.functions.actions import (
    parse_id_list,
    is_click,
    is_order,
    is_payment,
    is_search,
)
from footfall.operators.joins import asof_join
from footfall.operators.windows import SLICES_PER_SPAN
from footfall.plans import sessions

FUNNEL_STAGES = ("searched", "clicked", "ordered", "paid")


def compute_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that reach each stage of the ordered search, click, order and payment funnel, by start day.

    Each hour of a session is reduced to `outcomes`, a transition table that maps every starting stage to the resulting
    stage. The tables are composed per span of hours and then per session, so row size does not grow with session size.
    """
    stage_flags = array(is_search(), is_click(), is_order(), is_payment())
    num_stages = len(FUNNEL_STAGES)
    # Encode the timestamp and stage in one integer so that, within a second, earlier stages sort first.
    events = (
        sessions.session_actions(actions)
        .select("session_id", "at", posexplode(stage_flags).alias("stage", "applies"))
        .filter("applies OR stage = 0")
        .withColumn(
            "event", when(col("applies"), col("at") * num_stages + col("stage"))
        )
    )
    hourly_transitions = (
        events.groupBy("session_id", clock.period("at", clock.HOUR))
        .agg(
            F.min("at").alias("start_at"),
            sort_array(collect_set("event")).alias("steps"),
        )
        .select(
            "session_id",
            "start_at",
            _build_stage_transitions(
                f"reached + int(pmod(step, {num_stages}) = reached)"
            ),
        )
    )
    session_transitions = _merge_stage_transitions(
        _merge_stage_transitions(
            hourly_transitions, clock.period("start_at", SLICES_PER_SPAN * clock.HOUR)
        )
    )
    return (
        session_transitions.groupBy(
            clock.format_day(clock.day_of("start_at")).alias("day")
        )
        .agg(
            count("*").alias("sessions"),
            *(
                count_if(col("outcomes")[0] > stage).alias(name)
                for stage, name in enumerate(FUNNEL_STAGES)
            ),
        )
        .withColumn("conversion", try_divide("paid", "searched"))
    )


def _build_stage_transitions(next_stage_sql: str) -> Column:
    """Map each starting stage to the stage after the `steps` array. `next_stage_sql` applies one `step` to `reached`."""
    final_stage_sql = f"aggregate(steps, before, (reached, step) -> {next_stage_sql})"
    return expr(
        f"transform(sequence(0, {len(FUNNEL_STAGES)}), before -> {final_stage_sql}) AS outcomes"
    )


def _merge_stage_transitions(transitions: DataFrame, *group_cols: Column) -> DataFrame:
    sorted_transitions = sort_array(collect_list(struct("start_at", "outcomes")))
    merged = transitions.groupBy("session_id", *group_cols).agg(
        F.min("start_at").alias("start_at"), sorted_transitions.alias("steps")
    )
    return merged.select(
        "session_id", "start_at", _build_stage_transitions("step.outcomes[reached]")
    )


def _explode_product_ids(actions: DataFrame, id_column: str) -> DataFrame:
    events = sessions.user_actions(actions.filter(col(id_column).isNotNull()))
    return events.select(
        "user_id", explode(parse_id_list(id_column)).alias("product_id"), "at"
    ).distinct()


def match_payments(actions: DataFrame, longest_wait: int = clock.DAY) -> DataFrame:
    """Match each ordered product to the user's first payment for it within `longest_wait` seconds, in any session."""
    orders = _explode_product_ids(actions, "order_product_ids")
    payments = _explode_product_ids(actions, "pay_product_ids")
    return asof_join(
        orders,
        payments,
        ["user_id", "product_id"],
        forward=True,
        tolerance=longest_wait,
    ).select(
        "user_id",
        "product_id",
        clock.format_time("at").alias("order_time"),
        clock.format_time("match.at").alias("pay_time"),
        (col("match.at") - col("at")).alias("wait_seconds"),
    )


def attribute_payments_to_searches(
    actions: DataFrame, longest_lag: int = clock.WEEK
) -> DataFrame:
    """Count payments per search keyword using last-touch attribution. Unattributed payments have a null keyword."""
    events = sessions.user_actions(actions)
    payments = (
        events.filter(is_payment())
        .groupBy("user_id", "at")
        .agg(count("*").alias("copies"))
    )
    searches = (
        events.filter(is_search())
        .groupBy("user_id", "at")
        .agg(F.min("search_keyword").alias("keyword"))
    )
    return (
        asof_join(payments, searches, ["user_id"], tolerance=longest_lag)
        .groupBy("match.keyword")
        .agg(
            F.sum("copies").alias("payments"),
            count_distinct("user_id").alias("buyers"),
            expr("sum((at - match.at) * copies) / sum(copies) AS mean_lag_seconds"),
        )
    )


def compute_repeat_purchases(actions: DataFrame) -> DataFrame:
    """Compute buyers, repeat buyers (who purchased on multiple days) and days between purchases per category."""
    purchases = (
        sessions.user_actions(actions.filter("pay_category_ids IS NOT NULL"))
        .select(
            "user_id",
            explode(parse_id_list("pay_category_ids")).alias("category_id"),
            clock.day_of("at").alias("day"),
        )
        .distinct()
    )
    purchase_window = Window.partitionBy("user_id", "category_id").orderBy("day")
    return (
        purchases.withColumns(
            {
                "number": row_number().over(purchase_window),
                "gap": col("day") - lag("day").over(purchase_window),
            }
        )
        .groupBy("category_id")
        .agg(
            count_if(col("number") == 1).alias("buyers"),
            count_if(col("number") == 2).alias("repeat_buyers"),
            avg("gap").alias("mean_gap_days"),
            # The exact median keeps one counter per distinct gap, so its memory use is bounded by the date range.
            median("gap").alias("median_gap_days"),
        )
    )
