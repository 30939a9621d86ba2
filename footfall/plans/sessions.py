"""Aggregation of actions into sessions.

A session consists of the actions with a valid timestamp that share a session id. Its user is their minimum user id, so
the result does not depend on row order. All aggregates here support map-side partial aggregation: a session of any
size reaches its reducer as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    collect_set,
    count,
    format_string,
    sort_array,
)
from pyspark.sql.types import TimestampNTZType

from footfall.functions import clock
from footfall.functions.actions import keyword
from footfall.functions.once import once
from footfall.operators.joins import join_skewed

OnBadTime = Literal["drop", "fail"]

USER_ATTRIBUTES = ("age", "professional", "city", "sex")


def with_event_time(actions: DataFrame) -> DataFrame:
    """Add `at`, the event time in seconds, which is null if `action_time` cannot be parsed."""
    is_timestamp = actions.schema["action_time"].dataType == TimestampNTZType()
    event_time = col("action_time") if is_timestamp else clock.parse_time("action_time")
    return actions.withColumn("at", once(clock.to_seconds(event_time)))


def timed_actions(actions: DataFrame, on_bad_time: OnBadTime = "drop") -> DataFrame:
    """Add the event time as `at`. Rows with an invalid timestamp are dropped or fail the job, per `on_bad_time`."""
    if on_bad_time not in ("drop", "fail"):
        raise ValueError(f"on_bad_time must be 'drop' or 'fail', not {on_bad_time!r}")
    has_valid_time = col("at").isNotNull()
    if on_bad_time == "fail":
        message = format_string(
            "unreadable action_time '%s' in session %s", "action_time", "session_id"
        )
        has_valid_time = assert_true(has_valid_time, message).isNull()
    return with_event_time(actions).filter(has_valid_time)


def session_actions(actions: DataFrame, on_bad_time: OnBadTime = "drop") -> DataFrame:
    """Return the timestamped actions that have a session id."""
    return timed_actions(actions.filter(col("session_id").isNotNull()), on_bad_time)


def user_actions(actions: DataFrame) -> DataFrame:
    """Return the timestamped actions of signed-in users."""
    return timed_actions(actions.filter(col("user_id").isNotNull()))


def rollup(events: DataFrame, *aggregates: Column, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `session_actions` by session and any additional grouping columns in `by`.

    Computes `user_id`, `start_at`, `end_at`, `step_length`, `visit_length` and any additional `aggregates`.
    """
    return _with_visit_length(
        events.groupBy("session_id", *by).agg(
            F.min("user_id").alias("user_id"),
            F.min("at").alias("start_at"),
            F.max("at").alias("end_at"),
            count("*").alias("step_length"),
            *aggregates,
        )
    )


def combine(
    partial_sessions: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial session rollups. The result is the same as rolling up all of their actions at once."""
    return _with_visit_length(
        partial_sessions.groupBy("session_id", *by).agg(
            F.min("user_id").alias("user_id"),
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.sum("step_length").alias("step_length"),
            *aggregates,
        )
    )


def _with_visit_length(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("visit_length", col("end_at") - col("start_at"))


def build_sessions(actions: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate a raw action log into sessions. See `rollup` for the output columns."""
    return rollup(session_actions(actions), *aggregates)


def interest_measures() -> list[Column]:
    """Build aggregates for a session's distinct keywords and clicked categories as sorted, comma-separated strings."""
    categories = sort_array(collect_set("click_category_id")).cast("array<string>")
    return [
        array_join(sort_array(collect_set(keyword())), ",").alias("search_keywords"),
        array_join(categories, ",").alias("click_category_ids"),
    ]


def start_time() -> Column:
    return clock.format_time("start_at").alias("start_time")


def end_time() -> Column:
    return clock.format_time("end_at").alias("end_time")


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session with its user, keywords, categories, times and lengths."""
    return build_sessions(actions, *interest_measures()).select(
        "session_id",
        "user_id",
        "search_keywords",
        "click_category_ids",
        start_time(),
        end_time(),
        "visit_length",
        "step_length",
    )


def distinct_profiles(users: DataFrame, *attributes: Column | str) -> DataFrame:
    """Deduplicate profiles by `user_id` and `attributes`, keeping the original row count in `listings`.

    Weighting counts by `listings` instead of joining the raw rows avoids join fan-out from heavily duplicated profiles.
    """
    return (
        users.filter("user_id IS NOT NULL")
        .groupBy("user_id", *attributes)
        .agg(count("*").alias("listings"))
    )


def with_profiles(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join sessions to user profiles. Unknown users are dropped, and duplicate profiles duplicate sessions."""
    return join_skewed(sessions, users.select("user_id", *USER_ATTRIBUTES), "user_id")


def profile_columns() -> list[Column | str]:
    """Return the output columns for sessions joined to user profiles."""
    return [
        "session_id",
        "user_id",
        start_time(),
        "visit_length",
        "step_length",
        *USER_ATTRIBUTES,
    ]
