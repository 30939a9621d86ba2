"""Time-based filters for the action log, and hourly session counts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions import clock
from footfall.plans import sessions


def count_session_starts_per_hour(actions: DataFrame) -> DataFrame:
    """Count `sessions` by `hour`, the session start time in seconds truncated to the hour."""
    by_hour = sessions.build_sessions(actions).groupBy(
        clock.hour_start("start_at").alias("hour")
    )
    return by_hour.agg(count("*").alias("sessions"))


def count_sessions_by_date_hour(actions: DataFrame) -> DataFrame:
    """Count session starts per day and hour, with each hour's share of the daily total."""
    hourly_counts = count_session_starts_per_hour(actions).select(
        clock.format_day(clock.day_of("hour")).alias("day"),
        clock.format_date_hour("hour").alias("date_hour"),
        "sessions",
    )
    return hourly_counts.withColumn(
        "day_share", col("sessions") / F.sum("sessions").over(Window.partitionBy("day"))
    )


def filter_time_range(
    actions: DataFrame, after: str | datetime, before: str | datetime
) -> DataFrame:
    """Return the actions strictly between two timestamps, with their offset in seconds from `after`.

    The `date` column is not used, because late-arriving rows can be days behind their event time.
    """
    start = clock.parse_epoch_seconds(after)
    end = clock.parse_epoch_seconds(before)
    return (
        sessions.timed_actions(actions)
        .filter((col("at") > start) & (col("at") < end))
        .withColumns(
            {
                "action_time": clock.format_time("at"),
                "offset_seconds": col("at") - start,
            }
        )
        .drop("at")
    )


def filter_relative_day(
    actions: DataFrame, days_ago: int = 0, run_date: str | date | None = None
) -> DataFrame:
    """Return the actions that arrived `days_ago` days before `run_date`, which defaults to today."""
    return actions.filter(col("date") == clock.days_before(run_date, days_ago))
