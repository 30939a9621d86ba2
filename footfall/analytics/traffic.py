"""Traffic analytics: session volume, session length and their trends over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
)

from footfall.functions import buckets, clock
from footfall.operators.joins import join_skewed
from footfall.operators.windows import SlicedWindow
from footfall.plans import sessions, timeline

VISIT_GAP = 30 * clock.MINUTE

_BASELINE_DAYS = 7
_VALUES_PER_SLICE = 100_000


def compute_length_percentiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of session duration and action count, per start day and overall (day `all`).

    Percentiles come from cumulative value counts without interpolation, so individual sessions are never sorted.
    """
    day_keys = explode(array(clock.format_day(clock.day_of("start_at")), lit("all")))
    measure_values = (
        sessions.build_sessions(actions)
        .withColumn("day", day_keys)
        .select("day", buckets.unpivot_measures())
    )
    value_counts = measure_values.groupBy("day", "measure", "value").agg(
        count("*").alias("tied")
    )
    value_window = SlicedWindow(
        ["day", "measure"], ["value"], floor(col("value") / _VALUES_PER_SLICE)
    )
    return (
        value_window.with_running_sum(value_counts, "tied", "so_far", total="sessions")
        .groupBy("day", "measure", "sessions")
        .agg(
            *(
                expr(
                    f"min(value) FILTER (WHERE so_far * 100 >= sessions * {p}) AS p{p}"
                )
                for p in percentiles
            ),
            F.max("value").alias("maximum"),
        )
    )


def sessionize_by_inactivity(actions: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Split each user's actions into visits after more than `gap` seconds of inactivity, regardless of session ID.

    A time slot of `gap` seconds cannot contain such a gap, so visits are built from slots rather than individual
    actions. Deciding whether a slot starts a visit only requires looking back to the previous slot's last action.
    """
    slotted_actions = sessions.user_actions(actions).withColumn(
        "slot", clock.period("at", gap)
    )
    slots = (
        slotted_actions.selectExpr(
            "user_id",
            "stack(2, slot, at, NULL, slot + 1, NULL, at) AS (slot, own_at, earlier_at)",
        )
        .groupBy("user_id", "slot")
        .agg(
            F.min("own_at").alias("start_at"),
            F.max("own_at").alias("end_at"),
            when(F.min("own_at") - F.max("earlier_at") <= gap, 0)
            .otherwise(1)
            .alias("opens"),
        )
        .filter("start_at IS NOT NULL")
    )
    user_window = SlicedWindow(
        ["user_id"], ["start_at"], clock.period("start_at", clock.WEEK)
    )
    numbered_slots = user_window.with_running_sum(slots, "opens", "visit_no")
    action_counts = slotted_actions.groupBy("user_id", "slot", "session_id").agg(
        count("*").alias("actions")
    )
    return (
        join_skewed(action_counts, numbered_slots, ["user_id", "slot"])
        .groupBy("user_id", "visit_no")
        .agg(
            clock.format_time(F.min("start_at")).alias("start_time"),
            clock.format_time(F.max("end_at")).alias("end_time"),
            F.sum("actions").alias("actions"),
            count_distinct("session_id").alias("session_ids"),
        )
    )


def compute_peak_concurrency(actions: DataFrame) -> DataFrame:
    """Return the peak concurrent session count and the first second it occurs, for each hour with a session start.

    Each session emits +1 at its start and -1 after its end, so the cost is independent of session duration. A zero
    delta marks the start of the hour, where sessions carried over from earlier hours may produce the peak.
    """
    deltas = (
        sessions.build_sessions(actions)
        .withColumn("hour", clock.hour_start("start_at"))
        .selectExpr("stack(3, hour, 0, start_at, 1, end_at + 1, -1) AS (at, change)")
    )
    deltas_per_second = deltas.groupBy("at").agg(
        F.sum("change").alias("net"), count_if(col("change") > 0).alias("started")
    )
    return (
        SlicedWindow([], ["at"], clock.day_of("at"))
        .with_running_sum(deltas_per_second, "net", "open")
        .groupBy(clock.format_time(clock.hour_start("at")).alias("hour_start"))
        .agg(
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
            clock.format_time(max_by("at", struct("open", -col("at")))).alias(
                "peak_time"
            ),
        )
        .filter("started > 0")
    )


def compute_weekly_drift(actions: DataFrame) -> DataFrame:
    """Compute the total variation distance between consecutive weeks' bucket distributions for each measure."""
    weekly_counts = (
        sessions.build_sessions(actions)
        .groupBy(clock.week_start_day("start_at").alias("monday"))
        .agg(*buckets.bucket_counters())
    )
    shares = weekly_counts.select(
        "monday", "session_count", buckets.unpivot_counters()
    ).withColumn("share", col("sessions") / col("session_count"))
    prior_week_window = (
        Window.partitionBy("measure", "bucket").orderBy("monday").rangeBetween(-7, -7)
    )
    share_changes = shares.withColumns(
        {
            "previous_sessions": coalesce(
                F.max("session_count").over(prior_week_window), lit(0)
            ),
            "shift": F.abs(col("share") - F.max("share").over(prior_week_window)),
        }
    )
    return share_changes.groupBy(
        clock.format_day("monday").alias("week"),
        "measure",
        col("session_count").alias("sessions"),
        "previous_sessions",
    ).agg((F.sum("shift") / 2).alias("drift"))


def detect_hourly_anomalies(
    actions: DataFrame, first_day: str | date, last_day: str | date
) -> DataFrame:
    """Compare hourly session starts in a date range with the median for the same hour over the previous seven days.

    An hour is a spike if `sessions > 2 * baseline + 5` and a drop if `baseline > 2 * sessions + 5`.
    """
    start = clock.parse_epoch_seconds(first_day)
    end = clock.parse_epoch_seconds(last_day) + clock.DAY
    hours = actions.sparkSession.range(
        start - _BASELINE_DAYS * clock.DAY, end, clock.HOUR
    ).toDF("hour")
    baseline_window = (
        Window.partitionBy(pmod("hour", lit(clock.DAY)))
        .orderBy("hour")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    anomaly_flag = expr(
        "CASE WHEN sessions > 2 * baseline + 5 THEN 'spike' WHEN baseline > 2 * sessions + 5 THEN 'drop' "
        "ELSE 'normal' END"
    )
    return (
        hours.join(timeline.count_session_starts_per_hour(actions), "hour", "left")
        .fillna(0)
        .withColumn(
            "baseline", sort_array(collect_list("sessions").over(baseline_window))
        )
        .withColumn("baseline", get("baseline", _BASELINE_DAYS // 2))
        .filter(col("hour") >= start)
        .select(
            clock.format_time("hour").alias("hour_start"),
            "sessions",
            "baseline",
            anomaly_flag.alias("flag"),
        )
    )
