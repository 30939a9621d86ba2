"""Week-ahead traffic forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    sequence,
    when,
)

from footfall.functions import clock
from footfall.operators.joins import join_skewed
from footfall.plans import sessions
from footfall.sources.scratch import Scratch


def sessions_by_city_and_hour(
    actions: DataFrame,
    users: DataFrame,
    history_start: str | date,
    week_start: str | date,
) -> DataFrame:
    """Forecast a week of new sessions per city and hour from the preceding days, with actuals in `sessions`.

    Most cities have too little traffic to estimate their own seasonality, so the forecast multiplies three factors:
    the city's share of all traffic, the site-wide median total for that day of the week (robust to promotions and
    outages), and the hour's share of daily traffic.
    """
    first_day = clock.parse_epoch_day(history_start)
    forecast_day = clock.parse_epoch_day(week_start)
    with_city = join_skewed(
        sessions.build_sessions(actions),
        sessions.distinct_profiles(users, "city").dropna(),
        "user_id",
    )
    counts = (
        with_city.groupBy("city", clock.hour_start("start_at").alias("hour"))
        .agg(F.sum("listings").alias("sessions"))
        .withColumn("day", clock.day_of("hour"))
    )
    is_history = col("day").between(first_day, forecast_day - 1)
    counts, metrics = Scratch(actions.sparkSession, "hourly-counts").keep_measured(
        counts, total=F.sum(when(is_history, col("sessions")))
    )
    history = counts.filter(is_history)
    share = F.sum("sessions") / (metrics["total"] or 1)

    weekday = pmod("day", lit(7)).alias("weekday")
    time_of_day = pmod("hour", lit(clock.DAY)).alias("time_of_day")
    weekday_medians = (
        actions.sparkSession.range(first_day, forecast_day)
        .toDF("day")
        .join(
            history.groupBy("day").agg(F.sum("sessions").alias("total")), "day", "left"
        )
        .groupBy(weekday)
        .agg(median(coalesce("total", lit(0))).alias("day_level"))
    )
    start = forecast_day * clock.DAY
    hours = sequence(
        lit(start).cast("long"), lit(start + clock.WEEK - 1), lit(clock.HOUR)
    )
    return (
        history.groupBy("city")
        .agg(share.alias("city_share"))
        .withColumn("hour", explode(hours))
        .withColumn("day", clock.day_of("hour"))
        .select("*", weekday, time_of_day)
        .join(weekday_medians, "weekday", "left")
        .join(
            history.groupBy(time_of_day).agg(share.alias("hour_share")),
            "time_of_day",
            "left",
        )
        .join(counts.drop("day"), ["city", "hour"], "left")
        .select(
            "city",
            clock.format_time("hour").alias("hour_start"),
            "sessions",
            (col("city_share") * col("day_level") * col("hour_share")).alias(
                "forecast"
            ),
        )
        .fillna(0)
    )
