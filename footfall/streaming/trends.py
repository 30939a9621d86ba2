"""Streaming aggregations for dashboards, by category, keyword and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, unix_seconds, window

from footfall.analytics.search import get_normalized_searches
from footfall.functions import clock
from footfall.functions.actions import KIND_COUNTS, kind_counts
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_per_group
from footfall.plans import sessions
from footfall.sources.stored import UpsertTable, keep_latest_by, sum_by
from footfall.streaming.job import NO_EMPTY_BATCHES, StreamJob
from footfall.streaming.live import live_actions


class CategoryTrend(StreamJob):
    """Counts live clicks per category in one-hour windows that slide every ten minutes."""

    output_mode = "update"
    settings = NO_EMPTY_BATCHES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "window_start string, category_id bigint, clicks bigint"
        self._counts = UpsertTable(
            spark,
            f"{path}/counts",
            schema,
            keep_latest_by("window_start", "category_id"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            live_actions(stream)
            .filter("click_category_id IS NOT NULL")
            .groupBy(
                window("event_time", "1 hour", "10 minutes"),
                col("click_category_id").alias("category_id"),
            )
            .agg(F.count("*").alias("clicks"))
            .select(
                clock.format_time(unix_seconds("window.start")).alias("window_start"),
                "category_id",
                "clicks",
            )
        )

    def store(self, changes: DataFrame, label: str) -> None:
        self._counts.merge(changes, label)

    def read(self) -> DataFrame:
        return self._counts.read()


class TopKeywords(StreamJob):
    """Maintains the top search keywords per hour from live actions.

    Counts only increase, so an hour can be re-ranked from its previous top keywords and those whose count changed.
    """

    output_mode = "update"
    settings = NO_EMPTY_BATCHES

    def __init__(self, spark: SparkSession, path: str, count: int = 5):
        super().__init__(spark, path)
        self._count = count
        schema = "hour_start string, rank int, keyword string, searches bigint"
        self._lists = UpsertTable(
            spark, f"{path}/lists", schema, keep_latest_by("hour_start", "rank")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            get_normalized_searches(live_actions(stream))
            .groupBy(window("event_time", "1 hour"), "keyword")
            .agg(F.count("*").alias("searches"))
            .select(
                clock.format_time(unix_seconds("window.start")).alias("hour_start"),
                "keyword",
                "searches",
            )
        )

    def store(self, changes: DataFrame, label: str) -> None:
        previous_top = self._lists.read_where(
            lambda stored: stored.join(
                changes.select("hour_start").distinct(), "hour_start"
            )
        )
        candidates = (
            changes.unionByName(previous_top.drop("rank"))
            .groupBy("hour_start", "keyword")
            .agg(F.max("searches").alias("searches"))
        )
        self._lists.merge(
            top_per_group(
                candidates, ["hour_start"], [desc("searches"), "keyword"], self._count
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self._lists.read()


class CityTraffic(StreamJob):
    """Maintains daily action totals per city, including arbitrarily late actions. Unknown users have a null city.

    Each batch is pre-aggregated by user and day before the profile join, reducing a high-volume user to a few rows.
    """

    _TOTALS = ("actions", *KIND_COUNTS)

    def __init__(self, spark: SparkSession, path: str, users: DataFrame):
        super().__init__(spark, path)
        self._homes = sessions.distinct_profiles(users, "city")
        schema = ", ".join(
            ["day string", "city string", *(f"{name} bigint" for name in self._TOTALS)]
        )
        self._totals = UpsertTable(
            spark, f"{path}/totals", schema, sum_by("day", "city")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return sessions.timed_actions(stream).drop(
            "date", "session_id", "page_id", "action_time"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("user_id", clock.day_of("at").alias("day")).agg(
            F.count("*").alias("actions"), *kind_counts()
        )

    def store(self, changes: DataFrame, label: str) -> None:
        with_city = join_skewed(changes, self._homes, "user_id", "left")
        weighted_counts = (
            expr(f"{name} * coalesce(listings, 1) AS {name}") for name in self._TOTALS
        )
        deltas = with_city.select(
            clock.format_day("day").alias("day"), "city", *weighted_counts
        )
        self._totals.merge(sum_by("day", "city")(deltas), label)

    def read(self) -> DataFrame:
        return self._totals.read()
