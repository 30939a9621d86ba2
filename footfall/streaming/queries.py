"""Queries that run the streaming jobs to completion over a directory of tables.

Each starts its job in a new scratch directory, processes all available input, and returns the job's result. Input is
read in size-limited micro-batches. The feed is sorted first for jobs that need it ordered by receipt time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.queries import for_stored_task
from footfall.plans.tasks import Task
from footfall.sources.scratch import scratch_path
from footfall.sources.tables import Tables
from footfall.streaming.alerts import ClickFloodAlerts, UnpaidOrders
from footfall.streaming.ingest import FeedIngest
from footfall.streaming.job import batch_bytes
from footfall.streaming.live import replay
from footfall.streaming.sessions import LiveReport, LiveSessions, LiveVisits
from footfall.streaming.trends import CategoryTrend, CityTraffic, TopKeywords


def _read_action_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).action_stream(maxBytesPerTrigger=batch_bytes(spark))


def stream_action_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once and count on-time, late, future-dated and rejected messages per hour."""
    stream = Tables(spark, data_dir).feed_stream(maxBytesPerTrigger=batch_bytes(spark))
    return FeedIngest(spark, scratch_path(spark, "feed-ingest")).catch_up(stream)


def stream_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session table that is updated incrementally as actions arrive."""
    return LiveSessions(spark, scratch_path(spark, "live-sessions")).catch_up(
        _read_action_stream(spark, data_dir)
    )


def stream_session_report(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Maintain a task's duration and action-count histograms as sessions move between buckets."""

    def build_report(_: DataFrame, users: DataFrame, task: Task) -> DataFrame:
        return LiveReport(
            spark, scratch_path(spark, "live-report"), task, users
        ).catch_up(_read_action_stream(spark, data_dir))

    return for_stored_task(Tables(spark, data_dir), task_id, build_report)


def stream_inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's live actions into visits with a 30-minute inactivity gap."""
    return replay(
        LiveVisits(spark, scratch_path(spark, "live-visits")),
        Tables(spark, data_dir).feed(),
    )


def stream_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category in one-hour windows that slide every ten minutes."""
    return replay(
        CategoryTrend(spark, scratch_path(spark, "category-trend")),
        Tables(spark, data_dir).feed(),
    )


def stream_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five search keywords per hour."""
    return replay(
        TopKeywords(spark, scratch_path(spark, "top-keywords")),
        Tables(spark, data_dir).feed(),
    )


def stream_city_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily totals per city for each action type."""
    job = CityTraffic(
        spark, scratch_path(spark, "city-traffic"), Tables(spark, data_dir).users()
    )
    return job.catch_up(_read_action_stream(spark, data_dir))


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered products with no payment within 30 minutes."""
    return replay(
        UnpaidOrders(spark, scratch_path(spark, "unpaid-orders")),
        Tables(spark, data_dir).feed(),
    )


def stream_click_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per user and day with at least 100 clicks."""
    return ClickFloodAlerts(spark, scratch_path(spark, "click-floods")).catch_up(
        _read_action_stream(spark, data_dir)
    )
