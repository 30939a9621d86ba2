"""Predefined queries that run the exact analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import (
    audience,
    catalogue,
    pages,
    profiles,
    purchases,
    quality,
    search,
    segments,
    traffic,
)
from footfall.plans.queries import for_stored_task
from footfall.plans.tasks import load_tasks
from footfall.sources.tables import Tables


def action_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that distort session reports, by date."""
    tables = Tables(spark, data_dir)
    return quality.audit(tables.actions(), tables.users())


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with 30 or more actions within one minute."""
    return quality.detect_crawlers(Tables(spark, data_dir).actions())


def session_report_without_crawlers(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Build a task's session report, excluding crawler sessions."""
    return for_stored_task(
        Tables(spark, data_dir), task_id, quality.build_report_without_crawlers
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action arrival delays in days, for sizing the lookback window of a nightly run."""
    return quality.compute_arrival_delays(Tables(spark, data_dir).actions())


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of session duration and action count, per day and overall."""
    return traffic.compute_length_percentiles(Tables(spark, data_dir).actions())


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions with a 30-minute inactivity gap, for validating the site's session IDs."""
    return traffic.sessionize_by_inactivity(Tables(spark, data_dir).actions())


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return traffic.compute_peak_concurrency(Tables(spark, data_dir).actions())


def weekly_bucket_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week drift in the session duration and action count distributions."""
    return traffic.compute_weekly_drift(Tables(spark, data_dir).actions())


def hourly_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-01-08",
    last_day: str = "2024-02-25",
) -> DataFrame:
    """Count session starts for every hour in a date range and flag unusually high or low counts."""
    return traffic.detect_hourly_anomalies(
        Tables(spark, data_dir).actions(), first_day, last_day
    )


def session_stats_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session metrics for every combination of age band, profession, city and sex."""
    tables = Tables(spark, data_dir)
    return audience.build_session_stats_cube(tables.actions(), tables.users())


def sessions_with_profile_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions to user profiles as of session start, so later updates do not alter historical reports."""
    tables = Tables(spark, data_dir)
    return audience.join_profiles_at_session_start(
        tables.actions(), tables.users(), tables.user_updates()
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity across the full log, with one row per user."""
    return audience.build_activity_profiles(Tables(spark, data_dir).actions())


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new users."""
    return audience.retention(Tables(spark, data_dir).actions())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts, plus new and returning users."""
    return audience.count_rolling_active_users(Tables(spark, data_dir).actions())


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying user from 1 to 5 on purchase recency, frequency and breadth."""
    return audience.compute_user_value_scores(Tables(spark, data_dir).actions())


def top_categories(spark: SparkSession, data_dir: str, task_id: int = 1) -> DataFrame:
    """Return the 10 most popular categories among a task's sessions."""
    return for_stored_task(
        Tables(spark, data_dir), task_id, catalogue.get_top_categories
    )


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session conversion from browsing to order and payment for each category."""
    return catalogue.conversion(Tables(spark, data_dir).actions())


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by click count for each category."""
    return catalogue.get_top_sessions_per_category(Tables(spark, data_dir).actions())


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by click count for each city."""
    tables = Tables(spark, data_dir)
    return catalogue.get_top_products_by_city(tables.actions(), tables.users())


def category_preference_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that each sex and age group prefers relative to all users."""
    tables = Tables(spark, data_dir)
    return catalogue.compute_preference_by_segment(tables.actions(), tables.users())


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for pairs of categories browsed in the same session."""
    return catalogue.compute_category_affinity(Tables(spark, data_dir).actions())


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each funnel stage: search, click, order and payment."""
    return purchases.compute_funnel(Tables(spark, data_dir).actions())


def order_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered product with its matching payment, if one occurs within a day."""
    return purchases.match_payments(Tables(spark, data_dir).actions())


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the user's last search in the preceding week."""
    return purchases.attribute_payments_to_searches(Tables(spark, data_dir).actions())


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyer counts and time to repurchase for each category."""
    return purchases.compute_repeat_purchases(Tables(spark, data_dir).actions())


def page_flow_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-step conversion for each task that defines a page flow."""
    tables = Tables(spark, data_dir)
    valid_tasks, _ = load_tasks(tables.tasks())
    return pages.compute_flow_conversion(tables.actions(), tables.users(), valid_tasks)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site-wide page-to-page transition table."""
    return pages.transitions(Tables(spark, data_dir).actions())


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and dwell time for each page."""
    return pages.compute_page_engagement(Tables(spark, data_dir).actions())


def top_paths_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent page paths leading to a session's first order."""
    return pages.get_top_paths_to_order(Tables(spark, data_dir).actions())


def keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search volume and click-through rate per keyword, counting clicks within one minute."""
    return search.compute_keyword_performance(Tables(spark, data_dir).actions())


def keyword_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest related searches: the three keywords most often searched next."""
    return search.get_top_refinements(Tables(spark, data_dir).actions())


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 10 fastest-growing keywords relative to the preceding week."""
    return search.get_trending_keywords(Tables(spark, data_dir).actions())


def keyword_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a popular keyword as the correction for each likely misspelling."""
    return search.suggest_spellings(Tables(spark, data_dir).actions())


def search_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return autocomplete suggestions: the top five keywords by distinct users for each prefix."""
    return search.suggest_completions(Tables(spark, data_dir).actions())


def discover_buying_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 task filter combinations with the most converting sessions above the site-wide baseline."""
    tables = Tables(spark, data_dir)
    return segments.find_buying_segments(tables.actions(), tables.users())


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile history (SCD Type 2), with one row per user and validity period."""
    tables = Tables(spark, data_dir)
    return profiles.history(tables.users(), tables.user_updates())
