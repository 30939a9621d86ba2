"""Predefined queries that run the approximate analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.estimates import distributions, lookalikes, reach
from footfall.sources.scratch import scratch_path
from footfall.sources.tables import Tables


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and sessions that click each category."""
    return reach.estimate_category_reach(Tables(spark, data_dir).actions())


def approx_task_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions in each task's date range from stored daily sketches."""
    tables = Tables(spark, data_dir)
    summaries = reach.DailySummaries(spark, scratch_path(spark, "daily-summaries"))
    summaries.update(tables.actions())
    return summaries.for_tasks(tables.tasks())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of categories."""
    return reach.estimate_audience_overlap(Tables(spark, data_dir).actions())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session duration and action count per city."""
    tables = Tables(spark, data_dir)
    return distributions.estimate_quantiles_by_city(tables.actions(), tables.users())


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keywords account for at least 0.1% of all searches."""
    return distributions.estimate_frequent_keywords(Tables(spark, data_dir).actions())


def approx_session_report(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the duration and action count bucket shares from a 10% sample of sessions."""
    return distributions.build_sampled_report(
        Tables(spark, data_dir).actions(), seed=seed
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar users for each user, based on category clicks."""
    return lookalikes.find_similar_users(Tables(spark, data_dir).actions())


def approx_replayed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session pairs with near-duplicate sets of clicked products, a sign of scripted click fraud."""
    return lookalikes.find_replayed_sessions(Tables(spark, data_dir).actions())
