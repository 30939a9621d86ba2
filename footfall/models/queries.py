"""Query entry points that run the models on a directory of tables. Each trains and applies its model in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.models import anomalies, forecast, keywords, products, sessions, users
from footfall.sources.tables import Tables

CUT_OFF = "2024-02-12"


def order_propensity(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Predict the probability that a session leads to an order, based on its first 30 seconds."""
    tables = Tables(spark, data_dir)
    return sessions.predict_order_propensity(tables.actions(), tables.users(), cut_off)


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into six behavioural segments."""
    return sessions.segments(Tables(spark, data_dir).actions())


def next_page_prediction(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Predict the next page at each step of a session, for preloading."""
    return sessions.predict_next_pages(Tables(spark, data_dir).actions(), cut_off)


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each session's pace, path and purchases."""
    return anomalies.scores(Tables(spark, data_dir).actions())


def churn_prediction(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Predict the probability that each recently active user is inactive for the next two weeks."""
    return users.predict_churn(Tables(spark, data_dir).actions(), cut_off)


def estimate_user_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user ages from browsing behaviour, for imputing missing or invalid values."""
    tables = Tables(spark, data_dir)
    return users.estimate_ages(tables.actions(), tables.users())


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Recommend ten products that each user has not clicked yet."""
    return products.recommend(Tables(spark, data_dir).actions(), cut_off)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product embeddings from session click sequences."""
    return products.embeddings(Tables(spark, data_dir).actions())


def keyword_category_model(
    spark: SparkSession, data_dir: str, cut_off: str = CUT_OFF
) -> DataFrame:
    """Predict the category of each search query, including queries not seen in training."""
    return keywords.predict_categories(Tables(spark, data_dir).actions(), cut_off)


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: str = "2024-01-01",
    week_start: str = "2024-02-19",
) -> DataFrame:
    """Forecast a week of new sessions per city and hour from the preceding weeks."""
    tables = Tables(spark, data_dir)
    return forecast.sessions_by_city_and_hour(
        tables.actions(), tables.users(), history_start, week_start
    )
