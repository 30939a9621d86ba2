"""Predefined queries that scan the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.tables import Tables


def scan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the click log and validate its schema."""
    return Tables(spark, data_dir).actions()


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user table and validate its schema."""
    return Tables(spark, data_dir).users()
