"""Query entry points that run the graph and pattern analyses on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.graphs import accounts, journeys, products
from footfall.sources.tables import Tables


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared sessions."""
    return accounts.find_linked_accounts(Tables(spark, data_dir).actions())


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product-to-product click graph."""
    return products.rank(Tables(spark, data_dir).actions())


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that shoppers browse together."""
    return products.detect_product_communities(Tables(spark, data_dir).actions())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of two to four products that are frequently ordered together."""
    return products.mine_frequent_product_sets(Tables(spark, data_dir).actions())


def page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the most common entry page, using observed transitions."""
    return journeys.compute_page_depths(Tables(spark, data_dir).actions())


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a path from each page ends in an order."""
    return journeys.compute_page_order_probabilities(Tables(spark, data_dir).actions())


def category_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to the categories browsed before ordering."""
    return journeys.attribute_orders_to_categories(Tables(spark, data_dir).actions())


def frequent_category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two to four categories clicked within a session."""
    return journeys.mine_category_sequences(Tables(spark, data_dir).actions())
