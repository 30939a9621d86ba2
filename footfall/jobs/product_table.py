"""A product table derived from the click log, for use when the shop's own catalogue is unavailable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from footfall.functions import clock
from footfall.functions.actions import parse_id_list
from footfall.plans import sessions
from footfall.sources.stored import StoredTable

_COUNTS = ("clicks", "orders", "payments")


def product_table(spark: SparkSession, path: str) -> StoredTable:
    schema = (
        "product_id bigint, category_id bigint, category_share double, clicks bigint, orders bigint, payments bigint, "
        "buyers bigint, first_time string, last_time string"
    )
    return StoredTable(spark, path, schema)


def derive_products(actions: DataFrame) -> DataFrame:
    """Aggregate clicks, orders, payments, distinct buyers and the first and last event time per product.

    Each product gets the most frequent category among its clicks, with ties broken by lowest id. `category_share` is
    that category's share of the categorized clicks. The log is scanned once, with partial aggregation before shuffles.
    """
    product_ids_by_action_type = array(
        array_compact(array("click_product_id")),
        parse_id_list("order_product_ids"),
        parse_id_list("pay_product_ids"),
    )
    is_click, is_payment = (
        col("way") == _COUNTS.index(name) for name in ("clicks", "payments")
    )
    aggregates = [F.sum(name).alias(name) for name in _COUNTS]
    aggregates += [F.min("first").alias("first"), F.max("last").alias("last")]
    categorized_clicks = when(isnotnull("category_id"), col("clicks"))
    return (
        sessions.timed_actions(actions)
        .select(
            "user_id",
            "at",
            "click_category_id",
            posexplode(product_ids_by_action_type).alias("way", "products"),
        )
        .withColumn("product_id", explode("products"))
        .groupBy(
            "product_id",
            when(is_click, col("click_category_id")).alias("category_id"),
            when(is_payment, col("user_id")).alias("buyer"),
        )
        .agg(
            *(
                count_if(col("way") == type_index).alias(name)
                for type_index, name in enumerate(_COUNTS)
            ),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .groupBy("product_id", "category_id")
        .agg(*aggregates, count("buyer").alias("buyers"))
        .groupBy("product_id")
        .agg(
            min_by(
                "category_id", struct(-zeroifnull(categorized_clicks), "category_id")
            ).alias("category_id"),
            (F.max(categorized_clicks) / F.sum(categorized_clicks)).alias(
                "category_share"
            ),
            *aggregates,
            F.sum("buyers").alias("buyers"),
        )
        .withColumns(
            {
                "first_time": clock.format_time("first"),
                "last_time": clock.format_time("last"),
            }
        )
        .drop("first", "last")
    )
