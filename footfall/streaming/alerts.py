"""Streaming alerts for unpaid orders and click floods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    create_map,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from footfall.functions import clock
from footfall.functions.actions import parse_id_list, is_click
from footfall.operators.joins import asof_join, join_skewed
from footfall.plans import sessions
from footfall.sources.stored import (
    DatePartitionedUpsertTable,
    UpsertTable,
    StoredTable,
    keep_latest_by,
)
from footfall.streaming.job import NO_EMPTY_BATCHES, StreamJob
from footfall.streaming.live import CLOCK_SKEW_TOLERANCE, live_actions


class UnpaidOrders(StreamJob):
    """Tracks ordered products that the user does not pay for within `timeout_seconds`.

    A stream-stream join would pair every order of a product with every payment for it on the guest account. Instead,
    pending orders and payments that could still match a later order are persisted between batches and matched with an
    as-of join. An order is written as overdue once no matching payment can still arrive.
    """

    settings = NO_EMPTY_BATCHES

    _ENTRY = "message_id bigint, product_id bigint, user_id bigint, at bigint"

    def __init__(
        self, spark: SparkSession, path: str, timeout_seconds: int = 30 * clock.MINUTE
    ):
        super().__init__(spark, path)
        self._wait = timeout_seconds
        self.overdue = StoredTable(spark, f"{path}/overdue", self._ENTRY)
        self._carried = StoredTable(
            spark, f"{path}/carried", f"{self._ENTRY}, is_order boolean"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return live_actions(stream)

    def condense(self, batch: DataFrame) -> DataFrame:
        """Return one row per ordered or paid product, plus a null-`event` row with other actions' max receipt time."""
        product_lists = create_map(
            lit(True),
            parse_id_list("order_product_ids"),
            lit(False),
            parse_id_list("pay_product_ids"),
        )
        event = struct("message_id", "product_id", "user_id", "at", "is_order")
        return (
            batch.select("*", explode(product_lists).alias("is_order", "products"))
            .withColumn("product_id", explode_outer("products"))
            .groupBy(
                when(
                    expr("product_id IS NOT NULL AND user_id IS NOT NULL"), event
                ).alias("event")
            )
            .agg(clock.to_seconds(F.max("received_at")).alias("received"))
        )

    def store(self, changes: DataFrame, label: str) -> None:
        (max_received_at,) = changes.agg(F.max("received")).first()
        if max_received_at is None:
            return
        watermark = max_received_at - CLOCK_SKEW_TOLERANCE

        events = self._carried.read().unionByName(
            changes.filter("event IS NOT NULL").select("event.*")
        )
        orders = events.filter("is_order")
        payments = events.filter("NOT is_order")
        join_keys = ["user_id", "product_id", "at"]
        paid_orders = asof_join(
            orders.select(join_keys).distinct(),
            payments.select(join_keys).distinct(),
            join_keys[:2],
            forward=True,
            tolerance=self._wait,
        ).filter("match IS NOT NULL")
        unpaid_orders = join_skewed(orders, paid_orders, join_keys, "left_anti")

        is_overdue = col("at") + self._wait < watermark
        self.overdue.append(unpaid_orders.filter(is_overdue), label)
        self._carried.replace(
            unpaid_orders.filter(~is_overdue).unionByName(
                payments.filter(col("at") >= watermark)
            ),
            label,
        )
        self._carried.discard_superseded()

    def still_waiting(self) -> DataFrame:
        """Return the unpaid products that are not yet overdue."""
        return self._carried.read().filter("is_order").drop("is_order")

    def read(self) -> DataFrame:
        """Return overdue and pending unpaid products. The two tables are consistent while the stream is stopped."""
        unpaid_orders = self.overdue.read().unionByName(self.still_waiting())
        return unpaid_orders.select(
            "message_id",
            "product_id",
            "user_id",
            clock.format_time("at").alias("order_time"),
        )


class ClickFloodAlerts(StreamJob):
    """Emits one alert per user and day with at least `threshold` clicks, with the time the threshold was reached.

    A late click can move that time earlier, so each user and day retains per-second click counts, capped at the
    earliest `threshold` entries.
    """

    _KEY = ["user_id", "date"]

    def __init__(self, spark: SparkSession, path: str, threshold: int = 100):
        super().__init__(spark, path)
        self._limit = threshold
        counts_schema = "user_id bigint, date string, clicks bigint, earliest array<struct<at: bigint, clicks: bigint>>"
        self._tallies = DatePartitionedUpsertTable(
            spark, f"{path}/tallies", counts_schema, self._fold
        )
        alerts_schema = "user_id bigint, date string, alert_time string, clicks bigint"
        self._alerts = UpsertTable(
            spark, f"{path}/alerts", alerts_schema, keep_latest_by(*self._KEY)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return sessions.user_actions(stream.filter(is_click())).select("user_id", "at")

    def condense(self, batch: DataFrame) -> DataFrame:
        clicks_per_second = batch.groupBy("user_id", "at").agg(
            count("*").alias("clicks")
        )
        return self._fold(
            clicks_per_second.withColumns(
                {
                    "date": clock.format_day(clock.day_of("at")),
                    "earliest": array(struct("at", "clicks")),
                }
            )
        )

    def store(self, changes: DataFrame, label: str) -> None:
        self._tallies.merge(changes, label)
        daily_counts = self._tallies.read(
            self._tallies.partitions_of(changes), changes.select(self._KEY)
        )
        click_times = expr(
            f"flatten(transform(earliest, s -> array_repeat(s.at, int(least(s.clicks, {self._limit})))))"
        )
        floods = daily_counts.filter(col("clicks") >= self._limit)
        self._alerts.merge(
            floods.withColumn(
                "alert_time", clock.format_time(get(click_times, self._limit - 1))
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self._alerts.read().withColumnRenamed("date", "day")

    def _fold(self, counts: DataFrame) -> DataFrame:
        earliest = F.slice(
            sort_array(flatten(collect_list("earliest"))), 1, self._limit
        )
        return counts.groupBy(self._KEY).agg(
            F.sum("clicks").alias("clicks"), earliest.alias("earliest")
        )
