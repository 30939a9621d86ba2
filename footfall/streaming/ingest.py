"""Streaming ingestion of the feed into the action table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from footfall.functions import clock
from footfall.jobs.action_table import FeedArchive
from footfall.sources import feed
from footfall.sources.stored import DatePartitionedTable, UpsertTable, sum_by
from footfall.streaming.job import StreamJob
from footfall.streaming.live import CLOCK_SKEW_TOLERANCE


class FeedIngest(StreamJob):
    """Ingests each feed message exactly once, and counts messages and redeliveries by receipt hour and outcome.

    Messages are deduplicated against the archive rather than streaming state, so redeliveries may be arbitrarily late.
    A date partition is compacted once the feed has advanced past it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.archive = FeedArchive(spark, path)
        schema = (
            "hour_start string, outcome string, messages bigint, redeliveries bigint"
        )
        self._counts = UpsertTable(
            spark, f"{path}/counts", schema, sum_by("hour_start", "outcome")
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return feed.decode_distinct(batch)

    def store(self, changes: DataFrame, label: str) -> None:
        flagged_messages = self.archive.mark_new(changes)
        outcome = (
            when(~feed.is_accepted(), col("status"))
            .when(feed.arrival_delay() > CLOCK_SKEW_TOLERANCE, "late")
            .when(feed.arrival_delay() < -CLOCK_SKEW_TOLERANCE, "ahead")
            .otherwise("on_time")
        )
        hour = clock.format_time(clock.hour_start(clock.to_seconds("received_at")))
        counts = flagged_messages.groupBy(
            hour.alias("hour_start"), outcome.alias("outcome")
        ).agg(
            count_if("is_new").alias("messages"),
            (F.sum("deliveries") - count_if("is_new")).alias("redeliveries"),
        )
        # Commit the counts first: once the messages are archived, a replayed batch would count them as redeliveries.
        self._counts.merge(counts, label)
        self.archive.store(flagged_messages, label)
        self.archive.compact(
            before=min(DatePartitionedTable.partitions_of(changes), default="")
        )

    def read(self) -> DataFrame:
        return self._counts.read()
