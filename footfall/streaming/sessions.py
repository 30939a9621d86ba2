"""Streaming jobs that incrementally maintain sessions, session reports and visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    lit,
    struct,
)

from footfall.analytics.traffic import VISIT_GAP
from footfall.functions import buckets, clock
from footfall.functions.actions import is_order, keyword
from footfall.operators.joins import join_skewed
from footfall.plans import filters, sessions
from footfall.plans.tasks import Task
from footfall.sources.literals import literal_table
from footfall.sources.scratch import measure
from footfall.sources.stored import (
    DEFAULT_PARTITION,
    DatePartitionedUpsertTable,
    UpsertTable,
    StoredTable,
    keep_latest_by,
    sum_by,
)
from footfall.streaming.job import NO_EMPTY_BATCHES, StreamJob
from footfall.streaming.live import CLOCK_SKEW_TOLERANCE, live_actions


def _arrival_date_measures() -> list[Column]:
    """Return aggregates for a session's first arrival date, which is its partition key, and its last arrival date."""
    arrival_date = col("date").try_cast("date")
    return [
        F.min(arrival_date).cast("string").alias("date"),
        F.max(arrival_date).cast("string").alias("last_date"),
    ]


def _session_table(
    spark: SparkSession, path: str, schema: str
) -> DatePartitionedUpsertTable:
    return DatePartitionedUpsertTable(
        spark,
        path,
        f"{schema}, date string",
        keep_latest_by("session_id", age="step_length"),
    )


class LiveSessions(StreamJob):
    """Maintains one row per session, upserted whenever one of its actions arrives, however late.

    Distinct keywords and categories are counted via streaming deduplication, with one state entry per value. This keeps
    a session's aggregation state small and spreads an unbounded session across all state partitions.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "session_id string, user_id bigint, start_time string, end_time string, visit_length bigint, "
            "step_length bigint, keywords bigint, categories bigint"
        )
        self._sessions = _session_table(spark, f"{path}/sessions", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        actions = sessions.session_actions(stream)
        values_by_kind = create_map(
            lit("keyword"),
            keyword(),
            lit("category"),
            col("click_category_id").cast("string"),
        )
        distinct_values = (
            actions.select("session_id", explode(values_by_kind).alias("kind", "value"))
            .dropna()
            .dropDuplicates()
        )
        return (
            actions.select("session_id", "user_id", "at", "date")
            .unionByName(distinct_values, allowMissingColumns=True)
            .groupBy("session_id")
            .agg(
                F.min("user_id").alias("user_id"),
                clock.format_time(F.min("at")).alias("start_time"),
                clock.format_time(F.max("at")).alias("end_time"),
                (F.max("at") - F.min("at")).alias("visit_length"),
                count("at").alias("step_length"),
                count_if(col("kind") == "keyword").alias("keywords"),
                count_if(col("kind") == "category").alias("categories"),
                *_arrival_date_measures(),
            )
        )

    def store(self, changes: DataFrame, label: str) -> None:
        self._sessions.merge(changes, label)

    def read(self) -> DataFrame:
        return self._sessions.read().drop("date")


class LiveReport(StreamJob):
    """Maintains a task's session duration and action-count histograms over an action stream.

    A new action can move its session to other buckets, change its user or make it pass a filter. Each update therefore
    retracts the session's previous contribution from the counts and adds its current one.
    """

    output_mode = "update"

    _COUNTS = "measure string, bucket string, sessions bigint"

    def __init__(self, spark: SparkSession, path: str, task: Task, users: DataFrame):
        super().__init__(spark, path)
        self._task = task
        self._accepted_users = sessions.distinct_profiles(
            filters.filter_users(users, task)
        )
        self._counts = UpsertTable(
            spark, f"{path}/counts", self._COUNTS, sum_by("measure", "bucket")
        )
        schema = (
            "session_id string, visit_length bigint, step_length bigint, weight bigint"
        )
        self._counted = _session_table(spark, f"{path}/counted", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        actions = sessions.session_actions(
            filters.filter_by_date_range(stream, self._task)
        )
        return sessions.rollup(
            actions, filters.behaviour_flag(self._task), *_arrival_date_measures()
        )

    def store(self, changes: DataFrame, label: str) -> None:
        updated_sessions = join_skewed(
            changes, self._accepted_users, "user_id", "left"
        ).selectExpr(
            "session_id",
            "visit_length",
            "step_length",
            "if(behaves, coalesce(listings, 0), 0) AS weight",
            "date",
        )
        deltas = updated_sessions.unionByName(
            self._as_last_counted(changes).withColumn("weight", -col("weight"))
        )
        # Commit the counts first: the retractions need the session rows from before this batch.
        self._counts.merge(
            deltas.agg(*buckets.bucket_counters("weight")).select(
                buckets.unpivot_counters()
            ),
            label,
        )
        self._counted.merge(updated_sessions, label)

    def read(self) -> DataFrame:
        zero_counts = literal_table(
            self.spark,
            [(bucket.measure, bucket.label, 0) for bucket in buckets.BUCKETS],
            self._COUNTS,
        )
        return sum_by("measure", "bucket")(zero_counts.unionByName(self._counts.read()))

    def _as_last_counted(self, changes: DataFrame) -> DataFrame:
        """Read the previously stored rows of the changed sessions from their start-date partitions.

        A session may be missing there because a new action moved its start date earlier. Only for missing sessions are
        the later partitions in their date range scanned as well.
        """
        keys = changes.select("session_id")
        partitions = {DEFAULT_PARTITION, *self._counted.partitions_of(changes)}
        if other_partitions := self._counted.pieces().keys() - partitions:
            missing = changes.join(
                self._counted.read(partitions, keys),
                ["session_id", "date"],
                "left_anti",
            )
            stats = measure(
                missing.filter("date < last_date"),
                spans=collect_set(struct("date", "last_date")),
            )
            partitions |= {
                date
                for date in other_partitions
                if any(first < date <= last for first, last in stats["spans"])
            }
        return self._counted.read(partitions, keys)


class LiveVisits(StreamJob):
    """Sessionizes each user's live actions into visits, and finalizes a visit once no later action can extend it.

    A time bucket of width `gap` cannot contain a visit boundary, so each batch is pre-aggregated into such buckets,
    which reduces a high-volume user to a few rows. Open visits are persisted between batches.
    """

    settings = NO_EMPTY_BATCHES

    _VISIT = (
        "user_id bigint, start_at bigint, end_at bigint, actions bigint, orders bigint"
    )

    def __init__(self, spark: SparkSession, path: str, gap: int = VISIT_GAP):
        super().__init__(spark, path)
        self._gap = gap
        self.ended = StoredTable(spark, f"{path}/visits", self._VISIT)
        self.still_open = StoredTable(spark, f"{path}/open", self._VISIT)

    def transform(self, stream: DataFrame) -> DataFrame:
        return live_actions(stream)

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            "user_id", clock.period("at", self._gap).alias("slot")
        ).agg(
            F.min("at").alias("start_at"),
            F.max("at").alias("end_at"),
            count("*").alias("actions"),
            count_if(is_order()).alias("orders"),
            clock.to_seconds(F.max("received_at")).alias("received"),
        )

    def store(self, changes: DataFrame, label: str) -> None:
        (max_received_at,) = changes.agg(F.max("received")).first()
        if max_received_at is None:
            return
        intervals = self.still_open.read().unionByName(
            changes.filter("user_id IS NOT NULL").drop("slot", "received")
        )
        user_window = Window.partitionBy("user_id").orderBy("start_at")
        idle_seconds = col("start_at") - F.max("end_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        visits = (
            intervals.withColumn("opens", idle_seconds > self._gap)
            .withColumn("visit", count_if("opens").over(user_window))
            .groupBy("user_id", "visit")
            .agg(
                F.min("start_at").alias("start_at"),
                F.max("end_at").alias("end_at"),
                F.sum("actions").alias("actions"),
                F.sum("orders").alias("orders"),
            )
        )
        has_ended = col("end_at") + self._gap < max_received_at - CLOCK_SKEW_TOLERANCE
        self.ended.append(visits.filter(has_ended), label)
        self.still_open.replace(visits.filter(~has_ended), label)
        self.still_open.discard_superseded()

    def read(self) -> DataFrame:
        """Return both ended and open visits. The two tables are consistent while the stream is stopped."""
        visits = self.ended.read().unionByName(self.still_open.read())
        return visits.select(
            "user_id", sessions.start_time(), sessions.end_time(), "actions", "orders"
        )
