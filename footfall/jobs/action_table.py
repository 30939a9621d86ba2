"""The typed, date-partitioned action table: ingestion from the raw log and the feed, and user data erasure."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, when
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from footfall import schemas
from footfall.functions import clock
from footfall.functions.actions import keyword
from footfall.operators.fanout import count_copies, expand_copies_by_key
from footfall.operators.joins import join_skewed
from footfall.operators.sieve import apply_bloom_filter, with_may_match
from footfall.plans import sessions
from footfall.sources import feed
from footfall.sources.scratch import Scratch, materialize, measure
from footfall.sources.stored import DatePartitionedTable, StoredTable
from footfall.spark import bounded_task_size

TYPED_ACTIONS_SCHEMA = StructType(
    [
        (
            StructField(field.name, TimestampNTZType())
            if field.name == "action_time"
            else field
        )
        for field in schemas.ACTIONS
    ]
)


class IncompleteErasureError(RuntimeError):
    """Raised when erased rows are no longer visible to readers but may remain in `folders` written by another run."""

    def __init__(self, folders: Sequence[str], counts: DataFrame):
        super().__init__(
            "the erasure is finished only once these folders are deleted:\n"
            + "\n".join(folders)
        )
        self.folders = folders
        self.counts = counts


def _to_typed_actions(timed_actions: DataFrame) -> DataFrame:
    cleaned_keyword = when(isnull("at"), col("search_keyword")).otherwise(keyword())
    return timed_actions.withColumns(
        {"action_time": clock.to_timestamp("at"), "search_keyword": cleaned_keyword}
    )


class NormalizedLog:
    """The action log, partitioned by date and quarantine status. Rows with unparseable timestamps are quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            StructType(list(TYPED_ACTIONS_SCHEMA))
            .add("unread_time", "string")
            .add("quarantined", "boolean")
        )
        self.table = DatePartitionedTable(spark, path, schema, also_by=["quarantined"])

    def load(self, raw_actions: DataFrame, fail_on_bad_time: bool = False) -> None:
        """Overwrite only the date partitions present in `raw_actions`, in a single pass. The load is idempotent."""
        raw_actions = schemas.conform(raw_actions, schemas.ACTIONS, "action log")
        timed_actions = (
            sessions.timed_actions(raw_actions, "fail")
            if fail_on_bad_time
            else sessions.with_event_time(raw_actions)
        )
        unparsed_time = when(isnull("at"), col("action_time").cast("string"))
        self.table.replace(
            _to_typed_actions(
                timed_actions.withColumns(
                    {"quarantined": isnull("at"), "unread_time": unparsed_time}
                )
            )
        )

    def actions(self) -> DataFrame:
        """Return the valid actions with parsed timestamps."""
        return (
            self.table.read()
            .filter("NOT quarantined")
            .select(*TYPED_ACTIONS_SCHEMA.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their original, unparseable `action_time`."""
        quarantined = (
            self.table.read()
            .filter("quarantined")
            .withColumn("action_time", col("unread_time"))
        )
        return quarantined.select(*schemas.ACTIONS.names)


class FeedArchive:
    """Deduplicated feed messages: accepted ones in `actions`, rejected ones with their payload in `quarantine`."""

    def __init__(self, spark: SparkSession, path: str):
        message_id_field = schemas.FEED["message_id"]
        self.actions = DatePartitionedTable(
            spark,
            f"{path}/actions",
            StructType([message_id_field, *TYPED_ACTIONS_SCHEMA]),
            is_distinct=True,
        )
        quarantine_schema = (
            StructType(list(schemas.FEED)).add("status", "string").add("date", "string")
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{path}/quarantine", quarantine_schema, is_distinct=True
        )

    def load(self, messages: DataFrame) -> None:
        """Append messages that are not yet archived. Deduplicating on `message_id` makes the load idempotent."""
        with Scratch(messages.sparkSession, "messages") as scratch:
            self.store(self.mark_new(scratch.keep(feed.decode_distinct(messages))))

    def mark_new(self, decoded: DataFrame) -> DataFrame:
        """Add an `is_new` flag to deduplicated, decoded messages, set to true for those not yet archived.

        A redelivered message has the same id and receipt time, so only the batch's dates and id range are scanned.
        """
        bounds = measure(
            decoded,
            dates=collect_set("date"),
            first=F.min("message_id"),
            last=F.max("message_id"),
        )
        existing = (
            self.messages(bounds["dates"])
            .filter(col("message_id").between(bounds["first"], bounds["last"]))
            .select("message_id", lit(False).alias("is_new"))
        )
        return decoded.join(existing, "message_id", "left").fillna({"is_new": True})

    def store(self, flagged_messages: DataFrame, label: str = "") -> None:
        """Append the messages that `mark_new` flagged as new."""
        new_messages = flagged_messages.filter("is_new")
        self.actions.append(
            _to_typed_actions(new_messages.filter(feed.is_accepted())), label
        )
        self.quarantine.append(new_messages.filter(~feed.is_accepted()), label)

    def compact(self, before: str) -> None:
        """Compact the small files left by repeated loads in date partitions earlier than `before`."""
        for table in (self.actions, self.quarantine):
            table.compact(
                [
                    date
                    for date, fragment_count in table.pieces().items()
                    if fragment_count > 1 and date < before
                ]
            )

    def messages(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Return each archived message's id, status, date and action (if accepted), optionally filtered to `dates`."""
        accepted = self.actions.read(dates).withColumn("status", lit(feed.ACCEPTED))
        all_messages = accepted.unionByName(
            self.quarantine.read(dates), allowMissingColumns=True
        )
        return all_messages.select("message_id", "status", *schemas.ACTIONS.names)


def erase_users(log: DatePartitionedTable, users_to_erase: DataFrame) -> DataFrame:
    """Delete the actions of each `user_id` in `users_to_erase`, along with anonymous actions in their sessions.

    Only affected partitions are rewritten. The users' session ids are persisted first, because a restart could not
    identify the anonymous rows once the signed-in rows are deleted. Returns the row counts per date.

    The library only deletes files written by the current run. If the log has superseded files from other runs, every
    run raises `IncompleteErasureError` until the log's maintainer deletes them.
    """
    users_to_erase = materialize(users_to_erase.select("user_id"), "erased-users")
    candidate_sessions = apply_bloom_filter(
        log.read().select("user_id", "session_id"), users_to_erase, "user_id"
    ).distinct()
    pending_sessions = StoredTable(
        log.spark, f"{log.path}/_erasure", "session_id string"
    )
    pending_sessions.replace(
        join_skewed(candidate_sessions, users_to_erase, "user_id", "left_semi")
        .select("session_id")
        .union(pending_sessions.read())
        .distinct()
    )

    with bounded_task_size(log.spark):
        counts = _erase_from(log, users_to_erase, pending_sessions.read())

    pending_sessions.replace(pending_sessions.read().limit(0))
    pending_sessions.discard_superseded()
    log.discard_superseded()
    if remaining_folders := log.superseded():
        raise IncompleteErasureError(remaining_folders, counts)
    return counts


def _erase_from(
    table: DatePartitionedTable, users: DataFrame, user_sessions: DataFrame
) -> DataFrame:
    def flag_for_deletion(df: DataFrame) -> DataFrame:
        """Return the distinct rows with their occurrence count (`copies`) and deletion flag (`go`)."""
        counted = join_skewed(
            count_copies(df),
            users.distinct().withColumn("own", lit(True)),
            "user_id",
            "left",
        )
        counted = join_skewed(
            counted, user_sessions.withColumn("shared", lit(True)), "session_id", "left"
        )
        return counted.withColumn(
            "go", expr("if(user_id IS NULL, shared, own) IS NOT NULL")
        )

    flagged = flag_for_deletion(table.read().select("date", "user_id", "session_id"))
    erasure_counts = _sum_by_date(
        flagged.selectExpr(
            "date", "copies AS rows_before", "if(go, copies, 0) AS rows_removed"
        )
    )
    erasure_counts = materialize(erasure_counts, "erasure-counts")
    if affected_partitions := DatePartitionedTable.partitions_of(
        erasure_counts.filter("rows_removed > 0")
    ):
        rows = with_may_match(
            table.read(affected_partitions), users, "user_id"
        ).withColumnRenamed("may_match", "may_be_own")
        rows = with_may_match(rows, user_sessions, "session_id")
        is_candidate = expr("if(user_id IS NULL, may_match, may_be_own)")
        candidates, unaffected = (
            rows.filter(condition).select(*table.schema.names)
            for condition in (is_candidate, ~is_candidate)
        )
        with Scratch(table.spark, "spared-rows") as scratch:
            false_positives = scratch.keep(
                flag_for_deletion(candidates)
                .filter("NOT go")
                .select(*table.schema.names, "copies")
            )
            table.rewrite(
                unaffected.unionByName(expand_copies_by_key(false_positives, "date")),
                affected_partitions,
            )
    return _sum_by_date(
        erasure_counts, table.read().selectExpr("date", "1 AS rows_after")
    )


def _sum_by_date(*counts: DataFrame) -> DataFrame:
    combined = functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    ).fillna(0)
    return combined.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in combined.columns if name != "date")
    )
