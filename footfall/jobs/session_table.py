"""Persisted session table that incrementally merges new and late-arriving actions without rescanning the log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from footfall.functions import clock
from footfall.plans import sessions
from footfall.sources import feed
from footfall.sources.stored import UpsertTable

_SCHEMA = (
    "session_id string, user_id bigint, start_at bigint, end_at bigint, step_length bigint, visit_length bigint, "
    "in_log boolean, in_feed boolean"
)


def _fold(pieces: DataFrame) -> DataFrame:
    return sessions.combine(
        pieces, bool_or("in_log").alias("in_log"), bool_or("in_feed").alias("in_feed")
    )


class SessionTable:
    """Table with one row per session. Its aggregates are min, max and sum, so days can be merged in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, _fold)

    def initialise(self, actions: DataFrame) -> None:
        """Load the initial sessions from the action log. No-op if they are already loaded."""
        self._merge(sessions.build_sessions(actions), from_feed=False, label="log")

    def merge_day(self, messages: DataFrame, day: str | date) -> None:
        """Merge the feed messages received on `day`, which must have ended. No-op if it is already merged."""
        start = clock.parse_epoch_seconds(day)
        received = col("received_at")
        day_messages = messages.filter(
            (received >= clock.to_timestamp(lit(start)))
            & (received < clock.to_timestamp(lit(start + clock.DAY)))
        )
        actions = feed.decode_distinct(day_messages).filter(
            feed.is_accepted() & col("session_id").isNotNull()
        )
        self._merge(sessions.rollup(actions), from_feed=True, label=f"feed-{day}")

    def merge_all_days(self, messages: DataFrame) -> None:
        """Merge the messages for each distinct `received_at` date."""
        for (day,) in sorted(
            messages.select(col("received_at").cast("date")).distinct().collect()
        ):
            self.merge_day(messages, day)

    def read(self) -> DataFrame:
        """Return the sessions. `change` is "inserted" or "updated" if the feed affected a session, otherwise "kept"."""
        change = (
            when(~col("in_feed"), "kept")
            .when(col("in_log"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            "session_id",
            "user_id",
            sessions.start_time(),
            sessions.end_time(),
            "visit_length",
            "step_length",
            change.alias("change"),
        )

    def _merge(self, pieces: DataFrame, from_feed: bool, label: str) -> None:
        self._table.merge(
            pieces.withColumns(
                {"in_log": lit(not from_feed), "in_feed": lit(from_feed)}
            ),
            label,
        )
