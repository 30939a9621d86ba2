"""Parsing and validation of the action feed (raw JSON messages from the site), shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StringType

from footfall import schemas
from footfall.functions import clock
from footfall.functions.json import parse_json_object
from footfall.functions.once import once

ACCEPTED = "accepted"
BAD_TIME = "bad_time"
MALFORMED = "malformed"

PAYLOAD_FIELDS = tuple(name for name in schemas.ACTIONS.names if name != "date")
_TEXT_FIELDS = tuple(
    name for name in PAYLOAD_FIELDS if schemas.ACTIONS[name].dataType == StringType()
)


def decode(messages: DataFrame) -> DataFrame:
    """Parse feed messages, adding `status`, the twelve action columns and the event time `at`.

    A payload is malformed unless it is a single standard JSON object whose known fields match their column types.
    `date` is derived from `received_at`. The other action columns are only valid for accepted messages.
    """
    # Parse string fields as variants because `from_json` would silently coerce numbers and objects to strings.
    fields = ", ".join(
        f"{name}: {'variant' if name in _TEXT_FIELDS else 'bigint'}"
        for name in PAYLOAD_FIELDS
    )
    string_type_check = " AND ".join(
        f"coalesce(schema_of_variant(json.value.{name}) IN ('STRING', 'VOID'), true)"
        for name in _TEXT_FIELDS
    )
    payload_exprs = (
        (
            f"try_cast(json.value.{name} AS string) AS {name}"
            if name in _TEXT_FIELDS
            else f"json.value.{name}"
        )
        for name in PAYLOAD_FIELDS
    )
    status = (
        when(~col("well_formed"), MALFORMED)
        .when(col("at").isNull(), BAD_TIME)
        .otherwise(ACCEPTED)
    )
    return (
        messages.withColumn("json", once(parse_json_object("payload", fields)))
        .selectExpr(
            *messages.columns,
            f"json.is_typed AND {string_type_check} AS well_formed",
            "CAST(CAST(received_at AS date) AS string) AS date",
            *payload_exprs,
        )
        .withColumn("at", once(clock.to_seconds(clock.parse_time("action_time"))))
        .withColumn("status", status)
        .drop("well_formed")
    )


def decode_distinct(messages: DataFrame) -> DataFrame:
    """Deduplicate and `decode` messages, adding a `deliveries` count. A redelivery is an exact duplicate row."""
    return decode(
        messages.groupBy(*schemas.FEED.names).agg(count("*").alias("deliveries"))
    )


def is_accepted() -> Column:
    """Return a predicate matching decoded messages that are well formed and have a valid event time."""
    return col("status") == ACCEPTED


def arrival_delay() -> Column:
    """Return a decoded message's event-to-receipt delay in fractional seconds; negative if its clock runs ahead."""
    return clock.to_exact_seconds("received_at") - col("at")
