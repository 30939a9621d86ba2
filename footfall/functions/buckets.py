"""Bucket definitions for grouping sessions and users in reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


class Bucket(NamedTuple):
    measure: str
    label: str
    low: int
    high: int | None

    @property
    def name(self) -> str:
        return f"{self.measure}_{self.label}"

    @property
    def condition(self) -> str:
        """SQL predicate matching the sessions in this bucket."""
        if self.high is None:
            return f"{self.measure} >= {self.low}"
        return f"{self.measure} BETWEEN {self.low} AND {self.high}"


MEASURES = ("visit_length", "step_length")

# Labels and inclusive bounds of the session buckets: visit length in seconds, step length in actions.
BUCKETS = (
    Bucket("visit_length", "0s", 0, 0),
    Bucket("visit_length", "1s_3s", 1, 3),
    Bucket("visit_length", "4s_6s", 4, 6),
    Bucket("visit_length", "7s_9s", 7, 9),
    Bucket("visit_length", "10s_30s", 10, 30),
    Bucket("visit_length", "30s_60s", 31, 60),
    Bucket("visit_length", "1m_3m", 61, 180),
    Bucket("visit_length", "3m_10m", 181, 600),
    Bucket("visit_length", "10m_30m", 601, 1800),
    Bucket("visit_length", "30m", 1801, None),
    Bucket("step_length", "1_3", 1, 3),
    Bucket("step_length", "4_6", 4, 6),
    Bucket("step_length", "7_9", 7, 9),
    Bucket("step_length", "10_30", 10, 30),
    Bucket("step_length", "30_60", 31, 60),
    Bucket("step_length", "60", 61, None),
)

# The session report includes zero-second sessions in its total but does not report a ratio for them.
REPORT_BUCKETS = tuple(bucket for bucket in BUCKETS if bucket.label != "0s")

COUNTERS = ("session_count", *(bucket.name for bucket in BUCKETS))

MAX_AGE = 119


def bucket_counters(weight: str = "1") -> list[Column]:
    """Return session count aggregates, named as in `COUNTERS`. `weight` is a SQL expression that weights each row."""
    conditions = ("true", *(bucket.condition for bucket in BUCKETS))
    return [
        expr(f"coalesce(sum(if({condition}, {weight}, 0)), 0) AS {name}")
        for name, condition in zip(COUNTERS, conditions)
    ]


def sum_bucket_counters(weight: str) -> list[Column]:
    """Return aggregates that sum the `bucket_counters` columns, weighted by the column `weight`."""
    return [expr(f"coalesce(sum({name} * {weight}), 0) AS {name}") for name in COUNTERS]


def unpivot_counters() -> Column:
    """Return a generator that unpivots counters into one (`measure`, `bucket`, `sessions`) row per bucket."""
    stack_args = ", ".join(
        f"'{bucket.measure}', '{bucket.label}', {bucket.name}" for bucket in BUCKETS
    )
    return expr(f"stack({len(BUCKETS)}, {stack_args}) AS (measure, bucket, sessions)")


def unpivot_measures() -> Column:
    """Return a generator that unpivots a session into one (`measure`, `value`) row per measure."""
    stack_args = ", ".join(f"'{measure}', {measure}" for measure in MEASURES)
    return expr(f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)")


def age_band() -> Column:
    """Round a user's age down to the decade. Ages outside 0 to `MAX_AGE` become null."""
    age = col("age")
    return when(age.between(0, MAX_AGE), age - age % 10)
