"""De-identified session exports for external analysts, with k-anonymity enforced on user attributes."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, lit, struct, when

from footfall.functions import buckets, clock
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_per_group
from footfall.plans import sessions
from footfall.sources.scratch import Scratch
from footfall.sources.stored import StoredTable

# Quasi-identifiers in masking order. A row's `level` is the number of masked attributes.
ATTRIBUTES = ("professional", "city", "age_band", "sex")


class DisclosureError(RuntimeError):
    """Raised when a release would expose a group with too few users to satisfy k-anonymity."""


def release_table(spark: SparkSession, path: str) -> StoredTable:
    attributes_ddl = "professional string, city string, age_band int, sex string"
    return StoredTable(
        spark,
        path,
        f"level int, {attributes_ddl}, day string, visit_length bigint, step_length bigint",
    )


def publish(
    actions: DataFrame, users: DataFrame, target: StoredTable, min_group_size: int = 10
) -> None:
    """Overwrite `target` with the sessions of known users, with all ids and names removed.

    All attributes are published if at least `min_group_size` users share them. For the remaining users, attributes are
    masked one at a time until their group is large enough. Users who never reach that size are suppressed. Group sizes
    are validated before anything is published. If a user has several profiles, the first in attribute order is used.
    """
    sort_order = [asc_nulls_last(name) for name in sessions.USER_ATTRIBUTES]
    profiles = top_per_group(users, ["user_id"], sort_order, 1).withColumn(
        "age_band", buckets.age_band()
    )
    with Scratch(actions.sparkSession, "release") as scratch:
        user_sessions = scratch.keep(
            join_skewed(
                sessions.build_sessions(actions).select(
                    "user_id", "start_at", *buckets.MEASURES
                ),
                profiles.select("user_id", struct(*ATTRIBUTES).alias("profile")),
                "user_id",
            )
        )
        profile_counts = user_sessions.groupBy("profile").agg(
            count_distinct("user_id").alias("users")
        )
        anonymized = join_skewed(
            user_sessions,
            scratch.keep(_generalize(profile_counts, min_group_size, scratch)),
            "profile",
        )

        group_sizes = anonymized.groupBy("shown").agg(
            count_distinct("user_id").alias("users")
        )
        if violation_count := group_sizes.filter(col("users") < min_group_size).count():
            raise DisclosureError(
                f"{violation_count} groups have fewer than {min_group_size} users; nothing was published"
            )
        day = clock.format_day(clock.day_of("start_at")).alias("day")
        target.replace(anonymized.select("shown.*", day, *buckets.MEASURES))


def _generalize(
    profile_counts: DataFrame, min_group_size: int, scratch: Scratch
) -> DataFrame:
    """Map each releasable `profile` to its masked attributes (`shown`), given the `users` count per profile."""
    releasable_by_level = []
    for level in range(len(ATTRIBUTES) + 1):
        profile_counts = scratch.keep(
            profile_counts.withColumn("shown", _mask_attributes(level))
        )
        group_sizes = profile_counts.groupBy("shown").agg(F.sum("users").alias("size"))
        eligible_groups = group_sizes.filter(col("size") >= min_group_size).select(
            "shown"
        )
        releasable_by_level.append(
            join_skewed(profile_counts, eligible_groups, "shown", "left_semi")
        )
        profile_counts = join_skewed(
            profile_counts, eligible_groups, "shown", "left_anti"
        )
    return functools.reduce(DataFrame.unionByName, releasable_by_level).select(
        "profile", "shown"
    )


def _mask_attributes(level: int) -> Column:
    masked_cols = (
        when(lit(name in ATTRIBUTES[level:]), col("profile")[name]).alias(name)
        for name in ATTRIBUTES
    )
    return struct(lit(level).alias("level"), *masked_cols)
