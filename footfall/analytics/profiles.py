"""User profile change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
    when,
)

from footfall.functions import clock
from footfall.operators.ranking import top_per_group
from footfall.operators.windows import SlicedWindow
from footfall.schemas import PROFILE_COLUMNS

_MIN_DAY = -(2**31)


def is_delete() -> Column:
    return col("change_type").eqNullSafe("delete")


def get_first_profiles(users: DataFrame) -> DataFrame:
    """Return the first row for each user, ordered by the profile columns with nulls last."""
    sort_order = [asc_nulls_last(name) for name in PROFILE_COLUMNS]
    return top_per_group(
        users.filter("user_id IS NOT NULL"), ["user_id"], sort_order, 1
    ).drop("rank")


def history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user and profile version, valid over [`valid_from`, `valid_to`).

    Initial versions from `users` have a null `valid_from` and `update_id`. If a user has several changes with the same
    timestamp, the last to arrive is used. No-op updates are ignored, and a delete closes the current version without
    creating a new one.
    """
    deduped_updates = top_per_group(
        updates, ["user_id", "changed_at"], [desc("update_id")], 1
    )
    events = deduped_updates.unionByName(
        get_first_profiles(users), allowMissingColumns=True
    ).select(
        "user_id",
        "update_id",
        "changed_at",
        when(~is_delete(), struct(*PROFILE_COLUMNS)).alias("profile"),
    )
    day = coalesce(clock.day_of(clock.to_seconds("changed_at")), lit(_MIN_DAY))
    user_window = SlicedWindow(["user_id"], ["changed_at"], day)
    changes = user_window.with_neighbours(events, "profile").filter(
        "NOT profile <=> previous.profile"
    )
    versions = user_window.with_neighbours(
        changes.select(*events.columns), "changed_at"
    ).filter("profile IS NOT NULL")
    return versions.select(
        "user_id",
        "update_id",
        clock.format_time(clock.to_seconds("changed_at")).alias("valid_from"),
        clock.format_time(clock.to_seconds("next.changed_at")).alias("valid_to"),
        isnull("next").alias("is_current"),
        "profile.*",
    )
