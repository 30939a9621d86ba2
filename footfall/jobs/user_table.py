"""Persisted user table maintained from the profile change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from footfall import schemas
from footfall.analytics.profiles import get_first_profiles, is_delete
from footfall.operators.ranking import top_per_group
from footfall.schemas import PROFILE_COLUMNS
from footfall.sources.stored import UpsertTable, StoredTable


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each user by `changed_at`, breaking ties by latest arrival (`update_id`)."""
    return top_per_group(
        updates, ["user_id"], [desc("changed_at"), desc("update_id")], 1
    ).drop("rank")


def get_deleted_users(updates: DataFrame) -> DataFrame:
    """Return the IDs of users whose latest change is a delete."""
    return get_latest_changes(updates).filter(is_delete()).select("user_id")


def get_current_profiles(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the profiles a `UserTable` would contain after applying all `updates`, without persisting a table."""
    changes = updates.unionByName(get_first_profiles(users), allowMissingColumns=True)
    return get_latest_changes(changes).filter(~is_delete()).select(*schemas.USERS.names)


class UserTable:
    """Table with one profile per user. Deletes leave tombstones, so late-arriving older changes cannot undo them."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, f"{path}/users", schemas.USER_UPDATES, get_latest_changes
        )
        self.set_aside = StoredTable(spark, f"{path}/set_aside", schemas.USERS)

    def initialise(self, users: DataFrame) -> None:
        """Load each user's first row in column sort order. No-op if the initial load has already run.

        Additional rows for the same user and rows with a null ID are quarantined in `set_aside`.
        """
        initial_profiles = get_first_profiles(users)
        self.set_aside.append(users.exceptAll(initial_profiles), label="initial")
        self._table.merge(initial_profiles, label="initial")

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of changes. This is idempotent, and batches may arrive in any order."""
        self._table.merge(get_latest_changes(updates))

    def read(self) -> DataFrame:
        """Return the current profiles, each with the `update_id` that produced it, if any."""
        return (
            self._table.read()
            .filter(~is_delete())
            .select("user_id", *PROFILE_COLUMNS, "update_id")
        )
