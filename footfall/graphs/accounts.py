"""Detection of accounts linked by shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from footfall.operators.components import connected_components
from footfall.operators.joins import join_skewed


def find_linked_accounts(actions: DataFrame) -> DataFrame:
    """Group users who are linked, directly or transitively, by shared sessions.

    Linking each user to the session's lowest user id yields the same connected components as linking all pairs.
    """
    session_users = actions.select("session_id", "user_id").dropna().distinct()
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = join_skewed(session_users, shared_sessions, "session_id").selectExpr(
        "user_id AS a", "first_user AS b"
    )
    non_root_users = connected_components(edges).toDF("user_id", "group_id")

    group_sizes = non_root_users.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    user_groups = (
        actions.select("user_id")
        .dropna()
        .distinct()
        .join(non_root_users, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    return join_skewed(user_groups, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
