"""Session filters defined by a task's parameters.

The date range filters actions before sessions are built and is pushed down to the scan. The four profile filters are
pushed down to the user table scan. The two behaviour filters check whether any action in a session matches, so they are
computed as flags in the session rollup: filtering the actions instead would change the visit and step lengths.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from footfall.operators.joins import join_skewed
from footfall.plans import sessions
from footfall.plans.tasks import Task

PROFILE_FILTERS = ("age", "professionals", "cities", "sex")
BEHAVIOUR_FILTERS = ("keywords", "categories")
FILTERS = PROFILE_FILTERS + BEHAVIOUR_FILTERS

_FILTER_COLUMNS = {
    "age": "age",
    "professionals": "professional",
    "cities": "city",
    "sex": "sex",
    "keywords": "search_keyword",
    "categories": "click_category_id",
}


def date_between(start_date: str, end_date: str | None) -> Column:
    """Check that `date`, compared as a string, is in an inclusive range that is open-ended if `end_date` is None."""
    return (
        col("date") >= start_date
        if end_date is None
        else col("date").between(start_date, end_date)
    )


def filter_by_date_range(actions: DataFrame, task: Task) -> DataFrame:
    return actions.filter(date_between(task.start_date, task.end_date))


def _get_filter_values(task: Task, filter_name: str) -> tuple | None:
    """Return the bounds or allowed values for one of the task's filters, or None if it is disabled."""
    return {
        "age": (
            None
            if None in (task.start_age, task.end_age)
            else (task.start_age, task.end_age)
        ),
        "professionals": task.professionals,
        "cities": task.cities,
        "sex": None if task.sex is None else (task.sex,),
        "keywords": task.keywords,
        "categories": task.category_ids,
    }[filter_name]


def is_active(task: Task, filter_name: str) -> bool:
    return _get_filter_values(task, filter_name) is not None


def condition(task: Task, filter_name: str) -> Column | None:
    """Return the profile or action predicate for one of the task's `FILTERS`, or None if it is disabled."""
    values = _get_filter_values(task, filter_name)
    column = col(_FILTER_COLUMNS[filter_name])
    if values is None:
        return None
    return column.between(*values) if filter_name == "age" else column.isin(*values)


def _get_active_conditions(
    task: Task, filter_names: Iterable[str], only: Collection[str]
) -> list[Column]:
    return [
        condition(task, name)
        for name in filter_names
        if name in only and is_active(task, name)
    ]


def _all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))


def filter_users(
    users: DataFrame, task: Task, only: Collection[str] = FILTERS
) -> DataFrame:
    """Return the profile rows that pass the task's profile filters."""
    return users.filter(_all_of(_get_active_conditions(task, PROFILE_FILTERS, only)))


def behaviour_flag(task: Task, only: Collection[str] = FILTERS) -> Column:
    """Build the `behaves` aggregate, which is true if a session passes the task's behaviour filters."""
    return _all_of(
        bool_or(cond) for cond in _get_active_conditions(task, BEHAVIOUR_FILTERS, only)
    ).alias("behaves")


def filter_sessions_by_behaviour(
    events: DataFrame, task: Task, *aggregates: Column, only: Collection[str] = FILTERS
) -> DataFrame:
    """Aggregate `events` into sessions and keep those that pass the task's behaviour filters."""
    return (
        sessions.rollup(events, behaviour_flag(task, only), *aggregates)
        .filter("behaves")
        .drop("behaves")
    )


def filter_sessions(
    actions: DataFrame,
    users: DataFrame,
    task: Task,
    *aggregates: Column,
    only: Collection[str] = FILTERS,
) -> DataFrame:
    """Join sessions to user profiles and apply the task's filters, or just those named in `only`.

    Sessions are built from all of `actions`; call `filter_by_date_range` first to apply the task's date range.
    """
    matching_sessions = filter_sessions_by_behaviour(
        sessions.session_actions(actions), task, *aggregates, only=only
    )
    return sessions.with_profiles(matching_sessions, filter_users(users, task, only))


def select_task_sessions(events: DataFrame, users: DataFrame, task: Task) -> DataFrame:
    """Return one row per session in `events` that passes all of the task's filters, even if several profiles match."""
    matching_users = sessions.distinct_profiles(filter_users(users, task))
    return join_skewed(
        filter_sessions_by_behaviour(events, task),
        matching_users,
        "user_id",
        "left_semi",
    )
