"""Query entry points that run the session report and each of its steps on a directory of tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans import filters, sessions, tasks, timeline
from footfall.plans.tasks import Task
from footfall.sources.tables import Tables


def for_stored_task(
    tables: Tables,
    task_id: int,
    plan: Callable[[DataFrame, DataFrame, Task], DataFrame],
) -> DataFrame:
    """Apply `plan(actions, users, task)` for a stored task. The result is empty if the task is unknown or invalid."""
    task = tasks.find_task(tables.tasks(), task_id)
    if task is None:
        empty_range_task = Task(
            task_id, start_date=str(date.max), end_date=str(date.min)
        )
        return plan(tables.actions(), tables.users(), empty_range_task).limit(0)
    return plan(tables.actions(), tables.users(), task)


def parse_task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's parameters into typed columns and flag whether the task is valid."""
    return tasks.parse_params(Tables(spark, data_dir).tasks())


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user, keywords, clicked categories, times and lengths."""
    return sessions.summarize_sessions(Tables(spark, data_dir).actions())


def session_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct search keywords of each session."""
    return session_rollup(spark, data_dir).select("session_id", "search_keywords")


def session_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories clicked in each session."""
    return session_rollup(spark, data_dir).select("session_id", "click_category_ids")


def session_visit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, end time and duration in seconds."""
    return session_rollup(spark, data_dir).select(
        "session_id", "start_time", "end_time", "visit_length"
    )


def session_step_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of actions in each session."""
    return session_rollup(spark, data_dir).select("session_id", "step_length")


def join_session_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sessions to their user's age, profession, city and sex."""
    tables = Tables(spark, data_dir)
    session_profiles = sessions.with_profiles(
        sessions.build_sessions(tables.actions()), tables.users()
    )
    return session_profiles.select(sessions.profile_columns())


def filter_date_range(
    spark: SparkSession, data_dir: str, task_id: int = 1
) -> DataFrame:
    """Return the actions that arrived within a task's date range."""
    return for_stored_task(
        Tables(spark, data_dir),
        task_id,
        lambda actions, _, task: filters.filter_by_date_range(actions, task),
    )


def filter_sessions(
    spark: SparkSession,
    data_dir: str,
    task_id: int = 3,
    only: tuple[str, ...] = filters.FILTERS,
) -> DataFrame:
    """Join sessions from the full log to user profiles and apply a task's filters, or just those named in `only`."""

    def build_plan(actions: DataFrame, users: DataFrame, task: Task) -> DataFrame:
        return filters.filter_sessions(actions, users, task, only=only).select(
            sessions.profile_columns()
        )

    return for_stored_task(Tables(spark, data_dir), task_id, build_plan)


def filter_age_range(spark: SparkSession, data_dir: str, task_id: int = 1) -> DataFrame:
    """Return the sessions of users within a task's age range."""
    return filter_sessions(spark, data_dir, task_id, only=("age",))


def filter_professionals(
    spark: SparkSession, data_dir: str, task_id: int = 5
) -> DataFrame:
    """Return the sessions of users with one of a task's professions."""
    return filter_sessions(spark, data_dir, task_id, only=("professionals",))


def filter_cities(spark: SparkSession, data_dir: str, task_id: int = 6) -> DataFrame:
    """Return the sessions of users from one of a task's cities."""
    return filter_sessions(spark, data_dir, task_id, only=("cities",))


def filter_sex(spark: SparkSession, data_dir: str, task_id: int = 7) -> DataFrame:
    """Return the sessions of users of the sex specified by a task."""
    return filter_sessions(spark, data_dir, task_id, only=("sex",))


def filter_keywords(spark: SparkSession, data_dir: str, task_id: int = 8) -> DataFrame:
    """Return the sessions with a search for any of a task's keywords."""
    return filter_sessions(spark, data_dir, task_id, only=("keywords",))


def filter_categories(
    spark: SparkSession, data_dir: str, task_id: int = 9
) -> DataFrame:
    """Return the sessions with a click on any of a task's categories."""
    return filter_sessions(spark, data_dir, task_id, only=("categories",))


def sessions_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by start day and hour."""
    return timeline.count_sessions_by_date_hour(Tables(spark, data_dir).actions())


def actions_time_slice(
    spark: SparkSession,
    data_dir: str,
    after: str = "2024-01-18 09:30:00",
    before: str = "2024-01-19 10:15:00",
) -> DataFrame:
    """Return the actions strictly between two timestamps, with their offset in seconds from `after`."""
    return timeline.filter_time_range(Tables(spark, data_dir).actions(), after, before)


def actions_relative_day(
    spark: SparkSession,
    data_dir: str,
    days_ago: int = 1,
    run_date: str | None = "2024-02-01",
) -> DataFrame:
    """Return the actions that arrived `days_ago` days before `run_date` (today if None)."""
    return timeline.filter_relative_day(
        Tables(spark, data_dir).actions(), days_ago, run_date
    )
