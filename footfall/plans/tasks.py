"""Parsing and validation of analysis tasks and their JSON parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, isnotnull, isnull, regexp_extract, when

from footfall.functions import clock
from footfall.functions.json import parse_json_object
from footfall.functions.once import once

# Maps each task parameter's JSON key to its column name.
PARAMETERS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
    "targetPageFlow": "target_page_flow",
}
_AGE_PARAMETERS = ("start_age", "end_age")


class TaskError(ValueError):
    """Raised when a task does not exist or is invalid."""


@dataclass(frozen=True)
class Task:
    """A validated analysis task. A filter set to None is disabled, and an empty list matches nothing.

    The date range is inclusive, and open-ended if `end_date` is None. The age filter requires both bounds.
    """

    task_id: int
    start_date: str
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    page_flow: tuple[int, ...] | None = None

    @classmethod
    def from_row(cls, row: Row) -> Task:
        """Build a task from a valid `validate_tasks` row. Category ids match as strings, so `07` matches nothing."""
        return cls(
            task_id=row.task_id,
            start_date=row.start_date,
            end_date=row.end_date,
            start_age=row.start_age,
            end_age=row.end_age,
            professionals=_tokens(row.professionals),
            cities=_tokens(row.cities),
            sex=row.sex,
            keywords=_tokens(row.keywords),
            category_ids=_ids(row.category_ids, "0|-?[1-9][0-9]{0,18}"),
            page_flow=_ids(row.target_page_flow, "[0-9]{1,18}"),
        )


def _tokens(text: str | None) -> tuple[str, ...] | None:
    return None if text is None else tuple(token for token in text.split(",") if token)


def _ids(text: str | None, pattern: str) -> tuple[int, ...] | None:
    if text is None:
        return None
    numbers = (int(token) for token in text.split(",") if re.fullmatch(pattern, token))
    return tuple(number for number in numbers if -(2**63) <= number < 2**63)


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """Return one row per task with either a validation error in `fault`, or a null `fault` and the typed parameters.

    Every parameter is a JSON array of which only the first element is used; empty values are treated as missing. A
    non-array value is a validation error, because ignoring it would silently disable a filter.
    """
    fields = ", ".join(f"{key}: array<string>" for key in PARAMETERS)
    parsed = tasks.select(
        "task_id",
        once(parse_json_object("task_param", fields, single_quotes=True)).alias("json"),
    )
    first_elements = (
        f"nullif(get(json.value.{key}, 0), '') AS {name}"
        for key, name in PARAMETERS.items()
    )
    raw_params = parsed.selectExpr(
        "task_id", "json.is_object", "json.is_typed", *first_elements
    )
    values = {
        name: _parse_int(name) if name in _AGE_PARAMETERS else col(name)
        for name in PARAMETERS.values()
    }
    validation_error = (
        when(~col("is_object"), "task_param is not a JSON object")
        .when(~col("is_typed"), "a parameter is not an array")
        .when(isnull("start_date"), "startDate is missing")
        .when(
            clock.parse_date("start_date").isNull(),
            "startDate is not a real yyyy-MM-dd",
        )
        .when(
            isnotnull("end_date") & clock.parse_date("end_date").isNull(),
            "endDate is not a real yyyy-MM-dd",
        )
        .when(
            isnotnull("start_age") & values["start_age"].isNull(),
            "startAge is not a 32-bit integer",
        )
        .when(
            isnotnull("end_age") & values["end_age"].isNull(),
            "endAge is not a 32-bit integer",
        )
    )
    validated_params = (
        when(isnull("fault"), value).alias(name) for name, value in values.items()
    )
    return raw_params.withColumn("fault", validation_error).select(
        "task_id", "fault", *validated_params
    )


def _parse_int(col_name: str) -> Column:
    return regexp_extract(col_name, r"^[+-]?[0-9]+\z", 0).try_cast("int")


def parse_params(tasks: DataFrame) -> DataFrame:
    """Return one row per task with a `valid` flag and, for valid tasks, the parameters as columns."""
    return validate_tasks(tasks).select(
        "task_id", col("fault").isNull().alias("valid"), *PARAMETERS.values()
    )


def load_tasks(tasks: DataFrame) -> tuple[list[Task], dict[int, str]]:
    """Return valid tasks in id order and validation errors by id. Tasks are job arguments, so collecting is safe."""
    rows = sorted(validate_tasks(tasks).collect(), key=lambda row: row.task_id)
    return [Task.from_row(row) for row in rows if not row.fault], {
        row.task_id: row.fault for row in rows if row.fault
    }


def load_task(tasks: DataFrame, task_id: int) -> Task:
    """Look up a task by id, raising `TaskError` if it is unknown or invalid."""
    valid_tasks, errors = load_tasks(tasks.filter(col("task_id") == task_id))
    if errors:
        raise TaskError(f"task {task_id} is invalid: {errors[task_id]}")
    if not valid_tasks:
        raise TaskError(f"task {task_id} does not exist")
    return valid_tasks[0]


def find_task(tasks: DataFrame, task_id: int) -> Task | None:
    """Look up a task by id, returning None if it is unknown or invalid."""
    valid_tasks, _ = load_tasks(tasks.filter(col("task_id") == task_id))
    return valid_tasks[0] if valid_tasks else None
