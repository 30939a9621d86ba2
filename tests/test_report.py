"""Test the session report on a log small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from footfall import schemas
from footfall.plans import filters, sessions, tasks, timeline
from footfall.plans.tasks import Task, TaskError
from footfall.sources.tables import Tables
from tests import shop
from tests.compare import assert_same_rows
from tests.shop import action

ONE_DAY = '"startDate": ["2024-01-01"], "endDate": ["2024-01-01"]'


@pytest.fixture
def actions(spark):
    return shop.make_df(
        spark,
        [
            action("a", "2024-01-01 7:00:00", search_keyword="hotpot fish"),
            action("a", "2024-01-01 7:00:03", search_keyword="hotpot"),
            action("b", "2024-01-01 9:59:50", click_category_id=12),
            action("b", "2024-01-01 10:00:20", click_category_id=1),
            action("c", "2024-01-01 12:00:00", user=2, search_keyword=""),
            action("d", "2024-01-01 23:59:00", user=2, search_keyword="a=b"),
            action("d", "2024-01-01 23:59:31", user=2, click_category_id=5),
            action("d", "2024-01-02 0:40:00", user=2, click_category_id=7),
            action("e", "2024-01-01 8:00:00", user=9),
            action("f", "2024-01-03 25:00:00"),
        ],
    )


@pytest.fixture
def users(spark):
    rows = [
        {"user_id": 1, "age": 10, "professional": "p1", "city": "city1", "sex": "male"},
        {"user_id": 2, "age": 50, "professional": "p2", "sex": "female"},
    ]
    return shop.make_df(spark, rows, schemas.USERS)


def make_task(spark, parameters: str | None) -> Task:
    return tasks.load_task(
        shop.make_df(spark, [{"task_id": 7, "task_param": parameters}], schemas.TASKS),
        7,
    )


@pytest.mark.parametrize(
    ("parameters", "selected"),
    [
        ('"startAge": ["10"], "endAge": ["50"]', "abcd"),
        ('"startAge": ["11"], "endAge": ["50"]', "cd"),
        ('"startAge": ["20"]', "abcd"),
        ('"professionals": ["p2"]', "cd"),
        ('"cities": ["city9,city1"]', "ab"),
        ('"cities": ["city9", "city1"]', ""),
        ('"cities": [""]', "abcd"),
        ('"cities": [","]', ""),
        ('"cities": ["null"]', ""),
        ('"sex": ["male,female"]', ""),
        ('"keywords": ["hotpot"]', "a"),
        ('"keywords": ["a=b"]', "d"),
        ('"categoryIds": ["1"]', "b"),
        ('"categoryIds": ["0,01,7,99999999999999999999"]', ""),
        ('"keywords": ["a=b"], "categoryIds": ["5"], "sex": ["female"]', "d"),
    ],
)
def test_filters(spark, actions, users, parameters, selected):
    task = make_task(spark, f"{{{ONE_DAY}, {parameters}}}")
    matched_rows = filters.filter_sessions(
        filters.filter_by_date_range(actions, task), users, task
    ).collect()
    assert "".join(sorted(row.session_id for row in matched_rows)) == selected


@pytest.mark.parametrize(
    ("parameters", "fault"),
    [
        (None, "not a JSON object"),
        (f"{{{ONE_DAY}}} and more", "not a JSON object"),
        (f'{{{ONE_DAY}, "sex": "male"}}', "not an array"),
        ('{"startdate": ["2024-01-01"]}', "startDate is missing"),
        ('{"startDate": ["2024-1-1"]}', "startDate is not a real"),
        ('{"startDate": ["2024-01-01\\n"]}', "startDate is not a real"),
        (
            '{"startDate": ["2024-01-01"], "endDate": ["2024-02-30"]}',
            "endDate is not a real",
        ),
        (f'{{{ONE_DAY}, "startAge": [20.0]}}', "startAge is not"),
        (f'{{{ONE_DAY}, "endAge": [" 20"]}}', "endAge is not"),
    ],
)
def test_invalid_task_raises_descriptive_error(spark, parameters, fault):
    with pytest.raises(TaskError, match=fault):
        make_task(spark, parameters)


def test_session_summary_is_independent_of_row_order_and_partitioning(
    spark, awkward_dir
):
    log = Tables(spark, awkward_dir).actions()
    assert_same_rows(
        sessions.summarize_sessions(log.repartition(13)).collect(),
        sessions.summarize_sessions(log).collect(),
    )


def test_relative_day_defaults_to_today(spark):
    log = shop.make_df(
        spark,
        [
            action("now", f"{date.today()} 1:00:00"),
            action("leap", "2024-02-29 1:00:00"),
        ],
    )
    assert [row.session_id for row in timeline.filter_relative_day(log).collect()] == [
        "now"
    ]
    assert [
        row.session_id
        for row in timeline.filter_relative_day(log, 1, "2024-03-01").collect()
    ] == ["leap"]
