"""Boundary tests for the exact analyses, using small inputs with hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from footfall import schemas
from footfall.analytics import (
    audience,
    catalogue,
    pages,
    profiles,
    purchases,
    quality,
    search,
    segments,
    traffic,
)
from footfall.jobs import product_table, release
from footfall.plans.tasks import Task, validate_tasks
from footfall.sources import feed
from tests.compare import assert_same_rows
from tests.shop import action, make_df

SEARCH = {"search_keyword": "tea"}
CLICK = {"click_product_id": 1}
ORDER = {"order_product_ids": "1"}
PAYMENT = {"pay_product_ids": "1"}


def at(seconds: float = 0, days: int = 0) -> datetime:
    return datetime(2024, 1, 1, 10) + timedelta(days, seconds)


def test_funnel_requires_ordered_stages_and_allows_equal_timestamps(spark):
    session_events = {
        "all at once": [(0, SEARCH | CLICK | ORDER | PAYMENT)],
        "clicked a second early": [(0, CLICK), (1, SEARCH), (2, ORDER)],
        "paid a second early": [(0, SEARCH), (1, CLICK), (2, PAYMENT), (3, ORDER)],
        "ordered again next day": [
            (0, ORDER),
            (1, SEARCH),
            (2, CLICK),
            (90_000, ORDER),
            (90_000, PAYMENT),
        ],
        "never searched": [(86_400, CLICK | ORDER | PAYMENT)],
    }
    actions_df = make_df(
        spark,
        [
            action(session, at(second), **fields)
            for session, events in session_events.items()
            for second, fields in events
        ],
    )
    expected = [("2024-01-01", 4, 4, 3, 3, 2, 0.5), ("2024-01-02", 1, 0, 0, 0, 0, None)]
    assert_same_rows(purchases.compute_funnel(actions_df).collect(), expected)


def test_page_flow_counts_overlapping_matches_within_task_date_range(spark):
    page_paths = {"overlap": [1, 2, 1, 2, 1], "detour": [1, 9, 2, 1]}
    rows = [
        action(session, at(step), page_id=page)
        for session, path in page_paths.items()
        for step, page in enumerate(path)
    ]
    rows += [action("overnight", at(), page_id=1)] * 2 + [
        action("overnight", at(days=1), page_id=2)
    ]
    rows += [action("unknown user", at(), user=2, page_id=1)]
    tasks = [
        Task(1, "2024-01-01", page_flow=(1, 2, 1)),
        Task(2, "2024-01-01", "2024-01-01", page_flow=(1, 2, 7, 1)),
    ]
    result_df = pages.compute_flow_conversion(
        make_df(spark, rows), make_df(spark, [{"user_id": 1}] * 2, schemas.USERS), tasks
    )
    expected = [
        *[(1, 1, 1, 7, None, None), (1, 2, 2, 3, 3, 3 / 7), (1, 3, 1, 2, 3, 2 / 3)],
        *[
            (2, 1, 1, 7, None, None),
            (2, 2, 2, 2, 2, 2 / 7),
            (2, 3, 7, 0, 0, 0.0),
            (2, 4, 1, 0, 0, None),
        ],
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("long_session", [0, 4, 1000])
def test_page_flow_handles_dirty_rows_consistently_in_long_and_short_sessions(
    spark, monkeypatch, long_session
):
    monkeypatch.setattr(pages, "LONG_SESSION", long_session, raising=False)
    rows = [action("repeats", at(), page_id=1)] * 3 + [
        action("repeats", at(7200), user=None, page_id=2)
    ] * 2
    rows += [
        action("repeats", at(1)),
        action("repeats", "2024-01-01 bad time", page_id=9),
    ]
    rows += [action("late", at(), page_id=1), action("late", at(2), page_id=2)]
    rows += [
        action("late", at(1), page_id=9, date=date) for date in ("2024-01-02", None)
    ]
    rows += [
        action(session, at(), page_id=page) for session in ("", None) for page in (2, 1)
    ]
    tasks = [
        Task(1, "2024-01-01", page_flow=(1, 1, 2)),
        Task(2, "2024-01-01", "2024-01-01", page_flow=(1, 2, 2)),
    ]
    result_df = pages.compute_flow_conversion(
        make_df(spark, rows), make_df(spark, [{"user_id": 1}] * 2, schemas.USERS), tasks
    )
    expected = [
        *[(1, 1, 1, 5, None, None), (1, 2, 1, 2, 2, 2 / 5), (1, 3, 2, 1, 2, 1 / 2)],
        *[(2, 1, 1, 5, None, None), (2, 2, 2, 3, 3, 3 / 5), (2, 3, 2, 1, 1, 1 / 3)],
    ]
    assert_same_rows(result_df.collect(), expected)


def test_sessionization_splits_only_on_gaps_over_1800_seconds(spark):
    rows = [
        action(session, at(second))
        for session, second in [("a", 0), ("a", 0), ("b", 1800), (None, 3601)]
    ]
    result_df = traffic.sessionize_by_inactivity(
        make_df(spark, [*rows, action("a", at(2700), user=None)])
    )
    expected = [
        (1, 1, "2024-01-01 10:00:00", "2024-01-01 10:30:00", 3, 2),
        (1, 2, "2024-01-01 11:00:01", "2024-01-01 11:00:01", 1, 0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_peak_concurrency_treats_session_end_as_inclusive(spark):
    intervals = {
        "a": (0, 10),
        "touches a": (10, 20),
        "just after": (21, 3605),
        "next hour": (3606, 3606),
    }
    actions_df = make_df(
        spark,
        [
            action(session, at(second))
            for session, interval in intervals.items()
            for second in interval
        ],
    )
    expected = [
        ("2024-01-01 10:00:00", 3, 2, "2024-01-01 10:00:10"),
        ("2024-01-01 11:00:00", 1, 1, "2024-01-01 11:00:00"),
    ]
    assert_same_rows(traffic.compute_peak_concurrency(actions_df).collect(), expected)


def test_rolling_windows_span_7_and_28_days_and_reactivation_requires_7_inactive_days(
    spark,
):
    days_by_user = {1: [0, 7], 2: [0, 8], 3: [0], 4: [6, 27], 5: [28]}
    actions_df = make_df(
        spark,
        [
            action("a", at(days=day), user)
            for user, active_days in days_by_user.items()
            for day in active_days
        ],
    )
    expected = [
        ("2024-01-01", 3, 3, 3, 3, 0),
        ("2024-01-07", 1, 4, 4, 1, 0),
        ("2024-01-08", 1, 2, 4, 0, 0),
        ("2024-01-09", 1, 3, 4, 0, 1),
        ("2024-01-28", 1, 1, 4, 0, 1),
        ("2024-01-29", 1, 2, 4, 1, 0),
    ]
    assert_same_rows(
        audience.count_rolling_active_users(actions_df).collect(), expected
    )


def test_profile_change_takes_effect_at_its_exact_timestamp(spark):
    users_df = make_df(
        spark,
        [{"user_id": 1, "city": "Aby"}, {"user_id": 1, "city": "Bly"}],
        schemas.USERS,
    )
    changes = [
        (6, 10, "update", "Cork"),
        (5, 10, "delete", None),
        (7, 15, "update", "Cork"),
    ]
    changes += [
        (8, 20.5, "delete", None),
        (4, 30, "insert", "Cork"),
        (4, 30, "insert", "Cork"),
    ]
    rows = [
        {
            "update_id": update_id,
            "user_id": 1,
            "changed_at": at(second),
            "change_type": change_type,
            "city": city,
        }
        for update_id, second, change_type, city in changes
    ]
    updates_df = make_df(spark, rows, schemas.USER_UPDATES)
    actions_df = make_df(
        spark, [action(str(second), at(second)) for second in (9, 10, 20, 21, 30)]
    )
    assert_same_rows(
        audience.join_profiles_at_session_start(actions_df, users_df, updates_df)
        .select("session_id", "update_id", "city")
        .collect(),
        [
            ("9", None, "Aby"),
            ("9", None, "Bly"),
            ("10", 6, "Cork"),
            ("20", 7, "Cork"),
            ("30", 4, "Cork"),
        ],
    )
    assert_same_rows(
        profiles.history(users_df, updates_df)
        .select("update_id", "valid_from", "valid_to", "is_current", "city")
        .collect(),
        [
            (None, None, "2024-01-01 10:00:10", False, "Aby"),
            (6, "2024-01-01 10:00:10", "2024-01-01 10:00:20", False, "Cork"),
            (4, "2024-01-01 10:00:30", None, True, "Cork"),
        ],
    )


def test_arrival_delay_is_measured_in_calendar_days(spark):
    times = [
        "2024-01-01 23:59:59",
        "2024-01-02 0:00:00",
        "2024-01-02 23:59:59",
        "2024-01-03 0:00:00",
        "unreadable",
    ]
    actions_df = make_df(
        spark,
        [
            *(action("a", time, date="2024-01-02") for time in times),
            action("a", at(), date=None),
        ],
    )
    assert_same_rows(
        quality.compute_arrival_delays(actions_df).collect(),
        [(-1, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0)],
    )


def test_crawler_detection_requires_30_actions_within_60_seconds(spark):
    session_offsets = {
        "crawler": [0] * 29 + [59],
        "a second slower": [0] * 29 + [60],
        "an action fewer": [0] * 28 + [1],
    }
    actions_df = make_df(
        spark,
        [
            action(session, at(second))
            for session, offsets in session_offsets.items()
            for second in offsets
        ],
    )
    users_df = make_df(spark, [{"user_id": 1}], schemas.USERS)
    row = quality.build_report_without_crawlers(
        actions_df, users_df, Task(1, "2024-01-01")
    ).first()
    assert (
        row.session_count,
        row.visit_length_1s_3s_ratio,
        row.visit_length_30s_60s_ratio,
    ) == (2, 0.5, 0.5)


def test_category_conversion_counts_only_sessions_that_clicked_the_category(spark):
    rows = [
        *(action(session, at(), click_category_id=1) for session in "aabcd"),
        action("a", at(1), order_category_ids="1, 01,2", pay_category_ids="1"),
        action("b", at(1), order_category_ids="1"),
        action("c", at(1), pay_category_ids="1"),
        action("e", at(1), order_category_ids="1", pay_category_ids="1"),
    ]
    assert_same_rows(
        catalogue.conversion(make_df(spark, rows)).collect(), [(1, 4, 2, 1, 0.5, 0.5)]
    )


def test_completions_require_three_users_and_split_prefixes_on_code_points(spark):
    users_by_keyword = {
        " A 😀": [1, 2],
        "a\t😀": [2, 3, 4],
        "ab": [1, 2, 3],
        "ac": [1, 2, 2, None],
    }
    actions_df = make_df(
        spark,
        [
            action(None, "", user, search_keyword=keyword)
            for keyword, users in users_by_keyword.items()
            for user in users
        ],
    )
    expected = [
        ("a", 1, "a 😀", 4),
        ("a", 2, "ab", 3),
        ("a ", 1, "a 😀", 4),
        ("a 😀", 1, "a 😀", 4),
        ("ab", 1, "ab", 3),
    ]
    assert_same_rows(search.suggest_completions(actions_df).collect(), expected)


def test_segment_search_does_not_prune_keyword_at_ranking_threshold(spark):
    rows = [
        action("a", at(), 1, **SEARCH, **ORDER),
        action("b", at(), 2),
        action("unknown user", at(), 3, **ORDER),
    ]
    users_df = make_df(
        spark, [{"user_id": 1, "city": "Aby"}] * 2 + [{"user_id": 2}], schemas.USERS
    )
    result_df = segments.find_buying_segments(make_df(spark, rows), users_df, count=1)
    assert result_df.collect() == [(1, None, None, None, None, "tea", None, 1, 1, 0.5)]


def test_product_is_assigned_its_most_clicked_category(spark):
    rows = [
        action("a", at(), click_product_id=1, click_category_id=category)
        for category in (5, 4, None, None)
    ]
    rows += [
        action(None, at(9), user, pay_product_ids="1,01,2", click_category_id=5)
        for user in (7, 7, None)
    ]
    expected = [
        (1, 4, 0.5, 4, 0, 3, 1, "2024-01-01 10:00:00", "2024-01-01 10:00:09"),
        (2, None, None, 0, 0, 3, 1, "2024-01-01 10:00:09", "2024-01-01 10:00:09"),
    ]
    assert_same_rows(
        product_table.derive_products(make_df(spark, rows)).collect(), expected
    )


def test_release_requires_at_least_ten_users_per_group(spark, tmp_path):
    quasi_identifiers = (
        [("cook", "Aby")] * 10
        + [("cook", "Bly")] * 9
        + [(None, "Bly")]
        + [("cook", "Cork")] * 9
    )
    rows = [
        {"user_id": user, "professional": profession, "city": city, "age": 39}
        for user, (profession, city) in enumerate(quasi_identifiers)
    ]
    actions_df = make_df(
        spark,
        [
            action(f"{user}-{visit}", at(), user)
            for user in range(len(quasi_identifiers))
            for visit in (1, 2)
        ],
    )
    target = release.release_table(spark, str(tmp_path))
    release.publish(actions_df, make_df(spark, rows, schemas.USERS), target)
    expected_groups = [(0, "cook", "Aby"), (1, None, "Bly")]
    assert_same_rows(
        target.read().collect(),
        [(*group, 30, None, "2024-01-01", 0, 1) for group in expected_groups] * 20,
    )


def test_unknown_json_keys_are_ignored_regardless_of_name(spark):
    message = {
        "message_id": 1,
        "received_at": at(),
        "payload": '{"action_time":"2024-02-26 10:00:00","_marker":"x"}',
    }
    task = {
        "task_id": 1,
        "task_param": "{'startDate':['2024-01-01'],'_marker':['x'],'value':1}",
    }
    assert (
        feed.decode(make_df(spark, [message], schemas.FEED)).first().status
        == feed.ACCEPTED
    )
    assert validate_tasks(make_df(spark, [task], schemas.TASKS)).first().fault is None
