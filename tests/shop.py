"""Builders for small test tables. All names, texts and malformed messages are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schemas

SCHEMAS = {
    "user_visit_action": schemas.ACTIONS,
    "user_info": schemas.USERS,
    "user_info_update": schemas.USER_UPDATES,
    "task": schemas.TASKS,
    "action_feed": schemas.FEED,
}
GUEST_USER_ID = 0

_LONG_KEYWORD_PREFIX = "long query " * 30
_KEYWORDS = (
    *["hotpot"] * 12,
    *["重庆火锅店"] * 8,
    *[f"{_LONG_KEYWORD_PREFIX}end"] * 8,
    *(
        "Hotpot ",
        " HOT\tpot",
        "hot　\npot",
        "hotpo",
        "hotpots",
        "hotp😀t",
        "重庆火锅",
        "hotpot fish",
        "a=b",
        "a,b",
        "a|b",
    ),
    *(
        "café",
        "café",
        "ｚ",
        "😀",
        " ",
        "",
        "null",
        f"{_LONG_KEYWORD_PREFIX}and",
        f"{_LONG_KEYWORD_PREFIX[:64]}x{_LONG_KEYWORD_PREFIX[64:]}end",
        f"{_LONG_KEYWORD_PREFIX[1:]}end",
    ),
)
_ID_LISTS = (
    "1",
    "2",
    "1,2",
    "2,1,2",
    "1,2,3,4,5",
    " 3 , 04",
    "1,,x,-1",
    "1 2",
    "1" * 19,
    "3\n",
    "٣",
    ",",
    "",
    None,
)
# Gaps between actions, chosen to fall on both sides of every threshold used by the queries.
_GAP_SECONDS = (
    0,
    0,
    0,
    1,
    1,
    2,
    3,
    7,
    20,
    30,
    59,
    60,
    61,
    300,
    301,
    1799,
    1800,
    1801,
    3600,
)
_BAD_TIMES = (
    None,
    "",
    "junk",
    "2024-01-05",
    "2024-02-30 10:00:00",
    "2024-01-05T10:00:00",
    "2024-01-05 25:00:00",
)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.ACTIONS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all five tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def action(
    session_id: str | None, time: str | datetime, user: int | None = 1, **columns
) -> dict:
    """Build an action row whose ingestion date matches its event date."""
    return {
        "date": str(time)[:10],
        "session_id": session_id,
        "user_id": user,
        "action_time": str(time),
        **columns,
    }


def task_param(start_date: str = "2024-01-01", **parameters: str) -> str:
    return json.dumps(
        {
            name: [value]
            for name, value in {"startDate": start_date, **parameters}.items()
        }
    )


def make_task_rows() -> list[dict]:
    parameters = [
        task_param(endDate="2024-01-25", startAge="10", endAge="50"),
        task_param(endDate="2024-01-31"),
        task_param(
            endDate="2024-02-18",
            sex="female",
            cities="Aby,Bly",
            keywords="hotpot,a=b",
            categoryIds="0,1,02",
        ),
        task_param(cities="nowhere"),
        task_param(professionals="cook,,smith"),
        task_param(cities="Aby, Bly,null"),
        task_param(sex="male"),
        task_param(keywords="hotpot fish,😀"),
        task_param(categoryIds="0,-3,05"),
        task_param(targetPageFlow="1,2,3"),
        task_param("2024-01-18", endDate="2024-01-18", targetPageFlow="1,1,x,1,02"),
        task_param(
            "2024-01-19",
            endDate="2024-02-12",
            sex="female",
            keywords="hotpot",
            targetPageFlow="2,1,2,99",
        ),
        task_param("2024-02-01", endDate="2024-01-01", targetPageFlow="1"),
        task_param(startAge="40", cities=",", targetPageFlow="x"),
        "{'startDate': ['2024-01-19'], 'startAge': [20], 'endAge': [35], 'sex': [], 'cities': null, 'other': 3}",
        *(
            None,
            "",
            "[]",
            '{"startDate": ["2024-01-01"], "sex":',
            '{"startDate": "2024-01-01"}',
        ),
        *(
            task_param("2024-02-30"),
            task_param(startAge="twenty"),
            task_param(endAge="2147483648"),
        ),
    ]
    return [
        {"task_id": task_id, "task_param": param_json}
        for task_id, param_json in enumerate(parameters, start=1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality tables so that ties and edge cases are common.

    The data includes nulls in every column, duplicate rows, unparseable timestamps and inconsistent dates. It is
    skewed by one long-running guest session that holds a third of all actions and a burst of clicks.
    """
    rng = random.Random(seed)
    log_days = (
        "2024-01-04",
        "2024-01-11",
        "2024-01-18",
        "2024-01-19",
        "2024-01-20",
        "2024-01-26",
        "2024-02-01",
    )
    actions = _generate_visits(
        rng,
        (*log_days, "2024-02-12", "2024-02-19", "2024-03-10", "1970-01-01"),
        sessions=140,
    )
    burst_times = (
        datetime(2024, 1, 18, 9, 29) + timedelta(seconds=rng.randrange(100))
        for _ in range(200)
    )
    actions += [
        _generate_action(rng, "endless", GUEST_USER_ID, time) for time in burst_times
    ]
    for row in actions:
        row["date"] = rng.choice(
            [str(row["time"])[:10]] * 30 + ["2024-01-31", "2024-01-2", "", None]
        )
    actions += rng.choices(actions, k=80) + [actions[0]] * 120
    rng.shuffle(actions)
    return {
        "user_visit_action": actions,
        "user_info": [
            _generate_profile(rng, user)
            for user in (*range(11), GUEST_USER_ID, 3, 4, None)
        ]
        + [_generate_profile(rng, 5)] * 2,
        "user_info_update": _generate_updates(rng, [row["time"] for row in actions]),
        "task": make_task_rows(),
        "action_feed": _generate_feed(rng),
    }


def _generate_visits(
    rng: random.Random, days: tuple[str, ...], sessions: int
) -> list[dict]:
    rows = []
    for i in range(sessions):
        is_guest = i % 3 == 0
        session_id, user = (
            ("endless", GUEST_USER_ID)
            if is_guest
            else (f"s{i}" if i > 1 else "", rng.randrange(14))
        )
        time = datetime.fromisoformat(rng.choice(days)) + timedelta(
            hours=rng.choice((0, 2, 10)), seconds=-rng.randrange(90)
        )
        gaps = rng.choice((_GAP_SECONDS, _GAP_SECONDS[:7], _GAP_SECONDS[:13]))
        for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 12, 35))):
            time += timedelta(seconds=rng.choice(gaps))
            rows.append(
                _generate_action(
                    rng,
                    rng.choice([session_id] * 30 + [None]),
                    rng.choice([user] * 30 + [None, None, 13]),
                    time,
                )
            )
    return rows


def _generate_action(
    rng: random.Random, session_id: str | None, user: int | None, time: datetime
) -> dict:
    unpadded_time = (
        f"{time.year}-{time.month}-{time.day} {time.hour}:{time.minute}:{time.second}"
    )
    row = {
        "time": time,
        "session_id": session_id,
        "user_id": user,
        "page_id": rng.choice((1, 1, 1, 2, 2, 3, 10, rng.randrange(40), None)),
        "action_time": rng.choice(
            [str(time)] * 20
            + [unpadded_time, f"{time}.9 +0800", rng.choice(_BAD_TIMES)]
        ),
    }
    if rng.random() < 0.3:
        row["search_keyword"] = rng.choice(_KEYWORDS)
    if rng.random() < 0.7:
        row["click_category_id"] = rng.choice((0, 1, 2, 5, 12, -3, None))
        row["click_product_id"] = rng.choice((*range(16), None))
    for action_type in ("order", "pay"):
        if rng.random() < 0.15:
            row[f"{action_type}_category_ids"], row[f"{action_type}_product_ids"] = (
                rng.choices(_ID_LISTS, k=2)
            )
    return row


def _generate_profile(rng: random.Random, user: int | None) -> dict:
    return {
        "user_id": user,
        "username": rng.choice((f"user{user}", None)),
        "name": rng.choice(("ｚ", "😀", None)),
        "age": rng.choice((-1, 0, 9, 10, 25, 29, 50, 51, 119, 120, None)),
        "professional": rng.choice(("cook", "smith", "Cook", "", None)),
        "city": rng.choice(
            ("Aby", "Aby", "Aby", "Bly", "Bly", " Bly", "null", "", None)
        ),
        "sex": rng.choice(("female", "female", "female", "male", "male", "", None)),
    }


def _generate_updates(rng: random.Random, action_times: list[datetime]) -> list[dict]:
    change_times = [
        time + timedelta(microseconds=rng.choice((0, 0, 1)))
        for time in rng.sample(action_times, 12)
    ]
    updates = [
        {
            **_generate_profile(
                rng, rng.choice((GUEST_USER_ID, 2, 3, 6, 7, 8, 12, 20))
            ),
            "update_id": update_id,
            "changed_at": rng.choice(change_times),
            "change_type": rng.choice(
                ("insert", "update", "delete", "delete", "DELETE")
            ),
        }
        for update_id in range(30)
    ]
    return updates + rng.choices(updates, k=5)


def _generate_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id, row in enumerate(
        _generate_visits(rng, ("2024-02-26", "2024-02-27"), sessions=60)
    ):
        delay = timedelta(
            seconds=rng.choice((1, 2, 5, 40, 599, 600, -600, 9000)),
            microseconds=rng.choice((0, 0, 1, -1)),
        )
        received_at = row.pop("time") + delay
        payload = json.dumps(row)
        malformed_payloads = (
            None,
            "",
            "null",
            payload[:-1],
            f"{payload} x",
            f"[{payload}]",
            f"{payload},{payload}",
            *(
                json.dumps({**row, **invalid_field})
                for invalid_field in (
                    {"user_id": "7"},
                    {"page_id": 2.5},
                    {"page_id": 2**63},
                    {"session_id": 7},
                )
            ),
        )
        payload = rng.choice(
            [payload] * 8
            + [
                json.dumps({"client": {"build": 1}, **row}),
                rng.choice(malformed_payloads),
            ]
        )
        messages.append(
            {"message_id": message_id, "received_at": received_at, "payload": payload}
        )
    return sorted(
        messages + rng.choices(messages, k=40),
        key=lambda message: message["received_at"],
    )
