"""Edge case tests for the column expressions."""

from __future__ import annotations

from pyspark.sql.functions import array

from footfall.functions import buckets, clock
from footfall.functions.actions import normalize_keyword, parse_id_list
from footfall.functions.json import parse_json_object
from footfall.sources.literals import literal_table


def evaluate(spark, expression, inputs, column="text") -> dict:
    return dict(
        literal_table(spark, [(text,) for text in inputs], f"{column} string")
        .select(column, expression)
        .collect()
    )


def test_parse_time_is_lenient_but_rejects_invalid_timestamps(spark):
    expected = {
        "2017-04-26 7:05:09.9": "2017-04-26 07:05:09",
        "2024-2-9 1:2:3": "2024-02-09 01:02:03",
        "2024-01-01 10:33:21 +0800": "2024-01-01 10:33:21",
        "2024-02-29 23:59:59Z": "2024-02-29 23:59:59",
        "2024-03-10 02:30:00": "2024-03-10 02:30:00",
        "1969-12-31 23:59:59": "1969-12-31 23:59:59",
        "1582-10-10 00:00:00": "1582-10-10 00:00:00",
        "0001-01-01 00:00:00": "0001-01-01 00:00:00",
        "9999-12-31 23:59:59": "9999-12-31 23:59:59",
    }
    unparseable = (
        *(
            None,
            "",
            "junk",
            "2017-04-26",
            "2017-04-26 07:05",
            "2017-04-26T07:05:09",
            " 2017-04-26 07:05:09",
        ),
        *(
            "2017-02-30 07:05:09",
            "2023-02-29 00:00:00",
            "2017-04-26 24:00:00",
            "2017-04-26 07:05:60",
        ),
        *(
            "2017-04-26 07:05:099",
            "17-04-26 07:05:09",
            "0000-01-01 00:00:00",
            "２０１７-04-26 07:05:09",
        ),
    )
    expected.update(dict.fromkeys(unparseable))
    assert (
        evaluate(
            spark,
            clock.format_time(clock.to_seconds(clock.parse_time("text"))),
            expected,
        )
        == expected
    )


def test_day_hour_and_week_start_before_and_after_epoch(spark):
    epoch_seconds = clock.to_seconds(clock.parse_time("text"))
    parts = array(
        clock.format_day(clock.day_of(epoch_seconds)),
        clock.format_date_hour(epoch_seconds),
        clock.format_day(clock.week_start_day(epoch_seconds)),
    )
    expected = {
        "2024-01-07 23:59:59": ["2024-01-07", "2024-01-07_23", "2024-01-01"],
        "2024-01-08 0:00:00": ["2024-01-08", "2024-01-08_00", "2024-01-08"],
        "1969-12-28 23:59:59": ["1969-12-28", "1969-12-28_23", "1969-12-22"],
    }
    assert evaluate(spark, parts, expected) == expected


def test_parse_id_list_drops_invalid_and_duplicate_ids(spark):
    expected = {
        "1,2,1": [1, 2],
        " 07 ,7,, 8": [7, 8],
        "x1,1x,-1,+1,1.0,1 2,\t3,4\n,null,٣": [],
        f"{'9' * 18},{'9' * 19}": [10**18 - 1],
        "": [],
        None: None,
    }
    assert evaluate(spark, parse_id_list("text"), expected) == expected


def test_normalize_keyword_changes_only_case_and_whitespace(spark):
    expected = {
        " Hot\t\r\n　POT ": "hot pot",
        "CAFÉ": "café",
        "café": "café",
        "a b": "a b",
        " \n": "",
    }
    assert (
        evaluate(spark, normalize_keyword(), expected, column="search_keyword")
        == expected
    )


def test_parse_json_object_requires_entire_input_to_be_one_object(spark):
    valid = (
        '{"n": 1}',
        ' {"n": null, "other": [1]}\n',
        "{}",
        '{"_marker": "x", "_corrupt": 1, "value": []}',
    )
    wrong_type = (
        '{"n": "1"}',
        '{"n": 1.0}',
        '{"n": 9223372036854775808}',
        '{"n": true}',
    )
    invalid = (
        None,
        "",
        "null",
        "1",
        "[]",
        '[{"n": 1}]',
        '{"n": 1',
        "{'n': 1}",
        '{"x": NaN}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{},{}]}",
        "{}}}",
        '{},"x":{}',
        '{},"value":{}',
        '1,"x":{}',
    )
    parsed = parse_json_object("text", "n: bigint")
    actual = evaluate(
        spark,
        array(parsed["is_object"], parsed["is_typed"]),
        (*valid, *wrong_type, *invalid),
    )
    assert actual == {
        **dict.fromkeys(valid, [True, True]),
        **dict.fromkeys(wrong_type, [True, False]),
        **dict.fromkeys(invalid, [False, False]),
    }


def test_bucket_boundaries(spark):
    boundaries = {
        "visit_length": {
            "0s": [0],
            "1s_3s": [1, 3],
            "4s_6s": [4, 6],
            "7s_9s": [7, 9],
            "10s_30s": [10, 30],
            "30s_60s": [31, 60],
            "1m_3m": [61, 180],
            "3m_10m": [181, 600],
            "10m_30m": [601, 1800],
            "30m": [1801, 10**10],
        },
        "step_length": {
            "1_3": [1, 3],
            "4_6": [4, 6],
            "7_9": [7, 9],
            "10_30": [10, 30],
            "30_60": [31, 60],
            "60": [61],
        },
    }
    rows = [
        (measure, label, value, value)
        for measure in boundaries
        for label in boundaries[measure]
        for value in boundaries[measure][label]
    ]
    sessions = literal_table(
        spark,
        rows,
        "about string, expected string, visit_length bigint, step_length bigint",
    )
    bucket_counts = (
        sessions.groupBy(sessions.columns)
        .agg(*buckets.bucket_counters())
        .select("*", buckets.unpivot_counters())
    )
    assigned_buckets = bucket_counts.filter("measure = about AND sessions = 1").select(
        "measure", "bucket", "visit_length", "step_length"
    )
    assert sorted(assigned_buckets.collect()) == sorted(rows)
