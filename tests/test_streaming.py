"""Test that streams match their reference SQL regardless of micro-batch boundaries or crashes at any write."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall import schemas
from footfall.plans.tasks import Task, load_task
from footfall.sources.tables import ACTION_TABLE, FEED_TABLE, Tables
from footfall.spark import temporary_settings
from footfall.statements import load_statements
from footfall.streaming.alerts import ClickFloodAlerts, UnpaidOrders
from footfall.streaming.ingest import FeedIngest
from footfall.streaming.job import LateInputError
from footfall.streaming.live import replay
from footfall.streaming.sessions import LiveReport, LiveSessions, LiveVisits
from footfall.streaming.trends import CategoryTrend, CityTraffic, TopKeywords
from tests import shop
from tests.compare import run_sql, assert_matches_statement, assert_same_rows
from tests.crashes import run_until_crash

STATEMENTS = load_statements()

# Stream name -> (source table, job class, function returning the job's extra arguments).
STREAMS = {
    "stream_action_ingest": (FEED_TABLE, FeedIngest, lambda tables: ()),
    "stream_inactivity_visits": (FEED_TABLE, LiveVisits, lambda tables: ()),
    "stream_category_trend": (FEED_TABLE, CategoryTrend, lambda tables: ()),
    "stream_top_keywords": (FEED_TABLE, TopKeywords, lambda tables: ()),
    "stream_unpaid_orders": (FEED_TABLE, UnpaidOrders, lambda tables: ()),
    "stream_session_rollup": (ACTION_TABLE, LiveSessions, lambda tables: ()),
    "stream_session_report": (
        ACTION_TABLE,
        LiveReport,
        lambda tables: (load_task(tables.tasks(), 1), tables.users()),
    ),
    "stream_city_traffic": (
        ACTION_TABLE,
        CityTraffic,
        lambda tables: (tables.users(),),
    ),
    "stream_click_flood_alerts": (ACTION_TABLE, ClickFloodAlerts, lambda tables: ()),
}


class FileStreamSource:
    """A streaming source table that receives Parquet files one at a time."""

    def __init__(self, spark, folder: Path, table: str):
        self._files = folder / f"{table}.parquet"
        self._files.mkdir()
        tables = Tables(spark, str(folder))
        self.stream = (
            tables.feed_stream() if table == FEED_TABLE else tables.action_stream()
        )

    def deliver(self, arrow_table) -> None:
        pq.write_table(
            arrow_table, self._files / f"{len(list(self._files.iterdir()))}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batch_boundaries_and_crashes(
    spark, awkward_dir, tmp_path, name
):
    table, job_class, get_job_args = STREAMS[name]
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    source = FileStreamSource(spark, tmp_path, table)

    def run_job():
        return job_class(
            spark, str(tmp_path / "job"), *get_job_args(Tables(spark, awkward_dir))
        ).catch_up(source.stream)

    batch_size = len(rows) // 4 + 1
    for batch_index in range(4):
        source.deliver(rows.slice(batch_index * batch_size, batch_size))
        if batch_index == 1:
            assert run_until_crash(run_job, commits=0)
            while run_until_crash(run_job, commits=1):
                pass
        result_df = run_job()
    assert not result_df.isEmpty()
    assert_matches_statement(result_df, STATEMENTS[name], awkward_dir)


def test_redelivered_messages_are_deduplicated_regardless_of_delay(
    spark, awkward_dir, tmp_path
):
    messages = pq.read_table(f"{awkward_dir}/{FEED_TABLE}.parquet")
    source = FileStreamSource(spark, tmp_path, FEED_TABLE)
    job = FeedIngest(spark, str(tmp_path / "job"))
    for batch in (messages, messages.slice(0, 50)):
        source.deliver(batch)
        counts = job.catch_up(source.stream).groupBy().sum().first()
    assert (
        counts[0] == len(messages["message_id"].unique())
        and sum(counts) == len(messages) + 50
    )
    assert_same_rows(
        job.archive.actions.read().select("message_id").collect(),
        run_sql(awkward_dir, "SELECT message_id FROM feed_actions"),
    )


def test_unordered_feed_is_replayed_in_bounded_batches(spark, awkward_dir, tmp_path):
    job = CategoryTrend(spark, str(tmp_path))
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings):
        result_df = replay(
            job, Tables(spark, awkward_dir).feed().repartition(5), delivery_bytes=1
        )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3
    assert_matches_statement(
        result_df, STATEMENTS["stream_category_trend"], awkward_dir
    )


def test_late_feed_file_raises_error_and_is_recorded(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, FEED_TABLE)
    job = CategoryTrend(spark, str(tmp_path / "job"))
    for message_id in (1, 2):
        source.deliver(
            make_live_messages(
                (message_id, 10_000 + message_id, 0, {"click_category_id": 1})
            )
        )
        job.catch_up(source.stream)
    source.deliver(
        make_live_messages(
            (3, 0, 0, {"click_category_id": 1}), (4, 5, 0, {"click_category_id": 1})
        )
    )
    with pytest.raises(LateInputError, match="2 rows"):
        job.catch_up(source.stream)
    assert job.too_late.read().collect() == [(2, 2)]


def test_live_report_batch_reads_only_partitions_of_affected_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, ACTION_TABLE)
    users_df = shop.make_df(spark, [{"user_id": 1}], schemas.USERS)
    job = LiveReport(spark, str(tmp_path / "job"), Task(1, "2024-01-01"), users_df)

    def process_batch(*visits: tuple[str, int]) -> dict:
        rows = [
            shop.action(session_id, f"2024-01-0{day} 10:00:00")
            for session_id, day in visits
        ]
        source.deliver(shop.make_arrow_table(rows, schemas.ACTIONS))
        return dict(
            job.catch_up(source.stream)
            .filter("sessions > 0")
            .select("bucket", "sessions")
            .collect()
        )

    assert process_batch(("over", 1), ("moves back", 5), ("goes on", 7)) == {
        "0s": 3,
        "1_3": 3,
    }
    (pruned_file,) = tmp_path.glob("job/counted/*/date=2024-01-01/*.parquet")
    # Corrupt the file so the batch fails if it reads it.
    pruned_file.write_bytes(b"not Parquet")
    assert process_batch(("moves back", 3), ("goes on", 8)) == {
        "0s": 1,
        "30m": 2,
        "1_3": 3,
    }


def make_live_messages(*actions: tuple[int, int, int, dict]):
    """Build feed messages (user 1 by default) from (ID, event seconds after noon, arrival delay, extra fields)."""
    rows = []
    for message_id, offset_seconds, delay_seconds, extra_fields in actions:
        event_time = datetime(2024, 2, 26, 12) + timedelta(seconds=offset_seconds)
        payload = json.dumps(
            {"user_id": 1, "action_time": str(event_time), **extra_fields}
        )
        rows.append(
            {
                "message_id": message_id,
                "received_at": event_time + timedelta(seconds=delay_seconds),
                "payload": payload,
            }
        )
    return shop.make_arrow_table(rows, schemas.FEED)


def test_visit_is_finalized_only_when_late_actions_cannot_extend_it(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, FEED_TABLE)
    job = LiveVisits(spark, str(tmp_path / "job"))
    source.deliver(make_live_messages((1, 0, 0, {}), (2, 3000, -600, {"user_id": 2})))
    job.catch_up(source.stream)
    assert job.ended.read().isEmpty()

    source.deliver(
        make_live_messages((3, 1800, 600, {}), (4, 3601, 0, {}), (5, 5000, 0, {}))
    )
    visits = (
        job.catch_up(source.stream)
        .filter("user_id = 1")
        .orderBy("start_time")
        .collect()
    )
    assert [(visit.end_time[11:], visit.actions) for visit in visits] == [
        ("12:30:00", 2),
        ("13:23:20", 2),
    ]
    assert job.ended.read().count() == 1


def test_order_is_overdue_only_after_payment_window_and_allowed_lateness(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, FEED_TABLE)
    job = UnpaidOrders(spark, str(tmp_path / "job"))
    batches = [
        ((1, 0, 600, {"pay_product_ids": "1"}), []),
        ((2, 0, 600, {"order_product_ids": "1,2,3"}), []),
        ((3, 2400, 0, {}), []),
        ((4, 1800, 600, {"pay_product_ids": "2"}), []),
        ((5, 1801, 600, {"pay_product_ids": "3"}), [3]),
    ]
    for message, expected_overdue in batches:
        source.deliver(make_live_messages(message))
        job.catch_up(source.stream)
        assert [
            row.product_id for row in job.overdue.read().collect()
        ] == expected_overdue
    assert job.still_waiting().isEmpty()
