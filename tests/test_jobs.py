"""Test idempotency, crash recovery and failure handling in the write jobs."""

from __future__ import annotations

import shutil
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, lit

from footfall import schemas
from footfall.jobs import queries, release
from footfall.jobs.action_table import (
    FeedArchive,
    NormalizedLog,
    IncompleteErasureError,
    erase_users,
)
from footfall.jobs.session_table import SessionTable
from footfall.jobs.user_table import UserTable
from footfall.sources.jdbc import Database
from footfall.sources.stored import DatePartitionedTable
from footfall.sources.tables import Tables
from footfall.statements import load_statements
from tests import shop
from tests.compare import assert_matches_statement, assert_same_rows, connect
from tests.crashes import run_until_crash
from tests.shop import action

STATEMENTS = load_statements()


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def database(spark, tables):
    database = Database.for_trial(spark)
    database.append(tables.tasks(), "task")
    return database


def cast_action_time_to_string(actions):
    return actions.withColumn("action_time", col("action_time").cast("string"))


def test_normalization_preserves_all_rows_and_is_idempotent(spark, tables, tmp_path):
    log = NormalizedLog(spark, str(tmp_path / "once"))
    assert run_until_crash(lambda: log.load(tables.actions()), commits=1)
    log.load(tables.actions())
    assert_matches_statement(
        cast_action_time_to_string(log.actions()),
        STATEMENTS["normalize_actions"],
        tables.folder,
    )
    assert log.actions().count() + log.quarantine().count() == tables.actions().count()
    assert log.quarantine().exceptAll(tables.actions()).isEmpty()

    second_log = NormalizedLog(spark, str(tmp_path / "twice"))
    with pytest.raises(Exception, match="unreadable action_time"):
        second_log.load(tables.actions(), fail_on_bad_time=True)
    assert second_log.actions().isEmpty()
    second_log.load(log.actions(), fail_on_bad_time=True)
    assert_same_rows(second_log.actions().collect(), log.actions().collect())


def test_reloading_messages_creates_no_duplicates(spark, tables, tmp_path):
    def make_load_job(messages):
        return lambda: FeedArchive(spark, str(tmp_path)).load(messages)

    assert run_until_crash(
        make_load_job(tables.feed().filter("message_id < 200")), commits=1
    )
    make_load_job(tables.feed().filter("message_id > 100"))()
    make_load_job(tables.feed())()
    archived_messages = cast_action_time_to_string(
        FeedArchive(spark, str(tmp_path)).messages()
    )
    assert_matches_statement(
        archived_messages, STATEMENTS["ingest_action_feed"], tables.folder
    )


def test_daily_merge_is_order_independent_and_idempotent_across_restarts(
    spark, tables, tmp_path
):
    def merge():
        table = SessionTable(spark, str(tmp_path))
        table.initialise(tables.actions())
        table.merge_day(tables.feed(), "2024-02-27")
        table.merge_all_days(tables.feed())

    assert run_until_crash(merge, commits=2)
    committed_rows = SessionTable(spark, str(tmp_path)).read().collect()
    assert run_until_crash(merge, commits=0)
    assert_same_rows(
        SessionTable(spark, str(tmp_path)).read().collect(), committed_rows
    )
    merge()
    assert_matches_statement(
        SessionTable(spark, str(tmp_path)).read(),
        STATEMENTS["merge_session_table"],
        tables.folder,
    )


def test_user_upsert_handles_late_and_duplicate_updates(spark, tables, tmp_path):
    table = UserTable(spark, str(tmp_path))
    is_recent = expr("changed_at >= TIMESTAMP_NTZ '2024-01-20'")
    table.initialise(tables.users())
    assert_same_rows(
        table.read().drop("update_id").union(table.set_aside.read()).collect(),
        tables.users().collect(),
    )
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        table.apply(tables.user_updates().filter(batch_filter))
    table.initialise(tables.users())
    assert_matches_statement(
        table.read(), STATEMENTS["upsert_user_info"], tables.folder
    )


ERASED_ROWS = [
    action("theirs", "2024-01-01 10:00:00", user=7),
    action("theirs", "2024-01-02 10:00:00", user=None),
    action("theirs", "2024-01-02 bad time", user=None),
    action("other device", "2024-01-03 bad time", user=7),
    action("other device", "2024-01-03 10:00:00", user=None),
    action(None, "2024-01-03 10:00:00", user=7, date=None),
]
KEPT_ROWS = [
    action("theirs", "2024-01-02 11:00:00", user=8),
    action(None, "2024-01-03 10:00:00", user=None, date=""),
    action("someone else", "2024-01-04 10:00:00", user=None),
]


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_erasure_retried_after_crash_produces_same_log(spark, tmp_path, commits):
    def erase():
        erase_users(
            NormalizedLog(spark, str(tmp_path)).table, spark.range(7, 8).toDF("user_id")
        )

    NormalizedLog(spark, str(tmp_path)).load(
        shop.make_df(spark, ERASED_ROWS + KEPT_ROWS)
    )
    assert run_until_crash(erase, commits)
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase()
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)

    log = NormalizedLog(spark, str(tmp_path))
    assert_same_rows(
        cast_action_time_to_string(log.actions()).union(log.quarantine()).collect(),
        shop.make_df(spark, KEPT_ROWS).collect(),
    )
    assert spark.read.parquet(
        *map(str, tmp_path.glob("version=*/**/*.parquet"))
    ).count() == len(KEPT_ROWS)


def test_erasure_purges_rows_from_disk_and_skips_unaffected_partitions(spark, tmp_path):
    log = DatePartitionedTable(spark, str(tmp_path), schemas.ACTIONS)
    log.append(shop.make_df(spark, ERASED_ROWS + KEPT_ROWS))
    unaffected_files = list(tmp_path.glob("*/date=2024-01-04/*.parquet"))
    erase_users(log, spark.range(7, 8).toDF("user_id"))
    assert list(tmp_path.glob("*/date=2024-01-04/*.parquet")) == unaffected_files
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == len(
        KEPT_ROWS
    )


def test_erasure_keeps_duplicate_and_malformed_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    dates = [f"2024-03-{day:02d}" for day in range(1, 32)] + [None, "", "2024-3-1"]
    erased_rows = [
        action("theirs", "2024-03-01 10:00:00", user, date=date)
        for date in dates
        for user in (7, None)
    ]
    retained_rows = [
        action(session, "bad time", None, date=date)
        for date in dates
        for session in (None, "", "", "other")
    ]
    log = DatePartitionedTable(spark, str(tmp_path), schemas.ACTIONS)
    log.append(shop.make_df(spark, erased_rows + retained_rows))

    def mark_all_as_candidates(df, *_):
        return df.withColumn("may_match", lit(True))

    with mock.patch(
        "footfall.jobs.action_table.with_may_match", mark_all_as_candidates
    ):
        counts = erase_users(log, spark.range(7, 8).toDF("user_id"))
    assert_same_rows(counts.collect(), [(date, 6, 2, 4) for date in dates])
    assert_same_rows(log.read().collect(), shop.make_df(spark, retained_rows).collect())


def test_release_below_min_group_size_is_not_published(spark, tables, tmp_path):
    target = release.release_table(spark, str(tmp_path))

    def skip_generalization(profile_groups, *_):
        return profile_groups.select(
            "profile", release._mask_attributes(0).alias("shown")
        )

    with mock.patch.object(release, "_generalize", skip_generalization), pytest.raises(
        release.DisclosureError
    ):
        release.publish(tables.actions(), tables.users(), target)
    assert not list(tmp_path.iterdir())
