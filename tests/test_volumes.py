"""Tests for the shuffle volume and task sizes of the expensive analyses."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, expr

from footfall import schemas
from footfall.analytics import pages, quality, segments
from footfall.estimates import lookalikes
from footfall.graphs import journeys
from footfall.jobs.action_table import NormalizedLog, erase_users
from footfall.models import anomalies
from footfall.operators import keys
from footfall.operators.sieve import apply_bloom_filter
from footfall.plans.tasks import Task
from footfall.sources.stored import DatePartitionedTable
from footfall.spark import bounded_task_size, temporary_settings
from tests import shop
from tests.compare import assert_same_rows
from tests.work import record_metrics

ACTIONS, SESSIONS, ID_LENGTH = 30_000, 500, 1024


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Build a synthetic log of interleaved sessions with very long IDs, a third of them on guest account 0."""
    session_expr = f"id % {SESSIONS}"
    id_parts = ", ".join(
        f"sha2(concat({session_expr}, ' {part}'), 512)"
        for part in range(ID_LENGTH // 128)
    )
    actions_df = spark.range(ACTIONS, numPartitions=1).selectExpr(
        "'2024-01-01'",
        f"if({session_expr} % 3 = 0, 0, {session_expr})",
        f"concat({id_parts})",
        "pmod(xxhash64(id), 10)",
        f"string(TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id DIV {SESSIONS}))",
        "concat('word ', pmod(xxhash64(id, 1), 40))",
        "pmod(xxhash64(id, 2), 3)",
        "pmod(xxhash64(id, 3), 1000)",
        *["if(id < 100, '1', NULL)"] * 4,
    )
    path = str(tmp_path_factory.mktemp("volumes") / "log")
    actions_df.toDF(*schemas.ACTIONS.names).write.parquet(path)
    return spark.read.parquet(path)


def make_profiles(spark, count: int):
    return shop.make_df(
        spark,
        [{"user_id": user, "age": user % 90} for user in range(1, count + 1)],
        schemas.USERS,
    )


@contextmanager
def record_without_auto_broadcast(spark):
    """Record execution metrics for a block with automatic broadcast joins disabled."""
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), record_metrics(spark) as metrics:
        yield metrics


def test_audit_aggregates_actions_before_joining_users(spark, log, request):
    # The users table is small enough to broadcast at planning time, but treated as too large at runtime.
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), record_metrics(spark) as metrics:
        (audit_row,) = quality.audit(log, make_profiles(spark, SESSIONS)).collect()
    assert (audit_row.actions, audit_row.repeats, audit_row.unknown_user) == (
        ACTIONS,
        0,
        10_020,
    )
    assert metrics.most_rows_in_a_reducer() < ACTIONS / 5


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 9000, 3).selectExpr("int(id) AS id")
    filtered_ids = {
        row_id
        for (row_id,) in apply_bloom_filter(spark.range(9000), keys_df, "id").collect()
    }
    assert filtered_ids >= set(range(0, 9000, 3)) and len(filtered_ids) < 3060


def test_bounded_task_size_temporarily_scales_shuffle_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with bounded_task_size(spark, rows=300_000_000):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "300"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_date_partitioned_load_shuffles_log_once(spark, log, tmp_path):
    normalized_log = NormalizedLog(spark, str(tmp_path))
    with record_without_auto_broadcast(spark) as metrics:
        normalized_log.load(log)
    assert normalized_log.actions().count() == ACTIONS
    assert metrics.rows_shuffled() < 1.1 * ACTIONS


def test_load_writers_use_no_sort_memory_with_many_date_partitions(
    spark, log, tmp_path
):
    day_offset_expr = "if(click_product_id < 900, 0, int(click_product_id))"
    multi_date_df = log.withColumn(
        "date", expr(f"string(DATE '2024-01-01' + {day_offset_expr})")
    )
    normalized_log = NormalizedLog(spark, str(tmp_path))
    with record_without_auto_broadcast(spark) as metrics:
        normalized_log.load(
            multi_date_df.withColumn(
                "action_time", expr("if(page_id < 5, action_time, NULL)")
            )
        )
    assert metrics.most_bytes_held_by_a_writer() == 0
    assert (
        normalized_log.actions().count() + normalized_log.quarantine().count()
        == ACTIONS
    )
    assert len(normalized_log.table.pieces()) == 101


def test_append_spreads_duplicates_from_one_input_partition_across_map_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "footfall.sources.stored._ROWS_PER_SCRATCH_FILE", 1000, raising=False
    )
    duplicates_df = spark.range(ACTIONS, numPartitions=1).selectExpr(
        "array('2024-01-01', NULL, '', '2024-1-2')[id % 4] AS date",
        "if(id % 3 = 0, NULL, '') AS text",
    )
    table = DatePartitionedTable(spark, str(tmp_path), "date string, text string")
    with record_without_auto_broadcast(spark) as metrics:
        table.append(duplicates_df)
    assert metrics.most_rows_shuffled_by_a_task() < ACTIONS / 5
    assert_same_rows(table.read().collect(), duplicates_df.collect())


def test_erase_users_does_not_shuffle_other_users_actions(spark, log, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), schemas.ACTIONS)
    table.append(log)
    with record_without_auto_broadcast(spark) as metrics:
        counts = erase_users(table, make_profiles(spark, 2)).collect()
    assert counts == [("2024-01-01", ACTIONS, 120, ACTIONS - 120)]
    assert metrics.rows_shuffled() < ACTIONS


def test_erase_users_does_not_buffer_other_users_actions_during_rewrite(
    spark, log, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path), schemas.ACTIONS)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        table.append(log)
    with record_without_auto_broadcast(spark) as metrics:
        counts = erase_users(table, make_profiles(spark, 2)).collect()
    assert counts == [("2024-01-01", ACTIONS, 120, ACTIONS - 120)]
    assert metrics.most_bytes_held_by_a_writer() < ACTIONS * ID_LENGTH / 4


def test_page_flow_shuffles_short_sessions_once_into_bounded_partitions(
    spark, log, monkeypatch
):
    monkeypatch.setattr(pages, "VIEWS_PER_PARTITION", ACTIONS // 30, raising=False)
    tasks = [Task(1, "2024-01-01", page_flow=(1, 2, 3))]
    with record_without_auto_broadcast(spark) as metrics:
        first_step, *_ = sorted(
            pages.compute_flow_conversion(
                log, make_profiles(spark, SESSIONS), tasks
            ).collect()
        )
    assert first_step.path_count == log.filter("user_id > 0 AND page_id = 1").count()
    assert (
        metrics.rows_shuffled() < 1.2 * ACTIONS
        and metrics.rows_fetched() < 1.2 * ACTIONS
    )
    assert metrics.most_rows_in_a_reducer() < ACTIONS / 12


def test_replay_detection_does_not_shuffle_sessions_below_min_length(spark, log):
    short_sessions_df = log.withColumn(
        "session_id",
        expr("concat(left(session_id, 32), ' ', second(action_time) DIV 9)"),
    )
    replayed_rows = [
        shop.action(session, "2024-01-01 10:00:00", click_product_id=n)
        for session in "ab"
        for n in range(10)
    ]
    with record_without_auto_broadcast(spark) as metrics:
        pairs = lookalikes.find_replayed_sessions(
            short_sessions_df.union(shop.make_df(spark, replayed_rows))
        ).collect()
    assert pairs == [("a", "b", 10, 1.0)]
    assert metrics.rows_shuffled() < ACTIONS / 5


def test_anomaly_scoring_does_not_shuffle_session_id_per_action(spark, log):
    with record_without_auto_broadcast(spark) as metrics:
        scored_sessions = anomalies.scores(log).select("session_id").collect()
    assert sorted(scored_sessions) == sorted(
        log.select("session_id").distinct().collect()
    )
    assert metrics.bytes_shuffled() < ACTIONS * ID_LENGTH / 2


def test_surrogate_key_retries_on_hash_collision(spark, monkeypatch):
    # Stub the hash so that all keys collide on the first attempt.
    monkeypatch.setattr(keys, "_digest", lambda key, seed: col(key) * seed)
    ids_df = spark.range(5)
    assert ids_df.select(keys.surrogate_key(ids_df, "id")).distinct().count() == 5


def test_sequence_mining_does_not_shuffle_session_id_per_click(spark, log):
    with record_without_auto_broadcast(spark) as metrics:
        sequences = journeys.mine_category_sequences(log).collect()
    assert sorted(row.length for row in sequences) == [2] * 6 + [3] * 6
    assert metrics.bytes_shuffled() < ACTIONS * ID_LENGTH / 2


def test_segment_search_does_not_shuffle_session_id_per_keyword(spark, log):
    with record_without_auto_broadcast(spark) as metrics:
        top_segments = segments.find_buying_segments(
            log, make_profiles(spark, SESSIONS), count=5
        ).collect()
    assert sorted(row.rank for row in top_segments) == [1, 2, 3, 4, 5]
    assert metrics.bytes_shuffled() < ACTIONS * ID_LENGTH / 2
