"""Test query plans for scan counts, shuffle behaviour and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from footfall import schemas
from footfall.analytics import (
    audience,
    catalogue,
    pages,
    purchases,
    quality,
    search,
    traffic,
)
from footfall.catalog import queries
from footfall.jobs.action_table import NormalizedLog, erase_users
from footfall.plans import sessions
from footfall.plans.tasks import Task
from footfall.sources.scratch import materialize, scratch_path
from footfall.sources.tables import Tables
from footfall.spark import temporary_settings
from tests import shop
from tests.work import record_metrics

DECLARED_PLANS = {
    name: query
    for name, query in queries().items()
    if re.search("plans|analytics", query.__module__)
}


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize("name", DECLARED_PLANS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, name):
    with record_metrics(spark) as metrics:
        result_df = DECLARED_PLANS[name](spark, small_dir)
    plan = "".join([explain_plan(result_df), *metrics.operators()])
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("page_transitions", 1),
        ("page_engagement", 1),
        ("keyword_refinements", 1),
        ("normalize_actions", 1),
        ("derive_product_catalogue", 1),
        ("top_paths_to_order", 2),
        ("category_order_attribution", 2),
        ("session_anomaly_scores", 2),
    ],
)
def test_action_log_scan_count_across_all_query_jobs(spark, small_dir, name, scans):
    with record_metrics(spark) as metrics:
        queries()[name](spark, small_dir).collect()
    assert (
        sum("user_visit_action" in operator for operator in metrics.operators())
        == scans
    )


def test_tasks_with_same_date_range_do_not_duplicate_page_views(spark, small_dir):
    tables = Tables(spark, small_dir)
    tasks = [Task(task_id, "2024-01-02", "2024-01-25") for task_id in range(5)]
    single_task_rows, multi_task_rows = (
        pages.select_task_page_views(tables.actions(), tables.users(), subset).count()
        for subset in (tasks[:1], tasks)
    )
    assert single_task_rows == multi_task_rows > 0


@pytest.fixture(scope="module")
def hot_log(spark, tmp_path_factory):
    """Build a synthetic skewed log: a third of the rows are in one session and another third duplicate a single row."""
    base_df = spark.range(33_000).selectExpr(
        "'2024-01-01'",
        "id DIV 110",
        "md5(string(id DIV 11))",
        "pmod(xxhash64(id), 10)",
        "string(TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(id DIV 11 % 24), 0, pmod(hash(id), 3600)))",
        "if(id % 4 = 0, concat('word ', id % 11), NULL)",
        *(f"if(id % 4 = 1, pmod(xxhash64(id, {salt}), 100), NULL)" for salt in (1, 2)),
        *(
            f"if(id % 4 = {action_type}, string(pmod(xxhash64(id, 3), 100)), NULL)"
            for action_type in (2, 2, 3, 3)
        ),
    )
    base_df = base_df.toDF(*schemas.ACTIONS.names)
    time_expr = "string(TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, pmod(hash(*), 365 * 86400)))"
    other_columns = "* EXCEPT (user_id, session_id, action_time)"
    hot_session_df = base_df.selectExpr(
        other_columns,
        "0L AS user_id",
        "'endless' AS session_id",
        f"{time_expr} AS action_time",
    )
    duplicates_df = base_df.selectExpr(
        "date",
        "1L",
        "'stuck'",
        "1L",
        "'2024-01-01 10:00:00'",
        "'cake'",
        "1L",
        "1L",
        "'1'",
        "'1'",
        "'1'",
        "'1'",
    )
    path = str(tmp_path_factory.mktemp("hot") / "log")
    base_df.unionByName(hot_session_df).union(duplicates_df).write.parquet(path)
    return spark.read.parquet(path)


def page_flow(log: DataFrame) -> DataFrame:
    users_df = shop.make_df(
        log.sparkSession,
        [{"user_id": user_id} for user_id in range(300)],
        schemas.USERS,
    )
    return pages.compute_flow_conversion(
        log, users_df, [Task(1, "2024-01-01", page_flow=(1, 1, 2))]
    )


def page_flow_of_other_users(log: DataFrame) -> DataFrame:
    return page_flow(log.withColumn("user_id", expr("if(user_id < 2, NULL, user_id)")))


def normalize_and_erase_users(log: DataFrame) -> DataFrame:
    normalized_log = NormalizedLog(
        log.sparkSession, scratch_path(log.sparkSession, "test")
    )
    normalized_log.load(
        log.withColumn(
            "date", expr("string(DATE '2024-01-01' + pmod(hash(action_time), 30))")
        )
    )
    return erase_users(
        normalized_log.table, log.sparkSession.range(2, 50).toDF("user_id")
    )


@pytest.mark.parametrize(
    "analysis",
    [
        sessions.summarize_sessions,
        quality.detect_crawlers,
        traffic.sessionize_by_inactivity,
        audience.build_activity_profiles,
        catalogue.get_top_sessions_per_category,
        purchases.compute_funnel,
        purchases.match_payments,
        purchases.attribute_payments_to_searches,
        pages.compute_page_engagement,
        search.compute_keyword_performance,
        page_flow,
        page_flow_of_other_users,
        normalize_and_erase_users,
    ],
)
def test_hot_keys_do_not_cause_reducer_skew(spark, hot_log, analysis):
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_settings), record_metrics(spark) as metrics:
        materialize(analysis(hot_log), "test")
    assert 0 < metrics.most_rows_in_a_reducer() < 0.15 * hot_log.count()
