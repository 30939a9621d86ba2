"""Check that approximate results are within their documented error bounds of the exact results."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from footfall import schemas
from footfall.estimates import distributions, queries, reach
from footfall.functions.buckets import BUCKETS
from tests import shop
from tests.compare import run_sql, run_statement


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(actual, expected) -> None:
    """Assert that each row's key and count match exactly and its two estimates are within tolerance."""
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    for actual_row, expected_row in zip(sorted(actual), sorted(expected)):
        for estimate, exact in zip(actual_row[2:], expected_row[2:], strict=True):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_category_reach(spark, data_dir):
    assert_close(
        queries.approx_category_reach(spark, data_dir).collect(),
        run_statement(data_dir, "exact_category_reach"),
    )


def test_task_reach(spark, data_dir):
    assert_close(
        queries.approx_task_reach(spark, data_dir).collect(),
        run_statement(data_dir, "exact_task_reach"),
    )


def test_reprocessing_date_overwrites_daily_summary(spark, tmp_path):
    summaries = reach.DailySummaries(spark, str(tmp_path))
    summaries.update(
        shop.make_df(
            spark, [shop.action("a", "2024-01-01"), shop.action("a", "2024-01-02")]
        )
    )
    summaries.update(
        shop.make_df(
            spark,
            [shop.action("a", "2024-01-02"), shop.action("b", "2024-01-02", user=None)],
        )
    )
    tasks = shop.make_df(
        spark, [{"task_id": 1, "task_param": shop.task_param()}], schemas.TASKS
    )
    assert summaries.for_tasks(tasks).collect() == [(1, 3, 1, 2)]


def test_audience_overlap(spark, data_dir):
    audiences = {
        category: set(users)
        for category, users in run_statement(data_dir, "category_audiences")
    }
    actual = queries.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == list(
        itertools.combinations(sorted(audiences), 2)
    )
    for a, b, approx_union, approx_overlap in actual:
        exact_union = len(audiences[a] | audiences[b])
        tolerance = max(2, 0.06 * len(audiences[a] | audiences[b]))
        assert (
            abs(approx_union - exact_union) <= tolerance
            and abs(approx_overlap - len(audiences[a] & audiences[b])) <= tolerance
        )
        assert 0 <= approx_overlap <= approx_union


def test_sketches_stay_accurate_at_high_cardinality(spark):
    clicks = spark.range(600_000).selectExpr(
        "id % 2 AS click_category_id",
        "id DIV 2 + id % 2 * 200000 AS user_id",
        "string(id) AS session_id",
    )
    ((_, _, approx_union, approx_overlap),) = reach.estimate_audience_overlap(
        clicks
    ).collect()
    assert approx_union == pytest.approx(
        500_000, rel=0.06
    ) and approx_overlap == pytest.approx(100_000, abs=30_000)
    assert_close(
        reach.estimate_category_reach(clicks).collect(),
        [(category, 300_000, 300_000, 300_000) for category in (0, 1)],
    )


def test_session_quantiles(spark, data_dir):
    lengths = {
        city: {"visit_length": visit_lengths, "step_length": step_lengths}
        for city, visit_lengths, step_lengths in run_statement(
            data_dir, "sorted_lengths_by_city"
        )
    }
    actual = queries.approx_session_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 6 * len(lengths)
    for city, measure, percentile, size, estimate in actual:
        min_rank = math.floor(size * (percentile - 0.5) / 100)
        max_rank = math.ceil(size * (percentile + 0.5) / 100)
        assert (
            size == len(lengths[city][measure])
            and estimate in lengths[city][measure][max(min_rank - 1, 0) : max_rank]
        )


def assert_heavy_hitters(actual, counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {keyword for keyword, count in counts.items() if count >= total / 1000} <= {
        row.keyword for row in actual
    }
    for keyword, searches, total_searches in actual:
        assert total_searches == total and counts[keyword] >= total / 2000 >= abs(
            searches - counts[keyword]
        )


def test_frequent_keywords(spark, data_dir):
    counts = run_statement(data_dir, "exact_keyword_counts")
    assert_heavy_hitters(
        queries.approx_frequent_keywords(spark, data_dir).collect(), dict(counts)
    )


def test_frequent_keywords_with_long_tail_distribution(spark):
    searches = spark.range(400_000).selectExpr(
        "string(if(id % 4 = 0, floor(sqrt(id)), -id)) AS search_keyword"
    )
    counts = dict(searches.groupBy("search_keyword").count().collect())
    skewed_searches = searches.union(
        searches.filter(col("search_keyword").isin("200", "400", "600"))
    )
    counts.update({keyword: 2 * counts[keyword] for keyword in ("200", "400", "600")})
    actual = distributions.estimate_frequent_keywords(skewed_searches).collect()
    assert actual
    assert_heavy_hitters(actual, counts)


def test_sampled_report(spark, medium_dir):
    share_exprs = ", ".join(f"avg(({bucket.condition})::INT)" for bucket in BUCKETS)
    ((total, *exact_shares),) = run_sql(
        medium_dir, f"SELECT count(*), {share_exprs} FROM sessions"
    )
    actual = {
        (row.measure, row.bucket): row
        for row in queries.approx_session_report(spark, medium_dir).collect()
    }
    for bucket, exact_share in zip(BUCKETS, exact_shares, strict=True):
        _, _, sample_size, share = actual[bucket.measure, bucket.label]
        assert abs(sample_size - total / 10) <= 1.2 * math.sqrt(total) + 1
        assert (
            abs(share - exact_share)
            <= 4 * math.sqrt(exact_share * (1 - exact_share) / sample_size)
            + 4 / sample_size
        )


def test_similar_users(spark, data_dir):
    clicks = run_statement(data_dir, "category_clicks")
    (users, rows), (categories, columns) = (
        np.unique(ids, return_inverse=True) for ids in zip(*clicks)
    )
    vectors = np.zeros((len(users), len(categories)))
    np.add.at(vectors, (rows, columns), 1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T - 9 * np.eye(len(users))
    user_index = {user: i for i, user in enumerate(users)}
    sorted_cosines = -np.sort(-cosines, axis=1)

    actual = queries.approx_similar_users(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (user, rank) for user in users for rank in range(1, 6)
    ]
    assert all(
        abs(
            row.similarity
            - cosines[user_index[row.user_id], user_index[row.neighbour_id]]
        )
        < 1e-9
        for row in actual
    )
    assert sum(
        row.similarity >= sorted_cosines[user_index[row.user_id], row.rank - 1] - 0.05
        for row in actual
    ) >= 0.9 * len(actual)


def test_replayed_sessions(spark, data_dir):
    actual = queries.approx_replayed_sessions(spark, data_dir).collect()
    exact_pairs = set(run_statement(data_dir, "exact_replayed_sessions"))
    assert (
        set(actual) <= exact_pairs
        and len(set(actual)) == len(actual) >= 0.9 * len(exact_pairs) > 0
    )
