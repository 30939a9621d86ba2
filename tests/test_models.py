"""Test the models for held-out accuracy, target leakage and output completeness on edge case data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from footfall.models import anomalies, products, queries, sessions, users
from footfall.sources.tables import Tables
from tests import shop
from tests.compare import run_sql, assert_same_rows, run_statement
from tests.shop import action


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(request, data_dir) -> bool:
    """Return whether the dataset has predictive signal; the tables in `awkward_dir` are pure noise."""
    return data_dir != request.getfixturevalue("awkward_dir")


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_order_propensity(spark, data_dir, has_signal):
    actual = queries.order_propensity(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual], run_statement(data_dir, "propensity_cases")
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        not has_signal
        or area_under_curve(
            [row.ordered for row in actual], [row.score for row in actual]
        )
        >= 0.62
    )


def test_later_session_actions_do_not_leak_into_order_propensity(spark, small_dir):
    tables = Tables(spark, small_dir)
    before = sessions.predict_order_propensity(
        tables.actions(), tables.users(), "2024-02-12"
    ).collect()
    future_orders = shop.make_df(
        spark,
        [
            action(row.session_id, "2030-01-01 0:00:00", user=-1, order_product_ids="1")
            for row in before
        ],
    )
    after = sessions.predict_order_propensity(
        tables.actions().union(future_orders), tables.users(), "2024-02-12"
    ).collect()
    assert_same_rows(after, [(row.session_id, True, row.score) for row in before])


def test_churn(spark, data_dir, has_signal):
    actual = queries.churn_prediction(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual], run_statement(data_dir, "churn_cases")
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        not has_signal
        or area_under_curve(
            [row.churned for row in actual], [row.score for row in actual]
        )
        >= 0.72
    )

    return_visits = shop.make_df(
        spark,
        [action("back", "2024-02-12 0:00:00", user=row.user_id) for row in actual],
    )
    after = users.predict_churn(
        Tables(spark, data_dir).actions().union(return_visits), "2024-02-12"
    ).collect()
    assert_same_rows(
        after, [(row.user_id, row.active_days, False, row.score) for row in actual]
    )


def test_age_estimation(spark, data_dir, has_signal):
    actual = queries.estimate_user_age(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], run_statement(data_dir, "known_ages"))
    assert all(1 <= row.estimated_age <= 119 for row in actual)
    ages, estimates = np.array([row[1:] for row in actual if row.known_age]).T
    assert not has_signal or np.mean((ages - estimates) ** 2) <= 0.8 * ages.var()


def test_known_age_does_not_leak_into_own_estimate(spark, small_dir):
    tables = Tables(spark, small_dir)
    user, _, estimate = (
        users.estimate_ages(tables.actions(), tables.users())
        .where("known_age < 60")
        .first()
    )
    updated_users = tables.users().withColumn(
        "age", when(col("user_id") == user, 110).otherwise(col("age"))
    )
    after = users.estimate_ages(tables.actions(), updated_users).where(
        col("user_id") == user
    )
    assert_same_rows(after.collect(), [(user, 110, estimate)])


def test_age_estimation_uses_rare_categories_at_high_cardinality(spark):
    # Every third user is 20 and the rest are 70. Only the two least-clicked categories are predictive of age.
    accounts = spark.range(90).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 20, 70) AS age"
    )
    common_clicks = spark.range(1100 * 100).selectExpr(
        "1000 + id DIV 1100 AS user_id", "id % 1100 AS click_category_id"
    )
    clicks = common_clicks.union(accounts.selectExpr("user_id", "5000 + age"))
    actual = (
        users.estimate_ages(clicks, accounts).where("known_age IS NOT NULL").collect()
    )
    assert len(actual) == 90 and all(
        abs(row.estimated_age - row.known_age) < 10 for row in actual
    )


def test_segments(spark, data_dir, has_signal):
    actual = queries.session_segments(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual], run_statement(data_dir, "session_measures")
    )
    points, labels = np.log1p([row[1:6] for row in actual]), np.array(
        [row.segment for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(6)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.97
    assert (
        not has_signal
        or distances[labels, np.arange(len(labels))].sum() <= 0.33 * points.size
    )


def test_identical_sessions_share_one_segment(spark):
    actions = shop.make_df(
        spark,
        [
            action(session, "2024-01-01 1:00:00", click_product_id=1)
            for session in "abc"
        ],
    )
    assert {row.segment for row in sessions.segments(actions).collect()} == {0}


def test_next_page_prediction(spark, data_dir):
    transitions = run_statement(data_dir, "page_steps")
    transition_counts = defaultdict(Counter)
    for _, _, page, next_page, is_training in transitions:
        if is_training:
            transition_counts[page][next_page] += 1
    actual = queries.next_page_prediction(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [transition[:4] for transition in transitions if not transition[4]],
    )
    for row in actual:
        counts = transition_counts[row.page_id]
        assert row.predicted_page is not None and counts[row.predicted_page] == max(
            counts.values(), default=0
        )


def test_keyword_categories(spark, data_dir, has_signal):
    def accuracy(rows) -> float:
        return sum(
            row.examples for row in rows if row.label == row.predicted_category
        ) / sum(row.examples for row in rows)

    actual = queries.keyword_category_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual], run_statement(data_dir, "held_out_searches")
    )
    assert all(row.predicted_category is not None for row in actual)
    assert not has_signal or (
        accuracy(actual) >= 0.7
        and accuracy([row for row in actual if not row.seen]) >= 0.6
    )


def test_forecast(spark, data_dir, has_signal):
    counts = Counter(
        {
            (city, hour): count
            for city, hour, count in run_statement(
                data_dir, "sessions_by_city_and_hour"
            )
        }
    )
    start = datetime(2024, 2, 19)
    cities = {city for city, hour in counts if datetime(2024, 1, 1) <= hour < start}
    city_hours = [
        (city, start + timedelta(hours=hour)) for city in cities for hour in range(168)
    ]

    actual = queries.hourly_traffic_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(city, str(hour), counts[city, hour]) for city, hour in city_hours],
    )
    assert all(0 <= row.forecast < math.inf for row in actual)
    seasonal_naive_error = sum(
        (counts[city, hour] - counts[city, hour - timedelta(days=7)]) ** 2
        for city, hour in city_hours
    )
    assert (
        not has_signal
        or sum((row.sessions - row.forecast) ** 2 for row in actual)
        <= 0.6 * seasonal_naive_error
    )


def test_recommendations(spark, data_dir, has_signal):
    train_clicks = defaultdict(set)
    test_clicks = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_training in run_statement(data_dir, "clicked_products"):
        (train_clicks if is_training else test_clicks)[user].add(product)
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    user_counts = Counter(
        product for clicked in train_clicks.values() for product in clicked
    )
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    hits = baseline_hits = 0
    assert recommendations.keys() <= train_clicks.keys()
    for user in train_clicks:
        candidates, rows = [
            product for product in by_popularity if product not in train_clicks[user]
        ], recommendations[user]
        recommended_ids = {row.product_id for row in rows}
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended_ids) == len(rows) and recommended_ids <= set(candidates)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += bool(test_clicks[user] & recommended_ids)
        baseline_hits += bool(test_clicks[user] & set(candidates[:10]))
    assert not has_signal or hits >= 1.2 * baseline_hits


def test_embeddings_cluster_by_category_without_labels(spark, medium_dir):
    actual = products.embeddings(
        Tables(spark, medium_dir).actions().drop("click_category_id")
    ).collect()
    categories = dict(
        run_sql(
            medium_dir,
            "SELECT click_product_id, mode(click_category_id) FROM session_actions GROUP BY 1",
        )
    )
    assert sorted(row.product_id for row in actual) == sorted(
        categories.keys() - {None}
    )
    vectors = np.array([row.embedding for row in actual])
    labels = np.array([categories[row.product_id] for row in actual])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    nearest_neighbours = (
        vectors[:1000] @ vectors.T - 9 * np.eye(1000, len(vectors))
    ).argmax(axis=1)
    assert np.mean(labels[nearest_neighbours] == labels[:1000]) >= 0.5


def test_injected_anomalies_score_in_top_percentile(spark, medium_dir):
    rng = random.Random(2)
    start = datetime(2024, 1, 10, 12)
    injected_rows = [
        action("scraper", start + timedelta(seconds=2 * i), page_id=rng.randrange(3000))
        for i in range(400)
    ]
    injected_rows += [
        action("slow script", start + timedelta(seconds=90 * i), page_id=2000 + i % 3)
        for i in range(25)
    ]
    injected_rows += [
        action(
            "card tester",
            start + timedelta(seconds=5 * i),
            page_id=4,
            pay_product_ids="1",
        )
        for i in range(12)
    ]
    actual = anomalies.scores(
        Tables(spark, medium_dir).actions().union(shop.make_df(spark, injected_rows))
    ).collect()
    top_percentile = sorted(actual, key=lambda row: -row.score)[: len(actual) // 100]
    assert {"scraper", "slow script", "card tester"} <= {
        row.session_id for row in top_percentile
    }


def test_every_session_gets_an_anomaly_score(spark, awkward_dir):
    actual = queries.session_anomaly_scores(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        run_sql(awkward_dir, "SELECT session_id, user_id FROM sessions"),
    )
    assert all(0 <= row.score < math.inf and row.main_signal for row in actual)
