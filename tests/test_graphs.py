"""Compare the graph analyses with brute-force reference implementations over session paths."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.graphs import journeys, queries
from footfall.sources.tables import Tables
from tests import shop
from tests.compare import run_sql, assert_same_rows, get_session_paths
from tests.shop import action


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def product_links(data_dir: str) -> tuple[list[int], Counter]:
    paths = [path for path, _ in get_session_paths(data_dir, "click_product_id")]
    edges = Counter(
        (a, b) for path in paths for a, b in itertools.pairwise(path) if a != b
    )
    return sorted({product for path in paths for product in path}), edges


def order_probabilities(
    paths: list[tuple[list[int], bool]], removed_state: int | None = None
) -> dict:
    """Return the probability of reaching an order from each state within 2^40 Markov chain steps."""
    transitions = [
        pair
        for path, has_order in paths
        for pair in itertools.pairwise(
            ["start", *path, "order" if has_order else "exit"]
        )
    ]
    state_index = {
        state: i
        for i, state in enumerate(
            {"order", "exit", *(source for source, _ in transitions)}
        )
    }
    counts = np.zeros((len(state_index), len(state_index)))
    for source, target in [*transitions, ("order", "order"), ("exit", "exit")]:
        counts[
            state_index[source],
            state_index["exit" if source == removed_state else target],
        ] += 1
    limiting_matrix = np.linalg.matrix_power(
        counts / counts.sum(axis=1, keepdims=True), 2**40
    )
    return {
        state: float(limiting_matrix[i, state_index["order"]])
        for state, i in state_index.items()
    }


def expected_page_values(data_dir: str) -> list[tuple]:
    paths = get_session_paths(data_dir, "page_id", before_order=True)
    probabilities = order_probabilities(paths)
    return [
        (page, visits, probabilities[page])
        for page, visits in Counter(p for path, _ in paths for p in path).items()
    ]


def expected_attribution(data_dir: str) -> list[tuple]:
    paths = get_session_paths(data_dir, "click_category_id", before_order=True)
    reach = Counter(category for path, _ in paths for category in set(path))
    baseline = order_probabilities(paths)["start"]
    removal_effects = {
        category: 1 - order_probabilities(paths, category)["start"] / baseline
        for category in reach
    }
    return [
        (category, reach[category], effect, effect / sum(removal_effects.values()))
        for category, effect in removal_effects.items()
    ]


def test_linked_accounts(spark, data_dir):
    session_users_sql = "SELECT session_id, list(DISTINCT user_id) FROM user_visit_action WHERE user_id IS NOT NULL GROUP BY 1"
    components = {}
    for session, users in run_sql(data_dir, session_users_sql):
        for linked_users in (
            [users] if session is not None else [[user] for user in users]
        ):
            merged = set().union(
                *(components.get(user, {user}) for user in linked_users)
            )
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (user, min(component), len(component)) for user, component in components.items()
    ]
    assert_same_rows(queries.linked_accounts(spark, data_dir).collect(), expected)


def test_product_rank(spark, data_dir):
    products, edges = product_links(data_dir)
    sources, targets = (
        np.searchsorted(products, endpoints) for endpoints in zip(*edges)
    )
    weights = np.array(list(edges.values()))
    num_products = len(products)
    transition_probs = weights / np.bincount(sources, weights)[sources]
    scores = np.full(num_products, 1 / num_products)
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            targets, transition_probs * scores[sources], num_products
        )
        scores = contributions + (1 - contributions.sum()) / num_products
    expected = zip(
        products,
        np.bincount(targets, weights, num_products).astype(int).tolist(),
        scores.tolist(),
    )
    assert_same_rows(
        queries.product_rank(spark, data_dir).collect(), expected, tolerance=1e-6
    )


def test_product_communities_meet_category_modularity_baseline_and_are_deterministic(
    spark, small_dir
):
    products, edges = product_links(small_dir)
    degrees = Counter()
    for (a, b), weight in edges.items():
        degrees.update({a: weight, b: weight})

    def compute_modularity(labels: dict) -> float:
        volumes = Counter()
        for product, degree in degrees.items():
            volumes[labels[product]] += degree
        internal_weight = sum(
            weight for (a, b), weight in edges.items() if labels[a] == labels[b]
        )
        return internal_weight / edges.total() - sum(
            (volume / degrees.total()) ** 2 for volume in volumes.values()
        )

    actual = queries.product_communities(spark, small_dir).collect()
    communities = {row.product_id: row.community_id for row in actual}
    categories_sql = "SELECT click_product_id, coalesce(mode(click_category_id), -click_product_id) FROM session_actions GROUP BY 1"
    assert_same_rows(
        [row[:2] for row in actual],
        [(product, degrees[product]) for product in products],
    )
    assert all(
        label <= product and communities[label] == label
        for product, label in communities.items()
    )
    assert all(
        communities[product] == product for product in products if not degrees[product]
    )
    assert compute_modularity(communities) >= compute_modularity(
        dict(run_sql(small_dir, categories_sql))
    )
    assert_same_rows(queries.product_communities(spark, small_dir).collect(), actual)


def test_frequent_product_sets(spark, awkward_dir):
    baskets = [
        set(ids)
        for (ids,) in run_sql(awkward_dir, "SELECT ordered_products FROM dated_actions")
        if ids
    ]

    def support(*products: int) -> float:
        return sum(set(products) <= basket for basket in baskets) / len(baskets)

    itemsets = (
        products
        for size in (2, 3, 4)
        for products in itertools.combinations(sorted(set().union(*baskets)), size)
    )
    expected = [
        (
            ",".join(map(str, products)),
            len(products),
            count,
            support(*products) / math.prod(map(support, products)),
        )
        for products in itemsets
        if (count := round(support(*products) * len(baskets))) >= 5
    ]
    assert_same_rows(
        queries.frequent_product_sets(spark, awkward_dir).collect(), expected
    )


def test_page_depth(spark, data_dir):
    paths = [path for path, _ in get_session_paths(data_dir, "page_id")]
    successors = defaultdict(set)
    entry_counts = Counter(path[0] for path in paths)
    for path in paths:
        for page, next_page in itertools.pairwise(path):
            successors[page].add(next_page)
    frontier = [min(entry_counts, key=lambda page: (-entry_counts[page], page))]
    visited = {frontier[0]: (0, None)}
    while frontier:
        discovered = {
            target: (visited[page][0] + 1, page)
            for page in sorted(frontier, reverse=True)
            for target in successors[page]
        }
        frontier = discovered.keys() - visited.keys()
        visited = discovered | visited
    expected = [
        (page, *visited.get(page, (None, None))) for page in set().union(*paths)
    ]
    assert_same_rows(queries.page_depth(spark, data_dir).collect(), expected)


def test_page_order_probability(spark, data_dir):
    actual = queries.page_order_probability(spark, data_dir).collect()
    expected = expected_page_values(data_dir)
    assert_same_rows(actual, expected)
    assert {row[0] for row in actual if row[2] == 0} == {
        row[0] for row in expected if row[2] == 0
    }


def test_category_order_attribution(spark, data_dir):
    assert_same_rows(
        queries.category_order_attribution(spark, data_dir).collect(),
        expected_attribution(data_dir),
    )


def test_markov_chains_match_reference_with_small_block_size(spark, tmp_path):
    paths = {
        "a": [1, 2, 1, 3],
        "b": [2, 2, 3],
        "c": [4, 5],
        "d": [1],
        "e": [3, 4],
        "f": [2],
        "g": [1],
    }
    rows = [
        action(
            session, f"2024-01-01 10:00:{step}", page_id=state, click_category_id=state
        )
        for session, path in paths.items()
        for step, state in enumerate(path)
    ]
    rows += [
        action(session, "2024-01-01 11:00:00", order_product_ids="1")
        for session in "ad"
    ]
    data_dir = shop.write_tables(tmp_path, user_visit_action=rows)
    actions = Tables(spark, data_dir).actions()
    assert_same_rows(
        journeys.compute_page_order_probabilities(
            actions, states_per_block=2
        ).collect(),
        expected_page_values(data_dir),
    )
    assert_same_rows(
        journeys.attribute_orders_to_categories(actions, states_per_block=2).collect(),
        expected_attribution(data_dir),
    )


def test_attribution_is_null_without_orders(spark):
    actions = shop.make_df(
        spark, [action("a", "2024-01-01 10:00:00", click_category_id=3)]
    )
    assert journeys.attribute_orders_to_categories(actions).collect() == [
        (3, 1, None, None)
    ]
