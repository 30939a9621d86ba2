"""Test the generic operators against brute-force results on skewed data (one key has at least a third of the rows)."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    lag,
    lead,
    sort_array,
    struct,
)

from footfall.functions import clock
from footfall.operators.communities import communities
from footfall.operators.components import connected_components
from footfall.operators.cooccurrence import count_pairs
from footfall.operators.fanout import expand_copies
from footfall.operators.edits import best_within_one_edit
from footfall.operators.joins import asof_join, join_skewed, join_tiled
from footfall.operators.minhash import similar_sets
from footfall.operators.neighbours import nearest
from footfall.operators.patterns import (
    SupportThreshold,
    frequent_sequences,
    frequent_sets,
)
from footfall.operators.propagation import distances
from footfall.operators.windows import SlicedWindow
from footfall.sources.literals import literal_table
from footfall.spark import temporary_settings
from tests.compare import assert_same_rows


@pytest.fixture
def dice():
    return random.Random(5)


def generate_timeline_rows(rng, count: int) -> list[tuple[int, int, int]]:
    key_timestamps = {
        (
            rng.choice((0, rng.randrange(30))),
            rng.randrange(-40, 40) * rng.choice((1800, 1800, 10**6))
            + rng.randrange(-1, 2),
        )
        for _ in range(count)
    }
    return [(key, at, rng.randrange(-5, 50)) for key, at in key_timestamps]


def test_sliced_window_matches_standard_window(spark, dice):
    df = literal_table(
        spark, generate_timeline_rows(dice, 900), "key int, at bigint, value bigint"
    )
    sliced_window = SlicedWindow(["key"], ["at"], clock.period("at", clock.HOUR))
    window = Window.partitionBy("key").orderBy("at")
    value = struct("value")
    assert_same_rows(
        sliced_window.with_neighbours(df, "value").collect(),
        df.select("*", lag(value).over(window), lead(value).over(window)).collect(),
    )
    assert_same_rows(
        sliced_window.with_running_sum(df, "value", "so_far", total="total").collect(),
        df.select(
            "*",
            F.sum("value").over(window),
            F.sum("value").over(Window.partitionBy("key")),
        ).collect(),
    )
    assert_same_rows(
        sliced_window.with_running_max(df, "value", "best").collect(),
        df.select("*", F.max("value").over(window)).collect(),
    )


def test_running_sum_matches_standard_window_when_only_some_keys_are_sliced(
    spark, dice
):
    df = literal_table(
        spark, generate_timeline_rows(dice, 900), "key int, at bigint, value bigint"
    )
    df = df.withColumn("value", expr("if(value % 3 = 0, NULL, value)"))
    sliced_window = SlicedWindow(["key"], ["at"], clock.period("at", clock.HOUR))
    key_window = Window.partitionBy("key")
    assert_same_rows(
        sliced_window.with_running_sum(
            df, "value", "so_far", total="total", is_large=col("key") < 3
        ).collect(),
        df.select(
            "*",
            F.sum("value").over(key_window.orderBy("at")),
            F.sum("value").over(key_window),
        ).collect(),
    )


@pytest.mark.parametrize("tolerance", [None, 0, 1, 1800, 7201])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, dice, forward, tolerance):
    left = generate_timeline_rows(dice, 400)
    right = generate_timeline_rows(dice, 300)

    def find_expected_match(key: int, at: int) -> int | None:
        gaps = (
            ((right_at - at) if forward else (at - right_at), value)
            for right_key, right_at, value in right
            if right_key == key
        )
        return min(
            (
                (gap, value)
                for gap, value in gaps
                if 0 <= gap <= (10**9 if tolerance is None else tolerance)
            ),
            default=(0, None),
        )[1]

    left_df, right_df = (
        literal_table(spark, rows, "key int, at bigint, value bigint")
        for rows in (left, right)
    )
    joined_df = asof_join(
        left_df, right_df, ["key"], forward=forward, tolerance=tolerance
    )
    assert_same_rows(
        joined_df.select("key", "at", "match.value").collect(),
        [(key, at, find_expected_match(key, at)) for key, at, _ in left],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 5000), 7) AS key", "md5(string(id)) AS load"
    )
    lookup_df = df.filter("key % 2 = 0").groupBy("key").count()
    cluster_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, cluster_settings):
        result_df = (
            join_skewed(df, lookup_df, "key", how)
            .groupBy("key")
            .agg(F.max("load"), F.count("*"))
        )
        assert_same_rows(
            result_df.collect(),
            df.join(lookup_df, "key", how)
            .groupBy("key")
            .agg(F.max("load"), F.count("*"))
            .collect(),
        )
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_standard_join(spark):
    left_df = spark.range(200).selectExpr("if(id < 90, 0, id % 7) AS key", "id AS a")
    right_df = spark.range(50).selectExpr("if(id < 20, 0, id % 9) AS key", "id AS b")
    assert_same_rows(
        join_tiled(left_df, right_df, "key", rows_per_tile=8).collect(),
        left_df.join(right_df, "key").collect(),
    )


def test_copies_are_numbered_across_chunks(spark):
    expanded_df = expand_copies(
        literal_table(spark, [(1,), (10_000,), (25_001,)], "copies bigint")
    )
    stats_df = expanded_df.groupBy("copies").agg(
        F.count("*"), count_distinct("copy_no"), F.min("copy_no"), F.max("copy_no")
    )
    assert_same_rows(stats_df.collect(), [(n, n, n, 1, n) for n in (1, 10_000, 25_001)])


def test_pair_counts_across_multiple_tiles(spark, dice):
    weighted_sets = [
        (
            dice.sample(range(-50, 650), dice.choice((0, 1, 2, 5, 40))),
            dice.choice((1, 3, 10**12)),
        )
        for _ in range(150)
    ]
    expected = Counter()
    for items, weight in weighted_sets:
        expected.update(dict.fromkeys(itertools.combinations(sorted(items), 2), weight))
    counts_df = count_pairs(
        literal_table(
            spark, weighted_sets, "items array<bigint>, weight bigint"
        ).coalesce(2)
    )
    assert {(a, b): weight for a, b, weight in counts_df.collect()} == expected


def test_frequent_sets(spark, dice):
    baskets = (
        [dice.sample(range(14), dice.randrange(8)) for _ in range(300)]
        + [list(range(100, 112))] * 150
        + [list(range(200))]
    )
    supports = Counter(
        pattern
        for items in baskets[:-1]
        for size in range(1, 5)
        for pattern in itertools.combinations(sorted(items), size)
    )
    result_df = frequent_sets(
        literal_table(spark, [(items,) for items in baskets], "items array<bigint>"),
        SupportThreshold(6, 2000),
        4,
    )
    assert {tuple(row.pattern): row.support for row in result_df.collect()} == {
        p: n + 1 for p, n in supports.items() if n + 1 >= 6
    }


def test_frequent_sequences(spark, dice):
    events = [
        (
            dice.choice((0, *range(40))) if n % 3 else 0,
            dice.randrange(6),
            dice.randrange(9) * 30_000,
        )
        for n in range(700)
    ]

    def contains_sequence(group: int, pattern: tuple) -> bool:
        matched_at = -1
        for target in pattern:
            matched_at = min(
                (
                    at
                    for item, at in events_by_group[group]
                    if item == target and at > matched_at
                ),
                default=10**9,
            )
        return matched_at < 10**9

    events_by_group = {
        group: [(item, at) for event_group, item, at in events if event_group == group]
        for group in range(40)
    }
    patterns = (
        pattern
        for length in (2, 3, 4)
        for pattern in itertools.permutations(range(6), length)
    )
    supports = {
        pattern: sum(contains_sequence(group, pattern) for group in events_by_group)
        for pattern in patterns
    }
    result_df = frequent_sequences(
        literal_table(spark, events, "group int, item bigint, at bigint"),
        SupportThreshold(2, 5),
        4,
    )
    expected = {
        pattern: support for pattern, support in supports.items() if support >= 8
    }
    assert {tuple(row.pattern): row.support for row in result_df.collect()} == expected
    assert {len(pattern) for pattern in expected} == {2, 3, 4} and len(expected) < len(
        supports
    )


def test_best_match_within_one_edit_at_any_length(spark, dice):
    def apply_random_edit(text: str) -> str:
        position = dice.choice(
            (0, 1, 62, 63, 64, 65, 127, 128, len(text) - 1, len(text))
        )
        return (
            text[:position]
            + dice.choice(("", "a", "b", "😀"))
            + text[position + dice.randrange(2) :]
        )

    def is_within_one_edit(left: str, right: str) -> bool:
        match_length = max(len(left), len(right)) - 1
        return min(len(left), len(right)) >= match_length and any(
            left[:n] == right[:n]
            and left[::-1][: match_length - n] == right[::-1][: match_length - n]
            for n in range(match_length + 1)
        )

    base_texts = [
        "".join(dice.choices("ab😀:", k=length))
        for length in (2, 3, 3, 4, 63, 64, 65, 128, 129, 200)
    ]
    weights = {
        apply_random_edit(base_text): dice.randrange(3, 6)
        for base_text in base_texts * 4
    }
    min_weights = {
        apply_random_edit(text): dice.randrange(3, 6) for text in list(weights) * 6
    }
    expected = []
    for text, min_weight in min_weights.items():
        matches = sorted(
            (-weight, entry)
            for entry, weight in weights.items()
            if weight >= min_weight and is_within_one_edit(text, entry)
        )
        expected += [
            (text, min_weight, entry, -weight) for weight, entry in matches[:1]
        ]
    result_df = best_within_one_edit(
        literal_table(spark, min_weights.items(), "text string, least_weight bigint"),
        literal_table(spark, weights.items(), "text string, weight bigint"),
    )
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_on_long_chains_and_star_graph(spark, dice):
    shuffled_nodes = dice.sample(range(1000, 1100), 100)
    edges = [
        *itertools.pairwise(range(100)),
        *itertools.pairwise(shuffled_nodes),
        *((5000, n) for n in range(2000, 2200)),
        (7000, 7000),
    ]
    result_df = connected_components(literal_table(spark, edges, "a bigint, b bigint"))
    components = (range(100), range(1000, 1100), [*range(2000, 2200), 5000])
    assert_same_rows(
        result_df.collect(),
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_distances_have_no_upper_limit(spark):
    edges_df = literal_table(
        spark,
        [*itertools.pairwise(range(26)), (25, 3), (99, 0)],
        "source bigint, target bigint",
    )
    assert_same_rows(
        distances(edges_df, literal_table(spark, [(0,)], "node bigint")).collect(),
        [(n, n) for n in range(26)],
    )


def test_community_detection_on_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    pairs = [
        pair for clique in cliques for pair in itertools.combinations(clique, 2)
    ] + [(n, (n + 7) % 48) for n in range(0, 48, 6)]
    edges_df = literal_table(
        spark,
        [(*edge, 1) for pair in pairs for edge in (pair, pair[::-1])],
        "source bigint, target bigint, weight bigint",
    )
    result_df = (
        communities(edges_df)
        .groupBy("community")
        .agg(sort_array(collect_list("node")).alias("nodes"))
    )
    assert sorted(row.nodes for row in result_df.collect()) == [
        list(clique) for clique in cliques
    ]


def test_similar_sets_with_many_duplicates(spark, dice):
    base_sets = [set(dice.sample(range(300), 20)) for _ in range(8)]
    sets = {
        n: set(dice.sample(sorted(dice.choice(base_sets)), dice.randrange(9, 21)))
        | {dice.randrange(300)}
        for n in range(120)
    }
    sets.update(dict.fromkeys(range(120, 180), base_sets[0]))
    members_df = literal_table(
        spark,
        [(set_id, item) for set_id in sets for item in sets[set_id]] * 2,
        "owner int, item bigint",
    )
    actual_pairs = similar_sets(members_df, Fraction(3, 5), least_size=11).collect()
    expected_pairs = {
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 11
        and 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    assert len(set(actual_pairs)) == len(actual_pairs) >= 0.97 * len(expected_pairs)
    assert set(actual_pairs) <= expected_pairs


@pytest.mark.parametrize(
    ("size", "least_good_share"), [(1, 1.0), (4, 1.0), (60, 1.0), (3000, 0.9)]
)
def test_nearest_neighbours_with_many_duplicate_vectors(spark, size, least_good_share):
    rng = np.random.default_rng(3)
    distributions = rng.dirichlet(np.full(40, 0.08), size)
    vectors = np.array(
        [
            rng.multinomial(rng.integers(1, 40), distribution)
            for distribution in distributions
        ]
    )
    vectors[: size // 3] = vectors[0]
    entries = [
        (int(row), int(column), int(vectors[row, column]))
        for row, column in zip(*vectors.nonzero())
    ]
    neighbours = nearest(
        literal_table(spark, entries, "id bigint, dimension bigint, value bigint"),
        5,
        block=64,
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(size)
    ranked_cosines = -np.sort(-cosines, axis=1)
    assert sorted((row.id, row.rank) for row in neighbours) == [
        (n, rank + 1) for n in range(size) for rank in range(min(5, size - 1))
    ]
    assert len({(row.id, row.neighbour) for row in neighbours}) == len(neighbours)
    assert all(
        row.similarity == pytest.approx(cosines[row.id, row.neighbour])
        for row in neighbours
    )
    assert sum(
        row.similarity >= ranked_cosines[row.id, row.rank - 1] - 0.05
        for row in neighbours
    ) >= least_good_share * len(neighbours)
