"""Tests for approximate nearest neighbor search against a brute-force baseline."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm import forest, queries
from footfall.spark import temporary_settings
from tests.llm.corpus import make_df, with_clashing_columns
from tests.work import record_metrics

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@20, asserting that the scores, ordering and ranks are correct."""
    neighbors_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        neighbors_by_query[row.query_id].append(row)
    assert list(neighbors_by_query) == list(query_ids)
    for query_id, rows in neighbors_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [
            row.rank for row in sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, 21))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:20])
        )
    return hits / (20 * len(neighbors_by_query))


def test_query_meets_recall_target(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    result_df = queries.nearest_vectors(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df.collect(),
            np.array(table["embedding"].to_pylist()),
            range(0, len(table), 20),
        )
        >= 0.9
    )


def test_sharded_search_on_skewed_vectors_meets_recall_with_few_leaves(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9000, 8)) * rng.uniform(0.5, 2, (9000, 1))
    vectors[::3] = 2 * vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    shards = forest.build_index(
        vectors_df, str(tmp_path), trees=16, leaf_size=16, shard_values=30_000
    ).collect()
    assert len(shards) == 3 and sum(shard.vectors for shard in shards) == 9000
    assert all(shard.leaves < 16 * 128 / 10 for shard in shards)
    actual = forest.search(
        vectors_df.filter("vec_id % 100 = 0"), str(tmp_path)
    ).collect()
    assert compute_recall(actual, vectors, range(0, 9000, 100)) >= 0.9


def test_shard_batching_bounds_shuffle_without_changing_results(
    spark, tmp_path, monkeypatch
):
    vectors = np.random.default_rng(1).integers(1, 4, (1200, 4)).astype(float)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert (
        forest.build_index(vectors_df, str(tmp_path), trees=2, shard_values=120).count()
        == 40
    )
    query_df = vectors_df.filter("vec_id % 20 = 0")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        with record_metrics(spark) as metrics:
            single_batch_rows = sorted(forest.search(query_df, str(tmp_path)).collect())
        monkeypatch.setattr(forest, "SHARDS_PER_TOUR", 3)
        assert (
            sorted(forest.search(query_df, str(tmp_path)).collect())
            == single_batch_rows
        )
    assert metrics.most_rows_in_a_reducer() <= len(single_batch_rows)
    assert compute_recall(single_batch_rows, vectors, range(0, 1200, 20)) == 1


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark, tmp_path):
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]],
        start=10,
    )
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 5.0]),
        (5, [9.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, [*invalid_rows, *valid_rows, (None, [7.0, 7.0])], VECTOR_SCHEMA)
    )
    forest.build_index(vectors_df, str(tmp_path))
    result_df = forest.search(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"), str(tmp_path)
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_index_returns_no_matches(spark, tmp_path):
    assert forest.build_index(
        make_df(spark, [], VECTOR_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert forest.search(
        make_df(spark, [(1, [1.0])], VECTOR_SCHEMA), str(tmp_path)
    ).isEmpty()
