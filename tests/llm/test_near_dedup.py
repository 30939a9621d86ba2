"""Tests near-duplicate clusters against brute force, and signatures against the similarity definition."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries
from footfall.llm.near_dedup import NearDuplicates
from footfall.llm.shingles import Shingles, compute_similarity_bounds
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    generate_text,
    with_clashing_columns,
)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    shingles, clusters = {
        doc_id: Shingles.of(text, 5) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if (
            clusters[a] != clusters[b]
            and shingles[a].similarity(shingles[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def generate_repetitive_text(seed: int) -> str:
    return " ".join(
        random.Random(seed).choices("abcdefg", [40, 20, 10, 5, 3, 2, 1], k=60)
    )


def test_query_matches_brute_force_clusters(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    clusters = brute_force_clusters(dict(zip(docs["doc_id"], docs["text"])))
    sizes = Counter(clusters.values())
    expected = [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir).collect(), expected)


def test_finds_all_matches_in_skewed_buckets_and_transitive_chains(spark):
    passage = generate_text(0, 100)
    words = generate_text(1, 400).split()
    texts = [
        *(f"{passage} {generate_text(100 + i, 2 + i % 40)}" for i in range(120)),
        *(f"{passage} {generate_text(500 + i // 2, 45)} {i}" for i in range(60)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    result_df = NearDuplicates(bands=24, band_rows=1, tile_bytes=30_000).mark(
        make_df(spark, enumerate(texts))
    )
    assert (
        dict(result_df.select("doc_id", "class_id").collect()) == expected
        and 50 < len(set(expected.values())) < 120
    )


def test_marks_edge_cases_and_keeps_one_document_per_cluster(spark):
    words = [f"w{i}" for i in range(105)]
    cases = [
        *(
            (doc_id, text, 0 if doc_id < 4 else doc_id)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(20, " ".join(words[:84]), 20), (21, "\n".join(words[:104]).upper(), 20)],
        *[(30, " ".join(words[::-1][:84]), 30), (31, " ".join(words[::-1]), 31)],
        *[
            (40, "twice", 40),
            (40, "twice", 40),
            (None, "Twice", 40),
            (None, "without id", None),
        ],
    ]
    docs = with_clashing_columns(make_df(spark, [case[:2] for case in cases]))
    marked = NearDuplicates().mark(docs).collect()
    deduplicated_df = NearDuplicates().drop(docs)
    assert_clashing_columns_survive(marked)
    assert_same_rows([(row.doc_id, row.text, row.class_id) for row in marked], cases)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        {(row.doc_id, row.text) for row in marked if row.kept},
    )
    assert {row.doc_id for row in marked if row.kept} == {case[2] for case in cases}


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicates().mark(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize("seed", range(5))
def test_similarity_and_its_upper_bound_and_estimate_match_definition(seed):
    texts = generate_repetitive_text(seed), generate_repetitive_text(seed + 10)
    shingle_counts = (Counter(itertools.pairwise(text.split())) for text in texts)
    x, y = (
        Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})
        for counts in shingle_counts
    )
    expected = sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)
    left, right = (
        Shingles.from_bytes(Shingles.of(text, 2).to_bytes()) for text in texts
    )
    assert left.similarity(right) == pytest.approx(expected)
    assert (
        expected
        <= compute_similarity_bounds([left, right], np.array([0]), np.array([1]))[0, 0]
        < 1
    )
    assert np.mean(left.signature(8192) == right.signature(8192)) == pytest.approx(
        expected, abs=0.025
    )
