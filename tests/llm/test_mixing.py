"""Tests for source mixing: proportions, copy count distribution and shuffling."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.mixing import mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id = 0 THEN 'tiny' WHEN id <= 2000 THEN NULL WHEN id <= 3000 THEN 'unwanted' ELSE 'hot' END"
    return spark.range(0, 20_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def test_poisson_sampling_matches_source_weights(docs):
    actual = mix_sources(docs, {"hot": 5, None: 3, "tiny": 2, "absent": 7}).collect()
    assert Counter(row.source for row in actual) == pytest.approx(
        {"hot": 10_000, None: 6000, "tiny": 4000}, rel=0.06
    )
    tiny_copy_numbers = sorted(row.copy_no for row in actual if row.source == "tiny")
    assert tiny_copy_numbers == list(range(1, len(tiny_copy_numbers) + 1))

    copy_histogram = Counter(
        Counter(row.doc_id for row in actual if row.source is None).values()
    )
    for count in range(1, 8):
        assert copy_histogram[count] / 2000 == pytest.approx(
            math.exp(-3) * 3**count / math.factorial(count), abs=0.03
        )
    assert (
        abs(np.corrcoef([row.doc_id for row in actual], range(len(actual)))[0, 1])
        < 0.03
    )


def test_order_depends_on_seed_but_not_partitioning(docs):
    baseline = mix_sources(docs, epochs=0.1).collect()
    assert len(baseline) == pytest.approx(2000, rel=0.1)
    assert baseline == mix_sources(docs.repartition(5), epochs=0.1).collect()
    assert baseline != mix_sources(docs, epochs=0.1, seed=1).collect()


def test_query_weights_sources_by_square_root_of_size(spark, small_dir):
    source_bytes = Counter()
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        source_bytes[doc.source] += len(doc.text.encode()) + 1
    scale = source_bytes.total() / sum(map(math.sqrt, source_bytes.values()))
    actual = queries.source_mix(spark, small_dir).collect()
    assert actual and all(
        row.rate == pytest.approx(scale / math.sqrt(source_bytes[row.source]))
        for row in actual
    )


def test_mixing_handles_edge_cases(spark):
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "twice", None)] * 2,
    ]
    actual = mix_sources(
        with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA)), epochs=20
    ).collect()
    assert_clashing_columns_survive(actual)
    assert {row[:3] for row in actual} == set(rows)
    assert set(
        Counter(row.copy_no for row in actual if row.text == "twice").values()
    ) == {2}


def test_empty_input_or_zero_weight_returns_no_rows_and_negative_weight_raises(
    spark, docs
):
    assert (
        mix_sources(make_df(spark, [], DOCUMENT_SCHEMA)).isEmpty()
        and mix_sources(docs, {"hot": 0}).isEmpty()
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"hot": -1})
