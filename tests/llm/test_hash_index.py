"""Tests for the extendible hash index: results, structure and collision handling."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from footfall.llm import queries, statements
from footfall.llm.hash_index import HashIndex
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a b",
            "a \t\nb",
            "a b ",
            "A b",
            *(f"text {i % 700}" for i in range(1500)),
        ]
    ),
    *((5000 + i, "a hot text") for i in range(800)),
    *[(None, "a b"), (None, "without id"), (-1, "twice"), (-1, "twice")],
]


def normalize_whitespace(text: str | None) -> str:
    return re.sub("[ \t-\r]+", " ", text or "")


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, medium_dir),
        statements.EXACT_DUPLICATES,
        medium_dir,
    )


@pytest.mark.parametrize("key_bits", [63, 8, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, tmp_path, key_bits):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normalize_whitespace(text)].append(doc_id)
    min_ids = {
        text: min(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    expected = [
        (
            doc_id,
            min_ids[text],
            len(ids),
            doc_id == min_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    docs = with_clashing_columns(make_df(spark, ROWS))
    actual = (
        HashIndex.build(docs, str(tmp_path), key_bits, bucket_bytes=300)
        .mark(docs)
        .collect()
    )
    assert_clashing_columns_survive(actual)
    assert_same_rows([(row.doc_id, *row[-4:]) for row in actual], expected)

    new_batch = [(i, f"text\n{i}") for i in range(1400)]
    expected_matches = [
        (i, min_ids[f"text {i}"], len(groups[f"text {i}"])) for i in range(700)
    ]
    assert_same_rows(
        HashIndex.open(spark, str(tmp_path)).find(make_df(spark, new_batch)).collect(),
        expected_matches,
    )


def test_buckets_split_on_overflow_and_directory_resolves_every_key(spark, tmp_path):
    index = HashIndex.build(make_df(spark, ROWS), str(tmp_path), bucket_bytes=300)
    bits = index.key_bits - index.owner_bits
    for part_file in map(pq.ParquetFile, tmp_path.glob("keys-*.parquet")):
        directory = json.loads(part_file.metadata.metadata[b"directory"])
        assert (
            len(directory).bit_count() == 1
            and len(directory) >= part_file.num_row_groups > 1
        )
        for bucket_id in range(part_file.num_row_groups):
            keys = part_file.read_row_group(bucket_id)["key"].to_pylist()
            assert len(keys) <= 4 and {
                directory[key % 2**bits * len(directory) >> bits] for key in keys
            } == {bucket_id}


def test_empty_index_returns_no_matches(spark, tmp_path):
    index = HashIndex.build(make_df(spark, []), str(tmp_path))
    assert (
        index.mark(make_df(spark, [])).isEmpty()
        and index.find(make_df(spark, ROWS)).isEmpty()
    )
