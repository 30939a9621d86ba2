"""Tests that token shards store the tokenizer's exact ids in order and support zero-copy reads."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries, token_shards, workers
from footfall.llm.segments import split_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_clashing_columns,
)

TOKENIZER = Tokenizer.from_buffer(workers.read_tokenizer_file(queries.WORD_TOKENIZER))
TRICKY_TEXTS = st.lists(
    st.text(" \n\t  　aB'sé́.,1你😀", max_size=30), min_size=1, max_size=5
)


def encode_text(text: str | None, end_id: int = 2) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id]


def test_query_matches_tokenizer_ids_in_order(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    encoded = [encode_text(text) for text in docs["text"].to_pylist()]
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in zip(docs["doc_id"].to_pylist(), offsets, encoded)
    ]
    assert sorted(queries.token_files(spark, small_dir).collect()) == expected


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_cases_round_trip_through_small_shards(spark, tmp_path, end_id):
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b", generate_text(1, 900)]),
    ]
    docs = with_clashing_columns(make_df(spark, reversed(rows)))
    manifest = token_shards.write_shards(
        docs,
        str(tmp_path),
        queries.WORD_TOKENIZER,
        end_id,
        sequence_length=16,
        shard_tokens=100,
    )
    actual = sorted(
        token_shards.read_documents(spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    expected = [(doc_id, encode_text(text, end_id)) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected

    shards = [
        token_shards.Shard(f"{tmp_path}/{row.file}")
        for row in manifest.orderBy("first_token").collect()
    ]
    unmasked_ids = np.concatenate(
        [ids[np.array(mask)] for shard in shards for ids, mask in shard]
    )
    assert len(shards) > 2 and unmasked_ids.tolist() == [
        token_id for _, ids in expected for token_id in ids
    ]

    largest_shard = max(shards, key=len)
    allocated_before = pa.total_allocated_bytes()
    ids, mask = largest_shard[-1]
    assert (
        len(ids) == len(mask) == 16
        and not ids.flags.owndata
        and pa.total_allocated_bytes() == allocated_before
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    assert token_shards.write_shards(
        make_df(spark, []), str(tmp_path), queries.WORD_TOKENIZER, 2
    ).isEmpty()
    assert token_shards.read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        token_shards.write_shards(
            make_df(spark, []), str(tmp_path), queries.WORD_TOKENIZER, 2
        )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = workers.read_tokenizer_file(name)
    encoder = token_shards._Encoder(tokenizer_json, 0)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)

    @given(TRICKY_TEXTS)
    @settings(deadline=None, database=None)
    def assert_encodings_match(texts):
        expected = [
            token_id
            for text in texts
            for token_id in [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        ]
        assert encoder.encode(pa.array(texts))[1].tolist() == expected

    assert_encodings_match()


@given(TRICKY_TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_split_segments_is_lossless(texts, split_at_stops):
    bounds, segments = split_segments(pa.array(["skipped", *texts])[1:], split_at_stops)
    assert [
        "".join(segments[start:stop].to_pylist())
        for start, stop in itertools.pairwise(bounds)
    ] == texts
