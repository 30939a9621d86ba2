"""Tests for streaming segmentation against the SentencePiece library and exhaustive search."""

from __future__ import annotations

import functools
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm import pieces, queries, workers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)

MODEL = workers.read_tokenizer_file(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)
CODEC = pieces._Codec(MODEL)

# Synthetic unigram vocabulary.
SCORES = {
    "a": -3.1,
    "b": -2.7,
    "c": -4.2,
    "ab": -3.3,
    "bc": -3.9,
    "abc": -7.4,
    "aab": -5.2,
    "cab": -4.4,
    "bbbb": -6.1,
}


def test_query_matches_sentencepiece_ids(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    actual = queries.sentence_pieces(spark, small_dir).collect()
    assert {row.doc_id: row.ids for row in actual} == {
        doc["doc_id"]: REFERENCE_PROCESSOR.encode(doc["text"]) for doc in docs
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)


def test_edge_cases_round_trip(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    encoded_df = pieces.encode(
        with_clashing_columns(make_df(spark, rows)), queries.PIECE_MODEL
    )
    actual = pieces.decode(encoded_df.drop("text"), queries.PIECE_MODEL).collect()
    assert_clashing_columns_survive(actual)
    assert [(row.text, row.ids) for row in actual] == [
        (text or "", REFERENCE_PROCESSOR.encode(text or "")) for _, text in rows
    ]
    assert pieces.encode(make_df(spark, []), queries.PIECE_MODEL).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark):
    word_ids = REFERENCE_PROCESSOR.encode("word")
    partial_utf8_id = REFERENCE_PROCESSOR.piece_to_id("<0xE4>")
    rows = enumerate(
        [None, [], [1, *word_ids, None, 2], [*word_ids, -5, 99_999], [partial_utf8_id]]
    )
    actual = pieces.decode(
        make_df(spark, rows, "doc_id long, ids array<int>"), queries.PIECE_MODEL
    ).collect()
    assert [row.text for row in actual] == ["", "", "word", "word ⁇  ⁇ ", "�"]


def test_literal_space_marker_is_flagged_as_failing_round_trip():
    assert CODEC.encode(pa.array(["a▁b", "a b"])).field("round_trip").to_pylist() == [
        False,
        True,
    ]


@given(st.one_of(st.text(), st.text(" \n\r;.,=-theaing", max_size=200)))
@settings(deadline=None, database=None, max_examples=300)
def test_arbitrary_text_matches_sentencepiece_ids(text):
    assert CODEC.encode(pa.array([text])).field("ids").to_pylist() == [
        REFERENCE_PROCESSOR.encode(text)
    ]


@given(st.text("abc?", max_size=80))
@settings(deadline=None, database=None)
def test_unigram_segmentation_is_optimal(text):
    scores = SCORES | {"?": min(SCORES.values()) - pieces.UNKNOWN_PENALTY}

    @functools.cache
    def compute_best_score(suffix: str) -> float:
        candidates = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in candidates
            ),
            default=0,
        )

    actual = list(pieces.Segmenter(SCORES, merge_ranks=False).segment(text))
    assert "".join(actual) == text and sum(map(scores.get, actual)) == pytest.approx(
        compute_best_score(text)
    )


@pytest.mark.parametrize(
    "segmenter", [pieces.Segmenter(SCORES, merge_ranks=False), CODEC._segmenter]
)
def test_segments_infinite_stream_with_bounded_lookahead(segmenter):
    consumed = []
    characters = (
        consumed.append(character) or character
        for character in itertools.cycle("abcabbbbcaab")
    )
    committed_offsets = itertools.accumulate(map(len, segmenter.segment(characters)))
    assert all(
        len(consumed) - offset <= 64
        for offset in itertools.islice(committed_offsets, 2000)
    )
