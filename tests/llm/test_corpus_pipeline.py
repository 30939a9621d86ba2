"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from footfall.llm import queries, workers
from footfall.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    generate_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_apply_in_order_and_preserve_clean_documents(spark):
    footer = generate_text(999, 6)
    clean_texts = {
        doc_id: generate_text(doc_id, 100, "south" if doc_id % 2 else "north")
        for doc_id in range(40)
    }
    clean_texts[39] = generate_text(39, 30_000, "south")
    texts = {
        **{
            doc_id: text + f"\n{footer}" * (doc_id < 12)
            for doc_id, text in clean_texts.items()
        },
        **{
            50: None,
            51: "",
            52: "404 - 12.5%",
            54: footer,
            56: clean_texts[20],
            58: f"{clean_texts[22]} ka rit",
        },
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 3 else "south" if doc_id % 2 else "north",
            "web" if doc_id % 4 else None,
            None,
        )
        for doc_id, text in texts.items()
    ]
    docs = with_clashing_columns(
        make_df(spark, [*rows, rows[30]], DOCUMENT_SCHEMA)
    ).selectExpr("*", "7 rate", "7 n_lines")
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), "test")
        stage_outputs.append(docs.collect())
    identified, trimmed, deduplicated, mixed, encoded = stage_outputs

    assert {row.doc_id for row in identified} == texts.keys() - {50, 51, 52}
    assert {row.doc_id for row in trimmed} == {*clean_texts, 56, 58}
    assert sorted((row.doc_id, row.text, row.n_chars) for row in deduplicated) == [
        (n, t, len(t)) for n, t in clean_texts.items()
    ]
    assert set(mixed) < set(deduplicated) and len(mixed) > len(set(mixed))
    processor = SentencePieceProcessor(
        model_proto=workers.read_tokenizer_file(queries.PIECE_MODEL)
    )
    assert sorted((row.doc_id, processor.decode(row.ids)) for row in encoded) == sorted(
        row[:2] for row in mixed
    )
    assert_clashing_columns_survive(encoded)
    assert {(row.rate, row.n_lines) for row in encoded} == {(7, 7)}


@pytest.mark.parametrize(
    ("stage", "expected_ids"),
    [
        ("identify_language", [4, 5, 6, 8, 9, None, None]),
        ("drop_common_lines", [*range(10), None, None]),
        ("drop_near_duplicates", [0, *range(4, 10), None]),
        ("mix_sources", None),
        ("encode_pieces", [*range(10), None, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, stage, expected_ids):
    rows = [
        (doc_id, text, "odd", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "one line", None, None, None)] * 2
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    actual = dict(corpus_pipeline.STAGES)[stage](spark, docs, "").collect()
    assert_clashing_columns_survive(actual)
    if expected_ids is None:
        assert {row[:5] for row in actual} <= set(rows)
    else:
        assert Counter(row.doc_id for row in actual) == Counter(expected_ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
