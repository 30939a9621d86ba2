"""Tests for line deduplication: thresholds, key normalization and the query plan."""

from __future__ import annotations

from footfall.llm import queries, statements
from footfall.llm.line_dedup import drop_common_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.common_lines(spark, medium_dir), statements.COMMON_LINES, medium_dir
    )


def test_drops_lines_by_normalized_key_at_document_frequency_threshold(spark):
    cases = [
        (1, "Menu\nfirst\n\nmenu\nÉté", "first\n\nÉté", 5, 2),
        (2, " MENU\t\r\n\n two \nété", "\n two \nété", 4, 1),
        (None, "\x0bmenu", "", 1, 1),
        (4, "two\ntwo\n\nété\nmenu ", "two\ntwo\n\nété\nmenu ", 5, 0),
        (4, "two\ntwo\n\nété\nmenu ", "two\ntwo\n\nété\nmenu ", 5, 0),
        (5, "menu\nown\n" * 30_000, "own\n" * 30_000, 60_001, 30_000),
    ]
    result_df = drop_common_lines(
        make_df(spark, [case[:2] for case in cases]), min_documents=3
    )
    assert_same_rows(result_df.collect(), [(case[0], *case[2:]) for case in cases])


def test_keeps_lines_shorter_than_min_length(spark):
    docs = make_df(spark, [(1, "😀😀\nabc"), (2, "😀😀\nabc")])
    assert {
        row.text
        for row in drop_common_lines(docs, min_documents=2, min_length=3).collect()
    } == {"😀😀"}


def test_edge_cases_and_extra_columns_pass_through_without_python_udfs(spark):
    result_df = drop_common_lines(
        with_clashing_columns(make_df(spark, enumerate(EDGE_CASE_TEXTS))).selectExpr(
            "*", "0 n_lines"
        )
    )
    actual = sorted(result_df.collect())
    assert_clashing_columns_survive(actual)
    assert [(row.text, row.n_lines) for row in actual] == [
        (text, (text or "").count("\n") + 1) for text in EDGE_CASE_TEXTS
    ]
    assert not any(
        keyword in result_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert drop_common_lines(make_df(spark, [])).isEmpty()
