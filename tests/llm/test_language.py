"""Tests for language identification: held-out accuracy, n-gram backoff order and edge cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.language import (
    UNSEEN_LOG_PROB,
    LanguageModel,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_df,
    generate_text,
    with_clashing_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("ab ab, AB cd", "one"),
        ("ab xyz", "two"),
        ("ab xyz", "two"),
        ("cd cd", None),
        (None, "three"),
    ]
    return LanguageModel.fit(
        with_clashing_columns(make_df(spark, rows, LABELLED_TEXT_SCHEMA)),
        longest_gram=3,
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions = (
        queries.languages(spark, medium_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.95
    )


def test_scoring_backs_off_from_known_words_to_shorter_ngrams(model):
    scores, is_known = model.score_words(["ab", "cd", "xyq", "qzq", "qq"])
    frequencies = [
        [3 / 4, 1 / 2],
        [1 / 4, None],
        [None, 1 / 5],
        [None, 1 / 5],
        [None, None],
    ]
    expected = [
        [math.log(freq) - UNSEEN_LOG_PROB if freq else 0 for freq in word_freqs]
        for word_freqs in frequencies
    ]
    assert scores == pytest.approx(np.array(expected)) and is_known.tolist() == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_predict_handles_edge_cases(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "你好", "cd " * 50_000 + "xyz " * 60_000]),
        (None, "CD!"),
        (None, "CD!"),
    ]
    predictions = model.predict(
        with_clashing_columns(make_df(spark, rows)).selectExpr("*", "'old' AS Score")
    ).collect()
    assert_clashing_columns_survive(predictions)
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, text or "")) for _, text in rows
    ]
    assert [row.lang_pred for row in predictions[-4:]] == ["one", "two", "one", "one"]
    assert (
        predictions[0].score == predictions[-4].score == 0
        and predictions[-1].score > 0.99
    )


def test_filter_keeps_only_identified_documents_unchanged(spark, model):
    docs = make_df(spark, enumerate(["xyz", "12", None, "你好"])).selectExpr(
        "*", "'mine' AS score"
    )
    assert filter_by_language_score(docs, model).collect() == [(0, "xyz", "mine")]


def test_training_sample_is_bounded_and_includes_rare_languages(spark):
    rows = [
        *((f"word{chr(0x4E00 + i)}", "many") for i in range(3000)),
        (generate_text(0, 500), "few"),
    ]
    model = LanguageModel.fit(
        make_df(spark, rows, LABELLED_TEXT_SCHEMA), sample_bytes=1400, longest_gram=0
    )
    assert (
        model.languages == ("few", "many")
        and 80 <= np.count_nonzero(model.language == 1) <= 100
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = LanguageModel.fit(make_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert model.predict(make_df(spark, [(1, "text")])).collect() == [
        (1, "text", "und", 0.0)
    ]
    assert model.predict(make_df(spark, [])).isEmpty()
