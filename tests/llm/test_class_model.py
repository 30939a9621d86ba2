"""Test the class bigram model against a pure-Python reference, and exchange moves against brute-force search."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter
from contextlib import ExitStack
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries, word_classes
from footfall.llm.class_model import ClassModel
from footfall.llm.word_classes import Clustering, find_best_classes
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_clashing_columns,
)


def tokenize(text: str | None) -> list[str]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def expected_base_metrics(text: str | None, counts: Counter) -> tuple:
    tokens, total = tokenize(text), counts.total()
    score = sum(
        math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, score


def get_word_classes(model: ClassModel, words: list[str]) -> dict[str, int]:
    vocab_classes = dict(model.vocabulary.select("word", "class").collect())
    return {
        word: vocab_classes.get(
            word, model.ending_classes[zlib.crc32(word[-3:].encode()) % 2048]
        )
        for word in words
    }


def test_query_counts_are_exact_and_scores_beat_unigram_baseline_on_held_out_text(
    spark, small_dir
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs
    }
    counts = Counter(
        token
        for doc in docs
        if not held_out[doc["doc_id"]]
        for token in tokenize(doc["text"])
    )
    actual = queries.class_model_scores(spark, small_dir).collect()
    expected = [
        (
            doc["doc_id"],
            held_out[doc["doc_id"]],
            *expected_base_metrics(doc["text"], counts),
        )
        for doc in docs
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_edge_case_scores_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 200, lang)
            for seed in range(9)
            for lang in ("north", "south")
        ),
    ]
    model = ClassModel.fit(
        with_clashing_columns(make_df(spark, enumerate(texts))),
        classes=5,
        common_words=20,
    )
    rows = [*enumerate(texts), (None, "never seen ka"), (3, "twice"), (3, "twice")]
    words = sorted({token for _, text in rows for token in tokenize(text)})
    class_by_word = get_word_classes(model, words)

    def get_transitions(text):
        return [
            (class_by_word[prev], class_by_word[word], word)
            for prev, word in itertools.pairwise(["", *tokenize(text)])
        ]

    counts = Counter(token for text in texts for token in tokenize(text))
    bigram_counts = Counter(
        transition[:2] for text in texts for transition in get_transitions(text)
    )
    class_counts = Counter(map(class_by_word.get, counts.elements()))
    vocab_sizes = Counter(map(class_by_word.get, counts))

    def probability(a, b, word):
        return (
            (bigram_counts[a, b] + 0.1)
            / (class_counts[a] + 0.5)
            * (counts[word] + 0.1)
            / (class_counts[b] + 0.1 * (vocab_sizes[b] + 1))
        )

    def score(text):
        return sum(
            math.log10(probability(*transition)) for transition in get_transitions(text)
        )

    actual = (
        model.score(with_clashing_columns(make_df(spark, rows)))
        .drop("perplexity")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *expected_base_metrics(text, counts), score(text))
            for doc_id, text in rows
        ],
    )
    assert class_by_word["ka"] != class_by_word["la"]


def test_words_seen_five_times_are_clustered_by_their_own_contexts(spark):
    # Synthetic words: too many for 16-bit IDs, all with the same suffix, and two of them too long for the lexicon.
    words = [*(f"{i}ing" for i in range(70_000)), "x" * 70 + "ing", "y" * 70 + "ing"]
    templates = ["a {} b", "c {} d"]
    train_rows = [(i, templates[i % 2].format(word)) for i, word in enumerate(words)]
    swapped_rows = [
        (-1 - i, templates[1 - i % 2].format(word)) for i, word in enumerate(words)
    ]
    docs = spark.createDataFrame(train_rows + swapped_rows, "doc_id long, text string")
    model = ClassModel.fit(
        docs.filter("doc_id >= 0").crossJoin(spark.range(0, 5, 1, 1)), classes=12
    )
    scores = dict(model.score(docs).select("doc_id", "score").collect())
    assert sum(scores[i] > scores[-1 - i] + 1 for i in range(len(words))) == len(words)


def test_model_is_independent_of_word_partitioning(spark, monkeypatch):
    docs = make_df(
        spark,
        enumerate(
            generate_text(seed, 300, lang)
            for seed in range(4)
            for lang in ("north", "south")
        ),
    )
    baseline_model = ClassModel.fit(docs, classes=4)
    monkeypatch.setattr(word_classes, "_TOKENS_PER_BLOCK", 400)
    partitioned_model = ClassModel.fit(docs, classes=4, common_words=0)
    assert_same_rows(
        partitioned_model.vocabulary.collect(), baseline_model.vocabulary.collect()
    )
    assert_same_rows(
        partitioned_model.score(docs).collect(), baseline_model.score(docs).collect()
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = ClassModel.fit(make_df(spark, []))
    (row,) = model.score(make_df(spark, [(1, "a b")])).collect()
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and row.score < 0
    assert model.score(make_df(spark, [])).isEmpty()


def simulate_exchange(stages: list[tuple[list[int], dict[int, float]]]) -> float:
    """Return the final exchange likelihood, given each stage's candidate units and its gain by number of moves."""

    def sweep(state, stride, offset):
        candidates, gains = (
            stages[state.stage] if state.stage < len(stages) else ([], {})
        )
        num_tried = sum(unit % stride == offset for unit in candidates)
        metrics = {
            "likelihood": state.likelihood + gains.get(num_tried, 0),
            "wanted": len(candidates),
            "tried": num_tried,
        }
        return SimpleNamespace(stage=state.stage + 1, files=ExitStack(), **metrics)

    return word_classes.run_exchange_algorithm(
        SimpleNamespace(stage=0, likelihood=0, files=ExitStack()), sweep, 0.01
    ).likelihood


@pytest.mark.parametrize("movers", [[1, 2], [3, 11]])
def test_moves_that_cancel_out_are_retried_in_smaller_batches(movers):
    assert simulate_exchange([(movers, {2: 0, 1: 1})]) == 1


def test_all_moves_are_retried_after_accepted_sweep():
    assert simulate_exchange([([1, 2], {2: -1, 1: 1}), ([1, 2], {2: 4, 1: 2})]) == 5


def test_tolerance_scales_with_fraction_of_moves_tried():
    assert simulate_exchange(
        [([1, 2], {2: -1, 1: 0.008}), ([2], {1: 1})]
    ) == pytest.approx(1.008)
    assert simulate_exchange(
        [([1, 2], {2: -1, 1: 0.004}), ([2], {1: 1})]
    ) == pytest.approx(0.004)


def test_find_best_classes_matches_brute_force_search():
    rng = np.random.default_rng(1)
    units = rng.integers(0, 12, 400)
    bigrams = np.zeros((12, 12), int)
    np.add.at(bigrams, (np.roll(units, 1), units), 1)
    classes = np.array([0, *rng.integers(1, 4, 11)])

    def likelihood(unit: int, new_class: int) -> float:
        membership = np.eye(4, dtype=int)[
            np.where(np.arange(12) == unit, new_class, classes)
        ]
        return Clustering(classes, membership.T @ bigrams @ membership).likelihood

    membership = np.eye(4, dtype=int)[classes]
    context_counts = np.column_stack(
        [bigrams.T @ membership, bigrams @ membership, bigrams.diagonal()]
    )
    expected = [
        0,
        *(
            1 + np.argmax([likelihood(unit, new_class) for new_class in (1, 2, 3)])
            for unit in range(1, 12)
        ),
    ]
    assert (
        find_best_classes(
            context_counts, classes, membership.T @ bigrams @ membership
        ).tolist()
        == expected
    )
