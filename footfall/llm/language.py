"""Word-based language identification with character n-gram backoff (Jauhiainen et al., VarDial 2016).

A word seen in any language during training is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the longest n-gram size with at least one known n-gram, and gets the mean score of those n-grams. A text's
score for a language is the mean of its word scores.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    log2,
    octet_length,
    xxhash64,
)

from footfall.llm import hashing, workers
from footfall.llm.rows import (
    apply_preserving_columns,
    uniform,
    sanitize_text,
    with_struct_fields,
)
from footfall.llm.segments import SegmentCache, split_segments, to_string_list
from footfall.operators.fanout import repartition_for_fanout
from footfall.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# Log probability of a feature unseen in a language. Lower than any frequency a training sample can produce.
UNSEEN_LOG_PROB = np.log(1e-8)

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_WHOLE_WORD = 0
# Limits memory use: words grow to many times their size as Python strings and n-grams.
_NEW_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of hashed words and n-grams, stored in a sparse (CSR) layout.

    The entries for `features[i]` are the slice `starts[i]:starts[i + 1]` of `language` and `log_frequency`.
    """

    languages: tuple[str, ...]
    longest_gram: int
    features: np.ndarray
    starts: np.ndarray
    language: np.ndarray
    log_frequency: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_bytes: int = 16 << 20, longest_gram: int = 5
    ) -> LanguageModel:
        """Train on the rows that have both `text` and `lang`. Duplicate texts count once.

        `sample_bytes` limits the size of the training sample, and therefore of the model. The budget is split evenly
        across languages and filled in text hash order. Every language gets at least one text.
        """
        workers.ship_library(docs.sparkSession)
        labelled = docs.filter("lang IS NOT NULL AND text <> ''").select("lang", "text")
        with Scratch(docs.sparkSession, "languages") as scratch:
            sample = repartition_for_fanout(
                _sample_per_language(scratch, labelled, sample_bytes).distinct(), "text"
            )
            count = functools.partial(_count_features, longest_gram=longest_gram)
            counts = (
                sample.select("lang", sanitize_text().alias("text"))
                .mapInArrow(count, "lang string, size int, feature long, count long")
                .groupBy("lang", "size", "feature")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )

        languages = tuple(sorted(counts["lang"].unique().to_pylist()))
        lang_indices = pc.index_in(
            counts["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        group_ids = lang_indices * (longest_gram + 1) + counts["size"].to_numpy()
        count = counts["count"].to_numpy()
        log_frequency = np.log(count / np.bincount(group_ids, count)[group_ids]).astype(
            np.float32
        )
        feature_hashes = counts["feature"].to_numpy().view(np.uint64)
        order = np.lexsort((lang_indices, feature_hashes))
        features, starts = np.unique(feature_hashes[order], return_index=True)
        starts = np.append(starts, len(order))
        return cls(
            languages,
            longest_gram,
            features,
            starts,
            lang_indices[order],
            log_frequency[order],
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and a confidence `score` from 0 to 1 to every row, based only on the full `text`.

        The score is the language's probability given the mean word score, multiplied by the fraction of words with at
        least one known feature. Ties are broken by language name. Null texts and texts without letters are
        `UNDETERMINED` with score 0, as are all texts if the model is empty. Other columns pass through unless they
        share a name with an output column.
        """
        scorer = workers.WorkerModel(docs.sparkSession, _Scorer, self)
        return with_struct_fields(
            docs,
            scorer.apply(
                _Scorer.predict, sanitize_text(), "lang_pred string, score double"
            ),
        )

    def score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word scores relative to `UNSEEN_LOG_PROB`, and a mask of words with a known feature."""
        scores = np.zeros((len(words), len(self.languages)))
        pending = np.arange(len(words))
        for size in (_WHOLE_WORD, *range(self.longest_gram, 0, -1)):
            word_indices, features = _extract_features(
                [words[i] for i in pending.tolist()], size
            )
            sums, match_counts = self._look_up(word_indices, features, len(pending))
            scores[pending] = sums / np.maximum(match_counts, 1)[:, None]
            pending = pending[match_counts == 0]
        return scores, ~np.isin(np.arange(len(words)), pending)

    def _look_up(
        self, word_indices: np.ndarray, features: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language sum of feature scores and its number of known features."""
        distinct, inverse = np.unique(features, return_inverse=True)
        positions = np.minimum(
            np.searchsorted(self.features, distinct), len(self.features) - 1
        )[inverse]
        is_known = self.features[positions] == features
        word_indices = word_indices[is_known]
        positions = positions[is_known]
        sizes = self.starts[positions + 1] - self.starts[positions]
        entries = np.repeat(
            self.starts[positions] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        flat_indices = (
            np.repeat(word_indices, sizes) * len(self.languages)
            + self.language[entries]
        )
        sums = np.bincount(
            flat_indices,
            self.log_frequency[entries] - UNSEEN_LOG_PROB,
            n_words * len(self.languages),
        )
        return sums.reshape(n_words, len(self.languages)), np.bincount(
            word_indices, minlength=n_words
        )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, for which `model` predicts a language with a score of at least `min_score`."""
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return apply_preserving_columns(
        docs, lambda texts: model.predict(texts).filter(is_confident), reads=["text"]
    )


def _sample_per_language(
    scratch: Scratch, labelled: DataFrame, sample_bytes: int
) -> DataFrame:
    """Sample each language's texts up to the hash cutoff that fills its byte budget.

    The cutoff comes from a histogram of bytes over log-scaled hash bins, which has the same relative resolution for
    any corpus size and at most a few thousand bins.
    """
    hash_bin = floor(64 * log2(uniform(xxhash64("text")) + 2.0**-53))
    texts = labelled.select(
        "lang",
        hash_bin.alias("step"),
        xxhash64("text"),
        octet_length("text").alias("bytes"),
    )
    histogram, metrics = scratch.keep_measured(
        texts.distinct().groupBy("lang", "step").agg(F.sum("bytes").alias("bytes")),
        languages=count_distinct("lang"),
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {metrics['languages']} values; at most {MAX_LANGUAGES} languages can be learnt"
        )
    running_bytes = F.sum("bytes").over(Window.partitionBy("lang").orderBy("step"))
    in_budget = (running_bytes <= sample_bytes / max(metrics["languages"], 1)) | (
        running_bytes == col("bytes")
    )
    cutoffs = (
        histogram.withColumn("fits", in_budget)
        .filter("fits")
        .groupBy("lang")
        .agg(F.max("step").alias("last"))
    )
    return (
        labelled.join(scratch.keep(cutoffs), "lang")
        .filter(hash_bin <= col("last"))
        .select("lang", "text")
    )


def _extract_words(segments: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Tokenize segments into lowercase words (runs of letters). Return each word's segment index and the words."""
    matches = list(map(_WORD.findall, map(str.lower, to_string_list(segments))))
    segment_indices = np.repeat(
        np.arange(len(matches)), np.fromiter(map(len, matches), np.int64, len(matches))
    )
    return segment_indices, [word for words in matches for word in words]


def _extract_features(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words or their character n-grams. Return each feature's word index and the hashes.

    N-grams include a space on either side of the word as a boundary marker, except for unigrams.
    """
    if size == _WHOLE_WORD:
        return np.arange(len(words)), hashing.hash_words(map(str.encode, words))
    code_points = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32
    )
    word_indices = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2
    )
    ngrams = hashing.hash_windows(hashing.mix(code_points.astype(np.uint64)), size)
    within_word = (
        word_indices[: len(ngrams)] == word_indices[size - 1 :]
        if size > 1
        else code_points != ord(" ")
    )
    return word_indices[: len(ngrams)][within_word], ngrams[within_word]


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in workers.slices(batch["text"])
    ):
        for lang in rows["lang"].unique():
            segments, segment_counts = (
                split_segments(rows["text"].filter(pc.equal(rows["lang"], lang)))[1]
                .value_counts()
                .flatten()
            )
            segment_indices, words = _extract_words(segments)
            for size in range(longest_gram + 1):
                word_indices, features = _extract_features(words, size)
                distinct, inverse = np.unique(features, return_inverse=True)
                counts = np.bincount(
                    inverse, segment_counts.to_numpy()[segment_indices[word_indices]]
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(distinct)),
                        "size": np.full(len(distinct), size, np.int32),
                        "feature": distinct.view(np.int64),
                        "count": counts.astype(np.int64),
                    }
                )


class _Scorer:
    """Scores texts, caching the totals for each distinct segment.

    A row of totals holds one score per language, followed by the known word count and the total word count.
    """

    def __init__(self, model: LanguageModel):
        self._model = model
        self._width = len(model.languages) + 2
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._memo = SegmentCache(self._tally_segments)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        best_lang = np.full(len(texts), len(self._names) - 1)
        score = np.zeros(len(texts))
        if self._model.languages:
            chunks = workers.slices(texts, 3 * workers.SLICE_BYTES // self._width)
            totals = np.concatenate(
                [self._tally_texts(texts[chunk]) for chunk in chunks]
            )
            has_words = totals[:, -1] > 0
            means = totals[has_words, :-1] / totals[has_words, -1:]
            likelihoods = np.exp(means[:, :-1])
            best_lang[has_words] = likelihoods.argmax(axis=1)
            score[has_words] = (
                likelihoods.max(axis=1) / likelihoods.sum(axis=1) * means[:, -1]
            )
        return pa.StructArray.from_arrays(
            [self._names.take(best_lang), score], ["lang_pred", "score"]
        )

    def _tally_texts(self, texts: pa.Array) -> np.ndarray:
        offsets, segments = split_segments(texts)
        segment_totals = (
            self._memo.values(segments).values.to_numpy().reshape(-1, self._width)
        )
        totals = np.zeros((len(texts), self._width))
        has_segments = np.diff(offsets) > 0
        totals[has_segments] = np.add.reduceat(
            segment_totals, offsets[:-1][has_segments], dtype=np.float32
        )
        return totals

    def _tally_segments(self, segments: pa.Array) -> pa.Array:
        totals = np.zeros((len(segments), self._width), np.float32)
        for chunk in workers.slices(segments, _NEW_BYTES_PER_BATCH):
            segment_indices, words = _extract_words(segments[chunk])
            if words:
                word_totals = np.column_stack(
                    [*self._model.score_words(words), np.ones(len(words))]
                )
                segments_with_words, word_offsets = np.unique(
                    segment_indices, return_index=True
                )
                totals[chunk][segments_with_words] = np.add.reduceat(
                    word_totals, word_offsets
                )
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), self._width)
