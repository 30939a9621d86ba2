"""Text scoring with a class-based bigram model (Brown et al., Computational Linguistics 1992).

P(word | previous word) = P(class of word | class of previous word) * P(word | class of word).

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Each word's exact count and class
are stored in a vocabulary table that grows with the corpus. Every word seen at least `MIN_SINGLE_COUNT` times is its
own clustering unit, with no cap on the number of units, while rarer words are hashed by suffix into buckets that are
clustered as one unit each. As a result, even out-of-vocabulary words have a class.
"""

from __future__ import annotations

import copy
import functools
import itertools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    floor,
    lag,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    right,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from footfall.llm import workers
from footfall.llm.rows import sanitize_text
from footfall.llm.segments import to_string_list
from footfall.llm.storage import SHUFFLE_CLEANUP_CONF
from footfall.llm.word_classes import END, cluster
from footfall.llm.word_pairs import pack
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch, materialize
from footfall.spark import temporary_settings

# Pseudocount for additive smoothing.
SMOOTHING = 0.1
SUFFIX_LENGTH = 3
SUFFIX_BUCKETS = 2048
MIN_SINGLE_COUNT = 5
# Common words are broadcast to the executors and the rest are joined. These limits do not affect the results.
MAX_COMMON_WORDS = 300_000
MAX_COMMON_BYTES = 64

_END_TOKEN = ""
_NUMBERING_SLICES = 256


@dataclass(frozen=True)
class Lexicon:
    """Counts and unit IDs for the end token and the common words. Unit IDs >= `singles` are suffix buckets."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray
    singles: int

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `vocabulary` holds the `count` and `class` of every training `word`, and `class_words` the number of words per
    class. `common_classes` and `ending_classes` hold the classes of the lexicon words and suffix buckets respectively.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    common_classes: np.ndarray
    ending_classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 32,
        common_words: int = MAX_COMMON_WORDS,
        tolerance: float = 5e-3,
    ) -> ClassModel:
        """Fit the model on every `text` in `docs`, including duplicates. Null text is treated as empty (one end token).

        At most `common_words` words are broadcast, which only affects performance. Clustering stops when an iteration's
        relative perplexity improvement is about `tolerance` or less, scaled by the fraction of moves it attempted.
        """
        if not 2 <= classes <= 1024:
            raise ValueError("there must be 2 to 1024 classes")
        spark = docs.sparkSession
        workers.ship_library(spark)
        texts = docs.select(sanitize_text().alias("text"))
        counts = texts.mapInArrow(_count_words, "word string, count long")
        counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
        has_own_unit = (col("count") >= MIN_SINGLE_COUNT) | (col("word") == _END_TOKEN)
        with Scratch(spark, "word-classes") as scratch, temporary_settings(
            spark, SHUFFLE_CLEANUP_CONF
        ):
            counts, totals = scratch.keep_measured(
                counts, tokens=F.sum("count"), singles=count_if(has_own_unit)
            )
            word_units = scratch.keep(_assign_unit_ids(counts.filter(has_own_unit)))
            top_words = _select_most_frequent(word_units, common_words)
            lexicon = _build_lexicon(top_words, totals["singles"])
            corpus = _encode_texts(texts, lexicon, word_units, scratch)
            num_units = lexicon.singles + SUFFIX_BUCKETS
            clustering = cluster(
                corpus, totals["tokens"] or 0, num_units, classes, tolerance, scratch
            )

            suffix_classes = clustering.classes.filter(col("unit") >= lexicon.singles)
            bucketed = counts.filter(~has_own_unit).withColumn(
                "unit", _suffix_unit(lexicon)
            )
            words = word_units.join(clustering.classes, "unit").unionByName(
                bucketed.join(broadcast(suffix_classes), "unit")
            )
            vocabulary = materialize(words.drop("unit"), "vocabulary")
            common_classes = _collect_classes_by_unit(
                clustering.classes.join(top_words, "unit", "left_semi")
            )
            bucket_classes = _collect_classes_by_unit(suffix_classes)
        class_sizes = vocabulary.groupBy("class").count().toArrow()
        words_per_class = np.bincount(
            class_sizes["class"].to_numpy(), class_sizes["count"].to_numpy(), classes
        )
        return cls(
            vocabulary,
            lexicon,
            common_classes,
            bucket_classes,
            clustering.transitions,
            words_per_class,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and scores for each row of `docs`, including duplicates. Other columns are ignored.

        `score` is the log10 probability of the whole text and `perplexity` is the per-token perplexity. `n_tokens`
        counts the text's tokens, `n_known` its in-vocabulary tokens, and `train_tokens` the training corpus tokens.
        `base_score` is the score under a smoothed unigram model. If the corpus was empty, every token is unknown.

        Common words and the transitions between them are scored map-side. Only the remaining words are shuffled.
        """
        transitions = self.transitions
        class_totals = self.transitions.sum(axis=1)
        transition_probs = (transitions + SMOOTHING) / (
            class_totals[:, None] + SMOOTHING * len(class_totals)
        )
        # Each class reserves one pseudocount for out-of-vocabulary words.
        log_weights = np.log10(
            transition_probs / (class_totals + SMOOTHING * (self.class_words + 1))
        )
        spark = docs.sparkSession
        scorer = workers.WorkerModel(
            spark,
            _Scorer,
            self.lexicon,
            self.common_classes,
            self.ending_classes,
            log_weights,
        )
        schema = (
            "n_tokens long, n_known long, log_counts double, log_steps double, "
            "rare array<struct<word string, ending_class int, before int, after int>>"
        )
        scored = docs.select(
            "doc_id", scorer.apply(_Scorer.score, sanitize_text(), schema).alias("part")
        )
        partials = materialize(
            scored.select(
                monotonically_increasing_id().alias("row"), "doc_id", "part.*"
            ),
            "scores",
        )

        rare_scores = self._score_rare(partials, log_weights)
        train_tokens = int(class_totals.sum())
        log_total = math.log10(train_tokens + SMOOTHING * (self.class_words.sum() + 1))
        log_counts = col("log_counts") + zeroifnull("rare_log_counts")
        score = log_counts + col("log_steps") + zeroifnull("rare_log_steps")
        return partials.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )

    def _score_rare(self, partials: DataFrame, log_weights: np.ndarray) -> DataFrame:
        """Sum the scores of non-lexicon words per `row`. A transition between two of them counts towards the second."""
        words = partials.select("row", posexplode("rare")).select("row", "pos", "col.*")
        word_class = coalesce("class", "ending_class")
        joined = join_skewed(words, self.vocabulary, "word", "left").withColumn(
            "class", word_class
        )
        prev_class = coalesce(
            "before", lag("class").over(Window.partitionBy("row").orderBy("pos"))
        )
        join_keys = {
            "into": prev_class * len(log_weights) + col("class"),
            "out": col("class") * len(log_weights) + col("after"),
        }
        weights_df = partials.sparkSession.createDataFrame(
            pa.table({"step": np.arange(log_weights.size), "log": log_weights.ravel()})
        )
        for key, key_expr in join_keys.items():
            joined = joined.withColumn(key, key_expr).join(
                broadcast(weights_df.toDF(key, f"log_{key}")), key, "left"
            )
        return joined.groupBy("row").agg(
            F.count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
            F.sum(col("log_into") + zeroifnull("log_out")).alias("rare_log_steps"),
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return `(offsets, tokens, words)`. Text i is `tokens[offsets[i]:offsets[i + 1]]`, indexing distinct `words`."""
    # Append a space so that the split yields a trailing empty string, which serves as the end token.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    separators = pc.if_else(pc.equal(trimmed, ""), "", " ")
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, _END_TOKEN, separators)
    )
    encoded = token_lists.values.dictionary_encode()
    return (
        token_lists.offsets.to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in workers.slices(batch["text"]):
            _, tokens, words = _tokenize(batch["text"][row_slice])
            yield pa.record_batch({"word": words, "count": np.bincount(tokens)})


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    suffixes = (
        pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH)
        .cast(pa.binary())
        .dictionary_encode()
    )
    buckets = (
        np.fromiter(map(zlib.crc32, to_string_list(suffixes.dictionary)), np.int64)
        % SUFFIX_BUCKETS
    )
    return buckets[suffixes.indices.to_numpy()]


def _suffix_unit(lexicon: Lexicon) -> Column:
    return (
        lexicon.singles
        + crc32(right("word", lit(SUFFIX_LENGTH)).cast("binary")) % SUFFIX_BUCKETS
    )


def _log_count_bin() -> Column:
    return floor(16 * log2("count"))


def _assign_unit_ids(words: DataFrame) -> DataFrame:
    """Add a zero-based `unit` ID to each word: the end token first, then the rest by descending log-count bin."""
    keys = {
        "is_word": col("word") != _END_TOKEN,
        "rarity": -_log_count_bin(),
        "slice": pmod(xxhash64("word"), lit(_NUMBERING_SLICES)),
    }
    keyed = words.withColumns(keys)
    slice_counts = (
        keyed.groupBy(*keys)
        .count()
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )
    sizes = slice_counts["count"].to_numpy()
    offsets = slice_counts.select(list(keys)).append_column(
        "first", pa.array(np.cumsum(sizes) - sizes)
    )
    ranked = keyed.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy("word")) - 1
    )
    ranked = ranked.join(
        broadcast(words.sparkSession.createDataFrame(offsets)), list(keys)
    )
    return ranked.select("word", "count", (col("first") + col("place")).alias("unit"))


def _select_most_frequent(words: DataFrame, max_words: int) -> DataFrame:
    """Select the end token and up to `max_words` frequent words, using a log-count histogram to find the cutoff."""
    within_size_limit = octet_length("word") <= MAX_COMMON_BYTES
    count_bin = _log_count_bin()
    histogram = sorted(
        words.filter(within_size_limit).groupBy(count_bin).count().collect(),
        reverse=True,
    )
    running_totals = itertools.accumulate(count for _, count in histogram)
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals)
            if total > max_words
        ),
        -1,
    )
    return words.filter(
        (col("word") == _END_TOKEN) | (within_size_limit & (count_bin > cutoff_bin))
    )


def _build_lexicon(top_words: DataFrame, num_word_units: int) -> Lexicon:
    table = top_words.toArrow().sort_by("unit")
    if not len(table):
        return Lexicon(
            pa.array([_END_TOKEN]), np.zeros(1, np.int64), np.array([END]), 1
        )
    words = table["word"].combine_chunks().cast(pa.string())
    return Lexicon(
        words, table["count"].to_numpy(), table["unit"].to_numpy(), num_word_units
    )


def _collect_classes_by_unit(classes: DataFrame) -> np.ndarray:
    """Collect class IDs in unit order. Return `[END]` for empty input, as the lexicon always contains the end token."""
    class_ids = classes.toArrow().sort_by("unit")["class"].to_numpy()
    return class_ids if len(class_ids) else np.array([END], np.int32)


def _encode_texts(
    texts: DataFrame, lexicon: Lexicon, word_units: DataFrame, scratch: Scratch
) -> DataFrame:
    """Encode texts as unit IDs for `cluster`. Non-lexicon words are resolved by a join, once per chunk of texts."""
    encode = functools.partial(
        _encode, shared=workers.WorkerModel(texts.sparkSession, copy.copy, lexicon)
    )
    chunks = texts.mapInArrow(encode, "tokens binary, words array<string>")
    chunks = scratch.keep(chunks.withColumn("run", monotonically_increasing_id()))
    words = join_skewed(
        chunks.select("run", posexplode("words").alias("pos", "word")),
        word_units,
        "word",
        "left",
    )
    indexed_unit = struct("pos", coalesce("unit", _suffix_unit(lexicon)).alias("unit"))
    rare_units = words.groupBy("run").agg(
        sort_array(collect_list(indexed_unit))["unit"].alias("others")
    )
    return chunks.drop("words").join(rare_units, "run", "left")


def _encode(
    batches: Iterator[pa.RecordBatch], shared: workers.WorkerModel[Lexicon]
) -> Iterator[pa.RecordBatch]:
    lexicon = shared.get()
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in workers.slices(batch["text"])
    ):
        _, tokens, words = _tokenize(texts)
        lexicon_idx = lexicon.look_up(words)
        units = lexicon.units[lexicon_idx]
        rare_idx = np.flatnonzero(lexicon_idx < 0)
        units[rare_idx] = lexicon.singles + SUFFIX_BUCKETS + np.arange(len(rare_idx))
        rare_words = pa.ListArray.from_arrays([0, len(rare_idx)], words.take(rare_idx))
        yield pa.record_batch({"tokens": [pack(units[tokens])], "words": rare_words})


@dataclass(frozen=True)
class _Scorer:
    """Map-side scorer for the words in the lexicon.

    `steps[a, b]` is the log10 probability of a word of class b following class a, minus the log of its smoothed count.
    """

    lexicon: Lexicon
    common_classes: np.ndarray
    ending_classes: np.ndarray
    steps: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's partial scores and the `rare` words that remain to be scored.

        `before` and `after` hold the classes of a rare word's neighbours, or null if that neighbour is also rare.
        """
        offsets, tokens, words = _tokenize(texts)
        lexicon_idx = self.lexicon.look_up(words)
        is_common = lexicon_idx >= 0
        counts = np.where(is_common, self.lexicon.counts[lexicon_idx], 0)
        classes = self.common_classes[lexicon_idx][tokens]
        is_rare = ~is_common[tokens]
        rare_idx = np.flatnonzero(is_rare)
        log_weights = self.steps[np.roll(classes, 1), classes]
        log_weights[rare_idx] = log_weights[rare_idx + 1] = 0
        rare_words = words.take(tokens[rare_idx])
        rare_fields = [
            rare_words,
            pa.array(self.ending_classes[_hash_suffixes(rare_words)]),
        ]
        rare_fields += [
            pa.array(classes[idx], mask=is_rare[idx])
            for idx in (rare_idx - 1, rare_idx + 1)
        ]
        rare_structs = pa.StructArray.from_arrays(
            rare_fields, ["word", "ending_class", "before", "after"]
        )
        fields = {
            "n_tokens": np.diff(offsets).astype(np.int64),
            "n_known": np.add.reduceat(
                (counts > 0)[tokens], offsets[:-1], dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                (is_common * np.log10(counts + SMOOTHING))[tokens], offsets[:-1]
            ),
            "log_steps": np.add.reduceat(log_weights, offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rare_idx, offsets), pa.int32()), rare_structs
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
