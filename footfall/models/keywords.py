"""Classification of search queries into product categories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    lit,
    min_by,
    regexp_extract_all,
    struct,
)

from footfall.functions import clock
from footfall.functions.actions import normalize_keyword, is_search
from footfall.operators.joins import asof_join, join_skewed
from footfall.operators.ranking import top_per_group
from footfall.plans import sessions
from footfall.sources.scratch import materialize

# Character bigrams carry meaning in Han script, and 5-grams are robust to typos in Latin script.
_NGRAM_RANGE = (2, 5)
# Pseudo-count of negative examples added to each feature, which reduces the weight of rare features.
_SMOOTHING = 2


def predict_categories(
    actions: DataFrame, cut_off: str | date, click_window: int = 60
) -> DataFrame:
    """Predict the category of searches at or after the cut-off, training on the earlier ones.

    A search is labelled with the first category clicked in its session within `click_window` seconds. The features
    are the full query, its words and its character n-grams, so the model generalises to unseen queries. Each feature
    votes for its most frequent category, weighted by how reliably it predicts that category.
    """
    examples = materialize(
        _build_labelled_examples(
            actions, clock.parse_epoch_seconds(cut_off), click_window
        ),
        "search-examples",
    )
    train_df = examples.filter("is_training")
    test_df = examples.filter("NOT is_training")

    label_counts = (
        _explode_ngrams(train_df)
        .groupBy("clue", "label")
        .agg(F.sum("examples").alias("examples"))
    )
    feature_weights = label_counts.groupBy("clue").agg(
        min_by("label", struct(-col("examples"), "label")).alias("vote"),
        # Use integer weights so that sums do not depend on row order.
        floor(1e6 * (F.max("examples") / (F.sum("examples") + _SMOOTHING)) ** 2).alias(
            "strength"
        ),
    )
    votes = (
        join_skewed(
            _explode_ngrams(test_df.select("search_keyword").distinct()),
            feature_weights,
            "clue",
        )
        .groupBy("search_keyword", "vote")
        .agg(F.sum("strength").alias("strength"))
    )
    predictions = top_per_group(
        votes, ["search_keyword"], [desc("strength"), "vote"], 1
    )
    majority_class = (
        train_df.groupBy("label")
        .agg(F.sum("examples").alias("total"))
        .orderBy(desc("total"), "label")
        .limit(1)
    )
    seen_keywords = train_df.select(
        "search_keyword", lit(True).alias("seen")
    ).distinct()
    return (
        test_df.join(predictions, "search_keyword", "left")
        .join(seen_keywords, "search_keyword", "left")
        .select(
            col("search_keyword").alias("keyword"),
            "label",
            "examples",
            col("seen").isNotNull().alias("seen"),
            coalesce("vote", majority_class.select("label").scalar()).alias(
                "predicted_category"
            ),
        )
    )


def _build_labelled_examples(
    actions: DataFrame, cut_off: int, click_window: int
) -> DataFrame:
    events = sessions.session_actions(actions)
    # Start the window one second after the search to exclude clicks in the same second.
    searches = (
        events.filter(is_search())
        .groupBy("session_id", (col("at") + 1).alias("at"), "search_keyword")
        .count()
    )
    clicks = (
        events.filter("click_category_id IS NOT NULL")
        .groupBy("session_id", "at")
        .agg(F.min("click_category_id").alias("label"))
    )
    return (
        asof_join(
            searches, clicks, ["session_id"], forward=True, tolerance=click_window - 1
        )
        .filter("match IS NOT NULL")
        .groupBy(
            "search_keyword", "match.label", (col("at") <= cut_off).alias("is_training")
        )
        .agg(F.sum("count").alias("examples"))
    )


def _explode_ngrams(searches: DataFrame) -> DataFrame:
    """Explode `search_keyword` into one row per distinct feature (`clue`): full text, word or character n-gram."""
    patterns = (
        "(?=( [^ ]+ )).",
        *(f"(?s)(?=(.{{{length}}}))." for length in _NGRAM_RANGE),
    )
    features = concat(
        array("text"),
        *(regexp_extract_all("text", lit(pattern), 1) for pattern in patterns),
    )
    padded = searches.withColumn(
        "text", concat(lit(" "), normalize_keyword(), lit(" "))
    )
    return padded.select(
        *searches.columns, explode(array_distinct(features)).alias("clue")
    )
