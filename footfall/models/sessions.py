"""Session models: order propensity, segmentation and next-page prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    log1p,
    stddev_pop,
    when,
)

from footfall.functions import clock
from footfall.functions.actions import KIND_COUNTS, is_order, kind_counts
from footfall.functions.buckets import MAX_AGE
from footfall.models.learning import (
    NUM_FOLDS,
    feature_vector,
    assign_fold,
    with_predicted_probability,
    with_target_encoding,
)
from footfall.operators.fanout import expand_copies
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_per_group
from footfall.plans import sessions, trails
from footfall.sources.scratch import Scratch, materialize

# Target encoding smoothing: the sample count at which a value's own order rate and the global rate have equal weight.
_SMOOTHING_WEIGHTS = {"user_id": 10, "entry_page": 30, "first_category": 30}


def predict_order_propensity(
    actions: DataFrame, users: DataFrame, cut_off: str | date, window_seconds: int = 30
) -> DataFrame:
    """Predict the probability of a later order for sessions with no order in their first `window_seconds`.

    The model trains on sessions that start before the cut-off and scores the rest. Features are limited to activity in
    that window, the profile of the user signed in by then, and target encodings of the user, entry page and first
    category computed from the training sessions.
    """
    profiles = users.groupBy("user_id").agg(
        expr(f"min(age) FILTER (WHERE age BETWEEN 1 AND {MAX_AGE}) AS age"),
        expr("bool_or(sex = 'female') AS is_female"),
    )
    is_training = col("start_at") < clock.parse_epoch_seconds(cut_off)
    scratch = Scratch(actions.sparkSession, "propensity-cases")
    examples, metrics = scratch.keep_measured(
        join_skewed(
            _extract_early_session_features(actions, window_seconds),
            profiles,
            "user_id",
            "left",
        ).withColumns(
            {
                "label": when(is_training, col("ordered")),
                "fold": when(is_training, assign_fold("session_id")).otherwise(
                    NUM_FOLDS
                ),
            }
        ),
        base_rate=avg(col("label").cast("int")),
    )
    for category_col, smoothing in _SMOOTHING_WEIGHTS.items():
        examples = with_target_encoding(
            examples, category_col, metrics["base_rate"] or 0.0, smoothing
        )
    examples = scratch.keep(examples)

    features = [
        *(log1p(name) for name in ("actions", "searches", "clicks", "payments")),
        *(col(name) for name in ("active_seconds", "age", "is_female")),
        *(isnull(name) for name in ("user_id", "age")),
        *(col(f"{category_col}_lift") for category_col in _SMOOTHING_WEIGHTS),
    ]
    scored = with_predicted_probability(
        examples.filter(~is_training), examples.filter(is_training), features, "ordered"
    )
    return scored.select("session_id", "ordered", "score")


def _extract_early_session_features(
    actions: DataFrame, window_seconds: int
) -> DataFrame:
    """Aggregate each session's first `window_seconds`, excluding sessions with an order in that window.

    The `ordered` column indicates whether the session placed an order later.
    """
    events = sessions.session_actions(actions)
    count_cols = ("actions", *KIND_COUNTS)
    outcomes = sessions.rollup(events, bool_or(is_order()).alias("ordered"))
    per_second = events.groupBy("session_id", "at").agg(
        F.count("*").alias("actions"),
        *kind_counts(),
        *(
            F.min(name).alias(name)
            for name in ("user_id", "page_id", "click_category_id")
        ),
    )
    return (
        join_skewed(
            per_second,
            outcomes.select("session_id", "start_at", "ordered"),
            "session_id",
        )
        .filter(col("at") <= col("start_at") + window_seconds)
        .groupBy("session_id", "start_at", "ordered")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.min("user_id").alias("user_id"),
            (F.max("at") - F.min("at")).alias("active_seconds"),
            expr(
                "min_by(page_id, at) FILTER (WHERE page_id IS NOT NULL) AS entry_page"
            ),
            expr(
                "min_by(click_category_id, at) FILTER (WHERE click_category_id IS NOT NULL) AS first_category"
            ),
        )
        .filter("orders = 0")
    )


def segments(actions: DataFrame, count: int = 6, num_runs: int = 3) -> DataFrame:
    """Cluster sessions with k-means on log-scaled, standardised duration and action counts by type.

    Sessions with identical features are collapsed into one weighted point, making it cheap to keep the best of
    `num_runs` random initialisations.
    """
    feature_cols = ("visit_length", *KIND_COUNTS)
    scratch = Scratch(actions.sparkSession, "session-points")
    session_features, stddevs = scratch.keep_measured(
        sessions.build_sessions(actions, *kind_counts()).select(
            "session_id", *feature_cols
        ),
        **{name: stddev_pop(log1p(name)) for name in feature_cols},
    )
    scaled_features = [
        log1p(name) / stddev for name, stddev in stddevs.items() if stddev
    ]
    if not scaled_features:
        return session_features.withColumn("segment", lit(0))
    vector = feature_vector(scaled_features).alias("features")
    weighted_points = scratch.keep(
        session_features.groupBy(*feature_cols).count()
    ).select(vector, "count")
    k_means = KMeans(
        k=count, maxIter=50, tol=0.02, weightCol="count", predictionCol="segment"
    )
    models = (
        k_means.fit(weighted_points, {k_means.seed: seed}) for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(session_features.select("*", vector)).drop("features")


def predict_next_pages(actions: DataFrame, cut_off: str | date) -> DataFrame:
    """Predict the next page at each step of sessions starting at or after the cut-off, training on earlier sessions.

    The model is a first-order Markov chain. It predicts the current page's most frequent successor, falling back to
    the most viewed page if none was observed.
    """
    events = sessions.session_actions(actions)
    splits = sessions.rollup(events).select(
        "session_id",
        (col("start_at") < clock.parse_epoch_seconds(cut_off)).alias("is_training"),
    )
    page_steps = materialize(
        join_skewed(trails.build_steps(events, "page_id"), splits, "session_id"),
        "page-stops",
    )

    transitions = trails.moves(
        trails.with_adjacent_steps(page_steps.filter("is_training"))
    )
    transitions = materialize(
        transitions.groupBy("source", "target").agg(F.sum("weight").alias("weight")),
        "page-moves",
    )
    successors = top_per_group(
        transitions.filter("target IS NOT NULL"),
        ["source"],
        [desc("weight"), "target"],
        1,
    )
    most_viewed = (
        transitions.groupBy("source")
        .agg(F.sum("weight").alias("views"))
        .orderBy(desc("views"), "source")
        .limit(1)
    )

    test_steps = trails.step_window().with_running_sum(
        page_steps.filter("NOT is_training"), "copies", "last_step"
    )
    next_page_lookup = successors.selectExpr("source AS item", "target")
    predictions = join_skewed(
        trails.with_adjacent_steps(test_steps), next_page_lookup, "item", "left"
    ).withColumn(
        "predicted_page", coalesce("target", most_viewed.select("source").scalar())
    )
    expanded_steps = expand_copies(predictions).selectExpr(
        "session_id",
        "last_step - copies + copy_no AS step_no",
        "item AS page_id",
        "if(copy_no < copies, item, next.item) AS next_page",
        "predicted_page",
    )
    return expanded_steps.filter("next_page IS NOT NULL")
