"""User models: churn prediction and age estimation."""

from __future__ import annotations

import functools
from datetime import date

from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log1p,
    log2,
    pmod,
    when,
)

from footfall.functions import clock
from footfall.functions.actions import is_order
from footfall.functions.buckets import MAX_AGE
from footfall.models.learning import NUM_FOLDS, assign_fold, with_predicted_probability
from footfall.plans import sessions
from footfall.sources.scratch import Scratch, materialize

# Exponential decay for the recent activity feature: an active day's weight falls to 1/e after this many days.
_DECAY_DAYS = 7

# Fallback estimate when the training folds contain no known ages.
_DEFAULT_AGE = 35.0
# Number of feature hashing buckets in the age model. Category IDs with the same remainder share a bucket.
_AGE_NUM_FEATURES = 1021
# The ridge penalty is this value divided by the number of known ages, so it weakens as the training set grows.
_AGE_L2_PENALTY = 20


def predict_churn(
    actions: DataFrame,
    cut_off: str | date,
    history_days: int = 28,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict churn (no activity for `horizon_days`) for users active in the `history_days` before the cut-off.

    The model trains on a snapshot taken one horizon earlier, whose labels are known at the cut-off.
    The returned `churned` column is the ground truth for evaluation and does not affect the scores.
    """
    cut_off_day = clock.parse_epoch_day(cut_off)
    snapshot_days = explode(lit([cut_off_day - horizon_days, cut_off_day]))
    daily_activity = (
        sessions.user_actions(actions)
        .groupBy("user_id", clock.day_of("at").alias("day"))
        .agg(count("*").alias("actions"), count_if(is_order()).alias("orders"))
        .withColumn("asked_on", snapshot_days)
        .withColumn("days_ago", col("asked_on") - col("day"))
        .filter(col("days_ago").between(1 - horizon_days, history_days))
    )
    feature_exprs = {
        "active_days": "count(*)",
        "days_since_last": "min(days_ago)",
        "days_since_first": "max(days_ago)",
        "recent_activity": f"sum(CAST(exp(-days_ago / {_DECAY_DAYS}) AS decimal(9, 6)))",
        "actions": "sum(actions)",
        "orders": "sum(orders)",
    }
    examples = daily_activity.groupBy("user_id", "asked_on").agg(
        expr("min(days_ago) > 0 AS churned"),
        *(
            expr(f"{sql} FILTER (WHERE days_ago > 0) AS {name}")
            for name, sql in feature_exprs.items()
        ),
    )
    examples = materialize(examples.filter("active_days > 0"), "churn-cases")
    is_current = col("asked_on") == cut_off_day
    scored = with_predicted_probability(
        examples.filter(is_current),
        examples.filter(~is_current),
        [log1p(name) for name in feature_exprs],
        "churned",
    )
    return scored.select("user_id", "active_days", "churned", "score")


def estimate_ages(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate the age of each user with clicks from their clicked categories, using ridge regression on known ages.

    Predictions are out-of-fold, so a user's own age never leaks into their estimate.
    """
    bucket = pmod("click_category_id", lit(_AGE_NUM_FEATURES)).alias("weight")
    # Log-scale the term frequency (one extra token per doubling of clicks) so that crawlers do not dominate.
    tokens = array_repeat(col("weight").cast("string"), log2("count").cast("int") + 1)
    ages = (
        users.filter(col("age").between(1, MAX_AGE))
        .groupBy("user_id")
        .agg(F.min("age").alias("known_age"))
    )
    examples = (
        actions.groupBy("user_id", bucket)
        .count()
        .dropna()
        .groupBy("user_id")
        .agg(flatten(collect_list(tokens)).alias("mentions"))
        .join(ages, "user_id", "left")
        .withColumn("fold", assign_fold("user_id"))
    )
    train_sizes = {
        str(fold): count(when(col("fold") != fold, col("known_age")))
        for fold in range(NUM_FOLDS)
    }
    examples, train_sizes = Scratch(actions.sparkSession, "tastes").keep_measured(
        examples, **train_sizes
    )
    if any(train_sizes.values()):
        cv = CountVectorizer(inputCol="mentions", outputCol="counts")
        examples = Normalizer(inputCol="counts", outputCol="features").transform(
            cv.fit(examples).transform(examples)
        )

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = examples.filter(col("fold") == fold)
        train_size = train_sizes[str(fold)]
        if not train_size:
            return holdout_df.withColumn("prediction", lit(_DEFAULT_AGE))
        ridge = LinearRegression(
            labelCol="known_age",
            regParam=_AGE_L2_PENALTY / train_size,
            standardization=False,
            solver="normal",
        )
        return ridge.fit(
            examples.filter((col("fold") != fold) & col("known_age").isNotNull())
        ).transform(holdout_df)

    predictions = functools.reduce(
        DataFrame.unionByName, map(predict_fold, range(NUM_FOLDS))
    )
    age = F.round(least(greatest("prediction", lit(1)), lit(MAX_AGE)), 2)
    return predictions.select("user_id", "known_age", age.alias("estimated_age"))
