"""Shared feature engineering and model training helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    pmod,
    xxhash64,
)

from footfall.operators.joins import join_skewed

NUM_FOLDS = 5


def assign_fold(key: str) -> Column:
    """Assign each row to a deterministic fold by hashing its key."""
    return pmod(xxhash64(key), lit(NUM_FOLDS))


def feature_vector(features: Iterable[Column]) -> Column:
    return array_to_vector(array(*features))


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, features: list[Column], label_col: str
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add `score` to `df`: the probability that `label_col` is true.

    Null features are filled with 0. If `train_df` lacks either class, every row gets the smoothed positive rate.
    """
    total, positives = train_df.agg(count("*"), count_if(label_col)).first()
    if positives in (0, total):
        return df.withColumn("score", lit((positives + 1) / (total + 2)))
    inputs = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    examples = train_df.select(
        feature_vector(inputs).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    # The last digits of the coefficients depend on row order, so round them to keep scores reproducible.
    intercept, *weights = (
        round(float(weight), 9)
        for weight in (model.intercept, *model.coefficients.toArray())
    )
    log_odds = intercept + sum(
        feature * weight for feature, weight in zip(inputs, weights)
    )
    return df.withColumn("score", 1 / (1 + exp(-log_odds)))


def with_target_encoding(
    df: DataFrame, category_col: str, base_rate: float, smoothing: int
) -> DataFrame:
    """Add `<category_col>_lift`: the positive rate of `label` for the row's category, minus `base_rate`.

    Only labelled rows with a different `fold` are used, to prevent target leakage. Rare categories are shrunk towards
    the base rate with a pseudo-count of `smoothing`.
    """
    keyed = df.withColumn("_value", coalesce(col(category_col).cast("string"), lit("")))
    folds = keyed.groupBy("_value", "fold").agg(
        count("label").alias("seen"), count_if("label").alias("positive")
    )
    total, positives = (
        F.sum(name).over(Window.partitionBy("_value")) - col(name)
        for name in ("seen", "positive")
    )
    lifts = folds.select(
        "_value",
        "fold",
        ((positives - total * base_rate) / (total + smoothing)).alias(
            f"{category_col}_lift"
        ),
    )
    return join_skewed(keyed, lifts, ["_value", "fold"]).drop("_value")
