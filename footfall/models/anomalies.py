"""Session anomaly detection using empirical tail probabilities (based on Li et al., ECOD, 2022)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    broadcast,
    col,
    count,
    desc,
    element_at,
    expr,
    greatest,
    lit,
    log,
    log10,
    sqrt,
    struct,
)

from footfall.functions.actions import parse_id_list, kind_counts
from footfall.operators.joins import join_skewed
from footfall.operators.keys import surrogate_key
from footfall.plans import sessions, trails
from footfall.sources.scratch import materialize
from footfall.spark import bounded_task_size

# SQL expressions for abuse signals, by group. Each is non-negative, and higher is more suspicious. Smoothing constants
# in the denominators keep sessions with only two or three actions from becoming outliers by chance.
SIGNALS = {
    "pace": {
        "many_actions": "step_length",
        "fast": "60 * step_length / (visit_length + 60)",
        "mechanical_rhythm": "least(moves, 30) * (mean_gap + 1) / (30 * (gap_spread + 1))",
    },
    "path": {
        "rare_moves": "exp(surprise / (moves + 5))",
        "repeated_moves": "moves / (distinct_moves + 5)",
    },
    "purchase": {
        "many_orders": "orders",
        "large_basket": "largest_basket",
        "orders_without_browsing": "orders / (clicks + 2)",
        "payments_without_orders": "greatest(payments - orders, 0)",
    },
}
_BINS_PER_DOUBLING = 8

# Prior probability of a page transition, and the weight of that prior as a number of sessions.
_UNSEEN_TRANSITION_PROB = 0.001
_PRIOR_SESSIONS = 20

# Transitions with a frequency of at least 1 in N are broadcast, which caps the broadcast table at N rows.
_MAX_COMMON_TRANSITIONS = 500_000


def scores(actions: DataFrame) -> DataFrame:
    """Score each session's pace, path and purchases; `score` combines them and `main_signal` names the top signal.

    A signal's score is -log10 of the fraction of sessions with a value at least as high, so 3 means one in a thousand.
    Scores are combined with the L2 norm, so one extreme signal outweighs the many mild signals of a long shopping
    session. No labels or thresholds are needed.
    """
    signals = {name: sql for group in SIGNALS.values() for name, sql in group.items()}
    # Logarithmic bins limit each histogram to a few hundred rows, regardless of the value range.
    bins = (
        f"floor({_BINS_PER_DOUBLING} * log2(1 + coalesce({sql}, 0))) AS {name}"
        for name, sql in signals.items()
    )
    with bounded_task_size(actions.sparkSession):
        binned = materialize(
            _session_features(actions).selectExpr("session_id", "user_id", *bins),
            "session-signals",
        )

    with_rarities = binned.withColumn(
        "rarities", _compute_rarity_scores(binned, list(signals)).scalar()
    )
    group_scores = {
        f"{group}_score": _l2_norm(names) for group, names in SIGNALS.items()
    }
    return (
        with_rarities.withColumns(
            {name: expr(f"rarities.{name}[{name}]") for name in signals}
        )
        .withColumns(group_scores)
        .withColumns(
            {
                "score": _l2_norm(group_scores),
                "main_signal": _argmax_column(list(signals)),
            }
        )
        .select("session_id", "user_id", *group_scores, "score", "main_signal")
    )


def _compute_rarity_scores(binned: DataFrame, signals: list[str]) -> DataFrame:
    """Return a single row holding a struct with one bin-to-score map per signal."""
    by_signal = Window.partitionBy("signal")
    rarity = log10(
        F.sum("count").over(by_signal)
        / F.sum("count").over(by_signal.orderBy(desc("bin")))
    )
    histograms = (
        binned.unpivot([], signals, "signal", "bin").groupBy("signal", "bin").count()
    )
    maps = (
        expr(
            f"map_from_entries(collect_list(if(signal = '{name}', entry, NULL))) AS {name}"
        )
        for name in signals
    )
    return histograms.withColumn("entry", struct("bin", rarity)).agg(struct(*maps))


def _l2_norm(columns: Iterable[str]) -> Column:
    return sqrt(sum(col(name) ** 2 for name in columns))


def _argmax_column(columns: list[str]) -> Column:
    return element_at(
        lit(columns), array_position(array(*columns), greatest(*columns)).cast("int")
    )


def _session_features(actions: DataFrame) -> DataFrame:
    events = sessions.session_actions(actions)
    totals = sessions.rollup(
        events,
        *kind_counts(),
        F.max(array_size(parse_id_list("order_product_ids"))).alias("largest_basket"),
    )
    totals = materialize(totals, "session-totals")
    session_key = surrogate_key(totals, "session_id")

    page_steps = trails.build_steps(
        events.withColumn("session_id", session_key), "page_id"
    )
    page_paths = trails.with_adjacent_steps(page_steps).withColumn(
        "gap", expr("double(next.at - at)")
    )
    transitions = materialize(
        page_paths.filter("next IS NOT NULL")
        .groupBy(
            "session_id", col("item").alias("source"), col("next.item").alias("target")
        )
        .agg(
            count("*").alias("times"),
            F.sum("gap").alias("gap"),
            F.sum(col("gap") ** 2).alias("squared_gap"),
        ),
        "session-moves",
    )
    # Use leave-one-out session counts so that a bot cannot make its own transitions look common.
    outgoing = F.sum("count").over(Window.partitionBy("source"))
    surprisal = -log(
        (col("count") - 1 + _PRIOR_SESSIONS * _UNSEEN_TRANSITION_PROB)
        / (outgoing - 1 + _PRIOR_SESSIONS)
    )
    lookup = materialize(
        transitions.groupBy("source", "target")
        .count()
        .withColumn("surprise", surprisal),
        "surprises",
    )
    path_features = (
        _with_surprisal(transitions, lookup)
        .groupBy(col("session_id").alias("number"))
        .agg(
            F.sum("times").alias("moves"),
            count("*").alias("distinct_moves"),
            expr("sum(times * surprise) AS surprise"),
            expr("sum(gap) / sum(times) AS mean_gap"),
            expr(
                "sqrt(greatest(sum(squared_gap) / sum(times) - pow(sum(gap) / sum(times), 2), 0)) AS gap_spread"
            ),
        )
    )
    return totals.withColumn("number", session_key).join(
        path_features, "number", "left"
    )


def _with_surprisal(transitions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add each transition's surprisal as `surprise`. Common transitions are broadcast; only rare ones are shuffled."""
    join_keys = ["source", "target"]
    common = lookup.filter(
        col("count") * _MAX_COMMON_TRANSITIONS >= transitions.count()
    ).drop("count")
    joined = transitions.join(broadcast(common), join_keys, "left")
    rare = join_skewed(
        joined.filter("surprise IS NULL").drop("surprise"),
        lookup.drop("count"),
        join_keys,
    )
    return joined.filter("surprise IS NOT NULL").unionByName(rare)
