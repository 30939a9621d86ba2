"""Search keyword analytics. Keywords are normalized to ignore case and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
)

from footfall.functions import clock
from footfall.functions.actions import normalize_keyword, is_click, is_search
from footfall.functions.once import once
from footfall.operators.edits import best_within_one_edit
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import asof_join
from footfall.operators.ranking import top_per_group
from footfall.plans import sessions, trails

_TREND_DAYS = 7


def get_normalized_searches(actions: DataFrame) -> DataFrame:
    """Return non-empty searches with their normalized text in the `keyword` column."""
    return (
        actions.filter(is_search())
        .withColumn("keyword", once(normalize_keyword()))
        .filter("keyword <> ''")
    )


def compute_keyword_performance(
    actions: DataFrame, click_within: int = 60
) -> DataFrame:
    """Count searches per keyword and those followed by a click in the same session within `click_within` seconds."""
    session_actions = sessions.session_actions(actions)
    # Clicks in the same second as the search do not count, so the match window starts one second later.
    searches = (
        get_normalized_searches(session_actions)
        .groupBy("session_id", (col("at") + 1).alias("at"), "keyword")
        .count()
    )
    clicks = session_actions.filter(is_click()).select("session_id", "at").distinct()
    return (
        asof_join(
            searches, clicks, ["session_id"], forward=True, tolerance=click_within - 1
        )
        .groupBy("keyword")
        .agg(
            F.sum("count").alias("searches"),
            count_distinct("session_id").alias("sessions"),
            expr("sum(if(match IS NULL, 0, count)) AS clicked"),
        )
        .withColumn("click_rate", col("clicked") / col("searches"))
    )


def get_top_refinements(
    actions: DataFrame, max_gap_seconds: int = 5 * clock.MINUTE, count: int = 3
) -> DataFrame:
    """Return the top `count` refinements for each keyword, ranked by distinct sessions.

    A refinement is a different keyword searched next in the same session within `max_gap_seconds`.
    """
    searches = trails.with_adjacent_steps(
        trails.build_steps(
            get_normalized_searches(sessions.session_actions(actions)), "keyword"
        )
    )
    refinement_counts = (
        searches.filter(
            (col("next.item") != col("item"))
            & (col("next.at") - col("at") <= max_gap_seconds)
        )
        .groupBy(col("item").alias("keyword"), col("next.item").alias("next_keyword"))
        .agg(count_distinct("session_id").alias("sessions"))
    )
    top_refinements = top_per_group(
        refinement_counts, ["keyword"], [desc("sessions"), "next_keyword"], count
    )
    return top_refinements.select("keyword", "rank", "next_keyword", "sessions")


def get_trending_keywords(actions: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's fastest-growing keywords, using add-one smoothing so rare keywords do not dominate."""
    prior_week_window = (
        Window.partitionBy("keyword").orderBy("day").rangeBetween(-_TREND_DAYS, -1)
    )
    daily_growth = (
        get_normalized_searches(sessions.timed_actions(actions))
        .groupBy(clock.day_of("at").alias("day"), "keyword")
        .agg(F.count("*").alias("searches"))
        .withColumn(
            "prior_searches",
            coalesce(F.sum("searches").over(prior_week_window), lit(0)),
        )
        .withColumn(
            "growth",
            _TREND_DAYS * (col("searches") + 1) / (col("prior_searches") + _TREND_DAYS),
        )
    )
    return top_per_group(
        daily_growth, ["day"], [desc("growth"), desc("searches"), "keyword"], count
    ).select(
        clock.format_day("day").alias("day"),
        "rank",
        "keyword",
        "searches",
        "prior_searches",
        "growth",
    )


def suggest_spellings(
    actions: DataFrame, times_as_often: int = 5, min_length: int = 4
) -> DataFrame:
    """For each keyword, suggest the most searched keyword at edit distance 1.

    A suggestion must have at least `times_as_often` times as many searches. It must also have at least `min_length`
    characters, since nearly all short words are one edit away from another word.
    """
    if times_as_often < 2:
        raise ValueError(
            "times_as_often must be at least 2, or a keyword would be suggested for itself"
        )
    keyword_counts = (
        get_normalized_searches(actions)
        .groupBy(col("keyword").alias("text"))
        .agg(F.count("*").alias("weight"))
    )
    candidates = keyword_counts.filter(
        (col("weight") >= times_as_often) & (length("text") >= min_length)
    )
    query_terms = keyword_counts.select(
        "text", (col("weight") * times_as_often).alias("least_weight")
    )
    return best_within_one_edit(query_terms, candidates).selectExpr(
        "text AS keyword",
        f"least_weight DIV {times_as_often} AS searches",
        "match AS suggestion",
        "match_weight AS suggestion_searches",
    )


def suggest_completions(
    actions: DataFrame, count: int = 5, min_users: int = 3
) -> DataFrame:
    """Return the top `count` keywords by distinct users for each prefix (the `typed` column).

    A keyword needs at least `min_users` users, so that one person's searches are not exposed to others.
    """
    searches = get_normalized_searches(actions.filter("user_id IS NOT NULL"))
    user_counts = searches.groupBy("keyword").agg(
        count_distinct("user_id").alias("users")
    )
    prefixes = (
        repartition_for_fanout(user_counts.filter(col("users") >= min_users), "keyword")
        .withColumn("length", explode(sequence(lit(1), length("keyword"))))
        .select(left("keyword", "length").alias("typed"), "keyword", "users")
    )
    top_completions = top_per_group(
        prefixes, ["typed"], [desc("users"), "keyword"], count
    )
    return top_completions.select("typed", "rank", "keyword", "users")
