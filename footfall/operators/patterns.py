"""Frequent itemset and sequential pattern mining with a maximum pattern length, extending one item at a time.

Spark's FP-growth has no length limit, so a few large, repeated baskets cause a combinatorial explosion of itemsets, and
its PrefixSpan needs each sequence in a single row. This module gets the frequent pairs from `count_pairs` and only
extends a frequent pattern with items that form a frequent pair with each of its members.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
)

from footfall.operators.cooccurrence import count_pairs
from footfall.operators.joins import asof_join, join_skewed
from footfall.operators.keys import surrogate_key
from footfall.operators.sieve import apply_bloom_filter
from footfall.sources.scratch import Scratch, materialize
from footfall.spark import bounded_task_size


class SupportThreshold(NamedTuple):
    """Minimum support: a frequent pattern occurs in at least `least` groups and at least 1/`one_in` of all groups."""

    least: int
    one_in: int

    def among(self, num_groups: int) -> int:
        return max(self.least, -(-num_groups // self.one_in))


def frequent_sets(
    baskets: DataFrame, support: SupportThreshold, max_size: int
) -> DataFrame:
    """Find frequent itemsets of up to `max_size` items in `baskets`, whose `items` column holds distinct bigints.

    Each row has the sorted `pattern`, its `support` (number of baskets) and its `share` (relative support).
    """
    non_empty = baskets.filter("size(items) > 0")
    deduped = non_empty.groupBy(sort_array("items").alias("items")).agg(
        count("*").alias("weight")
    )
    with Scratch(baskets.sparkSession, "frequent-sets") as scratch:
        deduped, metrics = scratch.keep_measured(deduped, total=F.sum("weight"))
        min_support = support.among(metrics["total"] or 0)

        basket_items = _init_patterns(
            deduped.withColumn("basket", sha2(col("items").cast("string"), 256))
        )
        frequent_items = scratch.keep(
            _filter_frequent_patterns(basket_items, min_support)
        )
        pruned_baskets = scratch.keep(
            join_skewed(basket_items, frequent_items, "pattern", "left_semi")
            .groupBy("basket", "weight")
            .agg(collect_list("item").alias("items"))
            .filter("size(items) > 1")
            .drop("basket")
        )
        pairs = scratch.keep(
            count_pairs(pruned_baskets).filter(col("weight") >= min_support)
        )

        levels = [
            frequent_items,
            pairs.selectExpr("array(a, b) AS pattern", "weight AS support"),
        ]
        matches = _extend_itemsets(_init_patterns(pruned_baskets), pairs)
        while len(levels) < max_size:
            matches = _extend_itemsets(matches, pairs)
            levels.append(scratch.keep(_filter_frequent_patterns(matches, min_support)))
            matches = join_skewed(matches, levels[-1], "pattern", "left_semi")
        return _materialize_patterns(levels[:max_size], metrics["total"])


def _init_patterns(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("item", explode("items")).withColumn(
        "pattern", array("item")
    )


def _extend_itemsets(matches: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        join_skewed(matches, _collect_extension_items(pairs), "item")
        .select(
            "weight", "pattern", array_intersect("items", "partners").alias("items")
        )
        .withColumn("item", explode("items"))
        .withColumn("pattern", array_append("pattern", col("item")))
    )


def frequent_sequences(
    events: DataFrame, support: SupportThreshold, max_length: int
) -> DataFrame:
    """Find frequent sequences of two to `max_length` distinct items in events with `group`, `item` and time `at`.

    A group contains a sequence if the items occur at strictly increasing times, with gaps allowed. Each row has the
    `pattern`, its `support` (number of groups) and its `share` (relative support).

    A match tracks its earliest completion time in `at`, and the first and last time of each remaining candidate item
    in `rest`. A group's events are never collected into one row: its row has one entry per distinct item.
    """
    with Scratch(
        events.sparkSession, "frequent-sequences"
    ) as scratch, bounded_task_size(events.sparkSession):
        time_ranges = events.groupBy("group", "item").agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
        groups = time_ranges.groupBy("group").agg(
            collect_list(struct("item", "first", "last")).alias("rest")
        )
        groups, metrics = scratch.keep_measured(
            groups.withColumn("weight", lit(1)), total=count("*")
        )
        group_key = surrogate_key(groups, "group")
        groups, events = (df.withColumn("group", group_key) for df in (groups, events))
        min_support = support.among(metrics["total"])
        frequent = count_pairs(
            groups.selectExpr("rest.item AS items", "weight")
        ).filter(col("weight") >= min_support)
        pairs = scratch.keep(frequent.selectExpr("stack(2, a, b, b, a) AS (a, b)"))

        levels = []
        matches = groups.select("*", inline("rest")).withColumns(
            {"pattern": array("item"), "at": col("first")}
        )
        while True:
            matches = _extend_sequences(matches, pairs)
            levels.append(scratch.keep(_filter_frequent_patterns(matches, min_support)))
            if len(levels) + 1 >= max_length or levels[-1].isEmpty():
                return _materialize_patterns(levels, metrics["total"])
            pairs = levels[0].selectExpr("pattern[0] AS a", "pattern[1] AS b")
            extendable = join_skewed(
                matches.filter("size(rest) > 1"), levels[-1], "pattern", "left_semi"
            )
            matches = _advance_match_times(scratch.keep(extendable), events, scratch)


def _extend_sequences(matches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each match with every candidate next item, leaving `at` as the time of the previous item."""
    candidates_expr = "filter(rest, other -> other.last > at AND array_contains(partners, other.item)) AS rest"
    return (
        join_skewed(matches, _collect_extension_items(pairs), "item")
        .selectExpr("group", "weight", "pattern", "at", candidates_expr)
        .select("*", inline("rest"))
        .withColumn("pattern", array_append("pattern", col("item")))
    )


def _advance_match_times(
    matches: DataFrame, events: DataFrame, scratch: Scratch
) -> DataFrame:
    """Advance `at` to the next occurrence of the appended item. Only items that already occurred need a lookup."""
    join_keys = ["group", "item"]
    first_occurrences = matches.filter("first > at").withColumn("at", col("first"))
    recurring = matches.filter("first <= at").withColumn("at", col("at") + 1)
    candidates = apply_bloom_filter(
        events.select(*join_keys, "at"), recurring, *join_keys
    ).distinct()
    event_times = scratch.keep(
        join_skewed(
            candidates, recurring.select(join_keys).distinct(), join_keys, "left_semi"
        )
    )
    joined = asof_join(recurring, event_times, join_keys, forward=True)
    return first_occurrences.unionByName(
        scratch.keep(joined.withColumn("at", col("match.at")).drop("match"))
    )


def _filter_frequent_patterns(matches: DataFrame, min_support: int) -> DataFrame:
    return (
        matches.groupBy("pattern")
        .agg(F.sum("weight").alias("support"))
        .filter(col("support") >= min_support)
    )


def _collect_extension_items(pairs: DataFrame) -> DataFrame:
    """Collect the items that can follow each item. The support threshold bounds the size of each list."""
    return pairs.groupBy(col("a").alias("item")).agg(
        collect_list("b").alias("partners")
    )


def _materialize_patterns(levels: list[DataFrame], num_groups: int | None) -> DataFrame:
    patterns = functools.reduce(DataFrame.unionByName, levels)
    return materialize(
        patterns.withColumn("share", col("support") / (num_groups or 1)), "patterns"
    )
