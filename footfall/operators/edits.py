"""Fuzzy join on strings within an edit distance of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    inline,
    least,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed
from footfall.operators.ranking import top_per_group

_GAPS_PER_BLOCK = 64


def best_within_one_edit(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match rows of `text` and `least_weight` against a dictionary of distinct `text` and `weight`.

    `match` and `match_weight` come from the highest-weight entry within one insertion, deletion or substitution,
    provided its weight is at least `least_weight`. Ties go to the lexicographically smaller entry.

    Both sides are expanded into single-gap wildcard patterns, and the dictionary is reduced to its best entry per
    pattern. This avoids pairwise comparison, so the cost stays linear however many strings are similar.
    """
    max_weight_by_length = (
        dictionary.select(
            "weight",
            explode(sequence(F.length("text") - 1, F.length("text") + 1)).alias(
                "length"
            ),
        )
        .groupBy("length")
        .agg(F.max("weight").alias("heaviest"))
    )
    with_max_weight = join_skewed(
        queries.withColumn("length", F.length("text")), max_weight_by_length, "length"
    )
    query_patterns = _explode_edit_patterns(
        with_max_weight.filter("heaviest >= least_weight").select(queries.columns)
    )

    # Entries that share a pattern differ only in the character at the gap, so the full text can be dropped.
    entry_patterns = _explode_edit_patterns(dictionary).select(
        "pattern", "gap_width", "filling", "weight"
    )
    best_entries = top_per_group(
        entry_patterns, ["pattern", "gap_width"], [desc("weight"), "filling"], 1
    ).drop("gap_width", "rank")
    matches = (
        join_skewed(query_patterns.drop("filling"), best_entries, "pattern")
        .filter("weight >= least_weight")
        .selectExpr(
            *queries.columns,
            "concat(left(text, gap), filling, substr(text, gap + gap_width + 1)) AS match",
            "weight AS match_weight",
        )
    )
    return top_per_group(matches, ["text"], [desc("match_weight"), "match"], 1).drop(
        "rank"
    )


def _explode_edit_patterns(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per gap position, either replacing a character or at a character boundary.

    `pattern` is a join key encoding the text on both sides of the gap. Text outside the gap's block is hashed once
    per block, which avoids copying a long string for each of its characters.
    """
    width = col("gap_width")
    offset = col("offset")
    last_gap = F.length("text") - width

    def build_block(start: Column) -> Column:
        outside_text = _remove_substring("text", start, _GAPS_PER_BLOCK + width)
        return struct(
            start.alias("block_start"),
            least(last_gap - start, lit(_GAPS_PER_BLOCK - 1)).alias("last_offset"),
            substr("text", start + 1, _GAPS_PER_BLOCK + width).alias("near"),
            when(outside_text == "", "")
            .otherwise(sha2(outside_text, 256))
            .alias("far"),
        )

    return (
        repartition_for_fanout(texts)
        .withColumn("gap_width", explode(lit([0, 1])))
        .filter(last_gap >= 0)
        .select(
            "*",
            inline(
                transform(sequence(lit(0), last_gap, lit(_GAPS_PER_BLOCK)), build_block)
            ),
        )
        .withColumn("offset", explode(sequence(lit(0), "last_offset")))
        .withColumn("gap", col("block_start") + offset)
        .select(
            *texts.columns,
            "gap",
            "gap_width",
            substr("near", offset + 1, width).alias("filling"),
            concat_ws(
                ":", "gap", "far", _remove_substring("near", offset, width)
            ).alias("pattern"),
        )
    )


def _remove_substring(text_col: str, start: Column, length: Column) -> Column:
    """Remove `length` characters from `text_col` at the zero-based offset `start`."""
    return overlay(text_col, lit(""), start + 1, length)
