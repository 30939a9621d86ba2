"""Bloom filtering to drop non-matching rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

_BLOOM_FILTER_WORDS = 1 << 20


def with_may_match(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Add `may_match`, which is true for every row whose `keys` occur in `lookup_df`, plus some false positives.

    `df` is joined to a broadcast Bloom filter of bounded size, so it is not shuffled. The false positive rate is about
    1% at three million lookup keys and grows beyond that, so an exact check must follow.
    """
    lookup_keys = lookup_df.select(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    word_index, bitmask = _place(keys)
    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *df.columns,
        col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("may_match"),
    )


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows that `with_may_match` flags as possible matches."""
    return with_may_match(df, lookup_df, *keys).filter("may_match").drop("may_match")


def _place(keys: tuple[str, ...]) -> tuple[Column, Column]:
    """Hash the key to the index of a 64-bit word in the filter and a mask for its two bits in that word."""
    hash_expr = f"xxhash64({', '.join(keys)})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (52, 58)
    )
    return expr(f"pmod({hash_expr}, {_BLOOM_FILTER_WORDS})"), expr(bitmask_expr)
