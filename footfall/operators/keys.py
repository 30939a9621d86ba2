"""Compact surrogate keys for long identifiers."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64


def surrogate_key(distinct_df: DataFrame, key: str) -> Column:
    """Return a bigint hash of the column `key` that is unique across `distinct_df`, which must hold each key once.

    A long random id dominates the shuffle size of a narrow row. Hashing shortens it without a join. The hash is
    checked for collisions across all keys and reseeded until there are none.
    """
    for seed in itertools.count():
        hashed_key = _digest(key, seed)
        if distinct_df.groupBy(hashed_key).count().filter("count > 1").isEmpty():
            return hashed_key
        if not distinct_df.groupBy(key).count().filter("count > 1").isEmpty():
            raise ValueError(f"{key} is not distinct")


def _digest(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)
