"""Set similarity join using MinHash locality-sensitive hashing (LSH)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed, join_tiled
from footfall.operators.sieve import apply_bloom_filter
from footfall.sources.scratch import Scratch, materialize
from footfall.spark import bounded_task_size

_MIN_HASHES_PER_BAND = 4
# Assumed Jaccard similarity between unrelated sets, caused by popular items.
_BASELINE_SIMILARITY = 0.05


def similar_sets(
    members: DataFrame,
    min_jaccard: Fraction,
    least_size: int = 1,
    false_negative_rate: float = 0.01,
) -> DataFrame:
    """Return owner pairs `a` < `b` whose item sets have a Jaccard similarity of at least `min_jaccard`.

    `members` must have `owner` and `item` columns. Sets with fewer than `least_size` items are ignored.

    `shared` and `jaccard` are exact, so there are no false positives. A pair at the threshold is missed with
    probability `false_negative_rate`, and more similar pairs far less often. Sets are never collected into a single
    row, so they can be any size. Identical sets are deduplicated before the search.
    """
    spark = members.sparkSession
    with Scratch(spark, "similar-sets") as scratch, bounded_task_size(spark):
        candidate_owners = (
            members.groupBy("owner").count().filter(col("count") >= least_size)
        )
        members = apply_bloom_filter(
            members.select("owner", "item"), candidate_owners, "owner"
        ).distinct()
        members = scratch.keep(
            members.hint("rebalance", "owner").sortWithinPartitions("owner")
        )
        eligible_owners = _compute_fingerprints(members).filter(
            col("size") >= least_size
        )
        owners, metrics = scratch.keep_measured(eligible_owners, count=count("*"))
        sets = owners.groupBy("digest", "size").agg(
            F.min("owner").alias("owner"), count("*").alias("owners")
        )
        # Use a numeric surrogate key for each set, which is much cheaper to shuffle than its digest.
        sets = scratch.keep(sets.withColumn("set", monotonically_increasing_id()))
        owners = join_skewed(
            owners, sets.select("digest", "size", "set"), ["digest", "size"]
        )
        items = scratch.keep(
            join_skewed(members, sets, "owner").select("set", "size", "item")
        )

        num_bands, hashes_per_band = _choose_band_params(
            metrics["count"], min_jaccard, false_negative_rate
        )
        with bounded_task_size(spark, metrics["count"] * num_bands):
            buckets = scratch.keep(_buckets(items, num_bands, hashes_per_band))
            collisions = scratch.keep(
                apply_bloom_filter(
                    buckets,
                    buckets.groupBy("bucket").count().filter("count > 1"),
                    "bucket",
                )
            )
        verified_pairs = _verify_candidate_pairs(
            _generate_candidate_pairs(collisions), items, min_jaccard
        )
        exact_matches = sets.filter("owners > 1").selectExpr(
            "set AS left", "set AS right", "size AS shared", "1D AS jaccard"
        )
        return materialize(
            _expand_to_owner_pairs(
                scratch.keep(verified_pairs.unionByName(exact_matches)), owners
            ),
            "similar-sets",
        )


def _compute_fingerprints(members: DataFrame) -> DataFrame:
    """Return the `size` and an order-independent 128-bit `digest` of each owner's set."""
    digest_parts = (
        bit_xor(xxhash64(lit(salt), "item")) for salt in ("first", "second")
    )
    digest = concat_ws(":", *map(F.hex, digest_parts))
    return members.groupBy("owner").agg(
        digest.alias("digest"), count("*").alias("size")
    )


def _choose_band_params(
    num_sets: int, min_jaccard: Fraction, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Hashes per band grow with the number of sets, keeping random collisions to about one per set and band at any
    scale. The number of bands is then chosen to meet the target false negative rate.
    """
    hashes_per_band = max(
        _MIN_HASHES_PER_BAND,
        math.ceil(math.log(num_sets + 1, 1 / _BASELINE_SIMILARITY)),
    )
    band_match_prob = min(float(min_jaccard), 0.99) ** hashes_per_band
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob)),
        hashes_per_band,
    )


def _buckets(items: DataFrame, num_bands: int, hashes_per_band: int) -> DataFrame:
    """Compute an LSH `bucket` per set and band, shared by sets whose MinHash values in that band all match."""
    minhashes = (
        F.min(xxhash64("band", lit(hash_index), "item"))
        for hash_index in range(hashes_per_band)
    )
    banded = repartition_for_fanout(items, "set").withColumn(
        "band", explode(sequence(lit(1), lit(num_bands)))
    )
    return (
        banded.groupBy("set", "size", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    left, right = (
        buckets.toDF(side, f"{side}_size", "bucket") for side in ("left", "right")
    )
    return (
        join_tiled(left, right, "bucket", least=2).filter("left < right").drop("bucket")
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Compute the exact Jaccard similarity of candidate pairs and keep those that meet `min_jaccard`."""
    size_filtered_pairs = candidates.filter(
        f"least(left_size, right_size) * {min_jaccard.denominator} >= greatest(left_size, right_size) * {min_jaccard.numerator}"
    ).distinct()
    left_items = join_skewed(
        size_filtered_pairs, items.selectExpr("set AS left", "item"), "left"
    )
    return (
        join_skewed(
            left_items,
            items.selectExpr("set AS right", "item"),
            ["right", "item"],
            "left_semi",
        )
        .groupBy("left", "right", expr("left_size + right_size AS both_sizes"))
        .agg(count("*").alias("shared"))
        .filter(
            f"shared * {min_jaccard.denominator} >= (both_sizes - shared) * {min_jaccard.numerator}"
        )
        .selectExpr(
            "left", "right", "shared", "shared / (both_sizes - shared) AS jaccard"
        )
    )


def _expand_to_owner_pairs(matches: DataFrame, owners: DataFrame) -> DataFrame:
    left_owners = join_skewed(
        owners.selectExpr("owner AS one", "set AS left"), matches, "left"
    )
    return (
        join_tiled(
            left_owners, owners.selectExpr("owner AS other", "set AS right"), "right"
        )
        .filter("left <> right OR one < other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "shared", "jaccard"
        )
    )
