"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.functions import clock
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.windows import SlicedWindow


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df`, whose join keys may be skewed, to `lookup`. `how` is inner, left, left_semi or left_anti.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small, and otherwise splits the skewed partitions of
    `df`. It only splits when both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning, so an aggregation on the same key before or after the join would disable it. Joining on a derived
    copy of the key avoids both cases.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("inner", "left_semi"):
        df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    derived_keys = {f"_join_{key}": F.least(key, key) for key in keys}
    joined = df.withColumns(derived_keys).join(
        lookup.withColumns(derived_keys).drop(*keys), list(derived_keys), how
    )
    return joined.drop(*derived_keys)


def join_tiled(
    left: DataFrame, right: DataFrame, on: str, least: int = 1, rows_per_tile: int = 256
) -> DataFrame:
    """Run a salted many-to-many inner join, dropping keys with fewer than `least` left rows.

    A many-to-many key has small input but huge output, so AQE does not detect the skew. Its left rows are salted into
    tiles of about `rows_per_tile` rows, and its right rows are replicated to each tile so tiles join in parallel.
    """
    key_counts = left.groupBy(on).count().filter(col("count") >= least)
    tile_counts = key_counts.select(
        on, ceil(col("count") / rows_per_tile).alias("_tiles")
    )
    salted = join_skewed(left, tile_counts, on).withColumn(
        "_tile", pmod(xxhash64(*left.columns), "_tiles")
    )
    replicated = join_skewed(right, tile_counts, on).withColumn(
        "_tile", explode(expr("sequence(0, _tiles - 1)"))
    )
    salted, replicated = (
        repartition_for_fanout(side.drop("_tiles"), on, "_tile")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [on, "_tile"]).drop("_tile")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    forward: bool = False,
    tolerance: int | None = None,
) -> DataFrame:
    """Add `match` to each left row: the right row with the same keys that is nearest in time, or null.

    Both sides need the time column `at`. The match is the latest right row at or before the left row, or with
    `forward` the earliest at or after it, within `tolerance` seconds. `match` is a struct of the right row's `at` and
    its other non-key columns; ties on time go to the row with the greatest values in those columns.

    The sides are unioned and sorted rather than joined, and each key is partitioned into time slices, so the cost is
    linear and a hot key is spread over many tasks. Callers should deduplicate first to bound the size of a slice.
    """
    value_cols = [name for name in right.columns if name not in (*keys, "at")]
    position = -col("at") if forward else col("at")
    tagged_left = left.withColumns({"_position": position, "_asks": lit(True)})
    tagged_right = right.select(
        *keys,
        position.alias("_position"),
        lit(False).alias("_asks"),
        struct(
            position.alias("position"), struct("at", *value_cols).alias("row")
        ).alias("_offer"),
    )
    combined = tagged_left.unionByName(tagged_right, allowMissingColumns=True)

    if tolerance is None:
        window = SlicedWindow(
            keys, ["_position", "_asks"], clock.period("_position", clock.DAY)
        )
        with_matches = window.with_running_max(combined, "_offer", "_best")
        match = col("_best.row")
    else:
        with_matches = _asof_match_within_tolerance(combined, keys, tolerance)
        match = when(
            col("_position") - col("_best.position") <= tolerance, col("_best.row")
        )
    return with_matches.filter("_asks").select(*left.columns, match.alias("match"))


def _asof_match_within_tolerance(
    combined: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Match each time slice independently, replicating a right row to the next slice if within `tolerance` of it."""
    width = max(tolerance, clock.HOUR)
    max_position = when(col("_asks"), col("_position")).otherwise(
        col("_position") + tolerance
    )
    slices = sequence(
        clock.period("_position", width), clock.period(max_position, width)
    )
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_position", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return combined.withColumn("_slice", explode(slices)).withColumn(
        "_best", F.max("_offer").over(window)
    )
