"""Skew-resistant window functions that avoid shuffling all of a key's rows to one task."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from footfall.sources.scratch import materialize

SLICES_PER_SPAN = 256

_SPAN, _SLICE = "_span", "_slice"


class _RunningAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
_MAX = _RunningAggregate(F.max, greatest)


@dataclass(frozen=True)
class SlicedWindow:
    """An equivalent of `Window.partitionBy(keys).orderBy(order)` that scales to skewed keys of any size.

    A regular window sorts each key in a single task, and a guest account or a never-ending session can make up a third
    of the log. This class splits each key into slices (e.g. hourly) that are processed in parallel. One or two boundary
    rows per slice are then used to merge slices into spans, and spans into the final result. Results are exact, and no
    task receives a large share of a key even if bad timestamps spread it over centuries.

    Each method eagerly evaluates its input once, writing the slices to scratch storage before merging them.

    `slice_by` must be an integer that is non-decreasing in `order`, which must be unique per key. Keys cannot be null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` and `next` structs with the `columns` of the adjacent rows, or null at a key's boundaries."""
        row = struct(*columns)
        is_boundary = isnull("previous") | isnull("next")
        resolved = []
        pending = self._sliced(df).withColumns(
            {"previous": lit(None), "next": lit(None)}
        )
        for partition_cols in ([_SPAN, _SLICE], [_SPAN], []):
            window = Window.partitionBy(*self.keys, *partition_cols).orderBy(
                *self.order
            )
            neighbours = {
                "previous": lag(row).over(window),
                "next": lead(row).over(window),
            }
            pending = pending.withColumns(
                {
                    name: coalesce(name, neighbour)
                    for name, neighbour in neighbours.items()
                }
            )
            if _SLICE in partition_cols:
                pending = materialize(pending, "slices")
            if partition_cols:
                resolved.append(pending.filter(~is_boundary))
                pending = pending.filter(is_boundary)
        return functools.reduce(DataFrame.unionByName, resolved, pending).drop(
            _SPAN, _SLICE
        )

    def with_running_sum(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        total: str | None = None,
        is_large: Column | None = None,
    ) -> DataFrame:
        """Add the inclusive running sum of `value_col` as `output_col`, and optionally the per-key sum as `total`.

        Pass `is_large` to flag the keys that may be skewed; it must be non-null and constant within a key. Other keys
        use a regular window, so they need no merge step, and no shuffle if they are already partitioned by key.
        """
        if is_large is None:
            return self._running(df, value_col, output_col, _SUM, total)
        window = Window.partitionBy(*self.keys)
        sums = {
            output_col: F.sum(value_col).over(
                window.orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        if total:
            sums[total] = F.sum(value_col).over(window)
        large_key_sums = self._running(
            df.filter(is_large), value_col, output_col, _SUM, total
        )
        return df.filter(~is_large).withColumns(sums).unionByName(large_key_sums)

    def with_running_max(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the inclusive running maximum of `value_col` as `output_col`, ignoring nulls."""
        return self._running(df, value_col, output_col, _MAX)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE, self.slice_by).withColumn(
            _SPAN, floor(col(_SLICE) / SLICES_PER_SPAN)
        )

    def _running(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        agg: _RunningAggregate,
        total: str | None = None,
    ) -> DataFrame:
        def running_window(
            frame_end: int, partition_cols: list[str], order_by: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*self.keys, *partition_cols)
            return window.orderBy(*order_by).rowsBetween(
                Window.unboundedPreceding, frame_end
            )

        span_keys = [*self.keys, _SPAN]
        slice_keys = [*self.keys, _SPAN, _SLICE]
        slice_exprs = {
            "_own": agg.aggregate(value_col).over(
                running_window(0, [_SPAN, _SLICE], self.order)
            ),
            "_is_last": lead(_SLICE)
            .over(Window.partitionBy(*slice_keys).orderBy(*self.order))
            .isNull(),
        }
        partials = materialize(self._sliced(df).withColumns(slice_exprs), "slices")

        slices = partials.filter("_is_last").select(*slice_keys, "_own")
        spans = slices.groupBy(*span_keys).agg(agg.aggregate("_own").alias("_own"))
        spans = spans.select(
            *span_keys,
            agg.aggregate("_own")
            .over(running_window(-1, [], [_SPAN]))
            .alias("_earlier_spans"),
            agg.aggregate("_own").over(Window.partitionBy(*self.keys)).alias("_total"),
        )
        prefixes = (
            slices.withColumn(
                "_earlier_slices",
                agg.aggregate("_own").over(running_window(-1, [_SPAN], [_SLICE])),
            )
            .join(spans, span_keys)
            .select(
                *slice_keys,
                agg.combine(col("_earlier_spans"), col("_earlier_slices")).alias(
                    "_before"
                ),
                "_total",
            )
        )
        joined = partials.join(
            prefixes if total else prefixes.filter("_before IS NOT NULL"),
            slice_keys,
            "left",
        )
        running_value = agg.combine(col("_before"), col("_own")).alias(output_col)
        return joined.select(
            *df.columns, running_value, *([col("_total").alias(total)] if total else [])
        )
