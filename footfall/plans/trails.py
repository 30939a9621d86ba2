"""Session paths: the ordered sequence of pages, products, categories or keywords in a session.

A path is ordered by time, with ties within a second broken by item. Duplicate rows collapse into one *step* with a
`copies` count, so bursts of duplicates are aggregated on the map side. Each session is processed in hourly slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions import clock
from footfall.functions.actions import is_order
from footfall.operators.joins import join_skewed
from footfall.operators.windows import SlicedWindow


def build_steps(events: DataFrame, item_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Group the rows with a non-null `item_col` by `session_id`, `at`, `item` and `by`, counting them in `copies`."""
    item_rows = events.filter(col(item_col).isNotNull())
    return item_rows.groupBy("session_id", "at", col(item_col).alias("item"), *by).agg(
        count("*").alias("copies")
    )


def step_window(partition_col: str = "session_id") -> SlicedWindow:
    """Return a window that orders steps by time and item within each `partition_col` value."""
    return SlicedWindow([partition_col], ["at", "item"], clock.period("at", clock.HOUR))


def with_adjacent_steps(steps: DataFrame) -> DataFrame:
    """Add `previous` and `next` structs with the `at` and `item` of the adjacent steps."""
    return step_window().with_neighbours(steps, "at", "item")


def moves(
    adjacent_steps: DataFrame, *columns: str, with_entries: bool = False
) -> DataFrame:
    """Return the `source` to `target` item transitions, with their count in `weight` and the step's extra `columns`.

    Repeated items produce self-transitions. The exit transition at the end of a path has a null target, and
    `with_entries` adds an entry transition with a null source at its start.
    """
    transitions = ["item, item, copies - 1", "item, next.item, 1L"]
    if with_entries:
        transitions.append("NULL, item, if(previous IS NULL, 1L, 0L)")
    stack_expr = f"stack({len(transitions)}, {', '.join(transitions)}) AS (source, target, weight)"
    return adjacent_steps.selectExpr(*columns, stack_expr).filter("weight > 0")


def first_orders(events: DataFrame) -> DataFrame:
    """Return the earliest order time as `ordered_at` for each session with an order."""
    return (
        events.filter(is_order())
        .groupBy("session_id")
        .agg(F.min("at").alias("ordered_at"))
    )


def build_steps_before_order(events: DataFrame, item_col: str) -> DataFrame:
    """Return the steps strictly before each session's first order, or all steps if it has none (`ordered` is false)."""
    with_order_time = join_skewed(
        build_steps(events, item_col), first_orders(events), "session_id", "left"
    )
    return (
        with_order_time.filter("ordered_at IS NULL OR at < ordered_at")
        .withColumn("ordered", col("ordered_at").isNotNull())
        .drop("ordered_at")
    )
