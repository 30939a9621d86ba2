"""Top-N ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group with a 1-based `rank`.

    Spark limits each group to `count` rows per map task before the shuffle, so groups can be any size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows overall with a 1-based `rank`. Only the top rows of each task are merged."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )
