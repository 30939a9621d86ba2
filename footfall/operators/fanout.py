"""Helpers for fan-out transformations, whose output is far larger than their input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from footfall.sources.literals import literal_table
from footfall.spark import ROWS_PER_TASK

COPIES_PER_CHUNK = 1000

# Keep runs of this many adjacent rows in the same partition for better compression.
_RUN_LENGTH = 100
# Maximum number of groups that can start in one task, regardless of their size.
_GROUPS_PER_TASK = 4


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, round-robin or by `keys`, before a fan-out step.

    The partition count is explicit because adaptive query execution (AQE) sees only the small input and would
    otherwise coalesce it into a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_group(parquet_df: DataFrame, group: Column) -> DataFrame:
    """Split a Parquet table into bounded partitions of few groups, using as few partitions per `group` as possible.

    `group` must be a non-null, low-cardinality string, such as a date. Rows are salted by their file position, which
    spreads out duplicate rows and is deterministic across task retries.
    """
    spark = parquet_df.sparkSession
    grouped = parquet_df.withColumn("_group", group)
    group_sizes = sorted(grouped.groupBy("_group").count().collect())
    avg_partition_rows = sum(size for _, size in group_sizes) // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_task = min(max(avg_partition_rows, COPIES_PER_CHUNK), ROWS_PER_TASK)
    task_ranges, row_offset = [], 0
    for name, size in group_sizes:
        task_ranges.append(
            (name, row_offset // rows_per_task, -(-size // rows_per_task))
        )
        row_offset += max(size, -(-rows_per_task // _GROUPS_PER_TASK))
    salt = expr(f"hash(_metadata.file_name) + _metadata.row_index DIV {_RUN_LENGTH}")
    return (
        grouped.withColumn("_place", salt)
        .join(
            broadcast(
                literal_table(
                    spark, task_ranges, "_group string, _first int, _tasks int"
                )
            ),
            "_group",
        )
        .select(
            *parquet_df.columns, expr("int(_first + pmod(_place, _tasks)) AS _task")
        )
        .repartitionById(row_offset // rows_per_task + 1, "_task")
        .drop("_task")
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record the number of occurrences in `copies`.

    Duplicates compress to almost nothing, so AQE, which sizes partitions by bytes, would put them all in one task.
    """
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_copies(
    df: DataFrame, count_col: str = "copies", index_col: str = "copy_no"
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Rows with very high counts are first split into chunks that are distributed across the cluster.
    """
    chunk_start = explode(
        sequence(lit(1).cast("long"), col(count_col), lit(COPIES_PER_CHUNK))
    )
    chunks = repartition_for_fanout(df.withColumn("_first", chunk_start))
    chunk_end = least(col("_first") + (COPIES_PER_CHUNK - 1), col(count_col))
    return chunks.withColumn(index_col, explode(sequence("_first", chunk_end))).drop(
        "_first"
    )


def expand_copies_by_key(counts_df: DataFrame, key: str) -> DataFrame:
    """Reverse `count_copies`, co-locating rows by `key` unless they have more than `COPIES_PER_CHUNK` copies."""
    is_skewed = col("copies") > COPIES_PER_CHUNK
    regular_df = counts_df.filter(~is_skewed).hint("rebalance", key)
    regular_df = regular_df.withColumn("copy_no", explode(sequence(lit(1), "copies")))
    return regular_df.unionByName(expand_copies(counts_df.filter(is_skewed))).drop(
        "copies", "copy_no"
    )
