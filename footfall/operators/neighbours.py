"""Linear-time approximate nearest neighbour search over sparse vectors using cosine similarity."""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.numbers import unit_hash
from footfall.operators.ranking import top_per_group
from footfall.sources.scratch import Scratch

# Pickle this module's UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum factor by which an ordering scales a dimension.
_MAX_TILT = 8.0

_MIN_BLOCKS_PER_TASK = 8
_MAX_BLOCKS_PER_TASK = 500


def nearest(
    entries: DataFrame, count: int, num_orderings: int = 8, block: int = 256
) -> DataFrame:
    """Find each vector's `count` nearest neighbours, given rows of bigint `id`, `dimension` and positive `value`.

    The result has `id`, `rank`, `neighbour` and the exact cosine `similarity`.

    Vectors are sorted by their dimensions, largest value first, so similar vectors end up close together. Each is
    compared with those in its own and adjacent blocks by matrix multiplication. This is repeated `num_orderings` times
    with different dimension weights. Blocks have a fixed size, so many duplicate vectors add no extra cost. The search
    is exact for at most `block` vectors.
    """
    spark = entries.sparkSession
    entry = struct("dimension", col("value").cast("double").alias("value"))
    vectors, metrics = Scratch(spark, "vectors").keep_measured(
        entries.groupBy("id").agg(sort_array(collect_list(entry)).alias("entries")),
        count=F.count("*"),
    )
    num_blocks = metrics["count"] * num_orderings / block
    min_tasks = min(
        math.ceil(num_blocks / _MIN_BLOCKS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    num_tasks = max(math.ceil(num_blocks / _MAX_BLOCKS_PER_TASK), min_tasks, 1)

    def build_sort_key(item: Column) -> Column:
        # The first ordering uses unscaled values.
        exponent = when(
            col("ordering") > 0, unit_hash(0, "ordering", item["dimension"])
        ).otherwise(0)
        return struct(
            (-item["value"] * F.pow(_MAX_TILT, exponent)).alias("weakness"),
            item["dimension"].alias("dimension"),
        )

    sorted_vectors = (
        vectors.withColumn(
            "ordering", explode(sequence(lit(0), lit(num_orderings - 1)))
        )
        .withColumn(
            "key", sort_array(transform("entries", build_sort_key))["dimension"]
        )
        .repartitionByRange(num_tasks, "ordering", "key", "id")
        .sortWithinPartitions("ordering", "key", "id")
        .select("id", "entries")
    )
    candidates = sorted_vectors.mapInArrow(
        functools.partial(_search, count=count, block=block),
        "id bigint, neighbour bigint, similarity double",
    )
    deduplicated = (
        candidates.repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(deduplicated, ["id"], [desc("similarity"), "neighbour"], count)


def _search(
    batches: Iterator[pa.RecordBatch], count: int, block: int
) -> Iterator[pa.RecordBatch]:
    """Search a sliding window of two blocks, advancing one block at a time."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > 2 * block:
            yield _find_nearest_neighbours(buffer.slice(0, 2 * block), count)
            buffer = buffer.slice(block)
    if buffer is not None:
        yield _find_nearest_neighbours(buffer, count)


def _find_nearest_neighbours(batch: pa.RecordBatch, count: int) -> pa.RecordBatch:
    ids, first_rows = np.unique(batch["id"].to_numpy(), return_index=True)
    entries = batch["entries"].take(first_rows)
    dimensions, columns = np.unique(
        entries.flatten().field("dimension").to_numpy(), return_inverse=True
    )
    matrix = np.zeros((len(ids), len(dimensions)))
    matrix[entries.value_parent_indices().to_numpy(), columns] = (
        entries.flatten().field("value").to_numpy()
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -np.inf)
    rows = np.arange(len(ids))
    k = min(count, len(ids) - 1)
    neighbours = np.empty((k, len(ids)), np.int64)
    similarities = np.empty((k, len(ids)))
    for rank in range(k):
        best_idx = cosines.argmax(axis=1)
        neighbours[rank], similarities[rank] = ids[best_idx], np.minimum(
            cosines[rows, best_idx], 1.0
        )
        cosines[rows, best_idx] = -np.inf
    return pa.record_batch(
        {
            "id": np.tile(ids, k),
            "neighbour": neighbours.ravel(),
            "similarity": similarities.ravel(),
        }
    )
