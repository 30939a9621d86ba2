"""Weighted co-occurrence counts for item pairs."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

# Pickle this module's UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_TILE = 256


class _Tile(NamedTuple):
    """A column block of a batch's set-by-item incidence matrix, with all-zero rows omitted."""

    items: np.ndarray
    sets: np.ndarray
    matrix: np.ndarray


def count_pairs(itemsets: DataFrame) -> DataFrame:
    """Sum `weight` per item pair `a` < `b`, given rows of `items` (an array of distinct bigints) and `weight`.

    Sets are never exploded into pairs. Each task multiplies its batch's set-by-item matrix by its transpose and
    emits only partial sums, so a crawler session containing every category costs no more than any other.
    """
    multi_item_sets = itemsets.filter(size("items") > 1).select(
        "items", col("weight").cast("double")
    )
    partial_sums = multi_item_sets.mapInArrow(
        _count_pairs_in_batches, "a bigint, b bigint, weight bigint"
    )
    return partial_sums.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _count_pairs_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = batch["weight"].to_numpy()
        pair_counts = []
        for left, right in itertools.combinations_with_replacement(
            _tiles(batch["items"]), 2
        ):
            shared, left_idx, right_idx = np.intersect1d(
                left.sets, right.sets, assume_unique=True, return_indices=True
            )
            product = (left.matrix[left_idx] * weights[shared, None]).T @ right.matrix[
                right_idx
            ].astype(np.float64)
            rows, columns = np.nonzero(
                np.triu(product, 1) if left is right else product
            )
            pair_counts.append(
                (
                    left.items[rows],
                    right.items[columns],
                    product[rows, columns].astype(np.int64),
                )
            )
        if pair_counts:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*pair_counts)],
                names=["a", "b", "weight"],
            )


def _tiles(item_lists: pa.ListArray) -> Iterator[_Tile]:
    set_indices = item_lists.value_parent_indices().to_numpy()
    items, columns = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
    for start in range(0, len(items), _ITEMS_PER_TILE):
        tile_items = items[start : start + _ITEMS_PER_TILE]
        in_tile = (columns >= start) & (columns < start + _ITEMS_PER_TILE)
        sets, rows = np.unique(set_indices[in_tile], return_inverse=True)
        matrix = np.zeros((len(sets), len(tile_items)), dtype=bool)
        matrix[rows, columns[in_tile] - start] = True
        yield _Tile(tile_items, sets, matrix)
