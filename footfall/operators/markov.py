"""Absorbing Markov chains: conversion probabilities and removal effects from observed journeys."""

from __future__ import annotations

import functools
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    xxhash64,
)

from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch, materialize

# Pickle this module's UDFs by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES_PER_BLOCK = 1024

# Indices of the start and conversion states in block 0. Observed states are indexed after them in every block.
_START, _CONVERSION = 0, 1
# Tile (i, j) holds transition probabilities from block i to block j. Only nonzero rows are stored, indexed by `place`.
_TILE_SCHEMA = "i long, j long, place long, chances binary"


def solve_chain(
    transitions: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Fit a Markov chain to rows of `source`, `target`, `weight` and `converts`, and return metrics per `state`.

    A null source starts a journey. A null target ends one, with a conversion if `converts` is true. The result has each
    state's `visits`, its eventual conversion probability (`chance`) and its removal effect (`effect`), the fraction of
    conversions lost if entering the state ended the journey. Both are exactly 0 if the state has no path to a
    conversion; the effect is null if there are no conversions at all.

    The metrics derive from the expected visit counts between states, including cycles of any length. These are
    computed by block Gauss-Jordan elimination: each step adds the paths through one more block of states, with one
    task per matrix tile. All-zero tiles are never materialized.
    """
    with Scratch(transitions.sparkSession, "chain") as scratch:
        counts, totals = scratch.keep_measured(
            transitions.groupBy("source", "target").agg(
                F.sum("weight").alias("weight"),
                expr("sum(if(converts, weight, 0)) AS converting"),
            ),
            states=count_distinct("source"),
            conversions=expr("sum(if(target IS NULL, converting, 0))"),
        )
        num_blocks = max(1, math.ceil(totals["states"] / states_per_block))
        states, index_metrics = scratch.keep_measured(
            _build_states(counts, num_blocks), last=F.max("place")
        )
        width = (index_metrics["last"] or _CONVERSION) + 1

        tiles = _apply_per_tile(
            _build_transitions(counts, states), _build_dense_tile, width, _TILE_SCHEMA
        )
        for pivot in range(num_blocks):
            tiles = _eliminate_pivot_block(
                scratch.keep(tiles), pivot, num_blocks, width
            )
        metrics = _apply_per_tile(
            tiles.filter("i = 0 OR j = 0 OR i = j"),
            _extract_state_metrics,
            width,
            "block long, place long, chance double, arrivals double, returns double",
        )
        metrics = metrics.groupBy("block", "place").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[2:])
        )

        # Journeys that reach a state = its total arrivals / expected visits per journey that reaches it.
        lost_conversions = col("arrivals") / (1 + col("returns")) * col("chance")
        removal_effect = try_divide(
            lost_conversions, lit(totals["conversions"] or 0)
        ).alias("effect")
        result = states.join(metrics, ["block", "place"], "left").fillna(0.0)
        return materialize(
            result.select("state", "visits", "chance", removal_effect), "chain"
        )


def _build_states(counts: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each state a block and index. `departures` excludes self-loops, which do not affect the outcome."""
    return (
        counts.filter("source IS NOT NULL")
        .groupBy(col("source").alias("state"))
        .agg(
            F.sum("weight").alias("visits"),
            expr("sum(if(source = target, 0, weight)) AS departures"),
        )
        .withColumn("block", pmod(xxhash64("state"), lit(num_blocks)))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("block").orderBy("state"))
            + _CONVERSION,
        )
    )


def _build_transitions(counts: DataFrame, states: DataFrame) -> DataFrame:
    """Build the transition matrix entries. The start state's row holds journey counts rather than probabilities."""
    sources = states.selectExpr("state AS source", "block AS i", "place", "departures")
    targets = states.selectExpr(
        "state AS target", "block AS j", "place AS target_place"
    )
    with_source_index = join_skewed(
        counts.filter("NOT source <=> target"), sources, "source", "left"
    )
    return join_skewed(with_source_index, targets, "target", "left").selectExpr(
        "coalesce(i, 0) AS i",
        "coalesce(j, 0) AS j",
        f"coalesce(place, {_START}) AS place",
        f"coalesce(target_place, {_CONVERSION}) AS target_place",
        "if(target IS NULL, converting, weight) / coalesce(departures, 1) AS chance",
    )


def _eliminate_pivot_block(
    tiles: DataFrame, pivot: int, num_blocks: int, width: int
) -> DataFrame:
    """Update every tile with the paths that enter the `pivot` block, take any number of steps in it and continue."""
    all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))

    def union_with_roles(**dfs_by_role: DataFrame) -> DataFrame:
        tagged = (df.withColumn("role", lit(role)) for role, df in dfs_by_role.items())
        return functools.reduce(DataFrame.unionByName, tagged)

    outgoing = tiles.filter(col("i") == pivot)
    incoming = tiles.filter(col("j") == pivot).withColumn("j", all_blocks)
    pivot_row = _apply_per_tile(
        union_with_roles(leaving=outgoing, within=incoming.filter(col("i") == pivot)),
        _solve_pivot_row_tile,
        width,
        _TILE_SCHEMA,
    )
    operands = union_with_roles(
        own=tiles, entering=incoming, onward=pivot_row.withColumn("i", all_blocks)
    )
    return _apply_per_tile(operands, _add_pivot_paths, width, _TILE_SCHEMA)


def _apply_per_tile(rows: DataFrame, tile_func, width: int, schema: str) -> DataFrame:
    def apply(key: tuple, table: pa.Table) -> pa.Table:
        return tile_func(key[0].as_py(), key[1].as_py(), table, width)

    return (
        repartition_for_fanout(rows, "i", "j")
        .groupBy("i", "j")
        .applyInArrow(apply, schema)
    )


def _build_dense_tile(i: int, j: int, links: pa.Table, width: int) -> pa.Table:
    matrix = np.zeros((width, width))
    matrix[links["place"].to_numpy(), links["target_place"].to_numpy()] = links[
        "chance"
    ].to_numpy()
    return _tile(i, j, matrix)


def _solve_pivot_row_tile(i: int, j: int, rows: pa.Table, width: int) -> pa.Table:
    return _tile(
        i,
        j,
        _fundamental_matrix(_decode_matrix(rows, width, "within"))
        @ _decode_matrix(rows, width, "leaving"),
    )


def _add_pivot_paths(i: int, j: int, rows: pa.Table, width: int) -> pa.Table:
    current, incoming, outgoing = (
        _decode_matrix(rows, width, role) for role in ("own", "entering", "onward")
    )
    return _tile(i, j, current + incoming @ outgoing)


def _extract_state_metrics(i: int, j: int, rows: pa.Table, width: int) -> pa.Table:
    """Extract state metrics for block i and then block j from a solved tile, using 0 for metrics it does not hold."""
    matrix = _decode_matrix(rows, width)
    zeros = np.zeros(width)
    return pa.table(
        {
            "block": np.repeat([i, j], width),
            "place": np.tile(np.arange(width), 2),
            "chance": np.append(matrix[:, _CONVERSION] * (j == 0), zeros),
            "arrivals": np.append(zeros, matrix[_START] * (i == 0)),
            "returns": np.append(matrix.diagonal() * (i == j), zeros),
        }
    )


def _decode_matrix(rows: pa.Table, width: int, role: str | None = None) -> np.ndarray:
    if role:
        rows = rows.filter(rows["role"].to_numpy() == role)
    matrix = np.zeros((width, width))
    matrix[rows["place"].to_numpy()] = np.frombuffer(
        b"".join(rows["chances"].to_numpy())
    ).reshape(-1, width)
    return matrix


def _tile(i: int, j: int, matrix: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(matrix.any(axis=1))
    encoded = pa.array([matrix[index].tobytes() for index in indices], pa.binary())
    return pa.table(
        {
            "i": np.full_like(indices, i),
            "j": np.full_like(indices, j),
            "place": indices,
            "chances": encoded,
        }
    )


def _fundamental_matrix(transitions: np.ndarray) -> np.ndarray:
    """Compute the inverse of I - `transitions` by recursive block inversion.

    Entries are built only from sums of products of probabilities, so they are exactly zero where no path exists. A
    general solver with pivoting does not guarantee this.
    """
    if len(transitions) <= 1:
        return 1 / (1 - transitions)
    half = len(transitions) // 2
    first_inverse = _fundamental_matrix(transitions[:half, :half])
    outgoing = first_inverse @ transitions[:half, half:]
    incoming = transitions[half:, :half] @ first_inverse
    schur_inverse = _fundamental_matrix(
        transitions[half:, half:] + transitions[half:, :half] @ outgoing
    )
    top_right = outgoing @ schur_inverse
    return np.block(
        [
            [first_inverse + top_right @ incoming, top_right],
            [schur_inverse @ incoming, schur_inverse],
        ]
    )
