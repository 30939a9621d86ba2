"""Exchange clustering for a class bigram model (Martin, Liermann and Ney, 1998), with moves evaluated in parallel.

The state table has one row per block of vocabulary units, holding each unit's class and the counts of the classes that
precede and follow it. In each sweep, every block reassigns its units to the classes that maximize corpus likelihood.
The new assignments are shuffled to neighbouring blocks, which recompute their counts. Only class-level totals are
collected to the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from footfall.llm import workers
from footfall.llm.storage import create_output_folder
from footfall.llm.word_pairs import CLASS_DTYPE, PairBlocks, pack, unpack
from footfall.operators.fanout import repartition_for_fanout
from footfall.sources.files import HadoopFileSystem
from footfall.sources.scratch import Scratch, scratch_path

# The end-of-text unit, which also precedes each text's first word. It has a reserved class with the same id.
END = 0

_TOKENS_PER_BLOCK = 1 << 20
_CELLS_PER_BLOCK = 1 << 19
_CELLS_PER_BATCH = 1 << 16

_MESSAGE_SCHEMA = (
    "block long, sender long, announced binary, classes binary, moves array<long>"
)
_BLOCK_SCHEMA = "block long, classes binary, neighbours binary, totals array<long>"


@dataclass(frozen=True)
class Clustering:
    """The class assignment of each unit and the class-to-class transition counts in the corpus."""

    classes: DataFrame
    transitions: np.ndarray

    @property
    def likelihood(self) -> float:
        """The per-token log likelihood of the corpus, up to a constant that is independent of the clustering."""
        total = (
            _xlogx(self.transitions).sum()
            - 2 * _xlogx(self.transitions.sum(axis=1)).sum()
        )
        return total / max(self.transitions.sum(), 1)


@dataclass(frozen=True)
class _SweepResult(Clustering):
    """Per-block clustering after applying `tried` of `wanted` proposed moves. Closing `files` deletes its table."""

    wanted: int
    tried: int
    files: ExitStack


def cluster(
    corpus: DataFrame,
    tokens: int,
    num_units: int,
    classes: int,
    tolerance: float,
    scratch: Scratch,
) -> Clustering:
    """Cluster units 1 to `num_units` - 1, which are numbered by descending frequency.

    `corpus` must be in the format expected by `PairBlocks.write`. The most frequent units start in singleton classes
    and the rest share one class. The result table maps each `unit` to its `class` and is materialized in `scratch`.
    """
    spark = corpus.sparkSession
    num_blocks = 1 + max(
        tokens // _TOKENS_PER_BLOCK, num_units * classes // _CELLS_PER_BLOCK
    )
    with ExitStack() as cleanup:
        pairs = PairBlocks(
            create_output_folder(spark, scratch_path(spark, "word-pairs")),
            num_units,
            num_blocks,
        )
        cleanup.callback(HadoopFileSystem(spark, pairs.folder).remove, pairs.folder)
        pairs.write(corpus)

        def recompute_counts(messages_df: DataFrame) -> _SweepResult:
            sweep_cleanup = cleanup.enter_context(ExitStack())
            grouped = repartition_for_fanout(messages_df, "block").groupBy("block")
            counts_df = grouped.applyInArrow(
                lambda group: _count_neighbours(group, pairs, classes), _BLOCK_SCHEMA
            )
            state_df = sweep_cleanup.enter_context(Scratch(spark, "sweep")).keep(
                counts_df
            )
            totals = (
                state_df.select(posexplode("totals"))
                .groupBy("pos")
                .agg(F.sum("col").alias("total"))
            )
            totals = totals.toArrow().sort_by("pos")["total"].to_numpy()
            return _SweepResult(
                state_df,
                totals[2:].reshape(classes, classes),
                *totals[:2].tolist(),
                sweep_cleanup,
            )

        def run_sweep(state: _SweepResult, stride: int, turn: int) -> _SweepResult:
            move_units = functools.partial(
                _move,
                pairs=pairs,
                transitions=state.transitions,
                stride=stride,
                turn=turn,
            )
            return recompute_counts(
                state.classes.drop("totals").mapInArrow(move_units, _MESSAGE_SCHEMA)
            )

        initial = recompute_counts(
            spark.range(num_blocks).mapInArrow(
                functools.partial(_initialize_blocks, pairs=pairs, size=classes),
                _MESSAGE_SCHEMA,
            )
        )
        best = run_exchange_algorithm(initial, run_sweep, tolerance)
        list_classes = functools.partial(_list_classes, pairs=pairs)
        assignments_df = best.classes.select("block", "classes").mapInArrow(
            list_classes, "unit long, class int"
        )
        return Clustering(
            scratch.keep(assignments_df.filter(col("unit") < num_units)),
            best.transitions,
        )


def run_exchange_algorithm(
    best: _SweepResult,
    run_sweep: Callable[[_SweepResult, int, int], _SweepResult],
    tolerance: float,
) -> _SweepResult:
    """Refine a clustering with `run_sweep(state, stride, turn)`, which moves units where `unit % stride == turn`.

    Simultaneous moves can conflict, so a sweep that does not improve the likelihood is rolled back and retried with
    about half the moves, down to a single move. After an accepted sweep, all moves are tried again. Stops when no moves
    are proposed, or when an accepted sweep improves the per-token log likelihood by at most `tolerance` times the
    fraction of proposed moves that it applied.
    """
    stride, turn = 1, 0
    while True:
        candidate = run_sweep(best, stride, turn)
        gain = candidate.likelihood - best.likelihood
        (best if gain > 0 else candidate).files.close()
        if gain > 0:
            best, stride, turn = candidate, 1, 0
            if gain <= tolerance * candidate.tried / candidate.wanted:
                return best
        elif not candidate.wanted or candidate.tried == 1:
            # A single move always improves the likelihood, unless the gain is lost to rounding error.
            return best
        elif candidate.tried:
            stride *= 2
        else:
            # All the rolled-back moves are in the other half, so bisect that half next.
            stride, turn = 2 * stride, turn + stride // 2


def find_best_classes(
    neighbours: np.ndarray, labels: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the class that maximizes the likelihood for each unit, holding all other units fixed.

    Each row of `neighbours` holds a unit's predecessor counts by class, then its successor counts by class, then its
    self-loop count.
    """
    size = len(transitions)
    rows = np.arange(len(labels))
    before, after, self_loops = np.split(
        neighbours.astype(float), [size, 2 * size], axis=1
    )
    counts = before.sum(axis=1, keepdims=True)
    before[rows, labels] -= self_loops[:, 0]
    after[rows, labels] -= self_loops[:, 0]

    gains = _compute_incoming_gains(before, after, labels, transitions)
    gains += _compute_incoming_gains(after, before, labels, transitions.T)
    diagonal = np.tile(transitions.diagonal().astype(float), (len(rows), 1))
    diagonal[rows, labels] -= (
        before[rows, labels] + after[rows, labels] + self_loops[:, 0]
    )
    totals = np.tile(transitions.sum(axis=1).astype(float), (len(rows), 1))
    totals[rows, labels] -= counts[:, 0]
    gains += (
        _xlogx(diagonal + before + after + self_loops)
        - _xlogx(diagonal)
        - 2 * (_xlogx(totals + counts) - _xlogx(totals))
    )
    gains[:, END] = -np.inf
    keep_current = (labels == END) | np.isclose(
        gains.max(axis=1), gains[rows, labels], rtol=1e-9
    )
    return np.where(keep_current, labels, gains.argmax(axis=1))


def _compute_incoming_gains(
    before: np.ndarray, after: np.ndarray, labels: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the likelihood gain from incoming cross-class transitions for each unit and candidate class.

    Each unit is removed from its current class before being added to the candidate class.
    """
    rows = np.arange(len(labels))
    gains = np.zeros(before.shape)
    baseline = _xlogx(transitions)
    # Outside a unit's own class, the gain depends only on the count. Distinct counts are few, so evaluate each once.
    for source_class, counts in enumerate(before.T):
        unit_indices = np.flatnonzero((counts > 0) & (labels != source_class))
        distinct_counts, inverse_indices = np.unique(
            counts[unit_indices], return_inverse=True
        )
        gain_lookup = (
            _xlogx(transitions[source_class] + distinct_counts[:, None])
            - baseline[source_class]
        )
        gain_lookup[:, source_class] = 0
        gains[unit_indices] += gain_lookup[inverse_indices]
    remaining_outgoing = transitions[labels] - after
    gains += _xlogx(remaining_outgoing + before[rows, labels, None]) - _xlogx(
        remaining_outgoing
    )
    current_class_gains = baseline.T[labels] - _xlogx(transitions.T[labels] - before)
    current_class_gains[rows, labels] = 0
    gains[rows, labels] = current_class_gains.sum(axis=1)
    return gains


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _initialize_blocks(
    batches: Iterator[pa.RecordBatch], pairs: PairBlocks, size: int
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch["id"].to_pylist()):
        yield _build_messages(
            pairs,
            block,
            np.minimum(pairs.units_of(block), size - 1).astype(CLASS_DTYPE),
            [0, 0],
        )


def _move(
    batches: Iterator[pa.RecordBatch],
    pairs: PairBlocks,
    transitions: np.ndarray,
    stride: int,
    turn: int,
) -> Iterator[pa.RecordBatch]:
    for row in workers.records(batches, "neighbours"):
        classes = np.frombuffer(row["classes"], CLASS_DTYPE)
        neighbours = unpack(row["neighbours"])[0].reshape(len(classes), -1)
        proposed, active_indices = classes.copy(), np.flatnonzero(
            neighbours.any(axis=1)
        )
        for chunk in np.array_split(
            active_indices,
            1 + len(active_indices) * len(transitions) // _CELLS_PER_BATCH,
        ):
            proposed[chunk] = find_best_classes(
                neighbours[chunk], classes[chunk], transitions
            )
        updated = np.where(
            pairs.units_of(row["block"]) % stride == turn, proposed, classes
        )
        yield _build_messages(
            pairs,
            row["block"],
            updated,
            [int((labels != classes).sum()) for labels in (proposed, updated)],
        )


def _build_messages(
    pairs: PairBlocks, block: int, classes: np.ndarray, moves: list[int]
) -> pa.RecordBatch:
    """Build a block's messages to its neighbours. The first is to itself and holds its classes and move counts."""
    payloads = {block: b""} | pairs.announce(block, classes)
    null_padding = [None] * (len(payloads) - 1)
    columns = {
        "block": list(payloads),
        "sender": [block] * len(payloads),
        "announced": list(payloads.values()),
    }
    return pa.record_batch(
        {
            **columns,
            "classes": [classes.tobytes(), *null_padding],
            "moves": [moves, *null_padding],
        }
    )


def _count_neighbours(messages: pa.Table, pairs: PairBlocks, size: int) -> pa.Table:
    """Build a block's state row. `totals` holds its proposed and applied move counts, then its transition counts."""
    (state,) = messages.drop_null().to_pylist()
    neighbours = pairs.neighbours(
        state["block"],
        b"".join(messages.sort_by("sender")["announced"].to_pylist()),
        size,
    )
    transitions = np.zeros((size, size), np.int64)
    np.add.at(
        transitions,
        np.frombuffer(state["classes"], CLASS_DTYPE),
        neighbours[:, size : 2 * size],
    )
    counts = {
        "neighbours": [pack(neighbours.ravel())],
        "totals": [np.append(state["moves"], transitions)],
    }
    return pa.table(
        {"block": [state["block"]], "classes": [state["classes"]], **counts}
    )


def _list_classes(
    batches: Iterator[pa.RecordBatch], pairs: PairBlocks
) -> Iterator[pa.RecordBatch]:
    for row in workers.records(batches, "classes"):
        classes = np.frombuffer(row["classes"], CLASS_DTYPE).astype(np.int32)
        yield pa.record_batch({"unit": pairs.units_of(row["block"]), "class": classes})
