"""Exact bigram counts for a corpus, partitioned into blocks that each fit in one task.

Token u is at offset u // blocks in block u % blocks. Each bigram is stored in the blocks of both its tokens, so a block
can determine locally which of its tokens another block needs as neighbours, and send only their classes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm import workers
from footfall.llm.storage import open_file, atomic_write
from footfall.operators.fanout import repartition_for_fanout

CLASS_DTYPE = np.dtype("<u2")

_PAIRS_PER_BATCH = 1 << 21


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays to compressed bytes, using byte shuffling to improve compression."""
    widths = [np.min_scalar_type(values.max(initial=0)).itemsize for values in arrays]
    planes = (
        values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        for values, width in zip(arrays, widths)
    )
    header = np.array([len(arrays), *map(len, arrays), *widths], "<i8")
    return header.tobytes() + pa.compress(
        b"".join(map(np.ascontiguousarray, planes)), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    count = int.from_bytes(packed[:8], "little")
    lengths, widths = np.frombuffer(packed, "<i8", 2 * count, 8).reshape(2, count)
    payload = np.frombuffer(
        pa.decompress(packed[8 + 16 * count :], int(lengths @ widths), "zstd"), np.uint8
    )
    arrays = []
    for planes, width in zip(np.split(payload, np.cumsum(lengths * widths)), widths):
        arrays.append(
            np.stack(planes.reshape(width, -1), axis=1)
            .view(f"<u{width}")
            .ravel()
            .astype(np.int64)
        )
    return arrays


@dataclass(frozen=True)
class PairBlocks:
    """Bigram counts for token IDs below `units`, stored in the shared `folder` to avoid a shuffle per iteration."""

    folder: str
    units: int
    blocks: int

    def __post_init__(self):
        if 2 * self._span**2 > np.iinfo(np.int64).max:
            raise ValueError(
                f"the pairs of {self.units} units cannot be numbered in 64 bits"
            )

    @property
    def _places(self) -> int:
        return -(-self.units // self.blocks)

    @property
    def _span(self) -> int:
        return self._places * self.blocks

    def units_of(self, block: int) -> np.ndarray:
        return np.arange(block, self._span, self.blocks)

    def write(self, corpus: DataFrame) -> None:
        """Count the bigrams in `corpus` and write the block files. Each input row is a chunk of complete documents.

        The `tokens` column holds packed integers. A value n below `units` is the token ID itself; any other value
        refers to `others[n - units]`.
        """
        counts = corpus.select("tokens", "others").mapInArrow(
            self._count, "block long, pairs binary"
        )
        all_blocks = corpus.sparkSession.range(self.blocks).selectExpr(
            "id AS block", "binary('') AS pairs"
        )
        partitioned = repartition_for_fanout(counts.unionByName(all_blocks), "block")
        partitioned.sortWithinPartitions("block").mapInArrow(
            self._store, "block long"
        ).collect()

    def announce(self, block: int, classes: np.ndarray) -> dict[int, bytes]:
        """Map each target block to the serialized `classes` of the tokens in `block` that it needs as neighbours."""
        targets, starts, offsets = self._read(block, "routes")
        return dict(
            zip(
                targets.tolist(),
                (chunk.tobytes() for chunk in np.split(classes[offsets], starts[1:])),
            )
        )

    def neighbours(self, block: int, neighbour_classes: bytes, size: int) -> np.ndarray:
        """Return one row per token in `block`: preceding class counts, following class counts and self-bigram count.

        `neighbour_classes` is every `announce` message sent to this block, concatenated in source block order.
        """
        lengths, neighbour_indices, counts, self_counts = self._read(block, "pairs")
        flat_indices = np.repeat(np.arange(len(lengths)) * size, lengths)
        flat_indices += np.frombuffer(neighbour_classes, CLASS_DTYPE)[neighbour_indices]
        class_counts = np.bincount(flat_indices, counts, len(lengths) * size).astype(
            np.int64
        )
        return np.column_stack([class_counts.reshape(-1, 2 * size), self_counts])

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial bigram counts. Keys sort by (block, offset, direction, neighbour block, neighbour offset)."""
        keys_per_block = 2 * self._places * self._span
        for tokens, extra_ids in (
            row for batch in batches for row in zip(batch["tokens"], batch["others"])
        ):
            (token_ids,) = unpack(tokens.as_py())
            if len(extra_positions := np.flatnonzero(token_ids >= self.units)):
                token_ids[extra_positions] = extra_ids.values.to_numpy()[
                    token_ids[extra_positions] - self.units
                ]
            current = token_ids % self.blocks * self._places + token_ids // self.blocks
            previous = np.roll(current, 1)
            keys = np.concatenate(
                [
                    2 * current * self._span + previous,
                    (2 * previous + 1) * self._span + current,
                ]
            )
            keys, counts = np.unique(keys, return_counts=True)
            bounds = np.searchsorted(keys, np.arange(self.blocks + 1) * keys_per_block)
            blocks = np.flatnonzero(np.diff(bounds))
            parts = zip(
                blocks * keys_per_block, map(slice, bounds[blocks], bounds[blocks + 1])
            )
            pairs = [
                pack(np.diff(keys[part], prepend=base_key), counts[part])
                for base_key, part in parts
            ]
            yield pa.record_batch(
                {"block": blocks, "pairs": pa.array(pairs, pa.binary())}
            )

    def _store(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in itertools.groupby(
            workers.records(batches, "pairs"), itemgetter("block")
        ):
            keys, counts = _sum_counts_by_key(
                unpack(row["pairs"]) for row in rows if row["pairs"]
            )
            row_indices, neighbours = np.divmod(keys, self._span)
            offsets = row_indices // 2
            is_self_pair = (neighbours == block * self._places + offsets) & (
                row_indices % 2 == 0
            )
            self_counts = np.bincount(
                offsets[is_self_pair], counts[is_self_pair], self._places
            ).astype(np.int64)
            lengths = np.bincount(row_indices, minlength=2 * self._places)
            self._publish(
                block,
                "pairs",
                lengths,
                np.unique(neighbours, return_inverse=True)[1],
                counts,
                self_counts,
            )

            routes = np.sort(neighbours // self._places * self._places + offsets)
            targets, send_offsets = np.divmod(routes[_run_starts(routes)], self._places)
            starts = _run_starts(targets)
            self._publish(block, "routes", targets[starts], starts, send_offsets)
            yield pa.record_batch({"block": [block]})

    def _publish(self, block: int, kind: str, *arrays: np.ndarray) -> None:
        with atomic_write(f"{self.folder}/{block}.{kind}") as file:
            file.write(pack(*arrays))

    def _read(self, block: int, kind: str) -> list[np.ndarray]:
        with open_file(f"{self.folder}/{block}.{kind}") as file:
            return unpack(file.read())


def _sum_counts_by_key(
    parts: Iterator[list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial (delta-encoded keys, counts) arrays into sorted keys and their total counts."""
    keys = counts = np.zeros(0, np.int64)
    for chunk in workers.chunk_by_size(
        parts, lambda part: len(part[0]), _PAIRS_PER_BATCH
    ):
        deltas, partial_counts = zip(*chunk)
        keys = np.concatenate([keys, *map(np.cumsum, deltas)])
        counts = np.concatenate([counts, *partial_counts])
        order = np.argsort(keys, kind="stable")
        starts = _run_starts(keys[order])
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return keys, counts


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))
