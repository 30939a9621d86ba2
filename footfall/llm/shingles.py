"""Weighted word shingles, ProbMinHash signatures (Ertl, TKDE 2020) and text similarity.

Similarity is the probability Jaccard index (Moulton and Jiang, ICDM 2018): the probability that two signatures match
in a given slot. For texts with no repeated shingles, it equals the standard Jaccard index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from footfall.llm import hashing

_SHINGLE_DTYPE = np.dtype([("hash", "<u8"), ("count", "<u4")])
_COLUMNS_PER_BATCH = 2048


class Shingles(NamedTuple):
    """The hashes of a text's distinct shingles in ascending order, with their occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, text: str, width: int) -> Shingles:
        """Shingle the lowercased text, split on ASCII whitespace. Fewer than `width` words yield a single shingle."""
        word_hashes = hashing.hash_words(text.lower().encode().split())
        return cls(
            *np.unique(
                hashing.hash_windows(word_hashes, min(width, len(word_hashes))),
                return_counts=True,
            )
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Shingles:
        num_shingles = len(data) // _SHINGLE_DTYPE.itemsize
        hashes = np.frombuffer(data, _SHINGLE_DTYPE["hash"], num_shingles)
        return cls(
            hashes,
            np.frombuffer(data, _SHINGLE_DTYPE["count"], num_shingles, hashes.nbytes),
        )

    def to_bytes(self) -> bytes:
        return (
            self.hashes.astype(_SHINGLE_DTYPE["hash"]).tobytes()
            + self.counts.astype(_SHINGLE_DTYPE["count"]).tobytes()
        )

    @property
    def weights(self) -> np.ndarray:
        """Weights normalized to sum to one. Counts are log-scaled so that a repeated line does not dominate."""
        weights = 1 + np.log(self.counts)
        return weights / weights.sum()

    def signature(self, size: int) -> np.ndarray:
        """Compute the ProbMinHash signature: the hash of the earliest-arriving shingle in each of `size` slots.

        Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned a random slot.
        A shingle is pruned once its time exceeds every slot's minimum, since it can no longer update any slot.
        """
        min_times = np.full(size, np.inf)
        signature = np.zeros(size, np.uint64)
        hashes = self.hashes
        rates = self.weights
        elapsed = np.zeros(len(self.hashes))
        offset = 0
        # Draw enough arrivals per batch that the first batch is likely to fill every slot.
        batch_size = math.ceil(size * (math.log(size) + 2) / len(hashes))
        while len(hashes):
            bits = hashing.mix(
                hashes
                + hashing.GAMMA
                * np.arange(offset + 1, offset + batch_size + 1, dtype=np.uint64)[
                    :, None
                ]
            )
            slots = ((bits & 0xFFFFFF) * size >> 24).view(np.int64)
            intervals = -np.log(((bits >> 24).view(np.int64) + 0.5) / (1 << 40))
            times = elapsed + intervals.cumsum(axis=0) / rates
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_indices = np.nonzero(times == min_times[slots])
            signature[slots[min_indices]] = hashes[min_indices[1]]
            active = times[-1] < min_times.max()
            hashes = hashes[active]
            rates = rates[active]
            elapsed = times[-1, active]
            offset = offset + batch_size
        return signature

    def similarity(self, other: Shingles) -> float:
        """Compute the probability Jaccard index with `other`.

        This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]). With the shared
        shingles sorted by x / y, the maximum is the first term for j > i and the second for j <= i, so two cumulative
        sums are sufficient.
        """
        other_indices = np.minimum(
            np.searchsorted(other.hashes, self.hashes), len(other.hashes) - 1
        )
        is_shared = other.hashes[other_indices] == self.hashes
        x = self.weights[is_shared]
        y = other.weights[other_indices[is_shared]]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            (1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)).sum()
        )


def compute_similarity_bounds(
    docs: Sequence[Shingles], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise upper bounds on the similarity of `docs[rows]` and `docs[columns]`, up to rounding error.

    If shared shingles make up p of one text's weight and q of the other's, the similarity is at most pq / (p + q - pq),
    with equality when neither text repeats a shingle. All p and q are computed by matrix multiplication over the
    shingles that occur in more than one text.
    """
    doc_indices = np.repeat(
        np.arange(len(docs), dtype=np.int32), [len(doc.hashes) for doc in docs]
    )
    hashes = np.concatenate([doc.hashes for doc in docs])
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    entries = order[is_shared]
    shingle_ids = np.cumsum(~np.append(False, is_duplicate)[is_shared]) - 1
    doc_indices = doc_indices[entries]
    weights = np.concatenate([doc.weights for doc in docs])[entries]

    p, q = np.zeros((2, len(rows), len(columns)))
    for batch in np.split(
        np.arange(len(entries)),
        np.flatnonzero(np.diff(shingle_ids // _COLUMNS_PER_BATCH)) + 1,
    ):
        column_indices = shingle_ids[batch] % _COLUMNS_PER_BATCH
        matrix = np.zeros((len(docs), column_indices.max(initial=0) + 1), np.float32)
        matrix[doc_indices[batch], column_indices] = weights[batch]
        left, right = matrix[rows], matrix[columns].T
        p += left @ np.sign(right)
        q += np.sign(left) @ right
    return p * q / np.maximum(p + q - p * q, np.finfo(float).tiny)
