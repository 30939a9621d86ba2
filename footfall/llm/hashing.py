"""Hash functions for arrays of unsigned 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., OOPSLA 2014).
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser. `mix(seed + n * GAMMA)` is the nth random number for a seed."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive values. The values must already be hashes."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes = hashes * GAMMA + values[offset : offset + num_windows]
    return mix(hashes)
