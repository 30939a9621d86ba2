"""Text segmentation and caching, so expensive work runs once per distinct word rather than once per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHE_BYTES = 64 << 20

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def split_segments(
    texts: pa.Array, at_stops: bool = False
) -> tuple[np.ndarray, pa.Array]:
    """Split texts before each space or line feed that ends a word. The split is zero-copy and lossless.

    Returns `bounds` and `segments`; text i consists of `segments[bounds[i]:bounds[i + 1]]`. Consecutive whitespace
    stays together, attached to the next word. `at_stops` also splits before a comma or period that follows a-z.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    lookbehind_indices = np.flatnonzero(is_boundary[2:])
    is_boundary[lookbehind_indices[_WIDE_SPACE[data[lookbehind_indices]]] + 2] = False
    if at_stops:
        is_boundary[1:-1] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
            data[:-1] - ord("a") < 26
        )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return np.searchsorted(offsets, text_offsets), segments


def to_string_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


class SegmentCache:
    """Caches `compute` results per segment, up to `MAX_CACHE_BYTES`. Segments that do not fit are recomputed."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._keys = pa.array([], pa.large_string())
        self._values = compute(self._keys)

    def values(self, segments: pa.Array) -> pa.Array:
        """Return the value for each segment, computing only the cache misses."""
        encoded = pc.dictionary_encode(segments.cast(pa.large_string()))
        distinct_segments = encoded.dictionary
        dictionary_indices = (
            pc.index_in(self._keys, value_set=distinct_segments)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        value_indices = np.full(len(distinct_segments), -1)
        value_indices[dictionary_indices[hits]] = hits

        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = distinct_segments.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_keys)])
        if self._keys.nbytes + new_keys.nbytes + values.nbytes <= MAX_CACHE_BYTES:
            self._keys, self._values = pa.concat_arrays([self._keys, new_keys]), values
        return values.take(value_indices).take(encoded.indices)

    def joined(self, texts: pa.Array, at_stops: bool = False) -> pa.ListArray:
        """Split each text into segments and concatenate their values, which must be lists."""
        bounds, segments = split_segments(texts, at_stops)
        segment_values = self.values(segments)
        return pa.ListArray.from_arrays(
            segment_values.offsets.take(bounds), segment_values.values
        )
