"""Helpers for Python workers: library distribution, model caching and size-bounded batching."""

from __future__ import annotations

import itertools
import os
import pickle
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import footfall
from footfall.llm.storage import atomic_write, resolve_shared_path
from footfall.sources.scratch import scratch_path

MAX_MODEL_BYTES = 256 << 20
SLICE_BYTES = 8 << 20

Model = TypeVar("Model")

_shipped_app_ids: set[str] = set()
_model_cache: dict[str, object] = {}


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(footfall.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    path = resolve_shared_path(
        spark, f"{scratch_path(spark, 'library')}/footfall-library.zip"
    )
    with atomic_write(path) as file, zipfile.ZipFile(file, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


class WorkerModel(Generic[Model]):
    """A model built lazily by `build(*arguments)` and cached in each Python worker until another model is requested.

    The arguments are broadcast. Raises `ValueError` if their serialized size exceeds `MAX_MODEL_BYTES`.
    """

    def __init__(self, spark: SparkSession, build: Callable[..., Model], *arguments):
        payload = pickle.dumps(arguments)
        if len(payload) > MAX_MODEL_BYTES:
            raise ValueError(
                f"a model of {len(payload)} bytes is too large to send to every executor"
            )
        ship_library(spark)
        self._name = uuid.uuid4().hex
        self._build = build
        self._payload = spark.sparkContext.broadcast(payload)

    def get(self) -> Model:
        if self._name not in _model_cache:
            _model_cache.clear()
            _model_cache[self._name] = self._build(*pickle.loads(self._payload.value))
        return _model_cache[self._name]

    def apply(
        self,
        method: Callable[[Model, pa.Array], pa.Array],
        values: Column,
        return_type: str,
    ) -> Column:
        """Apply `method(model, slice)` as an Arrow UDF to size-bounded slices of a string or binary column."""

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for batch_slice in slices(batch):
                    yield method(self.get(), batch[batch_slice])

        return arrow_udf(run, return_type)(values)


def slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of about `size` bytes. Individual values are never split."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(values)]))


def records(batches: Iterable[pa.RecordBatch], payload_col: str) -> Iterator[dict]:
    """Yield the rows of `batches` as dicts, converting them in slices bounded by the byte size of `payload_col`."""
    for batch in batches:
        for batch_slice in slices(batch[payload_col]):
            yield from batch[batch_slice].to_pylist()


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], size: int
) -> Iterator[Iterator]:
    """Split `items` into lazy chunks that each end once they reach `size`. Chunks must be consumed in order."""
    remaining = iter(items)

    def iter_chunk(first) -> Iterator:
        total = 0
        for item in itertools.chain([first], remaining):
            total += size_fn(item)
            yield item
            if total >= size:
                return

    return map(iter_chunk, remaining)


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against the `TOKENIZER_DIR` environment variable if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
