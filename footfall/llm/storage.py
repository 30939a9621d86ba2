"""Direct file I/O from Spark tasks, on any shared file system that PyArrow supports."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from footfall.sources.files import HadoopFileSystem

# For steps that each materialize a table: delete shuffle files immediately instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def resolve_shared_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, so that tasks use the same location.

    A path that is relative or has no scheme would otherwise resolve to each executor's local disk.
    """
    return HadoopFileSystem(spark, path).qualified(path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raises `FileExistsError` if it is not empty."""
    filesystem = HadoopFileSystem(spark, folder)
    if filesystem.count(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(folder)
    return filesystem.qualified(folder)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing and rename it to `path` on success.

    Each attempt uses a unique temporary name, so lost, retried or speculative tasks leave one complete file at `path`,
    provided that every attempt writes the same content.
    """
    filesystem, target_path = _resolve_filesystem(path)
    folder, filename = posixpath.split(target_path)
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, memory-mapped if it is on a mounted disk."""
    filesystem, source_path = _resolve_filesystem(path)
    return filesystem.open_input_file(source_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            re.sub("^file:(//)?", "", path)
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
