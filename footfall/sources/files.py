"""File and directory operations on any file system that Spark can write to."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI for `path`, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._list(folder))

    def count(self, folder: str) -> int:
        """Count the entries in a directory. Much faster than calling `names`."""
        return len(self._list(folder))

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each file in a directory."""
        return {
            status.getPath().getName(): status.getLen() for status in self._list(folder)
        }

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._path(path), False).close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it exists."""
        with closing(self._system.create(self._path(path), False)) as file:
            file.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove_at_exit(self, path: str) -> None:
        """Mark a directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path(path))

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they created."""
        self._system.delete(self._path(path), True)

    def _list(self, folder: str):
        path = self._path(folder)
        return self._system.listStatus(path) if self._system.exists(path) else []
