"""Versioned Parquet tables for jobs that may be interrupted and restarted at any point.

Writes are atomic: each goes to a new `version=...` directory and only becomes visible once its commit marker exists
in `_versions`. An optional label, such as a date or micro-batch ID, makes a write idempotent: it is skipped if that
label has already been committed. Files are never overwritten or renamed, so this is safe on object stores.
Concurrent writers are not supported.

The commit log is split into pages, each starting from a snapshot of the earlier ones, so only the last is replayed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import StructType

from footfall.operators.fanout import repartition_by_group
from footfall.sources.files import HadoopFileSystem
from footfall.sources.literals import literal_table
from footfall.sources.scratch import Scratch
from footfall.spark import bounded_task_size, temporary_settings

MergeFunction = Callable[[DataFrame], DataFrame]
WriteFunction = Callable[[DataFrame, str], None]

MARKERS_PER_PAGE = 64
# Label prefix for micro-batches. Only the latest batch is ever replayed, so snapshots drop older batch labels.
BATCH_LABEL_PREFIX = "batch-"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_APPEND, _REPLACE = "append", "replace"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# A task may buffer everything it shuffles, so large row groups or highly compressible duplicates could overload it.
_ROWS_PER_SCRATCH_FILE = 250_000
# A task keeps one file open per output partition. At this limit, Spark falls back to sorting the remaining rows.
_MAX_OPEN_FILES = 16


class _CommitLog:
    """A table's commit markers and derived state: the `live` versions of each partition and the committed `labels`."""

    def __init__(
        self, files: HadoopFileSystem, path: str, list_parts: Callable[[str], list[str]]
    ):
        self._files = files
        self._path = path
        self._parts = list_parts
        self._page = self._markers_read = self._versions = 0
        self.live: dict[str, list[str]] = {}
        self.labels: list[str] = []

    def refreshed(self) -> _CommitLog:
        page = self._page
        while self._files.count(self._page_folder(page + 1)):
            page += 1
        if page != self._page:
            first_version = self._files.names(self._page_folder(page))[0].split(",")[0]
            self.live, self.labels = json.loads(
                self._files.read_text(self._summary(first_version))
            )
            self._page, self._markers_read = page, 0
        if self._files.count(self._page_folder(page)) != self._markers_read:
            for marker in self._files.names(self._page_folder(page))[
                self._markers_read :
            ]:
                self._apply(marker)
        return self

    def new_version(self) -> str:
        return f"{self._versions:010d}-{uuid.uuid4().hex[:12]}"

    def record(self, version: str, mode: str, label: str) -> None:
        page = self._page + (self._markers_read >= MARKERS_PER_PAGE)
        if page != self._page:
            retained_labels = [
                name
                for name in self.labels[:-1]
                if not name.startswith(BATCH_LABEL_PREFIX)
            ]
            self._files.write_text(
                self._summary(version),
                json.dumps([self.live, retained_labels + self.labels[-1:]]),
            )
        marker = f"{version},{mode},{quote(label, safe='')}"
        self._files.touch(f"{self._page_folder(page)}/{marker}")
        if page == self._page:
            self._apply(marker)

    def _apply(self, marker: str) -> None:
        version, mode, label = marker.split(",")
        for part in self._parts(f"{self._path}/version={version}"):
            self.live[part] = (
                [version] if mode == _REPLACE else [*self.live.get(part, []), version]
            )
        if label:
            self.labels.append(unquote(label))
        self._markers_read += 1
        self._versions = int(version.split("-")[0]) + 1

    def _page_folder(self, page: int) -> str:
        return f"{self._path}/_versions{f'.{page}' if page else ''}"

    def _summary(self, next_version: str) -> str:
        return f"{self._path}/_summaries/{next_version}.json"


class StoredTable:
    """A versioned table that supports atomic appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = HadoopFileSystem(spark, path)
        self._log = _CommitLog(self._files, path, self._parts)
        self._written_here: set[str] = set()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live_folders()).select(*self.schema.names)

    def has(self, label: str) -> bool:
        return label in self._log.refreshed().labels

    def append(self, rows: DataFrame, label: str = "") -> None:
        self._commit(rows, _APPEND, label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        self._commit(rows, _REPLACE, label)

    def superseded(self) -> list[str]:
        """List unreferenced directories: replaced data and orphaned output from uncommitted writes."""
        live_dirs = set(self._live_folders())
        stale_dirs = []
        for name in self._files.names(self.path):
            if name.startswith("version="):
                version_dir = f"{self.path}/{name}"
                partition_dirs = {
                    f"{version_dir}/{part}".rstrip("/")
                    for part in self._parts(version_dir)
                }
                if partition_dirs & live_dirs:
                    stale_dirs += sorted(partition_dirs - live_dirs)
                elif set(self._files.names(version_dir)) - {"_SUCCESS"}:
                    stale_dirs.append(version_dir)
        return stale_dirs

    def discard_superseded(self) -> None:
        """Delete superseded directories written by this instance, leaving those from other runs untouched."""
        for folder in self._written_here.difference(self._live_folders()):
            self._files.remove(folder)
            self._written_here.remove(folder)

    def _commit(
        self,
        rows: DataFrame,
        mode: str,
        label: str,
        empty_parts: Iterable[str] = (),
        write: WriteFunction | None = None,
    ) -> None:
        if self.has(label):
            return
        version = self._log.new_version()
        (write or self._write)(rows, self._folder(version))
        for part in empty_parts:
            self._files.make_folder(self._folder(version, part))
        self._log.record(version, mode, label)
        written_parts = (
            part
            for part, versions in self._log.refreshed().live.items()
            if versions[-1] == version
        )
        self._written_here.update(self._folder(version, part) for part in written_parts)

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.to(self.schema).write.parquet(folder)

    def _folder(self, version: str, part: str = "") -> str:
        return f"{self.path}/version={version}/{part}".rstrip("/")

    def _parts(self, folder: str) -> list[str]:
        """List a version's independently replaceable partition directories; an empty name means the whole version."""
        return [""]

    def _live_parts(self) -> dict[str, list[str]]:
        """Map each partition to its live directories: the latest overwrite and any subsequent appends."""
        live = self._log.refreshed().live
        return {
            part: [self._folder(version, part) for version in versions]
            for part, versions in live.items()
        }

    def _live_folders(self) -> list[str]:
        return [folder for folders in self._live_parts().values() for folder in folders]

    def _scan(self, folders: list[str], *extra_string_columns: str) -> DataFrame:
        schema = StructType(list(self.schema))
        for name in ("version", *extra_string_columns):
            schema.add(name, "string")
        if not folders:
            return literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class DatePartitionedTable(StoredTable):
    """A table partitioned by the string column `date`, so date filters benefit from partition pruning.

    Null and malformed dates go to the default partition and are read back with their original values. `also_by`
    lists additional partition columns within each date.

    Unless `is_distinct` is set, writes are repartitioned by row count rather than size in bytes, so that heavily
    duplicated rows are spread across many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        also_by: Sequence[str] = (),
        is_distinct: bool = False,
    ):
        super().__init__(spark, path, schema)
        self._also_by = also_by
        self._is_distinct = is_distinct

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given `partitions` to avoid listing files in the others."""
        live = self._live_parts()
        parts = live if partitions is None else map(self._part, partitions)
        df = self._scan(
            [folder for part in parts for folder in live.get(part, [])], "odd_date"
        )
        valid_date_df = df.filter(col("date").isNotNull())
        invalid_date_df = df.filter(col("date").isNull()).withColumn(
            "date", col("odd_date")
        )
        return valid_date_df.unionByName(invalid_date_df).select(*self.schema.names)

    def replace(
        self, rows: DataFrame, label: str = "", partitions: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, plus those in `partitions` even if they receive no rows."""
        self._commit(
            rows, _REPLACE, label, [self._part(partition) for partition in partitions]
        )

    def rewrite(self, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Overwrite `partitions` without a shuffle, for rows that were read from them and remain clustered by date."""
        self._commit(
            rows.to(self.schema),
            _REPLACE,
            "",
            list(map(self._part, partitions)),
            self._write_unsorted,
        )

    def pieces(self) -> dict[str, int]:
        """Return the number of live versions in each partition."""
        return {
            part.removeprefix("date="): len(folders)
            for part, folders in self._live_parts().items()
        }

    def compact(self, partitions: Sequence[str]) -> None:
        """Compact each of the given partitions into a single version."""
        if partitions:
            # Files replaced here are not deleted until the next compaction, so in-flight queries can finish.
            self.discard_superseded()
            self.replace(self.read(partitions), partitions=partitions)

    @classmethod
    def partitions_of(cls, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in `rows`. Null and malformed dates map to `DEFAULT_PARTITION`."""
        return [
            partition
            for (partition,) in rows.select(cls._partition()).distinct().collect()
        ]

    @classmethod
    def _partition(cls) -> Column:
        return when(cls._has_regular_date(), col("date")).otherwise(DEFAULT_PARTITION)

    @staticmethod
    def _has_regular_date() -> Column:
        return col("date").rlike(rf"^{_ISO_DATE_PATTERN}\z")

    @staticmethod
    def _part(partition: str) -> str:
        if partition != DEFAULT_PARTITION and not re.fullmatch(
            _ISO_DATE_PATTERN, partition
        ):
            raise ValueError(f"{partition!r} is not the name of a partition")
        return f"date={partition}"

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Both branches write a small date partition as one file and split a very large one across many tasks.
        rows = rows.to(self.schema)
        if self._is_distinct:
            self._write_files(rows.hint("rebalance", "date"), folder)
        else:
            with Scratch(self.spark, "dated-rows") as scratch, bounded_task_size(
                self.spark
            ):
                with temporary_settings(
                    self.spark,
                    {"spark.sql.files.maxRecordsPerFile": str(_ROWS_PER_SCRATCH_FILE)},
                ):
                    staged_df = scratch.keep(rows)
                self._write_unsorted(
                    repartition_by_group(staged_df, self._partition()), folder
                )

    def _write_unsorted(self, rows: DataFrame, folder: str) -> None:
        """Write without sorting, so tasks buffer only compressed rows. Intended for tasks with few dates each."""
        with temporary_settings(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
        ):
            self._write_files(rows, folder)

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        is_iso_date = self._has_regular_date()
        date = col("date")
        output_df = rows.withColumns(
            {"date": when(is_iso_date, date), "odd_date": when(~is_iso_date, date)}
        )
        output_df.write.partitionBy("date", *self._also_by).parquet(folder)

    def _parts(self, folder: str) -> list[str]:
        return [name for name in self._files.names(folder) if name.startswith("date=")]


class UpsertTable(StoredTable):
    """A merge-on-read table with one row per key, updated through upserts.

    `fold` merges the stored rows for each key into one. An upsert writes only the changes, which are merged at read
    time. The table is compacted after `compact_after` upserts to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: MergeFunction,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._fold = fold
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        return self.read_where(lambda df: df)

    def read_where(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the rows selected by `key_filter`, which is applied before merging to avoid shuffling other keys."""
        folders = self._live_folders()
        filtered_df = key_filter(self._scan(folders))
        return (self._fold(filtered_df) if len(folders) > 1 else filtered_df).select(
            *self.schema.names
        )

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Upsert `changes`, which must contain at most one row per key."""
        self.append(changes, label)
        if len(self._live_folders()) > self._compact_after:
            self.discard_superseded()
            self.replace(self.read())


class DatePartitionedUpsertTable(DatePartitionedTable):
    """Like `UpsertTable`, for key counts that grow with traffic: upserts read and rewrite only affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold: MergeFunction,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema, is_distinct=True)
        self._fold = fold
        self._compact_after = compact_after

    def read(
        self, partitions: Iterable[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally restricted to the given `partitions` and `keys`."""
        df = super().read(partitions)
        return self._fold(
            df if keys is None else df.join(keys, keys.columns, "left_semi")
        )

    def merge(self, changes: DataFrame, label: str = "") -> None:
        self.append(changes, label)
        self.compact(
            [
                date
                for date, num_versions in self.pieces().items()
                if num_versions > self._compact_after
            ]
        )


def keep_latest_by(*key: str, age: str = "version") -> MergeFunction:
    """Return a merge function that keeps the latest row per key by `age`, a column that increases with every write."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (*key, "version")]
        return (
            df.groupBy(*key)
            .agg(max_by(struct(*value_columns), age).alias("row"))
            .select(*key, "row.*")
        )

    return deduplicate


def sum_by(*key: str) -> MergeFunction:
    """Return a merge function that sums all value columns per key."""

    def sum_values(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in (*key, "version")]
        return df.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    return sum_values
