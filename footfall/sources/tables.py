"""Readers that load the input tables by name and validate their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.sources.files import HadoopFileSystem

ACTION_TABLE = "user_visit_action"
USER_TABLE = "user_info"
USER_UPDATE_TABLE = "user_info_update"
TASK_TABLE = "task"
FEED_TABLE = "action_feed"


@dataclass(frozen=True)
class Tables:
    """Reads input tables from `<folder>/<name>.parquet`, or from catalog tables and views if `folder` is not set.

    `log` overrides the click log in batch jobs, for example with a normalised copy.
    """

    spark: SparkSession
    folder: str | None = None
    log: DataFrame | None = None

    def actions(self) -> DataFrame:
        """Read the click log: one row per search, click, order or payment."""
        if self.log is not None:
            return schemas.conform(self.log, schemas.ACTIONS, ACTION_TABLE)
        return self._read(ACTION_TABLE, schemas.ACTIONS)

    def users(self) -> DataFrame:
        """Read user profiles. `user_id` is not guaranteed to be unique."""
        return self._read(USER_TABLE, schemas.USERS)

    def user_updates(self) -> DataFrame:
        """Read the user profile change log."""
        return self._read(USER_UPDATE_TABLE, schemas.USER_UPDATES)

    def tasks(self) -> DataFrame:
        """Read analysis tasks and their JSON parameters."""
        return self._read(TASK_TABLE, schemas.TASKS)

    def feed(self) -> DataFrame:
        """Read the site's raw JSON messages, one per action."""
        return self._read(FEED_TABLE, schemas.FEED)

    def action_stream(self, **options: str | int) -> DataFrame:
        """Read the click log as a file stream. `options` are passed to Spark's file source."""
        return self._stream(ACTION_TABLE, schemas.ACTIONS, options)

    def feed_stream(self, **options: str | int) -> DataFrame:
        """Read the feed as a file stream. `options` are passed to Spark's file source."""
        return self._stream(FEED_TABLE, schemas.FEED, options)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        df = (
            self.spark.read.parquet(self._path(name))
            if self.folder
            else self.spark.table(name)
        )
        return schemas.conform(df, schema, name)

    def _stream(
        self, name: str, schema: StructType, options: dict[str, str | int]
    ) -> DataFrame:
        reader = self.spark.readStream.options(**options)
        if not self.folder:
            return schemas.conform(reader.table(name), schema, name)
        path = self._path(name)
        if HadoopFileSystem(self.spark, path).is_file(path):
            # Spark only streams from directories and glob patterns, so match a single file with a glob.
            path = f"{self.folder}/{{{name}}}.parquet"
        return schemas.conform(reader.schema(schema).parquet(path), schema, name)
