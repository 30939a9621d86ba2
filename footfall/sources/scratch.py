"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import functools
import itertools
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.sources.files import HadoopFileSystem
from footfall.spark import SettingError, is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_scratch_dirs: dict[str, str] = {}


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="footfall-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the folder named by `spark.checkpoint.dir`. Only a local session may leave that unset.

    It lies in a folder that this run makes for itself there, and which is deleted when the application ends.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise SettingError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_root()
    if root not in _run_scratch_dirs:
        run_dir = f"{root.rstrip('/')}/footfall-{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
        fs = HadoopFileSystem(spark, run_dir)
        fs.make_folder(run_dir)
        fs.remove_at_exit(run_dir)
        _run_scratch_dirs[root] = run_dir
    return f"{_run_scratch_dirs[root]}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A unique scratch directory for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = scratch_path(spark, prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        HadoopFileSystem(self._spark, self._folder).remove(self._folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to Parquet and return a DataFrame that reads them back.

        This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
        statistics, so the result is only broadcast if it is small.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize `rows` with `keep` and return the result along with the `aggregates` computed over it."""
        materialized_df = self.keep(rows)
        return materialized_df, measure(materialized_df, **aggregates)


def measure(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute global aggregates over `rows` and return their values keyed by name."""
    (metrics,) = rows.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).collect()
    return metrics.asDict()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows`, retaining the files until the application exits so that returned results can read them."""
    return Scratch(rows.sparkSession, prefix).keep(rows)
