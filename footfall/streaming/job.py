"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once micro-batch writes."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.literals import literal_table
from footfall.sources.scratch import Scratch
from footfall.sources.stored import BATCH_LABEL_PREFIX, StoredTable
from footfall.spark import temporary_settings

# For jobs that emit results incrementally: a no-data batch would only evict state, which the next batch does anyway.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_BATCH_BYTES_PER_CORE = 256 << 20
_POLL_INTERVAL_SECONDS = 5
_START_LOCK = threading.Lock()

_log = logging.getLogger(__name__)


class LateInputError(RuntimeError):
    """Raised when input rows were dropped because they arrived behind the job's watermark."""


def batch_bytes(spark: SparkSession) -> int:
    """Return the max input bytes per micro-batch, so state is evicted and progress checkpointed during a backlog."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables under `path` and resumes from there on restart.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are idempotent: each is labelled
    with the batch ID, so a table skips any batch it has already committed.

    Rows that arrive behind the watermark are dropped. Their count is logged and recorded in `too_late`.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"
        self.too_late = StoredTable(
            spark, f"{path}/too_late", "batch bigint, rows bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that Spark runs incrementally, with state."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce one micro-batch of `transform` output to the rows that `store` needs."""
        return batch

    @abstractmethod
    def store(self, changes: DataFrame, label: str) -> None:
        """Write the output of `condense` to the job's tables under the commit label `label`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on `stream`. `trigger` holds Spark's trigger options, such as `processingTime="1 minute"`."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # A query copies the session config when it starts, so jobs must start one at a time.
        with _START_LOCK, temporary_settings(self.spark, self.settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def watch(self, query: StreamingQuery) -> int:
        """Block until `query` terminates, and return the number of rows dropped by the watermark."""
        dropped_by_batch, terminated = {}, False
        while not terminated:
            terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                batch_id = progress.batchId
                num_dropped = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if num_dropped and batch_id not in dropped_by_batch:
                    dropped_by_batch[batch_id] = num_dropped
                    _log.warning(
                        "%s rows of batch %s came too late to be counted",
                        num_dropped,
                        batch_id,
                    )
                    entry = literal_table(
                        self.spark, [(batch_id, num_dropped)], self.too_late.schema
                    )
                    self.too_late.append(entry, f"{BATCH_LABEL_PREFIX}{batch_id}")
        return sum(dropped_by_batch.values())

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result. Raises `LateInputError` on dropped late rows."""
        if num_dropped := self.watch(self.start(stream, availableNow=True)):
            raise LateInputError(
                f"{num_dropped} rows came too late to be counted; replay the feed in order to include them"
            )
        return self.read()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful plan runs exactly once, however often `store` reads it.
        with Scratch(self.spark, "micro-batch") as scratch:
            self.store(
                scratch.keep(self.condense(batch)), f"{BATCH_LABEL_PREFIX}{batch_id}"
            )
