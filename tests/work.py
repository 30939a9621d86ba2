"""Collect execution metrics across all Spark jobs run by a block, including writes of intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from footfall.spark import temporary_settings


@dataclass
class ExecutionMetrics:
    spark: SparkSession
    group: str
    first_execution: int

    def operators(self) -> list[str]:
        """Return the operators of the executed plans, one per line, excluding those skipped by shuffle reuse."""
        store = _get_sql_status_store(self.spark)
        empty_metrics = self.spark._jvm.PythonUtils.toScalaMap({})
        execution_ids = range(self.first_execution, _next_execution_id(self.spark))
        dot_graphs = (
            store.planGraph(execution_id).makeDotFile(empty_metrics)
            for execution_id in execution_ids
        )
        return [line for dot_graph in dot_graphs for line in dot_graph.splitlines()]

    def most_rows_in_a_reducer(self) -> int:
        """Return the maximum number of rows read or written by any post-shuffle task."""
        counts = (
            (
                summary.shuffleReadMetrics().readRecords().head(),
                summary.outputMetrics().recordsWritten().head(),
            )
            for summary in self._largest_tasks()
        )
        return int(max(max(read, written) for read, written in counts if read))

    def most_rows_shuffled_by_a_task(self) -> int:
        return int(
            max(
                summary.shuffleWriteMetrics().writeRecords().head()
                for summary in self._largest_tasks()
            )
        )

    def most_bytes_held_by_a_writer(self) -> int:
        """Return the peak execution memory (sorts and hash tables) of any task in a stage that writes files."""
        writer_summaries = (
            summary
            for summary in self._largest_tasks()
            if summary.outputMetrics().recordsWritten().head()
        )
        return int(
            max(summary.peakExecutionMemory().head() for summary in writer_summaries)
        )

    def _largest_tasks(self) -> list:
        """Return one summary per stage with the maximum of each metric across its tasks."""
        sc = self.spark.sparkContext
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        quantiles = sc._gateway.new_array(sc._jvm.double, 1)
        quantiles[0] = 1.0
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(self.group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            summary.get()
            for stage_id in stage_ids
            if (summary := store.taskSummary(stage_id, 0, quantiles)).isDefined()
        ]

    def rows_shuffled(self) -> int:
        return sum(stage.shuffleWriteRecords() for stage in self._stages())

    def rows_fetched(self) -> int:
        """Return the total shuffle rows read, which exceeds the rows written if a shuffle is read twice."""
        return sum(stage.shuffleReadRecords() for stage in self._stages())

    def bytes_shuffled(self) -> int:
        return sum(stage.shuffleWriteBytes() for stage in self._stages())

    def _stages(self) -> list:
        sc = self.spark.sparkContext
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(self.group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]


@contextmanager
def record_metrics(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    metrics = ExecutionMetrics(spark, uuid.uuid4().hex, _next_execution_id(spark))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", metrics.group)
    try:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _get_sql_status_store(spark: SparkSession):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore()


def _next_execution_id(spark: SparkSession) -> int:
    last_execution = _get_sql_status_store(spark).executionsList().lastOption()
    return last_execution.get().executionId() + 1 if last_execution.isDefined() else 0
