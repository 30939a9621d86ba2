"""Restatement of recorded task reports after late-arriving actions and profile updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
)

from footfall.functions import buckets
from footfall.jobs.user_table import get_current_profiles
from footfall.operators.ranking import top_per_group
from footfall.plans import report, task_sets
from footfall.plans.tasks import Task, load_tasks
from footfall.sources import feed
from footfall.sources.scratch import materialize
from footfall.sources.stored import StoredTable
from footfall.sources.tables import Tables


class ReportLedger:
    """Append-only history of each task's reports. `revision` starts at 0 and increments with each restatement."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, f"{report.REPORT_SCHEMA}, revision int")

    def history(self) -> DataFrame:
        return self._table.read()

    def latest(self) -> DataFrame:
        return top_per_group(self.history(), ["task_id"], [desc("revision")], 1).drop(
            "rank"
        )

    def record(self, reports: DataFrame, label: str = "") -> None:
        """Append only the reports that differ from their task's latest revision, so reruns are idempotent.

        `label` identifies the data snapshot and prevents a restart from recording an older snapshot after a newer one.
        """
        metrics = struct(*reports.columns[1:])
        latest_reports = self.latest().select(
            "task_id", "revision", metrics.alias("known")
        )
        changed = reports.join(latest_reports, "task_id", "left").filter(
            ~metrics.eqNullSafe(col("known"))
        )
        self._table.append(
            changed.withColumn("revision", coalesce(col("revision") + 1, lit(0))), label
        )


def selection(actions: DataFrame, users: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Materialize the sessions each task selects from a snapshot, for reuse in its reports and change summary."""
    selected = task_sets.candidates(actions, users, tasks).filter("selected")
    return materialize(
        selected.select("task_id", "session_id", *buckets.MEASURES, "listings"),
        "selection",
    )


def restate(
    ledger: ReportLedger, tasks: Sequence[Task], before: DataFrame, after: DataFrame
) -> DataFrame:
    """Record reports for the `before` selection, restate them from the `after` selection, and summarize the changes.

    Per task, the result counts the sessions selected before and after, those that `entered` or were `dropped`, and
    those `rebucketed` by duration or number of actions. `restated` indicates whether the report has been revised.
    """
    ledger.record(report.of_selected(before, tasks), label="original")
    ledger.record(report.of_selected(after, tasks))

    bucket_masks = (
        snapshot.select("task_id", "session_id", _bucket_mask().alias(name))
        for name, snapshot in (("before", before), ("after", after))
    )
    change_counts = (
        DataFrame.unionByName(*bucket_masks, allowMissingColumns=True)
        .groupBy("task_id", "session_id")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .groupBy("task_id")
        .agg(
            count("before").alias("selected_before"),
            count("after").alias("selected_after"),
            count_if(isnull("before")).alias("entered"),
            count_if(isnull("after")).alias("dropped"),
            count_if(col("before") != col("after")).alias("rebucketed"),
        )
    )
    summary = ledger.latest().join(change_counts, "task_id", "left")
    return summary.select(
        *change_counts.columns, (col("revision") > 0).alias("restated")
    ).fillna(0)


def restate_with_arrivals(ledger: ReportLedger, tables: Tables) -> DataFrame:
    """Restate all valid tasks after applying the feed and profile updates to the original log and profiles."""
    tasks, _ = load_tasks(tables.tasks())
    log, users = tables.actions(), tables.users()
    late_actions = (
        feed.decode_distinct(tables.feed())
        .filter(feed.is_accepted())
        .select(*log.columns)
    )
    after = selection(
        log.union(late_actions),
        get_current_profiles(users, tables.user_updates()),
        tasks,
    )
    return restate(ledger, tasks, selection(log, users, tasks), after)


def _bucket_mask() -> Column:
    """Encode a session's visit length and step length buckets as a bitmask."""
    return expr(
        " + ".join(
            f"if({bucket.condition}, {1 << bit}, 0)"
            for bit, bucket in enumerate(buckets.BUCKETS)
        )
    )
