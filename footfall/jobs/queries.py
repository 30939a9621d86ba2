"""Trial runs of the batch write jobs on a directory of tables.

Each function runs its job end to end against new, empty targets, in scratch space or `Database.for_trial`, and returns
the stored output. Scheduled runs call the jobs directly with persistent targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall import schemas
from footfall.jobs import product_table, release, restatement
from footfall.jobs.action_table import FeedArchive, NormalizedLog, erase_users
from footfall.jobs.session_table import SessionTable
from footfall.jobs.user_table import UserTable, get_deleted_users
from footfall.plans import sessions
from footfall.plans.queries import for_stored_task
from footfall.plans.tasks import TaskError
from footfall.sources.jdbc import Database
from footfall.sources.literals import literal_table
from footfall.sources.scratch import scratch_path
from footfall.sources.stored import DatePartitionedTable
from footfall.sources.tables import TASK_TABLE, Tables


def _database_with_tasks(tables: Tables) -> Database:
    database = Database.for_trial(tables.spark)
    database.append(tables.tasks(), TASK_TABLE)
    return database


def _with_time_as_text(actions: DataFrame) -> DataFrame:
    return actions.withColumn("action_time", col("action_time").cast("string"))


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into a typed, date-partitioned table, quarantine unparseable rows, and return the valid ones."""
    log = NormalizedLog(spark, scratch_path(spark, "normalized-log"))
    log.load(Tables(spark, data_dir).actions())
    return _with_time_as_text(log.actions())


def ingest_action_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an action table and return each stored message with its status."""
    archive = FeedArchive(spark, scratch_path(spark, "feed-archive"))
    archive.load(Tables(spark, data_dir).feed())
    return _with_time_as_text(archive.messages())


def merge_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table from the log, merge the feed in daily batches, and return the result."""
    tables = Tables(spark, data_dir)
    table = SessionTable(spark, scratch_path(spark, "session-table"))
    table.initialise(tables.actions())
    table.merge_all_days(tables.feed())
    return table.read()


def upsert_user_info(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Load the user profiles, apply the full change log in batches in arrival order, and return the result."""
    tables = Tables(spark, data_dir)
    table = UserTable(spark, scratch_path(spark, "user-table"))
    table.initialise(tables.users())
    updates = tables.user_updates()
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is not None:
        batch_size = (max_id - min_id) // num_batches + 1
        for start_id in range(min_id, max_id + 1, batch_size):
            table.apply(
                updates.filter(
                    col("update_id").between(
                        start_id, min(start_id + batch_size - 1, max_id)
                    )
                )
            )
    return table.read()


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log, remove the actions of deleted accounts from the copy, and return the row counts per date."""
    tables = Tables(spark, data_dir)
    log = DatePartitionedTable(spark, scratch_path(spark, "log-copy"), schemas.ACTIONS)
    log.append(tables.actions(), label="copy")
    return erase_users(log, get_deleted_users(tables.user_updates()))


def derive_product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each product's category and its click, order and payment counts."""
    target = product_table.product_table(spark, scratch_path(spark, "products"))
    target.replace(product_table.derive_products(Tables(spark, data_dir).actions()))
    return target.read()


def release_deidentified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return de-identified sessions, suppressing user attributes to satisfy k-anonymity with k = 10."""
    tables = Tables(spark, data_dir)
    target = release.release_table(spark, scratch_path(spark, "release"))
    release.publish(tables.actions(), tables.users(), target)
    return target.read()


def restate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every task's report, restate those affected by the feed or profile updates, and summarize the changes."""
    ledger = restatement.ReportLedger(spark, scratch_path(spark, "report-ledger"))
    return restatement.restate_with_arrivals(ledger, Tables(spark, data_dir))
