"""Test input tables, stored tables and JDBC reads and writes."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from footfall import schemas
from footfall.plans import filters
from footfall.plans.tasks import Task
from footfall.sources import stored
from footfall.sources.jdbc import Database
from footfall.sources.literals import literal_table
from footfall.sources.scratch import Scratch, scratch_path
from footfall.sources.stored import (
    DatePartitionedUpsertTable,
    DatePartitionedTable,
    UpsertTable,
    StoredTable,
    keep_latest_by,
    sum_by,
)
from footfall.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.crashes import run_until_crash

DATED_SCHEMA = "date string, n bigint"


def test_schema_error_lists_missing_and_mistyped_columns(spark, small_dir):
    invalid_df = (
        Tables(spark, small_dir).users().drop("city").withColumn("age", lit("ten"))
    )
    with pytest.raises(
        schemas.SchemaError,
        match="user_info: column age is string, not int; column city is missing",
    ):
        schemas.conform(invalid_df, schemas.USERS, "user_info")


def test_writes_are_atomic_and_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), label="day: 1/2, 50%")
    assert run_until_crash(lambda: table.replace(spark.range(9)), commits=0)
    reopened = StoredTable(spark, str(tmp_path), "id bigint")
    reopened.append(spark.range(2), label="day: 1/2, 50%")
    reopened.append(spark.range(1))
    assert_same_rows(reopened.read().collect(), [(0,), (0,), (1,)])


def test_discard_superseded_deletes_only_directories_from_current_run(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "id bigint").append(spark.range(1))
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    previous_run_dir, current_run_dir = table.superseded()
    table.discard_superseded()
    assert table.superseded() == [previous_run_dir]
    assert (
        Path(previous_run_dir).exists()
        and not Path(current_run_dir).exists()
        and table.read().count() == 3
    )


def test_uncommitted_write_output_is_listed_as_superseded(spark, tmp_path):
    uncommitted_dir = tmp_path / "version=0000000000-killed"
    (uncommitted_dir / "_temporary" / "date=2024-01-01").mkdir(parents=True)
    table = DatePartitionedTable(spark, str(tmp_path), DATED_SCHEMA)
    table.append(literal_table(spark, [("2024-01-01", 1)], DATED_SCHEMA))
    assert table.superseded() == [str(uncommitted_dir)]


def test_partitioned_table_preserves_invalid_dates_and_overwrites_individual_partitions(
    spark, tmp_path
):
    invalid_date_rows = [
        (None, 3),
        ("", 4),
        ("2024-1-2", 5),
        ("../a=b " * 60, 6),
        ("2024-01-01\n", 7),
    ]
    table = DatePartitionedTable(spark, str(tmp_path), DATED_SCHEMA)
    table.append(
        literal_table(
            spark,
            [
                ("2024-01-01", 1),
                ("2024-01-02", 2),
                ("2024-01-03", 2),
                *invalid_date_rows,
            ],
            DATED_SCHEMA,
        )
    )
    table.replace(
        literal_table(spark, [("2024-01-02", 9)], DATED_SCHEMA),
        partitions=["2024-01-03"],
    )
    assert_same_rows(
        table.read().collect(),
        [("2024-01-01", 1), ("2024-01-02", 9), *invalid_date_rows],
    )


def test_date_range_filter_prunes_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), DATED_SCHEMA)
    table.append(
        literal_table(spark, [("2024-01-01", 1), ("2024-01-02", 2)], DATED_SCHEMA)
    )
    for pruned_file in tmp_path.glob("*/date=2024-01-01/*.parquet"):
        # Corrupt the file so the query fails if it reads it.
        pruned_file.write_bytes(b"not Parquet")
    assert filters.filter_by_date_range(
        table.read(), Task(1, "2024-01-02")
    ).collect() == [("2024-01-02", 2)]


@pytest.mark.parametrize(
    ("fold", "expected"), [(sum_by("date"), 10), (keep_latest_by("date"), 4)]
)
def test_compaction_preserves_upsert_results(spark, tmp_path, fold, expected):
    table = UpsertTable(spark, str(tmp_path), DATED_SCHEMA, fold, compact_after=2)
    for n in (1, 2, 3, 4, 1):
        table.merge(
            literal_table(spark, [(None, n), (f"only {n}", n)], DATED_SCHEMA),
            label=f"delivery {n}",
        )
    assert_same_rows(
        table.read().collect(),
        [(None, expected), *((f"only {n}", n) for n in (1, 2, 3, 4))],
    )


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedUpsertTable(
        spark, str(tmp_path), DATED_SCHEMA, sum_by("date"), compact_after=2
    )
    table.merge(
        literal_table(spark, [("2024-01-01", 1), ("2024-01-02", 1)], DATED_SCHEMA)
    )
    (unaffected_file,) = tmp_path.glob("*/date=2024-01-01/*.parquet")
    # Corrupt the file so any merge that reads it fails.
    unaffected_file.write_bytes(b"not Parquet")
    for _ in range(4):
        table.merge(literal_table(spark, [("2024-01-02", 1)], DATED_SCHEMA))
    assert table.read(["2024-01-02"]).collect() == [("2024-01-02", 5)]
    assert (
        table.pieces() == {"2024-01-01": 1, "2024-01-02": 1}
        and unaffected_file.exists()
    )


def test_old_commit_markers_are_compacted_into_summary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MARKERS_PER_PAGE", 2)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for index, label in enumerate(["first", "batch-0", "batch-1", "batch-2"]):
        table.append(spark.range(index, index + 1), label)
    assert run_until_crash(lambda: table.append(spark.range(9), "batch-3"), commits=0)
    StoredTable(spark, str(tmp_path), "id bigint").append(spark.range(4, 5), "batch-3")
    # Add a malformed commit marker so any read of the first marker page fails.
    (tmp_path / "_versions" / "no marker").touch()

    reopened = StoredTable(spark, str(tmp_path), "id bigint")
    for label in ("first", "batch-3"):
        reopened.append(spark.range(9), label)
    assert (
        sorted(reopened.read().collect())
        == sorted(table.read().collect())
        == spark.range(5).collect()
    )


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with Scratch(spark, "test") as scratch:
        file = Path(scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "conf.getAll": {},
            "sparkContext.master": "yarn",
        }
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_spark, "test")
    with pytest.raises(RuntimeError, match="spark.footfall.jdbc.url"):
        Database.for_trial(cluster_spark)


def test_jdbc_round_trip_preserves_nulls_long_strings_and_unicode(spark):
    # The names are fictional.
    rows = [
        ("张三", 30),
        ("😀'\"\n;--", None),
        (None, -1),
        ("", 0),
        (" padded ", 1),
        ("长" * 70_000, 2),
    ]
    database = Database.for_trial(spark)
    database.append(literal_table(spark, rows, "name string, age int"), "people")
    database.append(
        literal_table(spark, [(35, "李四")], "AGE int, name string"), "people"
    )
    assert_same_rows(database.read("people").collect(), [*rows, ("李四", 35)])


def test_partition_committed_twice_does_not_duplicate_rows(spark):
    database = Database.for_trial(spark)
    original_write = Database._write
    duplicate_counts = [2]

    def write_with_task_retry(self, df, table):
        original_write(
            self,
            df.union(df.limit(duplicate_counts.pop())) if duplicate_counts else df,
            table,
        )

    with mock.patch.object(Database, "_write", write_with_task_retry):
        database.append(spark.range(5), "numbers")
    assert sorted(database.read("numbers").collect()) == spark.range(5).collect()


def test_rejected_row_fails_append_without_partial_write(spark):
    database = Database.for_trial(spark)
    writer = (
        spark.range(1)
        .selectExpr("'ok' AS code")
        .write.option("createTableColumnTypes", "code VARCHAR(2)")
    )
    writer.jdbc(database.url, f"{database.table_prefix}codes")
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.append(spark.range(101).selectExpr("string(id) AS code"), "codes")
    assert database.read("codes").count() == 1


def test_partitioned_jdbc_read_spreads_hot_key_across_connections(spark):
    database = Database.for_trial(spark)
    source_df = spark.range(-500, 500).selectExpr(
        "if(id % 3 = 0, NULL, 7) AS account", "id"
    )
    database.append(source_df, "visits")
    result_df = database.read("visits", split_by=["ACCOUNT", "id"])
    assert_same_rows(result_df.collect(), source_df.collect())
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )


def test_insert_is_atomic_without_staging_table(spark):
    database = Database.for_trial(spark)
    schema = "id bigint, ratio double"
    database._execute(
        "results",
        f"CREATE TABLE {database.table_prefix}results (id BIGINT PRIMARY KEY, ratio DOUBLE)",
    )
    with mock.patch.multiple(Database, _write=None, _execute=None):
        database.insert(
            literal_table(spark, [(1, None), (2**40, 0.25)], schema), "results"
        )
        with pytest.raises(Py4JJavaError, match="duplicate key"):
            database.insert(
                literal_table(spark, [(3, 0.5), (1, 0.5)], schema), "results"
            )
    assert_same_rows(database.read("results").collect(), [(1, None), (2**40, 0.25)])
