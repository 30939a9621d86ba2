"""JDBC access to the database that stores tasks, reports and exports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from footfall.sources.scratch import Scratch
from footfall.spark import SettingError, is_local_mode

SETTING_PREFIX = "spark.footfall.jdbc."
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Client for reading and writing tables over JDBC.

    `options` (user, password, etc.) are passed to Spark's JDBC source. `table_prefix` is prepended to every table
    name. Each read or write opens at most `connections` connections and transfers rows in batches of `batch_size`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_prefix: str = ""
    connections: int = 10
    batch_size: int = 5000

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """The database named by `spark.footfall.jdbc.url`; other `spark.footfall.jdbc.*` settings are its options."""
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            raise SettingError(
                f"set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        return cls(spark, options.pop("url"), options)

    @classmethod
    def for_trial(cls, spark: SparkSession) -> Database:
        """Create a client for a trial run, isolated from existing tables by a unique table prefix.

        Uses the configured database. In local mode with none configured, falls back to the embedded in-memory
        Derby database bundled with Spark, which is not visible to other processes.
        """
        prefix = f"trial_{uuid.uuid4().hex[:8]}_"
        if spark.conf.get(f"{SETTING_PREFIX}url", None) or not is_local_mode(spark):
            return replace(cls.configured(spark), table_prefix=prefix)
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, "jdbc:derby:memory:footfall;create=true", table_prefix=prefix)

    def read(self, table: str, split_by: Sequence[str] = ()) -> DataFrame:
        """Read a table with predicate pushdown and column pruning.

        Tables that grow with the click log need `split_by`: integer columns used to partition the read across all
        connections. Pass multiple columns to avoid skew from a hot key in any one of them.
        """
        options = self._options(table) | {"fetchsize": str(self.batch_size)}
        if not split_by:
            return self.spark.read.format("jdbc").options(**options).load()
        num_buckets = self.connections
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({col}, 0), {num_buckets}))"
            for col in self._quoted(table, split_by)
        )
        predicates = [
            f"MOD({hash_expr}, {num_buckets}) = {bucket}"
            for bucket in range(num_buckets)
        ]
        return self.spark.read.jdbc(
            self.url, options["dbtable"], predicates=predicates, properties=options
        )

    def has_table(self, table: str) -> bool:
        with self._connection(table) as (connection, options):
            return self._jdbc_package().JdbcUtils.tableExists(connection, options)

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert a small DataFrame, such as a report, in a single transaction.

        Rows are collected to the driver and sent over one connection, so use `append` for data that grows with the
        click log. The CREATE privilege is only required if the table does not exist.
        """
        records = df.collect()
        self._create_if_missing(df, table)
        column_list = ", ".join(self._quoted(table, df.columns))
        placeholders = ", ".join("?" * len(df.columns))
        utils = self._jdbc_package().JdbcUtils
        dialect = self._dialect()
        jdbc_types = [
            utils.getJdbcType(col.dataType(), dialect).jdbcNullType()
            for col in df._jdf.schema().fields()
        ]
        with self._connection(table) as (connection, _):
            connection.setAutoCommit(False)
            try:
                sql = f"INSERT INTO {self.table_prefix}{table} ({column_list}) VALUES ({placeholders})"
                statement = connection.prepareStatement(sql)
                for record in records:
                    for index, (value, jdbc_type) in enumerate(
                        zip(record, jdbc_types), start=1
                    ):
                        statement.setObject(index, value, jdbc_type)
                    statement.addBatch()
                statement.executeBatch()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def append(self, df: DataFrame, table: str) -> None:
        """Atomically append `df` to a table, creating the table if it does not exist.

        Spark commits each partition separately, and commits one twice if its executor is lost right after the commit.
        Executors therefore write to a staging table, whose row count is validated before a single INSERT copies it to
        the target. `df` is materialized first so that the connection limit does not throttle the upstream query.
        """
        with Scratch(self.spark, "export") as scratch:
            df, metrics = scratch.keep_measured(df, size=count("*"))
            if not any(
                self._try_append(df, metrics["size"], table)
                for _ in range(_STAGING_ATTEMPTS)
            ):
                raise RuntimeError(
                    f"{_STAGING_ATTEMPTS} attempts to stage each row for {table} exactly once have failed"
                )

    def _try_append(self, df: DataFrame, size: int, table: str) -> bool:
        staging_table = f"staging_{uuid.uuid4().hex[:12]}"
        try:
            self._write(df, staging_table)
            count_matches = self._count(staging_table) == size
            if count_matches:
                self._move(df, staging_table, table)
            return count_matches
        finally:
            if self.has_table(staging_table):
                self._execute(
                    staging_table, f"DROP TABLE {self.table_prefix}{staging_table}"
                )

    def _move(self, df: DataFrame, staging_table: str, table: str) -> None:
        self._create_if_missing(df, table)
        column_list = ", ".join(self._quoted(table, df.columns))
        prefix = self.table_prefix
        self._execute(
            table,
            f"INSERT INTO {prefix}{table} ({column_list}) SELECT * FROM {prefix}{staging_table}",
        )

    def _create_if_missing(self, df: DataFrame, table: str) -> None:
        if not self.has_table(table):
            self._write(df.limit(0), table)

    def _quoted(self, table: str, columns: Sequence[str]) -> list[str]:
        """Return `columns` as quoted SQL identifiers, matching the case used in the table."""
        actual_names = {name.lower(): name for name in self.read(table).columns}
        dialect = self._dialect()
        return [
            dialect.quoteIdentifier(actual_names.get(name.lower(), name))
            for name in columns
        ]

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.format("jdbc").options(**self._options(table))
        writer.options(batchsize=self.batch_size, numPartitions=self.connections).mode(
            "append"
        ).save()

    def _count(self, table: str) -> int:
        with self._connection(table) as (connection, _):
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {self.table_prefix}{table}"
            )
            result.next()
            return result.getLong(1)

    def _execute(self, table: str, statement: str) -> None:
        with self._connection(table) as (connection, _):
            connection.createStatement().executeUpdate(statement)

    def _options(self, table: str) -> dict[str, str]:
        return {
            **self.options,
            "url": self.url,
            "dbtable": f"{self.table_prefix}{table}",
        }

    def _jdbc_package(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @contextmanager
    def _connection(self, table: str) -> Iterator[tuple]:
        """Open a connection through Spark's JDBC connection factory, so the same JARs and credentials apply."""
        jvm = self.spark._jvm
        options = self._jdbc_package().JdbcOptionsInWrite(
            jvm.PythonUtils.toScalaMap(self._options(table))
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            yield connection, options
        finally:
            connection.close()
