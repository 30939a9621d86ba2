"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.sources.literals import literal_table
from tests.compare import assert_same_rows

SYLLABLES = {
    "north": ["ka", "rit", "sko", "ung", "vär"],
    "south": ["la", "mio", "ne", "qué", "do"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Padded\t TEXT \r\n\x0b\x0cnext line. ",
    "Ünïcode İ ß ΟΔΟΣ 你好，世界 😀 é  　 x  y\x1c\x85 z\x00",
    "12 345, 6.7 ?!",
    "x" * 5000,
    " ".join(f"long{i % 977}" for i in range(60_000)),
]

# Column names that operators use internally, plus some that need quoting in SQL.
CLASHING_COLUMNS = [
    "row",
    "key",
    "digest",
    "node",
    "count",
    "document",
    "lines",
    "bytes",
    "first",
    "a.b",
    "c`d",
]


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return literal_table(spark, rows, schema).coalesce(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_survive(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
