"""Reference SQL defining the expected results of the exact queries.

Each package's `sql` directory has one file per query, named after it. The statements target DuckDB and favour
simplicity over scalability. They serve as documentation and as an independent check of the Spark plans.
For approximate queries and models, they provide the ground truth values and evaluation cases.
"""

from __future__ import annotations

import functools
from importlib import resources


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query`, producing a self-contained statement over the input tables."""
    shared_ctes = (resources.files("footfall") / "terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def get_statement(name: str) -> str:
    return load_statements()[name]


@functools.cache
def load_statements() -> dict[str, str]:
    """Load all reference SQL statements, keyed by name."""
    sql_dirs = (
        sql_dir
        for child in resources.files("footfall").iterdir()
        if (sql_dir := child / "sql").is_dir()
    )
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }
