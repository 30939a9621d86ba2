"""Helpers that preserve a caller's columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
)


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of `docs` in a `row` struct to avoid name collisions, and add `columns` at the top level."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack(packed_df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the columns nested by `pack` and append the given result columns, replacing any with the same name."""
    result_columns = {name: col(name) for name in names} | columns
    original_columns = {
        name.lower() if name.lower() in result_columns else name: col("row")[name]
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            column.alias(name)
            for name, column in (original_columns | result_columns).items()
        )
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as columns. It is evaluated once per row, even with a downstream filter."""
    packed_df = docs.select(struct("*").alias("row"), inline(array(struct_column)))
    return unpack(packed_df, *packed_df.columns[1:])


def apply_preserving_columns(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    reads: Sequence[str],
    updates: Sequence[str] = (),
) -> DataFrame:
    """Apply `operator` to the columns in `reads` and return its rows with exactly the columns of `docs`.

    Only the columns listed in `updates` are overwritten by the operator's output.
    """
    result_df = operator(docs.select(struct("*").alias("row"), *reads))
    return unpack(result_df, *(name for name in updates if name in docs.columns))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash, enough to make collisions negligible at any corpus size."""
    return unhex(substring(sha2(value, 256), 1, 32))


def uniform(hash_column: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return shiftrightunsigned(hash_column, 11) / float(1 << 53)
