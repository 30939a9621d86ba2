"""Strict parsing of JSON objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    xxhash64,
)


def parse_json_object(
    json_col: str, fields_ddl: str, single_quotes: bool = False
) -> Column:
    """Parse `json_col` into a struct of `is_object`, `is_typed` and `value`, whose schema is `fields_ddl`.

    `is_object` is true if the input is exactly one JSON object. `is_typed` also requires every field to be missing,
    null or of its declared type. `from_json` ignores anything after the first value, so the input is wrapped as the
    first entry of a map to detect trailing content: the next key must be a sentinel derived from the input's hash.
    """
    sentinel = xxhash64(json_col).cast("string")
    wrapped = concat(
        lit('{"entries":{"value":'), col(json_col), lit(',"'), sentinel, lit('":null}}')
    )
    options = {
        "columnNameOfCorruptRecord": "_corrupt",
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
    }
    parsed = from_json(
        wrapped, f"entries map<string, struct<{fields_ddl}>>, _corrupt string", options
    )

    def validate_document(document: Column) -> Column:
        value = get(map_values(document["entries"]), 0)
        is_object = value.isNotNull() & get(
            map_keys(document["entries"]), 1
        ).eqNullSafe(sentinel)
        return struct(
            is_object.alias("is_object"),
            (is_object & document["_corrupt"].isNull()).alias("is_typed"),
            value.alias("value"),
        )

    return transform(array(parsed), validate_document)[0]
