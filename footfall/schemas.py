"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACTIONS = _build_schema(
    date=StringType(),
    user_id=LongType(),
    session_id=StringType(),
    page_id=LongType(),
    action_time=StringType(),
    search_keyword=StringType(),
    click_category_id=LongType(),
    click_product_id=LongType(),
    order_category_ids=StringType(),
    order_product_ids=StringType(),
    pay_category_ids=StringType(),
    pay_product_ids=StringType(),
)

_PROFILE_TYPES = {
    "username": StringType(),
    "name": StringType(),
    "age": IntegerType(),
    "professional": StringType(),
    "city": StringType(),
    "sex": StringType(),
}
PROFILE_COLUMNS = tuple(_PROFILE_TYPES)

USERS = _build_schema(user_id=LongType(), **_PROFILE_TYPES)

USER_UPDATES = _build_schema(
    update_id=LongType(),
    user_id=LongType(),
    changed_at=TimestampNTZType(),
    change_type=StringType(),
    **_PROFILE_TYPES,
)

TASKS = _build_schema(
    task_id=LongType(),
    task_name=StringType(),
    create_time=StringType(),
    start_time=StringType(),
    finish_time=StringType(),
    task_type=StringType(),
    task_status=StringType(),
    task_param=StringType(),
)

FEED = _build_schema(
    message_id=LongType(), received_at=TimestampNTZType(), payload=StringType()
)

# Maps (column, source type) pairs accepted in place of the declared type to the type they are cast to.
_COMPATIBLE_TYPES = {
    ("date", DateType()): StringType(),
    ("action_time", TimestampNTZType()): TimestampNTZType(),
    ("received_at", TimestampType()): TimestampNTZType(),
    ("changed_at", TimestampType()): TimestampNTZType(),
    ("task_id", IntegerType()): LongType(),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def conform(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns by name, raising `SchemaError` if any is missing or has an incompatible type."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    select_exprs, errors = [], []
    for field in schema:
        actual = actual_types.get(field.name)
        target_type = (
            actual
            if actual == field.dataType
            else _COMPATIBLE_TYPES.get((field.name, actual))
        )
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif target_type is None:
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
            )
        else:
            select_exprs.append(
                f"CAST(`{field.name}` AS {target_type.simpleString()}) AS `{field.name}`"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)
