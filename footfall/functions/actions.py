"""Column expressions for actions. The log has no type column, so action types are inferred from populated columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    count_if,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

KIND_COUNTS = ("searches", "clicks", "orders", "payments")

# Matches one comma-separated token of at most 18 digits, optionally padded with spaces.
_ID_TOKEN = r"(?<![^,]) *([0-9]{1,18}) *(?![^,])"
_WHITE_SPACE = "[ \t\r\n　]+"


def _any_non_empty(*names: str) -> Column:
    return expr(" OR ".join(f"({name} IS NOT NULL AND {name} <> '')" for name in names))


def is_search() -> Column:
    return _any_non_empty("search_keyword")


def is_click() -> Column:
    return expr("click_category_id IS NOT NULL OR click_product_id IS NOT NULL")


def is_order() -> Column:
    return _any_non_empty("order_category_ids", "order_product_ids")


def is_payment() -> Column:
    return _any_non_empty("pay_category_ids", "pay_product_ids")


def kind_counts() -> list[Column]:
    """Return a count aggregate per action type, named as in `KIND_COUNTS`. A row counts toward each type it matches."""
    conditions = (is_search(), is_click(), is_order(), is_payment())
    return [
        count_if(condition).alias(name)
        for name, condition in zip(KIND_COUNTS, conditions)
    ]


def parse_id_list(text: Column | str) -> Column:
    """Parse a comma-separated list into an `array<bigint>` of distinct ids, ignoring invalid tokens."""
    return array_distinct(
        regexp_extract_all(text, lit(_ID_TOKEN), 1).cast("array<bigint>")
    )


def keyword() -> Column:
    """Return the raw search keyword, or null if the action is not a search."""
    return expr("nullif(search_keyword, '')")


def normalize_keyword() -> Column:
    """Lowercase the search keyword, then collapse and trim whitespace. Blank keywords become empty strings."""
    return trim(regexp_replace(lower("search_keyword"), _WHITE_SPACE, " "))
