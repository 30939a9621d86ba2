"""An optimizer barrier for evaluating an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expression: Column) -> Column:
    """Wrap an expression in a generator so that it is not inlined into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a timestamp or JSON string
    would be parsed again for every predicate on it. Filters on a generator's output are not pushed down, while
    filters on other columns still reach the scan.
    """
    return explode(array(expression))
