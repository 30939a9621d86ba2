"""Check that job results are unchanged when simulated executor loss drops shuffle output and cached data."""

from __future__ import annotations

import pytest

from footfall.catalog import queries
from tests.compare import assert_same_rows
from tests.crashes import simulate_executor_loss


@pytest.mark.parametrize(
    "name",
    [
        "erase_deleted_users",
        "page_flow_conversion",
        "stream_session_rollup",
        "approx_replayed_sessions",
        "product_rank",
    ],
)
def test_recomputation_after_executor_loss_gives_same_result(spark, awkward_dir, name):
    expected = queries()[name](spark, awkward_dir).collect()
    with simulate_executor_loss(spark):
        assert_same_rows(queries()[name](spark, awkward_dir).collect(), expected)
