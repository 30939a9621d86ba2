"""Tests that operators return the same results after shuffle output loss or duplicate task attempts."""

from __future__ import annotations

import pytest

from footfall.llm import queries
from footfall.llm.storage import atomic_write
from tests.compare import assert_same_rows
from tests.crashes import SimulatedCrash, simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.web_archive,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, query):
    expected = query(spark, small_dir).collect()
    with simulate_executor_loss(spark):
        assert_same_rows(query(spark, small_dir).collect(), expected)


def test_failed_and_concurrent_writes_leave_one_complete_file(tmp_path):
    path = tmp_path / "shard"
    with pytest.raises(SimulatedCrash), atomic_write(str(path)) as failed_writer:
        failed_writer.write(b"who")
        raise SimulatedCrash
    assert not path.exists()
    with atomic_write(str(path)) as slow_writer, atomic_write(
        path.as_uri()
    ) as fast_writer:
        slow_writer.write(b"whole")
        fast_writer.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]
