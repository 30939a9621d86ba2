"""Fault injection helpers that simulate cluster failures in the middle of a job."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from footfall.sources.files import HadoopFileSystem

CRASH_MESSAGE = "made-up crash"


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_after_commits(count: int) -> Iterator[None]:
    """Crash the job right after `count` commits to stored tables, or before the first commit if `count` is 0."""
    commit_counter = itertools.count(1)
    original_touch = HadoopFileSystem.touch

    def touch_and_crash(fs: HadoopFileSystem, path: str) -> None:
        if count:
            original_touch(fs, path)
        if next(commit_counter) >= count:
            raise SimulatedCrash(CRASH_MESSAGE)

    with mock.patch.object(HadoopFileSystem, "touch", touch_and_crash):
        yield


def run_until_crash(job: Callable[[], object], commits: int) -> bool:
    """Run `job` under `crash_after_commits` and return whether the simulated crash was triggered."""
    with crash_after_commits(commits):
        try:
            job()
        except Exception as error:
            if CRASH_MESSAGE not in str(error):
                raise
            return True
    return False


@contextmanager
def simulate_executor_loss(
    spark, seconds_between: float = 0.7, losses: int = 3
) -> Iterator[None]:
    """Simulate executor loss by periodically dropping all shuffle output and cached data."""
    stop_event = threading.Event()
    jvm_context = spark.sparkContext._jsc.sc()

    def drop_executor_data() -> None:
        for _ in range(losses):
            if stop_event.wait(seconds_between):
                return
            spark_env = jvm_context.env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
