"""Live actions: feed messages within the clock skew tolerance, watermarked so that none is dropped as late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

from footfall import schemas
from footfall.functions import clock
from footfall.sources import feed
from footfall.sources.files import HadoopFileSystem
from footfall.sources.scratch import scratch_path
from footfall.streaming.job import StreamJob, batch_bytes

CLOCK_SKEW_TOLERANCE = 10 * clock.MINUTE


def live_actions(messages: DataFrame) -> DataFrame:
    """Return deduplicated, accepted messages whose event time is within `CLOCK_SKEW_TOLERANCE` of their receipt time.

    The feed is ordered by receipt time. One action may be ahead by the tolerance and the next behind by as much, so the
    watermark delay on `event_time` is just over twice the tolerance, and older state can be evicted without data loss.
    """
    return (
        feed.decode(messages)
        .filter(
            feed.is_accepted() & (F.abs(feed.arrival_delay()) <= CLOCK_SKEW_TOLERANCE)
        )
        .withColumn("event_time", timestamp_seconds("at"))
        .drop("payload", "status", "date", "action_time")
        .withWatermark("event_time", f"{2 * CLOCK_SKEW_TOLERANCE + 1} seconds")
        .dropDuplicates(["message_id", "event_time"])
    )


def replay(
    job: StreamJob, messages: DataFrame, delivery_bytes: int | None = None
) -> DataFrame:
    """Replay an unordered stored feed through a new job and return the job's result.

    The feed is range-partitioned by receipt time, and its files are moved to the stream's input directory in order, in
    size-limited batches.
    """
    spark = job.spark
    replay_dir = scratch_path(spark, "replay")
    delivery_bytes = delivery_bytes or batch_bytes(spark)
    fs = HadoopFileSystem(spark, replay_dir)
    messages.repartitionByRange("received_at").write.parquet(f"{replay_dir}/sorted")
    fs.make_folder(f"{replay_dir}/inbox")
    stream = spark.readStream.schema(schemas.FEED).parquet(f"{replay_dir}/inbox")

    part_sizes = {
        name: size
        for name, size in fs.sizes(f"{replay_dir}/sorted").items()
        if name.startswith("part-")
    }
    pending_bytes = 0
    for name in sorted(part_sizes, key=lambda name: int(name.split("-")[1])):
        if pending_bytes and pending_bytes + part_sizes[name] > delivery_bytes:
            job.catch_up(stream)
            pending_bytes = 0
        fs.move(f"{replay_dir}/sorted/{name}", f"{replay_dir}/inbox/{name}")
        pending_bytes += part_sizes[name]
    return job.catch_up(stream)
