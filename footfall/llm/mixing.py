"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from footfall.functions.once import once
from footfall.llm.rows import pack, uniform, unpack
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed
from footfall.sources.literals import literal_table
from footfall.sources.scratch import Scratch, materialize, measure

COPIES_PER_CHUNK = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share of the text, then shuffle the documents.

    The shares are `weights`, normalized to sum to one over the sources present; unlisted sources are excluded. Without
    `weights`, a source's share is proportional to its size to the power 1 / `temperature`. The expected output size is
    `epochs` times the input size. A document's size is its byte length plus one, so null and empty texts count too.

    Each document's copy count is Poisson distributed with mean `rate`, its source's target size divided by its current
    size. The count is drawn by inverse transform sampling from a hash of `seed`, `doc_id` and `text`, so it does not
    depend on partitioning or retries, and duplicate rows get the same count. The output is sorted by `shuffle_key`, and
    `copy_no` numbers a document's copies from 1. Null is treated as a regular source. Other columns pass through unless
    they are named `rate`, `shuffle_key` or `copy_no`.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        rates = _compute_sampling_rates(scratch, docs, weights, temperature, epochs)
        distributions = materialize(_build_poisson_tables(rates), "mixing")

    packed = pack(
        docs, source=_source_key(), draw=xxhash64(lit(seed), "doc_id", "text")
    )
    n_copies = col("fewest") + size(
        F.filter("cumulative", lambda prob: prob <= uniform(col("draw")))
    )
    with_counts = join_skewed(packed, distributions, "source").select(
        "row", "draw", "rate", once(n_copies).alias("copies")
    )
    max_copies = (
        measure(distributions, most=F.max(col("fewest") + size("cumulative")))["most"]
        or 0
    )
    replicated = _replicate(with_counts, max_copies).withColumn(
        "shuffle_key", xxhash64("draw", "copy_no")
    )
    return unpack(replicated, "rate", "copy_no", "shuffle_key").orderBy("shuffle_key")


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("name"))


def _compute_sampling_rates(
    scratch: Scratch,
    docs: DataFrame,
    weights: Mapping | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return the expected copies per document for each source, omitting sources without a positive rate."""
    doc_size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    source_sizes = docs.groupBy(_source_key().alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_table = literal_table(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = source_sizes.join(
            weight_table.select(_source_key().alias("source"), "weight"),
            "source",
            "left",
        )
    weighted, totals = scratch.keep_measured(
        weighted, size=F.sum("size"), weight=F.sum("weight")
    )
    size_per_weight = (
        epochs * totals["size"] / totals["weight"] if totals["weight"] else 0.0
    )
    rate = col("weight") * size_per_weight / col("size")
    return weighted.select("source", rate.alias("rate")).filter("rate > 0")


def _build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF: the `cumulative` probabilities of `fewest`, `fewest` + 1, ... copies.

    The table covers ten standard deviations on either side of the mean; the remaining tail mass is below double
    precision. Terms are accumulated in log space because exp(-rate) underflows at the rates a tiny source can get.
    """
    half_width = 10 * sqrt("rate") + 20
    min_copies = greatest(floor(col("rate") - half_width), lit(0))
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    log_pmf_ratio = when(col("count") > 0, log(col("rate") / col("count"))).otherwise(
        0.0
    )
    return (
        rates.withColumn(
            "count", explode(sequence(min_copies, ceil(col("rate") + half_width)))
        )
        .withColumn("mass", exp(F.sum(log_pmf_ratio).over(cumulative_window)))
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min("rate").alias("rate"),
            F.min("count").alias("fewest"),
            sort_array(collect_list("cumulative")).alias("cumulative"),
        )
    )


def _replicate(df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each row into `copies` rows. `max_copies` is an upper bound on that column.

    The first chunk of copies is generated in the row's current partition. The remaining chunks are repartitioned first
    to avoid skew, so the few tasks that hold a tiny source do not have to write all of its output.
    """
    chunks = df.filter("copies > 0").withColumn("first", lit(1).cast("long"))
    if max_copies > COPIES_PER_CHUNK:
        chunk_starts = sequence(
            lit(COPIES_PER_CHUNK + 1).cast("long"), "copies", lit(COPIES_PER_CHUNK)
        )
        extra_chunks = df.filter(col("copies") > COPIES_PER_CHUNK).withColumn(
            "first", explode(chunk_starts)
        )
        chunks = chunks.unionByName(
            repartition_for_fanout(extra_chunks, "draw", "first")
        )
    chunk_end = least(col("first") + (COPIES_PER_CHUNK - 1), "copies")
    return chunks.withColumn("copy_no", explode(sequence("first", chunk_end)))
