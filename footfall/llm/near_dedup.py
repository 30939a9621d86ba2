"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Two texts share an edge if their signatures match in a full band and their exact similarity meets the threshold. A
duplicate class is a connected component of this graph. Every edge is accounted for without materializing all pairs in
a bucket:

1. Identical texts are deduplicated into one node.
2. Each node in a bucket is verified against the bucket's first node. This resolves a group of close duplicates of any
   size in linear time.
3. A bucket whose other nodes still span multiple classes is split into tiles. A task compares the nodes in its tile and
   emits only edges that merge classes. Nodes in the bucket's largest class are not compared with each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm import hashing, workers
from footfall.llm.rows import digest, pack, unpack, sanitize_text
from footfall.llm.segments import to_string_list
from footfall.llm.shingles import Shingles, compute_similarity_bounds
from footfall.llm.storage import SHUFFLE_CLEANUP_CONF
from footfall.operators.components import connected_components
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch, materialize
from footfall.spark import temporary_settings

_ROUNDING_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3


@dataclass(frozen=True)
class NearDuplicates:
    """Marks or drops near-duplicate documents.

    Texts with similarity s share a bucket with probability 1 - (1 - s ** band_rows) ** bands: 99.994% at 0.8 by default.
    Each side of a tile holds about `tile_bytes` of text, with every text counting as at least a thousandth of that.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_bytes: int = 2 << 20

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add `class_id`, `class_size` (in rows) and a `kept` flag that marks the representative of each class.

        The class id is the smallest `doc_id` in the class, or null if all its ids are null. The row with that id is
        kept, with ties broken by the smallest text digest; duplicate rows get the same flag. Null, empty and blank
        texts form one class. Other columns pass through unless they share a name with an output column.
        """
        joined = join_skewed(
            pack(docs, digest=_text_digest()), self._classes(docs), "digest"
        )
        is_representative = col("leads") & col("row.doc_id").eqNullSafe(col("class_id"))
        return unpack(joined, "class_id", "class_size", kept=is_representative)

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unchanged row per class, chosen from those that `mark` flags as `kept`."""
        representatives = self._classes(docs).filter("leads").select("digest")
        first_row = min_by("row", struct(isnull("row.doc_id"), "row.doc_id"))
        deduplicated = (
            pack(docs, digest=_text_digest())
            .groupBy("digest")
            .agg(first_row.alias("row"))
        )
        return unpack(deduplicated.join(representatives, "digest"))

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Map the `digest` of each distinct text to its class. `leads` flags the class representative."""
        spark = docs.sparkSession
        workers.ship_library(spark)
        with Scratch(spark, "near-duplicates") as scratch, temporary_settings(
            spark, SHUFFLE_CLEANUP_CONF
        ):
            nodes = scratch.keep(self._nodes(docs))
            members = scratch.keep(_find_shared_buckets(scratch, nodes))
            candidates = scratch.keep(
                nodes.select("digest", "node").join(members, "node", "left_semi")
            )
            shingles = scratch.keep(self._shingles(docs, candidates))

            initial_components = connected_components(
                self._links_to_firsts(members, shingles)
            )
            tiles = scratch.keep(
                self._tiles(
                    scratch,
                    _with_component(
                        members.filter("node <> first"), initial_components
                    ),
                )
            )
            tile_edges = scratch.keep(self._links_in_tiles(tiles, shingles))
            merged = connected_components(tile_edges).toDF("component", "merged")

            assignments = join_skewed(
                _with_component(nodes.drop("buckets"), initial_components),
                merged,
                "component",
                "left",
            )
            assignments = scratch.keep(
                assignments.withColumn("component", coalesce("merged", "component"))
            )
            representative = F.min(struct(isnull("doc_id"), "doc_id", "digest"))
            classes = assignments.groupBy("component").agg(
                representative.alias("leader"), F.sum("copies").alias("class_size")
            )
            digest_classes = join_skewed(assignments, classes, "component").selectExpr(
                "digest",
                "leader.doc_id AS class_id",
                "class_size",
                "digest = leader.digest AS leads",
            )
            return materialize(digest_classes, "near-duplicates")

    def _nodes(self, docs: DataFrame) -> DataFrame:
        def compute_buckets(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self._buckets(text.as_py()) for text in texts), pa.list_(pa.int64())
            )

        hashed_docs = docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            coalesce(octet_length("text"), lit(0)).alias("bytes"),
            arrow_udf(compute_buckets, "array<long>")(sanitize_text()).alias("buckets"),
        )
        grouped = hashed_docs.groupBy("digest", "bytes", "buckets")
        distinct_texts = grouped.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        return distinct_texts.withColumn("node", monotonically_increasing_id())

    def _buckets(self, text: str) -> np.ndarray:
        signature = Shingles.of(text, self.shingle_words).signature(
            self.bands * self.band_rows
        )
        salted_hashes = hashing.mix(
            signature + np.arange(len(signature), dtype=np.uint64)
        )
        return (
            salted_hashes.reshape(self.bands, self.band_rows).sum(axis=1).view(np.int64)
        )

    def _shingles(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Recompute shingles for candidates only. They are not stored earlier because they are larger than the texts."""

        def serialize_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    Shingles.of(text.as_py(), self.shingle_words).to_bytes()
                    for text in texts
                ),
                pa.binary(),
            )

        texts = docs.groupBy(_text_digest().alias("digest")).agg(
            first("text").alias("text")
        )
        candidate_texts = texts.join(candidates, "digest")
        return candidate_texts.select(
            "node",
            arrow_udf(serialize_shingles, "binary")(sanitize_text()).alias("shingles"),
        )

    def _links_to_firsts(self, members: DataFrame, shingles: DataFrame) -> DataFrame:
        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = (
                    map(Shingles.from_bytes, to_string_list(batch[name]))
                    for name in ("shingles", "other")
                )
                is_match = pa.array(map(self._are_linked, *sides), pa.bool_())
                yield pa.record_batch({"a": batch["node"], "b": batch["first"]}).filter(
                    is_match
                )

        pairs = members.filter("node <> first").select("node", "first").distinct()
        with_shingles = join_skewed(
            join_skewed(pairs, shingles, "node"),
            shingles.toDF("first", "other"),
            "first",
        )
        return with_shingles.mapInArrow(verify_pairs, "a long, b long")

    def _are_linked(self, left: Shingles, right: Shingles) -> bool:
        return left.similarity(right) >= self.threshold - _ROUNDING_TOLERANCE

    def _tiles(self, scratch: Scratch, members: DataFrame) -> DataFrame:
        """Assign the nodes of each bucket that spans multiple components to a grid of tiles.

        A node outside the bucket's largest class is a query (`asks`) in every tile of one row. Every node is a target
        (`answers`) in every tile of one column.
        """
        members = scratch.keep(
            members.withColumn(
                "load", greatest(col("bytes") / self.tile_bytes, lit(1e-3))
            )
        )
        grids = (
            members.groupBy("bucket", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("bucket")
            .agg(
                F.max(struct("load", "component"))["component"].alias("largest"),
                ceil(F.sum("load") - F.max("load")).alias("rows"),
                ceil(F.sum("load")).alias("columns"),
                count("*").alias("components"),
            )
            .filter("components > 1")
        )
        node_hash = xxhash64("node")
        row = pmod(node_hash, "rows")
        column = pmod(node_hash, "columns")
        outside_largest = col("component") != col("largest")
        column_tiles = transform(
            expr("sequence(0, rows - 1)"), lambda i: i * col("columns") + column
        )
        row_tiles = sequence(row * col("columns"), (row + 1) * col("columns") - 1)
        assignments = join_skewed(members, scratch.keep(grids), "bucket").withColumn(
            "tile",
            explode(
                when(outside_largest, array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        is_query = outside_largest & (expr("tile DIV columns") == row)
        is_target = col("tile") % col("columns") == column
        return assignments.select(
            "bucket",
            "tile",
            "node",
            "component",
            is_query.alias("asks"),
            is_target.alias("answers"),
        )

    def _links_in_tiles(self, tiles: DataFrame, shingles: DataFrame) -> DataFrame:
        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, tile in itertools.groupby(
                workers.records(batches, "shingles"), itemgetter("bucket", "tile")
            ):
                if edges := list(self._links_in_tile(list(tile))):
                    yield pa.RecordBatch.from_pylist(edges)

        with_shingles = repartition_for_fanout(
            join_skewed(tiles, shingles, "node"), "bucket", "tile"
        )
        return with_shingles.sortWithinPartitions("bucket", "tile").mapInArrow(
            find_edges, "a long, b long"
        )

    def _links_in_tile(self, nodes: list[dict]) -> Iterator[dict]:
        """Yield the edges of a spanning forest over the components connected by matching texts in this tile."""
        shingles = [Shingles.from_bytes(node["shingles"]) for node in nodes]
        queries, targets = (
            np.flatnonzero([node[role] for node in nodes])
            for role in ("asks", "answers")
        )
        candidate_mask = (
            compute_similarity_bounds(shingles, queries, targets)
            >= self.threshold - _BOUND_TOLERANCE
        )
        components = np.array([node["component"] for node in nodes])
        for query, is_candidate in zip(queries, candidate_mask):
            for target in targets[
                is_candidate & (components[targets] != components[query])
            ]:
                a, b = components[query], components[target]
                if a != b and self._are_linked(shingles[query], shingles[target]):
                    components[components == a] = b
                    yield {"a": a, "b": b}


def _text_digest() -> Column:
    return digest(coalesce("text", lit("")))


def _find_shared_buckets(scratch: Scratch, nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's `first` node."""
    entries = nodes.select("node", "bytes", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("nodes")
    )
    return join_skewed(
        entries, scratch.keep(buckets.filter("nodes > 1").drop("nodes")), "bucket"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return join_skewed(nodes, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
