"""Approximate nearest neighbour (ANN) search by inner product, using random projection forests.

Vectors are hash-partitioned into shards of bounded size, each with a forest file on shared storage. Every query block
is searched against every shard. A query traverses all trees in a forest with a single priority queue, and candidates
from the visited leaves are ranked by exact inner product. Each task searches one block against a group of shards (the
`tour` column) and keeps a running top-k, so queries and results are shuffled once per group rather than once per shard.
"""

from __future__ import annotations

import dataclasses
import functools
import heapq
import io
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from footfall.llm import workers
from footfall.llm.storage import (
    create_output_folder,
    open_file,
    atomic_write,
    resolve_shared_path,
)
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch, materialize

QUERIES_PER_BLOCK = 512
# Caps task duration, which limits the work lost when an executor fails.
SHARDS_PER_TOUR = 128
# Number of vectors sampled from each shard as queries to measure its recall.
CALIBRATION_QUERIES = 64


def build_index(
    vectors: DataFrame,
    folder: str,
    *,
    trees: int = 32,
    leaf_size: int = 64,
    neighbours: int = 20,
    recall: float = 0.96,
    shard_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Index every `vec_id` and `embedding` in a new `folder`, in shards of about `shard_values` vector components.

    Each shard is calibrated against brute-force search to find how many `leaves` a query must visit to reach the target
    `recall` for its top `neighbours`. Returns these statistics along with each shard's number of `vectors`.

    Rows are dropped if the ID is null, or the vector is null, empty, zero or has a null or non-finite component. Rows
    are deduplicated, and vectors of different lengths are indexed separately. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = create_output_folder(spark, folder)
    workers.ship_library(spark)

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        length, shard = (scalar.as_py() for scalar in key)
        rng = np.random.default_rng([seed, shard])
        forest = Forest.grow(*_to_numpy_arrays(rows), trees, leaf_size, rng).calibrated(
            neighbours, recall, rng
        )
        forest.save(_path(folder, length, shard))
        stats = {
            "length": length,
            "shard": shard,
            "vectors": len(rows),
            "leaves": forest.leaves_per_query,
        }
        return pa.Table.from_pylist([stats])

    with Scratch(spark, "forest") as scratch:
        rows = scratch.keep(_filter_valid_vectors(vectors))
        shard_counts = rows.groupBy("length").agg(
            ceil(F.sum("length") / shard_values).alias("parts")
        )
        sharded = repartition_for_fanout(
            _assign_hash_partitions(rows, scratch.keep(shard_counts), "shard"),
            "length",
            "shard",
        )
        stats_schema = "length long, shard long, vectors long, leaves long"
        sharded.groupBy("length", "shard").applyInArrow(
            build_shard, stats_schema
        ).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def search(queries: DataFrame, folder: str, neighbours: int = 20) -> DataFrame:
    """Find each query's approximate top `neighbours` indexed vectors by inner product, or all if there are fewer.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`, with ties broken by smaller ID. Queries use
    the same schema and validation rules as indexed rows. A query only matches vectors of the same length, excluding
    any with its own ID. Distinct query vectors with the same ID share one ranking.
    """
    spark = queries.sparkSession
    folder = resolve_shared_path(spark, folder)
    workers.ship_library(spark)

    def search_block(key: tuple, rows: pa.Table) -> pa.Table:
        forests = (
            Forest.load(_path(folder, key[0].as_py(), shard))
            for shard in rows["shards"][0].as_py()
        )
        return _search_shard_group(forests, *_to_numpy_arrays(rows), neighbours)

    rows = materialize(_filter_valid_vectors(queries), "forest")
    block_counts = rows.groupBy("length").agg(
        ceil(F.count("*") / QUERIES_PER_BLOCK).alias("parts")
    )
    block_counts = materialize(block_counts, "forest")
    shard_groups = materialize(
        _group_shards(spark.read.parquet(f"{folder}/shards"), block_counts), "forest"
    )
    candidates = (
        repartition_for_fanout(
            join_skewed(
                _assign_hash_partitions(rows, block_counts, "block"),
                shard_groups,
                "length",
            ),
            "length",
            "tour",
            "block",
        )
        .groupBy("length", "tour", "block")
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= neighbours
    )


def _group_shards(shards: DataFrame, block_counts: DataFrame) -> DataFrame:
    """List the `shards` in each group (`tour`). Groups shrink to maintain parallelism when query blocks are few."""
    num_tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_groups = shards.groupBy("length").agg(
        ceil((F.max("shard") + 1) / SHARDS_PER_TOUR).alias("fewest")
    )
    num_groups = greatest("fewest", ceil(num_tasks / col("parts"))).alias("tours")
    joined = join_skewed(
        shards,
        min_groups.join(block_counts, "length").select("length", num_groups),
        "length",
    )
    return joined.groupBy("length", expr("shard % tours AS tour")).agg(
        collect_list("shard").alias("shards")
    )


def _search_shard_group(
    forests: Iterator[Forest], query_ids: np.ndarray, queries: np.ndarray, count: int
) -> pa.Table:
    """Return the top `count` matches for each query across all `forests`, which are loaded one at a time."""
    top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
    for forest in forests:
        for query_idx, matches in enumerate(
            map(functools.partial(forest.nearest, count), query_ids, queries)
        ):
            ids, scores = map(np.concatenate, zip(top_k[query_idx], matches))
            order = np.lexsort((ids, -scores))[:count]
            top_k[query_idx] = ids[order], scores[order]
    ids, scores = zip(*top_k)
    repeated_query_ids = np.repeat(query_ids, [len(matches) for matches in ids])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_rows = rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_rows.distinct().withColumn("length", size("embedding").cast("long"))


def _assign_hash_partitions(
    rows: DataFrame, partition_counts: DataFrame, name: str
) -> DataFrame:
    """Assign each row a hash partition within its vector length. Hashing the ID too spreads out duplicate vectors."""
    partition_id = pmod(xxhash64("vec_id", "embedding"), "parts")
    return (
        join_skewed(rows, partition_counts, "length")
        .withColumn(name, partition_id)
        .drop("parts")
    )


def _path(folder: str, length: int, shard: int) -> str:
    return f"{folder}/forest-{length}-{shard:08d}.npz"


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1)


@dataclass(frozen=True)
class Forest:
    """Random projection trees over a shard's distinct `vectors`. Vector i has IDs `ids[id_starts[i]:id_starts[i + 1]]`.

    Each is a complete binary tree in heap layout: node n has children 2n and 2n + 1, and routes a vector to the right
    if its dot product with `normals[tree, n]` exceeds `offsets[tree, n]`. `leaves[tree, leaf]` holds vector indices.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_starts: np.ndarray
    normals: np.ndarray
    offsets: np.ndarray
    leaves: np.ndarray
    leaves_per_query: int

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ):
        """Build a forest. Each node projects its vectors onto the line through a random pair and splits at the median.

        Vectors are first augmented with an extra dimension that equalises their norms, which reduces maximum inner
        product search to angular nearest neighbour search (Bachrach et al., RecSys 2014).
        """
        vectors, inverse, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled * scaled).sum(axis=1)
        points = (
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
            / np.sqrt(sq_norms.max())
        ).astype("f4")

        num_leaves = 1 << max(0, math.ceil(math.log2(len(points) / leaf_size)))
        normals = np.zeros((trees, num_leaves, points.shape[1]), "f4")
        offsets = np.zeros((trees, num_leaves), "f4")
        leaves = []
        for tree in range(trees):
            # Pad with repeated vectors so that all nodes in a level have equal size and the split can be vectorised.
            nodes = np.resize(
                rng.permutation(len(points)),
                (1, len(points) + -len(points) % num_leaves),
            )
            while (count := len(nodes)) < num_leaves:
                pivots = nodes[:, rng.choice(nodes.shape[1], 2, replace=False)]
                directions = points[pivots[:, 0]] - points[pivots[:, 1]]
                directions /= np.maximum(
                    np.linalg.norm(directions, axis=1, keepdims=True),
                    np.finfo("f4").tiny,
                )
                projections = (points[nodes] @ directions[:, :, None])[:, :, 0]
                mid = nodes.shape[1] // 2
                order = np.argpartition(projections, [mid - 1, mid], axis=1)
                normals[tree, count : 2 * count] = directions
                offsets[tree, count : 2 * count] = np.take_along_axis(
                    projections, order[:, mid - 1 : mid + 1], 1
                ).mean(1)
                nodes = np.take_along_axis(nodes, order, axis=1).reshape(2 * count, mid)
            leaves.append(nodes.astype(np.int32))
        sorted_ids = ids[np.lexsort((ids, inverse))]
        id_starts = np.append(0, np.cumsum(counts))
        return cls(
            vectors,
            sorted_ids,
            id_starts,
            normals[:, :, :-1].copy(),
            offsets,
            np.stack(leaves),
            trees * num_leaves,
        )

    def calibrated(
        self, neighbours: int, recall: float, rng: np.random.Generator
    ) -> Forest:
        """Return a copy with the smallest `leaves_per_query` that achieves `recall` on a sample of its own vectors."""
        leaves_needed = [1]
        for query_idx in rng.permutation(len(self.vectors))[:CALIBRATION_QUERIES]:
            query = self.vectors[query_idx]
            k = min(neighbours + 1, len(self.vectors))
            missing = np.zeros(len(self.vectors), bool)
            missing[np.argpartition(self.vectors @ query, -k)[-k:]] = True
            missing[query_idx] = False
            target_count = len(leaves_needed) + missing.sum()
            for num_visited, leaf in enumerate(self._leaves_by_priority(query), 1):
                leaves_needed += [num_visited] * np.count_nonzero(missing[leaf])
                missing[leaf] = False
                if len(leaves_needed) >= target_count:
                    break
        return dataclasses.replace(
            self,
            leaves_per_query=max(
                len(self.leaves), math.ceil(np.quantile(leaves_needed, recall))
            ),
        )

    def nearest(
        self, neighbours: int, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top matches, searching past `leaves_per_query` if more are needed."""
        leaves = self._leaves_by_priority(query)
        visited = np.zeros(len(self.vectors), bool)
        min_candidates = min(
            neighbours + np.count_nonzero(self.ids == query_id), len(self.vectors)
        )
        while np.count_nonzero(visited) < min_candidates:
            visited[
                np.concatenate(list(itertools.islice(leaves, self.leaves_per_query)))
            ] = True
        candidates = np.flatnonzero(visited)
        chunks = np.array_split(
            candidates, 1 + len(candidates) * len(query) // (1 << 16)
        )
        scores = np.concatenate(
            [
                np.einsum("ij,j->i", self.vectors.take(chunk, axis=0), query)
                for chunk in chunks
            ]
        )

        in_top_k = scores >= np.partition(scores, -min_candidates)[-min_candidates]
        id_groups = [
            self.ids[self.id_starts[idx] : self.id_starts[idx + 1]]
            for idx in candidates[in_top_k]
        ]
        id_groups = [ids[: neighbours + 1] for ids in id_groups]
        ids, scores = np.concatenate(id_groups), np.repeat(
            scores[in_top_k], [len(ids) for ids in id_groups]
        )
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != query_id][:neighbours]
        return ids[order], scores[order]

    def _leaves_by_priority(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every leaf best-first, by the summed squared margins of the planes separating it from the query."""
        query = query / np.abs(query).max()
        project = (query / np.linalg.norm(query)).astype("f4").dot
        num_leaves = self.leaves.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(self.leaves))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            normals, offsets = self._planes[tree]
            while node < num_leaves:
                margin = float(project(normals[node])) - offsets[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield self.leaves[tree, node - num_leaves]

    @functools.cached_property
    def _planes(self) -> list[tuple[list[np.ndarray], list[float]]]:
        return [
            (list(normals), offsets.tolist())
            for normals, offsets in zip(self.normals, self.offsets)
        ]

    def save(self, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **{
                field.name: getattr(self, field.name)
                for field in dataclasses.fields(self)
            },
        )
        with atomic_write(path) as file:
            file.write(buffer.getbuffer())

    @classmethod
    def load(cls, path: str) -> Forest:
        with open_file(path) as file, np.load(file) as arrays:
            return cls(
                **dict(arrays) | {"leaves_per_query": int(arrays["leaves_per_query"])}
            )
