"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., TODS 1979).

Each text is hashed to a key. The leading bits select the partition (the `owner` column), a key range built by a single
task. The next bits select a slot in that partition's directory, which points to a bucket. Each partition is a Parquet
file with one row group per bucket and the directory in its footer, so Spark can scan the index and a task can fetch a
single bucket.

Texts are compared bytewise after collapsing each run of ASCII whitespace to one space. Null is treated as empty.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import workers
from footfall.llm.rows import pack, unpack
from footfall.llm.storage import (
    create_output_folder,
    open_file,
    atomic_write,
    resolve_shared_path,
)
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed

RECORD_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "keep_id": pa.int64(), "group_size": pa.int64()}
)

# Maximum directory depth. Buckets at this depth overflow instead of splitting, which is slower but loses no data.
MAX_DEPTH = 16
_EMPTY = -1
_PROBES_PER_OWNER = 8


@dataclass(frozen=True)
class HashIndex:
    """Index of the distinct texts in a corpus, storing the minimum `doc_id` and the row count for each."""

    folder: str
    key_bits: int
    owner_bits: int
    bucket_bytes: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        key_bits: int = 63,
        bucket_bytes: int = 1 << 20,
    ) -> HashIndex:
        """Index `docs` in a new `folder`. Reducing `key_bits` only lengthens the collision chains.

        Duplicates are pre-aggregated before the shuffle, so even the most frequent text sends only one row per batch.
        """
        spark = docs.sparkSession
        folder = create_output_folder(spark, folder)
        workers.ship_library(spark)
        partition_bits = min(
            key_bits,
            int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1,
        )
        index = cls(folder, key_bits, partition_bits, bucket_bytes)

        texts = docs.select(col("doc_id").cast("long"), _normalize_text().alias("text"))
        merged = texts.mapInArrow(
            _merge_duplicates, "text binary, keep_id long, group_size long"
        )
        partitioned = repartition_for_fanout(
            index._with_keys(merged), "owner"
        ).sortWithinPartitions("key")
        partitioned.mapInArrow(index._build_parts, "owner long").write.parquet(
            f"{folder}/owners"
        )
        with atomic_write(f"{folder}/index.json") as file:
            file.write(json.dumps(asdict(index)).encode())
        return index

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> HashIndex:
        """Open an existing index. Its build must have completed."""
        folder = resolve_shared_path(spark, folder)
        with open_file(f"{folder}/index.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the index records, one row per distinct text."""
        reader = spark.read.schema(from_arrow_schema(RECORD_SCHEMA))
        return reader.parquet(self.folder, pathGlobFilter="keys-*.parquet")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every row of the indexed documents.

        `kept` is true for every row with the minimum `doc_id` in its duplicate group, including ties. A null ID is kept
        only if the group has no non-null ID. Other columns pass through unless their names clash with an output column.
        """
        groups = self.records(docs.sparkSession).select(
            "text_sha256", "keep_id", "group_size"
        )
        marked = join_skewed(
            pack(docs, text_sha256=sha2(_normalize_text(), 256)),
            groups,
            "text_sha256",
            "left",
        )
        marked = marked.withColumn("kept", col("row.doc_id").eqNullSafe(col("keep_id")))
        return unpack(marked, "keep_id", "group_size", "kept", "text_sha256")

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up new `docs`, returning `doc_id`, `keep_id` and `group_size` for each row whose text is in the index.

        Only the buckets for their keys are read, which suits checking a small batch against a large index.
        """
        spark = docs.sparkSession
        workers.ship_library(spark)
        probes = self._with_keys(
            docs.select(col("doc_id").cast("long"), _normalize_text().alias("text"))
        )
        probes = join_skewed(
            probes, spark.read.parquet(f"{self.folder}/owners"), "owner", "left_semi"
        )
        salted = probes.withColumn(
            "salt", pmod(xxhash64("doc_id"), lit(_PROBES_PER_OWNER))
        )
        partitioned = repartition_for_fanout(
            salted, "owner", "salt"
        ).sortWithinPartitions("key")
        return partitioned.mapInArrow(
            self._probe_parts, from_arrow_schema(_MATCH_SCHEMA)
        )

    def _with_keys(self, texts: DataFrame) -> DataFrame:
        keyed = texts.withColumn(
            "key", shiftrightunsigned(xxhash64("text"), 64 - self.key_bits)
        )
        return keyed.withColumn(
            "owner", shiftright("key", self.key_bits - self.owner_bits)
        )

    def _path(self, partition: int) -> str:
        return f"{self.folder}/keys-{partition:08d}.parquet"

    def _build_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        options = {
            "compression": "zstd",
            "use_dictionary": False,
            "write_statistics": ["key"],
        }
        for partition, entries in itertools.groupby(
            workers.records(batches, "text"), itemgetter("owner")
        ):
            with atomic_write(self._path(partition)) as file, pq.ParquetWriter(
                file, RECORD_SCHEMA, **options
            ) as writer:
                builder = _PartitionBuilder(
                    writer, self.key_bits - self.owner_bits, self.bucket_bytes
                )
                for entry in entries:
                    builder.insert(entry)
                builder.finish()
            yield pa.record_batch({"owner": [partition]})

    def _probe_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for partition, rows in itertools.groupby(
            workers.records(batches, "text"), itemgetter("owner")
        ):
            for matches in workers.chunk_by_size(
                self._probe(partition, rows), lambda _: 1, 10_000
            ):
                yield pa.RecordBatch.from_pylist(list(matches), _MATCH_SCHEMA)

    def _probe(self, partition: int, rows: Iterator[dict]) -> Iterator[dict]:
        with open_file(self._path(partition)) as file:
            reader = pq.ParquetFile(file)
            directory = json.loads(reader.metadata.metadata[b"directory"])

            @functools.lru_cache(maxsize=1)
            def load_bucket(row_group: int) -> dict[bytes, dict]:
                records = (
                    []
                    if row_group == _EMPTY
                    else reader.read_row_group(row_group, use_threads=False).to_pylist()
                )
                return {record["text"]: record for record in records}

            for row in rows:
                slot = _slot_index(
                    row["key"], self.key_bits - self.owner_bits, len(directory)
                )
                if record := load_bucket(directory[slot]).get(row["text"]):
                    yield record | {"doc_id": row["doc_id"]}


def _normalize_text() -> Column:
    """Collapse ASCII whitespace. The pattern skips single spaces to avoid a replacement after almost every word."""
    pattern = r" [ \x09-\x0D]+|[\x09-\x0D][ \x09-\x0D]*"
    return regexp_replace(coalesce("text", lit("")), pattern, " ").cast("binary")


def _merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["text"].dictionary_encode()
        rows = pa.table({"text": encoded.indices, "doc_id": batch["doc_id"]})
        groups = rows.group_by("text", use_threads=False).aggregate(
            [("doc_id", "min"), ([], "count_all")]
        )
        groups = groups.sort_by("text")
        merged = {
            "text": encoded.dictionary,
            "keep_id": groups["doc_id_min"],
            "group_size": groups["count_all"],
        }
        yield from pa.table(merged).to_batches(max_chunksize=1024)


def _slot_index(key: int, bits: int, num_slots: int) -> int:
    """Map the lowest `bits` bits of `key` to one of `num_slots` equal ranges."""
    return (key % (1 << bits)) * num_slots >> bits


@dataclass
class _Bucket:
    """Hash bucket of records whose keys share a `depth`-bit `prefix`, with one collision chain per key."""

    prefix: int = 0
    depth: int = 0
    size: int = 0
    chains: dict[int, list[dict]] = field(default_factory=dict)

    def add(self, record: dict) -> None:
        self.chains.setdefault(record["key"], []).append(record)
        self.size += len(record["text"]) + len(record["text_sha256"])

    def records(self) -> list[dict]:
        return [
            record
            for chain in self.chains.values()
            for record in sorted(chain, key=itemgetter("text"))
        ]


class _PartitionBuilder:
    """Builds one partition's hash table. Keys arrive in ascending order, so only the current bucket is in memory."""

    def __init__(self, writer: pq.ParquetWriter, bits: int, bucket_bytes: int):
        self._writer = writer
        self._bits = bits
        self._bucket_bytes = bucket_bytes
        self._row_groups = np.array([_EMPTY])
        self._depths = np.array([0])
        self._written = 0
        self._bucket = _Bucket()

    def insert(self, entry: dict) -> None:
        key = entry["key"]
        self._move_to(key)
        for record in self._bucket.chains.get(key, ()):
            if record["text"] == entry["text"]:
                record["group_size"] += entry["group_size"]
                record["keep_id"] = min(
                    {record["keep_id"], entry["keep_id"]} - {None}, default=None
                )
                return
        self._bucket.add(
            entry | {"text_sha256": hashlib.sha256(entry["text"]).hexdigest()}
        )
        while self._should_split(self._bucket):
            self._split()

    def finish(self) -> None:
        self._flush()
        self._writer.add_key_value_metadata(
            {"directory": json.dumps(self._row_groups.tolist())}
        )

    def _should_split(self, bucket: _Bucket) -> bool:
        can_split = len(bucket.chains) > 1 and bucket.depth < min(self._bits, MAX_DEPTH)
        return can_split and bucket.size > self._bucket_bytes

    def _split(self) -> None:
        """Split the current bucket on the next key bit, doubling the directory if the bucket has only one slot."""
        old_bucket = self._bucket
        if 1 << old_bucket.depth == len(self._depths):
            self._row_groups, self._depths = self._row_groups.repeat(
                2
            ), self._depths.repeat(2)
        self._depths[self._slots(old_bucket)] += 1
        self._bucket = _Bucket(old_bucket.prefix * 2, old_bucket.depth + 1)
        for record in old_bucket.records():
            self._move_to(record["key"])
            self._bucket.add(record)

    def _move_to(self, key: int) -> None:
        """Switch to the bucket for `key`, flushing the current bucket if it is a different one."""
        depth = int(self._depths[_slot_index(key, self._bits, len(self._depths))])
        prefix = _slot_index(key, self._bits, 1 << depth)
        if (prefix, depth) != (self._bucket.prefix, self._bucket.depth):
            self._flush()
            self._bucket = _Bucket(prefix, depth)

    def _flush(self) -> None:
        if records := self._bucket.records():
            self._writer.write_table(
                pa.Table.from_pylist(records, RECORD_SCHEMA),
                row_group_size=len(records),
            )
            self._row_groups[self._slots(self._bucket)] = self._written
            self._written += 1

    def _slots(self, bucket: _Bucket) -> slice:
        num_slots = len(self._depths) >> bucket.depth
        return slice(bucket.prefix * num_slots, (bucket.prefix + 1) * num_slots)
