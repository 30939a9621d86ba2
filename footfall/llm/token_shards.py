"""Read and write tokenized training data as Arrow stream files of fixed-length sequences.

Each row of a shard is one sequence: `input_ids` and `attention_mask` are fixed-size lists, and `documents` holds the
id, shard position and length of each document that starts in the sequence. Documents are packed contiguously and may
span sequences. Only a shard's last sequence is padded. The `manifest` table lists the shards in order.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from footfall.llm import workers
from footfall.llm.rows import sanitize_text
from footfall.llm.segments import SegmentCache, to_string_list
from footfall.llm.storage import (
    create_output_folder,
    open_file,
    atomic_write,
    resolve_shared_path,
)
from footfall.operators.fanout import repartition_for_fanout

SEQUENCES_PER_BATCH = 256

# Sample texts used to detect whether a tokenizer has tokens or rules that cross word boundaries.
_PROBE_TEXTS = [
    "One of the two,  it's 12 345 .\n\n  In  the end:\tAB\nÇa   y é ́ ΟΔΟΣ 你好 \n",
    " a",
    "a;\nb ",
]


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 25,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and write the token ids to a new `folder`, ordered by `doc_id`.

    `tokenizer_path` is a JSON file for the tokenizers library. Ids use 16 bits if all fit, otherwise 32. A shard holds
    whole documents, up to roughly `shard_tokens` tokens. Returns the manifest: each `file` with its `first_token`
    offset in the corpus and its counts of `tokens`, `sequences` and `documents`.

    Null text is treated as empty and yields only the EOS token. Every row is written: null ids sort first, and ties
    are broken by text hash. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    encoder = workers.WorkerModel(
        spark, _Encoder, workers.read_tokenizer_file(tokenizer_path), eos_id
    )
    write_partition = functools.partial(
        _write_shards,
        encoder=encoder,
        folder=folder,
        sequence_length=sequence_length,
        shard_tokens=shard_tokens,
    )
    sorted_df = docs.select(col("doc_id").cast("long"), "text").orderBy(
        "doc_id", xxhash64("text")
    )
    shards_df = sorted_df.withColumn("text", sanitize_text()).mapInArrow(
        write_partition, "file string, tokens long, sequences long, documents long"
    )
    first_token = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    shards_df.withColumn("first_token", first_token).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards into one row per document: `doc_id`, `start` (corpus offset), `n_tokens` and `ids`.

    Padding is excluded. `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    folder = resolve_shared_path(spark, folder)
    workers.ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in workers.records(batches, "file"):
            yield from Shard(f"{folder}/{entry['file']}").documents(
                entry["first_token"]
            )

    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return repartition_for_fanout(manifest_df).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """A shard exposed as a sequence of (ids, mask). On a mounted disk these are zero-copy, memory-mapped views."""

    def __init__(self, path: str):
        with open_file(path) as file:
            self._batches = list(pa.ipc.open_stream(file))
        self._batch_tokens = (
            SEQUENCES_PER_BATCH * self._batches[0]["input_ids"].type.list_size
        )

    def __len__(self) -> int:
        return SEQUENCES_PER_BATCH * (len(self._batches) - 1) + len(self._batches[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row_index = divmod(range(len(self))[number], SEQUENCES_PER_BATCH)
        ids, mask = (
            self._batches[batch_index][name][row_index].values
            for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(), mask

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches in the `read_documents` schema. `first_token` is this shard's offset in the corpus."""
        for batch in self._batches:
            doc_ids, positions, lengths = batch["documents"].flatten().flatten()
            if len(doc_ids):
                bounds = np.append(
                    positions, positions[-1].as_py() + lengths[-1].as_py()
                )
                offsets_buffer = pa.array(
                    4 * (bounds - bounds[0]), pa.int32()
                ).buffers()[1]
                data_buffer = pa.py_buffer(
                    self._tokens(bounds[0], bounds[-1]).astype("<u4")
                )
                ids = pa.Array.from_buffers(
                    pa.binary(), len(doc_ids), [None, offsets_buffer, data_buffer]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": first_token + bounds[:-1],
                        "n_tokens": lengths,
                        "ids": ids,
                    }
                )

    def _tokens(self, start: int, stop: int) -> np.ndarray:
        first = start // self._batch_tokens
        last = (stop - 1) // self._batch_tokens
        ids = np.concatenate(
            [
                batch["input_ids"].flatten().to_numpy()
                for batch in self._batches[first : last + 1]
            ]
        )
        return ids[start - first * self._batch_tokens :][: stop - start]


class _Encoder:
    """Tokenizes with a per-word cache if the tokenizer treats words independently; otherwise encodes whole texts."""

    def __init__(self, tokenizer_json: bytes, eos_id: int):
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = eos_id
        self._id_type = (
            np.uint16
            if max(eos_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )
        encode_by_word = SegmentCache(self._encode_each).joined
        probes = pa.array(_PROBE_TEXTS)
        self._encode = (
            encode_by_word
            if encode_by_word(probes) == self._encode_each(probes)
            else self._encode_each
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the flattened token ids, both including EOS tokens."""
        id_lists = self._encode(texts)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().astype(self._id_type), offsets[1:], self._end_id
        )
        return np.diff(offsets).astype(np.int64) + 1, ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = (
            to_string_list(texts[row_slice])
            for row_slice in workers.slices(texts, 1 << 14)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return pa.array(
            [encoding.ids for encoding in itertools.chain.from_iterable(encodings)],
            pa.list_(pa.int32()),
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: workers.WorkerModel[_Encoder],
    folder: str,
    sequence_length: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    encoded = (
        (
            pa.concat_arrays([batch["doc_id"][row_slice]]),
            *encoder.get().encode(batch["text"][row_slice]),
        )
        for batch in batches
        for row_slice in workers.slices(
            batch["text"], min(workers.SLICE_BYTES, shard_tokens)
        )
    )
    for shard_index, chunk in enumerate(
        workers.chunk_by_size(encoded, lambda item: len(item[2]), shard_tokens)
    ):
        doc_ids, lengths, ids = zip(*chunk)
        doc_ids = pa.concat_arrays(doc_ids)
        lengths = np.concatenate(lengths)
        table = _pack_sequences(doc_ids, lengths, ids, sequence_length)
        filename = (
            f"tokens-{TaskContext.get().partitionId():08d}-{shard_index:06d}.arrows"
        )
        with atomic_write(f"{folder}/{filename}") as file, pa.ipc.new_stream(
            file, table.schema
        ) as writer:
            writer.write_table(table, max_chunksize=SEQUENCES_PER_BATCH)
        yield pa.record_batch(
            {
                "file": [filename],
                "tokens": [lengths.sum()],
                "sequences": [len(table)],
                "documents": [len(doc_ids)],
            }
        )


def _pack_sequences(
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: tuple[np.ndarray, ...],
    sequence_length: int,
) -> pa.Table:
    num_tokens = lengths.sum()
    padded_ids = np.concatenate(
        [*ids, np.zeros(-num_tokens % sequence_length, ids[0].dtype)]
    )
    mask = np.ones(len(padded_ids), bool)
    mask[num_tokens:] = False
    positions = np.cumsum(lengths) - lengths
    documents = pa.StructArray.from_arrays(
        [doc_ids, positions, lengths], ["doc_id", "position", "length"]
    )
    list_offsets = np.searchsorted(
        positions, np.arange(0, len(padded_ids) + 1, sequence_length)
    )
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "documents": pa.ListArray.from_arrays(
                pa.array(list_offsets, pa.int32()), documents
            ),
        }
    )
