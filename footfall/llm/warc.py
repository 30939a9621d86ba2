"""Read and write WARC 1.1 web archives, compressed per record with a Zstandard dictionary.

Each file starts with a skippable frame containing a dictionary trained on that file's records. Each record is a
separate frame, which allows random access by offset while the dictionary compresses common headers and markup.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import io
import itertools
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm import workers
from footfall.llm.rows import digest
from footfall.llm.storage import (
    create_output_folder,
    open_file,
    atomic_write,
    resolve_shared_path,
)
from footfall.operators.fanout import repartition_for_fanout
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import Scratch

# Constants defined by the WARC 1.1 standard and its Zstandard extension.
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 64 * DICTIONARY_BYTES
SAMPLE_BYTES = 2 * DICTIONARY_BYTES
NO_URL = "about:blank"

_FRAME_HEADER = struct.Struct("<II")
_LOCATION_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive each row's `page_id`, `url` and `html` in a new `folder`; return each record's file, offset and length.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id` becomes the response
    record and the others become revisit records with no payload. Null ids sort lowest. Every row gets a record, and
    only one of a set of identical rows is that response. Null `html` is treated as empty, a null `url` becomes
    `NO_URL`, and other columns are ignored. Files roll over after `file_bytes` uncompressed bytes. Empty input
    produces no archive files.

    Duplicate payloads are detected using only digests. The pages are shuffled once, on a key unique to each page.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    workers.ship_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("content", digest(col("payload")))
    df = df.withColumn("key", digest(to_json(F.struct("page_id", "url", "content"))))
    write_partition = functools.partial(
        _write_files, folder=folder, date=date, file_bytes=file_bytes, level=level
    )
    with Scratch(spark, "archive") as scratch:
        captures_df = scratch.keep(
            df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        joined_df = repartition_for_fanout(df.drop("content"), "key").join(
            _find_revisit_targets(captures_df), "key", "left"
        )
        sorted_df = joined_df.sortWithinPartitions("key")
        sorted_df.mapInArrow(
            write_partition, from_arrow_schema(_LOCATION_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records from the archives in `folder` and verify their digests.

    `payload_bytes` and `payload_digest` describe the full payload. For a revisit record, `payload` is null and
    `refers_to` is the `page_id` of the response record that stores it.
    """
    folder = resolve_shared_path(spark, folder)
    workers.ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for row in workers.records(batches, "file")
            for page in _read_file(f"{folder}/{row['file']}")
        )
        for chunk in workers.chunk_by_size(
            pages, lambda page: 256 + len(page["payload"] or b""), workers.SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), _PAGE_SCHEMA)

    files_df = spark.read.parquet(f"{folder}/index").select("file").distinct()
    return repartition_for_fanout(files_df).mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def read_record(path: str, offset: int, length: int) -> dict:
    """Read one page record at a location returned by `write_archives`, without decompressing other records."""
    with open_file(path) as file:
        record = _load_decompressor(file).decompress(file.read_at(length, offset))
    return next(_parse_records(io.BytesIO(record)))


def _find_revisit_targets(captures_df: DataFrame) -> DataFrame:
    """Map the `key` of each capture with a duplicated payload to the canonical `response` capture."""
    duplicates_df = (
        captures_df.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "key")).alias("response"),
            count("*").alias("captures"),
        )
        .where("captures > 1")
    )
    return (
        join_skewed(captures_df.select("key", "content"), duplicates_df, "content")
        .select("key", "response")
        .distinct()
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    records = (
        (page["page_id"], _build_page_record(page, duplicate_index, date))
        for _, group in itertools.groupby(
            workers.records(batches, "payload"), itemgetter("key")
        )
        for duplicate_index, page in enumerate(group)
    )
    for file_index, chunk in enumerate(
        workers.chunk_by_size(records, _record_size, file_bytes)
    ):
        filename = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.zst"
        )
        with atomic_write(f"{folder}/{filename}") as file:
            for locations in workers.chunk_by_size(
                _write_file(file, filename, chunk, date, level), lambda _: 1, 10_000
            ):
                yield pa.RecordBatch.from_pylist(list(locations), _LOCATION_SCHEMA)


def _record_size(item: tuple[int | None, bytes]) -> int:
    return len(item[1])


def _write_file(
    file: BinaryIO, filename: str, records: Iterator[tuple], date: str, level: int
) -> Iterator[dict]:
    training_records = list(
        next(workers.chunk_by_size(records, _record_size, TRAINING_BYTES))
    )
    dictionary = _train_dictionary([record for _, record in training_records], level)
    compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    offset = file.write(
        _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
    )
    offset += file.write(compressor.compress(_build_warcinfo_record(filename, date)))
    for page_id, record in itertools.chain(training_records, records):
        length = file.write(compressor.compress(record))
        yield {"page_id": page_id, "file": filename, "offset": offset, "length": length}
        offset += length


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary on `records`.

    The trainer requires at least five samples, so long records are split and very small inputs are repeated.
    """
    samples = [
        record[i : i + SAMPLE_BYTES]
        for record in records
        for i in range(0, len(record), SAMPLE_BYTES)
    ]
    samples *= -(-8 // len(samples))
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 16))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, steps=1, split_point=1.0, level=level
    )


def _build_page_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Build a response or revisit record. `duplicate_index` is the number of identical rows before this one."""
    payload = page["payload"]
    response = page["response"]
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _derive_record_id(page["key"].hex(), duplicate_index, date),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _labelled_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if response is None or (response["key"] == page["key"] and duplicate_index == 0):
        return _build_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _derive_record_id(response["key"].hex(), 0, date),
        "WARC-Refers-To-Target-URI": _to_target_uri(response["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": response["page_id"],
        "WARC-Truncated": "length",
    }
    return _build_record(fields | revisit_fields, http_header)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _derive_record_id(filename, 0, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: footfall\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(fields: dict, block: bytes) -> bytes:
    header_fields = fields | {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    return b"".join([_format_header(VERSION, header_fields), block, b"\r\n\r\n"])


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{lines}\r\n".encode()


def _derive_record_id(name: str, duplicate_index: int, date: str) -> str:
    """Return a deterministic record id, so that any task can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{name}/{duplicate_index}/{date}').urn}>"


def _to_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URL


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _load_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read the file's dictionary frame and return a decompressor that uses it."""
    magic, size = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = file.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_file(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        yield from _parse_records(
            io.BufferedReader(
                _load_decompressor(file).stream_reader(file, read_across_frames=True)
            )
        )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while stream.readline():
        fields = _read_fields(stream)
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or fields[
            "WARC-Block-Digest"
        ] != _labelled_digest(block):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _page(fields, io.BytesIO(block))


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines = itertools.takewhile(bytes.strip, iter(stream.readline, b""))
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)


def _page(fields: dict[str, str], block: BinaryIO) -> dict:
    block.readline()
    content_length = int(_read_fields(block)["Content-Length"])
    payload = block.read() if fields["WARC-Type"] == "response" else None
    if payload is not None and fields["WARC-Payload-Digest"] != _labelled_digest(
        payload
    ):
        raise ValueError(
            f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }
