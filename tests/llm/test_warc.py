"""Tests for WARC archives: round trips and file format compatibility with other readers."""

from __future__ import annotations

import base64
import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import zstandard

from footfall.llm import queries, warc
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_query_returns_record_metadata_for_every_page(spark, small_dir):
    pages = pq.read_table(f"{small_dir}/pages.parquet").sort_by("page_id").to_pydict()
    max_ids = dict(zip(pages["html"], pages["page_id"]))
    expected = [
        (
            page_id,
            *payload_length_and_digest(html),
            *(
                ("response", None)
                if max_ids[html] == page_id
                else ("revisit", max_ids[html])
            ),
        )
        for page_id, html in zip(pages["page_id"], pages["html"])
    ]
    assert_same_rows(queries.web_archive(spark, small_dir).collect(), expected)


def test_edge_cases_round_trip_and_revisits_resolve_to_payload(spark, tmp_path):
    # Synthetic content that attempts to inject a WARC record boundary.
    injected_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        *(
            (page_id, None, html, "response" if page_id else "revisit")
            for page_id, html in enumerate(EDGE_CASE_TEXTS)
        ),
        (20, f"https://example.org/é {injected_header}", injected_header, "response"),
        *[(None, "a", "same", "revisit"), (30, "b", "same", "revisit")],
        *[(31, "c", "same", "response"), (31, "c", "same", "revisit")],
    ]
    pages = with_clashing_columns(
        make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    warc.write_archives(pages, str(tmp_path), file_bytes=1000)
    records = warc.read_archives(spark, str(tmp_path)).collect()
    records_by_id = {row.record_id: row for row in records}
    assert len(records_by_id) == len(cases)
    assert_same_rows(
        [
            (
                row.page_id,
                records_by_id[row.refers_to_record or row.record_id].payload,
                *row[6:8],
                row.record_type,
            )
            for row in records
        ],
        [
            (
                page_id,
                (html or "").encode(),
                *payload_length_and_digest(html),
                record_type,
            )
            for page_id, _, html, record_type in cases
        ],
    )
    assert {(row.page_id, row.refers_to) for row in records if row.refers_to} == {
        (0, 1),
        (None, 31),
        (30, 31),
        (31, 31),
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        [(1, "a", "é"), (2, "b", "é"), (3, "c", "abc"), (4, "d", "abc")],
        PAGE_SCHEMA,
    )
    warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3)
    actual = (
        warc.read_archives(spark, str(tmp_path))
        .select("page_id", "refers_to")
        .collect()
    )
    assert sorted(actual) == [(1, None), (2, None), (3, 4), (4, None)]


def test_each_record_is_an_independent_zstd_frame_using_the_header_dictionary(
    spark, tmp_path
):
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<p>{generate_text(page_id, 80)}</p>",
        )
        for page_id in range(600)
    ]
    location = warc.write_archives(
        make_df(spark, rows, PAGE_SCHEMA), str(tmp_path)
    ).first()
    path = tmp_path / location.file
    content = path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    frame = content[location.offset : location.offset + location.length]
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        frame, allow_extra_data=False
    )
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
    )
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and len(
        frame
    ) < len(zstandard.compress(record))
    assert (
        warc.read_record(str(path), *location[2:])["payload"]
        == rows[location.page_id][2].encode()
    )

    # Simulate corruption by flipping a bit in the last byte of the record's checksum.
    end = location.offset + location.length
    path.write_bytes(content[: end - 1] + bytes([content[end - 1] ^ 1]) + content[end:])
    with pytest.raises(zstandard.ZstdError):
        warc.read_record(str(path), *location[2:])


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert warc.write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path)).isEmpty()
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_dictionary_training_handles_single_large_page(spark, tmp_path):
    html = "x" * (warc.TRAINING_BYTES + 1)
    warc.write_archives(
        make_df(spark, [(1, None, html)], "page_id long, url string, html string"),
        str(tmp_path),
    )
    (page,) = warc.read_archives(spark, str(tmp_path)).collect()
    assert page.payload == html.encode()
