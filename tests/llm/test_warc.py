import base64
import datetime as dt
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadshape.llm import frames, queries, warc
from loadshape.runtime import create_small_df
from tests.llm.support import collect_sorted_by_id

CAPTURE_TIME = dt.datetime(2020, 2, 3, 4, 5, 6)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_resource_record(block):
    return b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:%d\r\n\r\n%b\r\n\r\n" % (
        len(block),
        block,
    )


def make_pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)


def read_records(archive):
    """Parse a WARC archive sequentially, yielding each record's headers and content block."""
    while archive:
        header, archive = archive.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and archive[length : length + 4] == b"\r\n\r\n"
        )
        yield dict(
            line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
        ), archive[:length]
        archive = archive[length + 4 :]


@pytest.fixture(scope="module")
def treacherous_blocks():
    """Synthetic edge-case payloads: nested records (one ending at its outer record's boundary) and binary data."""
    plain = b"plain"
    return [
        make_resource_record(plain) * 3,
        plain,
        b"",
        b"\n" + make_resource_record(b"ends with its host")[:-4],
        b"\r\n\r\n" + make_resource_record(plain) * 60,
        b"\nWARC/1.\nWARC/1.\nWARC/1.1\r\nContent-Length: 99999999999999999999\r\n\r\n",
        bytes(range(256)) * 6,
        plain,
        b"\nWARC/1.",
    ] * 2


@pytest.mark.parametrize("split_bytes", [97, 700, 1 << 20])
def test_reads_only_top_level_records_regardless_of_split_size(
    spark, tmp_path, configure, treacherous_blocks, split_bytes
):
    archive = b"".join(map(make_resource_record, treacherous_blocks))
    (tmp_path / "a.warc").write_bytes(archive)
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.maxPartitionNum", 8)
    records = warc.read(spark, str(tmp_path)).collect()
    assert Counter(bytes(row.payload) for row in records) == Counter(treacherous_blocks)


def test_locates_record_offsets_in_multi_member_gzip(
    spark, tmp_path, treacherous_blocks
):
    records = [make_resource_record(block) for block in treacherous_blocks]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = b"".join(records)
    locations = sorted(warc.locate_records(spark, str(tmp_path)).collect())
    assert [
        archive[row.offset : row.offset + row.length] for row in locations
    ] == records


def test_corrupt_archive_raises_or_stops_at_first_invalid_record(spark, tmp_path):
    # The first two files are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(
        make_resource_record(b"first")
        + make_resource_record(b"\n" + make_resource_record(b"inner") + b"rest")[:-8]
    )
    (tmp_path / "other.warc").write_bytes(
        b"no archive\n" + make_resource_record(b"unreachable")
    )
    (tmp_path / "sound.warc").write_bytes(make_resource_record(b"whole"))
    with pytest.raises(ValueError, match="chain of records breaks"):
        warc.read(spark, str(tmp_path))
    records = warc.read(spark, str(tmp_path), "stop").collect()
    assert sorted(bytes(row.payload) for row in records) == [b"first", b"whole"]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_edge_case_pages_round_trip(
    spark, folder, monkeypatch, uncoalesced, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    nested_html = "é\r\n\r\n" + make_resource_record(b"inner").decode() * 2
    large_html = "<p>日本</p>" * 100_000
    expected = [
        (1, None, None),
        (2, "", 1),
        (3, nested_html, None),
        (3, nested_html, None),
        (4, large_html, None),
        (9, nested_html, 3),
        (None, large_html, 4),
    ]
    urls = [
        None,
        "http://a.example/\r\n\r\nWARC/1.1\r\nContent-Length: 1",
        *["http://b.example/WARC/1.1"] * 5,
    ]
    pages_df = make_pages(
        spark,
        [
            (page_id, url, html)
            for (page_id, html, _), url in zip(expected, urls, strict=True)
        ],
    )
    warc.write(
        pages_df.withColumns({"sha1": F.lit("mine"), "payload": F.lit(0)}),
        folder,
        CAPTURE_TIME,
    )
    actual = collect_sorted_by_id(warc.read(spark, folder))
    for row, (page_id, html, refers_to) in zip(actual, expected, strict=True):
        payload = (html or "").encode()
        assert row[:5] == (
            page_id,
            len(payload),
            digest(payload),
            "revisit" if refers_to else "response",
            refers_to,
        )
        assert row.payload == (None if refers_to else payload)
    assert [row.url for row in actual[:3]] == [
        None,
        urls[1].replace("\r\n", "%0D%0A"),
        urls[2],
    ]


def test_writes_standard_warc_without_deduplicating_small_payloads(spark, folder):
    rows = [
        (1, "u", "long enough"),
        (2, "u", "long enough"),
        (3, "u", "tiny"),
        (4, "u", "tiny"),
    ]
    warc.write(
        make_pages(spark, rows),
        folder,
        CAPTURE_TIME,
        min_revisit_bytes=5,
        compression="gzip",
    )
    records = [
        record
        for file in Path(folder).glob("part-*")
        for record in read_records(gzip.decompress(file.read_bytes()))
    ]
    headers, blocks = zip(
        *sorted(records, key=lambda record: record[0]["Page-ID"]), strict=True
    )
    assert [header["WARC-Type"] for header in headers] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert [block.split(b"\r\n\r\n")[1] for block in blocks] == [
        b"long enough",
        b"",
        b"tiny",
        b"tiny",
    ]
    assert (
        headers[1]["WARC-Refers-To"]
        == headers[0]["WARC-Record-ID"]
        != headers[1]["WARC-Record-ID"]
    )
    assert headers[0]["WARC-Date"] == "2020-02-03T04:05:06Z"


def test_empty_input_produces_no_records(spark, folder):
    warc.write(make_pages(spark, []), folder, CAPTURE_TIME)
    assert warc.read(spark, folder).isEmpty()


def test_archived_pages_returns_every_page(spark, tables):
    payloads = [
        (row.page_id, (row.html or "").encode())
        for row in collect_sorted_by_id(queries.read_table(spark, tables, "pages"))
    ]
    actual = [
        row[:3] for row in collect_sorted_by_id(queries.archived_pages(spark, tables))
    ]
    assert actual == [
        (page_id, len(payload), digest(payload)) for page_id, payload in payloads
    ]
