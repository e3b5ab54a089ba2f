import gzip
import json
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import Prose, sort_rows
from tillmere.llm.capture_index import CaptureIndex, url_key
from tillmere.llm.warc import (
    CorruptRecord,
    format_record,
    parse_record,
    read_records,
    write_archives,
)


def create_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.selectExpr("*", "1 AS digest", "2 AS key", "3 AS payload")


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com/A?y=1&x=2#top", "com,example)/A?x=2&y=1"),
        ("http://blog.example.com:80", "com,example,blog)/"),
        ("http://example.com:8080/a b\r\n", "com,example:8080)/a%20b%0D%0A"),
        ("http://[broken", "http://[broken"),
        ("not a url", "not%20a%20url"),
        (None, "about:blank"),
    ],
)
def test_url_key_canonicalises_urls(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip_through_index(spark, tmp_path):
    # A synthetic payload that mimics a WARC record boundary.
    fake_boundary = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    large_html = "é" * 50
    small_html = "y" * 99
    expected = [
        (5, "http://a.example/5", large_html, "revisit", 3),
        (3, "http://a.example/3", large_html, "response", None),
        (3, "http://a.example/3", large_html, "response", None),
        (None, "http://a.example/none", large_html, "revisit", 3),
        (6, None, large_html, "revisit", 3),
        (7, "", small_html, "response", None),
        (8, "http://a.example/3", small_html, "response", None),
        (9, "http://a.example/x\r\nWARC-Type: other", fake_boundary, "response", None),
        (10, "http://b.example/", None, "response", None),
        (0, "http://b.example/#part", "", "response", None),
        (12, "http://b.example/long", Prose(19).text(400_000), "response", None),
    ]
    pages_df = create_pages_df(spark, [row[:3] for row in expected])
    index = CaptureIndex.build(
        write_archives(pages_df, str(tmp_path)), str(tmp_path / "index")
    )
    records = read_records(index.look_up(pages_df), str(tmp_path)).collect()
    assert sort_rows(
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in records
    ) == sort_rows(
        (page_id, (html or "").encode(), record_type, refers_to)
        for page_id, _, html, record_type, refers_to in expected
    )


def test_archives_are_standard_warc_and_revisit_records_omit_payload(spark, tmp_path):
    rows = [(1, "http://a.example/1", "z" * 100), (2, "http://a.example/2", "z" * 100)]
    write_archives(
        create_pages_df(spark, rows), str(tmp_path), datetime(2025, 3, 1, tzinfo=UTC)
    ).collect()
    records = {}
    for archive_path in tmp_path.glob("*.warc.gz"):
        with gzip.open(archive_path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records[headers["WARC-Type"]] = headers, stream.read(
                    int(headers["Content-Length"])
                )
                assert stream.read(4) == b"\r\n\r\n"
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert "warcinfo" in records and response_block == revisit_block + b"z" * 100
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (revisit["WARC-Refers-To-Target-URI"], revisit["WARC-Date"]) == (
        rows[0][1],
        "2025-03-01T00:00:00Z",
    )


def test_lookup_prunes_index_blocks_by_key_range(spark, tmp_path):
    rows = [
        (
            n,
            f"http://h{n % 7}.example/{n}" if n % 3 else "http://hot.example/",
            f"page {n}",
        )
        for n in range(600)
    ]
    captures_df = write_archives(
        create_pages_df(spark, rows), str(tmp_path), archive_bytes=20_000
    )
    CaptureIndex.build(captures_df, str(tmp_path / "index"), block_lines=10)
    assert len(list(tmp_path.glob("*.warc.gz"))) > 5

    urls = [
        "https://WWW.hot.example",
        "http://h2.example/100",
        "http://h2.example/missing",
        "a",
        "zzz",
    ]
    num_zeroed_blocks = 0
    for metadata_path in (tmp_path / "index").glob("index-*.json"):
        content = bytearray(metadata_path.with_suffix(".gz").read_bytes())
        for min_key, max_key, offset, length in json.loads(metadata_path.read_text()):
            if not any(min_key <= url_key(url) <= max_key for url in urls):
                content[offset : offset + length] = bytes(length)
                num_zeroed_blocks += 1
        metadata_path.with_suffix(".gz").write_bytes(content)
    matched_df = CaptureIndex.load(spark, str(tmp_path / "index")).look_up(
        spark.createDataFrame(zip(urls), "url string")
    )
    records = read_records(matched_df, str(tmp_path)).collect()
    assert sorted(row.page_id for row in records) == sorted([100, *range(0, 600, 3)])
    assert num_zeroed_blocks > 35


def test_corrupt_records_raise_errors(spark, tmp_path):
    with pytest.raises(CorruptRecord):
        parse_record(format_record({"WARC-Type": "response"}, b"block")[:-1])
    captures_df = write_archives(
        create_pages_df(spark, [(1, "http://a.example/", "text")]), str(tmp_path)
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    archive_path.write_bytes(archive_path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException, match=zlib.error.__name__):
        read_records(captures_df, str(tmp_path)).collect()


def test_empty_index_returns_no_rows(spark, tmp_path):
    index = CaptureIndex.build(
        write_archives(create_pages_df(spark, []), str(tmp_path)),
        str(tmp_path / "index"),
    )
    assert (
        read_records(
            index.look_up(create_pages_df(spark, [(1, "http://a.example/", "")])),
            str(tmp_path),
        ).count()
        == 0
    )
