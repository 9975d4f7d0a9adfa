"""Archives by exact round trips."""

import hashlib

import pytest

from ledgerloom.llm import archives
from ledgerloom.session import scratch_dir


def test_pages_come_back_whole(spark):
    long = "é😀x" * 40_000
    pages = [(1, "http://a/ b", long), (2, None, "<p>short</p>"), (3, "u", "<p>short</p>"), (4, "u", None), (5, "u", ""),
             (9, "u", "c" * 100), (7, "v", "c" * 100), (8, "v", "c" * 100), (10, "w", "WARC/1.1\r\n\r\n\r\n\r\n0\r\n\r\n"), (11, "w", "d" * 65536), (11, "w", "d" * 65536),
             (12, "w", "f" * 50), (12, "w", "f" * 50), (None, "w", "c" * 100), (None, "w", "c" * 100), (None, "w", "g" * 100), (None, "w", "g" * 100)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted(map(tuple, archives.archive_pages(df, scratch_dir(spark, "t")).collect()), key=repr)
    again = lambda i, h: h == "c" * 100 and i != 7
    raw = [(i, (h or "").encode(), again(i, h)) for i, _, h in pages]
    assert got == sorted(((i, len(b), hashlib.sha256(b).hexdigest(), "revisit" if r else "response", 7 if r else None) for i, b, r in raw), key=repr)
    path = scratch_dir(spark, "t")
    archives.write_archives(archives.warc_records(df), path)
    read = {r.record_id.split(":")[2]: r for r in archives.read_archives(spark, path).collect()}
    assert bytes(read["1"].payload).decode() == long and read["1"].url == "http://a/%20b"


def test_missing_segment_is_reported(spark):
    df = spark.createDataFrame([(1, "u", "x" * 200_000)], "page_id long, url string, html string")
    path = scratch_dir(spark, "t")
    records = archives.warc_records(df)
    assert records.count() == 4
    archives.write_archives(records.where("value NOT LIKE '%WARC-Segment-Number: 2%'"), path)
    assert [(r.complete, r.payload) for r in archives.read_archives(spark, path).collect()] == [(False, None)]


def test_chunks():
    assert archives.decode_chunks(b"3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n") == b"abc0123456789"
    with pytest.raises(ValueError):
        archives.decode_chunks(b"FF\r\nabc\r\n0\r\n\r\n")


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.archive_pages(df, scratch_dir(spark, "t")).count() == 0
