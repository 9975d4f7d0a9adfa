"""Web archives: writing pages as WARC records and putting them together again.

Pages become ``response`` records whose HTTP body is sent in chunks.  A long
record is cut into segments: the first keeps its type, the others are
``continuation`` records that name it.  Pages with equal payloads are stored
once; the others become ``revisit`` records that refer to it.

Reading finds segments by their origin, orders them by number, verifies the
total length and decodes the chunks.  Only segmented records are shuffled.
Archives are written and listed by Spark, so they may lie in any store it
knows.  A reader holds one file at a time; the writer keeps its files under
``FILE_RECORDS * SEGMENT_BYTES``.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import stored
from ledgerloom.session import scratch_dir

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
FILE_RECORDS = 4000
#: Shorter payloads are stored each time.
REVISIT_BYTES = 100

_RECORD_END = "\r\n\r\n"
_FIELDS = "record_id string, record_type string, url string, digest string, refers_to string"


def _pieces(data: Column, size: int) -> Column:
    """The bytes of ``data`` in pieces of ``size``; none if it is empty."""
    starts = F.filter(F.sequence(F.lit(0), F.octet_length(data), F.lit(size)), lambda at: at < F.octet_length(data))
    return F.transform(starts, lambda at: F.substring(data, at + 1, F.lit(size)))


def _text(data: Column) -> Column:
    """The same bytes as a string column, for joining and writing."""
    return data.cast("string")


def _header(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields that are NULL are left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def warc_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                 date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One column ``value``: the WARC records of ``pages``, in segments."""
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    known = pages.select(F.col(id_column).cast("string").alias("name"), F.col(id_column).alias("id"),
                         F.regexp_replace(F.col(url_column), r"\s+", "%20").alias("url"), payload.alias("payload"))
    known = known.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    copies = stored(known.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").cast("string").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "copies")
    known = known.join(copies, "digest", "left").withColumn("revisit", F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("name")))

    urn = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(name, F.lit("")), F.lit(":"), F.substring("digest", 1, 16), F.lit(">"))
    chunks = F.transform(_pieces(F.col("payload"), CHUNK_BYTES), lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c).cast("bigint"))), F.lit("\r\n"), _text(c), F.lit("\r\n")))
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    whole = F.concat(F.lit(f"{http}Transfer-Encoding: chunked\r\n\r\n"), F.array_join(chunks, ""), F.lit("0\r\n\r\n"))
    short = F.concat(F.lit(f"{http}Content-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(F.col("revisit"), short).otherwise(whole).cast("binary")
    cut = known.withColumn("urn", urn(F.col("name"))).withColumn("block", block).withColumn("length", F.octet_length("block"))
    cut = cut.select("*", F.posexplode(_pieces(F.col("block"), SEGMENT_BYTES)).alias("place", "part"))

    many, first = F.col("length") > SEGMENT_BYTES, F.col("place") == 0
    last = (F.col("place") + 1) * SEGMENT_BYTES >= F.col("length")
    kind = F.when(~first, F.lit("continuation")).when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))
    header = _header(
        ("WARC-Type", kind), ("WARC-Record-ID", F.when(first, F.col("urn")).otherwise(F.regexp_replace("urn", ">$", F.concat(F.lit(":"), F.col("place").cast("string"), F.lit(">"))))),
        ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.when(first, F.col("url"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), F.col("digest")))),
        ("WARC-Refers-To", F.when(F.col("revisit"), urn(F.col("first")))),
        ("WARC-Segment-Number", F.when(many, (F.col("place") + 1).cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~first, F.col("urn"))),
        ("WARC-Segment-Total-Length", F.when(many & last, F.col("length").cast("string"))),
        ("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        ("Content-Length", F.octet_length("part").cast("string")))
    return cut.select(F.concat(header, F.lit("\r\n\r\n"), _text(F.col("part"))).alias("value"))


def write_archives(records: DataFrame, path: str) -> None:
    """Writes records to gzipped WARC files in the new folder ``path``."""
    records.write.option("lineSep", _RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path)


def decode_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if line + 4 + size > len(body):
            raise ValueError("a chunk is longer than the rest of the record")
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _http_payload(block: bytes) -> tuple[bytes, int | None]:
    """Payload of an HTTP message, and its length by the message's header."""
    head, _, body = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?mi)^content-length:\s*(\d+)", head)
    if re.search(rb"(?mi)^transfer-encoding:\s*chunked", head):
        return decode_chunks(body), None
    return body, int(length[1]) if length else None


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        length = int(fields["Content-Length"])
        yield fields, data[end + 4:end + 4 + length]
        at = data.find(b"WARC/", end + 4 + length)


def _unpacked(data: bytes) -> bytes:
    """Plain bytes of a file of any number of gzip members, or of a plain file."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


_SEGMENT = _FIELDS + ", origin string, number int, total bigint, block binary"
_WHOLE = _FIELDS + ", payload binary, payload_bytes bigint, complete boolean"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``: id, type, url,
    ``digest`` as written, ``refers_to``, payload, its length, and
    ``complete``: whether all segments were there, in the length stated, and
    the payload has its digest.  Incomplete records have no payload."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for f, block in _records(_unpacked(content.as_py())):
                    number = f.get("WARC-Segment-Number")
                    rows.append((f["WARC-Record-ID"], f["WARC-Type"], f.get("WARC-Target-URI"), f.get("WARC-Payload-Digest"),
                                 f.get("WARC-Refers-To"), f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]),
                                 int(number) if number else None, int(f.get("WARC-Segment-Total-Length", -1)), block))
                    held += len(block)
                    if held > 8 << 20:
                        yield _batch(rows, _SEGMENT)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, _SEGMENT)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *fields, total, block in zip(*(c.to_pylist() for c in batch.columns)):
                payload, length, ok = None, None, block is not None and total in (-1, len(block))
                if ok:
                    payload, length = _http_payload(block)
                    digest = (fields[3] or "").removeprefix("sha256:")
                    ok = fields[1] == "revisit" or not digest or hashlib.sha256(payload).hexdigest() == digest
                rows.append((*fields, payload if ok else None, length if length is not None else len(payload or b""), ok))
            yield _batch(rows, _WHOLE)

    segments = files.mapInArrow(parse, _SEGMENT)
    names = [f.split()[0] for f in _FIELDS.split(", ")]
    alone = segments.where("number IS NULL").select(*names, "total", "block")
    # A record's segments are one page, so a group is as large as a page.
    grouped = segments.where("number IS NOT NULL").groupBy("origin").agg(
        *[F.max(F.when(F.col("number") == 1, F.col(n))).alias(n) for n in names], F.max("total").alias("total"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"), F.count_if(F.col("number") == 1).cast("int").alias("copies"))
    in_order = (F.element_at("parts", -1)["number"] == F.size("parts")) & (F.col("total") >= 0)
    joined = F.array_join(F.transform("parts", lambda p: _text(p["block"])), "").cast("binary")
    whole = grouped.select(*names, "total", F.when(in_order, joined).alias("block"), "copies")
    # A record that was written more than once comes back as often.
    again = F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1))))
    grouped = whole.select("*", again.alias("copy")).drop("copies", "copy")
    return alone.union(grouped).mapInArrow(decode, _WHOLE)


_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def archive_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Writes ``pages`` to WARC files in the new folder ``path``, reads them
    back and returns (id, payload_bytes, payload_digest, record_type,
    refers_to) of every page.

    The smallest id of equal payloads of ``REVISIT_BYTES`` or more keeps the
    payload, and so do rows that repeat it whole; all others, without an id
    too, refer to it.  Where no such row has an id, each keeps its payload.  A
    NULL html is an empty payload and a NULL url is left out.  Every row is a
    record.  Other columns are not read."""
    kind = pages.schema[id_column].dataType
    write_archives(warc_records(pages, id_column, url_column, html_column), path)
    read = read_archives(pages.sparkSession, path).where(F.assert_true("complete", F.concat(F.lit("damaged record "), F.col("record_id"))).isNull())
    page = lambda urn: F.nullif(F.regexp_extract(urn, "^<urn:page:(.*):[0-9a-f]{16}>$", 1), F.lit("")).cast(kind)
    return read.select(page("record_id").alias(id_column), "payload_bytes", F.regexp_replace("digest", "^sha256:", "").alias("payload_digest"),
                       "record_type", page("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all ``pages`` and reads the archives back."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), scratch_dir(spark, "archives"))
