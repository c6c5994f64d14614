"""Write web pages to WARC archives and read them back, also from damaged files.

Each record is a gzip member of its own. A page whose payload another one already holds becomes a revisit record.
The reader checks every record; where a check fails it searches on for the next member or version line that
holds a valid record, and reports the bytes between as a gap. A member may hold several records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tables import read_table, work_folder

VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
#: The version lines that the reader knows.
VERSIONS = re.compile(rb"WARC/1\.[01]\r\n")
#: Where a record may begin in an archive.
STARTS = re.compile(re.escape(MEMBER) + b"|" + VERSIONS.pattern)
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are always written out.
LEAST_SHARED = 1000
#: Bytes after which an archive is closed, since one task reads it as a whole, and bytes that are written at a time.
ARCHIVE_BYTES, PART_BYTES = 64 << 20, 1 << 20
#: How hard gzip tries; markup shrinks well at once.
LEVEL = 2
#: An empty gzip member; its last byte is zero.
EMPTY = gzip.compress(b"", mtime=0)
RECORDS = ("path string, offset long, length long, record_id string, record_type string, refers_to string, uri string, "
           "payload_digest string, payload_bytes long, payload binary, problem string")


def page_records(pages: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """page_id, url, payload, payload_digest and refers_to, the page that the record revisits.

    Of equal payloads of at least ``least_shared`` bytes the one with the largest page_id is written out. A missing
    html is an empty payload; a page without an id is always written out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    large = F.octet_length("payload") >= least_shared
    shared = pages.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("low")).where("low < holder")
    refers = F.when(large & (F.col("page_id") < F.col("holder")), F.col("holder"))
    return pages.join(shared.drop("low"), "payload_digest", "left").select("page_id", "url", "payload", "payload_digest", refers.alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length, and leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    sha1 = lambda raw: "sha1:" + base64.b32encode(raw).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE, "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=-._~"),
        "WARC-Payload-Digest": sha1(bytes.fromhex(digest)), "WARC-Block-Digest": sha1(hashlib.sha1(block).digest()),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write the records of ``page_records`` as gzipped WARC files of about ``archive_bytes`` at most below ``path``.

    Spark's text writer puts them there, so any store that Spark can write to will do. Every row is a part with whole
    members, and an archive has so many parts. The writer ends a row with a separator; that is the zero byte which ends a member anyway, or else the one of an empty member after it.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        row = lambda: pa.RecordBatch.from_pydict({"member": pa.array([b"".join(held if held[-1][-1] == 0 else [*held, EMPTY])[:-1]], pa.binary())})
        for batch in batches:
            for fields in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                held.append(gzip.compress(record(*fields), LEVEL, mtime=0))
                size += len(held[-1])
                if size >= part_bytes:
                    yield row()
                    held, size = [], 0
        if held:
            yield row()

    part_bytes = min(PART_BYTES, archive_bytes)
    names = ("page_id", "url", "payload", "payload_digest", "refers_to")
    made = records.select(*names).mapInArrow(members, "member binary").select(F.col("member").cast("string"))
    made.write.option("lineSep", "\0").option("maxRecordsPerFile", archive_bytes // part_bytes).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below a path, and a row for every gap, with the reason in ``problem``."""

    def salvage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                held: list[tuple] = []
                size = 0
                for row in read_records(data):
                    held.append((name, *row))
                    size += len(row[8] or b"")
                    if size > 4 << 20:
                        yield _rows(held)
                        held, size = [], 0
                yield _rows(held)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(salvage, RECORDS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in RECORDS.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def read_records(data: bytes, starts: re.Pattern[bytes] = STARTS) -> Iterator[tuple]:
    """(offset, length, record_id, type, refers_to, uri, payload_digest, payload_bytes, payload, problem) of an archive.

    Records may be gzip members or lie there uncompressed. Bytes that belong to no valid record come out as one gap
    for each stretch, with the first reason found. What lies in one member has the member's offset; the first row
    has its length, the others 0. After a failed check the search goes on at the next match of ``starts``.
    """
    at, gap, why = 0, None, ""
    while at < len(data):
        rows, end, problem = _records_at(data, at, starts)
        if problem is None:
            if gap is not None:
                yield (gap, at - gap, *[None] * 7, why)
                gap = None
            for i, row in enumerate(rows):
                yield (at, 0 if i else end - at, *row)
            at = end
        else:
            if gap is None:
                gap, why = at, problem
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap is not None:
        yield (gap, len(data) - gap, *[None] * 7, why)


def _records_at(data: bytes, at: int, starts: re.Pattern[bytes]) -> tuple[list[tuple], int, str | None]:
    """The record at a place, or all rows of the member there, where it ends and what is wrong with it.

    An empty member is valid and has no rows. A member without any valid record is wrong as a whole.
    """
    if starts is STARTS and data.startswith(MEMBER, at):
        unpack, end, parts = zlib.decompressobj(31), at, []
        try:
            while not unpack.eof and end < len(data):
                parts.append(unpack.decompress(data[end : end + 65536]))
                end += 65536
        except zlib.error as error:
            return [], at, f"member: {error}"
        if not unpack.eof:
            return [], at, "member: cut off"
        end = min(end, len(data)) - len(unpack.unused_data)
        rows = [row[2:] for row in read_records(b"".join(parts), VERSIONS)]
        return rows, end, rows[0][-1] if rows and all(row[-1] for row in rows) else None
    if VERSIONS.match(data, at):
        found, end, problem = _parse(data, at)
        return [(*found, None)] if found else [], end, problem
    return [], at, "neither a member nor a version line"


def _parse(data: bytes, at: int) -> tuple[tuple | None, int, str | None]:
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None, at, "record: no header"
    lines = data[at + len(VERSION) : head].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None, at, "record: no length"
    start = head + 4
    end = start + int(fields["content-length"])
    block = data[start:end]
    if data[end : end + 4] != b"\r\n\r\n":
        return None, at, "record: wrong length"
    if fields.get("warc-block-digest") not in (None, "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()):
        return None, at, "record: wrong block digest"
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    if digest and not re.fullmatch("[A-Z2-7]{32}", digest):
        return None, at, "record: damaged payload digest"
    if kind != "revisit" and digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        return None, at, "record: wrong payload digest"
    named = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})\r", http + b"\r")
    size = int(named[1]) if named else len(payload)
    plain = base64.b32decode(digest).hex() if digest else hashlib.sha1(payload).hexdigest()
    return (fields.get("warc-record-id"), kind, fields.get("warc-refers-to"), fields.get("warc-target-uri"), plain, size,
            None if kind == "revisit" else payload), end + 4, None


def archive_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages and list what the archives hold: payload, kind of record and the page that it revisits."""
    path = work_folder(spark)
    write_archives(page_records(read_table(spark, location, "pages")), path)
    number = lambda name: F.regexp_extract(name, "([0-9-]+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "uri", "problem")
