"""Writing and reading WARC archives; the reader recovers what follows damage.

Archives are gzip files with one member for each record. The reader checks every
record: the member's own checksum, the header, the length and the block digest.
After a failed check it searches for the next member or version line that starts
a valid record, and reports the bytes between as a gap.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.shared import numbered

ARCHIVE_BYTES = 16 << 20
LEAST_REVISIT = 100
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE = 1 << 16


class Record(NamedTuple):
    start: int
    end: int
    headers: dict
    block: bytes


class Gap(NamedTuple):
    """Bytes that hold no valid record, and the first check that failed."""

    start: int
    end: int
    reason: str


class Damaged(ValueError):
    pass


def record_bytes(headers: dict, block: bytes) -> bytes:
    """One record as a gzip member; the block's length and digest are added."""
    headers = headers | {"WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}", "Content-Length": len(block)}
    head = "".join(f"{name}: {_header_value(value)}\r\n" for name, value in headers.items())
    return _member(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")


def _header_value(value) -> str:
    return str(value).replace("\r", "%0D").replace("\n", "%0A")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """The records of an archive, gzip members or plain, and the gaps between them."""
    at, bad, reason = 0, None, ""
    while at < len(data):
        try:
            headers, block, end = _record_at(data, at)
        except Damaged as why:
            if bad is None:
                bad, reason = at, str(why)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if bad is not None:
            yield Gap(bad, at, reason)
            bad = None
        if headers is not None:
            yield Record(at, end, headers, block)
        at = end
    if bad is not None:
        yield Gap(bad, len(data), reason)


def _record_at(data: bytes, at: int) -> tuple[dict | None, bytes, int]:
    if not data.startswith(MEMBER, at):
        return _parsed(data, at)
    content, end = _unpacked(data, at)
    if not content:  # an empty member ends an archive
        return None, b"", end
    headers, block, used = _parsed(content, 0)
    if used != len(content):
        raise Damaged("bytes after the record")
    return headers, block, end


def _unpacked(data: bytes, at: int) -> tuple[bytes, int]:
    unpacker, parts, view = zlib.decompressobj(31), [], memoryview(data)
    while not unpacker.eof:
        if at >= len(data):
            raise Damaged("member cut short")
        try:
            parts.append(unpacker.decompress(view[at : at + PIECE]))
        except zlib.error as error:
            raise Damaged(f"member: {error}") from error
        at = min(at + PIECE, len(data))
    return b"".join(parts), at - len(unpacker.unused_data)


def _parsed(data: bytes, at: int) -> tuple[dict, bytes, int]:
    if not data.startswith(VERSION, at):
        raise Damaged("no version line")
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        raise Damaged("header without end")
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no valid length")
    start, end = stop + 4, stop + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record doesn't end where its length says")
    block = data[start:end]
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != sha256(block).hexdigest():
        raise Damaged("block digest differs")
    return headers, block, end + 4


def _record_id(page, row) -> str:
    return f"<urn:page:{'' if page is None else page}:{row}>"


def _page_record(page, row, url, payload: str, digest: str, first, first_row, date: str) -> bytes:
    body = payload.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page, row), "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = url
    headers |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
    if first_row is None or first_row == row:
        return record_bytes(headers, http + body)
    headers |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(first, first_row)}
    return record_bytes(headers, http)


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to ``path``.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest
    page_id holds the payload and the others are revisits of it; null ids rank
    last. Null html is an empty payload. Archives have about 16 MB before
    compression, or one record if that is longer. ``path`` must be new.
    """
    rows = numbered(pages, page="page_id", url="url", html="html").withColumn("html", F.coalesce("html", F.lit("")))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long_ones = rows.where(F.octet_length("html") >= LEAST_REVISIT)
    firsts = long_ones.groupBy("digest").agg(
        F.min(F.struct(F.col("page").isNull().alias("last"), "page", "row")).alias("first")
    ).select("digest", F.col("first.page").alias("first"), F.col("first.row").alias("first_row"))
    joined = rows.join(firsts, "digest", "left").select(
        "page", "row", "url", "html", "digest", "first", "first_row"
    )

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                parts.append(_page_record(*values, date))
                size += len(values[3])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], names=["value"])
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], names=["value"])

    # Spark's text writer puts bytes as they are and a separator after each row:
    # an empty gzip member, which readers pass over.
    (joined.mapInArrow(archives, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", _member(b"").decode("latin-1")).text(path))


READ = (
    "archive string, start long, end long, gap string, page_id long, url string, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _page_of(record_id: str) -> int | None:
    number = record_id.strip("<>").split(":")[2:3]
    return int(number[0]) if number and re.fullmatch("-?[0-9]+", number[0]) else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, and a row for each damaged gap.

    A gap has ``gap`` set to the check that failed, its byte range in ``start`` and
    ``end``, and null elsewhere. A revisit has the length and digest of the full
    payload and ``refers_to``, the page_id that holds it. Empty archives give no rows.
    """
    names = [part.split()[0] for part in READ.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(),
             pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def described(name: str, item: Record | Gap) -> tuple:
        if isinstance(item, Gap):
            return (name, *item, *[None] * 7)
        head = item.headers
        http, _, payload = item.block.partition(b"\r\n\r\n")
        kind = head.get("warc-type")
        length = re.search(rb"(?im)^content-length: *([0-9]+)", http)
        digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
        if kind == "response":
            size, digest = len(payload), sha256(payload).hexdigest()
        else:
            size = int(length[1]) if length else None
        refers = _page_of(head.get("warc-refers-to", ""))
        return (name, item.start, item.end, None, _page_of(head.get("warc-record-id", "")), head.get("warc-target-uri"),
                kind, refers, size, digest, payload if payloads and kind == "response" else None)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = []
                for item in salvage(batch.column(1)[i].as_py()):
                    found.append(described(batch.column(0)[i].as_py(), item))
                    if len(found) == 1000:
                        yield _batch(found)
                        found = []
                if found:
                    yield _batch(found)

    def _batch(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(rows, READ)
