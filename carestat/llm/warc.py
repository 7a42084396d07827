"""WARC archives: write web pages as records and read them back sequentially.

Each record is one gzip member. Pages with equal payloads share one response
record; the others are revisits that refer to it. The reader decompresses as it
goes, finds each block's end from its content length and checks its digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm.text import column_bytes, stored
from carestat.session import job_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[^\x21-\x7E]")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _lines(first: str, headers: dict[str, str | None]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in headers.items() if v is not None), "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member; a revisit holds the HTTP headers without the payload."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and UNSAFE.sub(lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url),
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(refers_to) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(_lines("WARC/1.1", headers) + block + b"\r\n\r\n") + pack.flush()


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def members(stream: BinaryIO, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one after another."""
    rest = stream.read(chunk)
    while rest:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data if unpack.eof else stream.read(chunk)
        yield b"".join(parts)
        rest = rest or stream.read(chunk)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read records in order; a wrong length or digest is an error."""
    for member in members(stream):
        head, _, body = member.partition(b"\r\n\r\n")
        headers = _fields(head)
        length = int(headers["Content-Length"])
        block = body[:length]
        if len(block) != length or body[length:] != b"\r\n\r\n":
            raise ValueError(f"wrong content length in {headers['WARC-Record-ID']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("WARC-Block-Digest", block)] + [("WARC-Payload-Digest", payload)] * (headers["WARC-Type"] == "response")
        for name, content in checks:
            if headers[name] != "sha1:" + digest(content):
                raise ValueError(f"wrong {name} in {headers['WARC-Record-ID']}")
        yield Record(headers, _fields(http), payload)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2025-01-01T00:00:00Z",
                   max_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per page and return the finished files (``path``, ``records``).

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest page_id is the response and the others revisit it. ``folder`` must
    be shared by all executors. A repeated attempt writes new files; only files
    of finished tasks are returned, so no page is lost or read twice.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.encode("html", "utf-8")))
    keepers = rows.groupBy("digest").agg(F.max("page_id").alias("keeper"))
    large = F.octet_length("html") >= min_bytes
    typed = rows.join(keepers, "digest").select(
        "page_id", "url", "html", "keeper",
        (large & F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base)
        out, name, records, size = None, "", 0, 0
        finished = []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "keeper", "revisit")]
            for page_id, url, keeper, revisit, html in zip(*columns, column_bytes(batch, "html")):
                if out is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                member = record(page_id, url, html, keeper, revisit, date)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= max_bytes:
                    out.close()
                    finished.append((name, records))
                    out = None
        if out is not None:
            out.close()
            finished.append((name, records))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in finished], pa.string()),
                                          pa.array([r for _, r in finished], pa.int64())], ["path", "records"])

    return stored(typed.mapInArrow(write, "path string, records long"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """Return one row per record: page_id, url, payload facts, record type and reference.

    ``html`` is null for revisits; their payload length and digest are those of
    the page they refer to. Each file is read by one task, record by record.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            system, name = _open(path)
            rows, size = [], 0
            with system.open_input_stream(name, compression=None) as stream:
                for r in read_records(stream):
                    revisit = r.headers["WARC-Type"] == "revisit"
                    rows.append((_page_id(r.headers["WARC-Record-ID"]), r.headers.get("WARC-Target-URI"),
                                 int(r.http["Content-Length"]), r.headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 r.headers["WARC-Type"], _page_id(r.headers["WARC-Refers-To"]) if revisit else None,
                                 None if revisit else r.payload))
                    size += len(r.payload)
                    if size > 1 << 24 or len(rows) == 5000:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return files.select("path").repartition(max(files.count(), 1)).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, html string")


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write the pages to new archives in the shared folder and read them back.

    Null html is an empty payload. Pages with a null page_id revisit an equal
    page that has one, and are responses otherwise; rows repeated under the
    largest page_id are all responses; an empty table gives no rows.
    """
    return read_archives(write_archives(pages, job_dir(pages.sparkSession, "warc"), min_bytes))
