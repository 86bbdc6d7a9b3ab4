"""Web pages in WARC records, packaged in ZIP files that are read in place.

Each archive is a ZIP file with two stored (uncompressed) members: the WARC
file, whose records are gzipped one by one, and an index with a JSON line for
each record.  The reader parses the ZIP directory, also in its ZIP64 form, to
find where the members lie, reads the index, and then reads just the byte
ranges of the records.  Nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.workspace import save_table

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
#: Payloads of this many bytes are stored once; equal ones refer to that record.
REVISIT_BYTES = 1000

_END = struct.Struct("<4s4H2LH")
_END64_LOCATOR = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member of an open ZIP file begins, and its size."""
    size = file.size()
    tail = file.read_at(min(size, 65535 + _END.size + _END64_LOCATOR.size), max(0, size - 65535 - _END.size - _END64_LOCATOR.size))
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory found")
    *_, count, length, start, _ = _END.unpack_from(tail, at)
    if at >= _END64_LOCATOR.size and tail[at - _END64_LOCATOR.size:].startswith(b"PK\6\7"):
        where = _END64_LOCATOR.unpack_from(tail, at - _END64_LOCATOR.size)[2]
        *_, count, length, start = _END64.unpack(file.read_at(_END64.size, where))
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(count):
        entry = _ENTRY.unpack_from(directory, at)
        method, packed, plain, name_length, extra_length, note_length, offset = (entry[i] for i in (4, 8, 9, 10, 11, 12, 16))
        at += _ENTRY.size
        name = directory[at:at + name_length].decode()
        extra = directory[at + name_length:at + name_length + extra_length]
        at += name_length + extra_length + note_length
        while len(extra) >= 4:
            kind, extent = struct.unpack_from("<2H", extra)
            if kind == 1:
                # Only the fields that don't fit in 32 bits are here, in this order.
                large = iter(struct.unpack_from(f"<{extent // 8}Q", extra, 4))
                plain, packed, offset = (next(large) if x == 0xFFFFFFFF else x for x in (plain, packed, offset))
            extra = extra[4 + extent:]
        if method == 0:
            local = _LOCAL.unpack(file.read_at(_LOCAL.size, offset))
            members[name] = offset + _LOCAL.size + local[9] + local[10], packed
    return members


def _record(kind: str, number: int, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{number}>",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url and not re.search(r"[\r\n]", url):
        head.append(f"WARC-Target-URI: {url}")
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> DataFrame:
    """Write every page as a WARC record; returns the path and number of records of each archive.

    ``folder`` must be storage that all executors share.  Of pages with equal
    html of at least 1000 bytes, the one with the largest id becomes a response
    and the others revisits of it; all other pages are responses.  A null html
    is an empty payload.  Rows without an id are left out.  A task that runs
    again writes a new file, and only files of finished tasks are returned.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("number"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).alias("html")).where("number is not null")
    digest = F.unhex(F.sha1(F.encode("html", "utf-8")))
    shared = (rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy(digest.alias("digest"))
              .agg(F.max("number").alias("first"), F.count("*").alias("copies")).where("copies > 1"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, index, at = TaskContext.get(), [], 0
        store, inner = open_store(folder)
        store.create_dir(inner, recursive=True)
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.zip"
        with store.open_output_stream(f"{inner}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                for batch in batches:
                    for number, url, html, digest, first in zip(*batch.columns, strict=True):
                        number, first = number.as_py(), first.as_py()
                        kind = "response" if first is None or first == number else "revisit"
                        record = gzip.compress(_record(kind, number, url.as_py(), html.as_py().encode(), digest.as_py(), first), 6, mtime=0)
                        warc.write(record)
                        index.append(json.dumps({"id": number, "url": url.as_py(), "offset": at, "length": len(record)}))
                        at += len(record)
            archive.writestr(INDEX_MEMBER, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    # A merge join deals the pages out by digest and lets adaptive execution split a digest that very many share.
    placed = (rows.withColumn("digest", digest).join(shared.hint("merge"), "digest", "left")
              .select("number", "url", "html", "digest", "first"))
    return save_table(placed.mapInArrow(write, "path string, records long"), "archives")


def _header(head: str, name: str) -> str | None:
    found = re.search(rf"^{name}: *(.*?)\r?$", head, re.M | re.I)
    return found[1] if found else None


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read every record of the archives whose paths are in column ``path``.

    Returns number (from the record id), url, record_type, refers_to, the
    payload's size and SHA-1 (of the full payload, also for revisits) and, if
    ``payloads``, the payload itself, which is null for revisits.  A payload
    that doesn't match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    members = stored_members(file)
                    start, size = members[INDEX_MEMBER]
                    lines = file.read_at(size, start).decode().split("\n") if size else []
                    for first in range(0, len(lines), 256):
                        yield _records(file, members[WARC_MEMBER][0], lines[first:first + 256], payloads)

    schema = ("number long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")
    spread = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(spread, "path").mapInArrow(read, schema)


def _records(file: pa.NativeFile, start: int, lines: list[str], payloads: bool) -> pa.RecordBatch:
    rows = []
    for entry in map(json.loads, lines):
        record = gzip.decompress(file.read_at(entry["length"], start + entry["offset"]))
        head, _, block = record.partition(b"\r\n\r\n")
        head = head.decode()
        http, _, payload = block[:int(_header(head, "Content-Length"))].partition(b"\r\n\r\n")
        digest = base64.b32decode(_header(head, "WARC-Payload-Digest").removeprefix("sha1:"))
        kind, refers_to = _header(head, "WARC-Type"), _header(head, "WARC-Refers-To")
        if kind == "response" and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"record {entry['id']}: the payload doesn't match its digest")
        rows.append((int(_header(head, "WARC-Record-ID")[10:-1]), _header(head, "WARC-Target-URI"), kind,
                     int(refers_to[10:-1]) if refers_to else None, int(_header(http.decode(), "Content-Length")),
                     digest.hex(), payload if payloads and kind == "response" else None))
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["number", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)
