"""Web archives (WARC 1.1) as a Spark data source, with revisit records for repeated payloads.

Every record is a gzip member of its own whose header tells the member's
length, so a reader looks at a record's headers and steps over payloads that
nobody asked for.  Tasks write files of their own under unique names; a file
counts once it is listed in the archive's manifest, which the driver writes
when all tasks are done, so repeated tasks leave nothing in the archive.

    pages.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("type = 'response'")

Archives from elsewhere, packed in other ways or plain, are read from their
start to their end.  With the option ``payloads`` set to false, payloads are
neither unpacked nor checked.

Folders can be in any file system that PyArrow opens.  A file is read by one
task; the writer starts a new one after ``file_bytes`` (default 64 MB).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

from admitspark.llm.tables import stored
from admitspark.tasks import ship_with_tasks

RESPONSE, REVISIT = "response", "revisit"
SCHEMA = ("record_id string, type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
NAMES = [part.split()[0] for part in SCHEMA.split(", ")]
HEADERS = {"record_id": "WARC-Record-ID", "type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest-"
FILE_BYTES = 64 * 1024 ** 2
BATCH_BYTES = 8 * 1024 ** 2
HEAD, ALL = 1, 2                # how much of a record's block a reader unpacks
HTTP_TYPES = ("response", "revisit", "request")     # records whose block starts with HTTP headers
GZIP_MARK = b"\x1f\x8b"
GZIP_HEAD = "<4sIBBH2sHII"      # fixed head, then the 'sl' field with both lengths


def _safe(value: str) -> str:
    """A header value on one line: control characters and spaces percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f%]", lambda m: m[0] if m[0] == "%" else f"%{ord(m[0]):02X}", value)


def base32_digest(digest: bytes) -> str:
    """A SHA-1 digest in upper-case base32, as archives write it."""
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return base32_digest(hashlib.sha1(payload).digest())


def _record(row, date: str) -> bytes:
    """One archive record, uncompressed."""
    payload = row.payload
    payload = b"" if payload is None else payload.encode() if isinstance(payload, str) else bytes(payload)
    revisit = row.refers_to is not None
    digest, size = (base32_digest(bytes.fromhex(row.payload_sha1)), row.payload_bytes) if revisit else (payload_digest(payload), len(payload))
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": REVISIT if revisit else RESPONSE, "WARC-Record-ID": f"<{_safe(row.record_id or f'urn:uuid:{uuid.uuid4()}')}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if row.target_uri is not None:
        head["WARC-Target-URI"] = _safe(row.target_uri)
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{_safe(row.refers_to)}>"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    """A gzip member that tells its own length ahead of its content."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    length = struct.calcsize(GZIP_HEAD) + len(body) + 8
    head = struct.pack(GZIP_HEAD, b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, length, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceWriter):
    """Writes each task's records to files of its own and lists them when the job is done."""

    def __init__(self, options: dict[str, str]):
        self.path, self.limit = options["path"], int(options.get("file_bytes", FILE_BYTES))
        self.date = options.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        files, out = [], None
        try:
            for row in iterator:
                if out is None or out.tell() >= self.limit:
                    if out is not None:
                        out.close()
                    files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{files[-1]}", compression=None)
                out.write(_member(_record(row, self.date)))
        finally:
            if out is not None:
                out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed job stay unlisted, so no reader sees them."""


@dataclass
class ArchiveFile(InputPartition):
    path: str


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _told_length(start: bytes) -> int | None:
    """The length of a gzip member, if its header tells it."""
    if len(start) >= struct.calcsize(GZIP_HEAD) and start[3] & 4 and start[12:14] == b"sl":
        return struct.unpack_from(GZIP_HEAD, start)[7]
    return None


def _members(source, wanted: Callable[[dict[str, str]], int]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(headers, block) of each record in members that tell their length.

    ``wanted(headers)`` decides how much of the block is unpacked: nothing,
    which gives None, at least its ``HEAD`` up to an empty line, or ``ALL``.
    """
    at, size = 0, source.size()
    while at < size:
        source.seek(at)
        start = source.read(16384)
        told = _told_length(start)
        if told is None:
            raise ValueError("a member of the archive doesn't tell its length, as those before it do")
        unpack = zlib.decompressobj(31)
        text = unpack.decompress(start, 65536)

        def more() -> bytes:
            chunk = unpack.unconsumed_tail or source.read(1 << 20)
            if not chunk:
                raise ValueError("the archive ends within a record")
            return unpack.decompress(chunk, 1 << 20)

        while b"\r\n\r\n" not in text and not unpack.eof:
            text += more()
        head, _, rest = text.partition(b"\r\n\r\n")
        found = _headers(head)
        much, parts = wanted(found), [rest]
        while much and not unpack.eof and (much == ALL or b"\r\n\r\n" not in parts[0]):
            if much == ALL:
                parts.append(more())
            else:
                parts[0] += more()
        yield found, b"".join(parts)[:int(found.get("content-length", 0))] if much else None
        at += told


def _streamed(source, wanted: Callable[[dict[str, str]], int]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """As ``_members``, for records that follow each other in any other way; blocks are whole or None."""
    while line := source.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := source.readline()).strip():
            head.append(line)
        found = _headers(b"".join(head))
        length = int(found.get("content-length", 0))
        if not wanted(found):
            source.seek(length, io.SEEK_CUR)
            yield found, None
            continue
        block = source.read(length)
        if len(block) < length:
            raise ValueError("the archive ends within a record")
        yield found, block


def _records(source, wanted: Callable[[dict[str, str]], int]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """(headers, block) of each record of a file, packed or plain."""
    start = source.read(struct.calcsize(GZIP_HEAD))
    source.seek(0)
    if _told_length(start) is not None and start[:2] == GZIP_MARK:
        return _members(source, wanted)
    return _streamed(gzip.GzipFile(fileobj=source) if start[:2] == GZIP_MARK else io.BufferedReader(source), wanted)


def _contradicts(payload: bytes, digest: str) -> bool:
    """Whether a digest header names a known algorithm and another payload."""
    name, _, value = digest.partition(":")
    if name.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return False
    found = hashlib.new(name.lower(), payload).digest()
    return value.rstrip("=").lower() not in (found.hex(), base64.b32encode(found).decode().rstrip("=").lower())


class WarcReader(DataSourceReader):
    """Plans a task per file and reads only the records and payloads that a query needs."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.filters: list[tuple[str, str, tuple[str, ...]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take comparisons of header columns; Spark applies the others."""
        for f in filters:
            column = getattr(f, "attribute", ("",))[0]
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo) and isinstance(f.value, str):
                self.filters.append(("is", column, (f.value,)))
            elif isinstance(f, In) and all(isinstance(v, str) for v in f.value):
                self.filters.append(("is", column, tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.filters.append(("starts", column, (f.value,)))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = [f.path for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File]
        lists = [f for f in found if f.rpartition("/")[2].startswith(MANIFEST)]
        if not lists:           # an archive from elsewhere
            return [ArchiveFile(f) for f in sorted(found) if f.endswith((".warc.gz", ".warc"))]
        names = [name for f in lists for name in json.loads(store.open_input_file(f).read())]
        return [ArchiveFile(f"{root}/{name}") for name in sorted(names)]

    def _columns(self, head: dict[str, str]) -> dict[str, str | None]:
        row = {c: head.get(h.lower()) for c, h in HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        return row

    def _keeps(self, row: dict[str, str | None]) -> bool:
        return all(row[c] is not None and (row[c] in v if kind == "is" else row[c].startswith(v))
                   for kind, c, v in self.filters)

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:       # Spark's stand-in for an archive without files
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in NAMES])
        rows, held = [], 0
        much = ALL if self.payloads else HEAD
        with store.open_input_file(partition.path) as source:
            for head, block in _records(source, lambda h: much if self._keeps(self._columns(h)) else 0):
                if block is None:
                    continue
                row = self._columns(head)
                http, payload = b"", block
                if row["type"] in HTTP_TYPES:
                    http, _, payload = block.partition(b"\r\n\r\n")
                row["payload_bytes"] = int(head.get("content-length", 0)) - (len(block) - len(payload))
                if row["type"] == REVISIT:
                    row["payload_bytes"] = int(_headers(http).get("content-length") or len(payload))
                elif self.payloads and _contradicts(payload, head.get("warc-payload-digest", "")):
                    raise ValueError(f"record {row['record_id']} of {partition.path} doesn't match its digest")
                row["payload"] = payload if self.payloads and row["type"] != REVISIT else None
                rows.append(row)
                held += len(row["payload"] or b"")
                if held >= BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """``format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write with mode 'append'")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_rows(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                 least_bytes: int = 0) -> DataFrame:
    """Rows for the writer, in which repeated payloads of at least ``least_bytes`` refer to one response.

    The response is the page with the largest id; the others carry no payload.
    A null payload is an empty one.  Record ids are ``urn:page:`` and the id;
    pages without one get a random ``urn:uuid:`` when written.
    Only payloads that repeat are looked up, by their digest.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("target_uri"), payload.alias("payload"),
                        F.sha1(payload).alias("_sha1"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = stored(rows.where(F.col("payload_bytes") >= least_bytes).groupBy("_sha1")
                      .agg(F.max("_id").alias("_kept"), F.count("*").alias("_n")).where("_n > 1").select("_sha1", "_kept"), "repeated")
    rows = rows.join(repeated, "_sha1", "left")
    revisit = F.col("_kept").isNotNull() & ~F.col("_kept").eqNullSafe(F.col("_id")) & (F.col("payload_bytes") >= least_bytes)
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return rows.select(urn("_id").alias("record_id"), "target_uri", F.when(revisit, urn("_kept")).alias("refers_to"),
                       F.col("_sha1").alias("payload_sha1"), "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


ship_with_tasks(__name__)
