"""Web archives: exact round trips, repeated payloads, and readers that take only what they need."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from admitspark.llm import jobs, warc


def pages(spark):
    rows = [(1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/2 x", "<p>two</p>"), (3, None, "<p>one</p>"), (4, "http://b.example/", None),
            (5, "http://b.example/5", ""), (6, "http://b.example/6", "WARC/1.1\r\n\r\nä" * 40_000), (7, "http://b.example/7", "<p>one</p>")]
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, type string"), rows


def test_round_trip(spark, tmp_dir):
    table, rows = pages(spark)
    warc.register_warc(spark)
    warc.archive_rows(table).write.format("warc").mode("append").option("file_bytes", 300).save(f"file://{tmp_dir}/a")
    back = spark.read.format("warc").load(f"file://{tmp_dir}/a")
    found = {int(r.record_id.rpartition(":")[2]): r for r in back.collect()}
    texts = {i: (html or "").encode() for i, _, html in rows}
    last = {payload: i for i, payload in texts.items()}
    assert found.keys() == texts.keys()
    for i, payload in texts.items():
        r = found[i]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.type, r.refers_to) == (("response", None) if last[payload] == i else ("revisit", f"urn:page:{last[payload]}"))
        assert r.payload == (payload if r.type == "response" else None)
    assert found[2].target_uri == "http://a.example/2%20x" and found[3].target_uri is None
    files = list(Path(tmp_dir, "a").glob("*.warc.gz"))
    assert b"".join(gzip.decompress(f.read_bytes()) for f in files).count(b"WARC-Type: ") == 7


def test_headers_decide_before_payloads(spark, tmp_dir):
    table, _ = pages(spark)
    warc.register_warc(spark)
    warc.archive_rows(table, least_bytes=11).write.format("warc").mode("append").save(f"file://{tmp_dir}/b")
    back = spark.read.format("warc").option("payloads", "false").load(f"file://{tmp_dir}/b")
    assert back.where("type = 'revisit'").count() == 0              # every repeated payload is smaller
    few = back.where(F.col("target_uri").startswith("http://b.") & (F.col("payload_bytes") > 0))
    assert sorted((r.record_id, r.payload) for r in few.collect()) == [("urn:page:6", None), ("urn:page:7", None)]
    with open(next(Path(tmp_dir, "b").glob("*.warc.gz")), "rb") as raw:
        import pyarrow as pa
        blocks = [b for _, b in warc._members(pa.PythonFile(raw), lambda h: False)]
    assert blocks and not any(blocks)


def test_archives_from_elsewhere_and_empty_tables(spark, tmp_dir):
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n"
    Path(tmp_dir, "c").mkdir()
    Path(tmp_dir, "c", "one.warc.gz").write_bytes(gzip.compress(record) * 2)
    warc.register_warc(spark)
    assert [(r.record_id, r.payload) for r in spark.read.format("warc").load(f"file://{tmp_dir}/c").collect()] == [("urn:x:1", b"hi")] * 2
    table, _ = pages(spark)
    warc.archive_rows(table.limit(0)).write.format("warc").mode("append").save(f"file://{tmp_dir}/d")
    assert spark.read.format("warc").load(f"file://{tmp_dir}/d").count() == 0


def test_foreign_archives_in_any_packing(spark, tmp_dir):
    """Plain files, one gzip stream for all records, other digests and records without HTTP headers."""
    body = b"hi\r\n\r\nthere"
    def record(kind, name, block, digest):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>\r\nWARC-Payload-Digest: {digest}\r\n"
                f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + body
    data = (record("response", 1, http, "sha256:" + hashlib.sha256(body).hexdigest()) + record("resource", 2, body, "other:1")
            + record("response", 3, http, "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()))
    warc.register_warc(spark)
    for name, packed in (("plain.warc", data), ("whole.warc.gz", gzip.compress(data))):
        folder = Path(tmp_dir, name.partition(".")[0])
        folder.mkdir()
        (folder / name).write_bytes(packed)
        read = lambda **options: spark.read.format("warc").options(**options).load(f"file://{folder}")
        assert sorted((r.record_id, r.payload, r.payload_bytes) for r in read().collect()) == [(f"urn:x:{i}", body, len(body)) for i in (1, 2, 3)]
        assert sorted((r.record_id, r.payload, r.payload_bytes) for r in read(payloads="false").collect()) == [(f"urn:x:{i}", None, len(body)) for i in (1, 2, 3)]
        assert [r.record_id for r in read().where("type = 'resource'").collect()] == ["urn:x:2"]


def test_pages_without_an_id(spark, tmp_dir):
    rows = [(None, "u1", "<p>same</p>"), (4, "u2", "<p>same</p>"), (None, "u3", "<p>lone</p>"), (None, "u4", "<p>lone</p>")]
    warc.register_warc(spark)
    warc.archive_rows(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(f"file://{tmp_dir}/e")
    found = {r.target_uri: r for r in spark.read.format("warc").load(f"file://{tmp_dir}/e").collect()}
    assert [found[u].type for u in ("u1", "u2", "u3", "u4")] == ["revisit", "response", "response", "response"]
    assert found["u1"].refers_to == found["u2"].record_id == "urn:page:4"
    assert len({r.record_id for r in found.values()}) == 4


def test_archive_job(spark, data_dir, tmp_dir):
    """Each page of a folder of tables comes back with its digest, and repeats refer to the page with the largest id."""
    root = f"{data_dir}/sf0.001"
    table = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html").collect()
    texts = {r.page_id: (r.html or "").encode() for r in table}
    kept = {}
    for i, payload in sorted(texts.items()):
        kept[payload] = i
    found = {r.page_id: r for r in jobs.page_archive(spark, root).collect()}
    assert found.keys() == texts.keys()
    for i, payload in texts.items():
        refers = None if kept[payload] == i else kept[payload]
        assert (found[i].payload_bytes, found[i].refers_to) == (len(payload), refers)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
