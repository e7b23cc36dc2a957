"""Length-delimited binary records in files of their own, with a separate offset index.

A record is framed as its length (8 bytes), a masked CRC-32C of the length, the
content, and a masked CRC-32C of the content; all numbers are little-endian.
Tools that read such frames need no index.  The index is a Parquet table with a
row per record, so records can be read in any order, and it also commits the
files: what an abandoned task has written is in no index and is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from admitspark.tasks import ship_with_tasks

POLYNOMIAL = 0x82F63B78        # CRC-32C, lowest bit first
MASK_DELTA = 0xA282EAD8        # added to a rotated checksum, so checksums of checksums stay sound
FRAME = 16                     # bytes around a record's content
BLOCK = 1024
RUN_BYTES = 4 * 1024 ** 2      # neighbouring records are read together up to this size
BATCH_ROWS = 4096
TASK_BYTES = 64 * 1024 ** 2    # about what a task reads

_tables: list[np.ndarray] = []


def _advance_table() -> np.ndarray:
    """[k, b]: the checksum register after byte ``b`` and ``k`` zero bytes."""
    if not _tables:
        first = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            first = np.where(first & 1, first >> 1 ^ np.uint32(POLYNOMIAL), first >> 1)
        table = np.empty((BLOCK, 256), dtype=np.uint32)
        table[0] = first
        for k in range(1, BLOCK):
            table[k] = table[k - 1] >> 8 ^ first[table[k - 1] & 0xFF]
        _tables.append(table)
    return _tables[0]


def crc32c(data: bytes) -> int:
    """CRC-32C of ``data``, a block of bytes at a time."""
    table = _advance_table()
    content = np.frombuffer(data, dtype=np.uint8)
    register = 0xFFFFFFFF
    at = 0
    while len(content) - at >= 4:
        part = content[at:at + BLOCK].copy()
        part[:4] ^= np.frombuffer(struct.pack("<I", register), dtype=np.uint8)
        register = int(np.bitwise_xor.reduce(table[np.arange(len(part) - 1, -1, -1), part]))
        at += len(part)
    for byte in content[at:].tolist():
        register = register >> 8 ^ int(table[0, (register ^ byte) & 0xFF])
    return register ^ 0xFFFFFFFF


def masked(checksum: int) -> int:
    return ((checksum >> 15 | checksum << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(content: bytes) -> bytes:
    """A record as it stands in a file."""
    length = struct.pack("<Q", len(content))
    return b"".join((length, struct.pack("<I", masked(crc32c(length))), content, struct.pack("<I", masked(crc32c(content)))))


def unframe(data: bytes, at: int) -> bytes:
    """The content of the record at ``data[at:]``; raises ValueError if a checksum doesn't match."""
    length, check = struct.unpack_from("<QI", data, at)
    if masked(crc32c(data[at:at + 8])) != check:
        raise ValueError("a record's length doesn't match its checksum")
    content = data[at + 12:at + 12 + length]
    if len(content) < length or masked(crc32c(content)) != struct.unpack_from("<I", data, at + 12 + length)[0]:
        raise ValueError("a record's content doesn't match its checksum")
    return content


Serialize = Callable[[pa.RecordBatch], Iterable[bytes]]


def write_records(rows: DataFrame, folder: str, key: str, serialize: Serialize, unit: int = 1) -> None:
    """Write a record per row, in ascending order of ``key``, to new files and an index under ``folder``.

    ``serialize`` turns a batch of rows into the content of each record.  The
    index counts a record's size in units of ``unit`` bytes.  Rows without a key
    come first, and rows with equal keys in any order; each has its record.
    """
    key_type = rows.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.records"
        out, offset, before = None, 0, 0
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                offsets, sizes, starts = [], [], []
                for content in serialize(batch):
                    out.write(frame(content))
                    offsets.append(offset)
                    sizes.append(len(content) // unit)
                    starts.append(before)
                    offset += len(content) + FRAME
                    before += sizes[-1]
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(offsets, pa.int64()),
                     pa.array([s * unit + FRAME for s in sizes], pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                    [key, "part", "file", "offset", "bytes", "start", "size"])
        finally:
            if out is not None:
                out.close()

    ordered = rows.repartitionByRange(key).sortWithinPartitions(key)
    schema = f"`{key}` {key_type}, part int, file string, offset long, bytes long, start long, size long"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder.rstrip('/')}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start`` counted over all files in order: the units of all records before."""
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    files = index.groupBy("part").agg(F.sum("size").alias("_size"))         # a row per file
    before = files.select("part", F.coalesce(F.sum("_size").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    start = (F.col("start") + F.col("_before")).alias("start")
    return index.join(before, "part").select(*[start if c == "start" else c for c in index.columns])


def read_records(spark: SparkSession, folder: str, seed: int | None = None,
                 decode: Callable[[list[bytes]], Iterable] | None = None, decoded_type: str = "binary") -> DataFrame:
    """The key, ``start``, ``size`` and content (``record``) of each record of an index.

    With a ``seed`` the records come in a random order that the seed decides;
    only the index is shuffled for that.  ``decode`` turns records into values of
    ``decoded_type`` where they are read.
    """
    index = read_index(spark, folder)
    key = index.columns[0]
    total = index.agg(F.sum("bytes")).first()[0] or 0
    order = ["part", "offset"] if seed is None else [F.xxhash64("part", "offset", F.lit(seed))]
    index = (index.repartitionByRange(1 + total // TASK_BYTES, *order).sortWithinPartitions(*order)
             .select(key, "file", "offset", "bytes", "start", "size"))

    arrow_type = to_arrow_type(DataType.fromDDL(decoded_type))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            files, offsets, sizes = (batch.column(c).to_pylist() for c in ("file", "offset", "bytes"))
            row = 0
            while row < len(files):
                last = row + 1
                while (last < len(files) and last - row < BATCH_ROWS and files[last] == files[row]
                       and offsets[last] == offsets[last - 1] + sizes[last - 1] and offsets[last] + sizes[last] - offsets[row] <= RUN_BYTES):
                    last += 1
                if files[row] != name:
                    if source is not None:
                        source.close()
                    name, source = files[row], store.open_input_file(f"{root}/{files[row]}")
                data = source.read_at(offsets[last - 1] + sizes[last - 1] - offsets[row], offsets[row])
                found = [unframe(data, offset - offsets[row]) for offset in offsets[row:last]]
                part = batch.slice(row, last - row)
                values = pa.array(found if decode is None else list(decode(found)), arrow_type)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in (key, "start", "size")] + [values], [key, "start", "size", "record"])
                row = last
        if source is not None:
            source.close()

    key_type = index.schema[key].dataType.simpleString()
    return index.mapInArrow(read, f"`{key}` {key_type}, start long, size long, record {decoded_type}")


ship_with_tasks(__name__)
