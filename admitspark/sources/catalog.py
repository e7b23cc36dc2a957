"""Scanning a folder of course-catalogue exports.

Each export is a delimited text file: a few preamble lines of free text, a
header line, then one course per record.  The four catalogue columns are
picked by their exact titles, wherever they sit among the others.  Files are
read with Spark's binary-file source and decoded in the tasks, one file per
row, so files are spread over the cluster and none passes through the driver.
"""

from __future__ import annotations

import csv
import io
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from admitspark.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Titles of the catalogue columns in the export header, and our names for them.
CATALOG_TITLES = {
    "Código Instit.": "codigo_instit",
    "Código Curso": "codigo_curso",
    "Nome do Curso": "nome_curso",
    "Nome da Instituição": "nome_instituicao",
}

CATALOG_SCAN = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in CATALOG_TITLES.values()])


def decode_export(name: str, data: bytes, skip_rows: int, delimiter: str) -> list[tuple]:
    """Records of one export: (source_file, row_no, four catalogue columns)."""
    stream = io.StringIO(data.decode("utf-8"), newline="")
    for _ in range(skip_rows):
        stream.readline()
    reader = csv.reader(stream, delimiter=delimiter, quotechar='"', doublequote=True, strict=True)
    header = next(reader, None)
    if header is None:
        raise ValueError(f"{name}: no header line after {skip_rows} preamble lines")
    missing = [t for t in CATALOG_TITLES if t not in header]
    if missing:
        raise ValueError(f"{name}: header lacks {missing}")
    index = [header.index(t) for t in CATALOG_TITLES]
    rows = []
    for row_no, record in enumerate(reader, start=1):
        values = [record[i] if i < len(record) else "" for i in index]
        rows.append((name, row_no, *[v if v != "" else None for v in values]))
    return rows


def _decoder(skip_rows: int, delimiter: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                rows += decode_export(path.rsplit("/", 1)[-1], bytes(content), skip_rows, delimiter)
            yield pd.DataFrame(rows, columns=CATALOG_SCAN.fieldNames())
    return run


def catalog_scan(spark: SparkSession, path: str, skip_rows: int = 4, delimiter: str = ";",
                 glob: str | None = None) -> DataFrame:
    """Catalogue rows of every export under ``path``; a file lacking a title fails."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "content")
    return files.mapInPandas(_decoder(skip_rows, delimiter), CATALOG_SCAN)
