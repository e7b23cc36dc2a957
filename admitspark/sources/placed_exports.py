"""Raw placement exports, whose headers differ in spelling and column order.

Each export is a folder (or file) with a header of its own.  The student column
is known by its title without surrounding spaces and letter case; the others
need their exact titles.  An export that lacks a column is set aside, with the
missing titles, and the others are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitspark.functions import nullif_empty
from admitspark.operators.cleaning import PLACED_COLUMNS, conform_columns
from admitspark.sources.csv import csv_scan_strings, header_columns

EXPORT = "_export"


def list_exports(spark: SparkSession, folder: str) -> list[str]:
    """The exports in ``folder``, by name; hidden entries are none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(e.getPath().toString() for e in entries if not e.getPath().getName().startswith(("_", ".")))


def missing_titles(titles: list[str]) -> list[str]:
    """The needed columns that a header lacks."""
    found = {"nome" if t.strip().lower() == "nome" else t for t in titles}
    return [c for c in PLACED_COLUMNS if c not in found]


def read_placed_exports(spark: SparkSession, folder: str) -> tuple[DataFrame | None, dict[str, list[str]]]:
    """(rows of the usable exports, missing titles of the others by path).

    Rows have the placed columns first, then the exports' further columns and
    ``_export``.  Empty fields are NULL.  Without a usable export there are no
    rows to return, but None.
    """
    tables, rejected = [], {}
    for path in list_exports(spark, folder):
        missing = missing_titles(header_columns(spark, path))
        if missing:
            rejected[path] = missing
            continue
        table = conform_columns(csv_scan_strings(spark, path), ["nome"])
        further = [c for c in table.columns if c not in PLACED_COLUMNS]
        tables.append(table.select(*[nullif_empty(F.col(f"`{c}`")).alias(c) for c in PLACED_COLUMNS + further], F.lit(path).alias(EXPORT)))
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables) if tables else None), rejected
