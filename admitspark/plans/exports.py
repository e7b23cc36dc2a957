"""Named jobs that write and read exports of the admissions tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitspark.operators import phases
from admitspark.plans.admissions import clean_applicants
from admitspark.schemas import CUTOFF_ROWS
from admitspark.session import scratch_path
from admitspark.sources.csv import csv_scan_schema, csv_scan_strings, csv_sink, csv_sink_nonempty

PLACED_EXPORT_COLUMNS = ["codigo_instituicao", "nome_instituicao", "codigo_curso", "nome_curso",
                         "nome", "fase"]


def csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the cleaned applications as a CSV export and read it back.

    Without ``target`` the export goes to a new folder under the session's
    checkpoint directory.
    """
    target = target or scratch_path(spark, "csv-export")
    csv_sink(clean_applicants(spark, root), target)
    return csv_scan_strings(spark, target)


def export_placed_phase(placed: DataFrame, fase: str, target: str) -> DataFrame:
    """Export one phase's placed rows unless there are none; read the path back.

    With no rows for ``fase`` the export already at ``target`` is left as it
    is, and the rows read back are its rows.
    """
    spark = placed.sparkSession
    csv_sink_nonempty(placed.where(F.col("fase") == F.lit(fase)), target, PLACED_EXPORT_COLUMNS)
    return csv_scan_strings(spark, target)


def sequence_export(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Number the rows of a multi-file cut-off export in file order.

    With ``multi_line`` off, large files are split across tasks and the
    numbering still follows file order.
    """
    text_columns = T.StructType([f for f in CUTOFF_ROWS.fields if f.name != "seq"])
    scanned = csv_scan_schema(spark, path, text_columns, multi_line)
    return phases.sequence_rows(scanned)
