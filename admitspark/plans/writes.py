"""Jobs that store their result and report what they removed.

Each writes its table once and gathers its counts with an ``Observation``
during that same write, so reporting costs no second pass over the data.
Cleaned tables are partitioned by phase, so reads of one phase skip the
others' files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from admitspark.operators import analytics, cleaning, phases
from admitspark.schemas import FOOTER_LABEL, HEADER_LABEL, PLACEHOLDER_LABEL
from admitspark.sources.csv import csv_sink
from admitspark.sources.placed_exports import EXPORT, read_placed_exports

# Cleaned tables are stored one folder per admission phase.
PARTITION_BY = ("fase",)
FOLDERS_AT_ONCE = 8
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _write_partitioned(table: DataFrame, path: str, partition_by) -> None:
    """Store a table in folders named after its columns' values.

    Folder names can't tell an empty text from NULL, so the columns stay in the
    files too and the folders use copies, named ``<column>_pasta``.  Each task
    keeps a file open for up to ``FOLDERS_AT_ONCE`` folders, and sorts its rows
    by folder only if it meets more.
    """
    for name in partition_by:
        table = table.withColumn(f"{name}_pasta", F.col(name))
    conf = table.sparkSession.conf
    before = conf.get(OPEN_FILES, "0")
    conf.set(OPEN_FILES, str(FOLDERS_AT_ONCE))
    try:
        table.write.mode("overwrite").partitionBy(*[f"{name}_pasta" for name in partition_by]).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def write_clean_applicants(raw: DataFrame, path: str, partition_by=PARTITION_BY) -> dict:
    """Store the cleaned applications; return header and NULL-name rows removed."""
    seen = Observation("clean_applicants")
    nome = F.col("nome")
    observed = raw.observe(seen, F.count_if(nome == F.lit(HEADER_LABEL)).alias("header_rows"),
                           F.count_if(nome.isNull()).alias("null_name_rows"),
                           F.count(F.lit(1)).alias("input_rows"))
    _write_partitioned(cleaning.clean_applicants(observed), path, partition_by)
    return seen.get


def write_clean_placed(raw: DataFrame, path: str, only_footer: bool = False,
                       partition_by=PARTITION_BY) -> dict:
    """Store the cleaned placements; return header, footer and placeholder counts.

    Footers are counted among the rows that survive relabelling, which are
    exactly the footers cleaning drops.
    """
    seen_raw = Observation("placed_raw")
    seen_marked = Observation("placed_marked")
    nome = F.col("nome")
    observed = raw.observe(seen_raw, F.count_if(nome == F.lit(HEADER_LABEL)).alias("header_rows"),
                           F.count_if(nome.isNull()).alias("null_name_rows"))
    kept = cleaning.drop_header_rows(observed).select(*cleaning.PLACED_COLUMNS)
    marked = cleaning.mark_empty_groups(kept, only_footer=only_footer).observe(
        seen_marked, F.count_if(nome == F.lit(FOOTER_LABEL)).alias("footer_rows"),
        F.count_if(nome == F.lit(PLACEHOLDER_LABEL)).alias("placeholder_rows"))
    _write_partitioned(cleaning.drop_footer_rows(marked).select(*cleaning.PLACED_COLUMNS), path, partition_by)
    return {**seen_raw.get, **seen_marked.get}


def write_phased_cutoffs(spark: SparkSession, source: str, target: str) -> None:
    """Recover the phases of the cut-off rows at ``source`` into a new table at ``target``.

    Refuses to write over its own input.
    """
    def norm(p: str) -> str:
        return os.path.normpath(p.replace("file:", "")).rstrip("/")
    if norm(source) == norm(target):
        raise ValueError("the phased table must go to a new path, not over its input")
    phases.assign_phase(spark.read.parquet(source)).write.mode("errorifexists").parquet(target)


def write_clean_cutoffs(phased: DataFrame, path: str, partition_by=PARTITION_BY) -> None:
    """Store the cleaned cut-off table."""
    _write_partitioned(cleaning.clean_cutoffs(phased), path, partition_by)


def write_course_statistics_csv(applicants: DataFrame, placed: DataFrame, path: str) -> None:
    """Store the course statistics as a CSV export with a header."""
    csv_sink(analytics.course_statistics(applicants, placed), path)


def write_placement_option(placed: DataFrame, applicants: DataFrame, path: str) -> None:
    """Store the placement option table."""
    analytics.placement_option(placed, applicants).write.mode("overwrite").parquet(path)


def write_first_choice_vs_placement(placed: DataFrame, applicants: DataFrame, path: str) -> None:
    """Store the first-choice comparison table."""
    options = analytics.placement_option_weighted(placed, applicants)
    analytics.first_choice_vs_placement(options, applicants).write.mode("overwrite").parquet(path)


def write_clean_placed_exports(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Clean the placement exports in ``folder`` into a table at ``path``.

    Returns the rejected exports (``export``, ``faltam``), also stored at
    ``<path>_rejeitados``.  Without a usable export no table is written.
    """
    rows, rejected = read_placed_exports(spark, folder)
    if rows is not None:
        cleaning.clean_placed_exports(rows, EXPORT).write.mode("overwrite").parquet(path)
    report = spark.createDataFrame(list(rejected.items()), "export string, faltam array<string>")
    report.write.mode("overwrite").parquet(f"{path}_rejeitados")
    return report
