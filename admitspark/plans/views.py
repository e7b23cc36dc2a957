"""Temporary views for SQL users over a folder of admissions tables.

``register_views`` names the raw tables and the cleaned and derived ones, so
analysts can write ``spark.sql("SELECT ... FROM clean_placed ...")``; every
view is the lazy plan of its job, so SQL over it gets the same pushdown and
pruning as the DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from admitspark.operators.html import register_sql_functions
from admitspark.plans import admissions, ingestion
from admitspark.schemas import TABLES
from admitspark.sources.tables import read_table

DERIVED = {
    "clean_applicants": admissions.clean_applicants,
    "clean_placed": admissions.clean_placed,
    "clean_cutoffs": admissions.clean_cutoffs,
    "cutoff_grades": admissions.cutoff_grades_numeric,
    "placement_option": admissions.placement_option,
    "course_statistics": admissions.course_statistics,
    "course_statistics_by_phase": admissions.course_statistics_by_phase,
    "routed_requests": ingestion.route_requests,
    "latest_pages": ingestion.latest_pages,
}


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Register raw and derived tables as temporary views; return their names.

    Also registers the SQL table function ``html_table_rows``.
    """
    register_sql_functions(spark)
    names = []
    for name in TABLES:
        read_table(spark, root, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    for name, job in DERIVED.items():
        job(spark, root).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
