"""Named jobs over the site's answers: what the published listings say together.

Each function takes a session and the folder holding the Parquet tables.  Pages
are parsed once and the rows stored, since every job reads several listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitspark.operators import allocation, listings
from admitspark.sources.tables import read_table, store_step


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return store_step(listings.listing_rows(read_table(spark, root, "site_responses")), "listings")


def cutoff_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each published cut-off grade against the lowest grade among the students placed."""
    rows = _listings(spark, root)
    return listings.audit_cutoffs(listings.published_cutoffs(rows), listings.applications(rows), listings.placements(rows))


def placements_with_more_seats(spark: SparkSession, root: str) -> DataFrame:
    """Who would be placed where if every course had a tenth more seats."""
    rows = _listings(spark, root)
    applied = listings.real_students(listings.applications(rows))
    placed = listings.real_students(listings.placements(rows))
    return allocation.fair_allocation(allocation.best_applications(applied), allocation.more_seats(placed))
