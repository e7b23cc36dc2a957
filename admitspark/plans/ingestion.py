"""Named jobs over the request stream and the stored pages.

Each function takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame.  The message table is read as the two topics were
read from their earliest offset, with the declared message schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitspark.operators import extraction, fetch, html, pages, requests
from admitspark.schemas import ROUTE_APPLICANTS, ROUTE_CUTOFFS, ROUTE_PLACED
from admitspark.session import scratch_path
from admitspark.sources.tables import read_table

# URL prefix of the admissions site's result pages for the planned year.
DEFAULT_BASE = "https://example.invalid/2024/"


def decode_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into typed request fields, with a corrupt flag."""
    decoded = requests.decode_requests(read_table(spark, root, "request_messages"))
    return decoded.select(*requests.MESSAGE_KEY, *requests.DECODED_FIELDS, "corrupt")


def _routed(spark: SparkSession, root: str) -> DataFrame:
    return requests.route_requests(requests.decode_requests(read_table(spark, root, "request_messages")))


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every message with the handler it goes to."""
    return _routed(spark, root).select(*requests.MESSAGE_KEY, "tipo", "link", "fase", "route")


def dedup_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery of each distinct message, with its copy count."""
    return requests.dedup_request_stream(read_table(spark, root, "request_messages"))


def plan_requests(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    """All page requests of the year planned from the course catalogue."""
    return requests.plan_requests(read_table(spark, root, "course_catalog"), base)


def encode_requests(spark: SparkSession, root: str, base: str = DEFAULT_BASE) -> DataFrame:
    """The JSON message value of every planned request."""
    return requests.encode_requests(plan_requests(spark, root, base))


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Courses in the catalogue or on the request stream but not both."""
    return requests.catalog_drift(read_table(spark, root, "course_catalog"),
                                  requests.decode_requests(read_table(spark, root, "request_messages")))


def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """The current page per request identity."""
    return pages.latest_pages(read_table(spark, root, "fetched_pages"))


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored response of every routed message."""
    return pages.fetch_pages(_routed(spark, root), read_table(spark, root, "fetched_pages"))


def refetch_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests still lacking a good page, with the reason."""
    return pages.refetch_requests(_routed(spark, root), read_table(spark, root, "fetched_pages"))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per route and phase: requests with a good page, a failure or no attempt."""
    return pages.crawl_coverage(_routed(spark, root), read_table(spark, root, "fetched_pages"))


def retry_failed_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of up to three replayed fetch rounds per request."""
    return pages.retry_failed_fetches(_routed(spark, root), read_table(spark, root, "fetched_pages"))


def live_fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt at every routed request, asked of the recorded site and stored first."""
    attempts = fetch.fetch_with_retries(spark, _routed(spark, root), scratch_path(spark, "attempts"),
                                        fetch.recorded_site(read_table(spark, root, "site_responses")))
    return attempts.select(
        F.col("request_link").alias("link"), "form_body", "attempt", "method", "status", "html", "error",
        F.coalesce(F.col("status") == pages.OK_STATUS, F.lit(False)).alias("ok"))


def html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cell texts of the first table of every good page."""
    return html.html_table_rows(read_table(spark, root, "fetched_pages"))


def _joined(spark: SparkSession, root: str, route: str) -> DataFrame:
    return extraction.responses_with_tables(_routed(spark, root),
                                            read_table(spark, root, "fetched_pages"), (route,))


def extract_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Raw cut-off rows extracted from the fetched cut-off pages."""
    return extraction.extract_cutoffs(_joined(spark, root, ROUTE_CUTOFFS))


def extract_placed(spark: SparkSession, root: str) -> DataFrame:
    """Raw placed rows extracted from the fetched placement pages."""
    return extraction.extract_placed(_joined(spark, root, ROUTE_PLACED))


def extract_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Raw application rows extracted from the fetched applicant pages."""
    return extraction.extract_applicants(_joined(spark, root, ROUTE_APPLICANTS))


def quarantine_failures(spark: SparkSession, root: str) -> DataFrame:
    """Messages that failed to decode, fetch or parse, at their first failing stage."""
    routed = _routed(spark, root)
    return extraction.quarantine_failures(routed, read_table(spark, root, "fetched_pages"))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per topic and failing stage."""
    return extraction.dead_letter_summary(quarantine_failures(spark, root))


def refresh_applicant_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw applicant rows rebuilt from the latest page of each request link."""
    return extraction.refresh_applicant_rows(_routed(spark, root),
                                             read_table(spark, root, "fetched_pages"))
