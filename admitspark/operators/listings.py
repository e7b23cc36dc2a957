"""The site's result listings as tables: applications, placements and published cut-offs.

A listing is one page: applications and placements of a course in a phase, or
the cut-off grades of an institution.  Each page is parsed once; its link and
form say which course and phase it is for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitspark.functions import cast_option, parse_grade, strip_text, url_param
from admitspark.operators.html import page_tables
from admitspark.operators.pages import IDENTITY, OK_STATUS
from admitspark.schemas import FOOTER_LABEL, HEADER_LABEL, PHASE_SUFFIX

# Parts of a link that tell the kind of listing.
APPLICATIONS, PLACEMENTS, CUTOFFS = "listaser", "listacol", "listamin"
COURSE_CODES = ["codigo_instituicao", "codigo_curso"]
STUDENT = ["identificacao", "nome"]


def _code(source: Column, key: str) -> Column:
    return F.when(source.contains(f"{key}="), url_param(source, key))


def good_answers(responses: DataFrame) -> DataFrame:
    """The last good answer to each request; a request without one has no row.

    Only ids are grouped; each page is then read where it is stored.
    """
    last = (responses.where(F.col("status") == OK_STATUS).groupBy(*IDENTITY)
            .agg(F.max("response_id").alias("response_id")))
    return last.join(responses.select("response_id", "html"), on="response_id")


def listing_rows(responses: DataFrame) -> DataFrame:
    """The table rows of every good page, with the listing's kind, phase and codes."""
    pages = good_answers(responses)
    tables = page_tables(pages.select(F.col("response_id").alias("fetch_id"), "html"))
    source = F.coalesce("form_body", "request_link")
    phase = F.regexp_extract("request_link", r"col([0-9]+)lista", 1)
    about = responses.select(
        F.col("response_id").alias("fetch_id"), F.regexp_extract("request_link", f"({APPLICATIONS}|{PLACEMENTS}|{CUTOFFS})", 1).alias("kind"),
        F.when(phase != "", F.concat(phase, F.lit(PHASE_SUFFIX))).alias("fase"),
        _code(source, "CodEstab").alias("codigo_instituicao"), _code(source, "CodCurso").alias("codigo_curso"))
    return tables.select("fetch_id", F.explode("rows").alias("cells")).join(about, on="fetch_id").drop("fetch_id")


def _cells(listings: DataFrame, kind: str, least: int) -> DataFrame:
    return listings.where((F.col("kind") == kind) & (F.size("cells") >= least))


def _cell(i: int) -> Column:
    return strip_text(F.get(F.col("cells"), i))


def applications(listings: DataFrame) -> DataFrame:
    """Rows of the applicant listings; headers and footers are still among them."""
    return _cells(listings, APPLICATIONS, 5).select(
        "fase", *COURSE_CODES, _cell(1).alias("identificacao"), _cell(2).alias("nome"),
        cast_option(_cell(4)).alias("opcao"), parse_grade(_cell(3)).alias("nota"))


def placements(listings: DataFrame) -> DataFrame:
    """Rows of the placement listings; headers and footers are still among them."""
    return _cells(listings, PLACEMENTS, 2).select(
        "fase", *COURSE_CODES, _cell(0).alias("identificacao"), _cell(1).alias("nome"))


def published_cutoffs(listings: DataFrame) -> DataFrame:
    """Rows of the cut-off listings with their grade as a number."""
    return _cells(listings, CUTOFFS, 4).select(
        "fase", "codigo_instituicao", _cell(0).alias("codigo_curso"), parse_grade(_cell(3)).alias("nota_publicada"))


def real_students(rows: DataFrame) -> DataFrame:
    """Complete rows, without the header and footer of each page."""
    return rows.dropna().where(~F.col("nome").isin(HEADER_LABEL, FOOTER_LABEL))


def audit_cutoffs(published: DataFrame, applied: DataFrame, placed: DataFrame) -> DataFrame:
    """Each published cut-off beside the lowest grade among the students placed on the course.

    A student placed is found among the course's applicants by number and name.
    ``confere`` says whether both grades are equal, or both missing.
    """
    key = ["fase", *COURSE_CODES]
    lowest = (applied.join(placed.select(*key, *STUDENT).distinct(), on=[*key, *STUDENT], how="left_semi")
              .groupBy(*key).agg(F.min("nota").alias("nota_calculada")))
    return published.join(lowest, on=key, how="left").select(
        *key, "nota_publicada", "nota_calculada", F.col("nota_publicada").eqNullSafe(F.col("nota_calculada")).alias("confere"))
