"""Declared schemas and the literal values that make up the data contract.

Column names and literal values stay in Portuguese, as in the admissions
site's pages; function names are English.  Schemas are always declared and
never inferred inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four columns that identify a course.
COURSE = ["codigo_instituicao", "nome_instituicao", "codigo_curso", "nome_curso"]
# A course in one admission phase: the group used for placement lists.
COURSE_PHASE = COURSE + ["fase"]

# Labels written into or searched for in the data.
HEADER_LABEL = "Nome"                              # scraped table header cell
FOOTER_LABEL = "webmaster"                          # scraped page-footer row
PLACEHOLDER_LABEL = "SEM REGISTOS DE COLOCAÇÃO"     # "no placement records"
GRADE_MARKER = "a)"                                 # cut-off grade not available
GRADE_MARKER_LABEL = "NÃO DISPONÍVEL"               # what the marker becomes
PHASE_MARKER_CODE = "0140"                          # institution listed first in each phase
CODE_WIDTH = 4                                      # institution codes have four characters

# Admission phases of the year and their label, '<n>ª fase'.
PHASES = (1, 2, 3)
PHASE_SUFFIX = "ª fase"

# Message-bus topics of the two request kinds.
TOPIC_INSTITUTIONS = "instituicoes_cursos"
TOPIC_COURSES = "colocados_candidatos"

# Request kinds on the course topic, and the routes a message can take.
KIND_PLACED = "colocados"
KIND_APPLICANTS = "candidatos"
ROUTE_CUTOFFS = "cutoffs"
ROUTE_PLACED = "placed"
ROUTE_APPLICANTS = "applicants"
ROUTE_IGNORED = "ignored"
ROUTE_DEAD = "dead_letter"
FETCH_ROUTES = (ROUTE_CUTOFFS, ROUTE_PLACED, ROUTE_APPLICANTS)

# Fixed form fields of the placed-list POST request.
FORM_RESULT_CODE = 11
FORM_SEARCH = "Continuar"

# Page templates of the admissions site, after a base URL ending in '/'.
CUTOFF_TEMPLATE = "col{fase}listamin.asp?CodR=11&CodEstab={CodEstab}"
PLACED_TEMPLATE = "col{fase}listacol.asp"
APPLICANT_TEMPLATE = ("col{fase}listaser.asp?CodEstab={CodEstab}&CodCurso={CodCurso}"
                      "&ids=1&ide=10000&Mx=10000")

_S = T.StringType()

COURSE_CATALOG = T.StructType([
    T.StructField("source_file", _S), T.StructField("row_no", T.IntegerType()),
    T.StructField("codigo_instit", _S), T.StructField("codigo_curso", _S),
    T.StructField("nome_curso", _S), T.StructField("nome_instituicao", _S),
    T.StructField("grau", _S), T.StructField("vagas_iniciais", _S),
])

REQUEST_MESSAGES = T.StructType([
    T.StructField("topic", _S), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("value", T.BinaryType()),
    T.StructField("published_at", T.TimestampType()),
])

FETCHED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("request_link", _S),
    T.StructField("method", _S), T.StructField("form_body", _S),
    T.StructField("status", T.IntegerType()), T.StructField("html", _S),
    T.StructField("error", _S), T.StructField("fetched_at", T.TimestampType()),
])

CUTOFF_ROWS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("codigo_instituicao", _S),
    T.StructField("nome_faculdade", _S), T.StructField("codigo_curso", _S),
    T.StructField("nome_curso", _S), T.StructField("nota_ultimo_colocado", _S),
])

APPLICANT_ROWS = T.StructType(
    [T.StructField(c, _S) for c in COURSE + ["nome", "opcao", "fase"]])

PLACED_ROWS = T.StructType([T.StructField(c, _S) for c in COURSE + ["nome", "fase"]])

FILE_BLOBS = T.StructType([
    T.StructField("path", _S), T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])

SIGNATURE_MANIFEST = T.StructType([
    T.StructField("entry_no", T.LongType()), T.StructField("path", _S),
    T.StructField("assinatura", _S),
])

# Successive answers of the site to a request, in the order of response_id.
SITE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("request_link", _S),
    T.StructField("method", _S), T.StructField("form_body", _S),
    T.StructField("delay_ms", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("html", _S), T.StructField("error", _S),
])

# Decoded request message: the JSON value of both topics in one shape.
REQUEST_VALUE = T.StructType([
    T.StructField("tipo", _S), T.StructField("link", _S), T.StructField("fase", _S),
    T.StructField("dados", T.StructType([
        T.StructField("CodCurso", _S), T.StructField("CodEstab", _S),
        T.StructField("CodR", _S), T.StructField("search", _S),
    ])),
    T.StructField("nome_curso", _S), T.StructField("nome_instituicao", _S),
])

TABLES = {
    "course_catalog": COURSE_CATALOG,
    "request_messages": REQUEST_MESSAGES,
    "fetched_pages": FETCHED_PAGES,
    "cutoff_rows": CUTOFF_ROWS,
    "applicant_rows": APPLICANT_ROWS,
    "placed_rows": PLACED_ROWS,
    "file_blobs": FILE_BLOBS,
    "signature_manifest": SIGNATURE_MANIFEST,
    "site_responses": SITE_RESPONSES,
}
