"""Page requests: planning from the catalogue, encoding, decoding and routing.

A request is one page of the admissions site to fetch: a cut-off list per
institution and phase, and a placed list (form POST) and an applicant list
(GET) per course and phase.  Requests travel as JSON message values on two
topics; decoding uses one declared schema for both topics, so the same code
serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitspark.functions import format_code
from admitspark.operators import cleaning
from admitspark.schemas import (
    APPLICANT_TEMPLATE, CUTOFF_TEMPLATE, FORM_RESULT_CODE, FORM_SEARCH, KIND_APPLICANTS,
    KIND_PLACED, PHASE_SUFFIX, PHASES, PLACED_TEMPLATE, REQUEST_VALUE, ROUTE_APPLICANTS,
    ROUTE_CUTOFFS, ROUTE_DEAD, ROUTE_IGNORED, ROUTE_PLACED, TOPIC_COURSES, TOPIC_INSTITUTIONS,
)

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
DECODED_FIELDS = ["tipo", "link", "fase", "cod_curso", "cod_estab", "cod_r", "search",
                  "nome_curso", "nome_instituicao"]
# What Spark's JSON reader yields for a bare NaN token read into a string field.
_BARE_NAN = '"NaN"'


def render_template(template: str, **cols) -> F.Column:
    """Fill ``{name}`` slots of a URL template with columns; no escaping."""
    parts, rest = [], template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(cols[name])
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


# Quoted texts, whose content is no token, and the non-numbers beside NaN that Spark's JSON reader lets pass.
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INFINITE = r"INF|Infinity"


def _no_nan(c: F.Column) -> F.Column:
    return F.when(c != F.lit(_BARE_NAN), c)


def _has_infinity(text: F.Column) -> F.Column:
    """Whether JSON text holds an infinite number, which no JSON value is."""
    return F.when(text.rlike(_INFINITE), F.regexp_replace(text, _QUOTED, "").rlike(_INFINITE)).otherwise(F.lit(False))


def _code_text(code: F.Column, form: F.Column, key: str) -> F.Column:
    """A code as text: that of a JSON number is its whole part in plain digits, a quoted one stays as it is."""
    number = form.rlike(rf'"{key}"\s*:\s*-?[0-9]') & code.rlike(r"[.eE]")
    whole = F.coalesce(code.try_cast("decimal(38,6)").try_cast("decimal(32,0)").cast("string"), code)
    return F.when(number, whole).otherwise(code)


def decode_requests(messages: DataFrame) -> DataFrame:
    """Decode each message value into typed request fields.

    ``corrupt`` is true when the value is NULL, not valid UTF-8 or not one
    well-formed JSON object (text after the object counts as corrupt); all
    fields are then NULL.  A bare NaN counts
    as NULL, an infinite number is no JSON; a numeric code becomes its whole part as text.  A ``dados`` that is not
    an object gives NULL fields but leaves the message well formed.
    """
    strict = {"allowSingleQuotes": "false"}
    text = F.col("value").cast("string")
    outer = T.StructType([T.StructField(f.name, T.StringType()) for f in REQUEST_VALUE.fields])
    parsed = F.from_json(text, outer, strict)
    # As the only element of an array, the text must be one whole object and nothing else.
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    staged = messages.select(
        *messages.columns,
        parsed.withField("dados", F.from_json(parsed["dados"], REQUEST_VALUE["dados"].dataType, strict)).alias("_j"),
        parsed["dados"].alias("_form"), F.is_valid_utf8(text).alias("_utf8"),
        (F.coalesce(F.size(objects) == 1, F.lit(False)) & ~_has_infinity(text)).alias("_one"))
    corrupt = F.col("value").isNull() | ~F.col("_utf8") | ~F.col("_one")
    ok = ~corrupt

    def field(path: str) -> F.Column:
        return F.when(ok, _no_nan(F.col(f"_j.{path}")))

    decoded = staged.select(
        *[c for c in messages.columns],
        field("tipo").alias("tipo"), field("link").alias("link"), field("fase").alias("fase"),
        _code_text(field("dados.CodCurso"), F.col("_form"), "CodCurso").alias("cod_curso"),
        _code_text(field("dados.CodEstab"), F.col("_form"), "CodEstab").alias("cod_estab"),
        field("dados.CodR").try_cast("double").try_cast("int").alias("cod_r"),
        field("dados.search").alias("search"),
        field("nome_curso").alias("nome_curso"),
        field("nome_instituicao").alias("nome_instituicao"),
        corrupt.alias("corrupt"))
    return decoded


def route_column() -> F.Column:
    """The handler of a decoded message: cutoffs, placed, applicants, ignored or dead_letter."""
    topic, tipo = F.col("topic"), F.col("tipo")
    route = (F.when(F.col("corrupt"), F.lit(ROUTE_DEAD))
             .when(topic == F.lit(TOPIC_INSTITUTIONS), F.lit(ROUTE_CUTOFFS))
             .when(topic == F.lit(TOPIC_COURSES),
                   F.when(tipo.isNull(), F.lit(ROUTE_DEAD))
                   .when(tipo == F.lit(KIND_PLACED), F.lit(ROUTE_PLACED))
                   .when(tipo == F.lit(KIND_APPLICANTS), F.lit(ROUTE_APPLICANTS))
                   .otherwise(F.lit(ROUTE_IGNORED)))
             .otherwise(F.lit(ROUTE_IGNORED)))
    fetchable = route.isin(ROUTE_CUTOFFS, ROUTE_PLACED, ROUTE_APPLICANTS)
    return F.when(fetchable & F.col("link").isNull(), F.lit(ROUTE_DEAD)).otherwise(route)


def route_requests(decoded: DataFrame) -> DataFrame:
    """Decoded messages with their route; all decoded columns are kept."""
    return decoded.withColumn("route", route_column())


# A message position (partition, offset) packed into one exact DECIMAL(38,0):
# the partition above 20 decimal digits that hold the offset shifted by 2^63
# to be non-negative, so the smallest position is a plain minimum.
_OFFSET_SPAN = "100000000000000000000"
_OFFSET_SHIFT = "9223372036854775808"


def dedup_request_stream(messages: DataFrame) -> DataFrame:
    """One row per set of redelivered copies (same topic and value bytes).

    The copy with the smallest (partition, offset) is kept and ``copies``
    counts the set.  The position is packed into one decimal, so the
    grouping is a hash aggregation combined map-side: a message redelivered
    very many times costs one partial row per task.
    """
    span, shift = F.lit(_OFFSET_SPAN).cast("decimal(38,0)"), F.lit(_OFFSET_SHIFT).cast("decimal(38,0)")
    position = (F.col("kafka_partition").cast("decimal(38,0)") * span
                + (F.col("kafka_offset").cast("decimal(38,0)") + shift))
    first = (messages.select("topic", "value", "published_at", position.alias("_pos"))
             .groupBy("topic", "value")
             .agg(F.min("_pos").alias("_first"),
                  F.min_by("published_at", "_pos").alias("published_at"),
                  F.count(F.lit(1)).cast("int").alias("copies")))
    return first.select(
        "topic",
        F.floor(F.col("_first") / span).cast("int").alias("kafka_partition"),
        (F.pmod(F.col("_first"), span) - shift).cast("bigint").alias("kafka_offset"),
        "value", "published_at", "copies")


def _with_phases(df: DataFrame, phases=PHASES) -> DataFrame:
    """One copy of each row per phase, with ``_p`` (number) and ``fase``."""
    out = df.withColumn("_p", F.explode(F.array(*[F.lit(int(p)) for p in phases])))
    return out.withColumn("fase", F.concat(F.col("_p").cast("string"), F.lit(PHASE_SUFFIX)))


def distinct_institutions(catalog: DataFrame) -> DataFrame:
    """Distinct zero-filled institution codes of the catalogue (``_code``).

    A catalogue row without a course code still names its institution.
    """
    coded = catalog.select(format_code("codigo_instit").alias("_code"))
    return cleaning.drop_null_keys(coded, ["_code"]).distinct()


def institution_requests(catalog: DataFrame, base: str, phases=PHASES) -> DataFrame:
    """One cut-off request per phase and distinct institution."""
    null_s = F.lit(None).cast("string")
    institutions = _with_phases(distinct_institutions(catalog), phases)
    return institutions.select(
        F.lit(TOPIC_INSTITUTIONS).alias("topic"), null_s.alias("tipo"),
        F.concat(F.lit(base), render_template(CUTOFF_TEMPLATE, fase=F.col("_p").cast("string"),
                                              CodEstab=F.col("_code"))).alias("link"),
        "fase", null_s.alias("cod_estab"), null_s.alias("cod_curso"),
        F.lit(None).cast("int").alias("cod_r"), null_s.alias("search"),
        null_s.alias("nome_curso"), null_s.alias("nome_instituicao"))


def course_requests(catalog: DataFrame, base: str, phases=PHASES) -> DataFrame:
    """Per phase and catalogue row with both codes: a placed and an applicant request.

    Repeated catalogue rows repeat their requests; the course code is used
    as given.
    """
    coded = catalog.select(format_code("codigo_instit").alias("_code"), "codigo_curso",
                           "nome_curso", "nome_instituicao")
    rows = _with_phases(cleaning.drop_null_keys(coded, ["_code", "codigo_curso"]), phases)
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    p = F.col("_p").cast("string")
    placed = F.struct(
        F.lit(KIND_PLACED).alias("tipo"),
        F.concat(F.lit(base), render_template(PLACED_TEMPLATE, fase=p)).alias("link"),
        F.col("_code").alias("cod_estab"), F.col("codigo_curso").alias("cod_curso"),
        F.lit(FORM_RESULT_CODE).alias("cod_r"), F.lit(FORM_SEARCH).alias("search"))
    applicants = F.struct(
        F.lit(KIND_APPLICANTS).alias("tipo"),
        F.concat(F.lit(base), render_template(APPLICANT_TEMPLATE, fase=p, CodEstab=F.col("_code"),
                                              CodCurso=F.col("codigo_curso"))).alias("link"),
        null_s.alias("cod_estab"), null_s.alias("cod_curso"), null_i.alias("cod_r"),
        null_s.alias("search"))
    return rows.select("fase", "nome_curso", "nome_instituicao",
                       F.inline(F.array(placed, applicants))).select(
        F.lit(TOPIC_COURSES).alias("topic"), "tipo", "link", "fase", "cod_estab", "cod_curso",
        "cod_r", "search", "nome_curso", "nome_instituicao")


def plan_requests(catalog: DataFrame, base: str, phases=PHASES) -> DataFrame:
    """Every page request of the year, one row per message to publish.

    Cut-off requests: one per phase and distinct institution code.  Course
    requests: per phase and catalogue row with both codes, a placed-list
    request and an applicant-list request; repeated catalogue rows repeat.
    """
    return institution_requests(catalog, base, phases).unionByName(
        course_requests(catalog, base, phases))


def encode_requests(planned: DataFrame) -> DataFrame:
    """The JSON message value of each planned request, with its topic.

    NULL fields are left out; a placed-list request carries its form as the
    nested object ``dados``.
    """
    dados = F.when(F.col("tipo") == F.lit(KIND_PLACED), F.struct(
        F.col("cod_curso").alias("CodCurso"), F.col("cod_estab").alias("CodEstab"),
        F.col("cod_r").alias("CodR"), F.col("search").alias("search")))
    value = F.to_json(F.struct(
        "tipo", "link", dados.alias("dados"), "fase", "nome_curso", "nome_instituicao"))
    return planned.select("topic", value.alias("value"))


def catalog_drift(catalog: DataFrame, decoded: DataFrame) -> DataFrame:
    """Courses in the catalogue or on the request stream but not both."""
    cat = (catalog.select(format_code("codigo_instit").alias("codigo_instituicao"), "codigo_curso")
           .where(F.col("codigo_instituicao").isNotNull() & F.col("codigo_curso").isNotNull())
           .distinct().withColumn("_in_catalog", F.lit(True)))
    req = (decoded.where((F.col("tipo") == F.lit(KIND_PLACED)) & F.col("cod_estab").isNotNull()
                         & F.col("cod_curso").isNotNull())
           .select(F.col("cod_estab").alias("codigo_instituicao"),
                   F.col("cod_curso").alias("codigo_curso"))
           .distinct().withColumn("_in_requests", F.lit(True)))
    both = cat.join(req, on=["codigo_instituicao", "codigo_curso"], how="full")
    side = (F.when(F.col("_in_requests").isNull(), F.lit("catalog_only"))
            .when(F.col("_in_catalog").isNull(), F.lit("requests_only")))
    return both.select("codigo_instituicao", "codigo_curso", side.alias("side")) \
        .where(F.col("side").isNotNull())
