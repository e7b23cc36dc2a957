"""Request planning, encoding, decoding and routing on hand-built rows.

Catalogue rows, links and messages below are made up for the tests; some
messages are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from admitspark.operators import requests
from admitspark.schemas import COURSE_CATALOG, REQUEST_MESSAGES

BASE = "https://example.invalid/2024/"


def catalog(spark):
    rows = [("f.csv", 1, "140.0", "9003", "Agronomia", "Univ. Alfa", None, None),
            ("f.csv", 2, "140", "L021", "Biologia", "Univ. Alfa", None, None),
            ("f.csv", 3, "140", "L021", "Biologia", "Univ. Alfa", None, None),
            ("f.csv", 4, "201", None, "Sem código", "Univ. Beta", None, None),
            ("f.csv", 5, None, "9119", "Computação", "Univ. Beta", None, None)]
    return spark.createDataFrame(rows, COURSE_CATALOG)


def test_plan_counts_and_links(spark):
    plan = requests.plan_requests(catalog(spark), BASE).cache()
    cut = plan.where(F.col("topic") == "instituicoes_cursos").collect()
    assert sorted(r.link for r in cut) == sorted(
        f"{BASE}col{p}listamin.asp?CodR=11&CodEstab={c}" for p in (1, 2, 3) for c in ("0140", "0201"))
    courses = plan.where(F.col("topic") == "colocados_candidatos")
    assert courses.count() == 18
    placed = courses.where(F.col("tipo") == "colocados").first()
    assert placed.cod_r == 11 and placed.search == "Continuar" and placed.cod_estab == "0140"
    assert placed.link.endswith("listacol.asp")
    applicant = courses.where((F.col("tipo") == "candidatos") & (F.col("cod_curso").isNull())
                              & (F.col("fase") == "2ª fase")).orderBy("link").first()
    assert applicant.link == (f"{BASE}col2listaser.asp?CodEstab=0140&CodCurso=9003"
                              "&ids=1&ide=10000&Mx=10000")


def test_encode_then_decode_returns_the_plan(spark):
    plan = requests.plan_requests(catalog(spark), BASE)
    encoded = requests.encode_requests(plan)
    for row in encoded.collect():
        body = json.loads(row.value)
        assert None not in body.values()
        assert "NaN" not in row.value
    messages = encoded.select(
        "topic", F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("published_at"))
    decoded = requests.decode_requests(messages).select(
        "topic", "tipo", "link", "fase", "cod_estab", "cod_curso", "cod_r", "search",
        "nome_curso", "nome_instituicao")
    assert sorted(decoded.collect()) == sorted(plan.collect())


def test_decode_and_route_dirty_messages(spark):
    ts = dt.datetime(2024, 7, 22)
    values = [
        ("instituicoes_cursos", b'{"link": "L1", "fase": "1\\u00aa fase"}'),
        ("colocados_candidatos", b'{"tipo": "colocados", "link": "L2", "dados": {"CodCurso": 9003,'
                                 b' "CodEstab": "0140", "CodR": 11, "search": "Continuar"},'
                                 b' "nome_curso": NaN}'),
        ("colocados_candidatos", b'{"tipo": "outro", "link": "L3"}'),
        ("colocados_candidatos", b'{}'),
        ("instituicoes_cursos", b'{oops'),
        ("colocados_candidatos", b'\xff\xfe'),
        ("colocados_candidatos", b'{"tipo": "candidatos"}'),
        ("colocados_candidatos", b' {"tipo": "x"} tail'),
        ("colocados_candidatos", b'[{"tipo": "x"}]'),
    ]
    rows = [(t, 0, i, v, ts) for i, (t, v) in enumerate(values)]
    df = spark.createDataFrame(rows, REQUEST_MESSAGES)
    got = {r.kafka_offset: r for r in requests.route_requests(requests.decode_requests(df)).collect()}
    assert got[0].route == "cutoffs" and got[0].fase == "1ª fase"
    assert got[1].route == "placed" and got[1].cod_curso == "9003" and got[1].cod_r == 11
    assert got[1].nome_curso is None and not got[1].corrupt
    assert got[2].route == "ignored"
    assert got[3].route == "dead_letter" and not got[3].corrupt
    assert got[4].route == "dead_letter" and got[4].corrupt and got[4].link is None
    assert got[5].corrupt
    assert got[6].route == "dead_letter"
    assert got[7].corrupt and got[8].corrupt


def test_dedup_keeps_first_delivery(spark):
    ts = dt.datetime(2024, 7, 22)
    rows = [("t", 1, 5, b"a", ts), ("t", 0, 9, b"a", ts), ("t", 0, 3, b"b", ts),
            ("u", 0, 1, b"a", ts), ("t", 0, 4, None, ts), ("t", 2, 0, None, ts)]
    df = spark.createDataFrame(rows, REQUEST_MESSAGES)
    got = sorted((r.topic, r.kafka_partition, r.kafka_offset, r.copies)
                 for r in requests.dedup_request_stream(df).collect())
    assert got == [("t", 0, 3, 1), ("t", 0, 4, 2), ("t", 0, 9, 2), ("u", 0, 1, 1)]


def test_infinite_numbers_are_no_json_and_numeric_codes_become_whole(spark):
    course = '{"tipo": "colocados", "link": "x", "dados": {"CodCurso": %s, "CodEstab": %s}}'
    cases = {
        '{"link": Infinity}': None, '{"link": "x", "a": -INF}': None, '{"a": [1, -Infinity]}': None,
        '{"link": "Infinity", "a": "say \\"INF\\" \\\\"}': (None, None), '{"link": NaN}': (None, None),
        course % ("9003", '"0140"'): ("9003", "0140"), course % ("9003.0", "140.00"): ("9003", "140"),
        course % ("9.003e3", '"1e3"'): ("9003", "1e3"), course % ('"9003.0"', '"L.1"'): ("9003.0", "L.1"),
    }
    ts = dt.datetime(2024, 7, 22)
    rows = [("colocados_candidatos", 0, i, text.encode(), ts) for i, text in enumerate(cases)]
    found = requests.decode_requests(spark.createDataFrame(rows, REQUEST_MESSAGES)).orderBy("kafka_offset").collect()
    assert [None if r.corrupt else (r.cod_curso, r.cod_estab) for r in found] == list(cases.values())
