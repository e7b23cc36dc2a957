"""Page parsing and extraction on hand-written pages.

Pages, names and links below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from admitspark.operators import  pages
from admitspark.schemas import FETCHED_PAGES, REQUEST_MESSAGES

CUTOFF_PAGE = """<table>
  <tr><td><strong>0140 - Univ. Alfa - Escola Agrária</strong></td></tr>
  <tr><th>Código</th><th>Curso</th><th>Grau</th><th>Nota</th></tr>
  <tr><td>9003</td><td>&nbsp;Agronomia </td><td>L</td><td>123,4</td></tr>
  <tr><td>L021</td><td><b>Bio</b>logia &amp; Mar</td><td>L</td><td>a)</td></tr>
  <tr><td>nota de rodapé</td></tr>
</table>
<table><tr><td>ignored</td></tr></table>"""


def messages_and_pages(spark):
    ts = dt.datetime(2024, 7, 22)
    base = "https://example.invalid/2024/"
    cut_link = f"{base}col1listamin.asp?CodR=11&CodEstab=0140"
    app_link = f"{base}col1listaser.asp?CodEstab=0140&CodCurso=9003&ids=1&ide=10000&Mx=10000"
    placed_link = f"{base}col1listacol.asp"
    msgs = [
        ("instituicoes_cursos", 0, 0, json.dumps({"link": cut_link, "fase": "1ª fase"}).encode(), ts),
        ("colocados_candidatos", 0, 1, json.dumps({
            "tipo": "candidatos", "link": app_link, "fase": "1ª fase", "nome_curso": "Agronomia",
            "nome_instituicao": "Univ. Alfa"}).encode(), ts),
        ("colocados_candidatos", 0, 2, json.dumps({
            "tipo": "colocados", "link": placed_link, "fase": "1ª fase", "nome_curso": "Agronomia",
            "nome_instituicao": "Univ. Alfa",
            "dados": {"CodCurso": "9003", "CodEstab": "0140", "CodR": 11,
                      "search": "Continuar"}}).encode(), ts),
        ("instituicoes_cursos", 0, 3, json.dumps({
            "link": f"{base}col1listamin.asp?CodR=11&CodEstab=0201", "fase": "1ª fase"}).encode(), ts),
        ("instituicoes_cursos", 0, 4, json.dumps({
            "link": f"{base}col1listamin.asp?CodR=11&CodEstab=0999", "fase": "1ª fase"}).encode(), ts),
    ]
    applicant_page = ("<table><tr><td>t</td></tr><tr><td>1</td><td>x</td><td> Ana </td>"
                      "<td>150</td><td>2</td></tr><tr><td>x</td><td>webmaster</td></tr></table>")
    placed_page = ("<table><tr><td>t</td></tr><tr><td>N.º</td><td>Nome</td></tr>"
                   "<tr><td>1</td><td>Eva</td></tr><tr><td>2</td><td>&nbsp;</td></tr></table>")
    form = "CodCurso=9003&CodEstab=0140&CodR=11&search=Continuar"
    stored = [
        (1, cut_link, "GET", None, 500, None, None, ts),
        (2, cut_link, "GET", None, 200, CUTOFF_PAGE, None, ts + dt.timedelta(days=2)),
        (3, app_link, "GET", None, 200, applicant_page, None, ts),
        (4, placed_link, "POST", form, 200, placed_page, None, ts),
        (5, f"{base}col1listamin.asp?CodR=11&CodEstab=0201", "GET", None, 200,
         "<table><tr><td>no heading</td></tr></table>", None, ts),
    ]
    return (spark.createDataFrame(msgs, REQUEST_MESSAGES),
            spark.createDataFrame(stored, FETCHED_PAGES))


def test_latest_attempt_wins_in_any_order(spark):
    _, stored = messages_and_pages(spark)
    forward = {tuple(r) for r in pages.latest_pages(stored).collect()}
    backward = {tuple(r) for r in pages.latest_pages(stored.orderBy("fetch_id", ascending=False)
                                                     .repartition(3)).collect()}
    assert forward == backward
    cut = [r for r in forward if r[0].endswith("CodEstab=0140") and "listamin" in r[0]][0]
    assert cut[2] == 2 and cut[8] == 2 and cut[9] is True


def test_upserting_attempts_in_batches_equals_one_run(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.01/fetched_pages.parquet")
    batches = stored.randomSplit([1.0, 2.0, 1.0], seed=7)
    current = pages.latest_pages(batches[2])
    for batch in (batches[0], batches[1]):
        current = pages.merge_latest_pages(current, batch)
    assert {tuple(r) for r in current.collect()} == {
        tuple(r) for r in pages.latest_pages(stored).collect()}


def test_attempt_order_packs_time_and_id_exactly(spark):
    rows = [(dt.datetime(2024, 7, 22, 10, 0, 0, 1), 9223372036854775807),
            (dt.datetime(2024, 7, 22, 10, 0, 0, 1), -9223372036854775808),
            (dt.datetime(2024, 7, 22, 10, 0, 0, 2), -5),
            (dt.datetime(1969, 12, 31, 23, 59, 59), 7)]
    df = spark.createDataFrame(rows, "fetched_at timestamp, fetch_id long")
    out = df.select("fetched_at", "fetch_id", pages.attempt_order().alias("o")).collect()
    assert [r.fetch_id for r in out] == [r[1] for r in rows]
    back = df.select(pages.order_fetch_id(pages.attempt_order()).alias("id")).collect()
    assert [r.id for r in back] == [r[1] for r in rows]
    by_order = [r.fetch_id for r in sorted(out, key=lambda r: r.o)]
    by_pair = [r.fetch_id for r in sorted(out, key=lambda r: (r.fetched_at, r.fetch_id))]
    assert by_order == by_pair
