"""Live fetching with a made-up transport, reporting writes and column conforming.

The transport, links, pages and names below are made up for the tests; no
network is used.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import time

import pyarrow.parquet as pq
import pytest

from admitspark.operators import cleaning, fetch, pages, requests
from admitspark.plans import ingestion, writes
from admitspark.schemas import APPLICANT_ROWS, PLACED_ROWS, REQUEST_MESSAGES


def routed_messages(spark):
    ts = dt.datetime(2024, 7, 22)
    links = ["https://example.invalid/ok", "https://example.invalid/flaky",
             "https://example.invalid/missing", "https://example.invalid/down"]
    rows = [("instituicoes_cursos", 0, i, json.dumps({"link": link, "fase": "1ª fase"}).encode(), ts)
            for i, link in enumerate(links)]
    rows.append(("colocados_candidatos", 0, 9, json.dumps({
        "tipo": "colocados", "link": "https://example.invalid/post", "fase": "1ª fase",
        "dados": {"CodCurso": "9003", "CodEstab": "0140", "CodR": 11,
                  "search": "Continuar"}}).encode(), ts))
    df = spark.createDataFrame(rows, REQUEST_MESSAGES)
    return requests.route_requests(requests.decode_requests(df))


def test_rounds_stop_at_success_or_three_attempts(spark, tmp_dir):
    marker = os.path.join(tmp_dir, "flaky-seen")

    def transport(method, link, form, timeout):
        if link.endswith("/ok"):
            return 200, "<table><tr><td>t</td></tr></table>"
        if link.endswith("/post"):
            assert method == "POST" and form.startswith("CodCurso=9003&CodEstab=0140")
            return 200, "<table></table>"
        if link.endswith("/flaky"):
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise TimeoutError("timed out")
            return 200, "<table></table>"
        if link.endswith("/missing"):
            return 404, "not found"
        raise ConnectionError("refused")

    store = os.path.join(tmp_dir, "store")
    attempts = fetch.fetch_with_retries(spark, routed_messages(spark), store,
                                        fetch.live_site(transport, timeout=1.0, rate=200.0)).collect()
    per_link = {}
    for a in attempts:
        per_link.setdefault(a.request_link.rsplit("/", 1)[-1], []).append(a)
    assert {k: len(v) for k, v in per_link.items()} == {"ok": 1, "post": 1, "flaky": 2,
                                                      "missing": 3, "down": 3}
    assert all(a.status is None and a.error.startswith("ConnectionError") for a in per_link["down"])
    assert len({a.fetch_id for a in attempts}) == len(attempts)
    assert sorted(a.attempt for a in per_link["down"]) == [1, 2, 3]
    again = fetch.fetch_with_retries(spark, routed_messages(spark), store, fetch.live_site(lambda *request: 1 / 0))
    assert again.count() == len(attempts)       # nothing is left to fetch


class Clock:
    """A clock that moves only when someone sleeps on it or works."""

    def __init__(self, now: float):
        self.now = now

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


def test_all_tasks_together_keep_to_one_rate():
    draw, rate, tasks = random.Random(4), 5.0, 7
    started = []
    for task in range(tasks):
        clock = Clock(1_720_000_000 + draw.random() * 20)       # tasks start at different moments
        turn = fetch.turns(task, tasks, rate, clock)
        for _ in range(40):
            next(turn)
            started.append(clock.now)
            clock.sleep(draw.choice([0.0, 0.01, 0.3, 4.0]))     # the time that a fetch takes
    started.sort()
    assert min(b - a for a, b in zip(started, started[1:])) > 0.999 / rate


def test_a_fetch_ends_at_its_deadline():
    began = time.monotonic()
    with pytest.raises(TimeoutError):
        fetch.within(0.2, lambda: time.sleep(5))
    assert time.monotonic() - began < 2
    assert fetch.within(5, lambda: 7) == 7
    with pytest.raises(ZeroDivisionError):
        fetch.within(5, lambda: 1 / 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_answers_come_in_turn(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    answers = {}
    for r in sorted(pq.read_table(f"{root}/site_responses.parquet").to_pylist(), key=lambda r: r["response_id"]):
        late = r["delay_ms"] > 30000
        answers.setdefault((r["request_link"], r["form_body"]), []).append((None, None) if late else (r["status"], r["html"]))
    expected = set()
    for r in pages.request_identities(ingestion._routed(spark, root)).collect():
        given = answers.get((r.link, r.form_body), [(None, None)])
        for attempt in (1, 2, 3):
            status, html = given[min(attempt, len(given)) - 1]
            expected.add((r.link, r.form_body, attempt, "POST" if r.form_body else "GET", status, html, status == 200))
            if status == 200:
                break
    found = ingestion.live_fetch_pages(spark, root).collect()
    assert all(r.error is not None for r in found if r.status is None)
    assert len(found) == len(expected) and {(*r[:6], r.ok) for r in found} == expected


def test_writes_report_removed_rows(spark, tmp_dir):
    a = spark.createDataFrame([("140", "U", "9003", "C", "Nome", "Opção", "1ª fase"),
                               ("140", "U", "9003", "C", None, None, "1ª fase"),
                               ("140", "U", "9003", "C", "Ana", "1", "1ª fase")], APPLICANT_ROWS)
    report = writes.write_clean_applicants(a, os.path.join(tmp_dir, "a"))
    assert (report["header_rows"], report["null_name_rows"], report["input_rows"]) == (1, 1, 3)
    stored = spark.read.parquet(os.path.join(tmp_dir, "a"))
    assert [tuple(r) for r in stored.select(*cleaning.APPLICANT_COLUMNS).collect()] == [
        ("0140", "U", "9003", "C", "Ana", "1", "1ª fase")]
    assert stored.where("fase = '1ª fase'").inputFiles()
    p = spark.createDataFrame([("0140", "U", "9003", "C", "Nome", "1ª fase"),
                               ("0140", "U", "9003", "C", "Eva", "1ª fase"),
                               ("0140", "U", "9003", "C", "webmaster", "1ª fase"),
                               ("0140", "U", "L021", "C", "webmaster", "1ª fase")], PLACED_ROWS)
    report = writes.write_clean_placed(p, os.path.join(tmp_dir, "p"))
    assert (report["header_rows"], report["footer_rows"], report["placeholder_rows"]) == (1, 1, 1)
    assert spark.read.parquet(os.path.join(tmp_dir, "p")).count() == 2


def test_phased_table_never_overwrites_its_input(spark, tmp_dir):
    with pytest.raises(ValueError):
        writes.write_phased_cutoffs(spark, os.path.join(tmp_dir, "x"), os.path.join(tmp_dir, "x/"))


def test_conform_columns_by_loose_names(spark):
    df = spark.createDataFrame([("a", "b", "c")], ["extra", " Nome ", "FASE"])
    out = cleaning.conform_columns(df, ["nome", "fase"])
    assert out.columns == ["nome", "fase", "extra"] and out.first() == ("b", "c", "a")
    with pytest.raises(ValueError):
        cleaning.conform_columns(df, ["nome", "opcao"])
