"""Jobs without reference SQL against brute-force Python over the same tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from admitspark.functions.text import WHITESPACE
from admitspark.plans import admissions, ingestion
from tests.html_tree_parser import tree_first_table

FOLDERS = ["sf0.01", "odd"]


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_approx_distinct_names_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    names = defaultdict(set)
    rows = Counter()
    for r in table(root, "applicant_rows"):
        if r["nome"] is None or r["nome"] == "Nome":
            continue
        code = None if r["codigo_instituicao"] is None else r["codigo_instituicao"].rjust(4, "0")[:4]
        key = (code, r["nome_instituicao"], r["codigo_curso"], r["nome_curso"])
        names[key].add(r["nome"])
        rows[key] += 1
    got = {tuple(r[:4]): (r.alunos_aprox, r.candidaturas)
           for r in admissions.approx_distinct_students_per_course(spark, root).collect()}
    assert set(got) == set(rows)
    for key, (estimate, n) in got.items():
        exact = len(names[key])
        assert n == rows[key]
        if exact <= 100:
            assert estimate == exact
        else:
            assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_approx_quantiles_are_actual_grades_near_exact_ranks(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    grades = defaultdict(list)
    for r in admissions.cutoff_grades_numeric(spark, root).collect():
        if r.nota is not None:
            grades[r.fase].append(r.nota)
    for r in admissions.approx_cutoff_quantiles(spark, root).collect():
        values = sorted(grades[r.fase])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.mediana), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def latest_pages(root):
    latest = {}
    for r in table(root, "fetched_pages"):
        key = (r["request_link"], r["form_body"])
        rank = (r["fetched_at"], r["fetch_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, r)
    return {k: v[1] for k, v in latest.items()}


def strip(text):
    if text is None:
        return None
    out = text.strip(WHITESPACE)
    return out or None


def param(link, key):
    return link.split(f"{key}=")[-1].split("&")[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_html_rows_match_tree_parser(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = Counter()
    for r in table(root, "fetched_pages"):
        if r["status"] == 200 and r["html"] is not None:
            _, heading, rows = tree_first_table(r["html"])
            for i, cells in enumerate(rows, start=1):
                expected[(r["fetch_id"], i, heading, tuple(cells))] += 1
    got = Counter((r.fetch_id, r.row_no, r.heading, tuple(r.cells))
                  for r in ingestion.html_table_rows(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_extraction_and_dead_letters_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    routed = {(r.topic, r.kafka_partition, r.kafka_offset): r
              for r in ingestion.route_requests(spark, root).collect()}
    decoded = {(r.topic, r.kafka_partition, r.kafka_offset): r
               for r in ingestion.decode_requests(spark, root).collect()}
    values = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["value"]
              for r in table(root, "request_messages")}
    pages = latest_pages(root)
    applicants, cutoffs, dead = Counter(), Counter(), Counter()
    for key, msg in routed.items():
        d = decoded[key]
        if msg.route == "dead_letter":
            dead[(*key, "decode")] += 1
            continue
        if msg.route == "ignored":
            continue
        form = None
        if msg.route == "placed":
            form = (f"CodCurso={d.cod_curso or ''}&CodEstab={d.cod_estab or ''}"
                    f"&CodR={'' if d.cod_r is None else d.cod_r}&search={d.search or ''}")
        page = pages.get((msg.link, form))
        if page is None or page["status"] != 200:
            dead[(*key, "fetch")] += 1
            continue
        has, heading, rows = tree_first_table(page["html"])
        if msg.route == "cutoffs":
            head = strip(heading)
            if has and (head is None or " - " not in head):
                dead[(*key, "parse")] += 1
                continue
            if not has:
                continue
            for i, cells in enumerate(rows, start=1):
                if len(cells) >= 4:
                    cutoffs[(*key, i, param(msg.link, "CodEstab"), head.split(" - ")[1] or None,
                             strip(cells[0]), strip(cells[1]), strip(cells[3]), d.fase)] += 1
        elif msg.route == "applicants":
            for i, cells in enumerate(rows, start=1):
                if len(cells) >= 5:
                    applicants[(*key, i, param(msg.link, "CodEstab"), d.nome_instituicao,
                                param(msg.link, "CodCurso"), d.nome_curso, strip(cells[2]),
                                strip(cells[4]), d.fase)] += 1
    got_apps = Counter(tuple(r) for r in ingestion.extract_applicants(spark, root).collect())
    got_cuts = Counter(tuple(r) for r in ingestion.extract_cutoffs(spark, root).collect())
    got_dead = Counter((r.topic, r.kafka_partition, r.kafka_offset, r.stage)
                       for r in ingestion.quarantine_failures(spark, root).collect())
    assert got_apps == applicants
    assert got_cuts == cutoffs
    assert got_dead == dead
    for r in ingestion.quarantine_failures(spark, root).collect():
        assert r.value == values[(r.topic, r.kafka_partition, r.kafka_offset)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_values_parse_back_to_the_plan(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    plan = Counter(tuple(r) for r in ingestion.plan_requests(spark, root).collect())
    back = Counter()
    for r in ingestion.encode_requests(spark, root).collect():
        v = json.loads(r.value)
        assert None not in v.values()
        dados = v.get("dados", {})
        back[(r.topic, v.get("tipo"), v.get("link"), v.get("fase"), dados.get("CodEstab"),
              dados.get("CodCurso"), dados.get("CodR"), dados.get("search"), v.get("nome_curso"),
              v.get("nome_instituicao"))] += 1
    assert back == plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_placed_and_refreshed_rows_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    routed = {(r.topic, r.kafka_partition, r.kafka_offset): r
              for r in ingestion.route_requests(spark, root).collect()}
    decoded = {(r.topic, r.kafka_partition, r.kafka_offset): r
               for r in ingestion.decode_requests(spark, root).collect()}
    pages = latest_pages(root)
    placed = Counter()
    first_by_link = {}
    for key, msg in routed.items():
        d = decoded[key]
        if msg.route == "applicants":
            order = (key[1], key[2])
            if msg.link not in first_by_link or order < first_by_link[msg.link][0]:
                first_by_link[msg.link] = (order, d)
        if msg.route != "placed":
            continue
        form = (f"CodCurso={d.cod_curso or ''}&CodEstab={d.cod_estab or ''}"
                f"&CodR={'' if d.cod_r is None else d.cod_r}&search={d.search or ''}")
        page = pages.get((msg.link, form))
        if page is None or page["status"] != 200:
            continue
        for i, cells in enumerate(tree_first_table(page["html"])[2], start=1):
            if len(cells) >= 2:
                placed[(*key, i, d.cod_estab, d.nome_instituicao, d.cod_curso, d.nome_curso,
                        strip(cells[1]), d.fase)] += 1
    refreshed = Counter()
    for link, (_, d) in first_by_link.items():
        page = pages.get((link, None))
        if page is None or page["status"] != 200:
            continue
        for i, cells in enumerate(tree_first_table(page["html"])[2], start=1):
            if len(cells) >= 5:
                refreshed[(link, i, param(link, "CodEstab"), d.nome_instituicao,
                           param(link, "CodCurso"), d.nome_curso, strip(cells[2]),
                           strip(cells[4]), d.fase)] += 1
    assert Counter(tuple(r) for r in ingestion.extract_placed(spark, root).collect()) == placed
    assert Counter(tuple(r) for r in ingestion.refresh_applicant_rows(spark, root).collect()) \
        == refreshed
