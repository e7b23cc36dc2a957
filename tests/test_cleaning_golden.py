"""Small hand-built cases for cleaning and the placement analyses.

All names, institutions and courses below are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from admitspark.operators import analytics, cleaning
from admitspark.schemas import APPLICANT_ROWS, PLACED_ROWS, PLACEHOLDER_LABEL

A = ("0140", "Univ. Alfa", "9003", "Agronomia")
B = ("0140", "Univ. Alfa", "L021", "Biologia")
C = ("0201", "Univ. Beta", "9119", "Computação")
D = ("0201", "Univ. Beta", "9500", "Design")
E = ("0201", "Univ. Beta", "9600", "Economia")
F1, F2 = "1ª fase", "2ª fase"


@pytest.fixture()
def raw(spark):
    applicants = [
        (*A, "Nome", "Opção", F1), (*A, None, None, F1), (*A, "Ana", "1", F1),
        (*A, "Eva", "1", F1), (*A, "Eva", "4", F1),
        (*B, "Ana", "2", F1), (*B, "Rui", "3", F1),
        (*C, "Rui", "1", F1), (*C, "Luz", "1", F1),
        (*E, "Gil", "1", F2),
    ]
    placed = [
        (*A, "Nome", F1), (*A, "Eva", F1), (*A, "webmaster", F1), (*A, "webmaster", F2),
        (*B, "Ana", F1), (*B, "Rui", F1), (*B, None, F1), (*B, "webmaster", F1),
        (*C, "Luz", F1),
        (*D, "Nome", F1), (*D, "webmaster", F1),
    ]
    return (spark.createDataFrame(applicants, APPLICANT_ROWS),
            spark.createDataFrame(placed, PLACED_ROWS))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_applicants_drops_headers_and_null_names(raw):
    applicants, _ = raw
    assert cleaning.clean_applicants(applicants).count() == 8


def test_clean_placed_marks_lone_rows_and_drops_footers(raw):
    _, placed = raw
    got = rows(cleaning.clean_placed(placed).select("codigo_curso", "nome", "fase"))
    assert got == Counter({
        ("9003", "Eva", F1): 1, ("9003", PLACEHOLDER_LABEL, F2): 1,
        ("L021", "Ana", F1): 1, ("L021", "Rui", F1): 1,
        ("9119", PLACEHOLDER_LABEL, F1): 1,     # a lone real student is relabelled
        ("9500", PLACEHOLDER_LABEL, F1): 1,
    })


def test_footer_only_variant_keeps_lone_students(raw):
    _, placed = raw
    got = rows(cleaning.clean_placed(placed, only_footer=True).select("codigo_curso", "nome"))
    assert got[("9119", "Luz")] == 1
    assert got[("9500", PLACEHOLDER_LABEL)] == 1


def test_course_statistics_keeps_null_for_missing_sides(raw):
    applicants, placed = raw
    stats = analytics.course_statistics(cleaning.clean_applicants(applicants),
                                        cleaning.clean_placed(placed))
    got = {r.codigo_curso: (r.numero_candidatos, r.numero_colocados) for r in stats.collect()}
    assert got == {"9003": (3, 2), "L021": (2, 2), "9119": (2, 1), "9500": (None, 1),
                   "9600": (1, None)}


def test_placement_option_multiplies_namesakes(raw):
    applicants, placed = raw
    options = analytics.placement_option(cleaning.clean_placed(placed),
                                         cleaning.clean_applicants(applicants))
    got = rows(options.select("codigo_curso", "nome", "opcao"))
    assert got == Counter({("9003", "Eva", 1): 1, ("9003", "Eva", 4): 1,
                           ("L021", "Ana", 2): 1, ("L021", "Rui", 3): 1})


def test_first_choice_pairs(raw):
    applicants, placed = raw
    clean_a = cleaning.clean_applicants(applicants)
    options = analytics.placement_option_weighted(cleaning.clean_placed(placed), clean_a)
    same = analytics.first_choice_vs_placement(options, clean_a)
    assert rows(same.select("nome", "codigo_instituicao", "curso_colocado", "opcao_colocado",
                            "curso_primeira_opcao")) == Counter({
        ("Ana", "0140", "L021", 2, "9003"): 1, ("Eva", "0140", "9003", 4, "9003"): 1})
    anywhere = analytics.first_choice_vs_placement(options, clean_a, same_institution=False)
    assert ("Rui", "0140", "L021", 3, "9119") in rows(anywhere.select(
        "nome", "codigo_instituicao", "curso_colocado", "opcao_colocado", "curso_primeira_opcao"))


def test_group_size_is_null_for_null_keys(spark):
    df = spark.createDataFrame(
        [("0140", "X", "9003", "Y", "a", None), ("0140", "X", "9003", "Y", "b", None),
         ("0140", "X", "9003", "Y", "c", F1)], PLACED_ROWS)
    got = {r.nome: r.quantidade for r in cleaning.attach_group_size(df).collect()}
    assert got == {"a": None, "b": None, "c": 1}


def test_codes_pad_and_cut(spark):
    from admitspark.functions import format_code, pad_code
    df = spark.createDataFrame([("140",), ("12345",), (None,), (" 205 ",), ("205.0",), ("x",)],
                               "c string")
    got = [(r.p, r.f) for r in df.select(pad_code("c").alias("p"), format_code("c").alias("f"))
           .collect()]
    assert got == [("0140", "0140"), ("1234", "12345"), (None, None), (" 205", "0205"),
                   ("205.", "0205"), ("000x", None)]


def test_rank_reading(spark):
    from admitspark.functions import cast_option
    df = spark.createDataFrame([("2",), ("2.0",), ("Opção",), (None,), ("2.9",), ("NaN",)], "o string")
    assert [r.v for r in df.select(cast_option("o").alias("v")).collect()] == [2, 2, None, None, 2,
                                                                              None]
