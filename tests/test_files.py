"""CSV and catalogue-export round trips on made-up rows with awkward text."""

from __future__ import annotations

import os

import pytest
from admitspark.sources import catalog

# Made-up rows: quotes, separators, line breaks, no-break spaces, accents,
# leading zeros, surrounding spaces and NULLs.
ROWS = [
    ("0140", "Univ. \"Alfa\", Lisboa", "9003", "Agronomia ", " Ana Maria", "1", "1ª fase"),
    ("0201", "Beta\nNorte", "L021", "Biologia", "Rui", "2.0", "2ª fase"),
    ("140", None, "9119", "Computação", None, None, None),
    ("0140", "Univ. \"Alfa\", Lisboa", "9003", "Agronomia ", " Ana Maria", "1", "1ª fase"),
]


def write_export(folder, name, header, rows):
    lines = ["Listagem; feita para o teste", 'com "aspas"', "", "quarta linha", ";".join(header)]
    lines += rows
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_catalog_scan_picks_columns_by_title(spark, tmp_dir):
    header = ["Grau", "Nome do Curso", "Código Curso", "Código Instit.", "Nome da Instituição"]
    write_export(tmp_dir, "a.csv", header,
                 ['L;"Agro; nomia";9003;140.0;Univ. Alfa', 'L;"Bio ""X""\nlogia";;0201;Beta '])
    write_export(tmp_dir, "b.csv", list(reversed(header)), ["Gama;205;L021;Curso;M"])
    got = sorted(tuple(r) for r in catalog.catalog_scan(spark, tmp_dir).collect())
    assert got == [("a.csv", 1, "140.0", "9003", "Agro; nomia", "Univ. Alfa"),
                   ("a.csv", 2, "0201", None, 'Bio "X"\nlogia', "Beta "),
                   ("b.csv", 1, "205", "L021", "Curso", "Gama")]


def test_catalog_scan_fails_without_a_title(spark, tmp_dir):
    write_export(tmp_dir, "c.csv", ["Grau", "Código Curso"], ["L;9003"])
    with pytest.raises(Exception):
        catalog.catalog_scan(spark, tmp_dir).collect()
