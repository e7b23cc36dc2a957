"""Placement exports with headers of their own.  All rows are made up for the tests."""

from __future__ import annotations

import os

from admitspark.plans import writes

HEADERS = {
    "a": 'codigo_instituicao,nome_instituicao,codigo_curso,nome_curso," Nome ",fase,origem',
    "b": "origem,fase,NOME,nome_curso,codigo_curso,nome_instituicao,codigo_instituicao",
    "c": "codigo_instituicao,nome_instituicao,codigo_curso,nome_curso,nome,Fase",
    "d": "outra",
}
ROWS = {
    "a": ["0140,U,1,C,Eva,1ª fase,x", '0140,U,1,C,"Rui, o ""novo""",1ª fase,x', "0140,U,1,C,webmaster,1ª fase,x", "0140,U,2,C,webmaster,1ª fase,x"],
    "b": ['y,1ª fase,Ana,C,1,U,0140', 'y,2ª fase,Nome,C,1,U,0140', 'y,2ª fase,Lia,"",1,U,0140'],
    "c": ["0140,U,1,C,Eva,1ª fase"],
    "d": ["1"],
}


def write(folder: str, names: str) -> None:
    for name in names:
        os.makedirs(f"{folder}/in/{name}")
        with open(f"{folder}/in/{name}/part-0.csv", "w", encoding="utf-8") as file:
            file.write("\n".join([HEADERS[name], *ROWS[name]]) + "\n")


def test_each_export_is_read_by_its_own_header(spark, tmp_dir):
    write(tmp_dir, "abcd")
    report = writes.write_clean_placed_exports(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    missing = {r.export.rpartition("/")[2]: r.faltam for r in report.collect()}
    assert missing["c"] == ["fase"] and len(missing["d"]) == 6 and set(missing) == {"c", "d"}
    found = {(r.codigo_curso, r.nome_curso, r.nome, r.fase, r.origem) for r in spark.read.parquet(f"{tmp_dir}/out").collect()}
    assert found == {("1", "C", "Eva", "1ª fase", "x"), ("1", "C", 'Rui, o "novo"', "1ª fase", "x"),
                     ("2", "C", "SEM REGISTOS DE COLOCAÇÃO", "1ª fase", "x"),
                     ("1", "C", "SEM REGISTOS DE COLOCAÇÃO", "1ª fase", "y"), ("1", None, "Lia", "2ª fase", "y")}


def test_without_usable_exports_no_table_is_written(spark, tmp_dir):
    write(tmp_dir, "d")
    assert writes.write_clean_placed_exports(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").count() == 1
    assert not os.path.exists(f"{tmp_dir}/out")
