"""Work on large inputs is dealt out in bounded pieces.  Names and courses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from admitspark.operators import analytics
from admitspark.plans import writes
from admitspark.schemas import APPLICANT_ROWS, PLACED_ROWS

PHASE = "1ª fase"


def _applications(names: dict[str, int]) -> list[tuple]:
    """Each name applies to 10 courses at two schools, ``n`` times with each of the ranks 1 to 3."""
    return [(f"{i % 2}", "U", f"c{i}", "C", name, str(rank), PHASE)
            for name, n in names.items() for i in range(10) for rank in (1, 2, 3) for _ in range(n)]


@pytest.mark.parametrize("same_institution", [True, False])
def test_first_choices_of_a_common_name_are_paired_in_many_tasks(spark, monkeypatch, same_institution):
    monkeypatch.setattr(analytics, "ROWS_A_TASK", 500)
    applied = _applications({"common": 4, "rare": 1})
    placed = [(r[0].zfill(4), *r[1:5], PHASE) for r in applied if r[5] == "1"]
    a, p = spark.createDataFrame(applied, APPLICANT_ROWS), spark.createDataFrame(placed, PLACED_ROWS)
    result = analytics.first_choice_vs_placement(analytics.placement_option_weighted(p, a), a, same_institution)
    expected = Counter()
    for name, n in (("common", 4), ("rare", 1)):
        for i in range(10):
            for j in range(10):
                for rank in (2, 3):
                    if not same_institution or i % 2 == j % 2:
                        expected[name, f"c{i}", rank, f"c{j}"] = n ** 3
    got = Counter({tuple(r)[:4]: r.n for r in result.groupBy(
        "nome", "curso_colocado", "opcao_colocado", "curso_primeira_opcao").agg(F.count(F.lit(1)).alias("n")).collect()})
    assert got == expected
    shares = [r["count"] for r in result.groupBy(F.spark_partition_id()).count().collect()]
    assert max(shares) < sum(shares) / 2


def test_applications_are_stored_by_phase_without_sorting_them(spark, tmp_dir):
    rows = [("0140", "U", "c", "C", f"n{i}", "1", f"{i % 3}ª fase") for i in range(30)]
    writes.write_clean_applicants(spark.createDataFrame(rows, APPLICANT_ROWS), tmp_dir)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in runs.last().physicalPlanDescription()
    assert Counter(r.fase for r in spark.read.parquet(tmp_dir).collect()) == Counter(r[6] for r in rows)


def test_placements_meet_applications_by_a_short_key(spark):
    a, p = spark.createDataFrame(_applications({"n": 1}), APPLICANT_ROWS), spark.createDataFrame([], PLACED_ROWS)
    plan = analytics.placement_option_weighted(p, a)._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "_high" in grouped and "nome" not in grouped.split("]")[0]


def test_applications_are_shuffled_once_to_meet_placements(spark):
    rows = _applications({"n": 2})
    a, p = spark.createDataFrame(rows, APPLICANT_ROWS), spark.createDataFrame([(r[0].zfill(4), *r[1:5], PHASE) for r in rows], PLACED_ROWS)
    options = analytics.placement_option_weighted(p.hint("merge"), a)
    plan = options._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2
    assert {(r.opcao, r._copies) for r in options.collect()} == {(1, 2), (2, 2), (3, 2)}
