"""Application keys held by several rows.  Names and courses are made up for the test."""

from __future__ import annotations

from admitspark.operators import analytics
from admitspark.schemas import APPLICANT_ROWS


def test_only_repeated_keys_are_grouped_by_their_texts(spark):
    ana, rui = ("0140", "Alfa", "9003", "Agronomia", "Ana"), ("0140", None, "9003", "", "Rui")
    rows = [(*ana, "1", "1ª fase"), (*ana, "2", "1ª fase"), (*ana, "2", "1ª fase"), (*ana, "1", "2ª fase"),
            (*rui, None, None), (*rui, None, None), ("0140", "", "9003", None, "Rui", None, None), (None,) * 7, (None,) * 7]
    found = analytics.namesake_keys(spark.createDataFrame(rows, APPLICANT_ROWS))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (*ana, "1ª fase", 3, 2), (*rui, None, 2, 0), (*(None,) * 6, 2, 0)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("isFinalPlan", "")
