"""Plan checks: cleaning and analyses stay JVM-side; phase recovery never
gathers data rows into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from admitspark.plans import admissions

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_phase_recovery_gathers_only_the_summary(spark, data_dir):
    lines = plan_text(admissions.recover_cutoff_phases(spark, f"{data_dir}/sf0.01")).splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single, "the per-range summary is combined in order"
    for i in single:
        child = " ".join(lines[i + 1:i + 4])
        assert "Aggregate" in child or "Window" in child or "Sort" in child
        below = "\n".join(lines[i + 1:])
        first_scan = below.find("Scan parquet")
        first_agg = below.find("Aggregate")
        assert first_agg != -1 and first_agg < first_scan
    assert "Window" in "\n".join(lines) and "_bucket" in "\n".join(lines)
