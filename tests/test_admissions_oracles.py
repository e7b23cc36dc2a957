"""Every admissions job equals its reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from admitspark.plans import admissions
from admitspark.plans.admissions_sql import ORACLES
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = getattr(admissions, name)(spark, root)
    assert_same_rows(df, ORACLES[name], root)
