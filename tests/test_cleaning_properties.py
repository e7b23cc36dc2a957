"""Cleaning placement lists matches a brute-force version on generated rows.

Rows are made up: a few courses and phases (some NULL), with header,
footer, repeated and lone rows.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from admitspark.operators import cleaning
from admitspark.schemas import PLACED_ROWS, PLACEHOLDER_LABEL

ROW = st.tuples(
    st.sampled_from(["0140", "140", None]), st.just("Univ"), st.sampled_from(["9003", "L021"]),
    st.just("Curso"), st.sampled_from(["Ana", "Eva", "Nome", "webmaster", None]),
    st.sampled_from(["1ª fase", "2ª fase", None]))


def brute_force(rows, only_footer=False):
    kept = [r for r in rows if r[4] is not None and r[4] != "Nome"]
    sizes = Counter(r[:4] + (r[5],) for r in kept if None not in r[:4] + (r[5],))
    out = []
    for r in kept:
        key = r[:4] + (r[5],)
        name = r[4]
        lone = None not in key and sizes[key] == 1
        if lone and (not only_footer or name == "webmaster"):
            name = PLACEHOLDER_LABEL
        if name != "webmaster":
            out.append(r[:4] + (name, r[5]))
    return Counter(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=30), only_footer=st.booleans())
def test_clean_placed_matches_brute_force(spark, rows, only_footer):
    df = spark.createDataFrame(rows, PLACED_ROWS)
    got = Counter(tuple(r) for r in cleaning.clean_placed(df, only_footer=only_footer).collect())
    assert got == brute_force(rows, only_footer)
