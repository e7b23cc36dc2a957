"""Weighted rows expand to exactly their copies; hot keys stay exact."""

from __future__ import annotations

from collections import Counter

from admitspark.operators import analytics
from admitspark.schemas import APPLICANT_ROWS, PLACED_ROWS


def test_hot_key_matches_brute_force(spark):
    # Made-up rows: one key repeated many times on both sides, plus a NULL key.
    key = ("0140", "Univ. Alfa", "9003", "Agronomia")
    placed = [(*key, "Eva", "1ª fase")] * 60 + [(*key, "Ana", "1ª fase"), (None, "U", "1", "C",
                                                                           "Eva", "1ª fase")]
    applicants = ([(*key, "Eva", "1", "1ª fase")] * 45 + [(*key, "Eva", "2.0", "1ª fase")] * 5
                  + [(None, "U", "1", "C", "Eva", "1", "1ª fase")])
    p = spark.createDataFrame(placed, PLACED_ROWS)
    a = spark.createDataFrame(applicants, APPLICANT_ROWS)
    got = Counter(tuple(r) for r in analytics.placement_option(p, a).collect())
    expected = Counter()
    for pr in placed:
        for ar in applicants:
            if None not in pr and pr[:5] == ar[:5] and pr[5] == ar[6]:
                expected[(*pr[:5], int(float(ar[5])), pr[5])] += 1
    assert got == expected and sum(got.values()) == 60 * 50
    rate = analytics.first_choice_placement_rate(analytics.placement_option_weighted(p, a)).first()
    assert (rate.colocados, rate.primeira_opcao) == (3000, 2700)
