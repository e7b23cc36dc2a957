"""Source divergence against a count with dictionaries and whole numbers.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from admitspark.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["a", "Ab", "eightlet", "ninelette", "sixteen-letters", "sixteenletterrss", "seventeenletterss", "ção", "É", "é", "x1y",
         "日本語のとても長いことば", "w" * 300, "W" * 299 + "v", "exactlyeight", "zz"]


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def expected(rows, least_docs: int, most_terms: int) -> set[tuple]:
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        counts[lang or "", source or ""].update(terms(text))
        docs[lang or ""].update(set(terms(text)))
    for lang, seen in docs.items():
        common = {t for t, n in seen.items() if n >= least_docs}
        sources = [s for at, s in counts if at == lang]

        def shares(count):
            total = sum(count[t] for t in common)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(common)) for t in common}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in common), o) for o in sources if o != s]
            telling = [(own[s][t] - whole[t], t) for t in common if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", telling, most_terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)}
    return out


def test_audit_equals_brute_force(spark):
    draw = random.Random(5)
    rows = [(" ".join(draw.choices(WORDS, k=draw.randrange(12))) + ".", draw.choice(["en", "pt", None]), draw.choice(["s", "S2", None, ""]))
            for _ in range(300)]
    rows += [(None, "en", "s"), ("", "de", "empty"), ("only once", "de", "other"), ("7 - 8", "en", "no terms")] + rows[:3]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, count int")
    found = [tuple(r) for r in divergence.source_divergence(frame.repartition(5), least_docs=20, most_terms=4).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 20, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("chunk", [40, 1000, 8 << 20])
def test_texts_of_any_length_are_counted_once(monkeypatch, chunk):
    monkeypatch.setattr(divergence, "CHUNK_BYTES", chunk)
    draw = random.Random(chunk)
    texts = [None, ""] + [" ".join(draw.choices(WORDS, k=n)) for n in (1, 3, 500, 40, 2)]
    groups = np.array([0, 1, 0, 1, 0, 1, 1])
    counts, docs = Counter(), Counter()
    for found, group, count, texts_with in divergence.count_terms(pa.array(texts), groups):
        for key, n, d in zip(zip(found, group.tolist()), count.tolist(), texts_with.tolist()):
            counts[key] += n
            docs[key] += d
    assert counts == Counter((t.encode(), g) for text, g in zip(texts, groups.tolist()) for t in terms(text))
    assert docs == Counter((t.encode(), g) for text, g in zip(texts, groups.tolist()) for t in set(terms(text)))


def test_radix_order_is_stable_and_compares_keys_in_turn():
    draw = np.random.default_rng(3)
    a, b = (draw.integers(0, 2 ** 63, 50, dtype=np.uint64)[draw.integers(0, 50, 2000)] for _ in range(2))
    assert divergence.radix_order(a, b).tolist() == np.lexsort((b, a)).tolist()
    assert divergence.radix_order(np.zeros(0, dtype=np.uint64)).tolist() == []
