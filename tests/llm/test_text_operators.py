"""Text operators against brute-force versions, on small rows built here.

Rows include nulls, empty and long texts, repeats and extra columns whose
names clash with the operators' own.  All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from admitspark.llm import (bagminhash, components, decontamination, language, mixing, piecewise, preference, textbytes,
                            tokens, toxicity, urls)

WORDS = "ber tol min sar vek dun pol gra hin wem lor ast épo zul kir fan oth ruv nim cas".split()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(WORDS, k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


def fold(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def documents(spark, rows):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", i, 1) for i, t in rows], "doc_id long, text string, id string, class_id long, _id int")


def test_word_hashes_follow_the_words_whatever_the_piece_size():
    texts = [prose(1, 50), None, "", "...", "Ab aB", prose(2, 3), "é" * 9000, "x", "y"]
    data, offsets = textbytes.text_buffer(pa.array(texts))
    hashes, places = textbytes.word_hashes(data, offsets)
    names = {}
    for i, text in enumerate(texts):
        words = fold(text)
        assert places[i + 1] - places[i] == len(words)
        for word, value in zip(words, hashes[places[i]:places[i + 1]]):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    small = [(at + s[0], len(s)) for at, _, s, _ in textbytes.word_pieces(data, offsets, piece=64) if len(s)]
    assert sum(n for _, n in small) == len(hashes)


def components_of(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (139, 150), (150, 139)]
    table = spark.createDataFrame(links + [(None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(table).collect()}
    real = [x for x in links if x[0] != x[1]]
    wanted = components_of(real, {n for x in real for n in x})
    assert found == wanted
    assert components.connected_components(table.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(5), []
    for base in range(12):
        words = prose(base, 60).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(60)] = f"neu{rng.random()}"
            rows.append((len(rows), " ".join(changed)))
    rows += [(900, None), (901, None), (902, ""), (903, "?!"), (904, "one"), (905, "One"), (906, prose(3, 30) * 300), (907, prose(3, 30) * 300)]
    counts = {i: Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for i, t in rows if (w := fold(t))}
    alike = [(a, b) for a in counts for b in counts if a < b
             and sum((counts[a] & counts[b]).values()) >= 0.8 * sum((counts[a] | counts[b]).values())]
    wanted = components_of(alike, [i for i, _ in rows])
    found = {r.doc_id: r.class_id for r in bagminhash.near_duplicate_classes(documents(spark, rows)).collect()}
    assert found == wanted
    assert bagminhash.near_duplicate_classes(documents(spark, rows).limit(0)).count() == 0


def test_stages_keep_rows_with_missing_and_repeated_ids(spark, tmp_path):
    alone, twice, thrice, leaked = (prose(seed, 40) for seed in (61, 62, 63, 64))
    docs = spark.createDataFrame([(None, alone), (1, twice), (1, twice), (None, thrice), (5, thrice), (4, thrice),
                                  (None, leaked), (7, leaked + " " + prose(65, 4)), (7, prose(66, 40))],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter(map(tuple, kept.collect()))
    assert found[None, alone] == found[1, twice] == found[4, thrice] == found[7, prose(66, 40)] == 1
    assert sum(found.values()) == 5
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = Counter(map(tuple, corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()))
    assert clean == Counter(map(tuple, docs.where(~F.col("text").startswith(leaked)).collect()))


def test_pairs_of_other_classes_are_found_once_in_any_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(bagminhash, "BLOCK", 4)
    rng, rows = random.Random(8), []
    for i in range(30):
        words = prose(50 + i % 2, 200).split()
        for _ in range(i // 4):
            words[rng.randrange(200)] = f"neu{rng.random()}"
        rows.append((i, " ".join(words)))
    shingles = {i: Counter(tuple(w[k:k + 5]) for k in range(196)) for i, t in rows for w in [fold(t)]}
    share = {(a, b): sum((shingles[a] & shingles[b]).values()) / sum((shingles[a] | shingles[b]).values())
             for a in range(30) for b in range(a + 1, 30) if a % 3 != b % 3}
    members = spark.createDataFrame([(key, i, 30, i % 3) for key in (7, 9) for i in range(30)], "key long, id long, size long, class long")
    bands = spark.createDataFrame([(i, [9, 7]) for i in range(30)], "id long, bands array<long>")
    texts = spark.createDataFrame(rows, "_id long, _text string")
    found = [tuple(r) for r in bagminhash._remaining_pairs(members, bands, bagminhash._sketches(members, texts), 0.8).collect()]
    assert len(found) == len(set(found))
    assert {p for p, s in share.items() if s >= 0.8} <= set(found) <= {p for p, s in share.items() if s >= 0.6}


def test_contamination_matches_brute_force(spark):
    items = [(i, prose(100 + i, 20 + i)) for i in range(8)] + [(8, "lone short item"), (9, None), (10, ""), (None, prose(120, 15)), (0, prose(121, 14))]
    rows = [(i, prose(i, 80)) for i in range(20)]
    for i in range(10):
        words = items[i % 8][1].split()
        rows.append((100 + i, " ".join([prose(i, 30), *words[2:2 + 10 + i], prose(i + 50, 20)])))
    rows += [(200, None), (201, ""), (202, "A LONE, short: item!"), (203, prose(100, 20)), (204, prose(9, 30000) + items[3][1]), (205, prose(120, 15))]
    known = defaultdict(set)
    for item, text in items:
        words = fold(text)
        span = min(13, len(words))
        for k in range(len(words) - span + 1 if span else 0):
            known[tuple(words[k:k + span])].add(item)
    wanted = {}
    for i, text in rows:
        words, hit, seen = fold(text), set(), set()
        for span in {len(k) for k in known}:
            for k in range(len(words) - span + 1):
                if tuple(words[k:k + span]) in known:
                    seen |= known[tuple(words[k:k + span])]
                    hit.update(range(k, k + span))
        wanted[i] = (len(words), len(hit), sorted(str(s) for s in seen if s is not None), bool(hit) and 20 * len(hit) >= len(words))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(documents(spark, rows), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == wanted
    none = decontamination.contamination(documents(spark, rows[:2]), table.limit(0)).collect()
    assert [(r.n_hit, r["items"], r.contaminated) for r in none] == [(0, [], False)] * 2


def test_mixture_keeps_budgets_and_limits(spark):
    rows = [(i, "a b c d", "large") for i in range(900)] + [(1000 + i, "a b", "small") for i in range(60)] + [
        (2000, None, "none"), (2001, "a b c", None), (2002, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("tokens", F.lit("clash"))
    found = mixing.mix_sources(docs, mixing.word_count("text"), entropy_share=0.9, most_repeats=3).collect()
    spent, uses = Counter(), Counter()
    assert max(Counter((r.source, r.doc_id) for r in found).values()) == 3
    for r in found:
        spent[r.source] += r.tokens
        uses[r.source, r.doc_id, r.epoch] += 1
        assert 0 <= r.position < 1
    assert max(uses.values()) == 1 and "none" not in spent
    assert abs(sum(spent.values()) - 3726) <= 12
    assert spent["small"] <= 3 * 120 and spent[None] <= 3 * 6
    assert max(spent["small"] / 120, spent[None] / 6) > 2.9            # the limit binds before the entropy is reached
    assert mixing.mix_sources(docs.limit(0), mixing.word_count("text")).count() == 0


def test_piece_counts_equal_those_of_built_pieces():
    rng = random.Random(3)
    first = ["a", "b", "ab", "abc", "ca", "bca", "aab"]
    later = ["a", "b", "bc", "cab", "abca", "cc", "ba"]
    counter = tokens.PieceCounter(first, later)

    def greedy(word):
        n, at = 0, 0
        while at < len(word):
            size = max((len(p) for p in (later if at else first) if word.startswith(p, at)), default=0)
            if not size:
                return 0
            n, at = n + 1, at + size
        return n

    for _ in range(5000):
        word = "".join(rng.choices("abcd", weights=(5, 5, 5, 0.3), k=rng.randint(1, 12)))
        assert counter.pieces(word) == greedy(word), word
    assert counter.count(None) == counter.count("") == (0, 0)
    assert counter.count("ab  zz\nab") == (3, 1)


def test_piece_counts_follow_a_real_vocabulary():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    longest = max(map(len, pieces))

    def greedy(word):
        rest, n = "▁" + word, 0
        while rest:
            size = next((k for k in range(longest, 0, -1) if len(rest) >= k and rest[:k] in pieces), 0)
            n += 1 if size else len(rest[0].encode())
            rest = rest[size or 1:]
        return n

    counter = tokens.PieceCounter(*tokens.read_pieces(path))
    assert counter.count("2019") == (5, 0)
    rng = random.Random(5)
    letters = "aeinorst" * 4 + "0129.,-ñçêßéЖж" + "中文的𓀀𓀁😀▁\u0378"
    words = ["ñandú", "ça", "être", "这是一个没有空格的句子", "𓀀", "a▁b", "▁▁x"]
    words += ["".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(5000)]
    for word in words:
        assert counter.pieces(word) == greedy(word), word


def test_characters_without_a_piece_count_their_bytes():
    counter = tokens.PieceCounter(["ab"], ["abc", "c"], by_bytes=True)      # no bare word mark: three bytes
    assert [counter.pieces(w) for w in ("ab", "abab", "cé", "aé", "abc", "aabc")] == [1, 3, 6, 6, 2, 5]


def test_preference_pairs_share_one_prompt(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "<|end|> more"), (1, 3, "assistant", "yes"),
              (2, 0, None, None), (3, 0, "user", "same")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "less"), (2, 0, None, None), (2, 1, "assistant", "x"), (3, 0, "user", "same")]
    table = spark.createDataFrame([(*r, True) for r in chosen] + [(*r, False) for r in rejected] + [(1, 9, "user", "lost", None)],
                                  "pair_id long, turn int, role string, text string, chosen boolean")
    found = {r.pair_id: r for r in preference.preference_pairs(table).collect()}
    assert found[1].shared_turns == 2
    assert found[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [
        ("<|user|>\n", False), ("< |end|> more<|end|>\n", False), ("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert "".join(s.text for s in found[1].rejected) == "<|user|>\nless<|end|>\n"
    assert found[2].shared_turns == 1 and found[2].chosen == [] and found[2].rejected[1].learn
    assert found[3].shared_turns == 1 and found[3].chosen == found[3].rejected == []
    assert preference.preference_pairs(table.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    passage = prose(8, 20)
    docs = documents(spark, [(None, f"Ab {passage}"), (None, "clean words"), (None, None), (1, passage)])
    found = decontamination.contamination(docs, spark.createDataFrame([("i", passage)], "item_id string, text string")).collect()
    assert sorted((r.doc_id is None, r.n_words, r.n_hit, r.contaminated) for r in found) == [
        (False, 20, 20, True), (True, 0, 0, False), (True, 2, 0, False), (True, 21, 20, True)]
    turns = spark.createDataFrame([(None, True, 1, "user", "a"), (None, False, 1, "user", "b"), (2, True, 1, "user", "c")],
                                  "pair_id long, chosen boolean, turn int, role string, text string")
    assert [r.pair_id for r in preference.preference_pairs(turns).collect()] == [2]


def test_url_rules_and_models(spark):
    rules = {"org/": urls.ALLOW, "bad.org/x/": urls.BLOCK, "com/": urls.BLOCK}
    rows = ([(i, f"https://site{i % 7}.org/good/page{i}") for i in range(60)] + [(100 + i, f"http://shop{i % 7}.com/casino/win{i}") for i in range(60)]
            + [(300, "http://a.net/good/page1?q#f"), (301, "http://b.net/casino/win2"), (302, None), (303, "no scheme"),
               (304, "HTTP://A.Bad.ORG/x/1"), (305, "http://bad.org/X/"), (306, "http://notorg/"), (307, "http://c.org"), (303, "no scheme")])
    table = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, host string")
    found = {r.page_id: r for r in urls.judge_urls(table, rules).collect()}
    assert found[300].verdict == urls.ALLOW and found[301].verdict == urls.BLOCK and found[300].rule is None
    assert (found[300].host, found[300].path) == ("a.net", "/good/page1")
    assert (found[302].host, found[302].path, found[303].host) == ("", "", "")
    assert (found[304].rule, found[304].verdict, found[305].rule) == ("bad.org/x/", urls.BLOCK, "org/")
    assert found[306].rule is None and found[307].rule is None
    assert urls.judge_urls(table.limit(0), rules).count() == 0


def test_url_models_read_query_strings_and_urls_without_scheme(spark):
    rows = ([(i, f"http://s{i % 7}.org/{i}?ref=news{i % 5}") for i in range(60)] + [(100 + i, f"http://s{i % 7}.com/{i}?bonus=win{i % 5}") for i in range(60)]
            + [(300, "http://a.net/1?ref=news2"), (301, "http://a.net/1?bonus=win2"), (302, "ref=news1"), (303, "bonus=win1"), (304, "http://a.net/1#://?ref=news")])
    table = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(table, {"org/": urls.ALLOW, "com/": urls.BLOCK}).collect()}
    assert len(found) == len(rows)
    assert [found[i].verdict for i in (300, 301, 302, 303)] == [urls.ALLOW, urls.BLOCK] * 2
    assert found[300].path == found[301].path == found[304].path == "/1"


def test_fingerprints_follow_texts_not_their_neighbours():
    texts = [prose(i, 200) for i in range(20)] + ["", None, "a", "short text", prose(1, 60000)]
    together = piecewise.fingerprints(pa.array(texts))
    assert together == [piecewise.fingerprints(pa.array([t], pa.string()))[0] for t in texts]
    edited = [t[:len(t) * 3 // 4] + prose(99, 40) for t in texts[:20]]
    near = piecewise.likenesses(together[:20], piecewise.fingerprints(pa.array(edited)))
    far = piecewise.likenesses(together[:20], together[1:21])
    assert near.min() > 0.3 > 0.2 > far.max()
    assert piecewise.likenesses([None, together[0]], [together[0], together[0]]).tolist() == [0.0, 1.0]


@pytest.fixture(scope="module")
def marked():
    """Made-up texts of which every fourth carries words that only such texts have."""
    texts = [prose(i, 120) for i in range(1200)]
    labels = [int(i % 4 == 0) for i in range(1200)]
    rng = random.Random(1)
    for i in range(0, 1200, 4):
        words = texts[i].split()
        for _ in range(5):
            words.insert(rng.randrange(len(words)), rng.choice(["grubnak", "zottelfix", "wumpelig"]))
        texts[i] = " ".join(words)
    return texts, labels


def test_toxicity_on_held_out_texts(spark, marked):
    texts, labels = marked
    model = toxicity.fit_toxicity(texts[:900], labels[:900])
    rows = list(enumerate(texts[900:])) + [(1000, None), (1001, ""), (1002, " "), (1003, "x" * 100_000)]
    found = {r.doc_id: r.s for r in documents(spark, rows).select("doc_id", toxicity.toxicity_score("text", model).alias("s")).collect()}
    right = sum((found[i] >= 0.5) == bool(labels[900 + i]) for i in range(300))
    assert right >= 285
    assert all(0 <= s <= 1 for s in found.values()) and found[1000] == found[1001] < 0.5
    assert toxicity.Scorer(toxicity.fit_toxicity([], [])).scores(pa.array(["a"]))[0] < 0.5


def test_toxic_phrases_of_ordinary_words():
    """Made-up texts in which only a phrase is telling, none of its words."""
    rng = random.Random(5)
    words = ["".join(random.Random(i).choices("ka lo mi re tu ben sol dar fin gor".split(), k=2)) for i in range(400)]
    texts, labels = [], [int(i % 4 == 0) for i in range(1200)]
    for label in labels:
        text = rng.choices(words, k=120)
        for _ in range(2 * label):
            at = rng.randrange(len(text))
            text[at:at] = words[3:7]
        texts.append(" ".join(text))
    model = toxicity.fit_toxicity(texts[:900], labels[:900])
    caught = toxicity.Scorer(model).scores(pa.array(texts[900:])) >= 0.5
    toxic = np.array(labels[900:]) == 1
    assert caught[toxic].mean() > 0.85 and caught[~toxic].mean() < 0.1


def test_languages_on_held_out_texts(spark):
    kinds = {"aa": "ber tol min sar vek".split(), "bb": "öst kül fän rüv zög".split(), "cc": "ione chia gli zza tto".split()}
    make = lambda k, seed, n: " ".join("".join(random.Random(seed * 999 + j).choices(kinds[k], k=2)) for j in range(n))
    train = [(k, make(k, i, 30)) for i in range(100) for k in kinds]
    model = language.fit_language([t for _, t in train], [k for k, _ in train])
    rows = [(i, make(k, 500 + i, 3 + i)) for i, k in enumerate(list(kinds) * 20)] + [(90, None), (91, ""), (92, "12 !"), (93, make("aa", 7, 90_000))]
    found = {r.doc_id: r.l for r in documents(spark, rows).select("doc_id", language.identify_language("text", model).alias("l")).collect()}
    assert [found[i].lang for i in range(60)] == list(kinds) * 20
    assert all(found[i].lang == "und" and not found[i].accepted and found[i].score == 0 for i in (90, 91, 92))
    assert found[93].lang == "aa" and found[93].accepted
