"""Token ids in binary records: exact round trips and damaged files.  All texts are made up for the tests."""

from __future__ import annotations

import glob
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from admitspark.llm import records, tokenids

TEXTS = [None, "", " ", "a", "The dog's  12 barks\n\nend ", "ação é boa " * 400, "日本語のテキスト", "x" * 9000, "a b", "a b",
         "<|endoftext|> and\ttabs b", "<|ENDOFTEXT|>, it's",
         "x*** é&& ß_ ÷. »., ñ' ó'll 日本。. ﬁ! Ω. İ.",
         "Word,word... 'S x's, A.B! 1,000;", "\x1c a\x85b\u3000c\x0bd,\u0301 e;\u0301", "é ́x İstanbul ΣΑΣ ς"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_checksum_equals_published_values():
    assert records.crc32c(b"123456789") == 0xE3069283
    assert records.crc32c(bytes(32)) == 0x8A9136AA
    assert records.crc32c(bytes(range(32))) == 0x46DD794E
    assert records.crc32c(b"") == 0
    whole = bytes(range(256)) * 9 + b"ab"
    register = 0xFFFFFFFF
    for byte in whole:      # bit by bit
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (records.POLYNOMIAL if register & 1 else 0)
    assert records.crc32c(whole) == register ^ 0xFFFFFFFF


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        encoder = tokenids.TokenEncoder(file.read(), end=2)
    assert encoder.by_runs == name.startswith("word")
    whole = Tokenizer.from_file(path)
    for text in TEXTS:
        ids = np.frombuffer(encoder.encode(text), dtype=f"<u{encoder.width}").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]


def test_a_word_in_many_texts_is_encoded_once(vocabulary, monkeypatch):
    encoder = tokenids.TokenEncoder(vocabulary, end=2)
    texts = [f"{text or ''} Harbour, quiet lanterns{mark}" for mark in (".", "...", " ", "\n-") for text in TEXTS]
    expected = [encoder.encode(text) for text in texts]
    given = []

    class Model:
        def tokenize(self, word, model=encoder.model):
            given.append(word)
            return model.tokenize(word)

    monkeypatch.setattr(encoder, "model", Model())
    assert list(encoder.encode_all(pa.array(["left out", None, *texts]).slice(2))) == expected
    assert len(given) == len(set(given)) and {"harbour", "quiet", "lanterns"} <= set(given)
    monkeypatch.setattr(tokenids, "BYTES_AT_ONCE", 100)
    assert list(encoder.encode_all(pa.array(texts))) == expected


def write(spark, folder, vocabulary, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, part string, start string").repartition(3)
    records.write_records(frame, folder, "doc_id", tokenids.token_serializer(vocabulary, "text", 2), unit=2)


def test_records_come_back_in_order_and_shuffled(spark, tmp_dir, vocabulary):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(3, "again", None, None), (None, "no id", None, None)]
    write(spark, tmp_dir, vocabulary, rows)
    encoder = tokenids.TokenEncoder(vocabulary, end=2)
    expected = sorted(((-1 if i is None else i), encoder.encode(t)) for i, t, *_ in rows)
    lists = records.read_records(spark, tmp_dir, decode=lambda found: (i.tolist() for i in tokenids.read_ids(found, 2)), decoded_type="array<int>")
    assert all(r.record[-1] == 2 and len(r.record) == r.size for r in lists.collect())
    for seed in (None, 7):
        found = records.read_records(spark, tmp_dir, seed).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.record)) for r in found) == expected
        start = 0
        for r in sorted(found, key=lambda r: r.start):
            assert (r.start, r.size) == (start, len(r.record) // 2)
            start += r.size
        ids = [-1 if r.doc_id is None else r.doc_id for r in found]
        assert (ids == sorted(ids)) == (seed is None)


def test_an_empty_table_gives_no_records(spark, tmp_dir, vocabulary):
    write(spark, tmp_dir, vocabulary, [])
    assert records.read_records(spark, tmp_dir).count() == 0


def test_a_damaged_record_is_noticed(spark, tmp_dir, vocabulary):
    write(spark, tmp_dir, vocabulary, [(1, "some words", None, None)])
    path, = glob.glob(f"{tmp_dir}/part-*.records")
    with open(path, "r+b") as file:
        file.seek(13)
        file.write(b"\xff")
    with pytest.raises(Exception, match="checksum"):
        records.read_records(spark, tmp_dir).collect()
