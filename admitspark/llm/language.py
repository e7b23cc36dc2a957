"""Language identification by averaged hashed subword embeddings and a linear softmax.

Subwords are runs of three and four bytes of lower-cased text that cross at
most the edge of a word.  Each hashes to one row of an embedding table; a text
is the average of its rows, and a linear softmax names the language.  Table and
softmax are trained together by stochastic gradient descent in numpy on a
sample of bounded size.  As both are linear, a trained model folds into one
table of scores per subword and language, which tasks sum over whole texts.

Held-back training texts set the softmax temperature and the score below which
a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitspark.llm.textbytes import text_buffer
from admitspark.tasks import ship_with_tasks

UNKNOWN = "und"
MAX_TRAIN_DOCS = 8000          # texts in the training sample, shared evenly by the languages
MAX_TRAIN_CHARS = 20_000       # longer texts are classified but not trained on
BUCKET_BITS = 16
DIMENSIONS = 16
SNIPPETS = 24_000              # training examples cut from the sample, of 5 to 400 bytes
LOST_SHARE = 0.001             # share of right predictions that rejection may cost
PIECE_BYTES = 1 << 20
LETTER = r"\p{L}"


def _letter_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTERS = _letter_table()


@dataclass
class LanguageModel:
    """Scores per subword and language, ready to be averaged."""

    languages: list[str]
    table: np.ndarray          # (2**BUCKET_BITS, languages)
    bias: np.ndarray
    least_score: float = 0.0   # predictions below it are rejected


def _subwords(letters: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, bucket) of the ``n``-byte subwords without an inner gap."""
    count = max(len(letters) - n + 1, 0)
    code = letters[:count].copy()
    whole = np.ones(count, dtype=bool)
    for k in range(1, n):
        code = code | (letters[k:k + count] << np.uint32(8 * k))
        if k < n - 1:
            whole &= letters[k:k + count] != 0
    code = (code + np.uint32(n)) * np.uint32(0x9E3779B1)
    at = np.flatnonzero(whole)
    return at, (code[at] >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _averages(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Mean table row over the subwords of each whole text; zero without subwords."""
    data, offsets = text_buffer(texts)
    total, count = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for a in range(0, len(data), PIECE_BYTES):
        letters = LETTERS[data[a:a + PIECE_BYTES + 3]]
        for n in (3, 4):
            at, bucket = _subwords(letters[:PIECE_BYTES + n - 1], n)
            row = np.searchsorted(offsets, np.arange(a, a + len(letters)), "right")[at] - 1
            inside = at + a + n <= offsets[row + 1]
            row, bucket = row[inside], bucket[inside]
            if not len(row):
                continue
            low = row[0]
            count[low:row[-1] + 1] += np.bincount(row - low)
            for k in range(table.shape[1]):
                total[low:row[-1] + 1, k] += np.bincount(row - low, table[bucket, k])
    return total / np.maximum(count, 1)[:, None]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest."""
    names = sorted(set(languages))
    if len(names) < 2:
        return LanguageModel(names or [UNKNOWN], np.zeros((1 << BUCKET_BITS, max(len(names), 1))), np.zeros(max(len(names), 1)))
    rng = np.random.default_rng(seed)
    label = np.searchsorted(names, languages)
    held = np.arange(len(texts)) % 5 == 4
    raw = [f" {t.lower()} ".encode() for t in texts]
    train = np.flatnonzero(~held)
    per = [train[label[train] == k] for k in range(len(names))]
    per = [p if len(p) else np.flatnonzero(label == k) for k, p in enumerate(per)]
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(names)), dtype=np.float32)
    weights += rng.normal(0, 0.1, weights.shape)
    bias = np.zeros(len(names), dtype=np.float32)
    batch, steps = 64, SNIPPETS // 64
    for step in range(steps):
        rate = 0.5 * (1 - step / steps) + 0.01
        kinds = rng.integers(0, len(names), batch)
        grams, rows = [], []
        for row, kind in enumerate(kinds):
            text = raw[rng.choice(per[kind])]
            size = int(rng.integers(5, 400))
            start = int(rng.integers(0, max(len(text) - size, 0) + 1))
            letters = LETTERS[np.frombuffer(text[start:start + size], dtype=np.uint8)]
            found = np.concatenate([_subwords(letters, n)[1] for n in (3, 4)])
            grams.append(found)
            rows.append(np.full(len(found), row))
        gram, row = np.concatenate(grams), np.concatenate(rows)
        count = np.maximum(np.bincount(row, minlength=batch), 1).astype(np.float32)
        mean = np.zeros((batch, DIMENSIONS), dtype=np.float32)
        np.add.at(mean, row, embed[gram])
        mean /= count[:, None]
        slope = _softmax(mean @ weights + bias)
        slope[np.arange(batch), kinds] -= 1
        back = slope @ weights.T / count[:, None]
        np.add.at(embed, gram, -rate * 4 * back[row])
        weights -= rate * mean.T @ slope / batch * 8
        bias -= rate * slope.mean(axis=0)
    model = LanguageModel(names, (embed @ weights).astype(np.float64), bias.astype(np.float64))
    _calibrate(model, pa.array([r.decode() for r, h in zip(raw, held) if h], pa.large_string()), label[held])
    return model


def _calibrate(model: LanguageModel, texts: pa.Array, label: np.ndarray) -> None:
    """Scale the scores to the temperature of least log loss and set the rejection score."""
    if not len(label):
        return
    z = _averages(texts, model.table) + model.bias
    losses = {t: -np.log(_softmax(z * t)[np.arange(len(label)), label] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
    heat = min(losses, key=losses.get)
    model.table, model.bias = model.table * heat, model.bias * heat
    p = _softmax(z * heat)
    right = p.argmax(axis=1) == label
    if right.any():
        model.least_score = float(np.quantile(p.max(axis=1)[right], LOST_SHARE)) * 0.999


def sample_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     max_docs: int = MAX_TRAIN_DOCS, max_chars: int = MAX_TRAIN_CHARS) -> tuple[list[str], list[str]]:
    """About ``max_docs`` texts with a known language, as many of each language as there are, chosen by a hash of the id."""
    known = docs.where(F.col(lang_col).isNotNull() & F.length(text_col).between(1, max_chars))
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return [], []
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_docs / len(sizes) / n))])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("language")), F.lit(1_000_000)) / 1e6
    rows = (known.where(draw < share[F.col(lang_col)])
            .select(F.xxhash64(id_col).alias("_o"), F.col(text_col).alias("_t"), F.col(lang_col).alias("_l"))
            .toPandas().sort_values(["_o", "_t"]))
    return rows["_t"].tolist(), rows["_l"].tolist()


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct ``lang``, ``score``, ``accepted`` for each whole text.

    Texts that are null or have no letter are ``und`` with score 0 and are
    not accepted; neither are predictions below the calibrated score.
    """
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        p = _softmax(_averages(texts, model.table) + model.bias)
        names = pa.array(model.languages).take(pa.array(p.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(p.max(axis=1))], ["lang", "score"])

    found = predict(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")))
    lettered = F.coalesce(text.rlike(LETTER), F.lit(False))
    return F.struct(F.when(lettered, found["lang"]).otherwise(UNKNOWN).alias("lang"),
                    F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
                    (lettered & (found["score"] >= model.least_score)).alias("accepted"))


ship_with_tasks(__name__)
