"""Toxicity scores from compression lengths under two zstandard dictionaries.

One dictionary is trained on ordinary text.  The other is trained on the
passages of toxic texts that set them apart, words or phrases, and also holds
the ordinary dictionary, so ordinary text costs the same under both.  Every
text is cut into windows of whole words; a window that shrinks further under
the toxic dictionary speaks for toxicity.  The shares of windows beyond a few
thresholds of that saving are calibrated on labelled texts that no dictionary
has seen, which gives a score between 0 and 1.

The model is fitted on the driver from a sample of bounded size
(``MAX_TRAIN_DOCS`` texts a class of at most ``MAX_TRAIN_CHARS`` characters);
scoring reads whole texts in parallel tasks.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitspark.llm.textbytes import text_buffer
from admitspark.tasks import ship_with_tasks

MAX_SAMPLES = 100_000          # samples that a dictionary is trained on
MAX_TRAIN_DOCS = 3000          # labelled texts a class in the training sample
MAX_TRAIN_CHARS = 20_000       # longer texts are scored but not trained on
WINDOW_WORDS = 8
WINDOW_BYTES = 256             # a longer run without spaces is cut
THRESHOLDS = (1, 2, 3, 4, 6, 8)  # bytes a window saves under the toxic dictionary
ORDINARY_BYTES = 32_768        # size of the ordinary dictionary
TOXIC_BYTES = 16_384           # most that toxic passages add
PASSAGE_WORDS = 4              # longest telling passage
LEAST_TEXTS = 3                # toxic texts that a telling passage recurs in
WINDOWS_AT_ONCE = 20_000
TOXIC_WEIGHT = 0.35            # below one half: a clean text lost costs more than a toxic one kept
WORD = re.compile(r"[^\W_]+")


@dataclass
class ToxicityModel:
    """Two dictionaries of equal length and the calibration of their difference."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray        # one for each threshold, one for the mean saving, a constant


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, text number) of the windows; bounds[i] to bounds[i + 1] is window i."""
    gaps = np.flatnonzero(data <= 32)
    text_of = np.searchsorted(offsets, gaps, "right") - 1
    order = np.arange(len(gaps)) - np.searchsorted(gaps, offsets[text_of])
    cuts = np.union1d(gaps[order % WINDOW_WORDS == WINDOW_WORDS - 1], offsets)
    length = np.diff(cuts)
    if len(length) and length.max() > WINDOW_BYTES:
        more = [np.arange(cuts[i] + WINDOW_BYTES, cuts[i + 1], WINDOW_BYTES)
                for i in np.flatnonzero(length > WINDOW_BYTES)]
        cuts = np.union1d(cuts, np.concatenate(more))
    return cuts, np.searchsorted(offsets, cuts[:-1], "right") - 1


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=4096, dict_size=len(content), format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False,
        write_checksum=False, write_dict_id=False)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=params)


def _lengths(compressor: zstandard.ZstdCompressor, data: memoryview, cuts: np.ndarray) -> np.ndarray:
    segments = np.stack([cuts[:-1], np.diff(cuts)], axis=1).astype("<u8").tobytes()
    out = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, segments), threads=0)
    return np.fromiter((len(x) for x in out), dtype=np.int64, count=len(cuts) - 1)


class Scorer:
    """Window savings, features and scores of texts under one model."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.compressors = _compressor(model.ordinary), _compressor(model.toxic)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the share of windows that save at least each threshold, and the mean saving."""
        data, offsets = text_buffer(texts)
        out = np.zeros((len(texts), len(THRESHOLDS) + 1))
        if not len(data):
            return out
        cuts, text_of = _windows(data, offsets)
        count = np.bincount(text_of, minlength=len(texts))
        for i in range(0, len(cuts) - 1, WINDOWS_AT_ONCE):
            part = cuts[i:i + WINDOWS_AT_ONCE + 1]
            view = memoryview(np.ascontiguousarray(data[part[0]:part[-1]]))
            plain, toxic = (_lengths(c, view, part - part[0]) for c in self.compressors)
            saved, rows = plain - toxic, text_of[i:i + WINDOWS_AT_ONCE]
            for k, least in enumerate(THRESHOLDS):
                out[:, k] += np.bincount(rows, saved >= least, minlength=len(texts))
            out[:, -1] += np.bincount(rows, saved, minlength=len(texts))
        return out / np.maximum(count, 1)[:, None]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return logistic(self.features(texts), self.model.weights)


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    z = features @ weights[:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton steps; toxic texts carry ``TOXIC_WEIGHT`` of the weight."""
    scale = np.maximum(x.std(axis=0), 1e-9)
    rows = np.hstack([x / scale, np.ones((len(x), 1))])
    balance = np.where(y == 1, TOXIC_WEIGHT / max(y.mean(), 1e-9),
                       (1 - TOXIC_WEIGHT) / max(1 - y.mean(), 1e-9))
    w = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (balance * (p - y)) / len(y) + ridge * w
        curve = (rows * (balance * p * (1 - p))[:, None]).T @ rows / len(y) + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return np.append(w[:-1] / scale, w[-1])


def _distinct(texts: list[str]) -> list[str]:
    """Leave out texts that share word runs with an earlier one, so that copies don't pass for vocabulary."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = WORD.findall(text)
        runs = sorted({zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))})[:4]
        if not seen.intersection(runs):
            kept.append(text)
        seen.update(runs)
    return kept


def _trained(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary trained on the samples, or the samples themselves if they are too few."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def _telling_runs(toxic: list[str], ordinary: list[str]) -> set[str]:
    """Runs of up to ``PASSAGE_WORDS`` words that significantly more toxic than ordinary texts contain.

    A longer run is only counted where both of its shorter parts recur in toxic texts.
    """
    n, m = max(len(toxic), 1), max(len(ordinary), 1)
    ours_in, theirs_in = ([WORD.findall(text) for text in texts] for texts in (toxic, ordinary))
    recurring: dict[str, int] = {}
    found = set()
    for size in range(1, PASSAGE_WORDS + 1):
        def runs(words: list[str]) -> set[str]:
            return {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)
                    if size == 1 or (" ".join(words[i:i + size - 1]) in recurring and " ".join(words[i + 1:i + size]) in recurring)}

        ours = Counter(run for words in ours_in for run in runs(words))
        ours = {run: a for run, a in ours.items() if a >= LEAST_TEXTS}
        theirs = Counter(run for words in theirs_in for run in runs(words) if run in ours)
        for run, a in ours.items():
            b = theirs[run]
            p = (a + b) / (n + m)
            spread = math.sqrt(p * (1 - p) * (1 / n + 1 / m)) or 1e-9
            # there are many more runs than words, so more of them stand out by chance
            if (a / n - b / m) / spread > (3.5 if size == 1 else 5) and (a + 0.5) / n > 6 * (b + 0.5) / m:
                found.add(run)
        recurring = ours
    return found


def _passages(text: str, telling: set[str]) -> Iterator[bytes]:
    """The longest telling passage from each word of a text on, as it is written there."""
    spans = [match.span() for match in WORD.finditer(text)]
    words = [text[start:end] for start, end in spans]
    for i in range(len(words)):
        for size in range(min(PASSAGE_WORDS, len(words) - i), 0, -1):
            if " ".join(words[i:i + size]) in telling:
                yield f" {text[spans[i][0]:spans[i + size - 1][1]]} ".encode()
                break


def fit_toxicity(texts: list[str], labels: list[int], max_samples: int = MAX_SAMPLES) -> ToxicityModel:
    """Train both dictionaries on two thirds of the texts and calibrate on the rest.

    Each dictionary is trained on its first ``max_samples`` samples: 100 bytes of
    ordinary text, or a telling passage of a toxic one.  Without texts of both classes
    every score is the share of toxic labels.
    """
    texts, labels = [t.lower() for t in texts], np.asarray(labels)
    third = np.arange(len(texts)) % 3 == 2
    kind = lambda label: _distinct([t for t, y, held in zip(texts, labels, third) if y == label and not held])
    toxic, ordinary = kind(1), kind(0)
    if not toxic or not ordinary or len(set(labels[third])) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6))
        return ToxicityModel(b" ", b" ", np.append(np.zeros(len(THRESHOLDS) + 1), math.log(share / (1 - share))))
    chunks = [raw[i:i + 100] for text in ordinary for raw in [text.encode()] for i in range(0, len(raw), 100)]
    base = _trained(chunks[:max_samples], ORDINARY_BYTES)
    telling = _telling_runs(toxic, ordinary)
    passages = [passage for text in toxic for passage in _passages(text, telling)]
    added = _trained(passages[:max_samples], TOXIC_BYTES) if passages else b" "
    # what stands last in a dictionary is found first
    model = ToxicityModel(base + bytes(len(added)), base + added, np.zeros(len(THRESHOLDS) + 2))
    held = pa.array([t for t, h in zip(texts, third) if h], pa.large_string())
    model.weights = _fit_logistic(Scorer(model).features(held), labels[third])
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", max_docs: int = MAX_TRAIN_DOCS,
                    max_chars: int = MAX_TRAIN_CHARS) -> tuple[list[str], list[int]]:
    """At most ``max_docs`` labelled texts a class, in an order fixed by a hash of the id.

    The ids are chosen first (their number is bounded, so they are broadcast);
    documents are then read once, whole.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    pick = lambda label: known.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(max_docs)
    chosen = pick(0).unionByName(pick(1))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .where(F.length("_text").between(1, max_chars))
            .join(F.broadcast(chosen), "_id")
            .select("_id", "_text", "_label").toPandas())
    rows = rows.iloc[np.argsort(rows["_id"].map(lambda i: zlib.crc32(b"order" + str(i).encode())), kind="stable")]
    return rows["_text"].tolist(), rows["_label"].tolist()


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score in [0, 1] for each whole text; null and empty texts get the score of a text without windows."""
    state: list[Scorer] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(Scorer(model))
        return pa.array(state[0].scores(texts))

    return score(F.lower(F.col(text) if isinstance(text, str) else text))


ship_with_tasks(__name__)
