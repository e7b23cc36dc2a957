"""Near-duplicate classes of documents by weighted Jaccard similarity of word shingles.

A document is the multiset of its runs of five words.  Its signature comes
from hierarchical Poisson processes: each shingle's weight axis is cut into
dyadic intervals, a process of matching rate runs on every interval that the
shingle's count reaches, and each point falls on a random component and a
random weight level.  A component keeps the first point at a level that the
count covers.  Two documents agree in a component with a probability equal to
their weighted Jaccard similarity.

Signatures are cut into bands.  Documents with an equal band share a bucket and
are compared exactly: first each with the most central member of its bucket,
then, where a bucket still holds several classes, with every member of another
class whose sketch, a longer signature of one bit per component, is close enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitspark.llm.components import connected_components
from admitspark.llm.tables import stored
from admitspark.llm.textbytes import MIX, mix64, powers, row_ranges, text_buffer, word_hashes
from admitspark.tasks import ship_with_tasks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 5            # at similarity 0.8 a pair shares no band once in 300,000 cases
SKETCH_BITS = 2048
BLOCK = 2000                   # members of a bucket that one task compares with the whole bucket
WORDS_AT_ONCE = 200_000
POINTS_AT_ONCE = 32_768
SHINGLE_BASE = 0x2545F4914F6CDD1D


def shingle_counts(hashes: np.ndarray, places: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text row, shingle, count) of all texts; a text of fewer words is one shingle."""
    words = np.diff(places)
    rows = np.repeat(np.arange(len(words)), np.where(words >= size, words - size + 1, np.minimum(words, 1)))
    first = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(words)))])[rows]
    starts = places[rows] + np.arange(len(rows)) - first
    weights = powers(SHINGLE_BASE, size)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    shingles = np.zeros(len(rows), dtype=np.uint64)
    left = places[rows + 1] - starts
    for k in range(size):
        shingles += np.where(k < left, padded[starts + k], 0).astype(np.uint64) * weights[k]
    shingles = mix64(shingles)
    order = np.lexsort((shingles, rows))
    rows, shingles = rows[order], shingles[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
    at = np.flatnonzero(new)
    return rows[at], shingles[at], np.diff(np.append(at, len(rows)))


def signatures(rows: np.ndarray, items: np.ndarray, counts: np.ndarray, texts: int,
               size: int = BANDS * ROWS) -> np.ndarray:
    """Weighted minwise signatures, one row of ``size`` values per text; infinite for a text without items."""
    found = np.full(texts * size, np.inf)
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1          # dyadic intervals (0,1], (1,2], (2,4], ...
    row, item, count = (np.repeat(x, levels) for x in (rows, items, counts))
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    span = np.maximum(below, 1)
    seed = mix64(item + level.astype(np.uint64) * MIX)
    x, step = np.zeros(len(row)), 1
    while len(row):
        take = int(np.clip(POINTS_AT_ONCE // len(row), 1, 256))
        turns = np.arange(step, step + take, dtype=np.uint64) * MIX
        draw = mix64(seed[:, None] + turns[None, :])
        gaps = np.empty((len(row), take + 1))
        gaps[:, 0] = x
        gaps[:, 1:] = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / span[:, None]
        at = np.cumsum(gaps, axis=1)[:, 1:]
        spot = mix64(draw)
        component = (spot % np.uint64(size)).astype(np.int64)
        height = below[:, None] + 1 + ((spot >> np.uint64(33)) % span[:, None].astype(np.uint64)).astype(np.int64)
        valid = height <= count[:, None]
        np.minimum.at(found, (row[:, None] * size + component)[valid], at[valid])
        x, step = at[:, -1], step + take
        going = x < found.reshape(texts, size).max(axis=1)[row]
        row, seed, x, span, below, count = (v[going] for v in (row, seed, x, span, below, count))
    return found.reshape(texts, size)


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band; equal exactly when all values of the band are equal."""
    bits = signature.view(np.uint64).reshape(len(signature), bands, -1)
    keys = np.broadcast_to(mix64(np.arange(bands, dtype=np.uint64)), bits.shape[:2]).copy()
    for k in range(bits.shape[2]):
        keys = mix64(keys ^ bits[:, :, k])
    return keys.view(np.int64)


def _band_lists(texts: pa.Array) -> pa.Array:
    """Band keys of each text; null for texts without words."""
    data, offsets = text_buffer(texts)
    hashes, places = word_hashes(data, offsets)
    out = np.zeros((len(texts), BANDS), dtype=np.int64)
    for a, b in row_ranges(places, WORDS_AT_ONCE):
        part = places[a:b + 1]
        if part[-1] > part[0]:
            found = shingle_counts(hashes[part[0]:part[-1]], part - part[0])
            out[a:b] = band_keys(signatures(*found, b - a))
    lists = pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), BANDS).cast(pa.list_(pa.int64()))
    return pa.compute.if_else(pa.array(np.diff(places) > 0), lists, pa.scalar(None, lists.type))


def sketch_bits(signature: np.ndarray) -> np.ndarray:
    """One bit per value, packed into 64-bit numbers; unequal values have unequal bits half of the time."""
    return np.packbits((mix64(signature.view(np.uint64)) & np.uint64(1)).astype(bool), axis=1).view(np.int64)


def most_unlike_bits(similarity: float, bits: int = SKETCH_BITS) -> int:
    """Unequal sketch bits that a pair of this similarity exceeds once in 30,000 cases (four deviations)."""
    share = (1 - similarity) / 2
    return int(bits * share + 4 * (bits * share * (1 - share)) ** 0.5)


def _sketch_lists(texts: pa.Array) -> pa.Array:
    """Sketch of each text that has words."""
    hashes, places = word_hashes(*text_buffer(texts))
    out = np.zeros((len(texts), SKETCH_BITS // 64), dtype=np.int64)
    for a, b in row_ranges(places, WORDS_AT_ONCE):
        part = places[a:b + 1]
        if part[-1] > part[0]:
            found = shingle_counts(hashes[part[0]:part[-1]], part - part[0])
            out[a:b] = sketch_bits(signatures(*found, b - a, SKETCH_BITS))
    return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), out.shape[1]).cast(pa.list_(pa.int64()))


def _overlaps(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts."""
    sides = []
    for texts in (first, second):
        sides.append(word_hashes(*text_buffer(texts)))
    (h1, p1), (h2, p2) = sides
    out = np.zeros(len(first))
    for a, b in row_ranges(p1 + p2, WORDS_AT_ONCE):
        rows, items, counts = (np.concatenate(x) for x in zip(*(
            shingle_counts(h[p[a]:p[b]], p[a:b + 1] - p[a]) for h, p in ((h1, p1), (h2, p2)))))
        order = np.lexsort((items, rows))
        rows, items, counts = rows[order], items[order], counts[order]
        same = np.flatnonzero((rows[1:] == rows[:-1]) & (items[1:] == items[:-1]))
        common = np.bincount(rows[same], np.minimum(counts[same], counts[same + 1]), minlength=b - a)
        total = np.bincount(rows, counts, minlength=b - a)
        out[a:b] = common / np.maximum(total - common, 1)
    return out


def shingle_bands(text: Column | str) -> Column:
    """Band keys (array of bigint) of a text's weighted signature."""
    return F.arrow_udf(_band_lists, "array<bigint>")(text)


def weighted_jaccard(first: Column | str, second: Column | str) -> Column:
    """Similarity of two texts as multisets of five-word shingles."""
    return F.arrow_udf(lambda a, b: pa.array(_overlaps(a, b)), "double")(first, second)


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    pairs = stored(pairs.distinct(), "pairs")
    needed = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    used = texts.join(needed, "_id", "left_semi")
    return (pairs.join(used.select(F.col("_id").alias("a"), F.col("_text").alias("_ta")), "a")
            .join(used.select(F.col("_id").alias("b"), F.col("_text").alias("_tb")), "b")
            .where(weighted_jaccard("_ta", "_tb") >= similarity).select("a", "b"))


def _alike(first: str, second: str, similarity: float) -> Column:
    """Whether two sketches leave it possible that their texts are similar enough."""
    one, other = F.col(first), F.col(second)
    unlike = sum((F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return unlike <= most_unlike_bits(similarity)


def _promising(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) worth comparing by text, so that few texts need to be moved."""
    return (pairs.distinct().join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("_sa")), "a")
            .join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("_sb")), "b")
            .where(_alike("_sa", "_sb", similarity)).select("a", "b"))


def _sketches(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Sketch of each text whose id is listed."""
    return texts.join(ids.select(F.col("id").alias("_id")).distinct(), "_id", "left_semi").select(
        F.col("_id").alias("id"), F.arrow_udf(_sketch_lists, "array<bigint>")("_text").alias("sketch"))


def _mixed(members: DataFrame) -> DataFrame:
    """Members (key, id, class) of buckets that hold several classes."""
    keys = members.groupBy("key").agg(F.min("class").alias("_lo"), F.max("class").alias("_hi")).where("_lo != _hi")
    return members.join(keys.select("key"), "key")


def _head_pairs(shared: DataFrame) -> DataFrame:
    """Each member of a bucket with its most central member and with that of the smallest id.

    Central is who meets the most others over all buckets: in a group of
    edited copies that is the original or a copy close to it, so one
    comparison per member ties the group together.
    """
    central = shared.groupBy("id").agg(F.sum("size").alias("_met"))
    heads = shared.join(central, "id").groupBy("key").agg(
        F.max(F.struct("_met", "id"))["id"].alias("head"), F.min("id").alias("low"))
    return (shared.join(heads, "key").select("id", F.explode(F.array("head", "low")).alias("_end")).where("id != _end")
            .select(F.least("id", "_end").alias("a"), F.greatest("id", "_end").alias("b")))


def _remaining_pairs(members: DataFrame, bands: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes in one bucket whose sketches leave a link possible.

    The join compares sketches itself, so that pairs which cannot be links never
    become rows.  A pair is formed in the first bucket that it shares, and large
    buckets are compared in blocks of ``BLOCK`` members, each by a task of its own.
    """
    rows = stored(_mixed(members).join(sketches.join(bands, "id"), "id").select(
        "key", "id", "class", "sketch", F.filter("bands", lambda b: b < F.col("key")).alias("earlier"),
        F.ceil(F.col("size") / BLOCK).alias("_blocks")), "compared")
    one = rows.select("key", F.pmod(F.xxhash64("id"), "_blocks").alias("_block"), F.col("id").alias("a"),
                      F.col("class").alias("_ca"), F.col("sketch").alias("_sa"), F.col("earlier").alias("_ea"))
    other = rows.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"),
                        F.col("id").alias("b"), F.col("class").alias("_cb"), F.col("sketch").alias("_sb"),
                        F.col("earlier").alias("_eb"))
    return (one.join(other, ["key", "_block"])
            .where((F.col("a") < F.col("b")) & (F.col("_ca") != F.col("_cb")) & _alike("_sa", "_sb", similarity)
                   & ~F.arrays_overlap("_ea", "_eb"))
            .select("a", "b"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """Return ``id_col`` and ``class_id`` for every row of ``docs``.

    Documents belong to one class when a chain of pairs with at least the
    given similarity connects them; ``class_id`` is the smallest id of the
    class.  Equal texts always share a class.  Null texts and texts without
    words resemble nothing and stay alone, except that equal non-null texts
    count as copies.  Rows that repeat an id get that id's class each.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    seen = stored(texts.select("_id", F.md5("_text").alias("_digest"), shingle_bands("_text").alias("bands")), "bands")
    copies = seen.where("_digest IS NOT NULL").groupBy("_digest").agg(F.min("_id").alias("id"))
    bands = stored(seen.where("bands IS NOT NULL").select(F.col("_id").alias("id"), "bands")
                   .join(copies.select("id"), "id", "left_semi").dropDuplicates(["id"]), "distinct")
    keys = bands.select("id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(buckets, "key"), "shared")
    sketches = stored(_sketches(shared, texts), "sketches")
    links = stored(_linked(_promising(_head_pairs(shared), sketches, similarity), texts, similarity), "links")
    classes = connected_components(links)
    members = stored(shared.where("size > 2").join(classes, F.col("id") == F.col("node"), "left")
                     .select("key", "id", "size", F.coalesce("component", "id").alias("class")), "members")
    more = stored(_linked(_remaining_pairs(members, bands, sketches, similarity), texts, similarity), "links")
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))
    classes = copies.join(classes, F.col("id") == F.col("node"), "left").select(
        "_digest", F.coalesce("component", "id").alias("class_id"))
    return (seen.select("_id", "_digest").join(classes, "_digest", "left")
            .select(F.col("_id").alias(id_col), F.coalesce("class_id", "_id").alias("class_id")))


ship_with_tasks(__name__)
