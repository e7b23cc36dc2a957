"""Benchmark decontamination by winnowed fingerprints.

Every text is a sequence of word hashes.  Of each run of neighbouring k-grams
the smallest hash is kept as a fingerprint, so any shared span of at least
``SPAN`` words leaves a common fingerprint on both sides.  Documents that share
one with the benchmark are then compared exactly: every run of ``SPAN`` words
of an item (or the whole item, if shorter) that occurs in the document marks
its words as hit.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitspark.llm.tables import stored

SPAN = 13
GRAM = 4
# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """Array of the 64-bit hashes of a text's words; empty for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD)
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def _beside(left: str, right: str, shift: int, combine) -> Column:
    """Combine element i of one array with element i + shift of the other."""
    n = F.greatest(F.least(F.size(left), F.size(right) - shift), F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), n), F.slice(right, F.lit(shift + 1), n), combine)


def _runs(frame: DataFrame, source: str, length: int, target: str, combine) -> DataFrame:
    """Add ``target``: ``combine`` over every run of ``length`` elements, by doubling."""
    made, size, result, done = source, 1, None, 0
    temporary = []
    while size <= length:
        if length & size:
            if result is None:
                result, done = made, size
            else:
                name = f"_{target}_{done + size}"
                frame = frame.withColumn(name, _beside(result, made, done, combine))
                result, done = name, done + size
                temporary.append(name)
        if size * 2 <= length:
            name = f"_{target}_x{size * 2}"
            frame = frame.withColumn(name, _beside(made, made, size, combine))
            made = name
            temporary.append(name)
        size *= 2
    return frame.withColumn(target, F.col(result)).drop(*temporary)


def with_fingerprints(frame: DataFrame, words: str, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Add ``fingerprints``: the distinct minima of each window of ``span - gram + 1`` k-gram hashes."""
    gram = min(gram, span)
    frame = _runs(frame, words, gram, "_grams", lambda a, b: F.xxhash64(a, b))
    frame = _runs(frame, "_grams", span - gram + 1, "_least", lambda a, b: F.least(a, b))
    return frame.withColumn("fingerprints", F.array_distinct("_least")).drop("_grams", "_least")


def _windows(frame: DataFrame, length: int) -> DataFrame:
    """One row (other columns, ``start``, ``key``) per run of ``length`` words.

    The outer form of the generator matters: from the inner one the optimiser
    infers a filter that repeats the whole chain of array expressions.
    """
    out = _runs(frame, "words", length, "_keys", lambda a, b: F.xxhash64(a, b)).drop("words")
    return (out.select(*[c for c in out.columns if c != "_keys"], F.posexplode_outer("_keys").alias("start", "key"))
            .withColumn("key", F.xxhash64("key", F.lit(length))).withColumn("length", F.lit(length)))


def _covered(runs: Column) -> Column:
    """Number of words inside any of the (start, end) runs."""
    step = lambda acc, r: F.struct(
        F.greatest(acc["until"], r["end"]).alias("until"),
        (acc["total"] + F.greatest(F.lit(0), r["end"] - F.greatest(acc["until"], r["start"]))).alias("total"))
    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("total"))
    return F.aggregate(F.array_sort(runs), start, step)["total"]


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, ``items`` (sorted ids, as text) and ``contaminated``.

    A document is contaminated when at least a twentieth of its words, and at
    least one, are hit.  Null texts have no words.  Rows that agree in id and
    text give one row, also where the id is null; items without an id hit words but are not listed.
    """
    item_words = stored(items.select(F.col(item_col).cast("string").alias("item"),
                                     word_hashes(F.col(item_text_col)).alias("words")).where(F.size("words") > 0), "items")
    lengths = [r[0] for r in item_words.select(F.least(F.size("words"), F.lit(SPAN))).distinct().collect()]
    span = min(lengths, default=SPAN)       # a shorter item needs denser fingerprints to be found for certain
    marks = stored(with_fingerprints(item_words, "words", span)
                   .select(F.explode_outer("fingerprints").alias("mark")).distinct().withColumn("known", F.lit(True)), "marks")
    keyed = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"),
                        word_hashes(F.col(text_col)).alias("words"))
    seen = (with_fingerprints(keyed, "words", span)
            .select("_id", "_text", F.size("words").alias("n_words"), F.explode_outer("fingerprints").alias("mark"))
            .join(marks, "mark", "left").groupBy("_id", "_text")
            .agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("known"), F.lit(False)).alias("close")))
    seen = stored(seen, "seen")
    near = seen.where("close").select(F.col("_id").alias("_near"), F.col("_text").alias("_near_text"))
    close = keyed.join(near, F.col("_id").eqNullSafe(F.col("_near")) & (F.col("_text") == F.col("_near_text")), "left_semi")
    hits = None
    for length in sorted(lengths):
        whole = item_words if length == SPAN else item_words.where(F.size("words") == length)
        known = stored(_windows(whole.where(F.size("words") >= length), length)
                       .groupBy("key").agg(F.collect_set("item").alias("item_ids")), "windows")
        found = (_windows(close, length).join(known, "key")
                 .select("_id", "_text", F.struct(F.col("start"), (F.col("start") + length).alias("end")).alias("run"), "item_ids"))
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return seen.select(F.col("_id").alias(id_col), F.col("n_words").cast("long"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    hits = hits.groupBy(F.col("_id").alias("_hit"), F.col("_text").alias("_hit_text")).agg(
        _covered(F.collect_list("run")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))
    out = seen.join(hits, F.col("_id").eqNullSafe(F.col("_hit")) & (F.col("_text") == F.col("_hit_text")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(F.col("_id").alias(id_col), F.col("n_words").cast("long"), n_hit.alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                      ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))
