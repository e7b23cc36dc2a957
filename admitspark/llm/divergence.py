"""How the sources of each language differ in the terms they use.

Terms are counted where the texts lie.  Those of up to 8 and up to 16 bytes are
packed into one or two 64-bit words, radix-sorted and counted by runs; longer
ones are sorted as bytes, in buckets of similar length.  Only counts are
shuffled.  Each source's smoothed share of each common term is then compared
with that of the whole language and of every other source.

A term is a run of letters and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitspark.llm.tables import stored
from admitspark.llm.textbytes import FOLD, row_ranges, text_buffer, word_pieces
from admitspark.tasks import ship_with_tasks

LETTERS = FOLD.copy()
LETTERS[48:58] = 0              # digits are not in terms
CHUNK_BYTES = 8 * 1024 ** 2     # texts counted together
TERMS_AT_ONCE = 2048            # terms whose shares are compared together
SCALE = 1_000_000_000
PAD = 16
# Keeps the first 0 to 8 bytes of a packed word.
KEEP = np.array([(0xFFFFFFFFFFFFFFFF << (64 - 8 * n)) & 0xFFFFFFFFFFFFFFFF for n in range(9)], dtype=np.uint64)


def radix_order(*keys: np.ndarray) -> np.ndarray:
    """The order that sorts rows by ``keys``, the most significant first; rows with equal keys keep their order.

    Sorts by 16 bits at a time, from the least significant, and skips those
    that all rows share.
    """
    order = None
    for key in reversed(keys):
        key = key.astype(np.uint64)
        varying = int(np.bitwise_or.reduce(key) ^ np.bitwise_and.reduce(key)) if len(key) else 0
        for shift in range(0, 64, 16):
            if not varying >> shift & 0xFFFF:
                continue
            digits = (key >> np.uint64(shift)).astype(np.uint16)
            step = np.argsort(digits if order is None else digits[order], kind="stable")
            order = step if order is None else order[step]
    return np.arange(len(keys[0])) if order is None else order


def _packed(folded: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first 16 bytes of each term as two numbers that sort like the bytes."""
    padded = np.concatenate([folded, np.zeros(PAD, dtype=np.uint8)])
    every = np.ndarray(len(folded) + 8, dtype=">u8", buffer=padded, strides=(1,))       # 8 bytes from each place
    return (every[starts].astype(np.uint64) & KEEP[np.minimum(sizes, 8)],
            every[starts + 8 * (sizes > 8)].astype(np.uint64) & KEEP[np.clip(sizes - 8, 0, 8)])


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first rows, lengths) of the runs that begin where ``new`` is true."""
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


Counted = tuple[np.ndarray, np.ndarray, np.ndarray]     # terms as bytes, text rows, occurrences


def _count_piece(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> Iterator[Counted]:
    """The occurrences of each term in each text, per bucket of term lengths."""
    sizes = ends - starts
    short = sizes <= PAD
    for words, pick in ((1, sizes <= 8), (2, short & (sizes > 8))):
        at = np.flatnonzero(pick)
        if not len(at):
            continue
        keys = _packed(folded, starts[at], sizes[at])[:words]
        order = radix_order(*keys)
        keys, row = [k[order] for k in keys], rows[at][order]
        first, count = _runs(_changes(*keys, row))
        terms = np.stack([k[first] for k in keys], axis=1).astype(">u8")
        yield terms.view(f"S{8 * words}")[:, 0], row[first], count
    long = np.flatnonzero(~short)
    width = np.ceil(np.log2(np.maximum(sizes[long], 1))).astype(np.int64)
    for w in np.unique(width).tolist():
        at = long[width == w]
        place = np.arange(1 << w)
        step = max(1, CHUNK_BYTES >> w)                  # so that a bucket's padding stays small
        for a in range(0, len(at), step):
            part = at[a:a + step]
            inside = place < sizes[part][:, None]
            content = np.where(inside, folded[np.minimum(starts[part][:, None] + place, len(folded) - 1)], np.uint8(0))
            terms = np.ascontiguousarray(content).view(f"S{1 << w}")[:, 0]
            order = np.argsort(terms, kind="stable")
            terms, row = terms[order], rows[part][order]
            first, count = _runs(_changes(terms, row))
            yield terms[first], row[first], count


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, groups, occurrences, texts with the term) of whole texts, a bounded number of bytes at a time.

    ``groups`` numbers the group of each text.
    """
    data, offsets = text_buffer(texts)
    for a, b in row_ranges(offsets, CHUNK_BYTES):
        found: dict[int, list[Counted]] = defaultdict(list)
        bounds = offsets[a:b + 1] - offsets[a]
        for at, folded, starts, ends in word_pieces(data[offsets[a]:offsets[b]], bounds, CHUNK_BYTES, LETTERS):
            rows = np.searchsorted(bounds, starts + at, "right") - 1 + a
            for counted in _count_piece(folded, starts, ends, rows):
                found[counted[0].dtype.itemsize].append(counted)
        for parts in found.values():        # a text can lie in several pieces
            terms, rows, counts = (np.concatenate(x) for x in zip(*parts))
            group = groups[rows]
            _, code = np.unique(terms, return_inverse=True) if len(parts) > 1 else (None, np.cumsum(_changes(terms)))
            order = radix_order(code, group, rows)
            terms, group, rows, counts, code = (x[order] for x in (terms, group, rows, counts, code))
            first, _ = _runs(_changes(code, group))
            texts_with = np.add.reduceat(_changes(code, rows).astype(np.int64), first)
            yield terms[first].tolist(), group[first], np.add.reduceat(counts, first), texts_with


def term_counts(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``term``, ``count`` and ``docs`` for each group and term; null counts as an empty text or name."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip((*group_cols, text_col), ("lang", "source", "text"))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            known = {name: i for i, name in enumerate(dict.fromkeys(names))}
            groups = np.array([known[name] for name in names])
            lang, source = (pa.array([name[k] for name in known], pa.string()) for k in (0, 1))
            for terms, group, counts, texts_with in count_terms(batch.column("text"), groups):
                yield pa.RecordBatch.from_arrays(
                    [lang.take(pa.array(group)), source.take(pa.array(group)), pa.array(terms, pa.binary()), pa.array(counts), pa.array(texts_with)],
                    ["lang", "source", "term", "count", "docs"])

    parts = texts.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
    return (parts.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all occurrences in billionths, at least 1; exact whatever the counts."""
    wide = lambda c: f"CAST({c} AS DECIMAL(20, 0))"
    return F.expr(f"1 + {SCALE}BD * ({wide(count)} + 5) div ({wide(total)} + 5 * {wide(terms)})")


def common_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """``counts`` of the terms in at least ``least_docs`` texts of their language, with ``lang_count``.

    ``leads`` marks one row of each language and term.
    """
    term = Window.partitionBy("lang", "term")
    return (counts.select("lang", "source", "term", "count", F.sum("count").over(term).alias("lang_count"),
                          F.sum("docs").over(term).alias("_docs"), (F.min("source").over(term) == F.col("source")).alias("leads"))
            .where(F.col("_docs") >= least_docs).drop("_docs"))


def _distances(shares: DataFrame, sources: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """Sums over all terms of the distance between the shares of each two sources of a language.

    ``shares`` holds the sources that use a term; ``sources`` gives each
    language's sources a number and the share of terms that they don't use.
    Each task sums up its own terms.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        block, lang, last, used = None, None, None, 0

        def add(lang: str, rows: np.ndarray) -> None:
            for i in range(rows.shape[1]):
                sums[lang][i] += np.abs(rows - rows[:, i:i + 1]).sum(axis=0)

        for batch in batches:
            for at, term, source, share in zip(*(batch.column(c).to_pylist() for c in ("lang", "term", "source", "share"))):
                if (at, term) != last:
                    if used and (at != lang or used == TERMS_AT_ONCE):
                        add(lang, block[:used])
                        used = 0
                    if at != lang:
                        lang = at
                        unused = np.array([base for _, base in sources[lang].values()], dtype=np.int64)
                        sums.setdefault(lang, np.zeros((len(unused), len(unused)), dtype=np.int64))
                        block = np.empty((TERMS_AT_ONCE, len(unused)), dtype=np.int64)
                    block[used] = unused
                    used += 1
                    last = at, term
                block[used - 1, sources[lang][source][0]] = share
        if used:
            add(lang, block[:used])
        for lang, table in sums.items():
            names = pa.array(list(sources[lang]), pa.string())
            for i, name in enumerate(sources[lang]):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array([name] * len(names)), names, pa.array(table[i])],
                                                 ["lang", "source", "item", "value"])

    return (shares.repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    Part ``pair`` ranks all other sources of the language by the distance of
    their shares of the language's common terms, summed over these terms.
    Part ``term`` ranks the terms that the source uses more than the language
    does, up to ``most_terms``.  Shares count in billionths.  A common term is in
    at least ``least_docs`` texts of the language.

    Null texts, languages and sources count as empty.  A source without terms is
    compared too; without common terms all distances are 0.  An empty table gives
    no rows.  The list of sources is held by the driver: the result has a row for
    every two sources of a language, so that list is small beside it.
    """
    common = stored(common_terms(term_counts(docs), least_docs), "common-terms")
    of_lang = common.where("leads").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    of_source = common.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = stored(docs.select(*named).distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
                    .na.fill(0, ["total", "terms", "lang_total"])
                    .withColumn("unused", F.when(F.col("terms") > 0, _share("0", "total", "terms"))), "groups")
    sources: dict[str, dict[str, tuple[int, int]]] = defaultdict(dict)
    for lang, source, unused in groups.where("terms > 0").select("lang", "source", "unused").toLocalIterator():
        sources[lang][source] = len(sources[lang]), unused

    shares = common.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("count", "total", "terms").alias("share"), _share("lang_count", "lang_total", "terms").alias("_lang_share"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .join(_distances(shares, dict(sources)), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))
    telling = (shares.where("share > _lang_share")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("_lang_share")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= most_terms))


ship_with_tasks(__name__)
