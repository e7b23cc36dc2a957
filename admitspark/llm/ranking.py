"""Ranked word search: the best texts for each of a set of queries.

Texts are cut into shards, and each shard's terms into posting lists of
weighted impacts.  A table per list gives its largest impact in any range of
texts at once.  A search keeps ranges of texts ordered by the sum of these
largest impacts, which no text in the range can exceed.  It takes the best
range, scores the text with the largest impact, and splits the range there; it
ends when no range can beat the texts found.  Each shard starts from the best
texts that its task has found before.

A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitspark.llm.tables import stored
from admitspark.llm.textbytes import text_buffer, word_hashes
from admitspark.tasks import ship_with_tasks

QUERIES_AT_ONCE = 10_000       # queries that the tasks hold; more are searched in further rounds
SHARD_POSTINGS = 1 << 20       # postings indexed together, unless one text has more
SMALL_RANGE = 256              # texts scored together instead of splitting their range further
NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Queries as numbers of their distinct terms; ``terms`` are the sorted hashes of these terms."""
    ids: list
    terms: np.ndarray
    wanted: list[np.ndarray]


def read_queries(rows: list[tuple]) -> Queries:
    """Queries of (id, text) rows; rows with the same id are one query with the terms of all."""
    places = {q: i for i, q in enumerate(dict.fromkeys(q for q, _ in rows))}
    hashes, first = word_hashes(*text_buffer(pa.array([t for _, t in rows], pa.string())))
    owner = np.repeat(np.array([places[q] for q, _ in rows], dtype=np.int64), np.diff(first))
    terms, number = np.unique(hashes, return_inverse=True)
    pairs = np.unique(np.stack([owner, number], axis=1), axis=0) if len(number) else np.zeros((0, 2), dtype=np.int64)
    return Queries(list(places), terms, np.split(pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(1, len(places)))))


def postings(docs: DataFrame, queries: Queries, id_col: str, text_col: str) -> DataFrame:
    """Per text: ``id``, its number of words ``n``, and the query terms in it with their occurrences."""
    known = queries.terms

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = word_hashes(*text_buffer(batch.column("text")))
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes)
            row = np.searchsorted(first, hit, "right") - 1
            pairs, times = np.unique(row * len(known) + at[hit], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(bounds, pa.array(pairs % len(known), pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))], ["id", "n", "terms", "times"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(match, "id long, n long, terms array<int>, times array<int>"))


class Shard:
    """Posting lists of some texts, in ascending order of their ids, with range-maximum tables."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.ids = ids
        self.size = len(ids)
        keys = term.astype(np.int64) * (self.size + 1) + doc
        order = np.argsort(keys, kind="stable")
        self.keys, self.impact, self.doc = keys[order], impact[order], doc[order]
        # most[k][i] is where the largest impact among the 2**k postings from the i-th on stands.
        self.most = [np.arange(len(keys), dtype=np.int32)]
        lists = np.unique(term, return_counts=True)[1]
        for k in range(int(lists.max(initial=1)).bit_length() - 1):
            left, right = self.most[-1][:-(1 << k)], self.most[-1][1 << k:]
            self.most.append(np.where(self.impact[right] > self.impact[left], right, left))

    def places(self, terms: np.ndarray, doc: int) -> np.ndarray:
        """Where in each term's list the texts from ``doc`` on begin."""
        return np.searchsorted(self.keys, terms * (self.size + 1) + doc)

    def largest(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Where the largest impact of each non-empty range of postings stands."""
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        out = np.empty(len(first), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            left, right = self.most[k][first[at]], self.most[k][last[at] - (1 << k)]
            out[at] = np.where(self.impact[right] > self.impact[left], right, left)
        return out

    def search(self, terms: np.ndarray, best: list[tuple[int, int]], most: int) -> None:
        """Add this shard's texts to ``best``, a heap of the ``most`` highest (score, -id)."""
        ranges: list[tuple] = []

        def offer(score: int, doc: int) -> None:
            found = (score, -int(self.ids[doc]))
            if score > 0 and len(best) < most:
                heapq.heappush(best, found)
            elif score > 0 and found > best[0]:
                heapq.heapreplace(best, found)

        def add(lo: int, hi: int, first: np.ndarray, last: np.ndarray) -> None:
            some = last > first
            if lo >= hi or not some.any():
                return
            top = self.largest(first[some], last[some])
            bound = int(self.impact[top].sum())
            if len(best) < most or (bound, -int(self.ids[lo])) > best[0]:
                split = int(self.doc[top[self.impact[top].argmax()]])
                heapq.heappush(ranges, (-bound, int(self.ids[lo]), lo, hi, split, first, last))

        add(0, self.size, self.places(terms, 0), self.places(terms, self.size))
        while ranges:
            bound, lowest, lo, hi, split, first, last = heapq.heappop(ranges)
            if len(best) == most and (-bound, -lowest) <= best[0]:
                return
            if hi - lo <= SMALL_RANGE:
                sizes = last - first
                at = np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
                scores = np.zeros(hi - lo, dtype=np.int64)
                np.add.at(scores, self.doc[at] - lo, self.impact[at])
                least = best[0][0] if len(best) == most else 1
                for doc in np.flatnonzero(scores >= least).tolist():
                    offer(int(scores[doc]), lo + doc)
                continue
            middle = self.places(terms, split)
            after = middle + (self.keys[np.minimum(middle, len(self.keys) - 1)] == terms * (self.size + 1) + split)
            offer(int(self.impact[middle[after > middle]].sum()), split)
            add(lo, split, first, middle)
            add(split + 1, hi, after, last)


def term_weights(n_docs: int, doc_counts: np.ndarray) -> np.ndarray:
    """Weights that grow with the rarity of a term, in whole thousandths."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in doc_counts.tolist()], dtype=np.int64)


def impacts(weights: np.ndarray, times: np.ndarray, words: np.ndarray, n_docs: int, total: int) -> np.ndarray:
    """What each posting adds to its text's score: more for rare terms, repeated terms and short texts.

    ``words`` is the length of the text, ``total`` that of all ``n_docs`` texts.
    """
    length = 10 + 90 * words * n_docs // total
    return weights * (1_000_000_000 * times // (1000 * times + 8 * length))


def rank_texts(docs: DataFrame, queries: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text",
               query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``most`` texts with the highest scores for each query, as (query, ``rank``, id, ``score``).

    Equal scores rank by ascending id; ids are whole numbers, and texts without
    one come last.  Only scores above 0 count, so null and empty texts and
    queries give no rows.  Rows with the same query id are one query; repeated
    texts are ranked as often as they occur.
    """
    spark = docs.sparkSession
    named = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text"))
    rounds = max(1, -(-named.count() // QUERIES_AT_ONCE))
    found = None
    for i in range(rounds):
        part = read_queries([tuple(r) for r in named.where(F.pmod(F.xxhash64("query"), F.lit(rounds)) == i).collect()])
        if len(part.terms):
            best = _search(docs, part, most, id_col, text_col, named.schema["query"].dataType.simpleString())
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], f"query {named.schema['query'].dataType.simpleString()}, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score"))


def _search(docs: DataFrame, queries: Queries, most: int, id_col: str, text_col: str, query_type: str) -> DataFrame:
    """Each task's best texts for each query."""
    lists = stored(postings(docs, queries, id_col, text_col), "postings")
    n_docs, total = lists.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    counts = np.zeros(len(queries.terms), dtype=np.int64)
    for term, count in lists.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        counts[term] = count
    weights = term_weights(n_docs, counts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        for batch in batches:
            ids = batch.column("id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
            words = batch.column("n").to_numpy()
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
            at = 0
            while at < len(ids):
                before = int(ends[at - 1]) if at else 0
                last = max(at + 1, int(np.searchsorted(ends, before + SHARD_POSTINGS, "right")))
                order = np.argsort(ids[at:last], kind="stable")
                place = np.empty(last - at, dtype=np.int64)
                place[order] = np.arange(last - at)
                row = np.repeat(np.arange(at, last), np.diff(np.concatenate([[before], ends[at:last]])))
                own = slice(before, int(ends[last - 1]))
                if len(row):
                    impact = impacts(weights[terms[own]], times[own], words[row], n_docs, total)
                    shard = Shard(ids[at:last][order], place[row - at], terms[own], impact)
                    for wanted, heap in zip(queries.wanted, best):
                        shard.search(wanted, heap, most)
                at = last
        rows = [(i, -doc, score) for i, heap in enumerate(best) for score, doc in heap]
        if rows:
            query, doc, score = zip(*rows)
            doc = np.array(doc, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([queries.ids[i] for i in query]), pa.array(doc, pa.int64(), mask=doc == NO_ID),
                                              pa.array(score, pa.int64())], ["query", "id", "score"])

    return lists.mapInArrow(search, f"query {query_type}, id long, score long")


ship_with_tasks(__name__)
