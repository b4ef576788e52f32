"""Exact top-k search by BM25 over an inverted index in shards.

A shard indexes some thousand documents: per term its postings, with alike
documents side by side. Terms' document frequencies and the mean length come
from the whole table, so scores do not depend on shards. Queries are answered in
blocks. Each shard first adds up the rarer terms of a query, from their postings.
The common terms, whose postings would take nearly all the time, follow as a
matrix product for many queries at once, and only for blocks of documents that
can enter the best k, by the bound of block-max WAND: a block stays open only
while its best score so far and its maxima of the terms still to come reach the
k-th score so far. The shards' results merge exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.batches import chunks
from tickwise.session import materialize

K1, B = 1.2, 0.75
BLOCK = 64
#: Queries scored at once.
GROUP = 128
#: A term is common if more than one in so many of a shard's documents hold it.
COMMON = 16
#: Most cells in a shard's matrix of common terms; further terms count as rare.
CELLS = 8 << 20
TERMS = re.compile(r"\w+")
PARTS = ("ids", "lengths", "terms", "ends", "places", "counts")
KINDS = ("<i8", "<i4", "<i8", "<i4", "<i4", "<i4")


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term hash, text) pairs by term, then text, with their counts;
    and the texts' lengths in terms."""
    import xxhash

    number: dict[str, int] = {}
    words = [[number.setdefault(w, len(number)) for w in TERMS.findall(t.lower())] for t in texts]
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in number], np.uint64).view(np.int64)
    lengths = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((w for own in words for w in own), np.int64, lengths.sum())
    place = np.empty(len(number), np.int64)
    place[np.argsort(hashes)] = np.arange(len(number))
    pairs, counts = np.unique(place[flat] << 32 | np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    return np.sort(hashes)[pairs >> 32], pairs & 0xFFFFFFFF, counts, lengths


def _side_by_side(terms: np.ndarray, places: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """An order of the texts in which those with the same most frequent term
    are neighbours: a block's maxima then say more about each of its texts."""
    by_count = np.argsort(counts, kind="stable")
    most = np.zeros(n, np.int64)
    most[places[by_count]] = terms[by_count]
    return np.argsort(most, kind="stable")


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard with packed arrays: document ids and lengths, terms
    (hashes), the ends of their postings, and the postings' places and counts.
    A shard holds up to 16 MB of text. Rows without ``doc_id`` are left out;
    null texts count as empty."""
    def index(batches):
        for batch in chunks(batches):
            terms, places, counts, lengths = _hashed(batch.column("text").to_pylist())
            order = _side_by_side(terms, places, counts, len(lengths))
            places = np.argsort(order)[places]
            ends = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) + 1 if len(terms) else terms
            found = (batch.column("doc_id").to_numpy()[order], lengths[order], terms[ends - 1] if len(terms) else terms, ends, places, counts)
            yield pa.RecordBatch.from_pydict({p: pa.array([x.astype(k).tobytes()], pa.binary()) for p, x, k in zip(PARTS, found, KINDS)})

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return materialize(rows.mapInArrow(index, ", ".join(f"{p} binary" for p in PARTS)))


def _shards(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            yield [np.frombuffer(batch.column(p)[row].as_py(), k) for p, k in zip(PARTS, KINDS)]


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each row, 0 if there are fewer."""
    n = scores.shape[1]
    return np.partition(scores, n - k, axis=1)[:, n - k] if n >= k else np.zeros(len(scores))


def _cut(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k documents of highest score, ties by smaller id."""
    order = np.lexsort((ids, -np.round(scores, 9), query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[order[kept]], scores[order[kept]]


class Shard:
    """A shard's postings of the terms that a block of queries asks for."""

    def __init__(self, arrays, terms: np.ndarray, idf: np.ndarray, mean: float):
        self.ids, lengths, own, ends, places, counts = arrays
        at = np.minimum(np.searchsorted(own, terms), max(0, len(own) - 1))
        held = own[at] == terms if len(own) else np.zeros(len(terms), bool)
        self.first = np.where(held, np.append(0, ends)[at], 0)
        self.last = np.where(held, ends[at] if len(ends) else 0, 0)
        self.places = places.astype(np.int64)
        asked = np.zeros(len(own))
        asked[at[held]] = idf[held]
        weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[places] / max(mean, 1e-9)))
        self.weights = weights * np.repeat(asked, np.diff(ends, prepend=0))
        n, size = len(self.ids), self.last - self.first
        common = np.argsort(-size, kind="stable")[:CELLS // max(1, n)]
        common = common[size[common] * COMMON > n]
        self.column = np.full(len(terms), -1)
        self.column[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), n))
        for row, t in zip(self.matrix, common):
            row[self.places[self.first[t]:self.last[t]]] = self.weights[self.first[t]:self.last[t]]
        # Each common term's largest weight in every block of documents.
        self.blocks = np.arange(0, n, BLOCK)
        self.most = np.maximum.reduceat(self.matrix, self.blocks, axis=1) if n else self.matrix

    def best(self, starts: np.ndarray, number: np.ndarray, times: np.ndarray, floor: np.ndarray, k: int):
        """For queries with the terms ``number``, cut at ``starts``: number of the
        query, id and score of its k best documents that reach ``floor``."""
        column = self.column[number]
        query = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        common, rare = column >= 0, (column < 0) & (self.last > self.first)[number]
        asked = np.zeros((len(starts) - 1, len(self.matrix)), np.float32)
        asked[query[common], column[common]] = times[common]
        cuts = np.searchsorted(query[rare], np.arange(len(starts)))
        number, times = number[rare], times[rare]
        # Queries that look for the same blocks are scored together.
        lead = (asked @ self.most.astype(np.float32)).argmax(axis=1) if len(self.matrix) else np.zeros(len(asked), np.int64)
        order = np.argsort(lead, kind="stable")
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for group in (order[i:i + GROUP] for i in range(0, len(order), GROUP)):
            scores = np.stack([self._sum(number[a:b], times[a:b]) for a, b in zip(cuts[group], cuts[group + 1])])
            low = floor[group]
            if len(self.matrix):
                low = self._add_common(scores, asked[group].astype(np.float64), low, lead[group], k)
            low = np.maximum(low, _kth(scores, k))
            row, place = np.nonzero((scores >= low[:, None] - 1e-9) & (scores > 0))
            found.append(_cut(group[row], self.ids[place], scores[row, place], k))
        return [np.concatenate(x) for x in zip(*found)]

    def _sum(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores of all documents by some terms, from their postings."""
        if not len(terms):
            return np.zeros(len(self.ids))
        first, last = self.first[terms], self.last[terms]
        cuts = [slice(a, b) for a, b in zip(first.tolist(), last.tolist())]
        return np.bincount(np.concatenate([self.places[c] for c in cuts]),
                           np.concatenate([self.weights[c] for c in cuts]) * np.repeat(times, last - first), len(self.ids))

    def _add_common(self, scores, asked, low, lead, k):
        """Add the common terms to ``scores`` in all blocks that can still reach
        the k-th score of a query. Returns what is known of that score."""
        bounds = np.maximum.reduceat(scores, self.blocks, axis=1) + asked @ self.most

        def add(first, last):
            part = slice(first * BLOCK, last * BLOCK)
            scores[:, part] += asked @ self.matrix[:, part]
            return scores[:, part]

        first, last = lead.min(), lead.max() + 1
        low = np.maximum(low, _kth(add(first, last), k))
        open_ = (bounds >= low[:, None] - 1e-9).any(axis=0)
        open_[first:last] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]]).astype(np.int8)))
        for a, b in zip(edges[::2], edges[1::2]):
            add(a, b)
        return low


def search(index: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k``
    best documents for each row of ``queries`` (``query_id``, ``text``).

    Every term of a query counts, as often as it stands there. Documents without
    any are never returned; ties go to the smaller id. Queries reach the shards
    ``block`` at a time, which bounds what each task holds of them.
    """
    spark = index.sparkSession
    size = index.selectExpr("sum(octet_length(ids) div 8) n").first()["n"] or 0
    total = sum(r["t"] for r in index.mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"t": [int(s[1].sum())]}) for s in _shards(batches)), "t long").groupBy().sum("t").toDF("t").collect() if r["t"])
    mean = total / size if size else 0.0
    asked = materialize(queries.where("query_id is not null").select(
        F.col("query_id").cast("long").alias("query_id"), F.coalesce("text", F.lit("")).alias("text")))
    blocks = max(1, -(-asked.count() // block))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    found = None
    for number in range(blocks):
        part = _answer(spark, index, asked.where(F.col("block") == number), k, size, mean)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _answer(spark, index: DataFrame, asked: DataFrame, k: int, size: int, mean: float) -> DataFrame:
    """Each shard's best documents for one block of queries."""
    def split(batches):
        for batch in chunks(batches):
            terms, places, counts, _ = _hashed(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"query_id": batch.column("query_id").take(pa.array(places)), "term": terms, "times": counts})

    rows = asked.select("query_id", "text").mapInArrow(split, "query_id long, term long, times long").toArrow()
    query, term, times = (rows.column(c).to_numpy() for c in ("query_id", "term", "times"))
    terms, number = np.unique(term, return_inverse=True)
    order = np.argsort(query, kind="stable")
    names, starts = np.unique(query[order], return_index=True)
    wanted = spark.sparkContext.broadcast((terms, names, np.append(starts, len(query)), number[order].astype(np.int32), times[order].astype(np.int32)))

    def spread(batches):
        terms = wanted.value[0]
        for _, _, own, ends, _, _ in _shards(batches):
            _, at, there = np.intersect1d(terms, own, assume_unique=True, return_indices=True)
            yield pa.RecordBatch.from_pydict({"at": at, "n": np.diff(ends, prepend=0)[there].astype(np.int64)})

    held = index.select(*PARTS).mapInArrow(spread, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(terms))
    frequency[held.column("at").to_numpy()] = held.column("n").to_numpy()
    idf = spark.sparkContext.broadcast(np.log1p((size - frequency + 0.5) / (frequency + 0.5)))

    def answer(batches):
        terms, names, starts, number, times = wanted.value
        query, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        floor = np.zeros(len(names))
        for arrays in _shards(batches):
            found = Shard(arrays, terms, idf.value, mean).best(starts, number, times, floor, k)
            query, ids, scores = _cut(*(np.concatenate(x) for x in zip((query, ids, scores), found)), k)
            last = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
            floor[query[last]] = scores[last]
        yield pa.RecordBatch.from_pydict({"query_id": names[query], "doc_id": ids, "score": scores})

    return index.mapInArrow(answer, "query_id long, doc_id long, score double")
