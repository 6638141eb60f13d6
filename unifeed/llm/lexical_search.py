"""Ranked search for the words of many queries, over bit-sliced Bloom signatures.

Documents are taken in blocks. Each has a signature of its terms and of how often they occur, and bit i of all
signatures of a block lies together in slice i. Where all slices of a term are set, documents may hold it; the
weights of a query's terms summed over these bitmaps are never below the true scores. Documents whose sum can't reach
the scores found so far are passed over, and all others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.llm.ranking import Best, ranked
from unifeed.llm.text import Words, chunks, mix, words
from unifeed.session import written

#: Bits of a signature.
BITS = 4096
#: Documents of a block.
ROWS = 1024
#: Bytes of queries that travel to the tasks together; for more, documents are read again.
QUERY_BYTES = 4 << 20
#: Distinct terms that are looked up at a time, which bounds a task's memory with ``ROWS``.
TERMS = 8192
#: Signatures tell apart terms that occur once, from twice, and from four times.
TIMES = (1, 2, 4)
#: Highest value that a term's occurrences can add per weight.
FULL = 1_000_000

# Bytes that no term holds: all of ASCII but digits and letters.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Queries(NamedTuple):
    """Some queries with their terms: ``weights[i, j]`` is the weight of term j in query i, repeats included."""

    first: int
    terms: np.ndarray
    weights: np.ndarray


def terms_of(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Terms of runs of documents: first row, end row, terms."""
    for start in range(0, len(column), ROWS):
        part = column.slice(start, ROWS)
        for a, b, data, offsets in chunks(part):
            yield start + a, start + b, words(data, offsets, _BETWEEN)


def _places(terms: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The two signature bits of terms that occur ``TIMES[level]`` times."""
    h = mix(terms + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64))
    return h % np.uint64(BITS), (h >> np.uint64(32)) % np.uint64(BITS)


class Block:
    """A block of documents: signatures in slices, and the terms for exact scores."""

    def __init__(self, found: Words, stretch: np.ndarray) -> None:
        """``stretch`` tells how much a document's length lowers what occurrences add."""
        self.size = len(found.ends)
        doc = np.repeat(np.arange(self.size), np.diff(found.ends, prepend=0))
        _, at, times = np.unique(mix(found.hashes + mix(doc.astype(np.uint64))), return_index=True, return_counts=True)
        self.doc, self.term, self.times, self.stretch = doc[at], found.hashes[at], times, stretch
        bits = np.zeros((BITS, self.size), bool)
        for level, least in enumerate(TIMES):
            some = times >= least
            for place in _places(self.term[some], level):
                bits[place, self.doc[some]] = True
        self.slices = np.packbits(bits, axis=1)

    def value(self, times: np.ndarray | int, doc: np.ndarray | slice = slice(None)) -> np.ndarray:
        """What ``times`` occurrences of a term add per weight."""
        return 1_000_000_000 * times // (1000 * times + 12 * self.stretch[doc])

    def at_most(self, queries: Queries) -> np.ndarray:
        """No score of a query (row) with a document (column) is higher than this."""
        bounds, below = np.zeros((len(queries.weights), self.size)), 0
        for level in range(len(TIMES)):
            one, two = _places(queries.terms, level)
            held = np.unpackbits(self.slices[one] & self.slices[two], axis=1, count=self.size)
            most = self.value(TIMES[level + 1] - 1) if level + 1 < len(TIMES) else FULL
            bounds += (queries.weights.astype(np.float32) @ held.astype(np.float32)) * (most - below)
            below = most
        return bounds * 1.0001  # more than rounding takes off

    def added(self, queries: Queries) -> np.ndarray:
        """What each term (row) adds per weight in each document (column)."""
        place = np.minimum(np.searchsorted(queries.terms, self.term), len(queries.terms) - 1)
        known = queries.terms[place] == self.term
        out = np.zeros((len(queries.terms), self.size))
        out[place[known], self.doc[known]] = self.value(self.times[known], self.doc[known])
        return out


def search_block(block: Block, queries: Queries, ids: np.ndarray, best: Best) -> int:
    """Add a block's documents to the best of each query; returns how many were scored."""
    bounds, added, scored = block.at_most(queries), block.added(queries), 0
    likely = np.argsort(-bounds, axis=1)[:, : best.keep]

    def score(query: int, docs: np.ndarray) -> None:
        own = np.flatnonzero(queries.weights[query])
        total = queries.weights[query, own] @ added[np.ix_(own, docs)]
        some = total > 0
        best.add(np.full(some.sum(), queries.first + query), total[some], ids[docs[some]])

    for query, first in enumerate(likely):
        score(query, first)
        open_ones = bounds[query] >= max(best.lowest[queries.first + query], 1)
        open_ones[first] = False
        rest = np.flatnonzero(open_ones)
        score(query, rest)
        scored += len(first) + len(rest)
    return scored


def search(docs: DataFrame, queries: DataFrame, keep: int = 20, id_col: str = "doc_id", query_id_col: str = "item_id",
           text_col: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``keep`` highest-scoring documents of each query: query id, ``rank`` from 1, document id and ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A rare term weighs more,
    each further occurrence adds less, and a document longer than average scores lower, all in whole numbers (see
    ``weights`` and ``Block.value``). Only scores above 0 count; equal ones rank by smaller document id.

    Null texts hold no term, and a query without terms finds nothing. Rows without a document id take no part.
    Rows that repeat an id are documents or queries of their own. Other columns are ignored, and an empty input
    on either side gives no rows. Documents are read twice, or more if queries exceed ``query_bytes``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    asked = written(queries.select(F.col(query_id_col).alias("query_id"), F.col(text_col).cast("string").alias("text")).where(
        F.col("text").isNotNull()).withColumn("part", F.xxhash64("text")), "queries")
    parts = -(-int(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes)
    found = [_searched(texts, asked.where(F.pmod("part", F.lit(parts)) == n), keep) for n in range(parts)]
    if not found:
        found = [asked.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)]
    return reduce(DataFrame.unionByName, found).select(
        F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def weights(holding: np.ndarray, documents: int) -> np.ndarray:
    """The weight of terms that ``holding`` of all documents hold."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1)))


def _searched(texts: DataFrame, asked: DataFrame, keep: int) -> DataFrame:
    spark = texts.sparkSession
    table = asked.select("query_id", "text").orderBy("query_id", "text").toArrow().combine_chunks()  # at most QUERY_BYTES or so
    column = table["text"].combine_chunks()
    found = [w.of(i) for a, b, w in terms_of(column) for i in range(b - a)]
    vocabulary = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]))
    shared = spark.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        holding, documents, length = np.zeros(len(known) + 1, np.int64), 0, 0
        for batch in batches:
            for _, _, w in terms_of(batch.column("text")):
                sizes = np.diff(w.ends, prepend=0)
                documents, length = documents + int((sizes > 0).sum()), length + len(w.hashes)
                place = np.searchsorted(known, w.hashes)
                hit = place < len(known)
                hit[hit] = known[place[hit]] == w.hashes[hit]
                pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(known) + place[hit])
                holding += np.bincount(pairs % max(len(known), 1), minlength=len(holding))
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*some, -1, -2]), pa.array([*holding[some], documents, length])], ["term", "n"])

    sums = texts.mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(sums["term"].to_pylist(), sums["n"].to_pylist()))
    documents, length = counts.pop(-1, 0), counts.pop(-2, 0)
    holding = np.zeros(len(vocabulary), np.int64)
    holding[list(counts)] = list(counts.values())
    weight, groups = weights(holding, documents), []
    start = 0
    while start < len(found):
        end = start + 1
        while end < len(found) and sum(map(len, found[start : end + 1])) <= TERMS:
            end += 1
        terms = np.unique(np.concatenate(found[start:end]))
        matrix = np.zeros((end - start, len(terms)))
        for i, own in enumerate(found[start:end]):
            np.add.at(matrix[i], np.searchsorted(terms, own), 1)
        if len(terms):
            groups.append(Queries(start, terms, matrix * weight[np.searchsorted(vocabulary, terms)]))
        start = end
    model = spark.sparkContext.broadcast(groups)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(found), keep)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for a, b, w in terms_of(batch.column("text")):
                if len(w.hashes):
                    block = Block(w, 75 + 25 * np.diff(w.ends, prepend=0) * documents // length)
                    for queries in model.value:
                        search_block(block, queries, ids[a:b], best)
        yield best.found()

    names = spark.createDataFrame(pa.table({"group": np.arange(len(found)), "query_id": table["query_id"]}))
    top = ranked(texts.mapInArrow(scored, Best.SCHEMA), keep)
    return written(top.join(names, "group").select("query_id", "rank", "id", "score"), "found")
