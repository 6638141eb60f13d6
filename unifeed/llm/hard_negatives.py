"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are taken in blocks and joined by a minimum spanning tree. A row's score with the root is computed. With
any other anchor it lies within edge length times the row's norm of its score with the parent, so only rows whose
range reaches the scores wanted are scored again. The first pass over all rows finds each anchor's positives, the
second its negatives, whose window follows from the positives' scores.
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
from unifeed.session import written

#: Anchors of a block. All rows are read twice for each block.
BLOCK = 4096
#: Rows scored at a time, which bounds a task's memory with ``BLOCK``.
ROWS = 512
#: Components are multiplied by this and rounded down, so that scores are whole numbers and ties are exact.
SCALE = 256


class Anchors(NamedTuple):
    """A block of anchors. ``levels`` lists them from the root of their tree outwards."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    levels: list[np.ndarray]


def whole_vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors in whole numbers, one per row, with zeros up to ``width`` (default: the longest) or cut there."""
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = np.floor(SCALE * column.flatten().to_numpy().astype(np.float64))[inside]
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Parent and edge length of every vector in a minimum spanning tree from the first, and its levels."""
    n = len(vectors)
    parent, edge, depth = np.zeros(n, np.int64), np.full(n, np.inf), np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    at = 0
    for _ in range(n):
        outside[at] = False
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        closer = outside & (distance < edge)
        parent[closer], edge[closer] = at, distance[closer]
        depth[at] = depth[parent[at]] + 1 if at else 0
        at = int(np.where(outside, edge, np.inf).argmin())
    return parent, edge, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]


def within(anchors: Anchors, rows: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of anchor and row whose score is between the anchor's ``lowest`` and ``highest``, with the score."""
    norms = np.sqrt((rows**2).sum(axis=1))
    low = np.empty((len(anchors.ids), len(rows)))
    high = np.empty_like(low)
    for depth, level in enumerate(anchors.levels):
        wanted = np.arange(len(rows))
        if depth:
            reach = anchors.edge[level, None] * norms * (1 + 1e-9) + 0.25  # more than rounding can add up to
            low[level], high[level] = low[anchors.parent[level]] - reach, high[anchors.parent[level]] + reach
            wanted = np.flatnonzero(((high[level] >= lowest[level, None]) & (low[level] <= highest[level, None])).any(axis=0))
        known = np.ix_(level, wanted)
        low[known] = high[known] = anchors.vectors[level] @ rows[wanted].T
    anchor, row = np.nonzero((low == high) & (low >= lowest[:, None]) & (low <= highest[:, None]))
    return anchor, row, low[anchor, row]


def _batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield part.column("id").to_numpy(), part.column("label").to_numpy(), whole_vectors(part.column("vector"), width)


def mine(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, block: int = BLOCK,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Per anchor and positive, the highest-scoring rows of other labels within a window of the positive's score.

    Anchors are the rows for which the SQL condition ``is_anchor`` holds; positives the highest-scoring other rows
    of their label. A negative scores from ``low`` to ``high`` per cent of the positive. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; scores are inner
    products in whole numbers, exact below 2**53, and equal ones rank by smaller id.

    Rows without an id or label, or with a vector that is null or holds a null, NaN or infinite component, take no
    part. Shorter vectors count as ending in zeros. Rows that repeat an id are rows of their own but never pair with
    an anchor of that id; a repeated anchor counts once. Other columns are ignored, and an empty input gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"), F.expr(is_anchor).alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    chosen = written(rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
                     .withColumn("block", F.xxhash64("id")), "anchors")
    blocks = -(-chosen.count() // block)
    rows, results = rows.select("id", "label", "vector"), []
    for n in range(blocks):
        results.append(_mined(spark, rows, chosen.where(F.pmod("block", F.lit(blocks)) == n), positives, negatives, low, high))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results)


def _mined(spark, rows: DataFrame, chosen: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    table = chosen.orderBy("id").toArrow().combine_chunks()  # one block: its size is a parameter
    vectors = whole_vectors(table["vector"].combine_chunks())
    anchors = Anchors(table["id"].to_numpy(), table["label"].to_numpy(), vectors, *spanning_tree(vectors))
    shared, everything, width = spark.sparkContext.broadcast(anchors), np.full(len(anchors.ids), np.inf), vectors.shape[1]

    def near_own_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        best = Best(len(a.ids), positives)
        for ids, labels, found in _batches(batches, width):
            anchor, row, score = within(a, found, best.lowest, everything)
            own = (a.labels[anchor] == labels[row]) & (a.ids[anchor] != ids[row])
            best.add(anchor[own], score[own], ids[row[own]])
        yield best.found()

    own = written(ranked(rows.mapInArrow(near_own_label, Best.SCHEMA), positives), "positives")
    table = own.toArrow()
    scores = np.full((len(anchors.ids), positives), np.nan)
    scores[table["group"].to_numpy(), table["rank"].to_numpy() - 1] = table["score"].to_numpy()
    windows = spark.sparkContext.broadcast(scores)

    def near_other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, positive = shared.value, windows.value
        best = Best(positive.size, negatives)
        for ids, labels, found in _batches(batches, width):
            # A row is of use to a positive from its window's low end, or the worst negative kept so far.
            floor = np.fmax(positive * low / 100, best.lowest.reshape(positive.shape))
            lowest = np.nan_to_num(np.fmin.reduce(np.where(np.isnan(positive), np.nan, floor), axis=1), nan=np.inf)
            highest = np.nan_to_num(np.fmax.reduce(positive * high / 100, axis=1), nan=-np.inf)
            anchor, row, score = within(a, found, lowest - 1, highest + 1)
            other = a.labels[anchor] != labels[row]
            anchor, row, score = anchor[other], row[other], score[other]
            for i in range(positives):
                fits = (low * positive[anchor, i] <= 100 * score) & (100 * score <= high * positive[anchor, i])
                best.add(anchor[fits] * positives + i, score[fits], ids[row[fits]])
        yield best.found()

    found = ranked(rows.mapInArrow(near_other_labels, Best.SCHEMA), negatives).select(
        F.floor(F.col("group") / positives).alias("anchor"), (F.col("group") % positives + 1).cast("int").alias("nth"), "rank",
        F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = spark.createDataFrame(pa.table({"anchor": np.arange(len(anchors.ids)), "anchor_id": anchors.ids}))
    pairs = own.select(F.col("group").alias("anchor"), F.col("rank").alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return written(found.join(pairs, ["anchor", "nth"]).join(named, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives")
