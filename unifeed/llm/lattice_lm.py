"""Probability of a text summed over all its segmentations into subword pieces.

The pieces come from an existing vocabulary; how often each occurs is learned from the training texts. The
forward recursion over a word's lattice adds up, in log space, the probabilities of all ways to spell it. As
pieces do not cross words, each distinct word is worked out once, in a word table that also holds the word's
training count for a plain add-one baseline. Documents look up frequent words in a broadcast part of that
table, which has at most ``FREQUENT`` rows by its rule of entry, and join the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.llm.text import chunks, spell, words
from unifeed.session import written

#: A word is frequent when it makes up at least one in so many training tokens.
FREQUENT = 1_000_000
_SPACE = "▁"
_LOG10 = math.log(10)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = batch.column("learn").to_numpy(zero_copy_only=False)
        for first, end, data, offsets in chunks(batch.column("text"), 4 << 20):
            found = words(data, offsets)
            each = np.repeat(learn[first:end], np.diff(found.ends, prepend=0))
            hashes, at, place = np.unique(found.hashes, return_index=True, return_inverse=True)
            n = np.bincount(place, weights=each, minlength=len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), spell(found, at), pa.array(n)], ["hash", "word", "n"])


def _piece_counts(model_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_file=model_path)
        total = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            found = pieces.encode(batch.column("word").to_pylist(), num_threads=1)
            weight = np.repeat(batch.column("n").to_numpy(), [len(x) for x in found])
            total += np.bincount([p for x in found for p in x], weights=weight, minlength=len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "n"])
    return count


class Lattice:
    """Log probabilities of pieces, and the sum over all segmentations of a word."""

    def __init__(self, pieces: dict[str, float], spelled_bytes: list[float]) -> None:
        self.pieces, self.bytes = pieces, spelled_bytes
        self.longest = max(map(len, pieces), default=1)

    @classmethod
    def fit(cls, model_path: str, counts: dict[int, int], ends: int) -> Lattice:
        """Add-one estimates; the end of a text counts as a piece of its own, under the empty string."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        total = math.log(sum(counts.values()) + ends + size + 1)
        chance = [math.log(counts.get(i, 0) + 1) - total for i in range(size)]
        usual = {model.id_to_piece(i): chance[i] for i in range(size) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        spelled = [chance[model.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        return cls(usual | {"": math.log(ends + 1) - total}, spelled)

    def word(self, word: str) -> float:
        """Log probability of a word; characters outside the vocabulary are spelled in bytes."""
        text = _SPACE + word
        n, get = len(text), self.pieces.get
        reach = [-math.inf] * n + [-math.inf]
        reach[0] = 0.0
        for i in range(n):
            here = reach[i]
            if text[i] not in self.pieces:
                reach[i + 1] = _add(reach[i + 1], here + sum(self.bytes[b] for b in text[i].encode()))
            for j in range(i + 1, min(n, i + self.longest) + 1):
                p = get(text[i:j])
                if p is not None:
                    reach[j] = _add(reach[j], here + p)
        return reach[n]


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def score(docs: DataFrame, learn: Column, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts by what those where ``learn`` is true teach.

    ``model_path`` names a ``sentencepiece`` model with byte pieces, readable on every executor. Per input row:
    its id, ``n_tokens`` (words and one end), ``n_known`` (of them in training texts), ``train_tokens``,
    ``base_score`` (add-one word model) and ``score`` (sum over segmentations), both log10 of the text's
    probability. Null and empty texts are an end alone. Repeated rows give repeated results, other columns
    are ignored, and an empty input gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = written(rows.select("text", "learn").mapInArrow(_counted, "hash long, word string, n long")
                      .groupBy("hash", "word").agg(F.sum("n").alias("n")), "word-counts")
    ends = rows.where("learn").count()
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    pieces = counted.where("n > 0").select("word", "n").mapInArrow(_piece_counts(model_path), "piece long, n long").groupBy("piece").agg(
        F.sum("n").alias("n"))
    lattice = spark.sparkContext.broadcast(Lattice.fit(model_path, {r["piece"]: r["n"] for r in pieces.collect()}, ends))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = lattice.value.word
        for batch in batches:
            found = pa.array([word(w) / _LOG10 for w in batch.column("word").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("n"), found], ["hash", "n", "p"])
    table = written(counted.mapInArrow(spelled, "hash long, n long, p double"), "word-table")
    often = table.where(F.col("n") >= F.lit(max(total / FREQUENT, 1))).toArrow()
    order = np.argsort(often["hash"].to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast((often["hash"].to_numpy().view(np.uint64)[order], np.log10(often["n"].to_numpy()[order] + 1.0),
                                             often["p"].to_numpy()[order]))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, base, chance = frequent.value
        for batch in batches:
            sums = np.zeros((4, batch.num_rows))
            rare_hash, rare_n, ends_at = [], [], [0]
            for first, end, data, offsets in chunks(batch.column("text")):
                found = words(data, offsets)
                doc = np.repeat(np.arange(end - first), np.diff(found.ends, prepend=0))
                at = np.minimum(np.searchsorted(hashes, found.hashes), max(len(hashes) - 1, 0))
                hit = hashes[at] == found.hashes if len(hashes) else np.zeros(len(at), bool)
                for i, value in enumerate((None, hit.astype(float), base[at] * hit if len(hashes) else None, chance[at] * hit if len(hashes) else None)):
                    if i == 0 or value is not None:
                        sums[i, first:end] = np.bincount(doc, weights=value, minlength=end - first)
                left = np.flatnonzero(~hit)
                order = left[np.lexsort((found.hashes[left], doc[left]))]
                h, d = found.hashes[order], doc[order]
                new = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (d[1:] != d[:-1])])) if len(h) else np.empty(0, int)
                rare_hash.append(h[new].view(np.int64))
                rare_n.append(np.diff(np.append(new, len(h))))
                ends_at.extend((ends_at[-1] + np.cumsum(np.bincount(d[new], minlength=end - first))).tolist())
            offsets = pa.array(ends_at, pa.int32())
            flat = lambda parts, kind: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts) if parts else [], kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x) for x in sums), flat(rare_hash, pa.int64()), flat(rare_n, pa.int64())],
                ["id", "words", "known", "base", "chance", "hashes", "counts"])
    kinds = (f"id {rows.schema['id'].dataType.simpleString()}, words double, known double, base double, chance double, "
             "hashes array<long>, counts array<long>")
    partial = written(rows.select("id", "text").mapInArrow(looked_up, kinds).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = partial.select("row", F.explode(F.arrays_zip("hashes", "counts")).alias("w")).select("row", F.col("w.hashes").alias("hash"), F.col("w.counts").alias("m"))
    summed = rare.join(table, "hash").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("m")).otherwise(0)).alias("known_more"), F.sum(F.log10(F.col("n") + 1.0) * F.col("m")).alias("base_more"),
        F.sum(F.col("p") * F.col("m")).alias("chance_more"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    n_tokens = F.col("words").cast("long") + 1
    return partial.drop("hashes", "counts").join(summed, "row", "left").select(
        F.col("id").alias(id_col), n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + zero("known_more") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("base_more") + math.log10(ends + 1) - n_tokens * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("chance") + zero("chance_more") + lattice.value.pieces[""] / _LOG10).alias("score"))
