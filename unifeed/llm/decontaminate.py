"""Find passages of benchmark items in documents.

Items and item-sized windows of documents get a 128-bit SimHash of their word shingles. Each fingerprint is
indexed by 32 blocks of four bits: two fingerprints within 31 bits of each other agree in at least one
block, so looking up a window's blocks finds every item of its size within that radius. Candidates are then compared
exactly, shingle by shingle with their counts. Windows that hold too few shingles of any item to reach
the wanted similarity are passed over before they are fingerprinted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.llm.text import SHINGLE_WORDS, chunks, mix, shingles, words

SIMILARITY = 0.8
BLOCKS = 32
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
_FILTER_BITS = 22
_ONES = np.array([i.bit_count() for i in range(16)], np.uint8)


def _bit_sums(runs: np.ndarray) -> np.ndarray:
    """Running sums of each shingle's 128 bits, counted as 1 or -1; one row more than shingles."""
    both = np.stack([runs, mix(runs ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    signs = np.unpackbits(both.view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    return np.vstack([np.zeros((1, 128), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])


def _blocks(sums: np.ndarray) -> np.ndarray:
    """Fingerprints from bit sums, as 32 blocks of four bits."""
    packed = np.packbits(sums > 0, axis=1)
    return np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), BLOCKS)


def similarity(a: Counter, b: Counter) -> float:
    """Shingles in common over all shingles, repeats counted."""
    common = (a & b).total()
    return common / ((a.total() + b.total() - common) or 1)


class Items:
    """Benchmark items with the index of their fingerprints."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        found = [(i, shingles(words(*self._bytes(t)))[0]) for i, t in zip(ids, texts)]
        enough = [len((t or "").split()) >= SHINGLE_WORDS for t in texts]
        self.items = [(i, runs) for (i, runs), ok in zip(found, enough) if ok]
        self.counts = [Counter(runs.tolist()) for _, runs in self.items]
        self.sizes = sorted({len(runs) for _, runs in self.items})
        self.known = np.unique(np.concatenate([runs for _, runs in self.items])) if self.items else np.empty(0, np.uint64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        self.groups = {}
        for size in self.sizes:
            own = np.array([n for n, (_, runs) in enumerate(self.items) if len(runs) == size])
            marks = np.vstack([_blocks(_bit_sums(self.items[n][1])[-1:]) for n in own])
            index = np.zeros((BLOCKS, 16, len(own)), bool)
            index[np.arange(BLOCKS)[:, None], marks.T, np.arange(len(own))] = True
            self.groups[size] = own, marks, index

    @staticmethod
    def _bytes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer((text or "").lower().encode(), np.uint8)
        return data, np.array([0, len(data)])

    def near(self, size: int, marks: np.ndarray) -> Iterator[tuple[int, int]]:
        """Windows and items of this size with fingerprints within the radius that the blocks guarantee."""
        own, known, index = self.groups[size]
        for first in range(0, len(marks), 256):
            part = marks[first : first + 256]
            window, item = np.nonzero(index[np.arange(BLOCKS), part].any(axis=1))
            apart = _ONES[part[window] ^ known[item]].sum(axis=1)
            close = apart < BLOCKS
            yield from zip((first + window[close]).tolist(), own[item[close]].tolist())

    def search(self, runs: np.ndarray) -> list[tuple[object, float, int, int]]:
        """The best window for each item found in one document: item, similarity, first word, words."""
        hit = self.maybe[runs >> np.uint64(64 - _FILTER_BITS)]
        if not self.sizes or hit.sum() < SIMILARITY * self.sizes[0]:
            return []
        hit[hit] = np.isin(runs[hit], self.known)
        near = np.flatnonzero(hit)
        if len(near) < SIMILARITY * self.sizes[0]:
            return []
        best: dict[int, tuple[float, int, int]] = {}
        hits = np.concatenate([[0], np.cumsum(hit)])
        sums = _bit_sums(runs)
        for size in self.sizes:
            width = min(size, len(runs))
            starts = np.arange(len(runs) - width + 1)
            starts = starts[hits[starts + width] - hits[starts] >= SIMILARITY * size]
            for at, n in self.near(size, _blocks(sums[starts + width] - sums[starts])):
                start = int(starts[at])
                alike = similarity(Counter(runs[start : start + width].tolist()), self.counts[n])
                if alike >= SIMILARITY and alike > best.get(n, (0,))[0]:
                    best[n] = alike, start, width + SHINGLE_WORDS - 1
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark, a bounded number of items at a time."""
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    n = -(-rows.count() // ITEMS_PER_PASS) or 1
    for i in range(n):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i).orderBy("id").collect()
        yield Items([r["id"] for r in part], [r["text"] for r in part])


def _matches(column: pa.Array, items: Items) -> Iterator[tuple[int, list]]:
    for first, end, data, offsets in chunks(pc.utf8_lower(column)):
        runs, ends = shingles(words(data, offsets))
        start = 0
        for i, stop in zip(range(first, end), ends):
            if stop - start and (found := items.search(runs[start:stop])):
                yield i, found
            start = stop


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document row and item with a passage alike: the id, the item, ``similarity``, and the
    passage's ``first_word`` (from 0) and ``n_words``, those of the most similar window.

    Documents without such a passage, null and empty texts included, have no row. Items of under five words
    are too short to tell from chance and are not searched for. Repeated rows give repeated results; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    item = benchmark.schema[item_col].dataType.simpleString()
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, item {item}, similarity double, first_word long, n_words long"
    out = None
    for part in _passes(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *m) for i, matches in _matches(batch.column("text"), shared.value) for m in matches]
                at, items, alike, first, size = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(at, pa.int64())), pa.array(items, None if items else pa.int64()).cast(arrow_item),
                    pa.array(alike, pa.float64()), pa.array(first, pa.int64()), pa.array(size, pa.int64())],
                    ["id", "item", "similarity", "first_word", "n_words"])
        from pyspark.sql.pandas.types import to_arrow_type
        arrow_item = to_arrow_type(benchmark.schema[item_col].dataType)
        found = rows.mapInArrow(search, kinds)
        out = found if out is None else out.unionByName(found)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows without any benchmark passage, with all their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).cast("string").alias("text"))
    for part in _passes(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[[i for i, _ in _matches(batch.column("text"), shared.value)]] = False
                yield batch.filter(pa.array(kept))
        rows = rows.mapInArrow(clean, rows.schema)
    return rows.select("row.*")
