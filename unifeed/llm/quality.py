"""Quality by perplexity under Kneser-Ney n-gram models of trusted text.

Two models are counted on all trusted documents: one over words, and one over character classes, which reads any
word. A document is rejected when its perplexity under either lies outside the range that trusted documents of its
language have. The character model has at most ``CLASSES ** ORDER`` n-grams and travels to the tasks as one table.
Of the word model the most frequent n-grams do; the others are joined. Documents are dealt into two halves by their
text, and each half is scored by the word model of the other, so that trusted documents are not judged by what they taught.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.llm import word_model
from unifeed.llm.text import chunks
from unifeed.session import discard, written

ORDER = 4
CLASSES = 48
#: Share of trusted documents of a language left outside the accepted range on either side.
TAIL = 0.001
#: So many of the most frequent n-grams of words are looked up without a join.
FREQUENT = 500_000
MEASURES = ("log_perplexity", "spelling")


def _classes() -> np.ndarray:
    """Class of each byte: a letter each, then capitals, digits, white space, marks, and ten for other bytes."""
    found = np.full(256, 37, np.uint32)
    for i, group in enumerate([*(chr(97 + i) for i in range(26)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\v\f\r",
                               ".", ",", "!", "?", "-", "'\"", ":;"]):
        found[list(group.encode())] = i
    found[128:] = 38 + np.arange(128) % 10
    return found


_CLASS = _classes()


def codes(data: np.ndarray) -> np.ndarray:
    """The n-gram starting at each byte, as one number."""
    kinds = _CLASS[data]
    total = kinds[: len(kinds) - ORDER + 1].copy() if len(kinds) >= ORDER else kinds[:0]
    for i in range(1, ORDER):
        total = total * CLASSES + kinds[i : i + len(total)]
    return total


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**ORDER, np.int64)
    for batch in batches:
        for _, _, data, offsets in chunks(batch.column("text")):
            for a, b in zip(offsets[:-1], offsets[1:]):
                found, n = np.unique(codes(data[a:b]), return_counts=True)
                total[found] += n
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of the last class given those before it, for every n-gram.

    ``counts`` has one axis per position. Shorter n-grams count the classes seen before them; each order has
    three discounts, from how many n-grams occur once to four times.
    """
    classes = counts.shape[-1]
    if counts.ndim == 1:
        lower = np.full(classes, 1 / classes)
    else:
        lower = np.exp(kneser_ney((counts > 0).sum(axis=0)))
    n1, n2, n3, n4 = (max(int((counts == i).sum()), 1) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    steps = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
    discount = steps[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    spare = np.where(total > 0, discount.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1)
    return np.log((counts - discount) / np.maximum(total, 1) + spare * lower)


def train(trusted: DataFrame) -> np.ndarray:
    """Log probabilities of all n-grams, from all trusted texts (column ``text``)."""
    counts = np.zeros(CLASSES**ORDER, np.int64)
    table = trusted.select("text").mapInArrow(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts[table["gram"].to_numpy()] = table["n"].to_numpy()
    return kneser_ney(counts.reshape((CLASSES,) * ORDER)).ravel().astype(np.float32)


def log_perplexities(column: pa.Array, model: np.ndarray) -> np.ndarray:
    """Mean negative log probability of a character; not a number for texts shorter than an n-gram."""
    out = np.full(len(column), np.nan)
    for first, end, data, offsets in chunks(column):
        found = np.concatenate([[0.0], np.cumsum(model[codes(data)], dtype=np.float64)])
        size = np.diff(offsets) - ORDER + 1
        some = np.flatnonzero(size > 0)
        start = offsets[some]
        out[first + some] = -(found[start + size[some]] - found[start]) / size[some]
    return out


def _keyed(docs: DataFrame, text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


class QualityFilter:
    """Fitted on all trusted documents: they teach the model and set the ranges.

    A language without trusted documents, or none, takes the range of all. Texts shorter than an n-gram of
    characters or without words, null and empty ones included, are rejected. Without any trusted document every other text is kept.
    """

    def __init__(self, docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> None:
        self.columns = id_col, text_col, lang_col
        ids = trusted_ids.select(F.col(id_col).alias("id")).distinct()
        rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"), _keyed(docs, text_col).alias("key"))
        trusted = rows.join(ids, "id", "left_semi").select("key", "text")
        self.characters = docs.sparkSession.sparkContext.broadcast(train(trusted))
        self.values, self.unknown = word_model.train(trusted)
        top = self.values.orderBy(F.desc("times"), "gram").limit(FREQUENT).select("gram", "value").toArrow().sort_by("gram")
        self.frequent = docs.sparkSession.sparkContext.broadcast((top["gram"].to_numpy(), top["value"].to_numpy()))
        self.fitted = docs, self._measured(docs)
        known = rows.select("id", "lang", "key").join(ids, "id", "left_semi").join(self.fitted[1], "key")
        marks = [F.percentile_approx(m, F.array(F.lit(TAIL), F.lit(1 - TAIL)), 10_000).alias(m) for m in MEASURES]
        ranges = lambda r: [tuple(r[m] or (float("-inf"), float("inf"))) for m in MEASURES]
        self.ranges = {r["lang"]: ranges(r) for r in known.where(F.col("lang").isNotNull()).groupBy("lang").agg(*marks).collect()}
        self.ranges[None] = ranges(known.agg(*marks).first())

    def _measured(self, docs: DataFrame) -> DataFrame:
        """``log_perplexity`` of a word and ``spelling``, that of a character, for the ``key`` of each text with words.

        Copies add up to the same mean.
        """
        characters, frequent, unknown = self.characters, self.frequent, np.array([x or 0.0 for x in self.unknown])
        other = np.array([h if self.unknown[1 - h] is None else 1 - h for h in (0, 1)])

        names = ["key", "gram", "value", "size", "spelling"]

        def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, values = frequent.value
            for batch in batches:
                keys = batch.column("key").to_numpy()
                spelling = log_perplexities(batch.column("text"), characters.value)
                for a, b, data, offsets in chunks(batch.column("text")):
                    half = other[keys[a:b] & 1]
                    one, two, three, row, size = word_model.grams(data, offsets, half)
                    inner = np.concatenate([[False], row[1:] == row[:-1]])
                    places = [np.flatnonzero(inner), np.flatnonzero(inner[1:]), np.flatnonzero(row[2:] == row[:-2])]
                    gram = np.concatenate([x[at] for x, at in zip((one, two, three), places)]).view(np.int64)
                    doc = np.concatenate([row[at] for at in places])
                    at = np.minimum(np.searchsorted(known, gram), max(len(known) - 1, 0))
                    hit = known[at] == gram if len(known) else np.zeros(len(gram), bool)
                    total = (size - 1) * unknown[half] + np.bincount(doc[hit], values[at[hit]], len(size))
                    some = np.flatnonzero(size > 3)
                    rest = ~hit & (size[doc] > 3)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[a:b][some]), pa.nulls(len(some), pa.int64()), pa.array(total[some]), pa.array(size[some] - 2),
                                                      pa.array(spelling[a:b][some], from_pandas=True)], names)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[a:b][doc[rest]]), pa.array(gram[rest]), pa.nulls(int(rest.sum()), pa.float64()),
                                                      pa.nulls(int(rest.sum()), pa.int64()), pa.nulls(int(rest.sum()), pa.float64())], names)
        texts = docs.select(_keyed(docs, self.columns[1]).alias("key"), F.col(self.columns[1]).cast("string").alias("text"))
        found = written(texts.mapInArrow(looked_up, "key long, gram long, value double, size long, spelling double"), "quality-n-grams")
        joined = found.where("gram is not null").select("key", "gram").join(self.values.select("gram", "value"), "gram")
        sums = found.where("gram is null").select("key", "value", "size", "spelling").unionByName(
            joined.select("key", "value", F.lit(0).cast("long").alias("size"), F.lit(None).cast("double").alias("spelling")))
        measured = written(sums.groupBy("key").agg((-F.sum("value") / F.sum("size")).alias("log_perplexity"), F.max("spelling").alias("spelling")), "quality-perplexities")
        discard(found)
        return measured

    def _judged(self, docs: DataFrame, *columns: Column) -> DataFrame:
        ranges, lang = self.ranges, F.col("judged_lang")
        own = {k: v for k, v in ranges.items() if k is not None}
        pick = lambda m, i: F.coalesce(*([F.create_map(*[F.lit(x) for k, v in own.items() for x in (k, v[m][i])])[lang]] if own else []), F.lit(ranges[None][m][i]))
        inside = [F.coalesce(F.col(name).between(pick(m, 0), pick(m, 1)), F.lit(False)) for m, name in enumerate(MEASURES)]
        measured = self.fitted[1] if docs is self.fitted[0] else self._measured(docs)
        rows = docs.select(*columns, _keyed(docs, self.columns[1]).alias("key"), F.col(self.columns[2]).alias("judged_lang"))
        return rows.join(measured, "key", "left").withColumn("kept", inside[0] & inside[1])

    def judge(self, docs: DataFrame) -> DataFrame:
        """Per input row: its id, ``perplexity`` of a word, and ``kept``. Other columns are ignored."""
        return self._judged(docs, F.col(self.columns[0]).alias("id")).select(F.col("id").alias(self.columns[0]), F.exp("log_perplexity").alias("perplexity"), "kept")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The accepted rows, with all their columns."""
        return self._judged(docs, F.struct(*docs.columns).alias("row")).where("kept").select("row.*")
