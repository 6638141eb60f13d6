"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on wording typical of toxic texts and one on ordinary wording.
A window (a word in its white space) that the first dictionary compresses to fewer bytes than the second
speaks for toxicity. How many windows of a text gain how many bytes is turned into a probability by a
logistic curve calibrated on labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.session import written

#: Bytes gained by a window, each counted in a feature of its own; the last takes all above it too.
GAINS = (2, 3, 4, 5, 6, 7)
DICTIONARY_BYTES = 8192
TYPICAL_WORDS = 4000
#: A word is typical of toxic texts when it occurs in this many standard deviations more of them than chance has it.
MIN_EXCESS = 5.0
REMEMBERED_WORDS = 1_000_000
#: zstandard looks for no match in a frame's last bytes, so windows end in these.
_END = b"\0" * 12


def _dictionary(words: list[tuple[str, int]]) -> bytes:
    """Train on every word as often as texts hold it, in mixed order."""
    import zstandard
    samples = [f" {w} ".encode() for w, n in words for _ in range(min(n, 200))]
    np.random.default_rng(5).shuffle(samples)
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it is its own dictionary
        trained = b""
    # The most frequent words stand last, where matches are cheapest.
    return (trained + b"".join(f" {w} ".encode() for w, _ in reversed(words)))[-DICTIONARY_BYTES:] + _END


class _Gains(dict):
    """Bytes that the toxic dictionary saves on a word, remembered."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.compress = [self._compressor(x) for x in (toxic, ordinary)]

    @staticmethod
    def _compressor(content: bytes):
        import zstandard as z
        d = z.ZstdCompressionDict(content, dict_type=z.DICT_TYPE_RAWCONTENT)
        p = z.ZstdCompressionParameters.from_level(
            3, source_size=64, dict_size=len(content), min_match=3, write_content_size=0, write_checksum=0,
            write_dict_id=0, format=z.FORMAT_ZSTD1_MAGICLESS)
        d.precompute_compress(compression_params=p)
        return z.ZstdCompressor(dict_data=d, compression_params=p).compress

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        window = b" " + word + b" " + _END
        toxic, ordinary = self.compress
        self[word] = gain = len(ordinary(window)) - len(toxic(window))
        return gain


def features(text: bytes, gains: _Gains) -> list[float]:
    """For each of ``GAINS``: the number of such windows and their share, both damped."""
    found = Counter(map(gains.__getitem__, text.lower().split()))
    total = sum(found.values()) or 1
    counts = [found[g] for g in GAINS[:-1]] + [sum(n for g, n in found.items() if g >= GAINS[-1])]
    return [math.log1p(n) for n in counts] + [math.sqrt(n / total) for n in counts]


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def gains(self) -> _Gains:
        return _Gains(self.toxic, self.ordinary)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(slope, x.T @ (p - y) + ridge * w)
    return w


def train(labelled: DataFrame) -> ToxicityModel | None:
    """Fit on a bounded sample with columns ``text`` and ``label`` (1: toxic); None unless both labels occur.

    Typical wording is counted by Spark; the driver holds the top ``TYPICAL_WORDS`` words of each kind
    and six numbers per sampled text.
    """
    rows = written(labelled.where(F.col("label").isin(0, 1)), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    words = rows.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[ \t-\r]+"))).alias("word")).where(
        F.length("word").between(1, 40))
    seen = words.groupBy("word").agg(F.sum("label").alias("n1"), F.count("*").alias("n"))
    expected = F.col("n") * sizes[1] / sum(sizes.values())
    seen = seen.withColumn("excess", (F.col("n1") - expected) / F.sqrt(expected + 1))
    top = lambda rule, count: [(r["word"], r["m"]) for r in seen.where(rule).select("word", count.alias("m"))
                               .orderBy(F.desc("m"), "word").limit(TYPICAL_WORDS).collect()]
    toxic = top(F.col("excess") > MIN_EXCESS, F.col("n1"))
    ordinary = top(F.col("excess") < MIN_EXCESS / 2, F.col("n") - F.col("n1"))
    model = ToxicityModel(_dictionary(toxic), _dictionary(ordinary), np.zeros(2 * len(GAINS) + 1))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = model.gains()
        for batch in batches:
            found = [features(x.as_py(), gains) for x in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "x"])
    table = rows.mapInArrow(measured, "label int, x array<double>").toArrow()
    return model._replace(weights=_logistic(np.array(table["x"].to_pylist()), table["label"].to_numpy()))


def score(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: its id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null text counts as empty, and an empty text gets the model's base rate; without a model all scores are
    0. Repeated rows give repeated results, other columns are ignored, an empty input gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        gains = model and model.gains()
        for batch in batches:
            if model:
                x = np.array([features(x.as_py() or b"", gains) for x in batch.column("text").cast(pa.binary())]).reshape(-1, 2 * len(GAINS))
                p = 1 / (1 + np.exp(-np.clip(x @ model.weights[:-1] + model.weights[-1], -30, 30)))
            else:
                p = np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                                             ["id", "score", "predicted"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double, predicted int").withColumnRenamed("id", id_col)
