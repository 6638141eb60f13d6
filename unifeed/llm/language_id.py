"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One linear classifier per bit reads the text's hashed character
trigrams; decoding adds up each codeword's loss over the bits, weighted by how reliable a bit proved in
training, and takes the codeword with the least. A small lead over the next one marks the text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.llm.text import chunks

FEATURES = 2048
UNDETERMINED = "und"


def trigram_vectors(column: pa.Array) -> np.ndarray:
    """A unit vector per text: square roots of its hashed byte trigram counts, lower-cased."""
    out = np.zeros((len(column), FEATURES), np.float32)
    for first, end, data, offsets in chunks(pc.utf8_lower(column)):
        codes = data.astype(np.uint32)
        codes = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761) >> np.uint32(21)
        for i in range(first, end):
            a, b = offsets[i - first], offsets[i - first + 1] - 2
            if b > a:
                out[i] = np.sqrt(np.bincount(codes[a:b], minlength=FEATURES))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray      # languages x bits, -1 or 1
    weights: np.ndarray    # features x bits
    reliability: np.ndarray
    sharpness: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        margins = vectors @ self.weights
        loss = np.square(np.maximum(0, 1 - margins[:, None, :] * self.codes)) @ self.reliability
        p = np.exp(-self.sharpness * (loss - loss.min(axis=1, keepdims=True)))
        return p / p.sum(axis=1, keepdims=True)


def codewords(n: int) -> np.ndarray:
    """Codewords far apart from each other: the best of a few random draws, the same in every run."""
    rng, best, apart = np.random.default_rng(7), None, -1
    bits = 8 + 4 * int(np.ceil(np.log2(max(n, 2))))
    for _ in range(200):
        code = rng.choice([-1, 1], (n, bits))
        code[:, (code == code[0]).all(axis=0)] *= np.where(np.arange(n) % 2, -1, 1)[:, None]
        distance = (bits - code @ code.T) // 2 + bits * np.eye(n, dtype=int)
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


def fit(vectors: np.ndarray, languages: np.ndarray, ridge: float = 1.0) -> LanguageModel:
    known, label = np.unique(languages, return_inverse=True)
    codes = codewords(len(known))
    weight = 1 / np.bincount(label)[label]
    weight *= len(label) / weight.sum()
    scaled = vectors * weight[:, None].astype(np.float32)
    target = codes[label]
    weights = np.linalg.solve(vectors.T @ scaled + ridge * np.eye(FEATURES), scaled.T @ target)
    right = ((vectors @ weights) * target > 0).mean(axis=0)
    reliability = np.clip(right - 0.5, 0.01, None)
    model = LanguageModel(known.tolist(), codes, weights.astype(np.float32), reliability / reliability.sum(), 1.0)
    options = [model._replace(sharpness=s) for s in (2.0, 4.0, 8.0, 16.0, 32.0)]
    likely = lambda m: np.log(m.probabilities(vectors)[np.arange(len(label)), label] + 1e-6).mean()
    return max(options, key=likely)


def train(docs: DataFrame, sample_rows: int = 8000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on about ``sample_rows`` labelled texts, shared equally among the languages; None without labels.

    Executors turn texts into vectors; the driver holds ``sample_rows`` vectors.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = sample_rows / len(counts)
    rates = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, share / n))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trigram_vectors(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([v.tobytes() for v in found], pa.binary())], ["lang", "vector"])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)
    table = picked.mapInArrow(vectors, "lang string, vector binary").toArrow()
    if not table.num_rows:
        return None
    matrix = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit(matrix, np.array(table["lang"].to_pylist()))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str | Column = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: its id, ``lang_pred``, ``score`` (its probability) and ``ambiguous`` (a lead below 0.2).

    Texts that are null or without a letter, and all texts when there is no model, get ``und`` and 0.
    Repeated rows give repeated results, other columns are ignored, an empty input gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                text = batch.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if model is None:
                    lettered[:] = False
                    p = np.ones((len(text), 1))
                else:
                    p = model.probabilities(trigram_vectors(text))
                top = p.argmax(axis=1)
                ranked = np.sort(np.pad(p, ((0, 0), (1, 0))), axis=1)
                names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(top, lettered)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), pa.array(names, pa.string()), pa.array(np.where(lettered, ranked[:, -1], 0.0)),
                    pa.array(~lettered | (ranked[:, -1] - ranked[:, -2] < 0.2))], ["id", "lang_pred", "score", "ambiguous"])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean"
    return rows.mapInArrow(predict, kinds).withColumnRenamed("id", id_col)
