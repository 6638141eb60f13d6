"""An interpolated modified Kneser-Ney model over words, as one value for each n-gram.

The log probability of a text is a sum of the values of its n-grams, of every order, so scoring is a join of
n-grams to values, and a sum. Words are dealt into two models by the text they come from, so that a text can be
scored by the one that it did not teach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.llm.text import chunks, mix, words
from unifeed.session import discard, written

_START, _BEGIN, _END = (np.uint64(x) for x in (0x1F3D5B79, 0x2E4C6A88, 0x3D5B7997))
_SALTS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def grams(data: np.ndarray, offsets: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of the 1-, 2- and 3-grams starting at each place, each place's document, and the documents' sizes.

    Two marks stand before a document's words and one after them. ``half`` says whose model the hashes are for.
    An n-gram that starts at one of the last places of a document reaches into the next one.
    """
    found = words(data, offsets)
    size = np.diff(found.ends, prepend=0) + 3
    first = np.cumsum(size) - size
    row = np.repeat(np.arange(len(size)), size)
    text = np.empty(len(row) + 2, np.uint64)
    text[np.arange(len(found.hashes)) + np.repeat(3 * np.arange(len(size)) + 2, size - 3)] = found.hashes
    text[first], text[first + 1], text[first + size - 1], text[-2:] = _START, _BEGIN, _END, 0
    one = mix(text[:-2] ^ _SALTS[half][row])
    two = mix(one * _BASE + text[1:-1])
    return one, two, mix(two * _BASE + text[2:]), row, size


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        halves = batch.column("key").to_numpy() & 1
        for a, b, data, offsets in chunks(batch.column("text")):
            one, two, three, row, size = grams(data, offsets, halves[a:b])
            at = np.flatnonzero((row[:-2] == row[2:]) & (size[row[2:]] > 3))
            _, first, n = np.unique(three[at], return_index=True, return_counts=True)
            at = at[first]
            columns = [x.view(np.int64) for x in (three[at], two[at], two[at + 1], one[at + 1], one[at + 2])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, halves[a:b][row[at]], n)], ["gram", "context", "ending", "middle", "last", "half", "n"])


def _discount(table: DataFrame) -> Column:
    """What to take off a count ``n``: three steps, from how many n-grams occur once to four times."""
    seen = {r["n"]: r["count"] for r in table.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(seen.get(i, 0), 1) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    steps = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [1, 2, 3])
    return F.when(F.col("n") == 1, float(steps[0])).when(F.col("n") == 2, float(steps[1])).otherwise(float(steps[2]))


def _contexts(table: DataFrame, context: str) -> DataFrame:
    return table.groupBy(context).agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("spare"))


def train(trusted: DataFrame) -> tuple[DataFrame, list[float]]:
    """The value of every n-gram, and for either half the log probability of an unknown word, or None without texts.

    ``trusted`` has ``key`` and ``text``. A text's log probability is that of as many unknown words as it has
    1-grams, plus the values of all its n-grams that have one. Shorter n-grams count the words seen before them.
    """
    counted = trusted.mapInArrow(_counted, "gram long, context long, ending long, middle long, last long, half long, n long")
    same = lambda *names: [F.first(x).alias(x) for x in names]
    three = written(counted.groupBy("gram").agg(F.sum("n").alias("n"), *same("context", "ending", "middle", "last", "half")), "quality-3-grams")
    two = written(three.groupBy(F.col("ending").alias("gram")).agg(F.count("*").alias("n"), F.sum("n").alias("times"), *same("middle", "last", "half")), "quality-2-grams")
    one = written(two.groupBy(F.col("last").alias("gram")).agg(F.count("*").alias("n"), F.sum("times").alias("times"), *same("half")), "quality-1-grams")
    three, two, one = (t.withColumn("off", _discount(t)) for t in (three, two, one))

    sums = {r["half"]: r for r in one.groupBy("half").agg(F.sum("n").alias("n"), F.sum("off").alias("off"), F.count("*").alias("words")).collect()}
    unknown = [sums[h]["off"] / sums[h]["n"] / (sums[h]["words"] + 1) if h in sums else 1.0 for h in (0, 1)]
    of_half = lambda values: F.when(F.col("half") == 0, float(values[0])).otherwise(float(values[1]))
    p1 = one.select(F.col("gram").alias("last"), "times", ((F.col("n") - F.col("off")) / of_half([sums[h]["n"] if h in sums else 1 for h in (0, 1)])
                                                          + of_half(unknown)).alias("lower"), F.log(of_half(unknown)).alias("unknown"))
    after1, after2 = _contexts(two, "middle"), _contexts(three, "context")
    chance = (F.col("n") - F.col("off")) / F.col("total") + F.col("spare") * F.col("lower")
    gain = F.log(chance) - F.log(F.col("spare") * F.col("lower"))
    p2 = written(two.join(after1, "middle").join(p1.select("last", "lower"), "last").select(
        F.col("gram").alias("ending"), "times", chance.alias("chance"), gain.alias("value")), "quality-2-gram-chances")
    p3 = three.join(after2, "context").join(p2.select("ending", F.col("chance").alias("lower")), "ending")
    parts = [p1.select(F.col("last").alias("gram"), (F.log("lower") - F.col("unknown")).alias("value"), "times"),
             after1.select(F.col("middle").alias("gram"), F.log("spare").alias("value"), F.col("total").alias("times")),
             p2.select(F.col("ending").alias("gram"), "value", "times"),
             after2.select(F.col("context").alias("gram"), F.log("spare").alias("value"), F.col("total").alias("times")),
             p3.select("gram", gain.alias("value"), F.col("n").alias("times"))]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    values = written(table.groupBy("gram").agg(F.sum("value").alias("value"), F.max("times").alias("times")), "quality-values")
    discard(three, two, one, p2)
    return values, [float(np.log(x)) if h in sums else None for h, x in enumerate(unknown)]
