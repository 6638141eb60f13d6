"""Token counts of whole texts and of all their prefixes.

No token spans white space, so the count of a text is the sum over its words. Going through a text once,
the count of each prefix that ends with a word is the count of the prefix before it plus the word's own;
words are encoded once per task and remembered. Stored prefix counts answer where to cut a text for a
token budget, or what a prefix costs, without encoding again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words remembered by a task; above this the memory starts afresh.
REMEMBERED_WORDS = 1_000_000


class _Counter(dict):
    """Tokens of each word, as the tokenizer gives them."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, words: list[bytes]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [w for w in set(words) if w not in self]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.update(zip(part, map(len, found)))


def _counted(path: str, prefixes: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Counter(path)
        for batch in batches:
            sizes, totals, ends, costs = [], [], [], []
            for x in batch.column("text").cast(pa.binary()):
                text = x.as_py() or b""
                words = text.split()
                known.learn(words)
                each = map(known.__getitem__, words)
                sizes.append(len(text))
                if prefixes:
                    costs.append(list(accumulate(each)))
                    totals.append(costs[-1][-1] if words else 0)
                    at, found = 0, []
                    for w in words:
                        at = text.index(w, at) + len(w)
                        found.append(at)
                    ends.append(found)
                else:
                    totals.append(sum(each))
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())]
            columns += [pa.array(ends, pa.list_(pa.int64())), pa.array(costs, pa.list_(pa.int64()))] if prefixes else []
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "ends", "prefix_tokens"][: len(columns)])
    return count


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 prefixes: bool = False) -> DataFrame:
    """Per input row: its id, ``n_bytes`` (UTF-8) and ``n_tokens``, no special tokens added.

    ``tokenizer_path`` names a file of the ``tokenizers`` library, readable on every executor, whose tokens
    never span white space. With ``prefixes``, also ``ends`` (byte positions where words end) and
    ``prefix_tokens`` (tokens up to each). Null text counts as empty: 0 and 0. Repeated rows give repeated
    results, other columns are ignored, and an empty input gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    kinds += ", ends array<long>, prefix_tokens array<long>" if prefixes else ""
    return rows.mapInArrow(_counted(tokenizer_path, prefixes), kinds).withColumnRenamed("id", id_col)


def bytes_within(budget: int | Column) -> Column:
    """Length in bytes of the longest prefix of whole words that has at most ``budget`` tokens."""
    budget = F.lit(budget) if isinstance(budget, int) else budget
    fits = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    return F.when(fits > 0, F.try_element_at("ends", fits)).otherwise(F.lit(0)).cast("long")


def tokens_up_to(n_bytes: int | Column) -> Column:
    """Tokens of the words that end within the first ``n_bytes`` bytes."""
    n_bytes = F.lit(n_bytes) if isinstance(n_bytes, int) else n_bytes
    whole = F.size(F.filter("ends", lambda end: end <= n_bytes))
    return F.when(whole > 0, F.try_element_at("prefix_tokens", whole)).otherwise(F.lit(0)).cast("long")
