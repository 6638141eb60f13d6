"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``rows`` texts with their label, as columns ``text`` and ``label``; fewer if fewer have one.

    Only the ids drawn, bounded by ``rows``, are broadcast; documents are read once and not shuffled. Null ids,
    labels and texts are left out, and repeated label rows count once.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull())
    rate = rows / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < rate * 1_000_000).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").isNotNull())
    return texts.join(F.broadcast(drawn), "id").select("text", "label")
