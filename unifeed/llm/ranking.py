"""The highest scores of many groups, kept within tasks and then over all of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Best:
    """The ``keep`` highest scores of each group so far, equal ones by smaller id. Scores are whole and below 2**53."""

    SCHEMA = "group long, id long, score long"

    def __init__(self, groups: int, keep: int) -> None:
        self.keep = keep
        #: A score below this can't enter its group any more.
        self.lowest = np.full(groups, -np.inf)
        self.group, self.score, self.ids = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = np.concatenate([self.group, group]), np.concatenate([self.score, score]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -score, group))
        nth = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        last = order[nth == self.keep - 1]
        self.lowest[group[last]] = score[last]
        order = order[nth < self.keep]
        self.group, self.score, self.ids = group[order], score[order], ids[order]

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.group, self.ids, self.score.astype(np.int64))], ["group", "id", "score"])


def ranked(found: DataFrame, keep: int) -> DataFrame:
    """The highest ``keep`` of what all tasks found for each group, with their ``rank`` from 1."""
    order = Window.partitionBy("group").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
