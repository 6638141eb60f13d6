"""Groups that links hold together, found within one task as long as the links fit there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.operators.components import connected_components
from unifeed.session import discard, written

#: Links that one task takes, at 16 bytes each and a few times that while it works.
LINKS_PER_TASK = 2_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every member that isn't the smallest of its group, with that smallest one."""
    members, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    root = np.arange(len(members))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    below = root != np.arange(len(members))
    return members[below], members[root[below]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [np.empty((2, 0), np.int64), *(np.stack([batch.column(i).to_numpy() for i in (0, 1)]) for batch in batches)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*np.concatenate(links, axis=1))], ["v", "label"])


def grouped(links: DataFrame, per_task: int = LINKS_PER_TASK) -> DataFrame:
    """The smallest member (``label``) of the group of each ``v`` that has a link, itself perhaps left out.

    ``links`` holds two columns of non-null longs. More links than a task takes are first thinned out in parts, each to
    fewer links than it has members, and then joined up in rounds.
    """
    parts = -(-links.count() // per_task) or 1
    found = written(links.repartition(parts).mapInArrow(_stars, "v long, label long"), "groups")
    if parts == 1:
        return found
    whole = connected_components(found.select(F.col("v").alias("src"), F.col("label").alias("dst")))
    discard(found)
    return whole
