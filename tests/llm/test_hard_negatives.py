"""Hard negatives against every anchor compared with every row."""

from __future__ import annotations

import numpy as np

from plain_negatives import plain_negatives
from unifeed.llm.hard_negatives import mine, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<float>"


def found(spark, rows, **options):
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", rank string").repartition(3)
    return sorted(map(tuple, mine(df, "vec_id % 10 = 0", **options).collect()))


def test_equals_the_plain_version(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(k), [float(x) for x in (centres[k] + rng.normal(size=6) * 0.7).astype(np.float32)])
            for i, k in enumerate(rng.integers(0, 4, 1500))]
    want = plain_negatives(rows, 10)
    assert want and found(spark, rows) == want
    assert found(spark, rows, block=40) == want


def test_odd_rows(spark):
    # Made-up rows: ties, zero and short vectors, missing values, repeated rows, an anchor alone with its label.
    nan, inf = float("nan"), float("inf")
    same = [(i, i % 2, [1.0, 1.0]) for i in range(20)]
    rows = same + [(20, 0, [0.5, 0.25]), (21, 1, [0.75]), (22, 1, []), (23, None, [1.0, 1.0]), (24, 0, None), (25, 0, [1.0, None]),
                   (26, 1, [nan, 1.0]), (27, 1, [inf, 1.0]), (30, 7, [1.0, 2.0]), (40, 0, [-1.0, -1.0]), (41, 1, [0.7, 0.7]), (41, 1, [0.7, 0.7]),
                   (42, 1, [0.6, 0.6]), (50, 0, [2.0, 2.0]), (50, 0, [2.0, 2.0])]
    assert found(spark, rows) == plain_negatives(rows, 10)
    assert found(spark, []) == [] and found(spark, [(1, 1, [1.0])]) == []
    assert found(spark, [(10, None, [1.0])]) == []


def test_tree_spans_all_with_least_length():
    points = np.array([[0.0], [10.0], [1.0], [9.0], [3.0], [3.0]])
    parent, edge, levels = spanning_tree(points)
    assert sorted(edge[1:]) == [0, 1, 1, 2, 6]
    assert sorted(np.concatenate(levels).tolist()) == list(range(6))
    assert all(np.isclose(abs(points[i] - points[parent[i]])[0], edge[i]) for i in range(1, 6))
