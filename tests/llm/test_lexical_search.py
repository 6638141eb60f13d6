"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from unifeed.llm import lexical_search, queries
from unifeed.llm.ranking import Best

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, asked, keep=20):
    """``docs`` and ``asked``: (id, text) rows."""
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in asked:
        weights = [(t, math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))) for t in terms(text)]
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * len(held) // total
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, w in weights if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:keep], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_benchmark_items_find_their_documents(spark, data_root, size):
    d = f"{data_root}/{size}"
    docs, asked = ([tuple(r) for r in spark.read.parquet(f"{d}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, queries.benchmark_matches(spark, d).collect())) == plain_search(docs, asked)


def test_odd_rows(spark):
    # Made-up texts: missing ones, no terms, ties, repeats, a word in every document, one very long text.
    docs = [(1, "Red fox"), (2, "red FOX"), (3, "red red red fox, fox"), (4, None), (5, ""), (6, " .,;"), (7, "red " * 50_000 + "owl"),
            (8, "Äpfel café_42 red"), (9, "x"), (9, "red fox"), (None, "red fox"), (10, "red")]
    asked = [(1, "fox red fox"), (2, None), (3, "..."), (4, "äpfel Äpfel CAFÉ café 42"), (5, "unseen"), (6, "owl red"), (6, "x")]
    left = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int").repartition(3)
    right = spark.createDataFrame([(*r, 1) for r in asked], "item_id long, text string, doc_id int")
    for keep, size in ((20, 1 << 20), (2, 8)):
        found = lexical_search.search(left, right, keep, query_bytes=size)
        assert sorted(map(tuple, found.collect())) == plain_search(docs, asked, keep)
    assert lexical_search.search(left.limit(0), right).collect() == [] == lexical_search.search(left, right.limit(0)).collect()


def test_bounds_hold_and_spare_work():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 80) % 5000) for _ in range(1000)]
    (_, _, held), = lexical_search.terms_of(pa.array(texts))
    block = lexical_search.Block(held, np.full(1000, 100))
    asked = np.unique(held.of(0))
    group = lexical_search.Queries(0, asked, np.full((1, len(asked)), 1000.0))
    exact = group.weights @ block.added(group)
    assert (block.at_most(group) >= exact).all() and exact[0].argmax() == 0
    assert lexical_search.search_block(block, group, np.arange(1000), Best(1, 20)) < 500
