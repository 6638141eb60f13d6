"""Operators checked against brute force on small inputs built here (including odd rows)."""

from __future__ import annotations

import itertools
import random


import pytest
from pyspark.sql import functions as F

from unifeed.operators.ids import number_rows
from unifeed.operators.components import connected_components
from unifeed.plans import matching
from unifeed.plans.delivery_reports import conflicting_source_ids
from unifeed.plans.matching import fuzzy_pairs


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_number_rows_dense_and_ordered(spark):
    keys = [f"k{random.Random(7).randint(0, 10**9)}-{i}" for i in range(5000)] + ["", "Z", "a", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    got = {r["k"]: r["id"] for r in number_rows(df, ["k"], "id", 5).collect()}
    want = {k: i + 5 for i, k in enumerate(sorted(keys, key=lambda s: s.encode("utf-8")))}
    assert got == want


@pytest.mark.parametrize("together", [3, 10_000])
def test_fuzzy_pairs_match_brute_force(spark, monkeypatch, together):
    import datetime as dt
    monkeypatch.setattr(matching, "TOGETHER", together)
    d1, d2 = dt.date(1980, 1, 1), dt.date(1990, 5, 5)
    names = ["Smith", "Smyth", "Smithe", "Smit", "Jones", "Jonas", "O'Brien", "Obrien", "Li", "Lu", "L", "Zoë", "Zoe",
             "Van Dyke", "Vandyke", "", "Abcdefgh", "Abdcefhg"]
    rows = []
    for i, n in enumerate(names):
        for d in (d1, d2):
            for ssn in (None, "1234", "9999"):
                if (i + len(ssn or "")) % 3 == 0 and ssn is not None:
                    continue
                key = f"{n.lower()}|{d}|{ssn or 'unknown'}"
                rows.append((key, n, d, ssn, f"F{i}"))
    golden = spark.createDataFrame(rows, "match_key string, last_name string, date_of_birth date, ssn_last4 string, "
                                         "first_name string")
    got = {(r["key_a"], r["key_b"]): r["distance"] for r in fuzzy_pairs(golden, 2).collect()}
    want = {}
    for a, b in itertools.combinations(rows, 2):
        if a[0] == b[0] or a[2] != b[2]:
            continue
        if a[3] is not None and b[3] is not None and a[3] != b[3]:
            continue
        dist = levenshtein(a[1].lower(), b[1].lower())
        if dist <= 2:
            want[tuple(sorted((a[0], b[0])))] = dist
    assert got == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = [f"v{i:03d}" for i in range(200)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(150)]
    edges += [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(150, 180)]  # a long chain
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in vertices:
        comp.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in comp.values() for v in members}
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["v"]: r["label"] for r in connected_components(edf).collect()}
    assert got == {v: label for v, label in want.items() if len(comp[find(v)]) > 1}


def test_a_chain_of_a_thousand_vertices_is_one_component(spark):
    edges = spark.range(1000).selectExpr("id src", "id + 1 dst")
    assert connected_components(edges).groupBy("label").count().collect() == [(0, 1001)]


def test_salted_lookup_join_equals_plain_join(spark):
    from unifeed.operators.joins import hot_key_splits, salted_lookup_join
    # A made-up skewed input: one key holds most rows.
    rows = spark.createDataFrame(
        [("hot" if i % 10 else f"k{i}", "s", f"m{i}") for i in range(3000)], "k string, s string, m string")
    lookup = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).withColumn("v", F.concat(F.lit("v-"), "k"))
    splits = hot_key_splits(lookup, "k", "n", rows_per_split=100)
    assert [tuple(r) for r in splits.collect()] == [("hot", 27)]
    assert hot_key_splits(lookup, "k", "n") is None
    plain = sorted(rows.join(lookup, "k").select("m", "v").collect())
    salted = sorted(salted_lookup_join(rows, lookup, "k", splits, ["s", "m"]).select("m", "v").collect())
    assert plain == salted


def test_conflicting_ids_are_found_without_multiplying_lines(spark, sf001):
    assert "Expand" not in conflicting_source_ids(spark, sf001)._jdf.queryExecution().toString()
