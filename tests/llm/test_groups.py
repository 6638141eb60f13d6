"""Groups held together by links, in one task and in parts, against a plain search."""

import random

import pytest

from unifeed.llm.groups import grouped


def plain(links):
    least = {v: v for link in links for v in link}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


@pytest.mark.parametrize("per_task", [1_000, 40])
def test_groups_match_a_plain_search(spark, per_task):
    rng = random.Random(6)
    chain = [(i + 1, i) for i in range(-60, -20)]
    links = chain + [(rng.randrange(150), rng.randrange(150)) for _ in range(70)] + [(7, 7), chain[0], chain[0]]
    found = grouped(spark.createDataFrame(links, "a long, b long"), per_task).collect()
    want = plain(links)
    assert {v: want[v] for v in want} == {v: v for v in want} | {r["v"]: r["label"] for r in found}


def test_no_links(spark):
    assert grouped(spark.createDataFrame([], "a long, b long")).collect() == []
