"""What staging sends through its shuffle."""

from __future__ import annotations

from unifeed.plans.layers import Layers


def test_match_keys_are_made_after_the_shuffle(spark, sf001):
    staged = Layers(spark, sf001).staged
    above, below = staged._jdf.queryExecution().optimizedPlan().toString().split("Window ", 1)
    assert "match_key" in above and "match_key" not in below
    assert staged.where("match_key is null").count() == 0
