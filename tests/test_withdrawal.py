"""Withdrawn deliveries: all layers equal those of a refresh that never saw them."""

from __future__ import annotations

from pyspark.sql import functions as F

import oracle
from unifeed.operators.store import GOLDEN, LINEAGE, RAW, STAGED
from unifeed.operators.survive import GOLDEN_ATTRIBUTES
from unifeed.plans import pipeline, withdrawal
from unifeed.plans.layers import DEFAULT_RUN_TS
from unifeed.sources.feeds import Tables


class Without(Tables):
    """The given tables without some deliveries' lines."""

    def __init__(self, spark, root, gone):
        super().__init__(spark, root)
        self.gone = gone

    def feed(self, spec):
        return super().feed(spec).where(~F.col("delivery_id").isin(self.gone))


def layers(store):
    ids = store.read(GOLDEN).select("golden_id", "match_key")
    return [oracle.rows_of_spark(df) for df in (
        store.read(RAW), store.read(STAGED).drop("staged_id"), store.read(GOLDEN).drop("golden_id"),
        store.read(LINEAGE).join(ids, "golden_id", "left").drop("golden_id"))]


def test_layers_after_a_withdrawal(spark, sf001):
    tables = Tables(spark, sf001)
    gone = [r[0] for r in tables.deliveries().orderBy("delivered_at").select("delivery_id").collect()][1::4]
    store, plain = (pipeline.open_store(spark, purpose="test-withdraw") for _ in range(2))
    pipeline.reconcile_into(store, tables)
    before = {r["match_key"]: r for r in store.read(GOLDEN).collect()}
    ids = spark.createDataFrame([(d,) for d in [*gone, "unknown"]], "delivery_id string")
    changes = {r["match_key"]: r for r in withdrawal.withdraw(store, ids, tables.deliveries(), DEFAULT_RUN_TS).collect()}
    pipeline.reconcile_into(plain, Without(spark, sf001, gone))
    assert layers(store) == layers(plain)
    after = {r["match_key"]: r for r in store.read(GOLDEN).collect()}
    values = lambda r: r and tuple(r[a] for a in (*GOLDEN_ATTRIBUTES, "source_count"))
    assert set(changes) == {k for k in before | after if values(before.get(k)) != values(after.get(k))}
    assert {r["change"] for r in changes.values()} >= {"removed", "changed"}
    assert all((r["change"] == "removed") == (k not in after) and (r["change"] == "added") == (k not in before) for k, r in changes.items())
    assert withdrawal.withdraw(store, ids, tables.deliveries(), DEFAULT_RUN_TS).count() == 0
