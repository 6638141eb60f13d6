"""Staged and golden layers against plain SQL, and the laws that tie the layers together."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import oracle
from unifeed.plans import pipeline, quarantine, reports
from unifeed.plans.layers import Layers
from unifeed.plans.staged_sql import GOLDEN_RECORDS_SQL, STAGED_RECORDS_SQL


def test_golden_records_match_sql(spark, sf01):
    got = oracle.rows_of_spark(pipeline.golden_records(spark, sf01))
    want = oracle.rows_of_sql(oracle.duck(sf01), GOLDEN_RECORDS_SQL)
    assert got == want, oracle.diff(got, want)


def test_staged_records_match_sql(spark, sf01):
    staged = pipeline.stage_records(spark, sf01)
    assert staged.select("staged_id").distinct().count() == staged.count()
    got = oracle.rows_of_spark(staged.drop("staged_id"))
    want = oracle.rows_of_sql(oracle.duck(sf01), STAGED_RECORDS_SQL)
    assert got == want, oracle.diff(got, want)


def test_layer_laws(spark, sf001):
    L = Layers(spark, sf001)
    staged = L.staged.count()
    golden = L.golden_with_ids
    assert golden.count() == L.staged.select("match_key").distinct().count()
    assert golden.agg(F.sum("source_count")).first()[0] == staged
    assert L.lineage.count() == staged
    ids = sorted(r[0] for r in golden.select("golden_id").collect())
    assert {r[0] for r in L.lineage.select("golden_id").distinct().collect()} <= set(ids)
    assert ids == list(range(1, len(ids) + 1))
    keys = [r[0] for r in golden.orderBy("golden_id").select("match_key").collect()]
    assert keys == sorted(keys)


def test_reconcile_twice_is_identical(spark, sf001):
    a = pipeline.reconcile(spark, sf001).first().asDict()
    b = pipeline.reconcile(spark, sf001).first().asDict()
    assert a == b
    assert a["silver_rows"] == a["lineage_rows"]
    assert a["bronze_rows"] == a["bronze_source_a"] + a["bronze_source_b"] + a["bronze_source_c"]
    assert a["reduction"] == round(a["bronze_rows"] / a["gold_rows"] + 1e-12, 2)


def test_ingest_is_idempotent(spark, sf001):
    from unifeed.sources.feeds import Tables
    store = pipeline.open_store(spark, purpose="test-ingest")
    first = {r["source_system"]: r for r in pipeline.ingest(store, Tables(spark, sf001)).collect()}
    second = {r["source_system"]: r for r in pipeline.ingest(store, Tables(spark, sf001)).collect()}
    for s in first:
        assert first[s]["lines_read"] == second[s]["lines_read"]
        assert second[s]["lines_landed"] == 0
        assert first[s]["lines_landed"] <= first[s]["lines_read"]


def test_quarantine_law(spark, sf001):
    L = Layers(spark, sf001)
    q = quarantine.quarantined(L)
    assert q.count() + L.staged.count() == L.raw.count()
    assert q.groupBy("delivery_id", "line_no").count().where("count > 1").count() == 0


def test_report_laws(spark, sf001):
    L = Layers(spark, sf001)
    gold = L.golden.count()
    staged = L.staged.count()
    sizes = reports.entity_size_distribution(spark, sf001)
    assert sizes.agg(F.sum("golden_rows")).first()[0] == gold
    assert sizes.agg(F.sum("staged_rows")).first()[0] == staged
    overlap = reports.cross_source_overlap(spark, sf001)
    assert overlap.agg(F.sum("keys")).first()[0] == gold
    wins = reports.winners_by_source(spark, sf001).collect()
    assert sum(r["wins"] for r in wins) == gold
    assert all(r["wins"] <= r["keys_present"] <= r["staged_rows"] for r in wins)
    cross = reports.member_crosswalk(spark, sf001)
    assert cross.count() == staged
    assert cross.where("is_winner").groupBy("golden_id").count().where("count != 1").count() == 0
    assert cross.where("is_winner").count() == gold


def test_hot_keys_and_sketches(spark, sf01):
    hot = reports.hot_match_keys(spark, sf01).collect()
    assert [r["rank"] for r in hot] == list(range(1, len(hot) + 1))
    exact = reports.entity_count(spark, sf01).first()
    assert exact["distinct_keys"] == exact["gold_rows"]
    est = reports.approx_distinct_members(spark, sf01).first()
    assert abs(est["estimated_keys"] - exact["distinct_keys"]) <= 0.02 * exact["distinct_keys"]
    approx = {r["match_key"]: r["est_share"] for r in reports.approx_hot_match_keys(spark, sf01).collect()}
    staged = Layers(spark, sf01).staged
    total = staged.count()
    true = {r["match_key"]: r["count"] / total for r in staged.groupBy("match_key").count().collect()}
    for k, share in true.items():
        if share >= 0.01:
            assert k in approx
    for k, s in approx.items():
        assert true[k] >= 0.009 and abs(s - true[k]) <= 0.001
    assert "unknown|1900-01-01|unknown" in approx


def test_restaging_from_raw_reproduces_golden(spark, sf001, capsys):
    from unifeed.sources.feeds import Tables
    tables = Tables(spark, sf001)
    store = pipeline.open_store(spark, purpose="test-bronze")
    pipeline.reconcile_into(store, tables)
    first = oracle.rows_of_spark(store.read(pipeline.GOLDEN).drop("created_at"))
    again = pipeline.open_store(spark, purpose="test-bronze-again")
    pipeline.reconcile_into(again, pipeline.StoredRaw(store, tables.deliveries()))
    assert oracle.rows_of_spark(again.read(pipeline.GOLDEN).drop("created_at")) == first
    capsys.readouterr()
    pipeline.StoredRaw(store, tables.deliveries()).feed(pipeline.MEMBER_FEEDS[0]).explain()
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[[^\]]*source_syste", plan), plan


def test_fuzzy_cluster_laws(spark, sf001):
    from unifeed.plans import matching
    clusters = matching.fuzzy_member_clusters(spark, sf001).collect()
    pairs = matching.fuzzy_candidate_pairs(spark, sf001).collect()
    assert len(clusters) == Layers(spark, sf001).golden.count()
    key = {r["match_key"]: r["cluster_key"] for r in clusters}
    sizes: dict[str, int] = {}
    for r in clusters:
        sizes[r["cluster_key"]] = sizes.get(r["cluster_key"], 0) + 1
    assert all(key[p["key_a"]] == key[p["key_b"]] for p in pairs)
    assert all(sizes[r["cluster_key"]] == r["cluster_size"] for r in clusters)
    assert all(r["cluster_key"] <= r["match_key"] for r in clusters)
