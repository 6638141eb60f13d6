"""Member versions and merged persons against plain versions of both."""

from __future__ import annotations

import datetime as dt

import pytest

import oracle
from unifeed.operators.store import PERSON_SOURCES, PERSONS, TableStore
from unifeed.operators.survive import GOLDEN_ATTRIBUTES
from unifeed.plans import history, layers as plan_layers, matching, pipeline
from unifeed.plans.layers import Layers


def plain_versions(lines) -> list[tuple]:
    """``lines``: rows as dicts with a ``time``."""
    at_once = {}
    for r in lines:
        slot = at_once.setdefault((r["source_system"], r["source_member_id"]), {})
        slot[r["time"]] = max(slot.get(r["time"], r), r, key=lambda x: (x["line_no"], x["delivery_id"]))
    out = []
    for source_id, slot in at_once.items():
        runs = []
        for time in sorted(slot):
            values = tuple(slot[time][a] for a in GOLDEN_ATTRIBUTES)
            if not runs or runs[-1][1] != values:
                runs.append((time, values))
        ends = [t for t, _ in runs[1:]] + [None]
        out += [tuple(map(oracle.canon, (*source_id, n, time, end, *values))) for n, ((time, values), end) in enumerate(zip(runs, ends), 1)]
    return sorted(out, key=str)


def test_history_of_all_members(spark, sf001):
    layers = Layers(spark, sf001)
    times = {r["delivery_id"]: r["extracted_at"] for r in layers.deliveries.collect()}
    lines = [r.asDict() | {"time": times[r["delivery_id"]]} for r in layers.conformed.collect() if r["date_of_birth"] and r["first_name"] and r["last_name"]]
    got = history.member_history(spark, sf001).drop("match_key")
    assert sorted(oracle.rows_of_spark(got).elements(), key=str) == plain_versions(lines)


def test_values_that_return_and_lines_that_arrive_late(spark):
    # Made-up lines in order of arrival; the fourth speaks of an earlier time, and the last two of one time.
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    seen = [(1, "D1", 1, "A"), (5, "D2", 1, "B"), (9, "D3", 1, "A"), (3, "D4", 1, "A"), (5, "D5", 1, "B"), (11, "D6", 2, None), (11, "D7", 1, "C")]
    rows = [("s", "m", day(t), d, n, "Ann", "Lee", dt.date(1980, 1, 1), None, zip_code, None, "k") for t, d, n, zip_code in seen]
    df = spark.createDataFrame(rows, "source_system string, source_member_id string, time timestamp, delivery_id string, line_no long, first_name string, "
                               "last_name string, date_of_birth date, ssn_last4 string, zip_code string, plan_code string, match_key string")
    found = [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["zip_code"]) for r in history.versions(df).orderBy("version").collect()]
    assert found == [(1, 1, 5, "A"), (2, 5, 9, "B"), (3, 9, 11, "A"), (4, 11, None, None)]


def test_persons_take_the_best_record_of_their_cluster(spark, sf001):
    layers = Layers(spark, sf001)
    cluster = {r["match_key"]: r["cluster_key"] for r in matching.fuzzy_member_clusters(spark, sf001).collect()}
    rank = {"source_a": 1, "source_c": 2, "source_b": 3}
    groups, sources = {}, set()
    for r in layers.staged.collect():
        groups.setdefault(cluster[r["match_key"]], []).append(r)
        sources.add((r["source_system"], r["source_member_id"], cluster[r["match_key"]]))
    want = set()
    for key, rows in groups.items():
        best = min(rows, key=lambda r: (rank[r["source_system"]], r["source_system"], r["source_member_id"]))
        ssns = {r["ssn_last4"] for r in rows} - {None}
        want.add(tuple(map(oracle.canon, (key, *[best[a] for a in GOLDEN_ATTRIBUTES], len({r["match_key"] for r in rows}), len(rows), len(ssns)))))
    store = pipeline.open_store(spark, purpose="test-persons")
    matching.merge_persons(store, layers)
    assert set(oracle.rows_of_spark(store.read(PERSONS))) == want and len(want) < len(cluster)
    assert set(map(tuple, store.read(PERSON_SOURCES).collect())) == sources


@pytest.fixture
def no_small_tables(spark):
    """Joins broadcast only what the library says, as with large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clusters_hold_no_shuffles_of_earlier_steps(spark, sf001, monkeypatch, no_small_tables):
    numbered, number_rows = [], plan_layers.number_rows

    def noted(df, *args):
        numbered.append(plan_of(df))
        return number_rows(df, *args)
    monkeypatch.setattr(plan_layers, "number_rows", noted)
    plan = plan_of(matching.fuzzy_member_clusters(spark, sf001))
    assert numbered and "Exchange" not in numbered[0]
    assert "hashpartitioning(match_key" not in plan and "hashpartitioning(cluster_key" not in plan


def test_crosswalk_of_persons_shuffles_no_source_records(spark, sf001, monkeypatch, no_small_tables):
    plans, write = {}, TableStore.write

    def noted(store, table, df, version):
        plans[table.name] = plan_of(df)
        write(store, table, df, version)
    monkeypatch.setattr(TableStore, "write", noted)
    matching.merge_persons(pipeline.open_store(spark, purpose="test-crosswalk"), Layers(spark, sf001))
    assert "Exchange hashpartitioning" not in plans[PERSON_SOURCES.name]
