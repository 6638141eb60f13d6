"""Faulty deliveries taken back out of all layers, as though they had never arrived.

Only source ids that a withdrawn delivery staged can change: each falls back to its next valid line, if there is
one. Golden records are chosen anew for the match keys of the rows that go or come, and all others stay.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.operators.conform import conform_lines, union_feeds
from unifeed.operators.ids import number_rows
from unifeed.operators.joins import hot_key_splits, join_small, rows_with_keys, salted_lookup_join
from unifeed.operators.staging import stage
from unifeed.operators.store import GOLDEN, LINEAGE, RAW, STAGED, TableStore
from unifeed.operators.survive import GOLDEN_ATTRIBUTES, default_priorities, golden_rows
from unifeed.plans.delivery_reports import delivery_reconciliation
from unifeed.plans.layers import DEFAULT_RUN_TS, timestamp_literal
from unifeed.plans.pipeline import open_store, reconcile_into
from unifeed.session import written
from unifeed.sources.feeds import MEMBER_FEEDS, Tables, feed_rows_from_raw

_ID = ["source_system", "source_member_id"]


def withdraw(store: TableStore, delivery_ids: DataFrame, manifest: DataFrame, run_ts: datetime, feeds=MEMBER_FEEDS) -> DataFrame:
    """Remove deliveries from the layers of a full refresh; every golden member that this changes.

    ``delivery_ids`` has a column of that name; ids that the layers don't hold change nothing. ``change`` is
    'removed', 'added' or 'changed', and the other columns show the member afterwards.
    """
    without = lambda rows: join_small(rows, delivery_ids.select("delivery_id").distinct(), "delivery_id", "left_anti")
    raw, staged, golden, now = without(store.read(RAW)), store.read(STAGED), store.latest(GOLDEN), timestamp_literal(run_ts)
    gone = written(join_small(staged, delivery_ids.select("delivery_id").distinct(), "delivery_id", "left_semi"), "withdrawn")
    lines = union_feeds([conform_lines(feed_rows_from_raw(raw, spec), spec) for spec in feeds])
    last_id = staged.agg(F.max("staged_id")).first()[0] or 0
    back = written(stage(rows_with_keys(lines, gone, _ID), manifest, now).withColumn(
        "staged_id", F.monotonically_increasing_id() + 1 + last_id), "staged-again")
    staged = without(staged).unionByName(back)

    keys = gone.select("match_key").unionByName(back.select("match_key")).distinct()
    before = rows_with_keys(golden, keys, ["match_key"])
    after = golden_rows(rows_with_keys(staged, keys, ["match_key"]), default_priorities(feeds)).join(
        before.select("match_key", "golden_id", "created_at"), "match_key", "left").checkpoint(eager=True)
    fresh = number_rows(after.where("golden_id is null").drop("golden_id"), ["match_key"], "golden_id",
                        (golden.agg(F.max("golden_id")).first()[0] or 0) + 1)
    version = store.snapshot().version + 1
    chosen = written(after.where("golden_id is not null").unionByName(fresh).select(
        "*", F.lit(version).alias("version"), F.lit(None).cast("string").alias("delivery_id"), F.lit("update").alias("change"),
        F.lit(0).alias("new_rows"), F.lit(False).alias("renamed"), now.alias("winner_staged_at")).withColumn(
        "created_at", F.coalesce("created_at", now)), "chosen-again")
    links = salted_lookup_join(back.select("match_key", *_ID, now.alias("linked_at")), chosen.select("match_key", "golden_id"),
                               "match_key", hot_key_splits(chosen, "match_key", "source_count"), _ID)

    compared = [*GOLDEN_ATTRIBUTES, "source_count"]
    old = before.select("match_key", F.struct(*compared).alias("old"))
    new = chosen.select("match_key", F.struct(*compared).alias("new"))
    changes = written(old.join(new, "match_key", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "match_key", F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        F.coalesce("old.source_count", F.lit(0)).alias("rows_before"), F.coalesce("new.source_count", F.lit(0)).alias("rows_after"),
        "new.first_name", "new.last_name", "new.zip_code", "new.plan_code"), "withdrawal-changes")

    store.write(RAW, raw, version)
    store.write(STAGED, staged, version)
    store.write(GOLDEN, golden.join(keys, "match_key", "left_anti").unionByName(chosen.select(*golden.columns)), version)
    store.write(LINEAGE, store.read(LINEAGE).join(gone.select(*_ID), _ID, "left_anti").unionByName(links.select(*LINEAGE.schema.names)), version)
    store.commit(version, "refresh", [RAW.name, STAGED.name, GOLDEN.name, LINEAGE.name], run_ts)
    return changes


def withdraw_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdraw every delivery that brought fewer lines than its sender declared."""
    store, tables = open_store(spark, purpose="withdraw"), Tables(spark, tables_dir)
    reconcile_into(store, tables)
    short = delivery_reconciliation(spark, tables_dir).where("status = 'short'")
    return withdraw(store, short, tables.deliveries(), DEFAULT_RUN_TS)
