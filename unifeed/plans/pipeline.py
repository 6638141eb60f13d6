"""Jobs that persist the layers: landing, staging, golden upsert, lineage and full refresh.

Every job runs as one *step* against a ``TableStore``: it computes its new
rows, checks the declared constraints of what it is about to write, writes a
new version of each table and only then commits. A failure anywhere leaves
the store as it was. ``unifeed.plans.incremental`` adds deliveries to stored layers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from unifeed.functions.numbers import ratio
from unifeed.operators.conform import conform_lines, union_feeds
from unifeed.operators.contracts import contract_report, require
from unifeed.operators.ids import number_rows
from unifeed.operators.joins import without_repeats
from unifeed.operators.staging import stage
from unifeed.operators.store import GOLDEN, LINEAGE, RAW, STAGED, Snapshot, TableStore
from unifeed.operators.survive import default_priorities, golden_rows, lineage
from unifeed.plans.layers import DEFAULT_RUN_TS, timestamp_literal
from unifeed.session import ensure_checkpoint_dir, work_dir, written
from unifeed.sources.feeds import MEMBER_FEEDS, Tables, feed_rows_from_raw, raw_payload


@dataclass
class StepResult:
    version: int
    lines_read: dict[str, int]
    lines_landed: dict[str, int]
    contracts: DataFrame | None = None
    committed: bool = True


def feed_rows(tables: Tables, feeds, delivery_ids: list[str] | None = None) -> dict[str, DataFrame]:
    """Rows of each feed, optionally restricted to some deliveries."""
    out = {}
    for spec in feeds:
        rows = tables.feed(spec)
        if delivery_ids is not None:
            rows = rows.where(F.col("delivery_id").isin(delivery_ids))
        out[spec.source_system] = rows
    return out


def raw_candidates(rows: dict[str, DataFrame], feeds) -> DataFrame:
    """All input rows as raw records (retried copies included)."""
    frames = []
    for spec in feeds:
        r = rows[spec.source_system]
        frames.append(r.select(
            F.lit(spec.source_system).alias("source_system"),
            F.col("delivery_id"),
            F.col(spec.line_column).cast("long").alias("line_no"),
            raw_payload(spec).alias("raw_payload"),
        ))
    return union_feeds(frames)


def land(store: TableStore, snap: Snapshot | None, version: int, rows: dict[str, DataFrame],
         feeds, run_ts: datetime) -> tuple[dict[str, int], dict[str, int]]:
    """Land every line once, keyed by (source_system, delivery_id, line_no).

    An identity already stored is skipped whatever its content. Returns lines read
    and lines newly landed per source.
    """
    sources = [spec.source_system for spec in feeds]
    landed_obs = Observation("lines_landed")
    per_source = [F.count_if(F.col("source_system") == s).alias(s) for s in sources]
    ident = ["source_system", "delivery_id", "line_no"]
    new = without_repeats(raw_candidates(rows, feeds), ident)
    if snap is not None:
        new = new.join(store.read(RAW, snap).select(*ident), ident, "left_anti")
    new = new.withColumn("ingested_at", timestamp_literal(run_ts)).observe(landed_obs, *per_source)
    store.write(RAW, new, version)
    read = {s: rows[s].count() for s in sources}
    landed = {s: int(landed_obs.get.get(s, 0) or 0) for s in sources}
    return read, landed


def _max_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(col)).first()[0] or 0)


def refresh_layers(store: TableStore, tables: Tables, run_ts: datetime, feeds=MEMBER_FEEDS,
                   priorities: dict[str, int] | None = None, on_violation: str = "raise",
                   check_all: bool = False) -> StepResult:
    """Land, stage, choose golden records and link them, as one committed version that replaces all before it.

    The staged, golden and lineage layers are checked against their declared
    constraints before anything is written: with ``on_violation="raise"`` a
    violation raises ``ContractViolation``; with ``"report"`` the step stops
    uncommitted and returns the report. ``check_all`` also re-checks keys that
    are unique by construction.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    version = store.snapshot().version + 1
    now = timestamp_literal(run_ts)
    rows = feed_rows(tables, feeds)

    conformed = union_feeds([conform_lines(rows[s.source_system], s) for s in feeds])
    # Staged ids need only be unique: a per-row id, fixed by writing it once.
    staged = written(stage(conformed, tables.deliveries(), now).withColumn(
        "staged_id", F.monotonically_increasing_id() + 1), "staged")
    golden = number_rows(golden_rows(staged, priorities or default_priorities(feeds)).withColumn("created_at", now),
                         ["match_key"], "golden_id")
    links = written(lineage(staged, golden).withColumn("linked_at", now), "links")

    report = contract_report(spark, staged, golden, links, full=check_all)
    if on_violation == "report":
        if report.where(~F.col("passed")).count():
            return StepResult(version, {}, {}, report, committed=False)
    else:
        require(report)
    read, landed = land(store, None, version, rows, feeds, run_ts)
    store.take(STAGED, staged, version)
    store.write(GOLDEN, golden.select(
        "*", F.lit(version).alias("version"), F.lit(None).cast("string").alias("delivery_id"), F.lit("insert").alias("change"),
        F.col("source_count").alias("new_rows"), F.lit(False).alias("renamed"), now.alias("winner_staged_at")), version)
    store.take(LINEAGE, links, version)
    store.commit(version, "refresh", [RAW.name, STAGED.name, GOLDEN.name, LINEAGE.name], run_ts)
    return StepResult(version, read, landed, report)


class StoredRaw:
    """The committed raw table of a store as a feed source, so layers can be rebuilt from bronze.

    Usable wherever a ``Tables`` folder is; the delivery manifest is passed in.
    """

    def __init__(self, store: TableStore, deliveries: DataFrame):
        self.raw = store.read(RAW)
        self._deliveries = deliveries

    def feed(self, spec) -> DataFrame:
        return feed_rows_from_raw(self.raw, spec)

    def deliveries(self) -> DataFrame:
        return self._deliveries


def open_store(spark: SparkSession, root: str | None = None, purpose: str = "store") -> TableStore:
    store = TableStore(spark, root or work_dir(spark, purpose))
    return store if root else store.create()


# -- jobs over a folder of feed tables --------------------------------------------------


def ingest(store: TableStore, tables: Tables, run_ts: datetime = DEFAULT_RUN_TS,
           feeds=MEMBER_FEEDS) -> DataFrame:
    """Land every feed line once; report lines read and newly landed per source.

    Idempotent: a rerun on the same input lands nothing and reports the same lines read.
    """
    spark = store.spark
    snap = store.snapshot()
    version = snap.version + 1
    rows = feed_rows(tables, feeds)
    read, landed = land(store, snap if snap.version else None, version, rows, feeds, run_ts)
    store.commit(version, "ingest", [RAW.name], run_ts)
    data = [(s.source_system, read[s.source_system], landed[s.source_system]) for s in feeds]
    return spark.createDataFrame(data, "source_system string, lines_read bigint, lines_landed bigint")


def reconcile_into(store: TableStore, tables: Tables, run_ts: datetime = DEFAULT_RUN_TS,
                   feeds=MEMBER_FEEDS, priorities: dict[str, int] | None = None) -> DataFrame:
    """Full refresh into ``store``; one row of layer counts and the reduction ratio."""
    spark = store.spark
    refresh_layers(store, tables, run_ts, feeds=feeds, priorities=priorities)
    snap = store.snapshot()
    raw = store.read(RAW, snap)
    counts = raw.groupBy("source_system").count().collect()
    per_source = {r["source_system"]: r["count"] for r in counts}
    bronze = sum(per_source.values())
    silver = store.read(STAGED, snap).count()
    gold = store.read(GOLDEN, snap).count()
    links = store.read(LINEAGE, snap).count()
    row = [(bronze, per_source.get("source_a", 0), per_source.get("source_b", 0),
            per_source.get("source_c", 0), silver, gold, links)]
    schema = ("bronze_rows bigint, bronze_source_a bigint, bronze_source_b bigint, bronze_source_c bigint, "
              "silver_rows bigint, gold_rows bigint, lineage_rows bigint")
    out = spark.createDataFrame(row, schema)
    return out.withColumn("reduction", ratio("bronze_rows", "gold_rows"))


# -- (spark, tables_dir) entry points ----------------------------------------------------


def ingest_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all feeds into a fresh store; lines read and landed per source."""
    store = open_store(spark, purpose="ingest")
    return ingest(store, Tables(spark, tables_dir))


def stage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh; the staged table as written."""
    store = open_store(spark, purpose="stage")
    refresh_layers(store, Tables(spark, tables_dir), DEFAULT_RUN_TS)
    return store.read(STAGED)


def golden_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh; the golden table as written (lineage is rebuilt alongside)."""
    store = open_store(spark, purpose="golden")
    refresh_layers(store, Tables(spark, tables_dir), DEFAULT_RUN_TS)
    return store.read(GOLDEN).drop("created_at")


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh with layer counts and the reduction ratio."""
    store = open_store(spark, purpose="reconcile")
    return reconcile_into(store, Tables(spark, tables_dir))
