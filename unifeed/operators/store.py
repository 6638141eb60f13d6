"""Parquet tables published by versions, for idempotent appends and upserts.

Parquet has no transactions, and Spark cannot overwrite a table it is reading.
The store therefore writes every change to a fresh folder and publishes it by
appending one row to a small commit log (``_commits``) that names the folders of
its tables. Readers see only folders named there:

* append tables (raw, staged, lineage, quarantine) are the union of versions from
  the latest full refresh up to the latest commit;
* keyed tables (golden) hold a new row for each key that a step changed. The newest
  row of a key counts. Now and then ``merge`` writes the newest rows as one whole
  table, from which later reads start.

A step that dies before its commit leaves folders that nothing reads, so whatever
step runs next publishes only its own rows. One writer per store is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unifeed.session import COMPRESSION, moved

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("delivery_id", T.StringType()),
    T.StructField("folders", T.MapType(T.StringType(), T.StringType())),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])

RAW_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
])

STAGED_SCHEMA = T.StructType([
    T.StructField("staged_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_member_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("ssn_last4", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("match_key", T.StringType()),
    T.StructField("delivery_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("staged_at", T.TimestampType()),
])

GOLDEN_SCHEMA = T.StructType([
    T.StructField("golden_id", T.LongType()),
    T.StructField("match_key", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("ssn_last4", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("source_count", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

LINEAGE_SCHEMA = T.StructType([
    T.StructField("golden_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_member_id", T.StringType()),
    T.StructField("linked_at", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_system", T.StringType()),
    T.StructField("delivery_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("source_member_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
])

DQ_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("failed_row_count", T.LongType()),
    T.StructField("failure_sample", T.StringType()),
    T.StructField("ran_at", T.TimestampType()),
])

# Kept with each golden row: the step that wrote it, what it changed, and which staged row won.
GOLDEN_STEP_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("delivery_id", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("new_rows", T.LongType()),
    T.StructField("renamed", T.BooleanType()),
    T.StructField("winner_source", T.StringType()),
    T.StructField("winner_member_id", T.StringType()),
    T.StructField("winner_staged_at", T.TimestampType()),
])


@dataclass(frozen=True)
class TableDef:
    """A stored table. With ``key``, a step stores new rows of the keys it changes; ``step_schema`` goes with them."""

    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    key: str | None = None
    step_schema: T.StructType = T.StructType([])

    @property
    def stored(self) -> T.StructType:
        return T.StructType([*self.schema.fields, *self.step_schema.fields])


RAW = TableDef("members_raw", RAW_SCHEMA, partition_by=("source_system",))
STAGED = TableDef("members_staged", STAGED_SCHEMA)
GOLDEN = TableDef("members_golden", GOLDEN_SCHEMA, key="match_key", step_schema=GOLDEN_STEP_SCHEMA)
LINEAGE = TableDef("member_sources", LINEAGE_SCHEMA)
QUARANTINE = TableDef("members_quarantine", QUARANTINE_SCHEMA)

# Records of delivered files as landed, and as staged or rejected; fields have their common names.
FILE_RAW = TableDef("file_records", T.StructType([
    *[T.StructField(c, T.LongType() if c == "record_no" else T.StringType()) for c in (
        "file_path", "record_no", "source_member_id", "first_name", "last_name", "birth_date", "ssn_last4",
        "zip_code", "plan", "raw_payload")],
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_system", T.StringType()),
]), partition_by=("source_system",))
FILE_REFUSED = TableDef("files_refused", T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("file_path", "source_system", "fault")], T.StructField("received_at", T.TimestampType())]))
_FILE_OUTCOME = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("record_no", T.LongType()), T.StructField("outcome", T.StringType()),
    *[f for f in STAGED_SCHEMA.fields if f.name not in ("staged_id", "delivery_id", "line_no", "staged_at")]])
FILE_STAGED = TableDef("file_records_staged", _FILE_OUTCOME)
FILE_REJECTED = TableDef("file_records_rejected", _FILE_OUTCOME)

# One row per person whose fuzzily matched keys were merged, and the person of every source record.
PERSONS = TableDef("persons", T.StructType([
    T.StructField("cluster_key", T.StringType()),
    *[f for f in GOLDEN_SCHEMA.fields if f.name in ("first_name", "last_name", "date_of_birth", "ssn_last4", "zip_code", "plan_code")],
    *[T.StructField(c, T.LongType()) for c in ("merged_keys", "source_count", "ssn_values")]]))
PERSON_SOURCES = TableDef("person_sources", T.StructType([
    T.StructField(c, T.StringType()) for c in ("source_system", "source_member_id", "cluster_key")]))

# Commits that hold a keyed table whole.
WHOLE_KINDS = ("refresh", "merge")


@dataclass(frozen=True)
class Snapshot:
    version: int
    base: int
    applied: frozenset


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was ever written there."""
    return error.getCondition() == "PATH_NOT_FOUND"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None
        self._written: dict[str, str] = {}

    def path(self, table: TableDef | str) -> str:
        name = table if isinstance(table, str) else table.name
        return f"{self.root}/{name}"

    # -- commit log -------------------------------------------------------------

    def create(self) -> "TableStore":
        """Start an empty commit log (a new store has no versions)."""
        self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").json(self.path("_commits"))
        self._log = []
        return self

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("mode", "FAILFAST").json(self.path("_commits"))
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _commit_rows(self) -> list[tuple[int, str, str | None, dict[str, str]]]:
        """The commit log as (version, kind, delivery_id, folders) tuples, read once per store object.

        The log holds one small row per step; this store is its only writer, so
        later commits are added in memory as they are written.
        """
        if self._log is None:
            rows = self.commits().select("version", "kind", "delivery_id", "folders").collect()
            self._log = sorted(((r["version"], r["kind"], r["delivery_id"], r["folders"] or {}) for r in rows),
                               key=lambda r: r[0])
        return self._log

    def snapshot(self) -> Snapshot:
        """Latest committed version, latest full-refresh version and deliveries applied since it."""
        log = self._commit_rows()
        version = max((r[0] for r in log), default=0)
        base = max((r[0] for r in log if r[1] == "refresh"), default=0)
        applied = frozenset(r[2] for r in log if r[0] >= base and r[2] is not None)
        return Snapshot(version, base, applied)

    def commit(self, version: int, kind: str, tables: list[str], run_ts: datetime) -> None:
        """Publish one version: the tables just written by ``write``."""
        self.commit_steps([(version, None, run_ts)], kind, tables)

    def commit_steps(self, steps: list[tuple[int, str | None, datetime]], kind: str, tables: list[str]) -> None:
        """Publish steps (version, delivery, run time) whose rows were written together: all of them or none.

        Each step has its own row in the log; the last one names the folders that they share.
        """
        folders, now = {name: self._written[name] for name in tables}, datetime.now(timezone.utc).isoformat()
        rows = [(version, kind, delivery_id, folders if version == steps[-1][0] else {}) for version, delivery_id, _ in steps]
        lines = [json.dumps({"version": row[0], "kind": kind, "delivery_id": row[2], "folders": row[3],
                             "run_ts": run_ts.astimezone(timezone.utc).isoformat(), "committed_at": now})
                 for row, (_, _, run_ts) in zip(rows, steps)]
        self._publish(f"{self.path('_commits')}/{steps[0][0]:012d}.json", "\n".join(lines) + "\n")
        self._commit_rows().extend(rows)
        self._written.clear()

    def _publish(self, path: str, text: str) -> None:
        """Put a small file in place whole. Fails if it is there already: then another writer was faster."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        store = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        draft = self.spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
        out = store.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        if store.exists(target) or not store.rename(draft, target):
            raise OSError(f"cannot commit {path}")

    # -- tables ------------------------------------------------------------------

    def _folders(self, table: TableDef, first: int, last: int) -> list[str]:
        return [r[3][table.name] for r in self._commit_rows() if first <= r[0] <= last and table.name in r[3]]

    def _stored(self, table: TableDef, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], table.stored)
        return self.spark.read.schema(table.stored).option("basePath", self.path(table)).parquet(
            *[f"{self.path(table)}/{f}" for f in folders]).select(*table.stored.names)

    def _whole(self, table: TableDef, snap: Snapshot) -> int:
        """The latest version that holds a keyed table whole."""
        return max((r[0] for r in self._commit_rows()
                    if r[0] <= snap.version and r[1] in WHOLE_KINDS and table.name in r[3]), default=0)

    def latest(self, table: TableDef, snap: Snapshot | None = None) -> DataFrame:
        """A table's committed rows with all stored columns; of a keyed table, the newest row of each key."""
        snap = snap or self.snapshot()
        if table.key is None:
            return self._stored(table, self._folders(table, snap.base, snap.version))
        whole = self._whole(table, snap)
        folders = self._folders(table, whole, snap.version)
        rows = self._stored(table, folders)
        if folders == self._folders(table, whole, whole):
            return rows
        newest = F.max(F.struct("version", *[c for c in table.stored.names if c not in ("version", table.key)]))
        return rows.groupBy(table.key).agg(newest.alias("row")).select(table.key, "row.*").select(*table.stored.names)

    def read(self, table: TableDef, snap: Snapshot | None = None) -> DataFrame:
        """The committed content of a table (empty if never written)."""
        return self.latest(table, snap).select(*table.schema.names)

    def steps(self, table: TableDef) -> DataFrame:
        """Every row that a delivery stored in a keyed table since the last full refresh."""
        snap = self.snapshot()
        return self._stored(table, [r[3][table.name] for r in self._commit_rows()
                                    if r[0] >= snap.base and r[1] not in WHOLE_KINDS and table.name in r[3]])

    def merge(self, table: TableDef, run_ts: datetime) -> bool:
        """Write a keyed table whole once the rows stored since then outnumber it.

        So the rows written by all merges together stay in proportion to those that the steps wrote.
        """
        snap = self.snapshot()
        whole = self._whole(table, snap)
        beside = self._stored(table, self._folders(table, whole + 1, snap.version)).count()
        if beside <= self._stored(table, self._folders(table, whole, whole)).count():
            return False
        self.write(table, self.latest(table, snap), snap.version + 1)
        self.commit(snap.version + 1, "merge", [table.name], run_ts)
        return True

    def write(self, table: TableDef, df: DataFrame, version: int) -> None:
        """Write ``df`` to a fresh folder of ``table``, which the next commit publishes."""
        folder = f"attempt={uuid.uuid4().hex[:12]}/step={version}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in table.stored.fields]).write.partitionBy(
            *table.partition_by).parquet(f"{self.path(table)}/{folder}", compression=COMPRESSION)
        self._written[table.name] = folder

    def take(self, table: TableDef, df: DataFrame, version: int) -> None:
        """Like ``write``, for rows that nothing reads afterwards: files that hold them already are moved here."""
        folder = f"attempt={uuid.uuid4().hex[:12]}/step={version}"
        types = {f.name: f.dataType for f in df.schema.fields}
        alike = not table.partition_by and all(types.get(f.name) == f.dataType for f in table.stored.fields)
        if alike and moved(df, f"{self.path(table)}/{folder}"):
            self._written[table.name] = folder
        else:
            self.write(table, df, version)


class AppendLog:
    """An append-only Parquet table with no versions (the DQ log)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if not path_missing(error):
                raise
            return self.spark.createDataFrame([], self.schema)

    def append(self, df: DataFrame) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "append"
        ).parquet(self.path)
