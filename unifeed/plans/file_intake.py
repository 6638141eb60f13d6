"""Delivered files landed as raw records, staged with an outcome for each, and added to the member master.

No record stops a load: what can't be staged is kept with the reason.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C
from unifeed.operators.contracts import STAGED_CONTRACT
from unifeed.operators.joins import join_small
from unifeed.operators.store import FILE_RAW, FILE_REFUSED, FILE_REJECTED, FILE_STAGED, GOLDEN, TableStore
from unifeed.operators.survive import GOLDEN_COLUMNS
from unifeed.plans.incremental import add_staged
from unifeed.plans.layers import timestamp_literal
from unifeed.sources.feeds import MEMBER_FEEDS, numbers_as_text
from unifeed.sources.records import csv_field, file_id, records, with_header

# Landed columns, by the common member field that they hold unchanged.
RAW_NAMES = {"source_member_id": "source_member_id", "first_name": "first_name", "last_name": "last_name",
             "date_of_birth": "birth_date", "ssn_last4": "ssn_last4", "zip_code": "zip_code", "plan_code": "plan"}

#: Ways in which partner files write dates besides yyyy-MM-dd.
EXTRA_DATE_FORMATS = ("MM/dd/yyyy",)


def _quoted(value: Column) -> Column:
    """A text as a JSON string."""
    array = F.to_json(F.array(value))
    return F.substring(array, F.lit(2), F.length(array) - 2)


def _csv_as_json() -> Column:
    """A CSV record with all its columns as a JSON object."""
    pairs = F.transform("names", lambda name, i: F.concat(
        _quoted(name), F.lit(":"), F.coalesce(_quoted(F.get("fields", i)), F.lit("null"))))
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def _json_field(name: str) -> Column:
    """The last value that an object gives a top-level key, from its ``entries``."""
    return F.try_element_at(F.filter("entries", lambda e: e["key"] == name), F.lit(-1))["value"]


def file_records(inbox: DataFrame, root: str, feeds=MEMBER_FEEDS) -> tuple[DataFrame, DataFrame]:
    """Raw records of the files that ``inbox`` lists, read from their ``file_path`` under ``root``; and damaged files.

    ``inbox`` has one row per file: file_path, source_system, file_format and received_at. Fields are found by name
    and keep their text. A JSON value that is no object is a record without fields. Damaged files come with their
    ``fault`` and give no records.
    """
    spark = inbox.sparkSession
    listed = [(r["file_path"], r["file_format"]) for r in inbox.select("file_path", "file_format").collect()]
    kinds = {kind: [f"{root}/{path}" for path, k in listed if k == kind] for kind in {k for _, k in listed}}
    found, faults = records(spark, kinds)
    found = join_small(found, faults, "path", "left_anti")
    known = spark.createDataFrame([(file_id(spark, f"{root}/{path}"), path) for path, _ in listed], "path string, file_path string")
    known = known.join(inbox.select("file_path", "source_system", "received_at"), "file_path")
    unknown = F.raise_error(F.concat(F.lit("file is not in the inbox: "), F.col("path")))
    rows = join_small(with_header(found), known, "path", "left").withColumn("file_path", F.coalesce("file_path", unknown))
    is_csv = F.col("kind") == "csv"
    rows = rows.withColumn("entries", F.when(~is_csv, F.map_entries(F.from_json(numbers_as_text(F.col("text")), "map<string,string>"))))
    fields = {}
    for common, landed in RAW_NAMES.items():
        value = F.lit(None).cast("string")
        for spec in feeds:
            name = spec.field_map[common]
            value = F.when(F.col("source_system") == spec.source_system, F.when(is_csv, csv_field(name)).otherwise(_json_field(name))).otherwise(value)
        fields[landed] = value
    damaged = faults.join(known, "path").select("file_path", "source_system", "received_at", "fault")
    return rows.select("file_path", "record_no", "source_system", *[v.alias(k) for k, v in fields.items()],
                       F.when(is_csv, _csv_as_json()).otherwise(F.col("text")).alias("raw_payload"), "received_at"), damaged


def _land(store: TableStore, rows: DataFrame, run_ts: datetime, refused: DataFrame | None = None) -> None:
    version, key = store.snapshot().version + 1, ["file_path", "record_no"]
    store.write(FILE_RAW, rows.join(store.read(FILE_RAW).select(*key), key, "left_anti"), version)
    if refused is not None:
        store.write(FILE_REFUSED, refused.join(store.read(FILE_REFUSED), "file_path", "left_anti"), version)
    store.commit(version, "ingest", [FILE_RAW.name] + [FILE_REFUSED.name] * (refused is not None), run_ts)


def land_files(store: TableStore, inbox: DataFrame, root: str, run_ts: datetime) -> DataFrame:
    """Append the files' records to the raw table, except those it already holds; returns the table.

    A damaged file fails the job, which names it, before anything is written.
    """
    rows, damaged = file_records(inbox, root)
    fault = damaged.first()
    if fault:
        raise ValueError(f"{fault['file_path']} {fault['fault']}")
    _land(store, rows, run_ts)
    return store.read(FILE_RAW)


def land_whole_files(store: TableStore, inbox: DataFrame, root: str, run_ts: datetime) -> DataFrame:
    """Land every file whole or not at all; per file its ``outcome`` and the number of ``records`` landed.

    Damaged files are refused: they go to a table of their own with their fault, and stop no other file.
    """
    rows, damaged = file_records(inbox, root)
    _land(store, rows, run_ts, damaged)
    counts = store.read(FILE_RAW).groupBy("file_path").agg(F.count("*").alias("records"))
    refused = store.read(FILE_REFUSED).select("file_path", F.lit("refused").alias("refused"))
    return inbox.select("file_path", "source_system").join(counts, "file_path", "left").join(refused, "file_path", "left").select(
        "file_path", "source_system", F.coalesce("refused", F.lit("landed")).alias("outcome"), F.coalesce("records", F.lit(0)).alias("records"))


def _birth_date(source: str, formats: tuple[str, ...]) -> Column:
    """A birth date as its source writes it, NULL where it can't be read."""
    iso = C.read_date("birth_date", ("yyyy-MM-dd",))
    return {"source_a": C.read_date("birth_date", ("yyyy-MM-dd", "MM/dd/yyyy")),
            "source_b": C.read_date("birth_date", ("yyyy-MM-dd", *formats)),
            "source_c": F.coalesce(C.read_signed_epoch("birth_date"), iso)}.get(source, iso)


def with_outcome(raw: DataFrame, feeds=MEMBER_FEEDS, formats: tuple[str, ...] = EXTRA_DATE_FORMATS) -> DataFrame:
    """Conformed records with the first ``outcome`` that applies to each.

    ``missing_id``, ``bad_birth_date``, ``missing_name``, ``too_long``, ``repeated_source_id`` (an earlier record of
    the id is free of the faults before) or ``staged``. Only staged records have a match key.
    """
    parts = []
    for spec in feeds:
        own = {spec.field_map[common]: landed for common, landed in RAW_NAMES.items()}
        fields = spec.conform(lambda name: F.col(own[name])) | {"date_of_birth": _birth_date(spec.source_system, formats)}
        parts.append(raw.where(F.col("source_system") == spec.source_system).select(
            "file_path", "record_no", "received_at", "source_system", *[fields[c].alias(c) for c in RAW_NAMES]))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    long = [F.coalesce(F.length(c) > STAGED_CONTRACT.max_length[c], F.lit(False)) for c in RAW_NAMES if c in STAGED_CONTRACT.max_length]
    too_long = long[0]
    for one in long[1:]:
        too_long = too_long | one
    fault = (F.when(F.col("source_member_id").isNull(), "missing_id").when(F.col("date_of_birth").isNull(), "bad_birth_date")
             .when(~(C.is_populated("first_name") & C.is_populated("last_name")), "missing_name").when(too_long, "too_long"))
    rows = rows.withColumn("fault", fault).checkpoint(eager=True)
    first = rows.where("fault is null").groupBy("source_system", "source_member_id").agg(
        F.min(F.struct("received_at", "file_path", "record_no")).alias("r")).select("r.file_path", "r.record_no", F.lit("staged").alias("first"))
    return rows.join(first, ["file_path", "record_no"], "left").withColumn(
        "outcome", F.coalesce("fault", "first", F.lit("repeated_source_id"))).withColumn(
        "match_key", F.when(F.col("outcome") == "staged", C.match_key("last_name", "date_of_birth", "ssn_last4")))


def stage_files(store: TableStore, run_ts: datetime) -> DataFrame:
    """Write every landed record to the staged or the quarantine table; returns both together."""
    rows = with_outcome(store.read(FILE_RAW)).checkpoint(eager=True)
    version = store.snapshot().version + 1
    store.write(FILE_STAGED, rows.where("outcome = 'staged'"), version)
    store.write(FILE_REJECTED, rows.where("outcome != 'staged'"), version)
    store.commit(version, "ingest", [FILE_STAGED.name, FILE_REJECTED.name], run_ts)
    return store.read(FILE_STAGED).unionByName(store.read(FILE_REJECTED))


def update_master(store: TableStore, staged: DataFrame, run_ts: datetime) -> DataFrame:
    """Add staged file records to the member master as one step; returns every golden member that it touched.

    Source ids that are staged already are left out, so the same records again change nothing.
    """
    version = store.snapshot().version + 1
    rows = staged.where("outcome = 'staged'").select(
        "*", F.col("file_path").alias("delivery_id"), F.col("record_no").alias("line_no"),
        timestamp_literal(run_ts).alias("staged_at"), F.lit(version).alias("version"))
    add_staged(store, rows, [(version, None, run_ts)])
    return store.steps(GOLDEN).where(F.col("version") == version).select(
        "match_key", "change", "new_rows", *[c for c in GOLDEN_COLUMNS if c != "match_key"])
