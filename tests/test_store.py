"""The table store after failed steps."""

from __future__ import annotations

import datetime as dt

import pytest

from unifeed.operators.joins import without_repeats
from unifeed.operators.store import LINEAGE, RAW, TableStore
from unifeed.plans import pipeline
from unifeed.operators.contracts import ContractViolation
from unifeed.session import shared_dir, written
from unifeed.sources.feeds import Tables

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def raw(spark, *numbers):
    return spark.createDataFrame([("D1", n, "{}", T0, "source_a") for n in numbers], RAW.schema)


def lines(store):
    return sorted(r["line_no"] for r in store.read(RAW).collect())


def test_rows_of_a_step_that_died_stay_invisible(spark, tmp_path):
    root = f"{tmp_path}/store"
    TableStore(spark, root).create().write(RAW, raw(spark, 1, 2), 1)  # stops before its commit
    store = TableStore(spark, root)
    assert lines(store) == []
    store.write(RAW, raw(spark, 3), 1)
    store.commit(1, "ingest", [RAW.name], T0)
    TableStore(spark, root).write(RAW, raw(spark, 4), 2)
    again = TableStore(spark, root)
    again.write(RAW, raw(spark, 5), 2)
    again.commit(2, "ingest", [RAW.name], T0)
    assert lines(TableStore(spark, root)) == [3, 5]


def test_steps_written_together_share_one_folder(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store").create()
    store.write(RAW, raw(spark, 1, 2, 3), 3)
    store.commit_steps([(1, "D1", T0), (2, "D2", T0), (3, "D3", T0)], "delivery", [RAW.name])
    again = TableStore(spark, store.root)
    assert lines(again) == [1, 2, 3] and again.snapshot().version == 3 and again.snapshot().applied == {"D1", "D2", "D3"}
    assert len(list((tmp_path / "store" / RAW.name).glob("*/*"))) == 1


def test_unreadable_log_fails(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.json").write_text("{not a commit\n")  # deliberately corrupted
    with pytest.raises(Exception):
        TableStore(spark, str(tmp_path)).snapshot()


def test_broken_contract_writes_nothing(spark, tmp_path):
    # Made-up member with an id longer than its column allows.
    tables = f"{tmp_path}/tables"
    member = [("D1", 1, "x" * 300, "Ann", "Smith", "1980-01-02", "1234", "02134", "PPO_GOLD")]
    empty = {"partner_members": "delivery_id string, record_pos int, payload string",
             "api_members": "delivery_id string, line_no int, memberIdentifier string, givenName string, familyName string, "
                            "birthDate string, taxIdLast4 string, postal_code string, planName string"}
    spark.createDataFrame(member, "delivery_id string, line_no int, member_id string, first_name string, last_name string, date_of_birth string, "
                          "ssn_last4 string, zip string, plan_code string").write.parquet(f"{tables}/legacy_members.parquet")
    for name, schema in empty.items():
        spark.createDataFrame([], schema).write.parquet(f"{tables}/{name}.parquet")
    spark.createDataFrame([("D1", "source_a", T0, T0)], "delivery_id string, source_system string, extracted_at timestamp, delivered_at timestamp"
                          ).write.parquet(f"{tables}/deliveries.parquet")
    store = TableStore(spark, f"{tmp_path}/store").create()
    with pytest.raises(ContractViolation):
        pipeline.refresh_layers(store, Tables(spark, tables), T0)
    assert [p.name for p in (tmp_path / "store").iterdir()] == ["_commits"]


def test_rows_written_before_are_moved_into_the_store(spark, tmp_path):
    made = spark.createDataFrame([(1, "source_a", "A1", T0), (2, "source_b", "B1", T0)], LINEAGE.schema)
    shared = spark._jvm.org.apache.hadoop.fs.Path(shared_dir(spark))
    shared_files = shared.getFileSystem(spark._jsc.hadoopConfiguration())
    shared_files.mkdirs(shared)
    folders = lambda: {f.getPath().getName() for f in shared_files.listStatus(shared)}
    before = folders()
    store = TableStore(spark, f"{tmp_path}/store").create()
    store.take(LINEAGE, written(made, "links"), 1)
    store.commit(1, "refresh", [LINEAGE.name], T0)
    assert folders() == before
    store.take(LINEAGE, written(made.withColumn("golden_id", made.golden_id.cast("int")), "links"), 2)  # of another type: written anew
    store.take(LINEAGE, made, 3)
    store.commit(3, "delivery", [LINEAGE.name], T0)
    assert sorted(r["golden_id"] for r in TableStore(spark, store.root).read(LINEAGE).collect()) == [1, 1, 2, 2]


@pytest.mark.parametrize("limit", [0, 100])
def test_only_repeated_keys_lose_rows(spark, limit):
    rows = [("D1", 1, "a"), ("D1", 1, "a"), ("D1", 2, "b"), (None, 1, "c"), (None, 1, "c"), ("D1", None, "d"), (None, None, "e")]
    left = without_repeats(spark.createDataFrame(rows, "delivery_id string, line_no long, text string"), ["delivery_id", "line_no"], limit)
    assert left.columns == ["delivery_id", "line_no", "text"]
    assert sorted(r["text"] for r in left.collect()) == ["a", "b", "c", "d", "e"]
