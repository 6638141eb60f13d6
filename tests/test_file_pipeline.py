"""End to end from delivered files: landing, priority, lineage and idempotent reloads."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from unifeed.operators.store import GOLDEN, LINEAGE, STAGED
from unifeed.plans import pipeline
from unifeed.sources.files import DeliveredFiles

UTC = dt.timezone.utc


def make_files(spark):
    # Made-up members for the test: one person in all three feeds, written three ways.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    legacy = (
        "member_id,first_name,last_name,date_of_birth,ssn_last4,zip,plan_code\r\n"
        "LGY1,Alice,testDUPLICATE,1990-01-01,9999,02134-1111,PPO_GOLD\r\n"
        "LGY2, bob ,o'brien,01/02/1985,,,HMO_SILVER\r\n"
    )
    api = (
        "memberIdentifier,givenName,familyName,birthDate,taxIdLast4,postal_code,planName\r\n"
        "0000000000001,A,Testduplicate,631152000,9999,2134,gold ppo plan\r\n"
    )
    partner = [{"id": "PRT-1", "firstName": "Al", "lastName": "TESTDUPLICATE", "dob": "1990-01-01",
                "ssnLast4": 9999, "zipCode": "02134", "plan": "GOLD"}]
    paths = {"legacy": f"{folder}/legacy.csv", "api": f"{folder}/api.csv", "partner": f"{folder}/partner.json"}
    for name, text in (("legacy", legacy), ("api", api), ("partner", json.dumps(partner, indent=2))):
        with open(paths[name], "w", newline="") as fh:
            fh.write(text)
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    manifest = spark.createDataFrame(
        [("LGY-1", "source_a", "legacy.csv", "csv", t, t, 2),
         ("PRT-1", "source_b", "partner.json", "json", t, t + dt.timedelta(hours=1), 1),
         ("API-1", "source_c", "api.csv", "csv", t, t + dt.timedelta(hours=2), 1)],
        "delivery_id string, source_system string, file_name string, file_format string, "
        "extracted_at timestamp, delivered_at timestamp, declared_rows bigint")
    return DeliveredFiles(spark, manifest, {
        "legacy_members": {"LGY-1": paths["legacy"]},
        "partner_members": {"PRT-1": paths["partner"]},
        "api_members": {"API-1": paths["api"]},
    })


def test_files_reconcile(spark):
    source = make_files(spark)
    store = pipeline.open_store(spark, purpose="test-files")
    report = pipeline.reconcile_into(store, source).first()
    assert (report["bronze_rows"], report["silver_rows"], report["gold_rows"]) == (4, 4, 2)
    golden = {r["match_key"]: r for r in store.read(GOLDEN).collect()}
    person = golden["testduplicate|1990-01-01|9999"]
    assert (person["first_name"], person["last_name"], person["source_count"]) == ("Alice", "Testduplicate", 3)
    assert person["zip_code"] == "02134" and person["plan_code"] == "PPO_GOLD"
    other = golden["o'brien|1985-01-02|unknown"]
    assert (other["first_name"], other["last_name"], other["zip_code"]) == ("Bob", "O'Brien", "")
    links = store.read(LINEAGE).where(F.col("golden_id") == person["golden_id"])
    assert sorted(r["source_system"] for r in links.collect()) == ["source_a", "source_b", "source_c"]
    staged = {r["source_system"]: r for r in store.read(STAGED).collect() if r["match_key"] == person["match_key"]}
    assert staged["source_c"]["zip_code"] == "02134" and staged["source_b"]["plan_code"] == "PPO_GOLD"


def test_files_reload_lands_nothing(spark):
    source = make_files(spark)
    store = pipeline.open_store(spark, purpose="test-reload")
    first = {r["source_system"]: r for r in pipeline.ingest(store, source).collect()}
    again = {r["source_system"]: r for r in pipeline.ingest(store, source).collect()}
    assert first["source_a"]["lines_read"] == again["source_a"]["lines_read"] == 2
    assert first["source_a"]["lines_landed"] == 2 and again["source_a"]["lines_landed"] == 0
