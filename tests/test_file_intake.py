"""Delivered files landed and staged, against Python's own CSV and JSON readers."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

import plain_intake
from unifeed.operators.store import FILE_RAW, FILE_REFUSED, FILE_REJECTED, FILE_STAGED, GOLDEN, LINEAGE, STAGED
from unifeed.plans import file_intake, pipeline
from unifeed.sources.feeds import Tables

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up members for the test, with deliberately awkward and faulty values.
FILES = [
    ("in box/a+1%20(2).csv", "source_a", "csv", 2,
     'plan_code,remarks,member_id,last_name,first_name,date_of_birth,zip\r\nPPO_GOLD,"x, ""y""\nz\\",LGY1, o\'brien ,ANN,02/28/1986,02134-1\r\n'
     ",,LGY2,Lee,Bo,1986-02-30,\r\nX,,LGY3,Kim\r\n,,LGY1,Late,Copy,1990-01-01,1"),
    ("a+1%20(2).csv", "source_a", "csv", 1, "member_id,first_name,last_name,date_of_birth,ssn_last4\nLGY1,First,One,1990-01-01,12345\nLGY4,,One,1990-01-01,1\n"),
    ("b.json", "source_b", "json", 3,
     '[{"id": 12345678901234567890123, "firstName": "a", "lastName": "b", "dob": "02/29/2000", "zipCode": 8353.0, "x": {"id": 1}},'
     ' {"id": "1", "id": "2", "dob": "1", "dob": null}, 5, null, ["id"], {"id": "PRT1", "firstName": "C", "lastName": "D", "dob": "29.02.2000"}]'),
    ("c.jsonl", "source_b", "jsonl", 4, '{"id": "PRT1", "firstName": "C", "lastName": "D", "dob": "2000-02-29", "plan": "GOLD"}\n"text"\n\n{"id": true}\n'),
    ("d.csv", "source_c", "csv", 5,
     "memberIdentifier,givenName,familyName,birthDate,planName,postal_code\n1,A,B,-86400,gold ppo with many more words,77\n2,A,B,99999999999999999999,,\n"
     "3,A,B,-1,a plan name of more than twenty letters,\n4,A,B,02/28/1986,,"),
    ("e.csv", "source_c", "csv", 6, "memberIdentifier\n"),
]


@pytest.fixture(scope="module")
def inbox(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path, _, _, _, content in FILES:
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", newline="") as fh:
            fh.write(content)
    rows = [(p, s, k, AT + dt.timedelta(hours=h)) for p, s, k, h, _ in FILES]
    return root, spark.createDataFrame(rows, "file_path string, source_system string, file_format string, received_at timestamp")


def test_files_land_once_and_every_record_has_an_outcome(spark, inbox):
    root, listed = inbox
    store = pipeline.open_store(spark, purpose="test-intake")
    rows = file_intake.land_files(store, listed, root, AT).drop("received_at")
    names = ["file_path", "record_no", "source_system", "source_member_id", "first_name", "last_name", "birth_date", "ssn_last4", "zip_code", "plan"]
    want = plain_intake.landed([(p, s, k, c) for p, s, k, _, c in FILES])
    got = rows.collect()
    assert sorted((tuple(r[n] for n in names) for r in got), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    payload = {(r["file_path"], r["record_no"]): json.loads(r["raw_payload"]) for r in got}
    assert payload["in box/a+1%20(2).csv", 1]["remarks"] == 'x, "y"\nz\\' and payload["b.json", 3] == 5
    assert payload["in box/a+1%20(2).csv", 3]["first_name"] is None
    assert file_intake.land_files(store, listed, root, AT).count() == len(want)

    staged = file_intake.stage_files(store, AT).collect()
    expected = plain_intake.outcomes(want, {p: h for p, _, _, h, _ in FILES})
    assert {(r["file_path"], r["record_no"]): (r["outcome"], r["date_of_birth"]) for r in staged} == expected
    assert {o for o, _ in expected.values()} == {"missing_id", "bad_birth_date", "missing_name", "too_long", "repeated_source_id", "staged"}
    assert all((r["match_key"] is None) == (r["outcome"] != "staged") for r in staged)
    assert store.read(FILE_STAGED).count() + store.read(FILE_REJECTED).count() == store.read(FILE_RAW).count()


def test_unlisted_file_fails(spark, inbox):
    root, listed = inbox
    with pytest.raises(Exception, match="nothing.csv"):
        file_intake.file_records(listed.limit(0).union(spark.createDataFrame([("nothing.csv", "source_a", "csv", AT)], listed.schema)), root)[0].collect()


def test_damaged_files_are_refused_whole(spark, inbox):
    root, listed = inbox
    for name, text in (("cut.json", '[{"id": "1"}, {"id'), ("open.csv", 'member_id\nLGY8\n"LGY9')):  # deliberately cut off
        with open(f"{root}/{name}", "w") as fh:
            fh.write(text)
    more = listed.union(spark.createDataFrame([("cut.json", "source_b", "json", AT), ("open.csv", "source_a", "csv", AT)], listed.schema))
    store = pipeline.open_store(spark, purpose="test-whole")
    counts = {p: 0 for p, *_ in FILES}
    for row in plain_intake.landed([(p, s, k, c) for p, s, k, _, c in FILES]):
        counts[row[0]] += 1
    for _ in range(2):
        found = {r["file_path"]: (r["outcome"], r["records"]) for r in file_intake.land_whole_files(store, more, root, AT).collect()}
        assert found == {p: ("landed", n) for p, n in counts.items()} | {"cut.json": ("refused", 0), "open.csv": ("refused", 0)}
    assert store.read(FILE_RAW).count() == sum(counts.values()) and store.read(FILE_REFUSED).count() == 2
    with pytest.raises(ValueError, match="cut.json|open.csv"):
        file_intake.land_files(store, more, root, AT)


def test_staged_files_update_the_master(spark, inbox, sf001):
    root, listed = inbox
    files, master = (pipeline.open_store(spark, purpose="test-master") for _ in range(2))
    file_intake.land_files(files, listed, root, AT)
    staged = file_intake.stage_files(files, AT)
    pipeline.reconcile_into(master, Tables(spark, sf001))
    before = {r["match_key"]: r for r in master.read(GOLDEN).collect()}
    touched = {r["match_key"]: r for r in file_intake.update_master(master, staged, AT + dt.timedelta(days=1)).collect()}
    after = {r["match_key"]: r for r in master.read(GOLDEN).collect()}
    new = staged.where("outcome = 'staged'").collect()
    assert set(touched) == {r["match_key"] for r in new} and sum(r["new_rows"] for r in touched.values()) == len(new)
    assert all(after[k] == before[k] for k in before if k not in touched) and set(after) == set(before) | set(touched)
    fresh = sorted(k for k in touched if k not in before)
    assert [after[k]["golden_id"] for k in fresh] == list(range(len(before) + 1, len(after) + 1))
    assert master.read(STAGED).count() == master.read(LINEAGE).count() == sum(r["source_count"] for r in after.values())
    assert file_intake.update_master(master, staged, AT + dt.timedelta(days=2)).count() == 0
