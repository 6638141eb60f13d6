"""File readers: CSV and JSON-array deliveries read back exactly, positions included."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from unifeed.sources.feeds import API, LEGACY, PARTNER
from unifeed.sources.files import read_deliveries
from unifeed.sources.records import records


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = ",".join(API.fields)
    # Made-up member lines for the test, with dirt: zeros, blanks, quotes, commas, a short line.
    lines = [
        '0000000000042,ANA,"Smith, Jr.",1990-01-01,0520,07686,Gold PPO',
        '0000000000043,BO,"O""Brien",-151977600, 12 ,,',
        '0000000000044,CY,Kim,,,,',
        '0000000000045,DI,Lee',
    ]
    path = f"{folder}/api.csv"
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join([header, *lines]) + "\r\n")
    rows = {r["line_no"]: r for r in read_deliveries(spark, {"API-1": path}, API).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["familyName"] == "Smith, Jr." and rows[1]["taxIdLast4"] == "0520"
    assert rows[1]["postal_code"] == "07686"
    assert rows[2]["familyName"] == 'O"Brien' and rows[2]["taxIdLast4"] == " 12 "
    assert rows[2]["postal_code"] == "" and rows[2]["birthDate"] == "-151977600"
    assert rows[3]["birthDate"] == "" and rows[3]["planName"] == ""
    assert rows[4]["familyName"] == "Lee" and rows[4]["birthDate"] is None
    assert all(r["delivery_id"] == "API-1" for r in rows.values())


def test_json_array_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up partner records for the test, one pretty-printed, one with nested and numeric values.
    records = [
        {"id": "PRT-1", "firstName": "Ann", "ssnLast4": 742, "zipCode": "02134"},
        {"id": "PRT-2", "DOB": "1990-01-01", "notes": {"a": [1, 2]}, "plan": None},
        None,
    ]
    path = f"{folder}/partner.json"
    with open(path, "w") as fh:
        fh.write("[\n" + ",\n".join(json.dumps(r, indent=2) for r in records) + "\n]\n")
    rows = {r["record_pos"]: r for r in read_deliveries(spark, {"PRT-9": path}, PARTNER).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert json.loads(rows[1]["payload"]) == records[0]
    assert json.loads(rows[2]["payload"]) == records[1]
    assert rows[3]["payload"] is None


def test_csv_fields_by_name_and_files_by_whole_path(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up member lines for the test: columns in another order, one unknown, one missing, a quoted line break.
    texts = {
        "A": "remarks,zip,member_id,last_name\n\"two\nlines, \"\"x\"\"\",02134,LGY1,a\\b\n,,LGY2\n",
        "B": "member_id,zip\r\nLGY3,07686",
        "C": "member_id\n",
        "D": "member_id\nLGY4\n",
    }
    paths = {"A": "in box/part 1.csv", "B": "part 1.csv", "C": "x/in box/part 1.csv", "D": "part%201+(2).csv"}
    files = {d: f"{folder}/{p}" for d, p in paths.items()}
    for delivery, path in files.items():
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(texts[delivery])
    rows = read_deliveries(spark, files, LEGACY).select("delivery_id", "line_no", "member_id", "last_name", "zip", "plan_code").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        ("A", 1, "LGY1", "a\\b", "02134", None), ("A", 2, "LGY2", None, "", None),
        ("B", 1, "LGY3", None, "07686", None), ("D", 1, "LGY4", None, None, None)]


def write_files(texts):
    """Made-up file texts, written as they are; {name: path}."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {name: f"{folder}/{name}" for name in texts}
    for name, text in texts.items():
        with open(paths[name], "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return paths


@pytest.mark.parametrize("block", ["128m", "57b"])
def test_records_keep_their_text_however_a_file_is_split(spark, block):
    # Deliberately awkward values: brackets, commas, quotes and line breaks inside strings, and values that are no objects.
    values = ['{"id": 1.10, "a": "x, [y] {z"}', '[1, {"b": [2, "]"]}]', '"a \\"quoted\\", text\\\\"', "null", "5e2", "{}", '{"n":\n {"m": [1,2.50]}}', '"é, ü"'] * 9
    lines = ['1,"a, ""b""\nc",x\\', "2,,", "3", '4,"\n\n",é', '5,"""",""'] * 9
    paths = write_files({"a.json": "\ufeff [" + " ,\n".join(values) + "]\n", "b.jsonl": "\n".join(v.replace("\n", "") for v in values) + "\n\n",
                         "c.csv": "\ufeffid,name,note\r\n" + "\r\n".join(lines), "d.json": " [ ] ", "e.csv": "id\n", "f.jsonl": ""})
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found, faults = records(spark, {k: [p for p in paths.values() if p.endswith(f".{k}")] for k in ("csv", "json", "jsonl")})
        rows = {}
        for r in found.orderBy("path", "record_no").collect():
            rows.setdefault(r["path"][-6:].split("/")[-1].removeprefix("/"), []).append((r["record_no"], r["text"]))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert faults.collect() == []
    assert rows["a.json"] == list(enumerate(values, 1))
    assert next(v for k, v in rows.items() if k.endswith("jsonl")) == [(i, v.replace("\n", "")) for i, v in enumerate(values, 1)]
    assert rows["/c.csv".strip("/")] == list(enumerate(["id,name,note", *lines]))
    assert len(rows) == 4 and rows["e.csv"] == [(0, "id")]


def test_damaged_files_are_named(spark):
    # Deliberately damaged texts, cut off or with something before, between or after their values.
    bad = {"cut.json": '[{"id": "1"}, {"id": "2', "half.json": '[{"id": "1"}, ', "object.json": '{"id": "1"}', "two.json": '[{"id": "1"}] [{"id": "2"}]',
           "gap.json": '[{"id": "1"},, 2]', "junk.json": '[{"id": 1x}]', "empty.json": "", "open.csv": 'id,name\n1,"a\n2,b\n', "line.jsonl": '{"id": "1"}\n{"id": \n'}
    paths = write_files(bad | {"fine [1]*.json": '["]"]', "fine.csv": "id\n1", "fine.jsonl": "1\n"})
    _, faults = records(spark, {k: [p for p in paths.values() if p.endswith(f".{k}")] for k in ("csv", "json", "jsonl")})
    assert {os.path.basename(r["path"]) for r in faults.collect()} == set(bad)
    for name, spec in (("cut.json", PARTNER), ("object.json", PARTNER), ("open.csv", LEGACY)):
        with pytest.raises(ValueError, match=name):
            read_deliveries(spark, {"D1": paths[name]}, spec)
