"""The 27 rules on small layers built here: all pass on clean layers, and each seeded fault is caught."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from unifeed.operators import quality as Q
from unifeed.operators.store import GOLDEN_SCHEMA, LINEAGE_SCHEMA, RAW_SCHEMA, STAGED_SCHEMA
from unifeed.plans.quality_suite import member_rules

T0 = dt.datetime(2026, 1, 1)


def clean_layers(spark):
    # Made-up members for the test.
    people = [("Ann", "Smith", dt.date(1980, 1, 2), "1234", "02134", "PPO_GOLD"),
              ("Bo", "O'Brien", dt.date(1975, 5, 6), None, "10001", "HMO_SILVER"),
              ("Cy", "Van Dyke", dt.date(1990, 7, 8), "9876", None, None)]
    raw, staged, golden, links = [], [], [], []
    for i, (first, last, dob, ssn, zip_code, plan) in enumerate(people, 1):
        key = f"{last.lower()}|{dob}|{ssn or 'unknown'}"
        for j, source in enumerate(["source_a", "source_b"]):
            sid = f"{source}-{i}"
            raw.append((f"D{j}", i, json.dumps({"id": sid}), T0, source))
            staged.append((len(staged) + 1, source, sid, first, last, dob, ssn, zip_code, plan, key, f"D{j}", i, T0))
            links.append((i, source, sid, T0))
        golden.append((i, key, first, last, dob, ssn, zip_code, plan, 2, T0, T0, T0))
    return {
        "raw": spark.createDataFrame(raw, RAW_SCHEMA),
        "staged": spark.createDataFrame(staged, STAGED_SCHEMA),
        "golden": spark.createDataFrame(golden, GOLDEN_SCHEMA),
        "lineage": spark.createDataFrame(links, LINEAGE_SCHEMA),
    }


def failing(spark, tables):
    res = Q.run_rules(spark, member_rules(), tables).collect()
    return {r["test_name"]: r for r in res if not r["passed"]}


def test_all_rules_pass_on_clean_layers(spark):
    res = Q.run_rules(spark, member_rules(), clean_layers(spark)).collect()
    assert len(res) == 27
    assert all(r["passed"] and r["failed_row_count"] == 0 and r["failure_sample"] is None for r in res)


def _first_where(df, cond, **changes):
    for col, value in changes.items():
        df = df.withColumn(col, F.when(cond, value).otherwise(F.col(col)))
    return df


SEEDS = {
    "repeat raw": (lambda t: {**t, "raw": t["raw"].unionByName(t["raw"])}, {"bronze_no_duplicate_source_rows"}),
    "repeat staged": (lambda t: {**t, "staged": t["staged"].unionByName(t["staged"])},
                      {"silver_unique_source_identifiers"}),
    "repeat golden": (lambda t: {**t, "golden": t["golden"].unionByName(t["golden"])},
                      {"gold_match_key_unique", "gold_golden_id_unique"}),
    "repeat lineage": (lambda t: {**t, "lineage": t["lineage"].unionByName(t["lineage"])},
                       {"lineage_no_duplicate_links"}),
    "zero count": (lambda t: {**t, "golden": t["golden"].withColumn("source_count", F.lit(0))},
                   {"gold_source_count_positive"}),
    "delete gold": (lambda t: {**t, "golden": t["golden"].where("golden_id <> 1")},
                    {"lineage_no_orphan_golden_ids", "lineage_fk_valid", "every_silver_has_matching_gold"}),
    "delete links": (lambda t: {**t, "lineage": t["lineage"].where("golden_id <> 2")}, {"every_gold_has_lineage"}),
    "null payload": (lambda t: {**t, "raw": t["raw"].withColumn("raw_payload", F.lit(None).cast("string"))},
                     {"bronze_raw_payload_not_null"}),
    "empty silver first": (lambda t: {**t, "staged": t["staged"].withColumn("first_name", F.lit(""))},
                           {"silver_first_name_populated"}),
    "empty silver last": (lambda t: {**t, "staged": t["staged"].withColumn("last_name", F.lit(""))},
                          {"silver_last_name_populated", "silver_last_name_title_cased"}),
    "empty key": (lambda t: {**t, "staged": t["staged"].withColumn("match_key", F.lit(""))},
                  {"silver_match_key_not_null", "every_silver_has_matching_gold"}),
    "empty gold names": (lambda t: {**t, "golden": t["golden"].withColumn("first_name", F.lit(""))
                                    .withColumn("last_name", F.lit(None).cast("string"))},
                         {"gold_first_name_populated", "gold_last_name_populated"}),
    "null dobs": (lambda t: {**t, "staged": t["staged"].withColumn("date_of_birth", F.lit(None).cast("date")),
                             "golden": t["golden"].withColumn("date_of_birth", F.lit(None).cast("date"))},
                  {"silver_dob_not_null", "gold_dob_not_null"}),
    "unknown plan": (lambda t: {**t, "staged": t["staged"].withColumn("plan_code", F.lit("PLATINUM"))},
                     {"plan_codes_in_known_set"}),
    "old birth": (lambda t: {**t, "staged": t["staged"].withColumn("date_of_birth", F.lit(dt.date(1899, 12, 31)))},
                  {"date_of_birth_reasonable"}),
    "bad ssn": (lambda t: {**t, "staged": t["staged"].withColumn("ssn_last4", F.lit("12a4")),
                           "golden": t["golden"].withColumn("ssn_last4", F.lit("12a4"))},
                {"silver_ssn_format", "gold_ssn_format"}),
    "bad zip": (lambda t: {**t, "staged": t["staged"].withColumn("zip_code", F.lit("123")),
                           "golden": t["golden"].withColumn("zip_code", F.lit("123"))},
                {"silver_zip_format", "gold_zip_format"}),
    "padded names": (lambda t: {**t, "staged": t["staged"].withColumn("first_name", F.concat("first_name", F.lit(" ")))
                                .withColumn("last_name", F.concat(F.lit(" "), "last_name"))},
                     {"silver_first_name_no_whitespace", "silver_last_name_no_whitespace"}),
    "upper surname": (lambda t: {**t, "staged": t["staged"].withColumn("last_name", F.upper("last_name"))},
                      {"silver_last_name_title_cased"}),
}


@pytest.mark.parametrize("name", list(SEEDS))
def test_seeded_fault_is_caught(spark, name):
    seed, expected = SEEDS[name]
    got = failing(spark, seed(clean_layers(spark)))
    assert set(got) == expected
    for rule in got.values():
        sample = json.loads(rule["failure_sample"])
        assert 1 <= len(sample) <= 5


def test_sample_is_capped_and_counts_are_exact(spark):
    t = clean_layers(spark)
    many = t["staged"].withColumn("_k", F.explode(F.array(*[F.lit(i) for i in range(4)]))).drop("_k")
    got = failing(spark, {**t, "staged": many.withColumn("zip_code", F.lit("1"))})
    assert got["silver_zip_format"]["failed_row_count"] == 24
    assert len(json.loads(got["silver_zip_format"]["failure_sample"])) == 5
    assert got["silver_unique_source_identifiers"]["failed_row_count"] == 6


def test_custom_rule_counts_orphan_lines_and_gates(spark, sf001):
    from unifeed.plans.quality_suite import run_custom_rule
    row = run_custom_rule(spark, sf001).first()
    assert row["test_name"] == "feed_lines_in_manifest" and row["passed"] and row["failed_row_count"] == 0
    t = clean_layers(spark)
    # Made-up rule for the test: every staged plan code must be PPO_GOLD (NULL passes).
    rule = Q.Rule("gold_plans_only", "format", "silver", "members_staged", "staged", ("source_system", "source_member_id"),
                  ("staged_id",), predicate=lambda: F.col("plan_code") != "PPO_GOLD")
    logged = run_custom_rule(spark, sf001, rule=rule, tables=t, raise_on_failure=False).first()
    assert (logged["failed_row_count"], logged["passed"]) == (2, False)
    assert run_custom_rule(spark, sf001, rule=rule, tables=t, expected=2).first()["passed"]
    with pytest.raises(Q.DataQualityError):
        run_custom_rule(spark, sf001, rule=rule, tables=t)


def test_ratios_round_half_up_once(spark):
    from unifeed.functions.numbers import ratio
    rows = spark.createDataFrame([(14_949_997, 10_000_000), (3, 200), (1, 0)], "a long, b long")
    assert [r[0] for r in rows.select(ratio("a", "b")).collect()] == [1.49, 0.02, None]
