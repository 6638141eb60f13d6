"""The member data-quality suite and its jobs.

The 27 rules check the raw (bronze), staged (silver), golden and lineage layers
for uniqueness, completeness, referential integrity and format. ``run_suite``
evaluates them on the layers of a store, appends one result row per rule to the
DQ log and raises ``DataQualityError`` afterwards if any rule failed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C
from unifeed.operators import quality as Q
from unifeed.operators.store import DQ_LOG_SCHEMA, GOLDEN, LINEAGE, RAW, STAGED, AppendLog, TableStore
from unifeed.plans.layers import DEFAULT_RUN_TS, timestamp_literal
from unifeed.plans.pipeline import open_store, reconcile_into, refresh_layers
from unifeed.sources.feeds import MEMBER_FEEDS, Tables

AS_OF = date(2026, 1, 1)
EARLIEST_BIRTH = date(1900, 1, 1)

RAW_ID = ("source_system", "delivery_id", "line_no")
STAGED_KEY = ("source_system", "source_member_id")
LINK_ID = ("golden_id", "source_system", "source_member_id")


def _row_rule(name, category, layer, predicate, sample=None):
    schema, table, key, ids = {
        "raw": ("bronze", "members_raw", RAW_ID, RAW_ID),
        "staged": ("silver", "members_staged", STAGED_KEY, ("staged_id",)),
        "golden": ("gold", "members_golden", ("match_key",), ("golden_id",)),
        "lineage": ("gold", "member_sources", LINK_ID, LINK_ID),
    }[layer]
    return Q.Rule(name, category, schema, table, layer, key, sample or ids, predicate=predicate)


def _set_rule(name, category, layer, find, key, sample=None):
    schema, table = {
        "raw": ("bronze", "members_raw"),
        "staged": ("silver", "members_staged"),
        "golden": ("gold", "members_golden"),
        "lineage": ("gold", "member_sources"),
    }[layer]
    return Q.Rule(name, category, schema, table, layer, key, sample or key, find=find)


def member_rules(as_of: date = AS_OF) -> list[Q.Rule]:
    """The 27 rules, in suite order. Every rule expects 0 violations."""
    dup = lambda layer, keys: Q.unique(layer, keys)
    return [
        _set_rule("bronze_no_duplicate_source_rows", "uniqueness", "raw", dup("raw", RAW_ID), RAW_ID, (*RAW_ID, "count")),
        _set_rule("silver_unique_source_identifiers", "uniqueness", "staged", dup("staged", STAGED_KEY), STAGED_KEY,
                  (*STAGED_KEY, "count")),
        _set_rule("gold_match_key_unique", "uniqueness", "golden", dup("golden", ("match_key",)), ("match_key",),
                  ("match_key", "count")),
        _set_rule("gold_golden_id_unique", "uniqueness", "golden", dup("golden", ("golden_id",)), ("golden_id",),
                  ("golden_id", "count")),
        _row_rule("gold_source_count_positive", "uniqueness", "golden", Q.in_range("source_count", low=1),
                  ("golden_id", "source_count")),
        _set_rule("lineage_no_orphan_golden_ids", "uniqueness", "lineage",
                  Q.references("lineage", "golden_id", "golden"), LINK_ID),
        _set_rule("lineage_no_duplicate_links", "uniqueness", "lineage", dup("lineage", LINK_ID), LINK_ID,
                  (*LINK_ID, "count")),
        _row_rule("bronze_raw_payload_not_null", "completeness", "raw", Q.not_null("raw_payload")),
        _row_rule("silver_first_name_populated", "completeness", "staged", Q.populated("first_name")),
        _row_rule("silver_last_name_populated", "completeness", "staged", Q.populated("last_name")),
        _row_rule("silver_dob_not_null", "completeness", "staged", Q.not_null("date_of_birth")),
        _row_rule("silver_match_key_not_null", "completeness", "staged", Q.populated("match_key")),
        _row_rule("gold_first_name_populated", "completeness", "golden", Q.populated("first_name")),
        _row_rule("gold_last_name_populated", "completeness", "golden", Q.populated("last_name")),
        _row_rule("gold_dob_not_null", "completeness", "golden", Q.not_null("date_of_birth")),
        _set_rule("every_gold_has_lineage", "completeness", "golden",
                  Q.references("golden", "golden_id", "lineage"), ("match_key",), ("golden_id",)),
        _set_rule("lineage_fk_valid", "referential", "lineage",
                  Q.references("lineage", "golden_id", "golden"), LINK_ID),
        _set_rule("every_silver_has_matching_gold", "referential", "staged",
                  Q.references("staged", "match_key", "golden"), STAGED_KEY, ("staged_id",)),
        _set_rule("plan_codes_in_known_set", "referential", "staged",
                  Q.in_set("staged", "plan_code", C.KNOWN_PLAN_CODES), ("plan_code",)),
        _row_rule("date_of_birth_reasonable", "referential", "staged",
                  Q.in_range("date_of_birth", EARLIEST_BIRTH, as_of)),
        _row_rule("silver_ssn_format", "format", "staged", Q.matches("ssn_last4", C.FOUR_DIGITS)),
        _row_rule("silver_zip_format", "format", "staged", Q.matches("zip_code", C.FIVE_DIGITS)),
        _row_rule("silver_first_name_no_whitespace", "format", "staged", Q.trimmed("first_name")),
        _row_rule("silver_last_name_no_whitespace", "format", "staged", Q.trimmed("last_name")),
        _row_rule("silver_last_name_title_cased", "format", "staged", Q.mixed_case("last_name")),
        _row_rule("gold_ssn_format", "format", "golden", Q.matches("ssn_last4", C.FOUR_DIGITS)),
        _row_rule("gold_zip_format", "format", "golden", Q.matches("zip_code", C.FIVE_DIGITS)),
    ]


def store_layers(store: TableStore) -> dict[str, DataFrame]:
    snap = store.snapshot()
    return {
        "raw": store.read(RAW, snap),
        "staged": store.read(STAGED, snap),
        "golden": store.read(GOLDEN, snap),
        "lineage": store.read(LINEAGE, snap),
    }


def dq_log(store: TableStore) -> AppendLog:
    return AppendLog(store.spark, store.path("dq_log"), DQ_LOG_SCHEMA)


def log_results(log: AppendLog, results: DataFrame, ran_at: datetime) -> DataFrame:
    """Append results to the DQ log with fresh ids after the stored maximum; returns the logged rows.

    A suite's results are one row per rule, so numbering them with a window is
    a window over a few dozen rows.
    """
    start = int(log.read().agg(F.max("id")).first()[0] or 0)
    logged = results.withColumn(
        "id", (F.lit(start) + F.row_number().over(Window.orderBy("rule_order"))).cast("long")
    ).withColumn("ran_at", timestamp_literal(ran_at))
    logged = logged.select(*[f.name for f in DQ_LOG_SCHEMA.fields])
    log.append(logged)
    return logged


def run_suite(store: TableStore, rules: list[Q.Rule] | None = None, ran_at: datetime = DEFAULT_RUN_TS,
              raise_on_failure: bool = True) -> DataFrame:
    """Run every rule on the store's layers, log all results, then raise if any rule failed."""
    spark = store.spark
    rules = rules or member_rules()
    results = Q.run_rules(spark, rules, store_layers(store))
    logged = log_results(dq_log(store), results, ran_at)
    if raise_on_failure:
        failed = [r["test_name"] for r in results.where(~F.col("passed")).select("test_name").collect()]
        if failed:
            raise Q.DataQualityError(f"data-quality rules failed: {', '.join(failed)}")
    return logged


# -- (spark, tables_dir) entry points ----------------------------------------------------------


def run_dq_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh, then the 27 rules; returns the rows appended to the DQ log.

    The rows are returned rather than raised on, so that a monitoring run shows
    every result; ``run_suite(..., raise_on_failure=True)`` is the gating form.
    """
    store = open_store(spark, purpose="dq")
    reconcile_into(store, Tables(spark, tables_dir))
    run_suite(store, raise_on_failure=False)
    return dq_log(store).read().select(
        "test_name", "category", "schema_name", "table_name", "passed", "failed_row_count", "failure_sample")


def dq_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of every rule on the layers of a full refresh."""
    store = open_store(spark, purpose="violations")
    reconcile_into(store, Tables(spark, tables_dir))
    return Q.violation_rows(member_rules(), store_layers(store))


def run_custom_rule(spark: SparkSession, tables_dir: str, rule: Q.Rule | None = None,
                    tables: dict[str, DataFrame] | None = None, expected: int | None = None,
                    raise_on_failure: bool = True) -> DataFrame:
    """Run one user-supplied rule over any tables, log its result, and fail on a mismatch unless told not to.

    With no rule given, checks that every delivered feed line belongs to a
    delivery listed in the manifest (one violation per orphan line). The rule
    passes when its violation count equals ``expected`` (the rule's own
    expectation by default); the logged row is returned.
    """
    src = Tables(spark, tables_dir)
    if tables is None:
        lines = None
        for spec in MEMBER_FEEDS:
            part = src.feed(spec).select(F.lit(spec.source_system).alias("source_system"), "delivery_id",
                                         F.col(spec.line_column).cast("long").alias("line_no")).distinct()
            lines = part if lines is None else lines.unionByName(part)
        tables = {"lines": lines, "deliveries": src.deliveries()}
    if rule is None:
        rule = Q.Rule(
            "feed_lines_in_manifest", "referential", "landing", "feed_lines", "lines",
            ("source_system", "delivery_id", "line_no"), ("source_system", "delivery_id", "line_no"),
            find=Q.references("lines", "delivery_id", "deliveries"),
        )
    if expected is not None:
        rule = Q.Rule(**{**rule.__dict__, "expected": expected})
    store = open_store(spark, purpose="rule")
    results = Q.run_rules(spark, [rule], tables)
    logged = log_results(dq_log(store), results, DEFAULT_RUN_TS)
    if raise_on_failure and not results.first()["passed"]:
        raise Q.DataQualityError(f"data-quality rule failed: {rule.name}")
    return logged


def validate_layer_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the staged, golden and lineage layers of a full refresh.

    The layers are written only when every constraint passes; the report is
    returned either way.
    """
    store = open_store(spark, purpose="contracts")
    result = refresh_layers(store, Tables(spark, tables_dir), DEFAULT_RUN_TS,
                        on_violation="report", check_all=True)
    return result.contracts
