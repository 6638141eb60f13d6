"""A team's own data-quality rules, written as SQL queries that return the violating rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.operators import quality as Q
from unifeed.operators.store import GOLDEN, LINEAGE, STAGED, TableStore
from unifeed.plans.layers import DEFAULT_RUN_TS
from unifeed.plans.pipeline import open_store, reconcile_into
from unifeed.plans.quality_suite import dq_log, log_results
from unifeed.sources.feeds import DELIVERIES_TABLE, MEMBER_FEEDS, Tables


@dataclass(frozen=True)
class SqlRule:
    """A rule that passes when ``query`` returns exactly ``expected`` rows."""

    name: str
    category: str
    schema_name: str
    table_name: str
    expected: int
    query: str


EXAMPLE_RULES = (
    SqlRule("padded_zip", "format", "gold", "members_golden", 0,
            "SELECT match_key FROM members_golden WHERE zip_code = '00000'"),
    SqlRule("crowded_member", "pipeline", "gold", "members_golden", 1,
            "SELECT match_key FROM members_golden WHERE source_count > 9"),
    SqlRule("idle_delivery", "referential", "silver", "members_staged", 0,
            "SELECT delivery_id FROM deliveries EXCEPT SELECT delivery_id FROM members_staged"),
)


def _outcome(spark: SparkSession, rule: SqlRule) -> tuple[int, str | None]:
    """Rows that a rule's query returns, and up to five of them as a JSON array."""
    found = spark.sql(rule.query)
    rows = found.count()
    if not rows:
        return 0, None
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return rows, f"[{','.join(r[0] for r in found.limit(Q.SAMPLE_SIZE).select(text).collect())}]"


def check_sql_rules(store: TableStore, tables: Tables, rules: tuple[SqlRule, ...] = EXAMPLE_RULES,
                    ran_at: datetime = DEFAULT_RUN_TS, raise_on_failure: bool = True) -> DataFrame:
    """Run every rule, append one result row per rule to the store's DQ log, then raise if any failed.

    Queries see the feed tables, the delivery manifest and the stored layers by name. These names live in a
    session of their own, so views of the caller's session are neither seen nor replaced.
    """
    own = store.spark.newSession()
    inputs, layers = Tables(own, tables.root), TableStore(own, store.root)
    for name in [*(spec.table for spec in MEMBER_FEEDS), DELIVERIES_TABLE]:
        inputs.read(name).createOrReplaceTempView(name)
    for table in (STAGED, GOLDEN, LINEAGE):
        layers.read(table).createOrReplaceTempView(table.name)
    results = []
    for order, rule in enumerate(rules):
        rows, sample = _outcome(own, rule)
        results.append((order, rule.name, rule.category, rule.schema_name, rule.table_name, rows == rule.expected, rows, sample))
    logged = log_results(dq_log(store), store.spark.createDataFrame(results, Q.RESULT_SCHEMA), ran_at)
    failed = [r[1] for r in results if not r[5]]
    if failed and raise_on_failure:
        raise Q.DataQualityError(f"data-quality rules failed: {', '.join(failed)}")
    return logged


def run_sql_rules(spark: SparkSession, tables_dir: str, rules: tuple[SqlRule, ...] = EXAMPLE_RULES) -> DataFrame:
    """Full refresh, then the given SQL rules over its layers; returns every logged result, failed ones too."""
    store, tables = open_store(spark, purpose="sql-rules"), Tables(spark, tables_dir)
    reconcile_into(store, tables)
    return check_sql_rules(store, tables, rules, raise_on_failure=False).select(
        "test_name", "category", "schema_name", "table_name", "passed", "failed_row_count", "failure_sample")
