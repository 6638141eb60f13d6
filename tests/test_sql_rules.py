"""Rules written as SQL: logged first, then allowed to fail the job."""

from __future__ import annotations

import json

import pytest

from unifeed.operators.quality import DataQualityError
from unifeed.plans.pipeline import open_store, reconcile_into
from unifeed.plans.quality_suite import dq_log
from unifeed.plans.sql_rules import SqlRule, check_sql_rules
from unifeed.sources.feeds import Tables


def test_results_are_logged_before_the_job_fails(spark, sf001):
    store, tables = open_store(spark, purpose="test-sql-rules"), Tables(spark, sf001)
    reconcile_into(store, tables)
    golden = spark.read.parquet(f"{sf001}/deliveries.parquet").count()
    rules = (
        SqlRule("all_deliveries", "pipeline", "landing", "deliveries", golden, "SELECT delivery_id, NULL AS x FROM deliveries"),
        SqlRule("repeated", "pipeline", "gold", "members_golden", 0, "SELECT 1 AS one FROM range(7)"),
        SqlRule("lost_links", "referential", "gold", "member_sources", 0,
                "SELECT golden_id FROM member_sources EXCEPT SELECT golden_id FROM members_golden"),
    )
    with pytest.raises(DataQualityError, match="failed: repeated$"):
        check_sql_rules(store, tables, rules)
    log = {r["test_name"]: r for r in dq_log(store).read().collect()}
    assert {n: r["passed"] for n, r in log.items()} == {"all_deliveries": True, "repeated": False, "lost_links": True}
    assert log["repeated"]["failed_row_count"] == 7 and json.loads(log["repeated"]["failure_sample"]) == [{"one": 1}] * 5
    assert len(json.loads(log["all_deliveries"]["failure_sample"])) == 5 and log["lost_links"]["failure_sample"] is None
    assert not spark.catalog.tableExists("members_golden")
