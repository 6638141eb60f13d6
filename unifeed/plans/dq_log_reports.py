"""Reports over the data-quality result log.

The log grows by one row per rule execution forever. Per-rule windows are
therefore bounded by day: a rule's executions are ordered within
(test_name, day) partitions, and the only cross-day information needed (the
previous execution before a day's first one) comes from a small per-day
summary of each rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C
from unifeed.sources.feeds import Tables


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).dq_log()


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executions, passes and failing rows per category (every logged row counts)."""
    log = _log(spark, tables_dir)
    return log.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if("passed").alias("passed"),
        F.sum("failed_row_count").cast("long").alias("total_failing_rows"),
    ).orderBy("category")


def dq_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's latest result (by ran_at, then id) with its run and failure counts."""
    log = _log(spark, tables_dir)
    latest = F.max_by(F.struct("category", "table_name", "passed", "failed_row_count", "ran_at", "id"),
                      F.struct("ran_at", "id"))
    agg = log.groupBy("test_name").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("passed")).alias("failures"))
    return agg.select("test_name", "l.category", "l.table_name", "l.passed", "l.failed_row_count", "l.ran_at",
                      "l.id", "runs", "failures")


def dq_rule_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule and UTC day: executions, passes, failing rows and pass rate."""
    log = _log(spark, tables_dir)
    agg = log.groupBy("test_name", C.utc_date("ran_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("passed").alias("passes"),
        F.sum("failed_row_count").cast("long").alias("failing_rows"),
    )
    return agg.withColumn("pass_rate", F.col("passes") / F.col("runs"))


def dq_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed executions whose immediately preceding execution of the same rule passed."""
    log = _log(spark, tables_dir).select("test_name", "id", "ran_at", "passed", "failed_row_count")
    log = log.withColumn("day", C.utc_date("ran_at"))
    order = [F.col("ran_at"), F.col("id")]
    within = Window.partitionBy("test_name", "day").orderBy(*order)
    log = (log.withColumn("_prev_id", F.lag("id").over(within))
              .withColumn("_prev_at", F.lag("ran_at").over(within))
              .withColumn("_prev_passed", F.lag("passed").over(within)))
    # The last execution of each rule-day, carried to the rule's next day with executions.
    last = log.groupBy("test_name", "day").agg(
        F.max_by(F.struct("id", "ran_at", "passed"), F.struct("ran_at", "id")).alias("last"))
    days = Window.partitionBy("test_name").orderBy("day")
    carried = last.withColumn("carry", F.lag("last").over(days)).select("test_name", "day", "carry")
    log = log.join(carried, ["test_name", "day"], "left")
    prev_id = F.coalesce("_prev_id", "carry.id")
    prev_at = F.coalesce("_prev_at", "carry.ran_at")
    prev_passed = F.when(F.col("_prev_id").isNotNull(), F.col("_prev_passed")).otherwise(F.col("carry.passed"))
    hit = log.where(~F.col("passed") & F.coalesce(prev_passed, F.lit(False)))
    return hit.select("test_name", "id", "ran_at", "failed_row_count", prev_id.alias("previous_id"),
                      prev_at.alias("previous_ran_at"))
