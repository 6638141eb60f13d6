"""Quarantine: every distinct feed line that does not reach the staged layer, with one reason.

Reasons, first that applies: ``negative_epoch`` (an API birth date written as
minus and digits), ``unparsed_birth_date``, ``empty_first_name``,
``empty_last_name`` and ``repeated_source_id`` (valid, but another line of the
same source id won staging). Staged rows plus quarantined rows equal the
distinct lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C
from unifeed.operators.conform import conform_lines
from unifeed.operators.store import QUARANTINE
from unifeed.plans.layers import Layers
from unifeed.plans.pipeline import open_store
from unifeed.sources.feeds import API, MEMBER_FEEDS, distinct_lines, raw_payload


def reject_reason(spec) -> F.Column:
    negative = (F.col("_birth_raw").rlike(C.NEGATIVE_DIGITS_SHAPE) if spec is API else F.lit(False))
    return (F.when(negative, "negative_epoch")
            .when(F.col("date_of_birth").isNull(), "unparsed_birth_date")
            .when(~C.is_populated("first_name"), "empty_first_name")
            .when(~C.is_populated("last_name"), "empty_last_name"))


def quarantined(layers: Layers) -> DataFrame:
    """Quarantine rows for the distinct lines of every feed."""
    frames = []
    for spec in MEMBER_FEEDS:
        lines = distinct_lines(layers.feed_rows(spec), spec)
        lines = lines.withColumn("_payload", raw_payload(spec))
        if spec.is_json:
            lines = lines.withColumn("_birth_raw", F.lit(None).cast("string"))
        else:
            lines = lines.withColumn("_birth_raw", F.col(spec.field_map["date_of_birth"]))
        conformed = conform_lines(lines, spec, keep=["_payload", "_birth_raw"])
        frames.append(conformed.withColumn("reason", reject_reason(spec)))
    lines = reduce(lambda a, b: a.unionByName(b), frames)
    staged = layers.staged.select("source_system", "delivery_id", "line_no").withColumn("_won", F.lit(True))
    marked = lines.join(staged, ["source_system", "delivery_id", "line_no"], "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_won").isNull(), F.lit("repeated_source_id")))
    out = marked.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("source_system", "delivery_id", "line_no", "source_member_id", "reason",
                      F.col("_payload").alias("raw_payload"))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of a full refresh and return it."""
    L = Layers(spark, tables_dir)
    store = open_store(spark, purpose="quarantine")
    store.write(QUARANTINE, quarantined(L), 1)
    store.commit(1, "refresh", [QUARANTINE.name], L.run_ts)
    return store.read(QUARANTINE)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per source and reason."""
    L = Layers(spark, tables_dir)
    return quarantined(L).groupBy("source_system", "reason").agg(F.count(F.lit(1)).alias("lines"))
