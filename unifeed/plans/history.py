"""Every version of each source member, with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.operators.conform import is_stageable, with_match_key
from unifeed.operators.contracts import contract_report, require
from unifeed.operators.joins import join_small
from unifeed.operators.survive import GOLDEN_ATTRIBUTES
from unifeed.plans.layers import Layers

_ID = ["source_system", "source_member_id"]


def versions(lines: DataFrame) -> DataFrame:
    """Runs of equal values of each source id in time order, one row per run.

    ``lines`` are keyed member lines with the ``time`` they speak of. Of an id's lines with the same time, the one
    with the largest line number counts, then that of the largest delivery id. The order in which lines arrived
    plays no part, so late, repeated and redelivered lines fall into place. An id that stands on very many lines
    meets here as one row for each time.
    """
    values = [*GOLDEN_ATTRIBUTES, "match_key"]
    at_once = lines.groupBy(*_ID, "time").agg(F.max(F.struct("line_no", "delivery_id", *values)).alias("line"))
    in_order = Window.partitionBy(*_ID).orderBy("time")
    now = F.struct(*[F.col(f"line.{a}") for a in GOLDEN_ATTRIBUTES])
    begins = at_once.withColumn("as_before", now.eqNullSafe(F.lag(now).over(in_order))).where(~F.col("as_before"))
    return begins.select(*_ID, F.row_number().over(in_order).cast("long").alias("version"), F.col("time").alias("valid_from"),
                         F.lead("time").over(in_order).alias("valid_to"), *[F.col(f"line.{v}").alias(v) for v in values])


def member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every source member by the extraction times of its files; an open period has no end.

    Fails where staging the same lines would.
    """
    layers = Layers(spark, tables_dir)
    require(contract_report(spark, layers.staged.withColumn("staged_id", F.lit(0)), None, None, full=False))
    times = layers.deliveries.select("delivery_id", F.col("extracted_at").alias("time"))
    return versions(join_small(with_match_key(layers.conformed.where(is_stageable())), times, "delivery_id"))
