"""Staging: one row per source id, the first valid line winning.

The winner of a source id is the kept line whose delivery comes first by the
manifest's ``delivered_at``, then ``delivery_id``, then ``line_no``. It is found
with ``row_number() = 1`` over the source id, which Spark plans with a partial
per-partition top-1 (``WindowGroupLimit``) before the shuffle: a source id
repeated on millions of lines still sends one row per map task through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifeed.operators.conform import is_stageable, with_match_key
from unifeed.operators.joins import join_small

STAGED_COLUMNS = [
    "source_system",
    "source_member_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "ssn_last4",
    "zip_code",
    "plan_code",
    "match_key",
    "delivery_id",
    "line_no",
    "staged_at",
]

# Sorts lines of deliveries missing from the manifest after all listed ones.
_LAST_MICROS = 2**62


def with_arrival(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach each line's ``delivered_at`` from the delivery manifest (a small table)."""
    manifest = deliveries.select("delivery_id", "delivered_at")
    return join_small(lines, manifest, "delivery_id", "left")


def arrival_order() -> list[F.Column]:
    """The arrival order of lines: delivered_at, then delivery_id, then line_no."""
    return [
        F.coalesce(F.unix_micros("delivered_at"), F.lit(_LAST_MICROS)).alias("o_at"),
        F.col("delivery_id").alias("o_delivery"),
        F.col("line_no").alias("o_line"),
    ]


def stage(conformed: DataFrame, deliveries: DataFrame, staged_at: F.Column) -> DataFrame:
    """Staged rows from conformed lines: keep valid lines, first line wins, key it.

    Repeated copies of a line need no separate de-duplication: they are
    identical, and only one of them is ranked first. The match key follows from
    other fields, so it is added after the shuffle.
    """
    arrived = with_arrival(conformed.where(is_stageable()), deliveries)
    return with_match_key(first_line_per_key(arrived, ["source_system", "source_member_id"])).withColumn(
        "staged_at", staged_at).select(*STAGED_COLUMNS)


def first_line_per_key(lines: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, its line first in arrival order (ties of retried copies broken arbitrarily)."""
    w = Window.partitionBy(*keys).orderBy(*arrival_order())
    return lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
