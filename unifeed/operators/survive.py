"""Survivorship: one golden record per match key, and lineage.

The winner of a key is its staged row ranked first by source priority, then
later ``staged_at``, then ``source_system`` and ``source_member_id``. Its
attributes are copied whole (NULLs are not filled from other rows). Winner,
row count and first/last staging time come from a single grouped aggregation:
``min`` over an ordering struct is partially aggregated before the shuffle, so a
placeholder key holding a large share of all rows costs one row per map task.
Joining staged rows back to their golden row (lineage, crosswalk) splits such a
key over several tasks with a salted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifeed.operators.joins import hot_key_splits, salted_lookup_join
from unifeed.sources.feeds import MEMBER_FEEDS

GOLDEN_ATTRIBUTES = ["first_name", "last_name", "date_of_birth", "ssn_last4", "zip_code", "plan_code"]
GOLDEN_COLUMNS = [
    "golden_id",
    "match_key",
    *GOLDEN_ATTRIBUTES,
    "source_count",
    "first_seen",
    "last_seen",
]


def default_priorities(feeds=MEMBER_FEEDS) -> dict[str, int]:
    return {spec.source_system: spec.priority for spec in feeds}


def priority_rank(priorities: dict[str, int], source: str = "source_system") -> Column:
    """Rank of a row's source; sources not listed rank after all listed ones."""
    rank = None
    for name, value in sorted(priorities.items(), key=lambda kv: kv[1]):
        cond = F.col(source) == name
        rank = F.when(cond, F.lit(value)) if rank is None else rank.when(cond, F.lit(value))
    last = max(priorities.values(), default=0) + 1
    return F.lit(last) if rank is None else rank.otherwise(F.lit(last))


def winner_order(priorities: dict[str, int]) -> list[Column]:
    """Survivorship order as struct fields: priority, newest first, then ids."""
    return [
        priority_rank(priorities).alias("w_priority"),
        (-F.unix_micros("staged_at")).alias("w_newest"),
        F.col("source_system").alias("w_source"),
        F.col("source_member_id").alias("w_member"),
    ]


def golden_rows(staged: DataFrame, priorities: dict[str, int] | None = None) -> DataFrame:
    """Golden rows without ids: one per ``match_key``.

    Columns: match_key, the six attributes, source_count, first_seen, last_seen,
    winner_source and winner_member_id.
    """
    priorities = priorities or default_priorities()
    packed = F.struct(*winner_order(priorities), *[F.col(a) for a in GOLDEN_ATTRIBUTES])
    agg = staged.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("source_count"),
        F.min("staged_at").alias("first_seen"),
        F.max("staged_at").alias("last_seen"),
        F.min(packed).alias("_w"),
    )
    return agg.select(
        "match_key",
        *[F.col(f"_w.{a}").alias(a) for a in GOLDEN_ATTRIBUTES],
        "source_count",
        "first_seen",
        "last_seen",
        F.col("_w.w_source").alias("winner_source"),
        F.col("_w.w_member").alias("winner_member_id"),
    )


def _attach_golden(staged: DataFrame, golden: DataFrame, columns: list[str]) -> DataFrame:
    """Join staged rows to their golden row (one per key), splitting placeholder-size keys.

    A key's staged row count is its golden ``source_count``, so hot keys are
    read off the golden table; their rows are spread over several tasks by a
    salt on the source id (see ``salted_lookup_join``).
    """
    splits = hot_key_splits(golden, "match_key", "source_count")
    return salted_lookup_join(staged, golden.select("match_key", *columns), "match_key", splits,
                              ["source_system", "source_member_id"])


def lineage(staged: DataFrame, golden: DataFrame) -> DataFrame:
    """One link per staged row to its golden id."""
    rows = staged.select("match_key", "source_system", "source_member_id")
    return _attach_golden(rows, golden, ["golden_id"]).select("golden_id", "source_system", "source_member_id")


def crosswalk(staged: DataFrame, golden: DataFrame) -> DataFrame:
    """Every staged record with its golden id, key, size and whether it won."""
    rows = staged.select("source_system", "source_member_id", "match_key")
    joined = _attach_golden(rows, golden, ["golden_id", "source_count", "winner_source", "winner_member_id"])
    return joined.select(
        "source_system",
        "source_member_id",
        "golden_id",
        "match_key",
        "source_count",
        ((F.col("source_system") == F.col("winner_source"))
         & (F.col("source_member_id") == F.col("winner_member_id"))).alias("is_winner"),
    )
