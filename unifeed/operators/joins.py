"""Join helpers with an explicit size check before broadcasting, and the removal of repeated rows built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.session import written

# Largest row count of a side that is broadcast to every executor. Above it the
# join is left to the planner (sort-merge, or AQE's runtime choice).
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only when its
    counted size is within ``limit`` rows."""
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def rows_with_keys(big: DataFrame, keys: DataFrame, on: list[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``keys``: a semi-join that broadcasts the keys when few.

    Used where a step touches a few keys of a large stored table, so the stored
    table is scanned but not shuffled.
    """
    return join_small(big, keys.select(*on).distinct(), on, "left_semi", limit)


# Up to so many repeated keys, of 8 bytes each, are broadcast.
REPEATED_LIMIT = 4_000_000


def without_repeats(rows: DataFrame, keys: list[str], limit: int = REPEATED_LIMIT) -> DataFrame:
    """One row for each value of ``keys``, like ``dropDuplicates``, for wide rows whose keys seldom repeat.

    The keys are counted by their hashes, which reads and shuffles nothing else. Only rows whose hash occurs
    more than once are then compared; the others pass without a shuffle. Null counts as a value.
    """
    key = F.xxhash64(*keys)
    repeated = written(rows.groupBy(key.alias("_key")).count().where("count > 1").select("_key"), "repeated-keys")
    if repeated.count() > limit:
        return rows.dropDuplicates(keys)
    keyed, few = rows.withColumn("_key", key), F.broadcast(repeated)
    again = keyed.join(few, "_key", "left_semi").dropDuplicates(keys)
    return keyed.join(few, "_key", "left_anti").unionByName(again).drop("_key")


# Rows per task aimed at when a hot key's rows are split across tasks.
ROWS_PER_SPLIT = 1_000_000
# Splits grow with the input so that fewer keys than this can ever be hot; they are broadcast.
SPLIT_KEYS = 100_000


def hot_key_splits(counts: DataFrame, key: str, count_col: str,
                   rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame | None:
    """Every key with more rows than one task should join, with the number of ``splits`` it needs.

    ``counts`` holds one row per key with its exact row count (for example the
    golden table's ``source_count``), so finding hot keys costs no extra pass
    over the rows. None when there are no such keys.
    """
    total, most = counts.agg(F.sum(count_col), F.max(count_col)).first()
    size = max(rows_per_split, -(-int(total or 0) // SPLIT_KEYS))
    if (most or 0) <= size:
        return None
    return counts.where(F.col(count_col) > size).select(key, F.ceil(F.col(count_col) / size).cast("long").alias("splits"))


def salted_lookup_join(rows: DataFrame, lookup: DataFrame, key: str, splits: DataFrame | None,
                       salt_from: list[str]) -> DataFrame:
    """Inner-join ``rows`` to ``lookup`` (one row per key), splitting hot keys across tasks.

    A hot key's rows get a salt in ``0 .. splits-1`` from a hash of
    ``salt_from``; its single lookup row is replicated once per salt. Other
    keys use salt 0, so the join is an ordinary equi-join on (key, salt).
    """
    if splits is None:
        return rows.join(lookup, key)
    hot = F.broadcast(splits.select(key, F.col("splits").alias("_splits")))
    n = F.coalesce("_splits", F.lit(1).cast("long"))
    salted_rows = rows.join(hot, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*salt_from), n)).drop("_splits")
    salted_lookup = lookup.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
    return salted_rows.join(salted_lookup.drop("_splits"), [key, "_salt"]).drop("_salt")
