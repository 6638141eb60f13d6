"""The reconciliation layers of a full refresh, built lazily from the feed tables.

``Layers`` composes the operators into DataFrames for the raw (bronze), staged
(silver), golden and lineage layers exactly as a full refresh would write them,
without writing anything. Reports read these plans; jobs that must persist
layers (``unifeed.plans.pipeline``) write the same DataFrames to a table store.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.operators.conform import conform_lines, union_feeds
from unifeed.operators.ids import number_rows
from unifeed.operators.staging import stage
from unifeed.operators.survive import GOLDEN_ATTRIBUTES, default_priorities, golden_rows, lineage
from unifeed.session import discard, written
from unifeed.sources.feeds import MEMBER_FEEDS, FeedSpec, Tables, distinct_lines, raw_payload

# Run time of a full refresh unless another is given.
DEFAULT_RUN_TS = datetime(2026, 1, 1, tzinfo=timezone.utc)

RAW_COLUMNS = ["source_system", "delivery_id", "line_no", "raw_payload"]


def timestamp_literal(ts: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    micros = int(ts.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def raw_records(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw records of one feed: one per distinct line, with its payload."""
    lines = distinct_lines(rows, spec)
    return lines.select(
        F.lit(spec.source_system).alias("source_system"),
        F.col("delivery_id"),
        F.col(spec.line_column).cast("long").alias("line_no"),
        raw_payload(spec).alias("raw_payload"),
    )


class Layers:
    """Lazy DataFrames of one full refresh over a folder of feed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                 feeds: tuple[FeedSpec, ...] = MEMBER_FEEDS, priorities: dict[str, int] | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.run_ts = run_ts
        self.feeds = feeds
        self.priorities = priorities or default_priorities(feeds)

    @property
    def run_time(self) -> Column:
        return timestamp_literal(self.run_ts)

    def feed_rows(self, spec: FeedSpec) -> DataFrame:
        return self.tables.feed(spec)

    def conformed_feed(self, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
        """Every row of one feed conformed (retried copies included)."""
        return conform_lines(self.feed_rows(spec), spec, keep)

    def conformed_distinct(self, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
        """One conformed row per distinct line of a feed."""
        return conform_lines(distinct_lines(self.feed_rows(spec), spec), spec, keep)

    @cached_property
    def conformed(self) -> DataFrame:
        return union_feeds([self.conformed_feed(spec) for spec in self.feeds])

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.tables.deliveries()

    @cached_property
    def raw(self) -> DataFrame:
        return union_feeds([raw_records(self.feed_rows(spec), spec) for spec in self.feeds])

    @cached_property
    def staged(self) -> DataFrame:
        return stage(self.conformed, self.deliveries, self.run_time)

    @cached_property
    def golden(self) -> DataFrame:
        """Golden rows without ids (with winner_source and winner_member_id)."""
        return golden_rows(self.staged, self.priorities)

    def written_golden(self) -> tuple[DataFrame, DataFrame]:
        """The staged rows, as far as golden ones follow from them, and the golden rows without ids, both as files.

        Each is written by itself, so that the shuffle files of one are gone before those of the next are made.
        """
        staged = written(self.staged.select("match_key", "source_system", "source_member_id", "staged_at", *GOLDEN_ATTRIBUTES), "staged")
        return staged, written(golden_rows(staged, self.priorities), "golden")

    @cached_property
    def golden_with_ids(self) -> DataFrame:
        """Golden rows numbered 1, 2, ... in ascending match_key order, as files."""
        staged, golden = self.written_golden()
        discard(staged)
        numbered = number_rows(golden, ["match_key"], "golden_id")
        discard(golden)
        return numbered

    @cached_property
    def lineage(self) -> DataFrame:
        return lineage(self.staged, self.golden_with_ids)
