"""Intake monitoring over the delivery manifest and the landed feed lines.

The manifest (one row per delivered file) is small; windows over it are
partitioned by source. Line-level work aggregates per delivery first and then
joins the manifest, so no window or group ever holds all lines of a feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C
from unifeed.operators.joins import join_small
from unifeed.plans.layers import Layers
from unifeed.sources.feeds import MEMBER_FEEDS, FeedSpec, distinct_lines, raw_fields


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _distinct_line_ids(L: Layers) -> DataFrame:
    """(source_system, delivery_id, line_no) of every distinct feed line."""
    return _union([
        distinct_lines(L.feed_rows(s), s).select(
            F.lit(s.source_system).alias("source_system"), "delivery_id",
            F.col(s.line_column).cast("long").alias("line_no"))
        for s in MEMBER_FEEDS
    ])


def _lines_per_delivery(L: Layers) -> DataFrame:
    return _distinct_line_ids(L).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("max_line"))


def _line_content(spec: FeedSpec) -> list[F.Column]:
    """The columns that make up a line's content: its number and every feed field (or the payload)."""
    fields = [spec.payload_column] if spec.is_json else list(spec.fields)
    return [F.col(spec.line_column).cast("long")] + [F.col(f) for f in fields]


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose set of distinct lines equals that of an earlier delivery of the same source.

    Each delivery's content is fingerprinted by its line count and two sums of
    independent 64-bit line hashes; deliveries with equal fingerprints are
    candidates, and each copy is then verified line by line against its
    original with an exact join.
    """
    L = Layers(spark, tables_dir)
    manifest = L.deliveries.select("delivery_id", "source_system", "delivered_at")
    content_frames, print_frames = [], []
    for spec in MEMBER_FEEDS:
        content = _line_content(spec)
        lines = L.feed_rows(spec).select("delivery_id", F.to_json(F.struct(*content)).alias("line")).distinct()
        lines = lines.withColumn("source_system", F.lit(spec.source_system))
        content_frames.append(lines)
    lines = _union(content_frames)
    h1 = F.xxhash64("line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.concat(F.lit("#"), F.col("line"))).cast("decimal(38,0)")
    prints = lines.groupBy("source_system", "delivery_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    prints = prints.join(manifest.drop("source_system"), "delivery_id")
    first = Window.partitionBy("source_system", "lines", "h1", "h2").orderBy("delivered_at", "delivery_id")
    ranked = prints.withColumn("_rank", F.row_number().over(first)).withColumn(
        "original_delivery_id", F.first("delivery_id").over(first)).withColumn(
        "original_at", F.first("delivered_at").over(first))
    copies = ranked.where(F.col("_rank") > 1)
    # Exact check: every line of the copy appears in the original (equal counts make the sets equal).
    pairs = copies.select("delivery_id", "original_delivery_id")
    copy_lines = lines.select("delivery_id", "line").join(pairs, "delivery_id")
    orig_lines = lines.select(F.col("delivery_id").alias("original_delivery_id"), "line")
    matched = copy_lines.join(orig_lines, ["original_delivery_id", "line"]).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("_matched"))
    verified = copies.join(matched, "delivery_id").where(F.col("_matched") == F.col("lines"))
    return verified.select(
        "delivery_id", "source_system", "original_delivery_id", "lines",
        C.hours_between("delivered_at", "original_at").alias("delay_hours"))


def repeated_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(delivery_id, line_no) positions landed more than once, the trace of retried loads."""
    L = Layers(spark, tables_dir)
    frames = []
    for spec in MEMBER_FEEDS:
        rows = L.feed_rows(spec).groupBy("delivery_id", F.col(spec.line_column).cast("long").alias("line_no")).agg(
            F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        frames.append(rows.withColumn("source_system", F.lit(spec.source_system)))
    return _union(frames).select("delivery_id", "line_no", "source_system", "copies")


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that landed over a day after extraction, or after a later-extracted file of their source."""
    L = Layers(spark, tables_dir)
    d = L.deliveries.select("delivery_id", "source_system", "extracted_at", "delivered_at")
    earlier = Window.partitionBy("source_system").orderBy(F.unix_micros("delivered_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_max_prior_extract", F.max("extracted_at").over(earlier))
    d = d.withColumn("out_of_order", F.coalesce(F.col("_max_prior_extract") > F.col("extracted_at"), F.lit(False)))
    d = d.withColumn("lag_hours", C.hours_between("delivered_at", "extracted_at"))
    late = d.where((F.col("lag_hours") > 24) | F.col("out_of_order"))
    counts = _lines_per_delivery(L).select("delivery_id", "lines")
    return late.join(counts, "delivery_id", "left").select(
        "delivery_id", "source_system", "extracted_at", "delivered_at", "lag_hours", "out_of_order",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def _line_ids_with_source_id(L: Layers) -> DataFrame:
    frames = []
    for spec in MEMBER_FEEDS:
        lines = raw_fields(distinct_lines(L.feed_rows(spec), spec), spec)
        frames.append(lines.select(F.lit(spec.source_system).alias("source_system"), "delivery_id", "line_no",
                                   F.col(spec.id_field).alias("source_member_id")))
    return _union(frames)


def daily_intake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, distinct lines and distinct source ids received per source and UTC day."""
    L = Layers(spark, tables_dir)
    d = L.deliveries.select("delivery_id", "source_system", C.utc_date("delivered_at").alias("day"))
    files = d.groupBy("source_system", "day").agg(F.count(F.lit(1)).alias("files"))
    lines = join_small(_line_ids_with_source_id(L).drop("source_system"), d, "delivery_id")
    per_day = lines.groupBy("source_system", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source_member_id").alias("source_ids"))
    return files.join(per_day, ["source_system", "day"], "left").select(
        "source_system", "day", "files", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("source_ids", F.lit(0)).cast("long").alias("source_ids"))


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the longest silence between consecutive deliveries and where it began."""
    L = Layers(spark, tables_dir)
    d = L.deliveries.select("source_system", "delivery_id", "delivered_at")
    w = Window.partitionBy("source_system").orderBy("delivered_at", "delivery_id")
    d = d.withColumn("_next", F.lead("delivered_at").over(w))
    d = d.withColumn("_gap", C.hours_between("_next", "delivered_at"))
    agg = d.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
        F.max("_gap").alias("max_gap_hours"),
        F.min_by("delivered_at", F.struct(F.col("_gap").isNull(), -F.col("_gap"), F.col("delivered_at"))).alias("_start"),
    )
    return agg.select("source_system", "files", "first_delivered", "last_delivered", "max_gap_hours",
                      F.when(F.col("max_gap_hours").isNotNull(), F.col("_start")).alias("gap_start"))


def duplicate_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids arriving on more than one distinct line, with lines, files and the first file."""
    L = Layers(spark, tables_dir)
    lines = _line_ids_with_source_id(L).where(F.col("source_member_id").isNotNull())
    manifest = L.deliveries.select("delivery_id", "delivered_at")
    lines = join_small(lines, manifest, "delivery_id", "left")
    agg = lines.groupBy("source_system", "source_member_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min(F.struct(F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("delivery_id"))).alias("_f"),
    )
    return agg.where(F.col("lines") > 1).select(
        "source_system", "source_member_id", "lines", "deliveries", F.col("_f.delivery_id").alias("first_delivery_id"))


_VERSION_FIELDS = ["first_name", "last_name", "date_of_birth", "ssn_last4", "zip_code", "plan_code"]


def conflicting_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids whose cleansed lines disagree; lists the fields holding more than one value."""
    L = Layers(spark, tables_dir)
    # Copies of a line are dropped once it is conformed, so that payloads need not be shuffled.
    conformed = _union([L.conformed_feed(s) for s in MEMBER_FEEDS]).where(F.col("source_member_id").isNotNull()).dropDuplicates(
        ["source_system", "delivery_id", "line_no"])
    versions = conformed.groupBy("source_system", "source_member_id", *_VERSION_FIELDS).agg(F.count(F.lit(1)).alias("lines"))
    differs = lambda f: ~F.min(f).eqNullSafe(F.max(f)) | (F.count(f).between(1, F.count(F.lit(1)) - 1))
    agg = versions.groupBy("source_system", "source_member_id").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("versions"), *[differs(f).alias(f"differs_{f}") for f in _VERSION_FIELDS])
    changed = F.filter(F.array(*[F.when(F.col(f"differs_{f}"), F.lit(f)) for f in _VERSION_FIELDS]),
                       lambda x: x.isNotNull())
    return agg.where(F.col("versions") > 1).select(
        "source_system", "source_member_id", "versions", "lines", changed.alias("changed_fields"))


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest entry against the lines that arrived: ok, short, over, undeclared or missing."""
    L = Layers(spark, tables_dir)
    d = L.deliveries.select("delivery_id", "source_system", "declared_rows")
    got = _lines_per_delivery(L)
    out = d.join(got, "delivery_id", "left").select(
        "delivery_id", "source_system", "declared_rows",
        F.coalesce("lines", F.lit(0)).cast("long").alias("received_lines"), "max_line")
    status = (F.when(F.col("received_lines") == 0, "missing")
              .when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("received_lines") < F.col("declared_rows"), "short")
              .when(F.col("received_lines") > F.col("declared_rows"), "over")
              .otherwise("ok"))
    return out.withColumn("status", status)
