"""Readers for delivered feed files: headered CSV and JSON arrays.

Each delivered file is one delivery. A reader returns rows shaped like the feed
tables (``delivery_id``, the line position, then every field as text), so the
rest of the library does not care whether lines came from files or tables.

Every field stays text: nothing is inferred, so leading zeros survive. CSV fields
are found by header name, in any order. Quoted fields may contain commas, doubled
quotes and line breaks; a backslash is an ordinary character. A damaged file fails
the job, which names the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.sources.feeds import FeedSpec
from unifeed.sources.records import csv_field, file_id, records, with_header


def _whole_records(spark: SparkSession, files: dict[str, str], kind: str) -> DataFrame:
    """Records of files (delivery_id -> path) with their ``delivery_id``."""
    found, faults = records(spark, {kind: list(files.values())})
    fault = faults.first()
    if fault:
        raise ValueError(f"{fault['path']} {fault['fault']}")
    known = spark.createDataFrame([(d, file_id(spark, p)) for d, p in files.items()], "delivery_id string, path string")
    unknown = F.raise_error(F.concat(F.lit("file belongs to no delivery: "), F.col("path")))
    return found.join(known, "path", "left").withColumn("delivery_id", F.coalesce("delivery_id", unknown))


def read_csv_deliveries(spark: SparkSession, files: dict[str, str], spec: FeedSpec) -> DataFrame:
    """Rows of headered CSV files (delivery_id -> path), every field as text, numbered from 1.

    An empty field is read as '' (not NULL). A column missing from the header or
    from a short record is NULL; columns that the feed does not name are ignored.
    """
    return with_header(_whole_records(spark, files, "csv")).select(
        "delivery_id", F.col("record_no").alias(spec.line_column), *[csv_field(f).alias(f) for f in spec.fields])


def read_json_deliveries(spark: SparkSession, files: dict[str, str], spec: FeedSpec) -> DataFrame:
    """Elements of JSON-array files (delivery_id -> path) as payload text, numbered from 1.

    Each element is kept as its JSON text, whatever its keys, so payloads land
    schema-on-read; a JSON null element lands as NULL.
    """
    return _whole_records(spark, files, "json").select("delivery_id", F.col("record_no").alias(spec.line_column),
                                                       F.nullif("text", F.lit("null")).alias(spec.payload_column))


def read_deliveries(spark: SparkSession, files: dict[str, str], spec: FeedSpec) -> DataFrame:
    """Read a feed's delivered files with the reader its format needs."""
    if spec.is_json:
        return read_json_deliveries(spark, files, spec)
    return read_csv_deliveries(spark, files, spec)


class DeliveredFiles:
    """Feed lines read from delivered files, usable wherever a ``Tables`` folder is.

    ``files`` maps a feed's table name to {delivery_id: path}; ``manifest`` is
    the delivery manifest as a DataFrame (one row per delivered file).
    """

    def __init__(self, spark: SparkSession, manifest: DataFrame, files: dict[str, dict[str, str]]):
        self.spark = spark
        self.manifest = manifest
        self.files = files

    def feed(self, spec: FeedSpec) -> DataFrame:
        paths = self.files.get(spec.table, {})
        if not paths:
            fields = [spec.payload_column] if spec.is_json else list(spec.fields)
            schema = ", ".join(["delivery_id string", f"{spec.line_column} bigint", *[f"`{f}` string" for f in fields]])
            return self.spark.createDataFrame([], schema)
        return read_deliveries(self.spark, paths, spec)

    def deliveries(self) -> DataFrame:
        return self.manifest
