"""Feed definitions and readers.

A ``FeedSpec`` describes one source system: where its lines come from, how a
line is identified, which raw fields it carries and how each common member
field is cleansed from them. The three member feeds below are the preset; any
other feed is another spec.

Lines are read from a folder of Parquet tables (one ``<table>.parquet`` per
feed, as landed by the file readers in ``unifeed.sources.files``). A line is
identified by ``(delivery_id, line_no)``; retried loads may repeat a line with
identical content.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C

# The common member fields every feed is conformed to, in output order.
MEMBER_FIELDS = [
    "source_member_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "ssn_last4",
    "zip_code",
    "plan_code",
]

Conformer = Callable[[Callable[[str], Column]], dict[str, Column]]


@dataclass(frozen=True)
class FeedSpec:
    """One source system's feed.

    ``fields`` are the raw field names in delivery order; for a JSON feed they
    are the payload keys that are read (others are ignored). ``field_map`` maps
    each common field to its raw field. ``conform`` builds the cleansed common
    columns from a raw-field accessor. ``priority`` ranks sources in
    survivorship (lower wins).
    """

    source_system: str
    table: str
    file_format: str
    line_column: str
    fields: tuple[str, ...]
    field_map: dict[str, str]
    conform: Conformer
    priority: int
    payload_column: str | None = None
    extra_keys: tuple[str, ...] = field(default_factory=tuple)

    @property
    def is_json(self) -> bool:
        return self.payload_column is not None

    @property
    def id_field(self) -> str:
        return self.field_map["source_member_id"]


def _conform_legacy(raw: Callable[[str], Column]) -> dict[str, Column]:
    return {
        "source_member_id": raw("member_id"),
        "first_name": C.clean_name(raw("first_name")),
        "last_name": C.clean_name(raw("last_name")),
        "date_of_birth": C.parse_iso_or_us_date(raw("date_of_birth")),
        "ssn_last4": C.blank_to_null(raw("ssn_last4")),
        "zip_code": C.truncate_zip(raw("zip"), null_as_empty=True),
        "plan_code": raw("plan_code"),
    }


def _conform_partner(raw: Callable[[str], Column]) -> dict[str, Column]:
    return {
        "source_member_id": raw("id"),
        "first_name": C.clean_name(raw("firstName")),
        "last_name": C.clean_name(raw("lastName")),
        "date_of_birth": C.parse_date_strict(raw("dob")),
        "ssn_last4": C.blank_to_null(raw("ssnLast4")),
        "zip_code": C.truncate_zip(raw("zipCode")),
        "plan_code": C.recode_exact(raw("plan"), C.PARTNER_PLAN_CODES),
    }


def _conform_api(raw: Callable[[str], Column]) -> dict[str, Column]:
    return {
        "source_member_id": raw("memberIdentifier"),
        "first_name": C.clean_name(raw("givenName")),
        "last_name": C.clean_name(raw("familyName")),
        "date_of_birth": C.parse_epoch_or_iso_date(raw("birthDate")),
        "ssn_last4": C.blank_to_null(raw("taxIdLast4")),
        "zip_code": C.pad_zip(raw("postal_code")),
        "plan_code": C.recode_patterns(raw("planName"), C.API_PLAN_PATTERNS),
    }


LEGACY = FeedSpec(
    source_system="source_a",
    table="legacy_members",
    file_format="csv",
    line_column="line_no",
    fields=("member_id", "first_name", "last_name", "date_of_birth", "ssn_last4", "zip", "plan_code"),
    field_map={
        "source_member_id": "member_id",
        "first_name": "first_name",
        "last_name": "last_name",
        "date_of_birth": "date_of_birth",
        "ssn_last4": "ssn_last4",
        "zip_code": "zip",
        "plan_code": "plan_code",
    },
    conform=_conform_legacy,
    priority=1,
)

PARTNER = FeedSpec(
    source_system="source_b",
    table="partner_members",
    file_format="json",
    line_column="record_pos",
    fields=("id", "firstName", "lastName", "dob", "ssnLast4", "zipCode", "plan"),
    field_map={
        "source_member_id": "id",
        "first_name": "firstName",
        "last_name": "lastName",
        "date_of_birth": "dob",
        "ssn_last4": "ssnLast4",
        "zip_code": "zipCode",
        "plan_code": "plan",
    },
    conform=_conform_partner,
    priority=3,
    payload_column="payload",
    extra_keys=("updatedAt", "notes"),
)

API = FeedSpec(
    source_system="source_c",
    table="api_members",
    file_format="csv",
    line_column="line_no",
    fields=("memberIdentifier", "givenName", "familyName", "birthDate", "taxIdLast4", "postal_code", "planName"),
    field_map={
        "source_member_id": "memberIdentifier",
        "first_name": "givenName",
        "last_name": "familyName",
        "date_of_birth": "birthDate",
        "ssn_last4": "taxIdLast4",
        "zip_code": "postal_code",
        "plan_code": "planName",
    },
    conform=_conform_api,
    priority=2,
)

# The three member feeds, in landing order.
MEMBER_FEEDS: tuple[FeedSpec, ...] = (LEGACY, PARTNER, API)

DELIVERIES_TABLE = "deliveries"
DQ_LOG_TABLE = "dq_log"


class Tables:
    """A folder of Parquet tables, one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed(self, spec: FeedSpec) -> DataFrame:
        """All delivered rows of a feed, retried copies included."""
        return self.read(spec.table)

    def deliveries(self) -> DataFrame:
        return self.read(DELIVERIES_TABLE)

    def dq_log(self) -> DataFrame:
        return self.read(DQ_LOG_TABLE)


# Consecutive matches of this pattern cover a JSON text up to each number outside its strings.
_UP_TO_NUMBER = r'(\G(?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_HOLDS_NUMBER = r':(?<=[" \t\r\n]:)[ \t\r\n]*-?[0-9]'


def is_json_object(payload: Column) -> Column:
    """Whether a text is one JSON object with nothing before or after it but white space."""
    found = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>")
    one = F.exists(F.array(found), lambda x: (F.size(x) == 1) & x[0].startswith("{"))  # parses once
    return F.coalesce(F.rtrim(payload, F.lit(" \t\r\n")).endswith("}") & one, F.lit(False))


def numbers_as_text(payload: Column) -> Column:
    """The payload with its numbers as strings, which JSON readers leave alone; others they rewrite (1.10 as 1.1)."""
    return F.when(payload.rlike(_HOLDS_NUMBER), F.regexp_replace(payload, _UP_TO_NUMBER, '$1"$2"')).otherwise(payload)


def _as_delivered(payload: Column, name: str) -> Column:
    """A field read with numbers as text; nested values are read again, as they hold numbers of their own."""
    return F.when(F.col(name).startswith("{") | F.col(name).startswith("["), F.get_json_object(payload, f"$.{name}")).otherwise(F.col(name)).alias(name)


def raw_fields(rows: DataFrame, spec: FeedSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Identify each row as ``(delivery_id, line_no)`` and expose the feed's raw fields.

    CSV feeds already hold their fields as columns. For a JSON feed, the fields
    are the payload's top-level keys, read with one ``json_tuple`` parse per row:
    a missing key or JSON null gives NULL, a number gives its JSON text and keys
    are case-sensitive. The payload text is kept as ``payload``; ``carry`` names
    further input columns to keep.
    """
    ident = [F.col("delivery_id"), F.col(spec.line_column).cast("long").alias("line_no"),
             *[F.col(c) for c in carry]]
    if spec.is_json:
        payload = F.col(spec.payload_column)
        read = rows.select(
            *ident,
            payload.alias("payload"),
            F.json_tuple(numbers_as_text(payload), *spec.fields).alias(*spec.fields),
        )
        return read.select("delivery_id", "line_no", *carry, "payload",
                           *[_as_delivered(F.col("payload"), f) for f in spec.fields])
    return rows.select(*ident, *[F.col(f) for f in spec.fields])


def distinct_lines(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per ``(delivery_id, line)``: retried copies are identical, so any copy serves."""
    return rows.dropDuplicates(["delivery_id", spec.line_column])


def raw_payload(spec: FeedSpec) -> Column:
    """The raw record payload: the JSON text as delivered, or the CSV fields as a JSON object.

    CSV fields are written under their own names, with NULLs kept as JSON null.
    """
    if spec.is_json:
        return F.col("payload")
    return F.to_json(F.struct(*[F.col(f) for f in spec.fields]), {"ignoreNullFields": "false"})


def json_object_guard(spec: FeedSpec) -> Column:
    """TRUE for a usable line; fails the job when a JSON payload is not one JSON object."""
    if not spec.is_json:
        return F.lit(True)
    return F.when(
        ~is_json_object(F.col("payload")),
        F.raise_error(F.concat(F.lit("payload is not one JSON object: "), F.col("delivery_id"))),
    ).otherwise(F.lit(True))


def feed_rows_from_raw(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stored raw records of one source turned back into rows shaped like its feed table.

    CSV payloads are JSON objects of the feed's fields (parsed with one
    ``json_tuple``); JSON payloads are the delivered text. Filtering on
    ``source_system`` first lets a raw table partitioned by source read only
    that source's files.
    """
    rows = raw.where(F.col("source_system") == spec.source_system)
    ident = [F.col("delivery_id"), F.col("line_no").cast("long").alias(spec.line_column)]
    if spec.is_json:
        return rows.select(*ident, F.col("raw_payload").alias(spec.payload_column))
    return rows.select(*ident, F.json_tuple("raw_payload", *spec.fields).alias(*spec.fields))
