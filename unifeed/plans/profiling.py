"""Feed profiling: conformed feeds, value profiles and shape checks before staging.

All profiles work on distinct lines ``(delivery_id, line_no)`` so a retried
load counts once. Profiles of distinct raw values group by the raw text and
count lines with partial aggregation, so a placeholder value carried by a large
share of lines still shuffles one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C
from unifeed.operators.conform import CONFORMED_COLUMNS
from unifeed.plans.layers import Layers
from unifeed.sources.feeds import (API, LEGACY, MEMBER_FEEDS, MEMBER_FIELDS, PARTNER, FeedSpec, distinct_lines,
                                   is_json_object, raw_fields)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lines(L: Layers, spec: FeedSpec) -> DataFrame:
    """Distinct lines of a feed with its raw fields exposed (partner payload keys parsed)."""
    return raw_fields(distinct_lines(L.feed_rows(spec), spec), spec)


# -- conformed feeds ---------------------------------------------------------------------------


def _conform(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return Layers(spark, tables_dir).conformed_distinct(spec).select(*CONFORMED_COLUMNS)


def conform_legacy_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct legacy line in the common typed schema (nothing dropped)."""
    return _conform(spark, tables_dir, LEGACY)


def conform_partner_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct partner record in the common typed schema."""
    return _conform(spark, tables_dir, PARTNER)


def conform_api_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct API line in the common typed schema."""
    return _conform(spark, tables_dir, API)


# -- value profiles -----------------------------------------------------------------------------


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw name text with its cleansed form and how often it occurs."""
    L = Layers(spark, tables_dir)
    frames = []
    for spec in MEMBER_FEEDS:
        lines = _lines(L, spec)
        names = [spec.field_map["first_name"], spec.field_map["last_name"]]
        frames.append(lines.select(F.explode(F.array(*[F.col(n) for n in names])).alias("raw_name")))
    counted = _union(frames).where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(
        F.count(F.lit(1)).alias("occurrences"))
    clean = C.clean_name("raw_name")
    return counted.select("raw_name", clean.alias("clean_name"), "occurrences",
                          (clean != F.col("raw_name")).alias("changed"))


def _birth_date_paths(spec: FeedSpec, raw: Column) -> tuple[Column, Column]:
    """(birth_date, path) of a raw birth-date text under a feed's rule; 'invalid' where the load would fail."""
    iso_shape = raw.rlike(C.ISO_DATE_SHAPE)
    iso = F.try_to_date(raw, "yyyy-MM-dd")
    if spec is LEGACY:
        us_shape = raw.rlike(C.US_DATE_SHAPE)
        us = F.try_to_date(raw, "MM/dd/yyyy")
        date = F.when(iso_shape, iso).when(us_shape, us)
        path = (F.when(iso_shape, F.when(iso.isNotNull(), "iso").otherwise("invalid"))
                .when(us_shape, F.when(us.isNotNull(), "us").otherwise("invalid"))
                .otherwise("none"))
        return date, path
    if spec is PARTNER:
        ok = iso_shape & iso.isNotNull()
        date = F.when(ok, iso)
        path = F.when(raw.isNull(), "none").when(ok, "iso").otherwise("invalid")
        return date, path
    digits = raw.rlike(C.DIGITS_SHAPE)
    days = F.floor(raw.try_cast("bigint") / F.lit(C.SECONDS_PER_DAY)).try_cast("int")
    epoch = F.date_from_unix_date(days)
    date = F.when(digits, epoch).when(iso_shape, iso)
    path = (F.when(digits, F.when(epoch.isNotNull(), "epoch").otherwise("invalid"))
            .when(iso_shape, F.when(iso.isNotNull(), "iso").otherwise("invalid"))
            .otherwise("none"))
    return date, path


def _value_profile(L: Layers, field: str, out_name: str) -> DataFrame:
    """Lines per (source, raw value of a common field), NULL as its own group."""
    frames = []
    for spec in MEMBER_FEEDS:
        raw = spec.field_map[field]
        frames.append(_lines(L, spec).select(F.lit(spec.source_system).alias("source_system"),
                                              F.col(raw).alias(out_name)))
    return _union(frames).groupBy("source_system", out_name).agg(F.count(F.lit(1)).alias("lines"))


def _by_source(per_source: dict[str, F.Column]) -> F.Column:
    """One expression choosing each row's per-source expression by its source_system."""
    out = None
    for source, expr in per_source.items():
        cond = F.col("source_system") == source
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return out


def parse_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw birth-date text per source with its parsed date and parse path."""
    L = Layers(spark, tables_dir)
    prof = _value_profile(L, "date_of_birth", "raw_text")
    parsed = {s.source_system: _birth_date_paths(s, F.col("raw_text")) for s in MEMBER_FEEDS}
    return prof.select(
        "source_system", "raw_text",
        _by_source({k: v[0] for k, v in parsed.items()}).alias("birth_date"),
        _by_source({k: v[1] for k, v in parsed.items()}).alias("path"),
        "lines")


def normalize_zip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw ZIP text per source with its normalized ZIP and whether it is five digits."""
    L = Layers(spark, tables_dir)
    prof = _value_profile(L, "zip_code", "raw_zip")
    raw = F.col("raw_zip")
    zip_code = _by_source({s.source_system: s.conform(lambda name: raw)["zip_code"] for s in MEMBER_FEEDS})
    valid = F.when(zip_code.isNotNull(), zip_code.rlike(C.FIVE_DIGITS))
    return prof.select("source_system", "raw_zip", zip_code.alias("zip_code"), valid.alias("valid"), "lines")


def normalize_plan_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw plan value per source with its recoded plan code and whether it is known."""
    L = Layers(spark, tables_dir)
    prof = _value_profile(L, "plan_code", "raw_plan")
    raw = F.col("raw_plan")
    code = _by_source({s.source_system: s.conform(lambda name: raw)["plan_code"] for s in MEMBER_FEEDS})
    known = F.when(code.isNotNull(), code.isin(C.KNOWN_PLAN_CODES))
    return prof.select("source_system", "raw_plan", code.alias("plan_code"), known.alias("known"), "lines")


# -- JSON payloads --------------------------------------------------------------------------------

# Variant parsing keeps the last value of a key repeated within one object.
_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _as_map(v: str) -> Column:
    """Top-level entries of a JSON object variant as a map (NULL for anything else)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _variant_kind(v: Column) -> Column:
    """'string', 'number', 'null' or 'other' for a variant value."""
    t = F.schema_of_variant(v)
    return (F.when(t == "STRING", "string")
            .when(t == "VOID", "null")
            .when(t.rlike(r"\A(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)\z"), "number")
            .otherwise("other"))


def _payload_entries(spark: SparkSession, L: Layers) -> DataFrame:
    """One row per (line, top-level key) of partner payloads that are JSON objects, with the value's kind."""
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    lines = distinct_lines(L.feed_rows(PARTNER), PARTNER).select(
        "delivery_id", F.col(PARTNER.line_column).alias("line_no"),
        F.when(is_json_object(F.col(PARTNER.payload_column)), F.try_parse_json(PARTNER.payload_column)).alias("v"))
    objects = lines.where(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"))
    entries = objects.select("delivery_id", "line_no", F.explode(_as_map("v")).alias("key", "value"))
    return entries.select("delivery_id", "line_no", F.col("key").alias("key_name"),
                          _variant_kind(F.col("value")).alias("kind"))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level partner payload keys with how often each holds a string, number, null or other value."""
    L = Layers(spark, tables_dir)
    e = _payload_entries(spark, L)
    return e.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "string").alias("string_values"),
        F.count_if(F.col("kind") == "number").alias("number_values"),
        F.count_if(F.col("kind") == "null").alias("null_values"),
        F.count_if(F.col("kind") == "other").alias("other_values"),
    )


def validate_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape issues per delivery: short CSV lines, non-object payloads, missing, null, non-string and unexpected keys."""
    L = Layers(spark, tables_dir)
    frames = []
    for spec in (LEGACY, API):
        lines = distinct_lines(L.feed_rows(spec), spec)
        short = reduce(lambda a, b: a | b, [F.col(f).isNull() for f in spec.fields])
        frames.append(lines.where(short).select(
            "delivery_id", F.lit(spec.source_system).alias("source_system"), F.lit("short_line").alias("issue"),
            F.col(spec.line_column).alias("line_no")))
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    plines = distinct_lines(L.feed_rows(PARTNER), PARTNER).select(
        "delivery_id", F.col(PARTNER.line_column).alias("line_no"),
        F.when(is_json_object(F.col(PARTNER.payload_column)), F.try_parse_json(PARTNER.payload_column)).alias("v"))
    is_obj = F.col("v").isNotNull() & F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    src = F.lit(PARTNER.source_system).alias("source_system")
    frames.append(plines.where(~is_obj).select("delivery_id", src, F.lit("not_json_object").alias("issue"), "line_no"))
    objs = plines.where(is_obj)
    checks = []
    for k in PARTNER.fields:
        val = F.try_variant_get("v", f"$['{k}']", "variant")
        kind = _variant_kind(val)
        issue = (F.when(val.isNull(), F.lit(f"missing_key:{k}"))
                 .when(kind == "null", F.lit(f"null_value:{k}"))
                 .when(kind != "string", F.lit(f"non_string_value:{k}")))
        checks.append(issue)
    per_line = objs.select("delivery_id", "line_no", F.explode(F.array(*checks)).alias("issue")).where(
        F.col("issue").isNotNull())
    frames.append(per_line.select("delivery_id", src, "issue", "line_no"))
    allowed = list(PARTNER.fields) + list(PARTNER.extra_keys)
    keys = objs.select("delivery_id", "line_no", F.explode(_as_map("v")).alias("key", "value"))
    frames.append(keys.where(~F.col("key").isin(allowed)).select(
        "delivery_id", src, F.concat(F.lit("unexpected_key:"), F.col("key")).alias("issue"), "line_no"))
    issues = _union(frames)
    return issues.groupBy("delivery_id", "source_system", "issue").agg(
        F.count_distinct("line_no").alias("lines"))


# -- completeness and formats ---------------------------------------------------------------------

_BLANK = r"\A[ \t\r\n]+\z"


def profile_feed_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and common field: lines, NULL, empty and blank raw values (before cleansing)."""
    L = Layers(spark, tables_dir)
    frames = []
    for spec in MEMBER_FEEDS:
        lines = _lines(L, spec)
        items = [F.struct(F.lit(field).alias("field"), F.col(spec.field_map[field]).alias("raw"))
                 for field in MEMBER_FIELDS]
        frames.append(lines.select(F.lit(spec.source_system).alias("source_system"),
                                   F.explode(F.array(*items)).alias("x")))
    allf = _union(frames)
    raw = F.col("x.raw")
    return allf.groupBy("source_system", F.col("x.field").alias("field")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(raw.isNull()).alias("null_values"),
        F.count_if(raw == "").alias("empty_values"),
        F.count_if(raw.rlike(_BLANK)).alias("blank_values"),
    )


FORMAT_CHECKS = {
    "ssn_four_digits": lambda: F.col("ssn_last4").isNotNull() & ~F.col("ssn_last4").rlike(C.FOUR_DIGITS),
    "zip_five_digits": lambda: F.col("zip_code").isNotNull() & ~F.col("zip_code").rlike(C.FIVE_DIGITS),
    "first_name_trimmed": lambda: F.col("first_name") != F.trim("first_name"),
    "last_name_trimmed": lambda: F.col("last_name") != F.trim("last_name"),
    "last_name_mixed_case": lambda: (F.col("last_name") == F.upper("last_name"))
    | (F.col("last_name") == F.lower("last_name")),
    "plan_known": lambda: F.col("plan_code").isNotNull() & ~F.col("plan_code").isin(C.KNOWN_PLAN_CODES),
}


def format_check_counts(conformed: DataFrame) -> DataFrame:
    """Per source and check: conformed rows and rows failing the check (NULL passes)."""
    items = [F.struct(F.lit(name).alias("check_name"), F.coalesce(pred(), F.lit(False)).alias("bad"))
             for name, pred in FORMAT_CHECKS.items()]
    exploded = conformed.select("source_system", F.explode(F.array(*items)).alias("x"))
    return exploded.groupBy("source_system", F.col("x.check_name").alias("check_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("x.bad").alias("violations"))


def check_feed_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged-layer format and domain rules applied to each source's conformed lines."""
    L = Layers(spark, tables_dir)
    conformed = _union([L.conformed_distinct(spec) for spec in MEMBER_FEEDS])
    return format_check_counts(conformed)
