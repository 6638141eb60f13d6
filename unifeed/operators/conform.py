"""Conform feed lines to the common typed member schema.

``conform_lines`` maps one feed's lines to ``CONFORMED_COLUMNS`` with that
feed's cleansing rules; ``union_feeds`` stacks several conformed feeds. Both are
narrow transformations: no shuffle, one JSON parse per partner line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C
from unifeed.sources.feeds import MEMBER_FIELDS, FeedSpec, json_object_guard, raw_fields

IDENTITY_COLUMNS = ["delivery_id", "line_no", "source_system"]
CONFORMED_COLUMNS = ["delivery_id", "line_no", "source_system", *MEMBER_FIELDS]


def conform_lines(rows: DataFrame, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
    """Conform every row of a feed (no row is dropped).

    ``keep`` lists extra raw columns to carry along (for example ``payload`` or a
    raw field needed by a report). A JSON payload that is not one JSON object
    fails the job.
    """
    carry = tuple(k for k in (keep or []) if k in rows.columns and k not in spec.fields
                  and k not in ("delivery_id", spec.line_column, "payload"))
    fields = raw_fields(rows, spec, carry)
    if spec.is_json:
        fields = fields.where(json_object_guard(spec))
    conformed = spec.conform(F.col)
    extra = [F.col(k) for k in (keep or [])]
    out = fields.select(
        F.col("delivery_id"),
        F.col("line_no"),
        F.lit(spec.source_system).alias("source_system"),
        *[conformed[name].alias(name) for name in MEMBER_FIELDS],
        *extra,
    )
    return out


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Stack conformed feeds, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def is_stageable() -> F.Column:
    """A line reaches the staged layer only with a birth date and non-empty names."""
    return (
        F.col("date_of_birth").isNotNull()
        & C.is_populated("first_name")
        & C.is_populated("last_name")
    )


def with_match_key(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "match_key", C.match_key("last_name", "date_of_birth", "ssn_last4")
    )
