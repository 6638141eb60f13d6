"""Declarative data-quality rules and a suite runner.

A ``Rule`` names a check over one table of a dict of DataFrames. Row-level rules
are a boolean ``Column`` that flags violating rows; all row-level rules of one
table are counted together in a single aggregate (one scan per table). Set-level
rules (duplicate keys, orphans, unknown codes) are a function returning their
violations. Samples (up to five violations, ordered by their key) are taken only
for failing rules, with ``orderBy(...).limit(5)``, which keeps a bounded heap per
partition; violations are never collected whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Finder = Callable[[dict[str, DataFrame]], DataFrame]

SAMPLE_SIZE = 5
RESULT_SCHEMA = ("rule_order int, test_name string, category string, schema_name string, table_name string, "
                 "passed boolean, failed_row_count bigint, failure_sample string")


@dataclass(frozen=True)
class Rule:
    """A data-quality rule.

    Exactly one of ``predicate`` (row-level) and ``find`` (set-level) is given.
    ``key_columns`` name a violation (joined with '|' as its ``row_key``);
    ``sample_columns`` are the columns shown in failure samples. A rule passes
    when its violation count equals ``expected``.
    """

    name: str
    category: str
    schema_name: str
    table_name: str
    table: str
    key_columns: tuple[str, ...]
    sample_columns: tuple[str, ...]
    predicate: Callable[[], Column] | None = None
    find: Finder | None = None
    expected: int = 0
    extra: dict = field(default_factory=dict)

    def violations(self, tables: dict[str, DataFrame]) -> DataFrame:
        if self.predicate is not None:
            return tables[self.table].where(self.predicate())
        return self.find(tables)


def row_key(columns) -> Column:
    """Key parts as text joined by '|', a NULL part written 'null'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])


# -- checks -------------------------------------------------------------------------------


def unique(table: str, keys: tuple[str, ...]) -> Finder:
    """One violation per key group occurring more than once (with its count)."""
    def find(tables):
        return tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    return find


def not_null(column: str) -> Callable[[], Column]:
    return lambda: F.col(column).isNull()


def populated(column: str) -> Callable[[], Column]:
    """Violates when NULL or empty; spaces alone pass."""
    return lambda: F.coalesce(F.col(column), F.lit("")) == ""


def references(table: str, key: str, parent: str, parent_key: str | None = None) -> Finder:
    """Rows whose key has no partner in the parent table (a NULL key is an orphan)."""
    def find(tables):
        p = tables[parent].select(F.col(parent_key or key).alias(key)).distinct()
        return tables[table].join(p, key, "left_anti")
    return find


def in_set(table: str, column: str, values: list[str]) -> Finder:
    """One violation per distinct value outside ``values``; NULL passes."""
    def find(tables):
        c = F.col(column)
        return tables[table].where(c.isNotNull() & ~c.isin(values)).select(column).distinct()
    return find


def in_range(column: str, low=None, high=None) -> Callable[[], Column]:
    """Inclusive bounds, either optional; NULL passes."""
    def pred():
        c = F.col(column)
        cond = F.lit(False)
        if low is not None:
            cond = cond | (c < F.lit(low))
        if high is not None:
            cond = cond | (c > F.lit(high))
        return F.coalesce(cond, F.lit(False))
    return pred


def matches(column: str, pattern: str) -> Callable[[], Column]:
    """Violates when non-NULL and not matching the whole-value pattern ('' fails)."""
    return lambda: F.col(column).isNotNull() & ~F.col(column).rlike(pattern)


def trimmed(column: str) -> Callable[[], Column]:
    return lambda: F.coalesce(F.col(column) != F.trim(F.col(column)), F.lit(False))


def mixed_case(column: str) -> Callable[[], Column]:
    """Violates when the value equals its upper-case or its lower-case form."""
    def pred():
        c = F.col(column)
        return F.coalesce((c == F.upper(c)) | (c == F.lower(c)), F.lit(False))
    return pred


# -- running --------------------------------------------------------------------------------


def count_violations(rules: list[Rule], tables: dict[str, DataFrame]) -> dict[str, int]:
    """Violation count per rule: one aggregate per table for row-level rules, one count per set rule."""
    counts: dict[str, int] = {}
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.predicate is not None:
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        row = tables[table].agg(*[F.count_if(r.predicate()).alias(f"c{i}") for i, r in enumerate(rs)]).first()
        for i, r in enumerate(rs):
            counts[r.name] = int(row[f"c{i}"] or 0)
    set_rules = [r for r in rules if r.find is not None]
    if set_rules:
        tagged = [r.find(tables).select(F.lit(r.name).alias("test_name")) for r in set_rules]
        allv = reduce(lambda a, b: a.unionByName(b), tagged)
        found = {row["test_name"]: row["n"] for row in
                 allv.groupBy("test_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        for r in set_rules:
            counts[r.name] = int(found.get(r.name, 0))
    return counts


def samples(rules: list[Rule], tables: dict[str, DataFrame], size: int = SAMPLE_SIZE) -> dict[str, str]:
    """JSON array of up to ``size`` violations per given rule, ordered by their key; dates as ISO text."""
    frames = []
    for r in rules:
        v = r.violations(tables).select(
            row_key(r.key_columns).alias("_k"),
            F.to_json(F.struct(*[F.col(c) for c in r.sample_columns]), {"ignoreNullFields": "false"}).alias("_j"),
        ).orderBy("_k", "_j").limit(size)
        frames.append(v.withColumn("test_name", F.lit(r.name)))
    if not frames:
        return {}
    allv = reduce(lambda a, b: a.unionByName(b), frames)
    agg = allv.groupBy("test_name").agg(F.array_sort(F.collect_list(F.struct("_k", "_j"))).alias("s"))
    out = agg.select("test_name", F.concat(F.lit("["), F.array_join(F.transform("s", lambda x: x["_j"]), ","),
                                          F.lit("]")).alias("sample")).collect()
    return {row["test_name"]: row["sample"] for row in out}


def run_rules(spark: SparkSession, rules: list[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate every rule; one result row per rule, in rule order.

    Columns: test_name, category, schema_name, table_name, passed,
    failed_row_count, failure_sample (NULL when there are no violations).
    """
    counts = count_violations(rules, tables)
    failing = [r for r in rules if counts[r.name] > 0]
    sample = samples(rules=failing, tables=tables)
    rows = [(i, r.name, r.category, r.schema_name, r.table_name, counts[r.name] == r.expected,
             counts[r.name], sample.get(r.name)) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def violation_rows(rules: list[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule: test_name, category, table_name, row_key."""
    frames = [
        r.violations(tables).select(
            F.lit(r.name).alias("test_name"), F.lit(r.category).alias("category"),
            F.lit(r.table_name).alias("table_name"), row_key(r.key_columns).alias("row_key"))
        for r in rules
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


class DataQualityError(Exception):
    """Raised after logging when some rule's violation count differs from its expected count."""
