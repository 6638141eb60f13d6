"""Declared constraints of the staged, golden and lineage tables, checked before writing.

Parquet accepts any value, so the constraints a database would enforce on
insert are counted here instead: NOT NULL, maximum lengths and CHECKs in one
aggregate per table, each unique key with a grouped count, and the lineage
foreign key with an anti-join, all unioned into a single job. A write goes ahead
only when every count is zero.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableContract:
    """Constraints of one table. ``columns`` maps declared names to DataFrame columns."""

    table_name: str
    not_null: tuple[str, ...]
    max_length: dict[str, int]
    unique: tuple[tuple[str, ...], ...]
    checks: dict[str, str] = field(default_factory=dict)  # name -> SQL condition a row must meet
    columns: dict[str, str] = field(default_factory=dict)

    def col(self, name: str) -> str:
        return self.columns.get(name, name)


STAGED_CONTRACT = TableContract(
    table_name="members_staged",
    not_null=("id", "source_system", "source_member_id", "first_name", "last_name",
              "date_of_birth", "match_key", "staged_at"),
    max_length={"source_system": 20, "source_member_id": 50, "first_name": 100, "last_name": 100,
                "ssn_last4": 4, "zip_code": 10, "plan_code": 20, "match_key": 200},
    unique=(("id",), ("source_system", "source_member_id")),
    columns={"id": "staged_id"},
)

GOLDEN_CONTRACT = TableContract(
    table_name="members_golden",
    not_null=("golden_id", "match_key", "first_name", "last_name", "date_of_birth",
              "source_count", "first_seen", "last_seen", "created_at"),
    max_length={"match_key": 200, "first_name": 100, "last_name": 100, "ssn_last4": 4,
                "zip_code": 10, "plan_code": 20},
    unique=(("golden_id",), ("match_key",)),
    checks={"source_count": "source_count >= 1"},
)

LINEAGE_CONTRACT = TableContract(
    table_name="member_sources",
    not_null=("golden_id", "source_system", "source_member_id", "linked_at"),
    max_length={"source_system": 20, "source_member_id": 50},
    unique=(("golden_id", "source_system", "source_member_id"),),
)


class ContractViolation(Exception):
    """Raised when a layer breaks a declared constraint; nothing has been written."""


def constraint_names(contract: TableContract) -> list[str]:
    """Constraint names of a table, in declared order."""
    return ([f"not_null:{c}" for c in contract.not_null]
            + [f"max_length:{c}" for c in contract.max_length]
            + [f"check:{c}" for c in contract.checks]
            + [f"unique:{','.join(k)}" for k in contract.unique])


def violation_frames(df: DataFrame, contract: TableContract, unique: bool = True) -> list[DataFrame]:
    """DataFrames of (table_name, constraint_name, n) whose n sum to each constraint's violations.

    Row-level constraints are counted in one aggregate and exploded to one row
    per constraint; each unique key contributes one row per duplicated group.
    """
    table = F.lit(contract.table_name).alias("table_name")
    counts = []
    for c in contract.not_null:
        counts.append((f"not_null:{c}", F.count_if(F.col(contract.col(c)).isNull())))
    for c, n in contract.max_length.items():
        counts.append((f"max_length:{c}", F.count_if(F.char_length(F.col(contract.col(c))) > n)))
    for c, cond in contract.checks.items():
        counts.append((f"check:{c}", F.count_if(~F.coalesce(F.expr(cond), F.lit(True)))))
    frames = []
    if counts:
        agg = df.agg(F.array(*[F.struct(F.lit(name).alias("constraint_name"), expr.cast("long").alias("n"))
                               for name, expr in counts]).alias("c"))
        frames.append(agg.select(F.explode("c").alias("x")).select(table, "x.constraint_name", "x.n"))
    for key in (contract.unique if unique else ()):
        cols = [contract.col(k) for k in key]
        dup = df.groupBy(*cols).count().where(F.col("count") > 1)
        frames.append(dup.select(table, F.lit(f"unique:{','.join(key)}").alias("constraint_name"),
                                 F.lit(1).cast("long").alias("n")))
    return frames


# Keys that the writing jobs produce unique by construction (a window or grouping on exactly that
# key, or ids numbered in one pass). ``contract_report(..., full=False)`` skips re-checking them,
# which saves one shuffle of each key per write; ``full=True`` checks every declared constraint.
UNIQUE_BY_CONSTRUCTION = {
    ("members_staged", "unique:id"),
    ("members_staged", "unique:source_system,source_member_id"),
    ("members_golden", "unique:golden_id"),
    ("member_sources", "unique:golden_id,source_system,source_member_id"),
}


def contract_report(spark: SparkSession, staged: DataFrame | None, golden: DataFrame | None,
                    lineage: DataFrame | None, full: bool = True) -> DataFrame:
    """One row per checked constraint: table_name, constraint_name, violations, passed.

    All constraints of the given tables are evaluated in one Spark job; only one
    row per violated constraint reaches the driver. With ``full=False`` the
    uniqueness of keys that are unique by construction is not re-checked.
    """
    frames: list[DataFrame] = []
    names: list[tuple[str, str]] = []
    for df, contract in ((staged, STAGED_CONTRACT), (golden, GOLDEN_CONTRACT), (lineage, LINEAGE_CONTRACT)):
        if df is None:
            continue
        keep = [(contract.table_name, n) for n in constraint_names(contract)
                if full or (contract.table_name, n) not in UNIQUE_BY_CONSTRUCTION]
        frames += violation_frames(df, contract, unique=False)
        for key in contract.unique:
            name = f"unique:{','.join(key)}"
            if (contract.table_name, name) in keep:
                cols = [contract.col(k) for k in key]
                dup = df.groupBy(*cols).count().where(F.col("count") > 1)
                frames.append(dup.select(F.lit(contract.table_name).alias("table_name"),
                                         F.lit(name).alias("constraint_name"), F.lit(1).cast("long").alias("n")))
        names += keep
    if lineage is not None and golden is not None:
        # Links are counted per golden_id first, so a key with many links is one row in the anti-join.
        per_id = lineage.groupBy("golden_id").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_id.join(golden.select("golden_id").distinct(), "golden_id", "left_anti")
        frames.append(orphans.select(F.lit(LINEAGE_CONTRACT.table_name).alias("table_name"),
                                     F.lit("foreign_key:golden_id").alias("constraint_name"), "n"))
        names.append((LINEAGE_CONTRACT.table_name, "foreign_key:golden_id"))
    found = {}
    if frames:
        totals = union_all(frames).groupBy("table_name", "constraint_name").agg(F.sum("n").alias("v"))
        found = {(r["table_name"], r["constraint_name"]): int(r["v"] or 0)
                 for r in totals.where(F.col("v") > 0).collect()}
    rows = [(t, c, found.get((t, c), 0), found.get((t, c), 0) == 0) for t, c in names]
    schema = "table_name string, constraint_name string, violations bigint, passed boolean"
    return spark.createDataFrame(rows, schema)


def require(report: DataFrame) -> None:
    """Raise ``ContractViolation`` naming every broken constraint of a report."""
    broken = report.where(~F.col("passed")).collect()
    if broken:
        detail = ", ".join(f"{r['table_name']}.{r['constraint_name']}={r['violations']}" for r in broken)
        raise ContractViolation(f"layer constraints broken: {detail}")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
