"""Fuzzy matching of golden members: candidate pairs and transitive clusters.

Candidate pairs share a birth date, have compatible SSNs (equal, or missing on
at least one side) and lower-cased surnames within Levenshtein distance
``max_distance``. The few keys of a usual birth date are compared with each other.
On a date that very many share, keys meet through surname deletion variants instead:
two strings within edit distance
k always share a string obtained by deleting at most k characters from each (a
substitution costs one deletion on each side), so an equi-join on (birth date,
variant) finds every candidate. Each candidate is then verified with Spark's
``levenshtein`` (exact, code points).

Clusters are the connected components of the pair graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.operators.components import connected_components
from unifeed.operators.joins import join_small
from unifeed.operators.store import PERSON_SOURCES, PERSONS, TableStore
from unifeed.operators.survive import GOLDEN_ATTRIBUTES, priority_rank
from unifeed.plans.layers import Layers
from unifeed.plans.pipeline import open_store
from unifeed.session import discard, ensure_checkpoint_dir, written


def deletion_variants(s: Column, k: int) -> Column:
    """All distinct strings made by deleting at most ``k`` (0, 1 or 2) characters of ``s``."""
    if k not in (0, 1, 2):
        raise ValueError("deletion variants are built for k in 0..2")
    def one(t: Column) -> Column:
        # Every string with one character of t removed (positions 1..length).
        return F.transform(F.sequence(F.lit(1), F.length(t)),
                           lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    variants = F.array(s)
    if k >= 1:
        first = F.when(F.length(s) > 0, one(s)).otherwise(F.array())
        variants = F.concat(variants, first)
        if k >= 2:
            second = F.flatten(F.transform(first, lambda t: F.when(F.length(t) > 0, one(t)).otherwise(F.array())))
            variants = F.concat(variants, second)
    return F.array_distinct(variants)


# A birth date with more keys than this is not compared key by key.
TOGETHER = 10_000


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _variant_pairs(a: DataFrame, b: DataFrame, group: list[str], max_distance: int) -> DataFrame:
    """Pairs of different keys that meet on ``group`` within ``max_distance``.

    In groups of more than ``TOGETHER`` keys they must share a surname deletion variant as well. That makes tens
    of rows per key, so the others go without. The planner's size estimate after explode is far too low to be
    trusted for a broadcast, so the joins are pinned to shuffle joins. The distance is checked before repeated
    meetings of a pair are shuffled away.
    """
    large = F.broadcast(b.groupBy(*group).count().where(F.col("count") > TOGETHER).select(*group))

    def meet(how: str, variants: list[Column], keys: list[str]) -> DataFrame:
        side = lambda df, prefix: _prefixed(df.join(large, group, how).select("*", *variants), prefix).hint("shuffle_merge")
        on = F.col("a_match_key") < F.col("b_match_key") if a is b else F.col("a_match_key") != F.col("b_match_key")
        for c in keys:
            on = on & (F.col(f"a_{c}") == F.col(f"b_{c}"))
        return side(a, "a_").join(side(b, "b_"), on & (F.abs(F.length("a_surname") - F.length("b_surname")) <= max_distance))
    variant = F.explode(deletion_variants(F.col("surname"), max_distance)).alias("variant")
    met = meet("left_anti", [], group).unionByName(meet("left_semi", [variant], [*group, "variant"]), allowMissingColumns=True)
    met = met.withColumn("distance", F.levenshtein("a_surname", "b_surname", max_distance).cast("long"))
    ordered = F.col("a_match_key") < F.col("b_match_key")
    pick = lambda c: (F.when(ordered, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")),
                      F.when(ordered, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")))
    (key_a, key_b), (name_a, name_b) = pick("match_key"), pick("first_name")
    return met.where(F.col("distance") >= 0).select(
        key_a.alias("key_a"), key_b.alias("key_b"), "distance",
        name_a.alias("first_name_a"), name_b.alias("first_name_b"))


def fuzzy_pairs(golden: DataFrame, max_distance: int = 2) -> DataFrame:
    """Unordered pairs of golden keys (key_a < key_b) that are likely one person, with their distance.

    * Both SSNs present: they must be equal. Keys alone with their birth date
      and SSN can have no partner and are left out first.
    * An SSN missing on one side: SSN-less keys meet every key of their birth
      date; the other side is first cut to birth dates that have SSN-less keys.
    """
    g = written(golden.select("match_key", "date_of_birth", "ssn_last4", "first_name",
                              F.lower("last_name").alias("surname")), "names")
    same = ["date_of_birth", "ssn_last4"]
    shared = g.where(F.col("ssn_last4").isNotNull()).groupBy(*same).count().where("count > 1")
    with_ssn = g.join(shared.select(*same), same, "left_semi")
    without = g.where(F.col("ssn_last4").isNull())
    partners = g.join(without.select("date_of_birth").distinct(), "date_of_birth", "left_semi")
    pairs = _variant_pairs(with_ssn, with_ssn, same, max_distance).unionByName(
        _variant_pairs(without, partners, ["date_of_birth"], max_distance))
    return pairs.dropDuplicates(["key_a", "key_b"])


def fuzzy_candidate_pairs(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of golden members likely to be one person despite different keys."""
    return fuzzy_pairs(Layers(spark, tables_dir).golden, max_distance)


def linked_keys(golden: DataFrame, max_distance: int = 2) -> DataFrame:
    """The golden keys in any candidate pair, with ``cluster_key``, the smallest key that pairs connect them to, and ``cluster_size``.

    Few keys are in a pair, so this table is joined to the golden rows without shuffling those.
    """
    pairs = fuzzy_pairs(golden, max_distance).select(F.col("key_a").alias("src"), F.col("key_b").alias("dst"))
    labels = connected_components(pairs).select(F.col("v").alias("match_key"), F.col("label").alias("cluster_key"))
    sizes = labels.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("cluster_size"))
    return written(labels.join(sizes, "cluster_key"), "clusters")


def with_clusters(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """Rows with the cluster of their ``match_key``; a key that is not ``linked`` is a cluster of its own."""
    return join_small(rows, linked, "match_key", "left").withColumn("cluster_key", F.coalesce("cluster_key", "match_key")).withColumn(
        "cluster_size", F.coalesce("cluster_size", F.lit(1).cast("long")))


def fuzzy_member_clusters(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Every golden member with its cluster (smallest key of its component) and the cluster's size."""
    golden = Layers(spark, tables_dir).golden_with_ids
    return with_clusters(golden, linked_keys(golden, max_distance)).select("match_key", "golden_id", "cluster_key", "cluster_size")


def merge_persons(store: TableStore, layers: Layers, max_distance: int = 2) -> None:
    """Write one row per cluster with the values of its best record, and the cluster of every source record.

    The best record of a cluster is the best of its keys' winners, so staged rows are read for the crosswalk
    only. More than one of ``ssn_values`` means that a record without SSN joined people who may differ.
    A key alone in its cluster is a person as it is; only the others are grouped.
    """
    staged, golden = layers.written_golden()
    linked = linked_keys(golden, max_distance)
    winner = F.struct(priority_rank(layers.priorities, "winner_source"), "winner_source", "winner_member_id", *GOLDEN_ATTRIBUTES)
    merged = join_small(golden, linked, "match_key").groupBy("cluster_key").agg(
        F.min(winner).alias("best"), F.count("*").alias("merged_keys"), F.sum("source_count").alias("source_count"),
        F.count_distinct("ssn_last4").alias("ssn_values"))
    alone = join_small(golden, linked, "match_key", "left_anti").select(
        F.col("match_key").alias("cluster_key"), winner.alias("best"), F.lit(1).cast("long").alias("merged_keys"), "source_count",
        F.col("ssn_last4").isNotNull().cast("long").alias("ssn_values"))
    persons = alone.unionByName(merged)
    sources = with_clusters(staged.select("match_key", "source_system", "source_member_id"), linked).drop("cluster_size")
    version = store.snapshot().version + 1
    store.write(PERSONS, persons.select("*", *[F.col(f"best.{a}").alias(a) for a in GOLDEN_ATTRIBUTES]), version)
    store.write(PERSON_SOURCES, sources, version)
    store.commit(version, "refresh", [PERSONS.name, PERSON_SOURCES.name], layers.run_ts)
    discard(staged, golden, linked)


def merge_fuzzy_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One surviving record per person, after merging fuzzily matched members; a crosswalk is written alongside."""
    store = open_store(spark, purpose="persons")
    ensure_checkpoint_dir(spark)
    merge_persons(store, Layers(spark, tables_dir))
    return store.read(PERSONS)
