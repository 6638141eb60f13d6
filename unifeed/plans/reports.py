"""Reports over the layers of a full refresh.

Each report is a DataFrame over ``Layers`` (nothing is written). Grouped
counts aggregate partially before their shuffle; per-key distinct sets are
bounded by the number of sources; top-n reports use ``orderBy(...).limit(n)``,
which Spark runs as a per-partition bounded heap rather than a full sort.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unifeed.functions.numbers import ratio
from unifeed.functions import cleanse as C
from unifeed.operators.ids import number_rows
from unifeed.operators.survive import GOLDEN_ATTRIBUTES, crosswalk, golden_rows
from unifeed.plans.layers import Layers
from unifeed.session import ensure_checkpoint_dir
from unifeed.sources.feeds import API, distinct_lines

PLACEHOLDER_KEY = "unknown|1900-01-01|unknown"


def _links(layers: Layers) -> DataFrame:
    """Lineage links without ids: each staged row joined to its golden row's key."""
    return layers.staged.select("match_key", "source_system").join(
        layers.golden.select("match_key"), "match_key")


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per layer and source; golden rows are counted by their winner's source."""
    L = Layers(spark, tables_dir)
    parts = [
        L.raw.groupBy("source_system").count().withColumn("layer", F.lit("bronze")),
        L.staged.groupBy("source_system").count().withColumn("layer", F.lit("silver")),
        L.golden.groupBy(F.col("winner_source").alias("source_system")).count().withColumn("layer", F.lit("gold")),
        _links(L).groupBy("source_system").count().withColumn("layer", F.lit("lineage")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "source_system", F.col("count").alias("rows")).where(F.col("rows") > 0)


def entity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows, exact distinct match keys and golden rows (which must be equal to the keys).

    Staged and golden keys are stacked and counted in one aggregate.
    """
    L = Layers(spark, tables_dir)
    both = L.staged.select("match_key", F.lit(True).alias("_staged")).unionByName(
        L.golden.select("match_key", F.lit(False).alias("_staged")))
    return both.agg(
        F.count_if("_staged").alias("staged_rows"),
        F.count_distinct(F.when(F.col("_staged"), F.col("match_key"))).alias("distinct_keys"),
        F.count_if(~F.col("_staged")).alias("gold_rows"))


def reduction_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per golden record, rounded half up to 2 decimals (NULL with no golden rows)."""
    L = Layers(spark, tables_dir)
    both = L.raw.select(F.lit(True).alias("_raw")).unionByName(L.golden.select(F.lit(False).alias("_raw")))
    out = both.agg(F.count_if("_raw").alias("bronze_rows"), F.count_if(~F.col("_raw")).alias("gold_rows"))
    return out.withColumn("ratio", ratio("bronze_rows", "gold_rows"))


def entity_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden rows and their staged rows per source_count."""
    L = Layers(spark, tables_dir)
    return L.golden.groupBy("source_count").agg(F.count(F.lit(1)).alias("golden_rows")).withColumn(
        "staged_rows", F.col("source_count") * F.col("golden_rows"))


def winners_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: golden records won, staged rows supplied, persons it appears in."""
    L = Layers(spark, tables_dir)
    wins = L.golden.groupBy(F.col("winner_source").alias("source_system")).agg(F.count(F.lit(1)).alias("wins"))
    supplied = L.staged.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_distinct("match_key").alias("keys_present"))
    return supplied.join(wins, "source_system", "left").select(
        "source_system", F.coalesce("wins", F.lit(0)).alias("wins"), "staged_rows", "keys_present")


def cross_source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per combination of sources that know them (for example 'source_a+source_c')."""
    L = Layers(spark, tables_dir)
    per_key = L.staged.groupBy("match_key").agg(
        F.array_join(F.array_sort(F.collect_set("source_system")), "+").alias("sources"),
        F.count(F.lit(1)).alias("rows"))
    return per_key.groupBy("sources").agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("staged_rows"))


def plan_mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged members per source and plan code, flagging codes outside the known set."""
    L = Layers(spark, tables_dir)
    out = L.staged.groupBy("source_system", "plan_code").agg(F.count(F.lit(1)).alias("rows"))
    known = F.when(F.col("plan_code").isNotNull(), F.col("plan_code").isin(C.KNOWN_PLAN_CODES))
    return out.withColumn("known", known)


def trace_lineage(spark: SparkSession, tables_dir: str, key: str = PLACEHOLDER_KEY) -> DataFrame:
    """The staged records behind one golden member, marking the winner.

    The golden id of one key is its rank among the distinct keys, so it is
    found with one aggregate (a count of smaller keys) instead of numbering
    every key; that one row is read as scalars.
    """
    L = Layers(spark, tables_dir)
    found = F.col("match_key") == key
    gold = L.golden.agg(
        (F.count_if(F.col("match_key") < key) + 1).alias("golden_id"),
        F.max(F.when(found, F.col("winner_source"))).alias("winner_source"),
        F.max(F.when(found, F.col("winner_member_id"))).alias("winner_member_id"),
    ).first()
    rows = L.staged.where(found)
    is_winner = (F.col("source_system") == F.lit(gold["winner_source"])) & (
        F.col("source_member_id") == F.lit(gold["winner_member_id"]))
    return rows.select(
        F.lit(gold["golden_id"]).cast("long").alias("golden_id"), "source_system", "source_member_id",
        "first_name", "zip_code", "delivery_id", "line_no", F.coalesce(is_winner, F.lit(False)).alias("is_winner"),
    ).orderBy("source_system", "source_member_id")


def member_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record with its golden id, key and size, marking the surviving record.

    The staged rows feed both the golden ids and the join back to them, so they
    are materialized once (checkpoint) instead of being staged twice.
    """
    L = Layers(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    staged = L.staged.checkpoint(eager=True)
    golden = number_rows(golden_rows(staged, L.priorities), ["match_key"], "golden_id")
    return crosswalk(staged, golden)


def golden_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and malformed golden attributes per winning source."""
    L = Layers(spark, tables_dir)
    formats = {
        "ssn_last4": lambda c: ~c.rlike(C.FOUR_DIGITS),
        "zip_code": lambda c: ~c.rlike(C.FIVE_DIGITS),
        "plan_code": lambda c: ~c.isin(C.KNOWN_PLAN_CODES),
    }
    items = []
    for a in GOLDEN_ATTRIBUTES:
        c = F.col(a).cast("string")
        missing = c.isNull() | (c == "")
        invalid = (~missing & formats[a](c)) if a in formats else F.lit(False)
        items.append(F.struct(F.lit(a).alias("attribute"), missing.alias("m"), invalid.alias("i")))
    exploded = L.golden.select(F.col("winner_source"), F.explode(F.array(*items)).alias("x"))
    return exploded.groupBy("winner_source", F.col("x.attribute").alias("attribute")).agg(
        F.count(F.lit(1)).alias("golden_rows"),
        F.count_if("x.m").alias("missing"),
        F.count_if("x.i").alias("invalid"),
    )


def hot_match_keys(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n match keys with the most staged rows, with their share of all staged rows.

    The top n come from a bounded per-partition heap (``orderBy().limit(n)``)
    and the total from the same per-key counts; both are stacked into at most
    n + 1 rows, where a window spreads the total, so everything is one job.
    """
    L = Layers(spark, tables_dir)
    per_key = L.staged.groupBy("match_key").agg(F.count(F.lit(1)).alias("rows"))
    top = per_key.orderBy(F.desc("rows"), "match_key").limit(n).select(
        "match_key", "rows", F.lit(None).cast("long").alias("_total"))
    total = per_key.agg(F.sum("rows").cast("long").alias("_total")).select(
        F.lit(None).cast("string").alias("match_key"), F.lit(None).cast("long").alias("rows"), "_total")
    stacked = top.unionByName(total)
    # Windows over the n + 1 stacked rows only.
    everything = Window.partitionBy(F.lit(1))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("rows"), "match_key")
    spread = stacked.withColumn("_all", F.max("_total").over(everything)).where(F.col("match_key").isNotNull())
    return spread.select(F.row_number().over(order).cast("long").alias("rank"), "match_key", "rows",
                         (F.col("rows") / F.col("_all")).alias("share"))


def attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose records disagree on given name, ZIP or plan."""
    L = Layers(spark, tables_dir)
    per_key = L.staged.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("first_name").alias("first_names"),
        F.count_distinct("zip_code").alias("zip_codes"),
        F.count_distinct("plan_code").alias("plan_codes"),
        F.count_distinct("source_system").alias("sources"),
    )
    return per_key.where((F.col("first_names") > 1) | (F.col("zip_codes") > 1) | (F.col("plan_codes") > 1))


def unknown_ssn_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SSN-less keys whose records carry different given names."""
    L = Layers(spark, tables_dir)
    per_key = L.staged.where(F.col("ssn_last4").isNull()).groupBy("match_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.lower("first_name")).alias("first_names"),
        F.count_distinct("source_system").alias("sources"),
    )
    return per_key.where(F.col("first_names") > 1)


def _person_prefix() -> F.Column:
    """Surname and birth date: the first two parts of a match key."""
    return F.substring_index(F.col("match_key"), "|", 2)


def ssn_split_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden keys equal in surname and birth date, one with an SSN and one without."""
    L = Layers(spark, tables_dir)
    g = L.golden_with_ids.select("match_key", "golden_id", "source_count", "ssn_last4",
                                 _person_prefix().alias("prefix"))
    known = g.where(F.col("ssn_last4").isNotNull()).select(
        "prefix", F.col("match_key").alias("known_key"), F.col("golden_id").alias("known_id"),
        F.col("source_count").alias("known_count"))
    unknown = g.where(F.col("ssn_last4").isNull()).select(
        "prefix", F.col("match_key").alias("unknown_key"), F.col("golden_id").alias("unknown_id"),
        F.col("source_count").alias("unknown_count"))
    return unknown.join(known, "prefix").select(
        "known_key", "unknown_key", "known_id", "unknown_id", "known_count", "unknown_count")


def surname_split_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of golden keys with equal birth date and SSN but different surnames (every pair)."""
    L = Layers(spark, tables_dir)
    g = L.golden.where(F.col("ssn_last4").isNotNull()).select(
        "date_of_birth", "ssn_last4", "match_key", "last_name")
    a = g.select("date_of_birth", "ssn_last4", F.col("match_key").alias("key_a"), F.col("last_name").alias("last_name_a"))
    b = g.select("date_of_birth", "ssn_last4", F.col("match_key").alias("key_b"), F.col("last_name").alias("last_name_b"))
    return a.join(b, ["date_of_birth", "ssn_last4"]).where(F.col("key_a") < F.col("key_b")).select(
        "key_a", "key_b", "last_name_a", "last_name_b")


def recover_negative_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API lines dropped for a negative epoch: the signed reading and whether its key exists."""
    L = Layers(spark, tables_dir)
    lines = distinct_lines(L.feed_rows(API), API).where(F.col("birthDate").rlike(C.NEGATIVE_DIGITS_SHAPE))
    last = C.clean_name("familyName")
    ssn = C.blank_to_null("taxIdLast4")
    date = C.parse_signed_epoch("birthDate")
    rec = lines.select(
        "delivery_id", F.col("line_no").cast("long").alias("line_no"),
        F.col("memberIdentifier").alias("source_member_id"),
        date.alias("recovered_date"), last.alias("_last"), ssn.alias("_ssn"))
    rec = rec.withColumn("recovered_key", F.when(
        C.is_populated("_last"), C.match_key("_last", "recovered_date", "_ssn")))
    keys = L.golden.select(F.col("match_key").alias("recovered_key")).withColumn("_hit", F.lit(True))
    return rec.join(keys, "recovered_key", "left").select(
        "delivery_id", "line_no", "source_member_id", "recovered_date", "recovered_key",
        F.coalesce("_hit", F.lit(False)).alias("key_exists"))


def approx_distinct_members(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct match keys in one pass, and the exact staged row count.

    A mergeable HLL sketch with 2^16 buckets (64 KB per partial aggregate) has a
    relative standard error of about 1.04 / 256 = 0.41%, which puts a 2% error
    about five deviations away, whatever the row order or partitioning.
    """
    L = Layers(spark, tables_dir)
    return L.staged.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("match_key", lg_config_k)).cast("double").alias("estimated_keys"),
        F.count(F.lit(1)).alias("staged_rows"))


def approx_hot_match_keys(spark: SparkSession, tables_dir: str, s: float = 0.01,
                          tracked: int = 20000) -> DataFrame:
    """Keys holding at least share ``s`` of staged rows, from a frequent-items sketch.

    ``approx_top_k`` keeps at most ``tracked`` counters per partition and merges
    them; its count error is a small multiple of rows / tracked, well inside the
    0.001 share tolerance at the default. At most 1/s keys can reach share s.
    """
    L = Layers(spark, tables_dir)
    k = int(1 / s) + 1
    sketch = L.staged.agg(
        F.expr(f"approx_top_k(match_key, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("total"))
    items = sketch.select(F.explode("top").alias("t"), "total")
    est = items.select(F.col("t.item").alias("match_key"), (F.col("t.count") / F.col("total")).alias("est_share"))
    return est.where(F.col("est_share") >= F.lit(s - 0.0005))


AGE_DATE = date(2026, 1, 1)


def count_by_groups(golden: DataFrame, as_of: date = AGE_DATE) -> DataFrame:
    """Golden members and their staged rows for every subset of plan, ten-year age band and ZIP area.

    ``grouped_by`` names the dimensions of a row's subset; the others are NULL. Birth dates after ``as_of``
    have no age band. Members are counted once at the finest level, so only counts are multiplied.
    """
    born = F.col("date_of_birth")
    birthday_ahead = F.date_format(born, "MMdd") > F.lit(f"{as_of:%m%d}")
    age = F.lit(as_of.year) - F.year(born) - birthday_ahead.cast("int")
    dims = ["plan_code", "age_band", "zip_area"]
    finest = golden.select(
        F.nullif("plan_code", F.lit("")).alias("plan_code"),
        F.when(born <= F.lit(as_of), F.floor(age / 10) * 10).cast("long").alias("age_band"),
        F.nullif(F.substring("zip_code", 1, 3), F.lit("")).alias("zip_area"),
        "source_count",
    ).groupBy(*dims).agg(F.count("*").alias("n"), F.sum("source_count").alias("staged"))
    grouped_by = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    return finest.cube(*dims).agg(
        grouped_by.alias("grouped_by"), F.sum("n").alias("members"), F.sum("staged").alias("staged_rows"),
    ).select("grouped_by", *dims, "members", "staged_rows")


def membership_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golden members by plan, age band and ZIP area with all subtotals, for a membership dashboard."""
    return count_by_groups(Layers(spark, tables_dir).golden)
