"""Mix the documents of several sources to target weights, dealt out over shards.

A source's documents stand in a random but fixed order, cut into blocks. The source's target says how many
passes over that order the mix takes, the last one ending at an exact word. A splitting tree then halves the
blocks again and again: how many of each source go left is a draw of the multivariate hypergeometric
distribution, so each shard's make-up is that of a random sample while all quotas stay exact. Shards get
disjoint blocks and shuffle within themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unifeed.session import written

SHARE_OF_ALL = 1.5
MOST_REPEATS = 2
#: Least number of times the mix is halved; there are 2 ** LEVELS shards or, of a large mix, more.
LEVELS = 4
#: A shard of a large mix has at most about so many words, but this many blocks at least.
SHARD_WORDS = 50_000_000
SHARD_BLOCKS = 8
BLOCK_WORDS = 50_000
#: Most blocks a source is cut into, per pass; blocks grow instead.
BLOCKS_PER_SOURCE = 65_536
_ONE = 1 << 52


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def repeating_weights(weights: tuple[float, ...] = (3, 1, 2)) -> Column:
    """Weights by the source's place in code point order, null last, repeating."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def targets(sources: DataFrame, share: float = SHARE_OF_ALL, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    All sources share ``share`` times all words by weight. None takes more than ``most`` times its own; what is
    over goes to the others by weight, until none is above. In order of size for its weight, a source is full
    exactly if the common level, with all before it full, is above its own.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(whole) * F.lit(float(share))
    limit = F.col("source_size") * F.lit(float(most))
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = limit <= level * F.col("weight")
    found = sources.withColumn("_full", full).withColumn("_level", F.when(~full, level))
    return found.withColumn("target", F.when(F.col("_full"), limit).otherwise(
        F.first("_level", ignorenulls=True).over(whole) * F.col("weight"))).drop("_full", "_level")


def levels_for(words: float, blocks: int) -> int:
    """How often a mix of so many words and blocks is halved."""
    shards = min(words / SHARD_WORDS, blocks / SHARD_BLOCKS)
    return max(LEVELS, math.ceil(math.log2(shards))) if shards > 1 else LEVELS


def block_shards(sources: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """Deal each source's ``blocks`` to 2 ** ``levels`` shards: ``source`` and the ``shards`` of its blocks in turn.

    At each node a random half of the blocks goes left. How many of each source that are is a draw of the
    multivariate hypergeometric distribution; nodes differ by one block at most. Only blocks are dealt here,
    not documents, and a source has a bounded number.
    """
    blocks = sources.where("blocks > 0").select("source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("node"))
    for level in range(levels):
        order = F.xxhash64(F.lit(seed), F.lit(level), "source", "block")
        turn = F.row_number().over(Window.partitionBy("node").orderBy(order, "source", "block"))
        half = F.count("*").over(Window.partitionBy("node")) / 2
        blocks = blocks.select("source", "block", (F.col("node") * 2 + (turn > half).cast("int")).alias("node"))
    dealt = F.array_sort(F.collect_list(F.struct("block", "node")))
    return blocks.groupBy("source").agg(dealt.alias("dealt")).select("source", F.col("dealt.node").alias("shards"))


def _place(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, keep_rows: bool) -> DataFrame:
    """Every document with its size and its place in its source's random order, from 0 to ``_ONE``."""
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text).alias("size"),
                       F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(_ONE)).alias("place"),
                       *([F.struct(*docs.columns).alias("row")] if keep_rows else []))


def plan(placed: DataFrame, weights: Column | None = None, seed: int = 0) -> DataFrame:
    """One row per source: its size, target, passes over it, where the last one ends, and its shards' blocks.

    ``passes`` documents' copies are whole; the pass after them takes the places below ``cut``, and at
    ``cut`` itself ``cut_share`` of the words.
    """
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", repeating_weights() if weights is None else weights)
    sources = targets(sources)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    wide = F.least(F.lit(BLOCKS_PER_SOURCE), F.ceil((F.col("source_size") + 1) / BLOCK_WORDS)).cast("long")
    sources = written(sources.withColumn("passes", passes).withColumn("wide", wide).withColumn(
        "want", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")), "mixing-sources")
    block = F.floor(F.col("place") * (F.col("wide") / _ONE)).cast("long")
    same = F.col("s.source").eqNullSafe(F.col("d.source"))
    inside = placed.select("source", "place", "size").where("size > 0").alias("d").join(F.broadcast(sources.alias("s")), same).select("s.*", "place", "size", block.alias("block"))

    def reach(rows: DataFrame, unit: str) -> DataFrame:
        """The block or place in which the running sum comes to what is wanted."""
        sums = rows.groupBy("source", "want", unit).agg(F.sum("size").alias("size"))
        run = F.sum("size").over(Window.partitionBy("source").orderBy(unit))
        return sums.withColumn("run", run).where((F.col("run") >= F.col("want")) & (F.col("run") - F.col("size") < F.col("want")))
    last = reach(inside, "block").select(F.col("source").alias("of"), F.col("block").alias("last"), (F.col("want") - F.col("run") + F.col("size")).alias("left"))
    here = inside.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("last")))
    cut = reach(here.select("source", F.col("left").alias("want"), "place", "size"), "place").select(
        F.col("source").alias("of"), F.col("place").alias("cut"), ((F.col("want") - F.col("run") + F.col("size")) / F.col("size")).alias("cut_share"))
    cut = written(cut, "mixing-cuts")
    planned = sources.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "cut", F.coalesce("cut", F.lit(-1))).withColumn("cut_share", F.coalesce("cut_share", F.lit(0.0)))
    blocks = F.col("passes") * F.col("wide") + F.when(F.col("cut") >= 0, F.floor(F.col("cut") * (F.col("wide") / _ONE)) + 1).otherwise(0)
    counted = planned.select("source", "target", blocks.alias("blocks"))
    words, n_blocks = counted.agg(F.sum("target"), F.sum("blocks")).first()
    shards = block_shards(counted.select("source", "blocks"), levels_for(words or 0, n_blocks or 0), seed).withColumnRenamed("source", "of")
    return written(planned.join(F.broadcast(shards), F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "mixing-plan")


def _drawn(placed: DataFrame, planned: DataFrame) -> DataFrame:
    """Documents with ``copies``: for each pass that takes them, its words and shard."""
    found = placed.alias("d").join(F.broadcast(planned.alias("p")), F.col("d.source").eqNullSafe(F.col("p.source"))).drop(F.col("d.source"))
    part = F.when(F.col("place") < F.col("cut"), F.col("size")).when(
        F.col("place") == F.col("cut"), F.round(F.col("size") * F.col("cut_share")).cast("long")).otherwise(F.lit(0))
    block = F.floor(F.col("place") * (F.col("wide") / _ONE)).cast("long")
    copies = F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), lambda i: F.struct(
        i.alias("pass"), F.when(i < F.col("passes"), F.col("size")).otherwise(part).alias("words"),
        F.get("shards", i * F.col("wide") + block).alias("shard")))
    return found.withColumn("copies", F.filter(copies, lambda c: c["words"] > 0))


def mixture(docs: DataFrame, weights: Column | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
            source_col: str = "source") -> DataFrame:
    """Per input row: its id, ``size`` in words, its source's ``source_size`` and ``target``, and the words
    ``taken`` from it, with the ``shards`` they go to.

    ``weights`` is an expression over ``source``; unless given, sources weigh 3, 1, 2, repeating. The words taken
    from a source add up to its target, rounded; one document of it may be taken in part. The same rows give
    the same mix whatever their order. A null source is a source of its own, null text has no words, rows
    alike in id and text share a place in the order, other columns are ignored, and an empty input gives an
    empty result. Only one row per source is broadcast.
    """
    placed = _place(docs, id_col, text_col, source_col, seed, False)
    return _drawn(placed, plan(placed, weights, seed)).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]).alias("taken"), F.col("copies.shard").alias("shards"))


def mixed_documents(docs: DataFrame, weights: Column | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The mix itself: a row with all columns for each time a document is taken, shard by shard, each shuffled.

    A document that the mix takes in part stays whole here. Null text has no words, so such rows are never taken;
    repeated rows are taken alike, and an empty input gives an empty result.
    """
    placed = _place(docs, id_col, text_col, source_col, seed, True)
    planned = plan(_place(docs, id_col, text_col, source_col, seed, False), weights, seed)
    rows = _drawn(placed, planned).select("row", "place", F.explode("copies").alias("copy"))
    order = F.xxhash64("copy.shard", "copy.pass", "place")
    last = planned.agg(F.max(F.array_max("shards"))).first()[0] or 0
    return rows.repartition(last + 1, F.col("copy.shard")).sortWithinPartitions(F.col("copy.shard"), order).select("row.*")
