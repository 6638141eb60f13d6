"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Parity sketches find the candidates. A grid deals a set's shingles into segments by hash and XORs each segment
to one number, so every shingle that only one of two sets has changes at most one segment: the number of
segments that differ is a lower bound of the symmetric difference. Similar sets differ in at most a ninth of
their summed sizes. Each band of sizes has a grid with more filled segments than that, so similar sets always
have a filled segment in common and meet in an equi-join on it. Candidates are verified on their texts.

Documents with the same set are one node from the start. Within a segment's nodes only links to one of them are
tried, then to another one of the first group there, as long as that joins up a tenth of the groups that the segment
holds and more pairs than rows are left in it; near copies in thousands so need a few tries each. At the end, all sets
still in a segment with other groups are tried where they have their rarest shingles in common. A set leaves out
those of its keys that most sets have, as far as it has more keys than it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifeed.llm.groups import grouped
from unifeed.llm.text import mix, sets
from unifeed.session import discard, written


def grids(n: int) -> Iterator[tuple[int, int, int]]:
    """Grids for a set of ``n`` shingles: the band's first size, most segments that may differ, segments.

    A band's grid serves pairs whose smaller set is in the band; the larger one has up to 1.25 times as many.
    """
    low = 1
    while low <= n:
        high = max(low, low * 5 // 4 - 1)
        if n <= high * 5 // 4:
            differ = (high + high * 5 // 4) // 9
            yield low, differ, differ + 1 + (differ + 15) // 8 if differ else 1
        low = high + 1


def segments(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all filled segments of a sorted set, and for each its deal and how many of that are spare.

    All but so many filled segments as may differ agree with those of a similar set. So a set can do without
    one fewer than that, as long as all leave out the keys that most sets have.

    A set that fills too few segments of a grid also takes the next deal of it, until it fills enough; of
    two similar sets, one fills enough in the first deal where either does, and both take part in that.
    """
    keys, spares = [], []
    n = len(found)
    for turn, (band, differ, size) in enumerate(grids(n)):
        apart = min(differ, (n + n * 5 // 4) // 9)
        for deal in count():
            own = found if deal == 0 else np.sort(mix(found ^ np.uint64(deal)))
            place = (own >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            salt = place[starts] + np.uint64(band << 36) + np.uint64(deal << 28)
            keys.append(mix(np.bitwise_xor.reduceat(own, starts) ^ mix(salt)))
            spares.append(np.full(len(starts), (max(len(starts) - apart - 1, 0) * 64 + min(deal, 15)) * 4 + turn))
            if len(starts) > differ:
                break
    return np.concatenate(keys).view(np.int64), np.concatenate(spares)


def _node(found: np.ndarray) -> int:
    """A set's fingerprint."""
    return int(mix(mix(found).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), _node(s) if len(s) else None) for s in sets(batch.column("text"))]
        n, node = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row_key"), pa.array(n, pa.int64()), pa.array(node, pa.int64())],
                                         ["id", "row_key", "n_shingles", "node"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segment keys with their node, once for each node of a task."""
    seen: set[int] = set()
    table = lambda parts: pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], ["key", "node", "spare"])
    for batch in batches:
        parts, total = [], 0
        for s in sets(batch.column("text")):
            if len(s) and (node := _node(s)) not in seen:
                seen.add(node)
                keys, spare = segments(s)
                parts.append((keys, np.full(len(keys), node), spare))
                total += len(keys)
            if total > 500_000:
                yield table(parts)
                parts, total = [], 0
        if parts:
            yield table(parts)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node, one for each node of the keys that have several."""
    key, node, spare, told = *np.empty((3, 0), np.int64), False
    for batch in batches:
        key, node, spare = (np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate((key, node, spare)))
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])]) if len(key) else np.empty(0, bool)
        key, node, spare = key[new], node[new], spare[new]
        if len(key) < 2:
            continue
        same = key[1:] == key[:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        last = bool(several[-1])
        if told:  # the row held back from the batch before is already out
            several[0] = False
        yield pa.RecordBatch.from_arrays([pa.array(x[several]) for x in (key, node, spare)], ["key", "node", "spare"])
        key, node, spare, told = key[-1:], node[-1:], spare[-1:], last


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts by node, one for each node of a task."""
    seen: set[int] = set()
    for batch in batches:
        take, nodes = [], []
        for i, s in enumerate(sets(batch.column("text"))):
            if len(s) and (node := _node(s)) not in seen:
                seen.add(node)
                take.append(i)
                nodes.append(node)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch.column("text").take(pa.array(take, pa.int64()))], ["node", "text"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * common >= 80 * (len(a) + len(b) - common))
        names = ["a", "b", "label_a", "label_b"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(keep, pa.bool_())], [*names, "linked"])


def _spelled_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, s in enumerate(sets(batch.column("text"))):
            same = lambda name: pa.array(np.full(len(s), batch.column(name)[i].as_py()))
            yield pa.RecordBatch.from_arrays([same("node"), same("label"), pa.array(np.full(len(s), len(s))), pa.array(s.view(np.int64))],
                                             ["node", "label", "n", "shingle"])


def _rarest_in_common(texts: DataFrame) -> DataFrame:
    """Candidates among sets of different components: those with one of their rarest shingles in common.

    Similar sets of a and b shingles share at least 4/9 (a + b), so each can have only so many that the other
    lacks; among one more than that, rarest first, is one they share. Sizes fall into classes four percent apart,
    and a set offers each class of partners just the shingles that it needs for it.
    """
    rows = texts.select("node", "label", "text").mapInArrow(_spelled_out, "node long, label long, n long, shingle long")
    often = rows.groupBy("shingle").agg(F.count("*").alias("sets"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("sets", "shingle"))
    own = F.floor(F.log("n") / F.log(F.lit(1.04))).cast("int")
    needed = lambda q: F.col("n") - F.ceil(4 * (F.col("n") + F.floor(F.pow(F.lit(1.04), q) * (1 - 1e-9))) / 9) + 1
    offered = rows.join(often, "shingle").withColumn("rank", rank).where("sets > 1").withColumn("own", own).select(
        "node", "label", "shingle", "own", F.explode(F.filter(F.sequence(F.col("own") - 7, F.col("own") + 7), lambda q: F.col("rank") <= needed(q))).alias("to"))
    offered = written(offered, "jaccard-offers")
    other = offered.select(F.col("node").alias("other"), F.col("label").alias("other_label"), "shingle", F.col("own").alias("to"), F.col("to").alias("own"))
    return offered.join(other, ["shingle", "own", "to"]).where("node < other and label <> other_label")


def _components(rows: DataFrame) -> DataFrame | None:
    """Component of every node with a link (``v``, ``label``), for documents with a column ``text``."""
    kinds = "key long, node long, spare long"
    keys = rows.select("text").mapInArrow(_keyed, kinds)
    shared = written(keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared, kinds), "jaccard-shared")
    often = shared.groupBy("key").agg(F.count("*").alias("nodes"))
    rank = F.row_number().over(Window.partitionBy("node", "spare").orderBy(F.desc("nodes"), "key"))
    every, shared = shared, written(shared.join(often, "key").withColumn("rank", rank).where(
        F.col("rank") > F.shiftright("spare", 8)).select("key", "node"), "jaccard-needed")
    discard(every)
    nodes = shared.select("node").distinct()
    texts = written(rows.select("text").mapInArrow(_texts, "node long, text string").join(nodes, "node", "left_semi")
                    .groupBy("node").agg(F.first("text").alias("text")), "jaccard-texts")
    live = shared.select("key", "node", F.col("node").alias("label"), F.lit(None).cast("long").alias("groups"), F.lit(True).alias("tried_on"))
    merges, results = [], []
    for turn in count():
        trying = live.where("tried_on")
        last = turn > 0 and trying.isEmpty()
        if last:
            pairs = _rarest_in_common(texts.join(live.select("node", "label").distinct(), "node"))
        else:
            order = F.struct("label", F.xxhash64("key", "node", F.lit(turn)))
            chosen = trying.groupBy("key").agg(F.min_by(F.struct("node", "label"), order).alias("p"))
            pairs = trying.join(chosen, "key").where("label <> p.label").select(
                "node", "label", F.col("p.node").alias("other"), F.col("p.label").alias("other_label"))
        result = written(_verified(pairs, results, texts), "jaccard-links")
        results.append(result)
        merges.append(grouped(result.where("linked").select("label_a", "label_b")))
        if not last:
            before, live = live, written(_still_open(live, merges[-1]), "jaccard-live")
            discard(before)
        if last or live.isEmpty():
            found = grouped(reduce(DataFrame.unionByName, merges))
            discard(live, texts, *results, *merges)
            return found


def _verified(pairs: DataFrame, results: list[DataFrame], texts: DataFrame) -> DataFrame:
    """Each candidate pair not among the earlier results, with the groups of both and whether they are linked."""
    me, other = F.struct("node", "label"), F.struct(F.col("other").alias("node"), F.col("other_label").alias("label"))
    pairs = pairs.select(F.least(me, other).alias("a"), F.greatest(me, other).alias("b")).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b")).distinct()
    for earlier in results:
        pairs = pairs.join(earlier.select("a", "b"), ["a", "b"], "left_anti")
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "label_a", "label_b", "text_a", "text_b").mapInArrow(
        _linked, "a long, b long, label_a long, label_b long, linked boolean")


def _still_open(live: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows of the keys that still hold several groups, once ``merged`` is taken in.

    A key is tried on only while each try joins up a tenth of its groups and more pairs than rows are left.
    """
    rows = live.join(merged.select(F.col("v").alias("label"), F.col("label").alias("now")), "label", "left").select(
        "key", "node", F.coalesce("now", "label").alias("label"), F.col("groups").alias("before"), "tried_on")
    size = rows.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")).where("groups > 1")
    fewer = F.col("groups") * 10 <= F.coalesce("before", F.col("n")) * 9
    return rows.join(size, "key").select("key", "node", "label", "groups", (
        F.col("tried_on") & fewer & (F.col("n") * F.col("n") - F.col("within") > 2 * F.col("n"))).alias("tried_on"))


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("row_key"))
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, row_key long, n_shingles long, node long"
    sized = written(rows.mapInArrow(_sized, kinds), "jaccard-sizes")
    found = _components(rows)
    if found is None:
        return sized.withColumn("label", F.col("node"))
    return sized.join(found.withColumnRenamed("v", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: its id, ``n_shingles`` (size of its set) and ``component_id``, the smallest id that links lead to.

    A text of fewer than five words has its whole sequence as one shingle. Null, empty and blank texts have none
    and link with nothing; their component is their own id. Repeated rows belong together, other columns are
    ignored, and an empty input gives an empty result.
    """
    labelled = _classes(docs, id_col, text_col)
    first = labelled.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("id").alias("component_id"))
    return labelled.join(first, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component with all its columns, that with the smallest id.

    Rows without words all stay, repeated ones too; of other repeated rows one stays. An empty input gives an empty result.
    """
    labelled = _classes(docs, id_col, text_col).where(F.col("label").isNotNull())
    me = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")
    best = labelled.groupBy("label").agg(F.min(me).alias("best"))
    extra = labelled.join(best, "label").where(me != F.col("best")).select(F.col("row_key").alias("extra_key"), F.col("id").alias("extra_id")).distinct()
    text = F.col(text_col).cast("string")
    wordless = ~F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row_key"),
                       F.when(wordless, F.monotonically_increasing_id()).alias("alone"))
    # Keys of different rows can be equal, so ids are compared too.
    found = (F.col("row_key") == F.col("extra_key")) & F.col("id").eqNullSafe(F.col("extra_id"))
    return rows.join(extra, found, "left_anti").dropDuplicates(["row_key", "id", "alone"]).select("row.*")
