"""Exact duplicates: texts that are identical once white space is deleted.

Every input partition hashes its texts and sends each owner of a hash range its sorted fingerprints,
Golomb-Rice coded. Owners answer with one bit per fingerprint: seen in another partition or not. Only the
texts behind repeated fingerprints are then shuffled, and grouped by their bytes, so equal fingerprints of
different texts do no harm. Large groups of copies shrink before each shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unifeed.session import written

WHITE = " \t\n\x0b\x0c\r"
FINGERPRINT_BITS = 40
FINGERPRINTS_PER_OWNER = 1_000_000


def golomb_encode(values: np.ndarray, mean_gap: float) -> bytes:
    """Code ascending integers by their gaps: low bits as they are, high parts in unary."""
    k = max(0, int(np.log2(max(mean_gap, 1))))
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    high = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.zeros(int(high.sum()) + len(values), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 1
    low = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    head = np.array([len(values), k, len(unary)], np.int64)
    return head.tobytes() + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def golomb_decode(message: bytes) -> np.ndarray:
    n, k, bits = np.frombuffer(message, np.int64, 3)
    split = 24 + -(-int(bits) // 8)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(message[24:split], np.uint8), count=bits))
    low = np.unpackbits(np.frombuffer(message[split:], np.uint8), count=n * k).reshape(n, k).astype(np.int64)
    return np.cumsum((np.diff(ones, prepend=-1) - 1 << k) + low @ (1 << np.arange(k, dtype=np.int64)))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment, position = TaskContext.get().partitionId(), 0
    white = WHITE.encode()
    for batch in batches:
        text = batch.column("text")
        hashes = [hashlib.sha256((x.as_buffer().to_pybytes() if x.is_valid else b"").translate(None, white)).digest()
                  for x in text.cast(pa.binary())]
        n = len(hashes)
        fingerprints = [int.from_bytes(h[:8], "big") >> 64 - FINGERPRINT_BITS for h in hashes]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(n, segment)), pa.array(np.arange(position, position + n)), batch.column("id"),
            pc.fill_null(pc.utf8_length(text), 0).cast(pa.int64()), pa.array(hashes, pa.binary()),
            pa.array(fingerprints, pa.int64()), text, *([batch.column("row")] if "row" in batch.schema.names else []),
        ], ["segment", "position", "id", "n_points", "hash", "fingerprint", "text",
            *(["row"] if "row" in batch.schema.names else [])])
        position += n


def _send(owners: int):
    def send(group: pa.Table) -> pa.Table:
        found = np.unique(group["fingerprint"].to_numpy())
        owner = found * owners >> FINGERPRINT_BITS
        own, first = np.unique(owner, return_index=True)
        base = own.astype(np.int64) * (1 << FINGERPRINT_BITS) // owners
        parts = np.split(found, first[1:]) if len(found) else []
        width = (1 << FINGERPRINT_BITS) / owners
        return pa.table({
            "segment": pa.array([group["segment"][0].as_py()] * len(own), pa.int64()), "owner": pa.array(own, pa.int64()),
            "message": pa.array([golomb_encode(p - b, width / len(p)) for p, b in zip(parts, base)], pa.binary())})
    return send


def _answer(group: pa.Table) -> pa.Table:
    """One bit for each fingerprint that another segment has too. All messages share the owner's base."""
    lists = [golomb_decode(m) for m in group["message"].to_pylist()]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    repeated = values[counts > 1]
    bits = [np.packbits(np.isin(x, repeated, assume_unique=True)).tobytes() for x in lists]
    return pa.table({"segment": group["segment"], "owner": group["owner"], "answer": pa.array(bits, pa.binary())})


def _receive(owners: int):
    def receive(rows: pa.Table, answers: pa.Table) -> pa.Table:
        values, place, counts = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
        own, sizes = np.unique(values * owners >> FINGERPRINT_BITS, return_counts=True)
        bits = dict(zip(answers["owner"].to_pylist(), answers["answer"].to_pylist()))
        elsewhere = [np.unpackbits(np.frombuffer(bits[o], np.uint8), count=n) for o, n in zip(own.tolist(), sizes.tolist())]
        repeated = (np.concatenate(elsewhere).astype(bool) if elsewhere else np.zeros(0, bool)) | (counts > 1)
        return rows.append_column("suspect", pa.array(repeated[place]))
    return receive


def _classes(docs: DataFrame, id_col: str, text_col: str, with_rows: bool) -> tuple[DataFrame, DataFrame]:
    """The stored documents, and for each (segment, position) of them its class."""
    columns = [F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")]
    columns += [F.struct(*docs.columns).alias("row")] if with_rows else []
    rows = docs.select(*columns)
    kinds = StructType().add("segment", "long").add("position", "long").add("id", rows.schema["id"].dataType).add(
        "n_points", "long").add("hash", "binary").add("fingerprint", "long").add("text", "string")
    if with_rows:
        kinds = kinds.add("row", rows.schema["row"].dataType)
    stored = written(rows.mapInArrow(_hashed, kinds), "exact-dedup")
    slim = stored.drop("text", "row")
    owners = -(-stored.count() // FINGERPRINTS_PER_OWNER) or 1
    messages = slim.select("segment", "fingerprint").groupBy("segment").applyInArrow(
        _send(owners), "segment long, owner long, message binary")
    answers = messages.groupBy("owner").applyInArrow(_answer, "segment long, owner long, answer binary")
    marked = written(slim.groupBy("segment").cogroup(answers.groupBy("segment")).applyInArrow(
        _receive(owners), f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in slim.schema)}, suspect boolean"),
        "exact-dedup-marks")
    suspects = marked.where("suspect")
    place = ["segment", "position"]
    body = F.translate(F.coalesce("text", F.lit("")), WHITE, "")
    sizes = (stored.select(*place, "fingerprint", "text").join(suspects.select(*place), place)
             .groupBy("fingerprint", body.alias("body")).agg(F.count("*").alias("group_size"))
             .select(F.unhex(F.sha2("body", 256)).alias("hash"), "group_size"))
    best = suspects.groupBy("hash").agg(F.min(F.struct(
        (-F.col("n_points")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", *place)).alias("best"))
    groups = sizes.join(best, "hash")
    found = marked.join(groups, "hash", "left")
    alone = F.col("group_size").isNull()
    return stored, found.select(
        *place, "id", F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.struct(*place) == F.struct("best.segment", "best.position"))).alias("kept"),
        F.lower(F.hex("hash")).alias("text_sha256"))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the one with most code points stays, then the smallest id; null ids come last. Of rows
    alike in all that, exactly one stays. Null text counts as empty. Other columns are ignored, and an
    empty input gives an empty result.
    """
    return _classes(docs, id_col, text_col, False)[1].select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    stored, classes = _classes(docs, id_col, text_col, True)
    place = ["segment", "position"]
    return stored.select(*place, "row").join(classes.where("kept").select(*place), place).select("row.*")
