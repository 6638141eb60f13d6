"""Documents packed into training sequences of fixed length by the sum of squares.

A document's tokens go whole into one sequence if they fit; longer ones are cut into full pieces, of which only the
first may be shorter. Pieces are placed longest first. Each goes to the open sequence, of those with room, that
leaves the smallest sum of squared counts of open sequences per remaining room. So no room becomes common that few
later pieces fill. A new sequence is opened only when no open one has room.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.session import written

#: Pieces packed together by one task. Its last sequences stay partly empty: a few in ten thousand.
TOGETHER = 20_000

# How byte-level vocabularies of this kind split a text before joining bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a byte-level BPE file of the ``tokenizers`` library, no special tokens added.

    Ids must follow the order of merges, as in GPT-2's vocabulary. ``tiktoken`` then gives the same ids about
    four times faster. It refuses very long runs of white space or marks; such texts are left to ``tokenizers``.
    """
    import tiktoken
    from tokenizers import Tokenizer
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level files write a byte as its Latin-1 character if that is visible, and else as one from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of_char = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(of_char[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    slow = Tokenizer.from_file(path)
    slow.no_truncation()
    slow.no_padding()

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
    return encode


def _cut(path: str, capacity: int, end_id: int, names: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            rows, pieces = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : start + capacity if piece else first]
                    rows.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
                    pieces.append(part)
            row, piece, start, length, crc = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [()] * 5))
            columns = [batch.column("id").take(row), piece.cast(pa.int32()), start, length, crc]
            if "ids" in names:
                ends = np.cumsum([0, *map(len, pieces)])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*pieces, []]).astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)
    return cut


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its offset there."""
    open_with = np.zeros(capacity + 1, np.int64)  # open sequences per remaining room
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        before, after = open_with[size:], open_with[: capacity + 1 - size]
        # (after + 1)^2 - after^2 + (before - 1)^2 - before^2; a full sequence is not open, so it adds nothing.
        change = 2 * (after - before) + 2
        change[0] = 1 - 2 * before[0]
        change[before == 0] = np.iinfo(np.int64).max
        room = int(change.argmin())
        if before[room]:
            at = waiting[room + size].pop()
            open_with[room + size] -= 1
        else:
            room, at, opened = capacity - size, opened, opened + 1
        sequence[i], offset[i] = at, capacity - room - size
        if room:
            waiting[room].append(at)
            open_with[room] += 1
    return sequence, offset


def _placed(capacity: int):
    def placed(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sequence, offset = place(table["length"].to_numpy(), capacity)
        sequence += key[0].as_py() << 32
        return table.drop_columns("part").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
    return placed


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False,
         together: int = TOGETHER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per piece of a document: ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    ``end_id`` ends every document. ``ids_crc32`` is that of the ids as little-endian 32-bit numbers; ``with_ids``
    adds the ``ids`` themselves, from which ``sequences`` makes the training rows. Pieces are dealt evenly to tasks
    by position, ``together`` at most on average, whatever their ids. Null text counts as empty and packs its end.
    Repeated rows are packed each, null ids are kept, other columns are ignored, and an empty input gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    pieces = written(rows.mapInArrow(_cut(tokenizer_path, capacity, end_id, names), schema + ", ids array<int>" * with_ids), "packing-pieces")
    short = pieces.where(F.col("length") < capacity)
    parts = -(-short.count() // together)
    dealt = short.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(parts, 1)).cast("long")))
    result = f"{schema}{', ids array<int>' * with_ids}, sequence_id long, offset long"
    packed = dealt.groupBy("part").applyInArrow(_placed(capacity), result)
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full).withColumnRenamed("id", id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids of every sequence, from the pieces of ``pack(..., with_ids=True)``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))
